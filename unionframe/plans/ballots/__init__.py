"""Ballot mailing lists and the matched-roster staging table."""
