"""Incremental, restartable loaders built on Structured Streaming."""
