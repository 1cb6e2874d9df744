"""Member survey jobs: cleaning, weighted crosstab, response rates and weighting."""
