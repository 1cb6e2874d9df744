"""HR feed jobs: job-code history, period extracts and monthly counts."""
