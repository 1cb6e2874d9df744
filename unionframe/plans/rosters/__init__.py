"""Employer roster jobs: template checks, standardisation and changes."""
