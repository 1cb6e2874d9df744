"""Payroll dues jobs: file checks, the load gate, ingest and dues reports."""
