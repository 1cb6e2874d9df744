"""Reusable ``DataFrame -> DataFrame`` steps."""
