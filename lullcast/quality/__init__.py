"""Data tests, freshness checks and diagnostics for the landing data."""
