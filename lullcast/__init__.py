"""Spark jobs that ingest weather forecasts and generation data and detect wind and solar lulls."""

__version__ = "0.1.0"
