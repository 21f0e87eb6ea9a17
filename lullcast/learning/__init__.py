"""Models fitted to historical forecasts and actuals."""
