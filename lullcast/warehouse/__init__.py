"""The warehouse models: staging, national weather, current actuals and their join."""
