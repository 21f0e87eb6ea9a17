"""Power forecasts, version comparison and skill scoring."""
