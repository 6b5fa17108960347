"""Predictions, forecasts and segments for planning remote and refill services."""
