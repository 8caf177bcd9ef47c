"""Seasonal models and forecasts."""
