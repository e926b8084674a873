"""Forecasting, scoring and clustering models trained on historical warehouse data."""
