"""Forecasts, classifiers and recommendations trained on the warehouse."""
