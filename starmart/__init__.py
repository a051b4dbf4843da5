"""Starmart: build a tested star schema from CSV exports with Spark."""

__version__ = "0.1.0"
