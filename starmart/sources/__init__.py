"""Readers and writers for CSV files, landing directories, raw exports and published tables."""
