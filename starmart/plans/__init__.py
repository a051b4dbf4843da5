"""Restartable batch jobs that load, rebuild and merge stored tables."""
