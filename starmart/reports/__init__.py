"""Business reports on top of the warehouse model."""
