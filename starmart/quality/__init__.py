"""Data quality checks, freshness checks, and audits of the warehouse and delivered files."""
