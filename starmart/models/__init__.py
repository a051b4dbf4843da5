"""The warehouse model: nine staging views, two fact tables and five dimension tables."""
