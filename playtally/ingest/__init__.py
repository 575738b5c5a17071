"""Transformations from API responses to raw records and curated rows. They do not write data."""
