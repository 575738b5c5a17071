"""Video engagement analytics on Spark: build tables, reports and models from API responses."""

__version__ = "0.1.0"
