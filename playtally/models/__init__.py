"""Models of viewer behaviour.

Features are aggregated with Spark and models are fitted with MLlib. Each model trains only on rows
dated before its cutoff, so rows on or after that date form a holdout set without leakage.
"""
