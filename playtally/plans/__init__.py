"""Analytical queries.

Each module defines DataFrame transformations that work on the data lake's tables or any others
with the same columns. These are followed by the named queries, which take a SparkSession and a
snapshot directory and apply the transformations to the snapshot's tables.
"""
