"""Readers and writers for landed API responses, data lake tables, the catalog and snapshots."""
