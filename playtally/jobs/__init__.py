"""Batch jobs that write to a lake. Each is safe to rerun after a complete or partial run.

Each module defines its jobs first, which take a ``Lake`` and their input paths. The named queries
follow: each runs a job on a snapshot in a sandbox lake and returns the data that the job wrote.
"""
