"""Batch jobs, grouped by domain.

Each job is a DataFrame transformation plus a `run_*` function that applies it to the tables in a
data directory. Jobs that write a result take an `output` path and default to the shared directory.
"""
