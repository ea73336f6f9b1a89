"""Structured Streaming jobs.

A `start_*` function starts a job on any source and returns its queries. A `run_stream_*` function
replays the recordings in a data directory through the same job and returns its output.
"""
