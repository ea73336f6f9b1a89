"""Backfill jobs: enrichment, detection and aggregation of stored readings, and topic replays."""
