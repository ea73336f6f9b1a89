"""Approximate queries using sketches that are bounded in size or much smaller than the data."""
