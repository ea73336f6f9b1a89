"""Driving behaviour analysis based on each car's time-ordered readings."""
