"""Analyses of who raises alerts, when, and how well the alert rule fits the fleet."""
