"""Maintenance jobs for the stored readings and their derived tables."""
