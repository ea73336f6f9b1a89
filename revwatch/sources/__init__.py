"""Data sources and sinks: tables, topics and the cluster's shared directory."""
