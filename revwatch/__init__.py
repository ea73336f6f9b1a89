"""Vehicle telemetry on Apache Spark: enrich sensor readings, raise alerts and analyse both."""

__version__ = "0.1.0"
