"""Airline booking analytics on Spark: raw feed ingestion, table maintenance and reporting."""

__version__ = "0.1.0"
