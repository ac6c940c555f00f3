"""Fuel price ingestion, enrichment and analysis on Apache Spark."""

__version__ = "0.1.0"
