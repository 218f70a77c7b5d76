"""Publish, ingest, export and monitor streams of device events with Spark."""

__version__ = "0.1.0"
