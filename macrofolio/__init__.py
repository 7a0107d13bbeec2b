"""Spark jobs that relate a development bank's projects to prices and unemployment."""

__version__ = "0.1.0"
