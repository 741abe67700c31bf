"""Spark pipelines that turn marketplace feeds into a validated star schema and reports."""

__version__ = "0.1.0"
