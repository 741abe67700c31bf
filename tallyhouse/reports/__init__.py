"""Staging reports. Each pairs a DataFrame transform with a job that runs it on a data directory."""
