"""Data quality checks for pending feeds (pre-load) and staging tables (post-load)."""
