"""Star schema transformations from staging, and the logic to rebuild the tables."""
