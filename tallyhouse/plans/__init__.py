"""Multi-step jobs that write tables: loads, rebuilds, refreshes and exports."""
