"""Models trained on web sessions and orders, and evaluated on held-out data."""
