"""Feed ingestion into staging: clean, fingerprint, route and commit."""
