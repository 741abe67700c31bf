"""Readers and writers for feed formats, landing files, stored tables and databases."""
