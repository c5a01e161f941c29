"""Readers and writers for source files, curated tables, logs and the SQL catalog."""
