"""Data I/O: schema definitions, raw inputs, persisted tables and scratch storage."""
