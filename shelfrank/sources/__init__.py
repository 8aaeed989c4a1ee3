"""Declared schemas, table readers, user-map storage and model storage."""
