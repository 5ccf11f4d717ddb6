"""Schemas, table readers, chat topics and the stores the jobs write."""
