"""Readers and writers for source tables, feeds, files, databases and external services."""
