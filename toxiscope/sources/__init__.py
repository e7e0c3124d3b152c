"""Readers and writers: source tables, CSV, catalog tables and message topics."""
