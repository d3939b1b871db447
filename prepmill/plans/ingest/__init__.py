"""Queries that parse raw uploads and requests into typed tables and export tables to files."""
