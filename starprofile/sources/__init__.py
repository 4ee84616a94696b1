"""Readers and writers for CSV exports, GeoJSON, stored tables and SQL databases."""
