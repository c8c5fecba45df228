"""Readers and writers for input tables, CSV exports, the result table and JSON exports."""
