"""Readers for the input tables, CSV files, the archive's query service and planet pages."""
