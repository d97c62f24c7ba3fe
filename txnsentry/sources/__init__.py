"""Readers: stored tables, raw line tables and raw CSV files."""
