"""Readers for the sales tables and the landed CSV files."""
