"""Readers for input files and tables, the table store, and exports."""
