"""Readers and parsers for input tables, landed files and databases."""
