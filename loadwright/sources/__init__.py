"""Readers for input tables, delimited files, SQL databases and HTTP services."""
