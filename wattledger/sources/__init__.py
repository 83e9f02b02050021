"""Readers for ingested tables and for raw pages, workbooks and lookup files."""
