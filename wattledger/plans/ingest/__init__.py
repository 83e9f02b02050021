"""Ingestion of stored pages, workbooks and lookup files into typed rows."""
