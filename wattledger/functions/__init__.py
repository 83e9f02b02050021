"""Column expressions for parsing cells, headers, file names, months and coordinates."""
