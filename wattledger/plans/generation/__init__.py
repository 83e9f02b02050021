"""Reports on generation and fuel use, built on the monthly series."""
