"""Power-plant reporting on Spark: from published spreadsheets to inventories and monthly series."""

__version__ = "0.1.0"
