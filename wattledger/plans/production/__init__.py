"""Production datasets: monthly series, per-plant files and the plant dimension."""
