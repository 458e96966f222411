"""Column expressions used across operators; all are native Spark expressions (no Python per row)."""
