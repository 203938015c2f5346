"""Storage layer: tiered Parquet tables in the Spark catalog, with crash-safe rewrites."""
