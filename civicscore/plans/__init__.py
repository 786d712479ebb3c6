"""Jobs over a data directory: each takes ``(spark, source_dir)`` and returns a DataFrame."""
