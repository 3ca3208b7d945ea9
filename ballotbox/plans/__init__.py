"""Jobs over one election folder: each takes ``(spark, tables_dir)`` and returns a DataFrame."""
