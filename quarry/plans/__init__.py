"""Named jobs per dataset; each takes ``(spark, data_dir)`` and returns a DataFrame."""
