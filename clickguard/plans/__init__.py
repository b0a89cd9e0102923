"""Ready-made jobs over the visit tables; each takes (spark, data_dir)."""
