"""Named jobs over the web-operations tables; each takes ``(spark, data_dir)``."""
