"""Table and stream operators built from Spark's DataFrame API."""
