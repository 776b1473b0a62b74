"""The analytic jobs of each use case. Every job takes ``(spark, base_dir)`` and returns a DataFrame."""
