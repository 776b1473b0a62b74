"""Column-to-Column functions. All are built-in Spark expressions, so they stay in codegen."""
