"""Row-level Spark SQL expressions and HTML extractors."""
