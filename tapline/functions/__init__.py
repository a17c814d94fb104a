"""Column functions (native Spark expressions) and markup readers."""
