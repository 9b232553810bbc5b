"""Commerce analytics on Spark: a tested order warehouse, event metrics and data quality checks."""

__version__ = "0.1.0"
