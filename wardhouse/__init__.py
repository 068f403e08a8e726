"""A hospital data warehouse on PySpark, from CSV exports to a governed star schema."""

__version__ = "1.0.0"
