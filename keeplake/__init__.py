"""Change data capture (CDC) ingestion and customer retention analytics on PySpark."""

__version__ = "0.1.0"
