"""Exchange-rate ingest, staging, marts and analytics on PySpark."""

__version__ = "0.1.0"
