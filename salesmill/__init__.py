"""Sales analytics on Spark: validated ingestion, reporting views, dashboard data and streaming jobs."""

__version__ = "0.1.0"
