"""Data sources and sinks: extracts, the warehouse, databases and scratch storage."""
