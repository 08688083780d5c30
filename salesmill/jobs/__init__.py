"""Batch jobs that write data: loads, snapshots, reports, alerts and database transfers."""
