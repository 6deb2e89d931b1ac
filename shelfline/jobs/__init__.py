"""Batch jobs that write tables: document snapshot loads, the audit capture
run and the scheduled medallion refresh."""
