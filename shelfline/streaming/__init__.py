"""Structured Streaming jobs: exactly-once appends, incremental reads, the
landing streams (CSV files and topics) and the silver refresh."""
