"""DataFrame operators of the lakehouse: quality, silver, history, gold,
dashboards, run-log analytics, governance and profiling."""
