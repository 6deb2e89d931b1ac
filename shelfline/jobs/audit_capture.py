"""The audit capture run: after each pipeline update, fold its flow events
into the audit log and refresh the audit views.

Everything between reading the events and appending the new rows is one
Spark plan: the high-water mark is a scalar subquery, keys already logged
are removed with an anti-join and repeated keys with an aggregation. The
new rows are checkpointed before they are appended, because they are
derived from the very table they are appended to.
"""

from __future__ import annotations

import time
import traceback

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import runlog
from shelfline.session import checkpoint_root
from shelfline.sinks.audited import MAX_TRACE_CHARS, audit_record
from shelfline.sinks.tables import append_audit, ensure_audit_table, read_audit

#: Pipeline name under which the capture job logs itself.
CAPTURE_PIPELINE = "audit_capture"

#: Views refreshed after each capture.
HEALTH_VIEW = "pipeline_health_summary"
TRACEBACK_VIEW = "active_error_tracebacks"


def refresh_views(spark: SparkSession, audit_table: str) -> None:
    """Define the views in the audit table's schema; they outlast the session."""
    schema = audit_table.rpartition(".")[0]
    for name, query in ((HEALTH_VIEW, runlog.HEALTH_SUMMARY), (TRACEBACK_VIEW, runlog.ERROR_TRACEBACKS)):
        view = f"{schema}.{name}" if schema else name
        spark.sql(f"CREATE OR REPLACE VIEW {view} AS {query.format(audit=audit_table)}")


def capture_run(spark: SparkSession, events: DataFrame, audit_table: str, audit_path: str,
                pipeline_id: str, environment: str = "prod",
                user: str | None = None) -> DataFrame:
    """Capture the new flow summaries of ``pipeline_id`` into the audit table.

    Logs STARTED, appends only flow rows not logged before, refreshes the
    views and logs SUCCESS; a failure is logged as FAILED and raised. Without
    ``user`` the session's user is logged.
    Returns the flow rows appended by this run.
    """
    user = user or spark.range(1).select(F.current_user()).first()[0]
    checkpoint_root(spark)
    ensure_audit_table(spark, audit_table, audit_path)
    step = f"capture_{pipeline_id[:8]}"
    append_audit(audit_record(spark, environment, CAPTURE_PIPELINE, step, "STARTED", user=user),
                 audit_table)
    started = time.monotonic()
    try:
        audit = read_audit(spark, audit_table)
        selected = runlog.events_since_capture(events, audit, pipeline_id)
        fresh = runlog.new_flow_records(runlog.flow_event_summary(selected), audit, pipeline_id)
        records = runlog.to_audit_records(fresh, pipeline_id, environment).checkpoint()
        append_audit(records, audit_table)
        refresh_views(spark, audit_table)
        appended = records.count()
    except Exception as exc:
        trace = (f"{type(exc).__name__}: {exc}\n" + traceback.format_exc())[:MAX_TRACE_CHARS]
        append_audit(audit_record(spark, environment, CAPTURE_PIPELINE, step, "FAILED", 0,
                                  time.monotonic() - started, trace, user), audit_table)
        raise
    append_audit(audit_record(spark, environment, CAPTURE_PIPELINE, step, "SUCCESS", appended,
                              time.monotonic() - started, "", user), audit_table)
    return records
