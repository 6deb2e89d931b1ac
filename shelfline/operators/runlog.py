"""Analytics of the pipeline's own run log.

The flow event log holds progress events of pipeline updates; the audit log
holds one row per logged step, status or captured flow. Flow summaries are
folded into the audit log without a driver round trip: the high-water mark
is a scalar subquery, known keys are removed with an anti-join and
repeated keys with an aggregation.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Placeholder the runtime writes when a flow has no name.
MISSING_FLOW_NAME = "pipelines.flowTimeMetrics.missingFlowName"

#: Audit pipeline name of a pipeline id: this prefix plus the id's first eight characters.
FLOW_PIPELINE_PREFIX = "dlt_pipeline_"

#: Default pipeline whose flows are captured.
DEFAULT_PIPELINE_ID = "3f9a1c20-77be-4d10-9a55-0c1e2b3d4f50"

_DETAILS = ("flow_progress struct<status string, metrics struct<num_output_rows string>, "
            "data_quality struct<expectations string>>, error struct<message string>")

ISO_TIMESTAMP = "yyyy-MM-dd'T'HH:mm:ss.SSSSSSxxx"


def audit_pipeline_name(pipeline_id: str) -> str:
    return FLOW_PIPELINE_PREFIX + pipeline_id[:8]


def _pct(part: Column, whole: Column, places: int = 2) -> Column:
    """``round(100 * part / whole, places)`` half up on decimals; NULL when whole is 0."""
    return F.round(F.try_divide(part.cast("decimal(38,0)") * 100,
                                F.nullif(whole, F.lit(0)).cast("decimal(38,0)")),
                   places).cast("double")


def _mean(col: str, places: int) -> Column:
    return F.round(F.avg(F.col(col).try_cast("decimal(38,10)")), places).cast("double")


# --- flow events -------------------------------------------------------------

def flow_progress_events(events: DataFrame) -> DataFrame:
    """Progress events of named flows with their parsed details."""
    named = (F.col("event_type") == "flow_progress") & F.col("origin.flow_name").isNotNull() \
        & (F.col("origin.flow_name") != MISSING_FLOW_NAME)
    d = F.from_json("details", _DETAILS)
    return (events.where(named)
            .select("event_id", "timestamp", "message",
                    F.col("origin.pipeline_id").alias("pipeline_id"),
                    F.col("origin.update_id").alias("update_id"),
                    F.col("origin.flow_name").alias("flow_name"), d.alias("d"))
            .select("event_id", "timestamp", "pipeline_id", "update_id", "flow_name",
                    F.col("d.flow_progress.status").alias("status"),
                    F.col("d.flow_progress.metrics.num_output_rows").try_cast("bigint")
                    .alias("rows"),
                    F.col("d.flow_progress.data_quality.expectations").alias("rules"),
                    F.coalesce(F.col("d.error.message"), F.col("message"), F.lit(""))
                    .alias("msg")))


def flow_event_summary(events: DataFrame) -> DataFrame:
    """One row per pipeline update and full flow name.

    FAILED when any event failed or mentions ``FAILED``/``Failed``; records are
    the greatest reported count; the error is the last event's message; rule
    results are the latest non-empty list. Ties in time go to the greater
    event id.
    """
    p = flow_progress_events(events)
    order = F.struct("timestamp", "event_id")
    failed = (F.coalesce(F.col("status") == "FAILED", F.lit(False))
              | F.col("msg").contains("FAILED") | F.col("msg").contains("Failed"))
    has_rules = F.col("rules").isNotNull() & ~F.col("rules").isin("", "null", "[]")
    agg = (p.groupBy("pipeline_id", "update_id", "flow_name")
           .agg(F.min("timestamp").alias("start_ts"), F.max("timestamp").alias("end_ts"),
                F.bool_or(failed).alias("__failed"),
                F.max("rows").alias("__rows"),
                F.max_by("msg", order).alias("__last_msg"),
                F.max_by("rules", F.when(has_rules, order)).alias("expectations_json")))
    millis = F.unix_millis("end_ts") - F.unix_millis("start_ts")
    return agg.select(
        "pipeline_id", "update_id", "flow_name",
        F.substring_index("flow_name", ".", -1).alias("step_name"),
        "start_ts", "end_ts",
        F.when(F.col("__failed"), "FAILED").otherwise("SUCCESS").alias("status"),
        F.coalesce(F.col("__rows"), F.lit(0)).cast("bigint").alias("records_processed"),
        F.round(millis.cast("decimal(38,0)") / 1000, 2).cast("double")
        .alias("execution_time_seconds"),
        F.coalesce(F.col("__last_msg"), F.lit("")).alias("error_msg"),
        "expectations_json")


def capture_mark(audit: DataFrame, pipeline_id: str) -> Column:
    """The newest event time already captured for a pipeline, as a scalar subquery."""
    captured = F.get_json_object("metadata", "$.event_timestamp").try_cast("timestamp")
    return (audit.where(F.col("pipeline_name") == audit_pipeline_name(pipeline_id))
            .select(F.max(captured)).scalar())


def events_since_capture(events: DataFrame, audit: DataFrame, pipeline_id: str) -> DataFrame:
    """Every event of the pipeline's updates that have an event at or after the mark.

    Whole updates are selected, so a flow is never cut. With no mark, every
    event of the pipeline.
    """
    mark = capture_mark(audit, pipeline_id)
    mine = events.where(F.col("origin.pipeline_id") == pipeline_id)
    recent = (mine.where(mark.isNull() | (F.col("timestamp") >= mark))
              .select(F.col("origin.update_id").alias("__u")).distinct())
    return mine.join(recent, F.col("origin.update_id") == F.col("__u"), "left_semi")


def logged_event_keys(audit: DataFrame) -> DataFrame:
    return (audit.select(F.get_json_object("metadata", "$.event_key").alias("event_key"))
            .where(F.col("event_key").isNotNull()).distinct())


def new_flow_records(summaries: DataFrame, audit: DataFrame, pipeline_id: str) -> DataFrame:
    """Summaries with a content key, minus keys already logged or repeated.

    The key hashes ``pipeline_id|update_id|step_name``; among summaries that
    share a key (flows with the same short name) the earliest end wins, ties
    to the smallest flow name.
    """
    key = F.sha2(F.concat(F.lit(pipeline_id), F.lit("|"), F.col("update_id"), F.lit("|"),
                          F.col("step_name")), 256)
    cols = [c for c in summaries.columns]
    keyed = summaries.withColumn("event_key", key)
    fresh = keyed.join(logged_event_keys(audit), "event_key", "left_anti")
    first = F.min_by(F.struct(*cols), F.struct("end_ts", "flow_name"))
    return (fresh.groupBy("event_key").agg(first.alias("s"))
            .select("event_key", *[F.col(f"s.{c}").alias(c) for c in cols]))


def rule_results_list(text: Column) -> Column:
    """Rule results as a JSON list: a list as is, one object wrapped, else ``[]``."""
    valid = F.try_parse_json(text).isNotNull()
    head = F.ltrim(text)
    listed = (F.when(valid & head.startswith("["), text)
              .when(valid & head.startswith("{"), F.concat(F.lit("["), text, F.lit("]")))
              .otherwise(F.lit("[]")))
    return F.parse_json(listed)


def to_audit_records(records: DataFrame, pipeline_id: str,
                     environment: str = "prod") -> DataFrame:
    """Shape keyed flow summaries into audit log rows; metadata is key-sorted JSON."""
    metadata = F.to_json(F.struct(
        F.col("event_key"),
        F.date_format("end_ts", ISO_TIMESTAMP).alias("event_timestamp"),
        rule_results_list(F.col("expectations_json")).alias("expectations_summary"),
        F.col("pipeline_id"),
        F.col("update_id")))
    return records.select(
        F.col("end_ts").alias("timestamp"),
        F.lit(environment).alias("environment"),
        F.lit(audit_pipeline_name(pipeline_id)).alias("pipeline_name"),
        "step_name", "status",
        F.col("records_processed").cast("bigint").alias("records_processed"),
        F.coalesce(F.col("execution_time_seconds"), F.lit(0.0)).alias("execution_time_seconds"),
        F.when(F.col("status") == "FAILED", F.coalesce(F.col("error_msg"), F.lit("")))
        .otherwise(F.lit("")).alias("error_message"),
        metadata.alias("metadata"))


# --- audit log reports ---------------------------------------------------------

#: Per environment, pipeline and step: entries, successes, failures, the success
#: rate over finished runs, records, mean duration and last run.
HEALTH_SUMMARY = """
SELECT environment, pipeline_name, step_name, count(*) AS total_log_entries,
    count_if(status IN ('SUCCESS', 'COMPLETED')) AS successful_runs, count_if(status = 'FAILED') AS failed_runs,
    CAST(round(try_divide(CAST(count_if(status IN ('SUCCESS', 'COMPLETED')) AS DECIMAL(38,0)) * 100,
        CAST(nullif(count_if(status IN ('SUCCESS', 'COMPLETED', 'FAILED')), 0) AS DECIMAL(38,0))), 2) AS DOUBLE)
        AS success_rate_pct,
    CAST(sum(records_processed) AS BIGINT) AS total_records_processed,
    CAST(round(avg(try_cast(execution_time_seconds AS DECIMAL(38,10))), 2) AS DOUBLE) AS avg_duration_seconds,
    max(timestamp) AS last_execution_utc
FROM {audit} GROUP BY environment, pipeline_name, step_name"""

#: Failed rows with the failure time and the user from the metadata, newest first.
ERROR_TRACEBACKS = """
SELECT timestamp AS failure_time_utc, environment, pipeline_name, step_name, error_message,
    get_json_object(metadata, '$.user') AS user_id, metadata
FROM {audit} WHERE status = 'FAILED' ORDER BY failure_time_utc DESC NULLS LAST"""


def health_summary(audit: DataFrame) -> DataFrame:
    """``HEALTH_SUMMARY`` over the rows of an audit log."""
    return audit.sparkSession.sql(HEALTH_SUMMARY, audit=audit)


def error_tracebacks(audit: DataFrame) -> DataFrame:
    """``ERROR_TRACEBACKS`` over the rows of an audit log."""
    return audit.sparkSession.sql(ERROR_TRACEBACKS, audit=audit)


def recent_events(audit: DataFrame, prefix: str = FLOW_PIPELINE_PREFIX, n: int = 20) -> DataFrame:
    """The ``n`` newest rows whose pipeline name starts with ``prefix`` (literal)."""
    return (audit.where(F.startswith(F.col("pipeline_name"), F.lit(prefix)))
            .orderBy(F.col("timestamp").desc_nulls_last(), F.col("step_name").asc_nulls_first(),
                     F.col("status").asc_nulls_first(), F.col("metadata").asc_nulls_first())
            .limit(n))


def step_throughput(audit: DataFrame) -> DataFrame:
    """Records per second of each logged step run (the count itself with no duration)."""
    secs = F.col("execution_time_seconds")
    rate = F.when(secs > 0, F.round(F.col("records_processed").cast("decimal(38,10)")
                                    / secs.try_cast("decimal(38,10)"), 2).cast("double")) \
        .otherwise(F.col("records_processed").cast("double"))
    return audit.select("timestamp", "pipeline_name", "step_name", "status",
                        "records_processed", "execution_time_seconds",
                        rate.alias("records_per_second"))


def success_rates(audit: DataFrame) -> DataFrame:
    """Per pipeline: runs, successes, failures, success rate over all rows."""
    agg = (audit.groupBy("pipeline_name")
           .agg(F.count(F.lit(1)).alias("total_runs"),
                F.count_if(F.col("status") == "SUCCESS").alias("successful_runs"),
                F.count_if(F.col("status") == "FAILED").alias("failed_runs"),
                F.sum("records_processed").cast("bigint").alias("total_records_processed"),
                F.max("timestamp").alias("last_execution_utc")))
    return (agg.select("pipeline_name", "total_runs", "successful_runs", "failed_runs",
                       _pct(F.col("successful_runs"), F.col("total_runs")).alias("success_rate_pct"),
                       "total_records_processed", "last_execution_utc")
            .orderBy(F.col("last_execution_utc").desc_nulls_last(), "pipeline_name"))


def recent_errors(audit: DataFrame, n: int = 50) -> DataFrame:
    """The ``n`` newest rows that failed or carry a non-empty error message."""
    has_error = (F.col("status") == "FAILED") | (
        F.col("error_message").isNotNull() & (F.col("error_message") != ""))
    return (audit.where(has_error)
            .orderBy(F.col("timestamp").desc_nulls_last(),
                     F.col("pipeline_name").asc_nulls_first(),
                     F.col("step_name").asc_nulls_first(),
                     F.col("error_message").asc_nulls_first(),
                     F.col("metadata").asc_nulls_first())
            .limit(n)
            .select("timestamp", "pipeline_name", "step_name", "error_message",
                    "execution_time_seconds", "metadata"))


def stream_metrics(audit: DataFrame, as_of=None, hours: int = 24) -> DataFrame:
    """Per step over the ``hours`` before ``as_of`` (default: the newest row)."""
    base = (F.lit(as_of).cast("timestamp") if as_of is not None
            else audit.select(F.max("timestamp")).scalar())
    since = base - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (audit.where(F.col("timestamp") >= since)
            .groupBy(F.col("step_name").alias("stream_name"))
            .agg(F.sum("records_processed").cast("bigint").alias("total_records_ingested"),
                 _mean("execution_time_seconds", 4).alias("avg_duration_sec"),
                 F.max("timestamp").alias("last_stream_sync_utc")))


def volume_timeline(audit: DataFrame) -> DataFrame:
    """Per UTC day and pipeline: records and mean duration of SUCCESS rows."""
    return (audit.where(F.col("status") == "SUCCESS")
            .groupBy(F.to_date("timestamp").alias("execution_date"), "pipeline_name")
            .agg(F.sum("records_processed").cast("bigint").alias("daily_records_processed"),
                 _mean("execution_time_seconds", 4).alias("avg_execution_time_sec"))
            .orderBy("execution_date", "pipeline_name"))
