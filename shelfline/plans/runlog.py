"""Batch plans of the run-log reports and the flow capture steps."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import runlog
from shelfline.operators.runlog import (
    DEFAULT_PIPELINE_ID, MISSING_FLOW_NAME, audit_pipeline_name)
from shelfline.sources.raw import read_raw


def _audit(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "audit_log")


def _events(spark: SparkSession, root: str) -> DataFrame:
    return read_raw(spark, root, "flow_event_log")


def flow_event_summary(spark: SparkSession, root: str) -> DataFrame:
    """One summary row per pipeline update and flow."""
    return runlog.flow_event_summary(_events(spark, root))


def audit_high_water_mark(spark: SparkSession, root: str,
                          pipeline_id: str = DEFAULT_PIPELINE_ID) -> DataFrame:
    """Events of the updates at or after the newest captured event time."""
    selected = runlog.events_since_capture(_events(spark, root), _audit(spark, root), pipeline_id)
    return selected.select("event_id", "timestamp", "origin.update_id")


def audit_event_dedup(spark: SparkSession, root: str,
                      pipeline_id: str = DEFAULT_PIPELINE_ID) -> DataFrame:
    """Keyed flow summaries of a pipeline not yet in the audit log."""
    events = _events(spark, root)
    summaries = runlog.flow_event_summary(events).where(f"pipeline_id = '{pipeline_id}'")
    return runlog.new_flow_records(summaries, _audit(spark, root), pipeline_id)


def audit_records_from_flows(spark: SparkSession, root: str,
                             pipeline_id: str = DEFAULT_PIPELINE_ID,
                             environment: str = "prod") -> DataFrame:
    """New flow summaries shaped as audit log rows."""
    return runlog.to_audit_records(audit_event_dedup(spark, root, pipeline_id), pipeline_id,
                                   environment)


def run_health_summary(spark: SparkSession, root: str) -> DataFrame:
    """The pipeline health view over the audit log."""
    return runlog.health_summary(_audit(spark, root))


def active_error_tracebacks(spark: SparkSession, root: str) -> DataFrame:
    """The view of failed audit rows, newest first."""
    return runlog.error_tracebacks(_audit(spark, root))


def recent_run_events(spark: SparkSession, root: str, prefix: str = "dlt_pipeline_") -> DataFrame:
    """The twenty newest audit rows of pipelines with a name prefix."""
    return runlog.recent_events(_audit(spark, root), prefix)


def step_throughput(spark: SparkSession, root: str) -> DataFrame:
    """Records per second of each logged step run."""
    return runlog.step_throughput(_audit(spark, root))


def run_success_rates(spark: SparkSession, root: str) -> DataFrame:
    """Runs, successes, failures and success rate per pipeline."""
    return runlog.success_rates(_audit(spark, root))


def recent_errors(spark: SparkSession, root: str) -> DataFrame:
    """The fifty newest failed or erroring audit rows."""
    return runlog.recent_errors(_audit(spark, root))


def ingestion_stream_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Per-step records, mean duration and last sync over the last day."""
    return runlog.stream_metrics(_audit(spark, root))


def ingestion_volume_timeline(spark: SparkSession, root: str) -> DataFrame:
    """Daily records and mean duration of successful rows per pipeline."""
    return runlog.volume_timeline(_audit(spark, root))


# --- reference SQL (DuckDB, raw tables registered as views) -----------------

def _json_text(doc: str, path: str) -> str:
    """SQL text of a JSON path as Spark's string extraction gives it."""
    return (f"CASE WHEN json_valid({doc}) THEN CASE json_type({doc}, '{path}') "
            f"WHEN 'NULL' THEN NULL WHEN 'VARCHAR' THEN json_extract_string({doc}, '{path}') "
            f"ELSE CAST(json_extract({doc}, '{path}') AS VARCHAR) END END")


FLOW_SUMMARY_CTE = f"""
progress AS (
  SELECT event_id, "timestamp", origin.pipeline_id AS pipeline_id,
         origin.update_id AS update_id, origin.flow_name AS flow_name,
         {_json_text('details', '$.flow_progress.status')} AS status,
         TRY_CAST({_json_text('details', '$.flow_progress.metrics.num_output_rows')} AS BIGINT)
           AS num_rows,
         {_json_text('details', '$.flow_progress.data_quality.expectations')} AS rules,
         COALESCE({_json_text('details', '$.error.message')}, message, '') AS msg
  FROM flow_event_log
  WHERE event_type = 'flow_progress' AND origin.flow_name IS NOT NULL
    AND origin.flow_name <> '{MISSING_FLOW_NAME}'),
summary AS (
  SELECT pipeline_id, update_id, flow_name,
         string_split(flow_name, '.')[-1] AS step_name,
         min("timestamp") AS start_ts, max("timestamp") AS end_ts,
         CASE WHEN bool_or(COALESCE(status = 'FAILED', false) OR contains(msg, 'FAILED')
                           OR contains(msg, 'Failed')) THEN 'FAILED' ELSE 'SUCCESS' END AS status,
         CAST(COALESCE(max(num_rows), 0) AS BIGINT) AS records_processed,
         CAST(round(CAST(epoch_ms(max("timestamp")) - epoch_ms(min("timestamp")) AS DECIMAL(38,0))
                    * 0.001, 2) AS DOUBLE) AS execution_time_seconds,
         COALESCE(arg_max_null(msg, {{'t': "timestamp", 'e': event_id}}), '') AS error_msg,
         arg_max(rules, {{'t': "timestamp", 'e': event_id}})
           FILTER (WHERE rules IS NOT NULL AND rules NOT IN ('', 'null', '[]'))
           AS expectations_json
  FROM progress GROUP BY pipeline_id, update_id, flow_name)
"""

FLOW_EVENT_SUMMARY_SQL = "WITH " + FLOW_SUMMARY_CTE + " SELECT * FROM summary"

_MARK_PIPELINE = audit_pipeline_name(DEFAULT_PIPELINE_ID)

AUDIT_HIGH_WATER_MARK_SQL = f"""
WITH mark AS (
  SELECT max(TRY_CAST({_json_text('metadata', '$.event_timestamp')} AS TIMESTAMPTZ)) AS m
  FROM audit_log WHERE pipeline_name = '{_MARK_PIPELINE}'),
mine AS (SELECT * FROM flow_event_log WHERE origin.pipeline_id = '{DEFAULT_PIPELINE_ID}'),
recent AS (
  SELECT DISTINCT origin.update_id AS u FROM mine
  WHERE (SELECT m FROM mark) IS NULL OR "timestamp" >= (SELECT m FROM mark))
SELECT event_id, "timestamp", origin.update_id AS update_id
FROM mine WHERE origin.update_id IN (SELECT u FROM recent)
"""

AUDIT_EVENT_DEDUP_SQL = "WITH " + FLOW_SUMMARY_CTE + f""",
keyed AS (
  SELECT sha256('{DEFAULT_PIPELINE_ID}' || '|' || update_id || '|' || step_name) AS event_key, *
  FROM summary WHERE pipeline_id = '{DEFAULT_PIPELINE_ID}'),
logged AS (
  SELECT DISTINCT {_json_text('metadata', '$.event_key')} AS k FROM audit_log),
fresh AS (
  SELECT * FROM keyed WHERE NOT EXISTS (SELECT 1 FROM logged WHERE logged.k = keyed.event_key))
SELECT * FROM fresh
QUALIFY row_number() OVER (PARTITION BY event_key ORDER BY end_ts, flow_name) = 1
"""

RUN_HEALTH_SUMMARY_SQL = """
SELECT environment, pipeline_name, step_name, count(*) AS total_log_entries,
       count(*) FILTER (WHERE status IN ('SUCCESS', 'COMPLETED')) AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       CAST(round(CAST(count(*) FILTER (WHERE status IN ('SUCCESS', 'COMPLETED')) AS DECIMAL(38,6))
                  * 100 / nullif(count(*) FILTER (WHERE status IN ('SUCCESS', 'COMPLETED', 'FAILED')), 0),
                  2) AS DOUBLE) AS success_rate_pct,
       CAST(sum(records_processed) AS BIGINT) AS total_records_processed,
       round(avg(execution_time_seconds), 2) AS avg_duration_seconds,
       max("timestamp") AS last_execution_utc
FROM audit_log GROUP BY environment, pipeline_name, step_name
"""

ACTIVE_ERROR_TRACEBACKS_SQL = f"""
SELECT "timestamp" AS failure_time_utc, environment, pipeline_name, step_name, error_message,
       {_json_text('metadata', '$.user')} AS user_id, metadata
FROM audit_log WHERE status = 'FAILED' ORDER BY failure_time_utc DESC
"""

RECENT_RUN_EVENTS_SQL = """
SELECT * FROM audit_log WHERE starts_with(pipeline_name, 'dlt_pipeline_')
ORDER BY "timestamp" DESC, step_name NULLS FIRST, status NULLS FIRST, metadata NULLS FIRST
LIMIT 20
"""

STEP_THROUGHPUT_SQL = """
SELECT "timestamp", pipeline_name, step_name, status, records_processed, execution_time_seconds,
       CASE WHEN execution_time_seconds > 0
            THEN CAST(round(CAST(records_processed AS DECIMAL(38,10))
                            / CAST(execution_time_seconds AS DECIMAL(38,10)), 2) AS DOUBLE)
            ELSE CAST(records_processed AS DOUBLE) END AS records_per_second
FROM audit_log
"""

RUN_SUCCESS_RATES_SQL = """
SELECT pipeline_name, count(*) AS total_runs,
       count(*) FILTER (WHERE status = 'SUCCESS') AS successful_runs,
       count(*) FILTER (WHERE status = 'FAILED') AS failed_runs,
       CAST(round(CAST(count(*) FILTER (WHERE status = 'SUCCESS') AS DECIMAL(38,6)) * 100
                  / count(*), 2) AS DOUBLE) AS success_rate_pct,
       CAST(sum(records_processed) AS BIGINT) AS total_records_processed,
       max("timestamp") AS last_execution_utc
FROM audit_log GROUP BY pipeline_name ORDER BY last_execution_utc DESC
"""

RECENT_ERRORS_SQL = """
SELECT "timestamp", pipeline_name, step_name, error_message, execution_time_seconds, metadata
FROM audit_log
WHERE status = 'FAILED' OR (error_message IS NOT NULL AND error_message <> '')
ORDER BY "timestamp" DESC, pipeline_name NULLS FIRST, step_name NULLS FIRST,
         error_message NULLS FIRST, metadata NULLS FIRST
LIMIT 50
"""

INGESTION_STREAM_METRICS_SQL = """
SELECT step_name AS stream_name, CAST(sum(records_processed) AS BIGINT) AS total_records_ingested,
       round(avg(execution_time_seconds), 4) AS avg_duration_sec,
       max("timestamp") AS last_stream_sync_utc
FROM audit_log
WHERE "timestamp" >= (SELECT max("timestamp") FROM audit_log) - INTERVAL 24 HOURS
GROUP BY step_name
"""

INGESTION_VOLUME_TIMELINE_SQL = """
SELECT CAST("timestamp" AS DATE) AS execution_date, pipeline_name,
       CAST(sum(records_processed) AS BIGINT) AS daily_records_processed,
       round(avg(execution_time_seconds), 4) AS avg_execution_time_sec
FROM audit_log WHERE status = 'SUCCESS' GROUP BY ALL ORDER BY execution_date
"""
