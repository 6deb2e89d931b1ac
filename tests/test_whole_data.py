"""Nothing drops out: odd messages, large and fine amounts, long ids, failed writes."""

from __future__ import annotations

import json

import pytest
from pyspark.sql import functions as F

from shelfline.functions.columns import money_sum
from shelfline.operators import silver
from shelfline.operators.dashboards import order_velocity_approx
from shelfline.operators.dated import topic_partition_health
from shelfline.schemas import AUDIT_LOG, PRODUCT_DOCUMENT
from shelfline.session import work_path
from shelfline.sinks.tables import append_audit, ensure_audit_table, write_table
from shelfline.sinks.versions import read_latest, versions, write_version
from shelfline.sources.files import read_documents
from shelfline.streaming.sinks import StreamTotals, append_stream, read_new_rows, start_append, table_stream


def messages(spark, values):
    rows = [(value.encode(), 0, i) for i, value in enumerate(values)]
    return spark.createDataFrame(rows, "value binary, partition int, offset long")


def test_only_single_json_objects_are_messages(spark):
    order = json.dumps({"order_id": "1", "event_timestamp": "2024-05-01T10:00:00Z"})
    kept = [order, order + "\n", "\t" + order + " \r\n", "{}"]
    dropped = [order + " junk }", order + order, order + "," + order, f"[{order}]", order + "]", "1", "", '"a"', order[:-1]]
    rows = silver.parse_order_events(messages(spark, kept + dropped)).collect()
    assert sorted(row.offset for row in rows) == list(range(len(kept)))


def test_event_times_are_iso_text(spark):
    values = [json.dumps({"event_timestamp": value}) for value in ("2024-05-01T10:00:00Z", 1714557600, 2024, "soon", None)]
    times = {row.offset: row.event_timestamp for row in silver.parse_order_events(messages(spark, values)).collect()}
    assert times[0].hour == 10 and not any(times[i] for i in range(1, 5))


def test_topic_health(spark):
    rows = [(b"k", b'{"event_timestamp": "2024-05-01T10:00:00Z"}', 0), (b"k", b'{"event_timestamp": "2024-05-01T10:00:00Z"}', 4),
            (None, b"{cut", 5), (None, None, 6), (None, None, 7)]
    frame = spark.createDataFrame(rows, "key binary, value binary, offset long").selectExpr(
        "*", "'orders' AS topic", "1 AS partition", "timestamp'2024-05-01 10:00:00Z' + make_interval(0,0,0,0,0,0,offset) AS timestamp")
    row = topic_partition_health(frame).first().asDict()
    del row["newest_message_at"]
    assert list(row.values()) == ["orders", 1, 5, 0, 7, 3, 3, 2, 4.0]


def test_large_and_fine_amounts_stay_in_sums(spark):
    frame = spark.createDataFrame([(1e15,), (5.0,), (0.00125,), (0.00125,), (float("nan"),), (None,)], "amount double")
    assert str(frame.agg(money_sum("amount")).first()[0]) == "1000000000000005.0025000000"


def test_long_ids_keep_their_digits(spark):
    path = work_path(spark, "export")
    lines = [f'{{"_id": "a", "product_id": {number}}}' for number in ("1234567890123456789", "1234567890123456790", "7.0")]
    spark.createDataFrame([(line,) for line in lines], "value string").write.text(path)
    rows = read_documents(spark, path, ("product_id",), PRODUCT_DOCUMENT).collect()
    assert {row.product_id for row in rows} == {1234567890123456789, 1234567890123456790, 7}


def test_failed_write_can_be_repeated(spark):
    path = work_path(spark, "versions")
    write_version(spark.range(2), path, 1)
    with pytest.raises(Exception):
        write_version(spark.range(3).select(F.raise_error(F.lit("lost")).cast("long").alias("id")), path, 2)
    assert versions(spark, path) == [1]
    assert write_version(spark.range(3), path, 2) == write_version(spark.range(9), path, 2)
    assert read_latest(spark, path).count() == 3


def test_replaced_table_takes_new_columns(spark):
    path = work_path(spark, "replaced")
    write_table(spark.range(2), "replaced_columns", path)
    table = write_table(spark.range(3).withColumn("more", F.lit(1)), "replaced_columns", path, comment="c")
    assert table.columns == ["id", "more"] and table.count() == 3


def test_audit_rows_are_seen_from_a_new_catalog(spark):
    path = work_path(spark, "audit")
    ensure_audit_table(spark, "audit_before", path)
    row = spark.createDataFrame([(1, "prod", "p", "s", "SUCCESS", 1)],
                                "at int, environment string, pipeline_name string, step_name string, status string, n long")
    append_audit(row.select(F.current_timestamp().alias("timestamp"), "environment", "pipeline_name", "step_name", "status",
                            F.col("n").alias("records_processed"), F.lit(0.0).alias("execution_time_seconds"),
                            F.lit("").alias("error_message"), F.lit("{}").alias("metadata")), "audit_before")
    ensure_audit_table(spark, "audit_after", path)
    assert spark.table("audit_after").count() == 1
    assert set(spark.table("audit_after").columns) == set(AUDIT_LOG.names)


def test_drain_counts_every_batch(spark):
    source, target = work_path(spark, "many-files"), work_path(spark, "drained")
    spark.range(120).repartition(120).write.option("maxRecordsPerFile", 1).parquet(source)
    run = append_stream(table_stream(spark, source, max_files_per_trigger=1), target)
    assert (run.rows, run.batches > 100) == (120, True)


def test_running_stream_is_counted_without_keeping_its_progress(spark):
    source, target, totals = work_path(spark, "source"), work_path(spark, "target"), StreamTotals()
    spark.range(60).repartition(12).write.parquet(source)
    spark.streams.addListener(totals)
    query = start_append(table_stream(spark, source, max_files_per_trigger=1).observe("seen", F.count("*").alias("rows")), target,
                         available_now=False, processing_time="0 seconds")
    query.processAllAvailable()
    query.stop()
    run = totals.of(query)
    spark.streams.removeListener(totals)
    assert (run.rows, run.batches, run.observed["seen"]["rows"]) == (60, 12, 60)
    assert spark.conf.get("spark.sql.streaming.numRecentProgressUpdates") == "100"


def test_incremental_read_returns_only_new_rows(spark):
    source, checkpoint, out = (work_path(spark, name) for name in ("grown", "position", "read"))
    counts = []
    for rows in (3, 2, 0):
        if rows:
            spark.range(rows).write.mode("append").parquet(source)
        counts.append(read_new_rows(spark, source, checkpoint, out).count())
    assert counts == [3, 2, 0]


def test_approximate_velocity_in_busy_minutes(spark):
    orders = spark.range(300_000).select(
        F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") % 100 * 60).alias("order_date"),
        F.floor(F.col("id") / 100).cast("string").alias("order_id"), F.lit(1).alias("quantity"))
    rows = order_velocity_approx(orders).collect()
    assert len(rows) == 100
    assert all(abs(row.orders_per_minute_approx - 3000) <= 150 and row.units_per_minute == 3000 for row in rows)
