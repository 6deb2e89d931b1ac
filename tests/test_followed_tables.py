"""Tables that follow streams: quarantine, low-stock episodes and recovered orders."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from shelfline.jobs.late_orders import recover_orders
from shelfline.jobs.quarantine import quarantine_stream, read_quarantine
from shelfline.operators import gold, rejects, silver
from shelfline.operators.backfill import late_product_orders
from shelfline.operators.episodes import low_stock_episodes
from shelfline.plans import followed, retail
from shelfline.schemas import POS_CSV
from shelfline.session import work_path
from shelfline.sources.raw import read_raw
from shelfline.streaming.episodes import follow_low_stock
from shelfline.streaming.landing import BRONZE_MESSAGES, bronze_csv_schema, ingest_csv_folder
from shelfline.streaming.sinks import table_stream
from tests.oracle import diff_rows, duckdb_over, rows_of_duckdb, rows_of_spark

CASES = {
    "rejected_record_quarantine": (lambda *at: followed.rejected_record_quarantine(*at).select("source", "record_id", "reason"),
                                   followed.REJECTED_RECORDS_SQL),
    "stock_alert_episodes": (followed.stock_alert_episodes, followed.STOCK_ALERT_EPISODES_SQL),
    "late_product_order_backfill": (followed.late_product_order_backfill, followed.LATE_PRODUCT_ORDERS_SQL),
}


@pytest.mark.parametrize("data", ["small", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_result_equals_reference_sql(spark, request, data, name):
    root, (plan, sql) = request.getfixturevalue(data), CASES[name]
    columns, want = rows_of_duckdb(duckdb_over(root), sql)
    found = plan(spark, root)
    assert found.columns == columns and want
    assert not diff_rows(rows_of_spark(found), want)


def test_open_episodes_are_the_low_stock_alerts(spark, small):
    pairs = [tuple(row) for row in followed.stock_alert_episodes(spark, small).where("is_open").select("store_id", "product_id").collect()]
    alerts = [tuple(row) for row in retail.low_inventory_alerts(spark, small).select("store_id", "product_id").collect()]
    assert sorted(pairs, key=str) == sorted(alerts, key=str)


def test_late_readings_correct_earlier_episodes(spark):
    """Readings in random order over several runs end as if they had come in order."""
    schema = ("event_id string, store_id string, product_id string, stock_on_hand int, reorder_level int, restock_flag boolean, "
              "last_updated timestamp, partition int, offset long")
    rng = random.Random(2)
    rows = spark.createDataFrame([(f"e{i}", rng.choice(["1", "2", None]), "7", rng.randrange(10), 4, rng.choice([None, False]), None, 0, i)
                                  for i in range(200)], schema).withColumn(
        "last_updated", F.timestamp_seconds(F.lit(1_700_000_000) + F.pmod(F.xxhash64("event_id"), F.lit(30)) * 20_000)).checkpoint()
    path, episodes = work_path(spark, "readings"), work_path(spark, "episodes")
    for run in range(3):
        rows.where(F.pmod(F.hash("event_id"), F.lit(3)) == run).write.mode("append").parquet(path)
        found = follow_low_stock(spark, path, rows.schema, episodes)
    assert not diff_rows(rows_of_spark(found), rows_of_spark(low_stock_episodes(rows)))
    again = follow_low_stock(spark, path, rows.schema, episodes)
    assert again.inputFiles() == found.inputFiles()


def test_malformed_lines_keep_their_text_and_are_quarantined_once(spark):
    """A landed file, made up for the test, whose second product id is no number."""
    landing, bronze, quarantine = (work_path(spark, name) for name in ("landing", "bronze", "quarantine"))
    lines = ["1/2/2024,,7,5,1,2", "1/2/2024,,A12,5,1,2", "1/2/2024,,A12,5,1,2", "1/2/2024,,8,5,1,0"]
    header = ",".join(POS_CSV.fieldNames())
    for run in range(3):
        spark.createDataFrame([("\n".join([header, *lines[:4 - run]]),)], "value string").write.mode("append").text(landing)
        for _ in range(2):
            ingest_csv_folder(spark, landing, POS_CSV, bronze)
            identity = rejects.line_content_id("_source_file_name", [*POS_CSV.fieldNames(), "_rescued_data"])
            quarantine_stream(table_stream(spark, bronze, bronze_csv_schema("transactions")),
                              lambda rows: rejects.rejected_transactions(rows, identity), quarantine, "transactions")
    found = read_quarantine(spark, quarantine).collect()
    assert sorted(row.reason for row in found) == ["valid_product_id"] * 3 + ["valid_quantity"]
    assert {row.raw_record for row in found if row.reason == "valid_product_id"} == {lines[1]}


def test_recovered_orders_reach_the_sales_fact_once(spark, small):
    messages, products = read_raw(spark, small, "order_topic"), retail.silver_products(spark, small)
    late = late_product_orders(messages, read_raw(spark, small, "product_documents"))
    lake = work_path(spark, "recovery")
    paths = followed.SilverPaths(*(f"{lake}/{name}" for name in followed.SilverPaths.__dataclass_fields__))
    retail.silver_transactions(spark, small).write.parquet(paths.silver_transactions)
    in_time = messages.join(late.select("partition", "offset"), ["partition", "offset"], "left_anti")
    silver.silver_orders(in_time, products, F.col("timestamp")).write.parquet(paths.silver_orders)
    assert recover_orders(spark, late, messages, products, paths, f"{lake}/fact").count() == late.count() > 0
    assert recover_orders(spark, late, messages, products, paths, f"{lake}/fact").count() == 0
    from shelfline.jobs.sales_fact import read_sales_fact

    whole = gold.fact_sales(gold.union_channels(retail.silver_transactions(spark, small),
                                                silver.silver_orders(messages, products, F.col("timestamp"))))
    assert not diff_rows(rows_of_spark(read_sales_fact(spark, f"{lake}/fact")), rows_of_spark(whole))


def test_only_rejected_messages_have_their_text_put_together(spark):
    """The text for the quarantine is built after the rules have judged a message, not for every message."""
    plan = rejects.rejected_inventory(spark.createDataFrame([], BRONZE_MESSAGES))._jdf.queryExecution().analyzed().toString()
    assert plan.index("hex(value") < plan.index("from_json")
