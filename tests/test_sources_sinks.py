"""Round trips through files: rescued CSV lines, document exports, CSV
export and message encoding. All rows are made up for the tests."""

from __future__ import annotations

import datetime as dt
import json
import math
import os

from pyspark.sql import functions as F

from shelfline.jobs.documents import load_snapshot
from shelfline.operators import silver
from shelfline.schemas import POS_CSV_STRICT
from shelfline.session import work_path
from shelfline.sinks.files import export_csv, inventory_messages
from shelfline.sinks.versions import read_latest
from shelfline.sources.files import RESCUE_COLUMN, read_csv_rescued


def local(path: str) -> str:
    return path[len("file:"):] if path.startswith("file:") else path


def write_text(folder: str, name: str, text: str) -> None:
    os.makedirs(local(folder), exist_ok=True)
    with open(os.path.join(local(folder), name), "w", encoding="utf-8") as fh:
        fh.write(text)


def test_rescued_lines_keep_their_raw_text(spark):
    folder = work_path(spark, "rescue-test")
    write_text(folder, "pos.csv",
               "transaction_date,stock_date,product_id,customer_id,store_id,quantity\n"
               "1/1/2024,1/1/2024,1,2,3,4\n"
               "1/1/2024,1/1/2024,1,2,3, 2\n"
               "1/1/2024,1/1/2024,1,2,3,\n"
               "1/1/2024,1/1/2024,1,2,3,2.0\n"
               "1/1/2024,1/1/2024,1,2,3,two\n")
    rows = read_csv_rescued(spark, folder, POS_CSV_STRICT).select(
        "quantity", RESCUE_COLUMN, "product_id").collect()
    assert len(rows) == 5
    assert [r.quantity for r in rows[:3]] == [4, 2, None]
    assert [r[RESCUE_COLUMN] for r in rows[:3]] == [None, None, None]
    assert [r[RESCUE_COLUMN] for r in rows[3:]] == ["1/1/2024,1/1/2024,1,2,3,2.0",
                                                     "1/1/2024,1/1/2024,1,2,3,two"]


def test_document_numbers_unify_and_empty_export_is_skipped(spark):
    export = work_path(spark, "export-test")
    write_text(export, "part-0.json",
               '{"_id": "a", "product_id": 1, "product_retail_price": 2}\n'
               '{"_id": "b", "product_id": 2, "product_retail_price": 2.5}\n'
               '{"_id": "c", "product_id": null, "product_retail_price": NaN}\n')
    table = work_path(spark, "bronze-test")
    summary = load_snapshot(spark, export, table, "product_id", 7, "products").first()
    assert (summary.documents, summary.null_keys) == (3, 1)
    rows = {r._id: r for r in read_latest(spark, table).collect()}
    assert rows["a"].product_retail_price == 2.0 and rows["b"].product_retail_price == 2.5
    assert rows["c"].product_retail_price is None
    assert dict(read_latest(spark, table).dtypes)["product_id"] == "bigint"
    empty = work_path(spark, "export-empty")
    write_text(empty, "part-0.json", "")
    assert load_snapshot(spark, empty, table, "product_id", 8, "products").first().documents == 0
    assert read_latest(spark, table).count() == 3


def test_csv_export_round_trips_awkward_values(spark):
    rows = [("a,b", 1.1, dt.datetime(2024, 1, 2, 3, 4, 5, 123456)),
            ('say "hi"', math.nan, None), ("Ñandú \\ ok", None, dt.datetime(2024, 1, 1)),
            (None, 0.1 + 0.2, dt.datetime(2024, 1, 1)), ("", 1e-300, dt.datetime(2024, 1, 1))]
    df = spark.createDataFrame(rows, "t string, d double, ts timestamp")
    back = export_csv(df, work_path(spark, "export-csv-test"))

    def norm(r):
        return tuple("NaN" if isinstance(v, float) and math.isnan(v) else v for v in r)

    def key(r):
        return tuple(str(v) for v in r)
    assert sorted(map(norm, back.collect()), key=key) == sorted(map(norm, rows), key=key)


def test_encoded_inventory_messages_parse_back_to_their_rows(spark):
    readings = spark.createDataFrame(
        [("e1", "1", "9", 5, 20, True, dt.datetime(2024, 1, 2, 3, 4, 5), 0, 1),
         ("e2", None, "9", None, None, None, None, 0, 2)],
        "event_id string, store_id string, product_id string, stock_on_hand int, "
        "reorder_level int, restock_flag boolean, last_updated timestamp, partition int, "
        "offset bigint")
    messages = inventory_messages(readings).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.monotonically_increasing_id())
    back = silver.parse_inventory_events(messages).collect()
    got = sorted((r.event_id, r.store_id, r.stock_on_hand, r.last_updated) for r in back)
    assert got == [("e1", "1", 5, dt.datetime(2024, 1, 2, 3, 4, 5)), ("e2", None, None, None)]
    keys = [r.key for r in inventory_messages(readings).collect()]
    assert keys == [b"1-9", None]
    assert json.loads(inventory_messages(readings).first().value)["stock_level"] == 5


def test_encoded_orders_parse_back_to_their_fields(spark):
    from shelfline.sinks.files import order_messages

    orders = spark.createDataFrame(
        [("O1", "1/2/2024T03:04:05Z", "1/1/2024", "7", "9", "3", 2, 1.25,
          dt.datetime(2024, 1, 2, 3, 4, 6))],
        "order_id string, transaction_date string, stock_date string, product_id string, "
        "customer_id string, store_id string, quantity int, unit_price double, "
        "event_timestamp timestamp")
    encoded = order_messages(orders).withColumn("partition", F.lit(0)) \
        .withColumn("offset", F.lit(1).cast("bigint"))
    assert encoded.first().key == b"O1"
    back = silver.parse_order_events(encoded).drop("partition", "offset").collect()
    assert [tuple(r) for r in back] == [tuple(r) for r in orders.collect()]


def test_failed_audited_write_is_logged_and_raised(spark):
    import pytest

    from shelfline.sinks.audited import MAX_TRACE_CHARS, audited_write
    from shelfline.sinks.tables import ensure_audit_table, read_audit

    path = work_path(spark, "audit-fail-test")
    table = "audit_fail_" + path.rsplit("-", 1)[-1]
    ensure_audit_table(spark, table, path)
    df = spark.range(5)

    def broken(_):
        # A made-up failure with a long message, to see the trace cut.
        raise ValueError("boom " + "x" * 5000)

    with pytest.raises(ValueError):
        audited_write(df, broken, table, "medallion_run", "write_products", user="u@x.org")

    def ok(frame):
        frame.write.format("noop").mode("overwrite").save()

    assert audited_write(df, ok, table, "medallion_run", "write_products") == 5
    rows = sorted(read_audit(spark, table).collect(), key=lambda r: (r.timestamp, r.status))
    assert [r.status for r in rows] == ["STARTED", "FAILED", "STARTED", "SUCCESS"]
    failed = rows[1]
    assert failed.error_message.startswith("ValueError: boom")
    assert len(failed.error_message) == MAX_TRACE_CHARS
    assert json.loads(failed.metadata) == {"user": "u@x.org"}
    assert rows[3].records_processed == 5 and rows[3].error_message == ""
    assert json.loads(rows[3].metadata) == {"user": "system"}
