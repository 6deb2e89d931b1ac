"""Hand-built inputs for each rule of the lakehouse's semantics.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json

from pyspark.sql import functions as F

from shelfline.functions.dates import ORDER_DATE_FORMATS, first_timestamp, separated_like
from shelfline.functions.messages import json_object_check
from shelfline.operators import dashboards, gold, governance, history, quality, rejects, runlog, silver
from shelfline.schemas import AUDIT_LOG, MESSAGE_ENVELOPE

UTC = dt.timezone.utc


def ts(*args):
    return dt.datetime(*args)


def order_message(partition, offset, **fields):
    value = json.dumps(fields).encode() if fields else b"not json"
    return (b"k", value, "retail.orders", partition, offset, ts(2024, 1, 1), 0)


def messages(spark, rows):
    return spark.createDataFrame(rows, MESSAGE_ENVELOPE)


def products(spark, rows):
    return spark.createDataFrame(rows, "product_id string, product_name string, "
                                       "product_brand string, product_retail_price double")


# --- quality rules ------------------------------------------------------------

def test_rules_keep_passing_rows_and_count_failures(spark):
    df = spark.createDataFrame([(1,), (0,), (-1,), (None,)], "quantity int")
    kept = quality.expect_or_drop(df, ["valid_quantity"]).collect()
    assert [r.quantity for r in kept] == [1]
    m = quality.rule_metrics(df, "t", ["valid_quantity"]).first()
    assert (m.passed_records, m.failed_records, m.drop_rate_pct) == (1, 3, 75.0)


def test_nan_price_fails_the_price_rule(spark):
    df = spark.createDataFrame([("1", 2.0), ("2", float("nan")), ("3", 0.0), ("4", None)],
                               "product_id string, product_retail_price double")
    kept = quality.expect_or_drop(df, quality.TABLE_RULES["silver_products"]).collect()
    assert [r.product_id for r in kept] == ["1"]


# --- parsing and dates ----------------------------------------------------------

def test_unparseable_messages_are_dropped_and_mistyped_fields_nulled(spark):
    rows = [order_message(0, 1, order_id="A", quantity="3", unit_price=2.5),
            order_message(0, 2),
            (b"k", b'{"order_id": "B", "quantity": 4', "t", 0, 3, ts(2024, 1, 1), 0),
            (b"k", b"[1, 2]", "t", 0, 4, ts(2024, 1, 1), 0)]
    parsed = silver.parse_order_events(messages(spark, rows)).collect()
    assert [(r.order_id, r.quantity, r.unit_price) for r in parsed] == [("A", None, 2.5)]


def test_order_date_forms_then_event_time_then_load_time(spark):
    rows = [order_message(0, 1, transaction_date="2/3/2001T04:05:06Z"),
            order_message(0, 2, transaction_date="2/3/2001T04:05:06+02"),
            order_message(0, 3, transaction_date="junk", event_timestamp="2001-02-03T09:00:00Z"),
            order_message(0, 4, transaction_date="junk"),
            order_message(0, 5, transaction_date="2001-02-03")]
    load = F.lit("2030-01-01 00:00:00").cast("timestamp")
    got = {r.offset: r.order_date for r in silver.resolve_order_date(
        silver.parse_order_events(messages(spark, rows)), load).collect()}
    assert got == {1: ts(2001, 2, 3, 4, 5, 6), 2: ts(2001, 2, 3, 2, 5, 6),
                   3: ts(2001, 2, 3, 9), 4: ts(2030, 1, 1), 5: ts(2001, 2, 3)}


def test_pos_standardization(spark):
    pos = spark.createDataFrame(
        [("1/5/2023", "x", 7, None, 3, " 2"), ("2023-01-05", "x", 7, 9, 3, "2.0"),
         ("N/A", "x", 7, 9, 3, "two"), ("00/00/0000", None, None, 9, 3, None)],
        "transaction_date string, stock_date string, product_id bigint, customer_id bigint, "
        "store_id bigint, quantity string")
    got = silver.standardize_transactions(pos).collect()
    assert [r.quantity for r in got] == [2, None, None, None]
    assert [r.order_date for r in got] == [ts(2023, 1, 5), ts(2023, 1, 5), None, None]
    assert [r.order_id for r in got] == [None, "TXN-9-7-20230105", None, None]
    assert {r.order_channel for r in got} == {"POS_STORE"}


# --- joins ------------------------------------------------------------------------

def test_unknown_product_drops_order_but_keeps_pos_line(spark):
    catalog = products(spark, [("1", "A", "B", 10.0)])
    orders = messages(spark, [
        order_message(0, 1, order_id="O1", product_id="1", customer_id="5", quantity=2,
                      unit_price=9.0, transaction_date="2024-01-01"),
        order_message(0, 2, order_id="O2", product_id="2", customer_id="5", quantity=2,
                      unit_price=9.0, transaction_date="2024-01-01")])
    got = silver.silver_orders(orders, catalog, F.current_timestamp()).collect()
    assert [(r.order_id, r.total_amount, r.product_retail_price) for r in got] == [
        ("O1", 18.0, 10.0)]
    pos = spark.createDataFrame([("1/1/2024", None, 2, 5, 1, "3")],
                                "transaction_date string, stock_date string, product_id bigint, "
                                "customer_id bigint, store_id bigint, quantity string")
    line = silver.silver_transactions(pos, catalog, F.current_timestamp()).first()
    assert (line.unit_price, line.total_amount, line.product_id) == (None, 0.0, "2")


def test_pos_line_without_customer_counts_revenue_but_no_order(spark):
    sales = spark.createDataFrame(
        [(None, None, "1", "7", ts(2024, 1, 1), 2, 5.0, 10.0)],
        "order_id string, customer_id string, store_id string, product_id string, "
        "order_date timestamp, quantity int, unit_price double, total_amount double")
    row = gold.fact_sales(sales).first()
    assert (row.daily_revenue, row.order_count, row.total_units_sold) == (10.0, 0, 2)


# --- inventory ----------------------------------------------------------------------

def readings(spark, rows):
    return spark.createDataFrame(
        rows, "event_id string, store_id string, product_id string, stock_on_hand int, "
              "reorder_level int, restock_flag boolean, last_updated timestamp, "
              "partition int, offset bigint")


def test_summed_stock_and_latest_reading_alert(spark):
    inv = readings(spark, [("e1", "1", "9", 50, 20, False, ts(2024, 1, 1), 0, 1),
                           ("e2", "1", "9", 10, 20, False, ts(2024, 1, 2), 0, 2)])
    fact = gold.fact_inventory(inv).first()
    assert (fact.current_stock, fact.is_low_stock) == (60, False)
    alerts = dashboards.low_inventory_alerts(inv).collect()
    assert [(a.stock_on_hand, a.last_updated) for a in alerts] == [(10, ts(2024, 1, 2))]


def test_old_low_reading_never_alerts(spark):
    inv = readings(spark, [("e1", "1", "9", 10, 20, False, ts(2024, 1, 1), 0, 1),
                           ("e2", "1", "9", 50, 20, False, ts(2024, 1, 2), 0, 2)])
    assert dashboards.low_inventory_alerts(inv).count() == 0


# --- history ------------------------------------------------------------------------

DOC = "_id string, snapshot_no int, product_id bigint, product_sku string, " \
      "product_name string, product_brand string, product_retail_price double, " \
      "product_cost double, product_weight double, recyclable boolean"


def doc(snap, pid, price=1.0, name="n", brand="b", _id="a"):
    return (_id, snap, pid, "sku", name, brand, price, 0.5, 1.0, True)


def versions(df):
    return sorted((r.product_id, r["__START_AT"], r["__END_AT"], r.product_retail_price,
                   r.product_name) for r in df.collect())


def test_snapshot_history_rules(spark):
    docs = spark.createDataFrame([
        doc(1, 1, 1.0), doc(2, 1, 2.0), doc(3, 1, 2.0, name="renamed"),      # tracked, untracked
        doc(1, 2, brand=None), doc(2, 2, brand="x"),                         # NULL to a value
        doc(1, 3), doc(3, 3),                                                # removal and return
        doc(3, 4, 5.0, _id="a"), doc(3, 4, 6.0, _id="b"),                    # duplicate key
        doc(2, None)], DOC)                                                  # NULL key
    got = versions(history.scd2_from_snapshots(docs, "product_id", history.PRODUCT_TRACKED,
                                               history.PRODUCT_COLUMNS))
    assert got == [("1", 1, 2, 1.0, "n"), ("1", 2, None, 2.0, "renamed"),
                   ("2", 1, 2, 1.0, "n"), ("2", 2, 3, 1.0, "n"),
                   ("3", 1, 2, 1.0, "n"), ("3", 3, None, 1.0, "n"),
                   ("4", 3, None, 6.0, "n")]


def test_incremental_snapshots_equal_rebuild_and_replay_changes_nothing(spark):
    docs = spark.createDataFrame([
        doc(1, 1, 1.0), doc(2, 1, 2.0), doc(3, 1, 2.0, name="renamed"),
        doc(1, 2), doc(3, 2), doc(2, 5), doc(3, 5, 3.0)], DOC)
    key, tracked, cols = "product_id", history.PRODUCT_TRACKED, history.PRODUCT_COLUMNS
    rebuilt = versions(history.scd2_from_snapshots(docs, key, tracked, cols))
    hist = history.scd2_from_snapshots(docs.where("snapshot_no = 1"), key, tracked, cols)
    for n in (2, 3, 3):
        hist = history.apply_snapshot(hist, docs.where(f"snapshot_no = {n}"), n, key, tracked,
                                      cols)
        hist = spark.createDataFrame(hist.collect(), hist.schema)
    assert versions(hist) == rebuilt


def test_change_stream_history_places_late_lines_in_sequence(spark):
    lines = spark.createDataFrame([
        (1, 1, "A", "t", "c", "s", "p", ts(2024, 1, 1), 1),
        (1, 1, "A", "t2", "c", "s", "p", ts(2024, 1, 3), 1),
        (1, 1, "A", "t", "c", "s", "p", ts(2024, 1, 3), 2),
        (1, 1, "B", "t", "c", "s", "p", ts(2024, 1, 2), 1),
        (None, 1, "Z", "t", "c", "s", "p", ts(2024, 1, 2), 3)],
        "store_id bigint, region_id bigint, store_name string, store_type string, "
        "store_city string, store_state string, store_phone string, "
        "file_arrived_at timestamp, line_no int")
    got = sorted((r.store_name, r["__START_AT"], r["__END_AT"]) for r in history.scd2_from_changes(
        lines, "store_id", "file_arrived_at", "line_no", history.STORE_TRACKED,
        history.STORE_COLUMNS).collect())
    assert got == [("A", ts(2024, 1, 1), ts(2024, 1, 2)), ("A", ts(2024, 1, 3), None),
                   ("B", ts(2024, 1, 2), ts(2024, 1, 3))]


# --- dashboards ----------------------------------------------------------------------

FACT = "store_id string, product_id string, customer_id string, order_date date, " \
       "daily_revenue double, total_units_sold bigint, order_count bigint, avg_unit_price double"


def test_profit_margin_with_missing_cost_and_missing_product(spark):
    sales = spark.createDataFrame([("1", "p", "c", dt.date(2024, 1, 1), 100.0, 10, 1, 10.0),
                                   ("1", "q", "c", dt.date(2024, 1, 1), 50.0, 5, 1, 10.0)], FACT)
    dims = spark.createDataFrame([("p", None, 10.0)],
                                 "product_id string, product_cost double, "
                                 "product_retail_price double")
    row = dashboards.profit_margin(sales, dims).first()
    assert (row.total_revenue, row.total_profit, row.profit_margin_pct) == (150.0, 40.0, 26.67)


def test_growth_needs_the_same_month_a_year_before(spark):
    sales = spark.createDataFrame([
        ("1", "p", "c", dt.date(1997, 1, 5), 10.0, 1, 1, 1.0),
        ("1", "p", "c", dt.date(1999, 1, 5), 20.0, 1, 1, 1.0),
        ("1", "p", "c", dt.date(2000, 2, 5), 0.0, 1, 1, 1.0),
        ("1", "p", "c", dt.date(2001, 2, 5), 5.0, 1, 1, 1.0),
        ("1", "p", "c", None, 7.0, 1, 1, 1.0)], FACT)
    got = [(r.current_year, r.month_name, r.prior_year_revenue, r.yoy_growth_pct)
           for r in dashboards.yoy_revenue_growth(sales).collect()]
    assert got == [(2001, "Feb", 0.0, None), (2000, "Feb", None, None),
                   (1999, "Jan", None, None), (1997, "Jan", None, None),
                   (None, None, None, None)]


def test_tied_stores_share_a_rank(spark):
    sales = spark.createDataFrame([("1", "p", "c", dt.date(2024, 1, 1), 10.0, 1, 1, 1.0),
                                   ("2", "p", "c", dt.date(2024, 1, 1), 10.0, 1, 1, 1.0),
                                   ("3", "p", "c", dt.date(2024, 1, 1), 5.0, 1, 1, 1.0)], FACT)
    stores = spark.createDataFrame([("1", "A", "x"), ("2", "B", "x"), ("3", "C", "x")],
                                   "store_id string, store_name string, store_city string")
    got = [(r.store_name, r.regional_rank) for r in dashboards.top_stores(sales, stores).collect()]
    assert got == [("A", 1), ("B", 1), ("C", 3)]


# --- run log -----------------------------------------------------------------------

def audit_rows(spark, rows):
    full = [(t, "prod", p, s, st, n, secs, err, meta) for t, p, s, st, n, secs, err, meta in rows]
    return spark.createDataFrame(full, AUDIT_LOG)


def test_success_rates_count_started_rows_but_health_does_not(spark):
    audit = audit_rows(spark, [(ts(2024, 1, 1), "p", "s", "STARTED", 0, 0.0, "", None),
                               (ts(2024, 1, 1, 0, 1), "p", "s", "SUCCESS", 5, 2.0, "", None)])
    assert runlog.success_rates(audit).first().success_rate_pct == 50.0
    assert runlog.health_summary(audit).first().success_rate_pct == 100.0


def test_empty_error_message_is_no_error(spark):
    audit = audit_rows(spark, [(ts(2024, 1, 1), "p", "s", "SUCCESS", 5, 2.0, "", None),
                               (ts(2024, 1, 2), "p", "s", "WARNING", 5, 2.0, "boom", None)])
    assert [r.error_message for r in runlog.recent_errors(audit).collect()] == ["boom"]


def flow_events(spark, rows):
    return spark.createDataFrame(
        [(f"e{i}", t, "flow_progress", msg, ("pipe", "u1", "env.silver.t1"), details)
         for i, (t, msg, details) in enumerate(rows)],
        "event_id string, timestamp timestamp, event_type string, message string, "
        "origin struct<pipeline_id string, update_id string, flow_name string>, details string")


def test_flow_summary_takes_greatest_rows_and_failed_mentions(spark):
    events = flow_events(spark, [
        (ts(2024, 1, 1, 0, 0, 0), "running",
         '{"flow_progress": {"status": "RUNNING", "metrics": {"num_output_rows": 5}}}'),
        (ts(2024, 1, 1, 0, 0, 1, 500000), "done after 1 Failed attempt",
         '{"flow_progress": {"status": "COMPLETED", "metrics": {"num_output_rows": 7}, '
         '"data_quality": {"expectations": {"name": "r"}}}}')])
    row = runlog.flow_event_summary(events).first()
    assert (row.status, row.records_processed, row.execution_time_seconds, row.step_name) == (
        "FAILED", 7, 1.5, "t1")
    record = runlog.to_audit_records(
        runlog.new_flow_records(runlog.flow_event_summary(events),
                                audit_rows(spark, [])
                                .where("false"), "pipe"), "pipe").first()
    meta = json.loads(record.metadata)
    assert meta["expectations_summary"] == [{"name": "r"}]
    assert record.error_message == "done after 1 Failed attempt"


def test_logged_flows_are_not_logged_again(spark):
    events = flow_events(spark, [(ts(2024, 1, 1), "ok",
                                  '{"flow_progress": {"status": "COMPLETED"}}')])
    first = runlog.to_audit_records(runlog.new_flow_records(
        runlog.flow_event_summary(events), audit_rows(spark, []), "pipe"), "pipe")
    logged = spark.createDataFrame(first.collect(), AUDIT_LOG)
    again = runlog.new_flow_records(runlog.flow_event_summary(events), logged, "pipe")
    assert first.count() == 1 and again.count() == 0


# --- governance --------------------------------------------------------------------

def test_row_filter_for_admin_manager_and_unmapped_user(spark):
    sales = spark.createDataFrame([("1", "p", "c", dt.date(2024, 1, 1), 1.0, 1, 1, 1.0),
                                   ("2", "p", "c", dt.date(2024, 1, 1), 1.0, 1, 1, 1.0),
                                   ("3", "p", "c", dt.date(2024, 1, 1), 1.0, 1, 1, 1.0)], FACT)
    stores = spark.createDataFrame([("1", "10"), ("2", "20"), ("3", None)],
                                   "store_id string, region_id string")
    regions = spark.createDataFrame([(10, "North "), (20, "South")],
                                    "region_id bigint, sales_region string")
    mapping = spark.createDataFrame([("m@x.org", "North")], "user_email string, mapped_region string")

    def ids(user, groups=None):
        rows = governance.filter_rows(sales, stores, regions, mapping, user, groups).collect()
        return sorted(r.store_id for r in rows)

    assert ids("m@x.org") == ["1"]
    assert ids("nobody@x.org") == []
    assert ids("nobody@x.org", ["admins"]) == ["1", "2", "3"]


def test_pii_mask_follows_column_tags(spark):
    df = governance.tag_columns(spark.createDataFrame(
        [("1", "a@x.org", None, "Town")],
        "customer_id string, customer_email string, customer_phone string, customer_city string"))
    masked = governance.mask_columns(df).first()
    assert (masked.customer_email, masked.customer_phone, masked.customer_city) == (
        governance.PII_MASK, governance.PII_MASK, "Town")
    assert governance.mask_columns(df, ["compliance"]).first().customer_email == "a@x.org"


def test_user_scope_lists_regions_or_admin(spark):
    mapping = spark.createDataFrame(
        [("a@x.org", "North"), ("a@x.org", "South"), ("b@x.org", None), ("A@x.org", "East")],
        "user_email string, mapped_region string")
    users = spark.createDataFrame([("a@x.org",), ("b@x.org",), ("c@x.org",)], "user string")
    got = sorted(tuple(r) for r in governance.user_scope(mapping, users).collect())
    assert got == [("a@x.org", "North"), ("a@x.org", "South"),
                   ("b@x.org", governance.ADMIN_SCOPE), ("c@x.org", governance.ADMIN_SCOPE)]


def test_dates_are_only_parsed_by_patterns_with_their_separators(spark):
    texts = spark.createDataFrame([("1/2/2025T03:04:05Z",), ("2025-01-02t03:04:05z",), ("1/2/2025T05:04:05+02",), ("2025-01-02",), ("pending",)], "text string")
    tried = texts.select(*(separated_like(F.col("text"), fmt).cast("int") for fmt in ORDER_DATE_FORMATS)).collect()
    assert [tuple(row) for row in tried] == [(1, 1, 0, 0), (0, 0, 1, 1), (0, 1, 0, 0), (0, 0, 0, 0), (0, 0, 0, 0)]
    parsed = texts.select(first_timestamp(F.col("text"), ORDER_DATE_FORMATS).cast("string")).collect()
    assert [row[0] for row in parsed] == ["2025-01-02 03:04:05"] * 3 + [None] * 2


def test_only_one_json_object_is_a_readable_message(spark):
    # Made up for the test, the malformed ones too.
    texts = {'{}': True, ' {"a": {"b": [1]}}\n': True, '[{}]': False, '{"a": 1},{"b": 2}': False, '{"a": 1} x}': False, '"{}"': False,
             '{"a": 1': False, '1': False, '': False, '{"a": }': False}
    found = spark.createDataFrame([(text,) for text in texts], "text string").select("text", json_object_check(F.col("text")).alias("ok"))
    assert {row.text: row.ok for row in found.collect()} == texts


def test_ids_are_only_made_for_rejected_lines(spark):
    made = spark.sparkContext.accumulator(0)

    @F.udf("string")
    def record_id(quantity):
        made.add(1)
        return quantity

    lines = spark.range(100).selectExpr("'1/1/2025' AS transaction_date", "'1/1/2025' AS stock_date", "id AS product_id", "id AS customer_id",
                                        "id AS store_id", "if(id < 3, string(-id), '1') AS quantity")
    assert len(rejects.rejected_transactions(lines, record_id("quantity")).collect()) == 3
    assert made.value == 3
