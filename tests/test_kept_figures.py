"""Figures that are kept over many runs: stock totals, orders per minute and daily sales summaries."""

from __future__ import annotations

import datetime as dt
import json
import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import functions as F

from shelfline.jobs.customer_reach import summarize_sales
from shelfline.jobs.stock_fact import update_stock_totals
from shelfline.operators import gold, stock
from shelfline.operators.reach import daily_summaries, reach_between, reach_by_period
from shelfline.operators.silver import PRODUCT_SCHEMA
from shelfline.plans import followed, retail
from shelfline.schemas import MESSAGE_ENVELOPE
from shelfline.session import work_path
from shelfline.streaming.sinks import table_stream
from shelfline.streaming.velocity import follow_velocity, late_messages, message_counts, read_velocity
from tests.oracle import diff_rows, duckdb_over, rows_of_duckdb, rows_of_spark

SALES_SCHEMA = "customer_id string, order_date timestamp, total_amount double"


def test_stock_totals_of_several_runs_give_both_facts(spark, odd):
    readings = retail.silver_inventory(spark, odd)
    path, totals = work_path(spark, "readings"), work_path(spark, "totals")
    states = []
    for run in range(3):
        readings.where(F.pmod(F.hash("offset"), F.lit(3)) == run).write.mode("append").parquet(path)
        states.append(update_stock_totals(spark, path, readings.schema, totals))
    assert not diff_rows(rows_of_spark(stock.summed_fact(states[-1])), rows_of_spark(gold.fact_inventory(readings)))
    assert not diff_rows(rows_of_spark(stock.latest_fact(states[-1])), rows_of_spark(gold.fact_inventory_latest(readings)))
    moved = stock.moved_stock(states[1], states[2])
    assert moved.agg(F.sum("readings_added")).first()[0] == readings.where(F.pmod(F.hash("offset"), F.lit(3)) == 2).count() > 0
    again = update_stock_totals(spark, path, readings.schema, totals)
    assert again.inputFiles() == states[-1].inputFiles() and stock.moved_stock(states[-1], again).count() == 0


@pytest.mark.parametrize("data", ["small", "odd"])
def test_orders_per_minute_equal_reference_sql(spark, request, data):
    root = request.getfixturevalue(data)
    columns, want = rows_of_duckdb(duckdb_over(root), followed.LIVE_ORDER_VELOCITY_SQL)
    found = followed.live_order_velocity(spark, root)
    assert found.columns == columns and want
    assert not diff_rows(rows_of_spark(found), want)


def test_final_minutes_never_change_and_repeats_count_once(spark):
    """Messages made up for the test arrive over four runs; some are repeats, some come a day late."""
    rng, start = random.Random(5), dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc)
    products = spark.createDataFrame([("p", "7", None, None, None, 2.0, None, None, None)], PRODUCT_SCHEMA)
    arrivals, seen, minutes, late, repeated = [], set(), {}, 0, 0
    for offset in range(240):
        at = start + dt.timedelta(minutes=30 * offset)
        ordered = at.replace(second=0) - dt.timedelta(minutes=30 * rng.choice([0, 1, 2, 60]))
        order = rng.choice([None, "a", "b"])
        value = json.dumps({"order_id": order, "transaction_date": ordered.strftime("%Y-%m-%dT%H:%M:%SZ"), "product_id": "7",
                            "customer_id": "1", "store_id": "1", "quantity": 1 + offset % 3, "unit_price": 2.0})
        arrivals.append((offset, at, value))
        if at - ordered > dt.timedelta(hours=24):
            late += 1
        elif order and (order, ordered) in seen:
            repeated += 1
        else:
            seen.add((order, ordered))
            orders, units = minutes.get(ordered.replace(tzinfo=None), (0, 0))
            minutes[ordered.replace(tzinfo=None)] = orders + 1, units + 1 + offset % 3
    topic, path, final = work_path(spark, "topic"), work_path(spark, "velocity"), set()
    for run in range(4):
        rows = spark.createDataFrame(arrivals[60 * run:60 * run + 60], "offset long, timestamp timestamp, value string")
        rows = rows.withColumns({"value": F.col("value").cast("binary"), "partition": F.lit(0)})
        rows.select(*(F.col(field.name) if field.name in rows.columns else F.lit(None).cast(field.dataType).alias(field.name)
                      for field in MESSAGE_ENVELOPE)).write.mode("append").parquet(topic)
        follow_velocity(table_stream(spark, topic, MESSAGE_ENVELOPE), products, path).awaitTermination()
        found = rows_of_spark(read_velocity(spark, path))
        assert final <= {row for row in found if row[3]}
        final = {row for row in found if row[3]}
    assert {row[0]: row[1:3] for row in found} == minutes and len(found) == len(minutes)
    assert 0 < len(final) < len(found)
    assert tuple(message_counts(spark, path).first()) == (240, late, repeated) and late and repeated
    assert late_messages(spark, path).count() == late


def _check_reach(row, customers: set, amounts: list[float]) -> None:
    assert abs(row.customers - len(customers)) <= max(1, 0.05 * len(customers))
    amounts = sorted(amounts)
    for share, value in ((0.25, row.amount_p25), (0.5, row.amount_p50), (0.75, row.amount_p75)):
        if not amounts:
            assert value is None
            continue
        smaller, not_greater = bisect_left(amounts, value), bisect_right(amounts, value)
        assert not_greater > smaller
        assert smaller <= (share + 0.01) * len(amounts) and len(amounts) - not_greater <= (1.01 - share) * len(amounts)


@pytest.mark.parametrize("data", ["small", "odd"])
def test_reach_is_near_the_exact_figures(spark, request, data):
    root = request.getfixturevalue(data)
    sales = [row for row in retail.union_sales_channels(spark, root).select("customer_id", "order_date", "total_amount").collect()
             if row.order_date]
    months = {"month": lambda day: day.month, "quarter": lambda day: (day.month - 1) // 3 * 3 + 1, "year": lambda day: 1}
    exact: dict = {}
    for row in sales:
        for period, first in months.items():
            exact.setdefault((period, dt.date(row.order_date.year, first(row.order_date), 1)), []).append(row)
    found = followed.customer_reach_by_period(spark, root).collect()
    assert {(row.period, row.period_start): row.sales_rows for row in found} == {key: len(rows) for key, rows in exact.items()}
    for row in found:
        rows = exact[row.period, row.period_start]
        _check_reach(row, {sale.customer_id for sale in rows} - {None}, [sale.total_amount for sale in rows if sale.total_amount is not None])


def test_late_sales_add_to_their_day_alone(spark):
    """Sales over three runs; the last one brings a sale of the first day, and sales with neither customer nor amount."""
    path, summaries = work_path(spark, "sales"), work_path(spark, "summaries")
    day = dt.datetime(2025, 3, 1)
    runs = [[(str(i % 4000), day, float(i)) for i in range(20_000)],
            [(str(i), day + dt.timedelta(days=1), 5.0) for i in range(3000)],
            [("new", day, 1.0), (None, dt.datetime(2024, 1, 1), None), ("x", None, 3.0)]]
    for rows in runs:
        spark.createDataFrame(rows, SALES_SCHEMA).write.mode("append").parquet(path)
        found = summarize_sales(table_stream(spark, path, SALES_SCHEMA), summaries)
    assert {(row.day.isoformat(), row.sales_rows) for row in found.collect()} == {
        ("2025-03-01", 20_000), ("2025-03-02", 3000), ("2025-03-01", 1), ("2024-01-01", 1)}
    first = reach_between(found, day.date(), day.date()).first()
    assert first.sales_rows == 20_001
    _check_reach(first, {str(i) for i in range(4000)} | {"new"}, [float(i) for i in range(20_000)] + [1.0])
    empty = reach_by_period(found).where("period = 'year' AND period_start = '2024-01-01'").first()
    assert (empty.customers, empty.amount_p50) == (0, None)
    assert reach_by_period(daily_summaries(spark.createDataFrame([], SALES_SCHEMA))).count() == 0
    assert summarize_sales(table_stream(spark, path, SALES_SCHEMA), summaries).count() == 4
