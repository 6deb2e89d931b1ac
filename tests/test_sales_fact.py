"""The monthly sales fact and the counters of refresh runs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from shelfline.jobs.sales_fact import month_folders, monthly_fact, read_sales_fact, restated_months, update_sales_fact
from shelfline.operators import gold, quality, silver
from shelfline.session import work_path
from shelfline.streaming.silver import SilverPaths, silver_schemas

JANUARY, MARCH = dt.date(2025, 1, 1), dt.date(2025, 3, 1)


def test_only_months_with_new_sales_are_rebuilt(spark):
    lake = work_path(spark, "months")
    paths = SilverPaths(*(f"{lake}/{name}" for name in SilverPaths.__dataclass_fields__))
    products = spark.createDataFrame([], silver.PRODUCT_SCHEMA)
    schemas = silver_schemas(spark, products)

    def arrive(table, *dates):
        rows = [{"store_id": "1", "quantity": 1, "total_amount": 2.5, "order_date": date} for date in dates]
        sales = spark.createDataFrame(rows, "store_id string, quantity int, total_amount double, order_date timestamp")
        full = sales.select(*(F.col(f.name) if f.name in sales.columns else F.lit(None).cast(f.dataType).alias(f.name)
                              for f in schemas[table].fields))
        full.write.mode("append").parquet(getattr(paths, table))
        return full

    fact = f"{lake}/fact"
    arrive("silver_transactions", dt.datetime(2025, 1, 31, 23), dt.datetime(2025, 2, 1), None)
    arrive("silver_orders", dt.datetime(2025, 1, 31, 5))
    assert update_sales_fact(spark, paths, products, fact) == [JANUARY, dt.date(2025, 2, 1), None]
    before = read_sales_fact(spark, fact)
    assert {(row.order_date, row.daily_revenue) for row in before.collect()} == {
        (dt.date(2025, 1, 31), 5.0), (dt.date(2025, 2, 1), 2.5), (None, 2.5)}
    assert update_sales_fact(spark, paths, products, fact) == []
    folders, replaced = month_folders(spark, fact)
    assert len(folders) == 3 and not replaced
    added = arrive("silver_orders", dt.datetime(2025, 3, 9), dt.datetime(2025, 1, 2), None)
    assert update_sales_fact(spark, paths, products, fact) == [JANUARY, MARCH, None]
    assert len(month_folders(spark, fact)[1]) == 2
    moved = restated_months(before, read_sales_fact(spark, fact), added).collect()
    assert {tuple(row) for row in moved} == {(JANUARY, 1, 5.0, 7.5), (MARCH, 1, 0.0, 2.5), (None, 1, 2.5, 5.0)}


def test_whole_tables_are_counted_once(spark):
    first, second = dt.datetime(2025, 1, 1), dt.datetime(2025, 1, 2)
    runs = [(first, "products", "price", 59, 1, True), (first, "orders", "quantity", 10, 10, False)]
    recorded = spark.createDataFrame(runs, quality.METRICS_SCHEMA)
    again = [(second, "products", "price", 59, 1, True), (second, "orders", "quantity", 0, 0, False)]
    assert quality.new_metrics(again, recorded) == []
    more = [(second, "products", "price", 60, 0, True), (second, "orders", "quantity", 20, 0, False)]
    assert quality.new_metrics(more, recorded) == more
    history = quality.metrics_history(recorded.unionByName(spark.createDataFrame(more, quality.METRICS_SCHEMA))).collect()
    assert [(row.dataset, row.runs, row.passed_records, row.failed_records) for row in history] == [
        ("orders", 2, 30, 10), ("products", 2, 60, 0)]


def test_sales_move_once_into_the_monthly_fact(spark):
    sales = spark.range(300).selectExpr(
        "if(id % 7 = 0, null, concat('o', id)) AS order_id", "string(id % 3) AS customer_id", "string(id % 2) AS store_id",
        "if(id % 5 = 0, null, 'p') AS product_id", "if(id % 11 = 0, null, timestamp'2025-01-01' + make_interval(0, id % 4)) AS order_date",
        "int(1) AS quantity", "2.5D AS unit_price", "2.5D AS total_amount")
    fact = monthly_fact(sales)
    assert fact._jdf.queryExecution().executedPlan().toString().count("Exchange ") == 1
    plain = gold.fact_sales(sales)
    assert sorted(map(str, fact.select(*plain.columns).collect())) == sorted(map(str, plain.collect()))
    assert fact.where(~F.col("sales_month").eqNullSafe(F.trunc("order_date", "month"))).isEmpty()
