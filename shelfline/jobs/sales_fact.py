"""The daily sales fact, kept by month.

A run follows the silver tables as streams, finds the calendar months that new
rows fall in and rebuilds only those. They are written as the table's next
version; every month is read from the newest version that holds it. Without new
rows nothing is written, and a run that was stopped repeats its last step.
"""

from __future__ import annotations

import datetime as dt
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.functions.columns import money_sum
from shelfline.operators import gold
from shelfline.sinks.versions import committed_version, versions, write_version
from shelfline.sources.paths import partition_values, path_exists
from shelfline.streaming.silver import SilverPaths, read_silver, silver_schemas
from shelfline.streaming.sinks import checkpoint_for, table_stream

MONTH = "sales_month"
#: Parts that a month's sales are dealt into, so that no month is the work of one task.
MONTH_PARTS = 8
FACT_SCHEMA = ("store_id string, product_id string, customer_id string, order_date date, daily_revenue double, "
               "total_units_sold bigint, order_count bigint, avg_unit_price double")


def month_of(date: str) -> Column:
    return F.trunc(F.to_date(date), "month")


def in_months(date: str, months: list[dt.date | None]) -> Column:
    """Whether ``date`` lies in one of ``months``, as ranges that reach the scan; None stands for no date."""
    def within(month: dt.date | None) -> Column:
        if month is None:
            return F.col(date).isNull()
        after = (month + dt.timedelta(days=31)).replace(day=1)
        return (F.col(date) >= F.lit(month).cast("timestamp")) & (F.col(date) < F.lit(after).cast("timestamp"))

    return reduce(lambda a, b: a | b, map(within, months))


def monthly_fact(sales: DataFrame) -> DataFrame:
    """The sales fact with its month, dealt out for a table kept by month.

    Sales are moved once: the parts of the months that they are summed up in are
    also those that they are written in.
    """
    part = F.pmod(F.hash("store_id", "product_id", "customer_id"), F.lit(MONTH_PARTS))
    # The fact counts order ids but does not show them, so their text need not move.
    dealt = (sales.withColumns({MONTH: month_of("order_date"), "part": part, "order_id": F.when(F.col("order_id").isNotNull(), "")})
             .repartition(MONTH, "part"))
    return gold.fact_sales(dealt, (MONTH, "part")).drop("part")


def update_sales_fact(spark: SparkSession, paths: SilverPaths, products: DataFrame, fact_path: str) -> list[dt.date | None]:
    """Rebuild the months that got new silver sales since the last run, and return them."""
    schemas, changed = silver_schemas(spark, products), set()
    if not path_exists(spark, paths.recovered_orders):
        spark.createDataFrame([], spark.createDataFrame([], schemas["silver_orders"]).withColumns(
            {"partition": F.lit(0), "offset": F.lit(0).cast("long")}).schema).write.parquet(paths.recovered_orders)
    sources = [(paths.silver_transactions, "silver_transactions"), (paths.silver_orders, "silver_orders"),
               (paths.recovered_orders, "silver_orders")]
    rows = reduce(DataFrame.unionByName, (table_stream(spark, path, schemas[name]).select("order_date") for path, name in sources))

    def rebuild(batch: DataFrame, number: int) -> None:
        months = [row.month for row in batch.select(month_of("order_date").alias("month")).distinct().collect()]
        if not months:
            return
        tables = read_silver(spark, paths, products)
        sales = gold.union_channels(tables["silver_transactions"], tables["silver_orders"])
        write_version(monthly_fact(sales.where(in_months("order_date", months))), fact_path, number, partition_by=MONTH)
        changed.update(months)

    query = (rows.writeStream.foreachBatch(rebuild)
             .option("checkpointLocation", checkpoint_for(fact_path)).trigger(availableNow=True).start())
    query.awaitTermination()
    return sorted(changed, key=lambda month: (month is None, month or dt.date.min))


def month_folders(spark: SparkSession, fact_path: str) -> tuple[list[str], list[str]]:
    """The folders that make up the fact, and those that newer versions replace.

    The second list is what a retention job may delete once no reader needs it.
    """
    current: dict[str, str] = {}
    replaced = []
    for number in reversed(versions(spark, fact_path)):
        folder = committed_version(spark, fact_path, number)
        for month in partition_values(spark, folder, MONTH):
            path = f"{folder}/{MONTH}={month}"
            if current.setdefault(month, path) != path:
                replaced.append(path)
    return sorted(current.values()), replaced


def read_sales_fact(spark: SparkSession, fact_path: str) -> DataFrame:
    """The sales fact as of now; later runs do not change what this frame reads."""
    folders, _ = month_folders(spark, fact_path)
    return spark.read.schema(FACT_SCHEMA).parquet(*folders) if folders else spark.createDataFrame([], FACT_SCHEMA)


def restated_months(before: DataFrame, after: DataFrame, added: DataFrame) -> DataFrame:
    """How far each month's revenue moved between two states of the fact.

    ``added`` holds the silver sales that came in between. Months without any
    are left out; sales without a date form one group.
    """
    zero = F.lit(0).cast("decimal(38,10)")

    def revenue(fact: DataFrame, name: str) -> DataFrame:
        return fact.groupBy(month_of("order_date").alias(MONTH)).agg(money_sum("daily_revenue").alias(name))

    rows = added.groupBy(month_of("order_date").alias(MONTH)).agg(F.count("*").alias("rows_added"))
    parts = rows.unionByName(revenue(before, "before"), True).unionByName(revenue(after, "after"), True)
    return (parts.groupBy(MONTH).agg(F.sum("rows_added").alias("rows_added"), *(
        F.coalesce(F.sum(name), zero).cast("double").alias(f"revenue_{name}") for name in ("before", "after")))
            .where("rows_added > 0"))
