"""Adds orders of products that reached the catalog late to the silver and gold tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs.sales_fact import update_sales_fact
from shelfline.operators.silver import silver_orders
from shelfline.sources.paths import path_exists
from shelfline.streaming.silver import SilverPaths

MESSAGE_KEY = ["partition", "offset"]


def recovered_orders(spark: SparkSession, paths: SilverPaths) -> DataFrame:
    """``(partition, offset)`` of every order recovered so far."""
    if not path_exists(spark, paths.recovered_orders):
        return spark.createDataFrame([], "partition int, offset long")
    return spark.read.parquet(paths.recovered_orders).select(*MESSAGE_KEY)


def recover_orders(spark: SparkSession, late: DataFrame, messages: DataFrame, products: DataFrame, paths: SilverPaths,
                   fact_path: str) -> DataFrame:
    """Recover the ``late`` orders that no earlier run has, and return them.

    Their silver rows are appended in one commit, which is also the record of what
    is done. A run that stopped after it only has the sales fact left to update.
    """
    fresh = late.join(recovered_orders(spark, paths), MESSAGE_KEY, "left_anti").checkpoint()
    if not fresh.isEmpty():
        found = messages.join(fresh.select(*MESSAGE_KEY), MESSAGE_KEY, "left_semi")
        silver_orders(found, products, F.col("timestamp"), keep=tuple(MESSAGE_KEY)).write.mode("append").parquet(paths.recovered_orders)
    update_sales_fact(spark, paths, products, fact_path)
    return fresh
