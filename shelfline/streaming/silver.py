"""Incremental refresh of the silver order, transaction and inventory tables.

Each silver table is fed by its own streaming query over its bronze table,
with a checkpoint beside the silver table, so a stop at any point resumes
without losing or repeating a row. The product catalog is a static side,
read once when the queries start; products must be written before the
streams are drained. Quality rules run on every micro-batch, and the rows
whose product is unknown are counted in each query's observed metrics.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import silver
from shelfline.sources.paths import path_exists
from shelfline.streaming.landing import BRONZE_MESSAGES, bronze_csv_schema
from shelfline.streaming.sinks import StreamRun, append_streams, table_stream

SILVER_TABLES = ("silver_orders", "silver_transactions", "silver_inventory")


@dataclass
class SilverPaths:
    """Where the bronze inputs and the silver outputs of the refresh live."""

    bronze_orders: str
    bronze_inventory: str
    bronze_transactions: str
    silver_orders: str
    silver_transactions: str
    silver_inventory: str

    @property
    def recovered_orders(self) -> str:
        """Orders added later, when their product had reached the catalog."""
        return recovered(self.silver_orders)


def recovered(silver_orders: str) -> str:
    """Where the orders that were recovered for a silver table lie."""
    return silver_orders + "_recovered"


def silver_schemas(spark: SparkSession, products: DataFrame) -> dict[str, object]:
    """Schemas of the three silver tables (planned over empty inputs, nothing runs)."""
    messages = spark.createDataFrame([], BRONZE_MESSAGES)
    pos = spark.createDataFrame([], bronze_csv_schema("transactions"))
    return {
        "silver_orders": silver.silver_orders(messages, products).schema,
        "silver_transactions": silver.silver_transactions(pos, products).schema,
        "silver_inventory": silver.silver_inventory(messages).schema,
    }


def read_silver(spark: SparkSession, paths: SilverPaths, products: DataFrame
                ) -> dict[str, DataFrame]:
    """The three silver tables, read with their schemas (empty until filled)."""
    schemas = silver_schemas(spark, products)
    out = {}
    for name, schema in schemas.items():
        path = getattr(paths, name)
        out[name] = (spark.read.schema(schema).parquet(path) if path_exists(spark, path)
                     else spark.createDataFrame([], schema))
    if path_exists(spark, paths.recovered_orders):
        later = spark.read.schema(schemas["silver_orders"]).parquet(paths.recovered_orders)
        out["silver_orders"] = out["silver_orders"].unionByName(later)
    return out


def refresh_silver(spark: SparkSession, paths: SilverPaths, products: DataFrame
                   ) -> dict[str, StreamRun]:
    """Drain the three bronze streams into their silver tables and stop."""
    orders = silver.silver_orders(table_stream(spark, paths.bronze_orders, BRONZE_MESSAGES),
                                  products,
                                  count_unknown_as="silver_orders_unknown_products",
                                  count_rules_as="silver_orders_rules")
    pos = silver.silver_transactions(
        table_stream(spark, paths.bronze_transactions, bronze_csv_schema("transactions")),
        products,
        count_unknown_as="silver_transactions_unknown_products",
        count_rules_as="silver_transactions_rules")
    inventory = silver.silver_inventory(table_stream(spark, paths.bronze_inventory,
                                                     BRONZE_MESSAGES),
                                        count_rules_as="silver_inventory_rules")
    return append_streams({
        "silver_orders": (orders, paths.silver_orders),
        "silver_transactions": (pos, paths.silver_transactions),
        "silver_inventory": (inventory, paths.silver_inventory),
    })


def silver_row_counts(spark: SparkSession, paths: SilverPaths, products: DataFrame
                      ) -> DataFrame:
    """Row count of each silver table (0 for one that has had no rows yet)."""
    tables = read_silver(spark, paths, products)
    out = None
    for name in SILVER_TABLES:
        df = tables[name].groupBy().count().selectExpr(
            f"'{name}' AS table_name", "count AS row_count")
        out = df if out is None else out.unionByName(df)
    return out


