"""Reports over the named tables that the scheduled workflow publishes.

Each takes the session and the database of the tables. They give the same rows
as the plans over raw tables, without computing the facts again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.operators import dashboards


def profit_margin(spark: SparkSession, database: str) -> DataFrame:
    """Total revenue, profit and margin over all sales."""
    return dashboards.profit_margin(spark.table(f"{database}.fact_sales"), spark.table(f"{database}.dim_products"))


def yoy_revenue_growth(spark: SparkSession, database: str) -> DataFrame:
    """Monthly revenue against the same month a year before."""
    return dashboards.yoy_revenue_growth(spark.table(f"{database}.fact_sales"))


def brand_performance(spark: SparkSession, database: str) -> DataFrame:
    """Revenue and units per product brand."""
    return dashboards.brand_performance(spark.table(f"{database}.fact_sales"), spark.table(f"{database}.dim_products"))


def regional_store_sales(spark: SparkSession, database: str) -> DataFrame:
    """Revenue and transactions per sales region and store."""
    return dashboards.regional_store_sales(*(spark.table(f"{database}.{name}") for name in ("fact_sales", "dim_stores", "bronze_regions")))


def top_stores(spark: SparkSession, database: str) -> DataFrame:
    """The ten best-selling stores with their rank."""
    return dashboards.top_stores(spark.table(f"{database}.fact_sales"), spark.table(f"{database}.dim_stores"))


def low_inventory_alerts(spark: SparkSession, database: str) -> DataFrame:
    """Latest readings that call for a restock."""
    return dashboards.low_inventory_alerts(spark.table(f"{database}.silver_inventory"))
