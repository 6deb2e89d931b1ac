"""Raw landed tables of the retail lakehouse, one Parquet table per source.

``root`` is the folder that holds ``<name>.parquet`` for each table; readers
never name a concrete folder themselves.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from shelfline.session import apply_settings

#: The raw tables a data set provides.
RAW_TABLES = (
    "pos_transactions",
    "return_records",
    "store_records",
    "region_records",
    "calendar_records",
    "product_documents",
    "customer_documents",
    "order_topic",
    "inventory_topic",
    "flow_event_log",
    "audit_log",
    "user_region_map",
)


def raw_path(root: str, name: str) -> str:
    """Location of raw table ``name`` under ``root``."""
    return f"{root.rstrip('/')}/{name}.parquet"


def read_raw(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read raw table ``name`` from ``root``; scans prune columns and push filters.

    Raw times are UTC and the date parsing relies on it, so reading also
    applies the lakehouse session settings (UTC zone, adaptive execution).
    """
    apply_settings(spark)
    return spark.read.parquet(raw_path(root, name))
