"""The scheduled workflow: refresh the lakehouse, publish its tables by name, log what was done.

Tables are catalog entries over the refresh's folders. A catalog that keeps its
entries serves them to every later session; with one that does not, a session calls
``publish_tables`` first. Progress events of the run, also of a failed one, are
appended beside the tables and captured into the audit log.
"""

from __future__ import annotations

import datetime as dt
import json
import traceback
import uuid

from pyspark.sql import DataFrame, SparkSession

from shelfline.jobs.audit_capture import capture_run
from shelfline.jobs.medallion import SALES_FACT, LandingPaths, run_refresh
from shelfline.jobs.sales_fact import month_folders
from shelfline.sinks.audited import MAX_TRACE_CHARS
from shelfline.sinks.tables import quoted, table_properties
from shelfline.sinks.versions import latest_version
from shelfline.sources.paths import path_exists
from shelfline.streaming.silver import recovered

#: Published tables: layer, name, folder in the lake and what the table holds.
PUBLISHED = (
    ("bronze", "bronze_transactions", "bronze/bronze_transactions", "Point-of-sale lines as landed"),
    ("bronze", "bronze_stores", "bronze/bronze_stores", "Store change lines as landed"),
    ("bronze", "bronze_regions", "bronze/bronze_regions", "Sales regions as landed"),
    ("bronze", "bronze_calendar", "bronze/bronze_calendar", "Business days as landed"),
    ("bronze", "bronze_returns", "bronze/bronze_returns", "Return lines as landed"),
    ("bronze", "bronze_mongodb_products", "bronze/bronze_products", "Newest export of the product collection"),
    ("bronze", "bronze_mongodb_customers", "bronze/bronze_customers", "Newest export of the customer collection"),
    ("bronze", "bronze_kafka_orders", "bronze/bronze_order_messages", "Order messages in their envelope"),
    ("bronze", "bronze_kafka_inventory", "bronze/bronze_inventory_messages", "Stock messages in their envelope"),
    ("silver", "silver_products", "silver/silver_products", "Products with an id and a valid price"),
    ("silver", "silver_stores", "silver/silver_stores", "Store lines with their region"),
    ("silver", "silver_orders", "silver/silver_orders", "Valid online orders of known products"),
    ("silver", "silver_transactions", "silver/silver_transactions", "Valid store sales, priced from the catalog"),
    ("silver", "silver_inventory", "silver/silver_inventory", "Valid stock readings"),
    ("silver", "silver_dim_products_scd", "history/products", "Every version of each product"),
    ("silver", "silver_dim_customers_scd", "history/customers", "Every version of each customer"),
    ("silver", "silver_dim_stores_scd", "history/stores", "Every version of each store"),
    ("gold", "fact_sales", "gold/fact_sales", "Daily sales per store, product and customer"),
    ("gold", "fact_inventory", "gold/fact_inventory", "Stock per store and product"),
    ("gold", "dim_products", "gold/dim_products", "Current products"),
    ("gold", "dim_customers", "gold/dim_customers", "Current customers"),
    ("gold", "dim_stores", "gold/dim_stores", "Current stores"),
    ("gold", "dim_calendar", "gold/dim_calendar", "Business days"),
)
#: Tables of several folders, which are published as views over them.
VIEWS = {
    SALES_FACT: lambda spark, path: month_folders(spark, path)[0],
    "silver_orders": lambda spark, path: [each for each in (path, recovered(path)) if path_exists(spark, each)],
}
PIPELINE_ID = "lakehouse-refresh"
EVENT_SCHEMA = ("event_id string, timestamp timestamp, event_type string, message string, "
                "origin struct<pipeline_id:string,update_id:string,flow_name:string>, details string")


def publish_tables(spark: SparkSession, lake: str, database: str) -> list[tuple[str, str]]:
    """Name the newest state of every table of the lake in ``database``; returns (layer, name) of each.

    Every table has a comment and the property ``quality``. Tables of several
    folders, such as the months of the sales fact, are views. Files are neither moved nor copied.
    """
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
    published = []
    for layer, name, folder, comment in PUBLISHED:
        path, full = f"{lake.rstrip('/')}/{folder}", f"{database}.{name}"
        marks = f"COMMENT {quoted(comment)} TBLPROPERTIES ('quality' = {quoted(layer)})"
        if name in VIEWS:
            folders = VIEWS[name](spark, path)
            if folders:
                columns = ", ".join(spark.read.parquet(folders[0]).columns)
                rows = " UNION ALL ".join(f"SELECT {columns} FROM parquet.`{each}`" for each in folders)
                spark.sql(f"CREATE OR REPLACE VIEW {full} {marks} AS {rows}")
                published.append((layer, name))
            continue
        location = path if path_exists(spark, f"{path}/_spark_metadata") else latest_version(spark, path)
        if location is None:
            continue
        # Only the entry of an external table is dropped; its files belong to the lake.
        if spark.catalog.tableExists(full):
            if spark.catalog.getTable(full).tableType != "EXTERNAL":
                raise ValueError(f"{full} is not a table of the lake")
            spark.sql(f"DROP TABLE {full}")
        spark.sql(f"CREATE TABLE {full} USING parquet LOCATION {quoted(location)} {marks}")
        published.append((layer, name))
    return published


def run_workflow(spark: SparkSession, paths: LandingPaths, lake: str, database: str, environment: str = "prod") -> DataFrame:
    """Refresh, publish and log; returns one row per published table.

    A failure is logged in the audit table ``<database>.audit_log`` and raised. The
    next run goes on where the failed one stopped.
    """
    lake, update, events = lake.rstrip("/"), str(uuid.uuid4()), []

    def event(name: str, status: str, rows: int = 0, error: str = "") -> None:
        details = {"flow_progress": {"status": status, "metrics": {"num_output_rows": rows}}}
        if error:
            details["error"] = {"message": error}
        events.append((str(uuid.uuid4()), dt.datetime.now(dt.timezone.utc), "flow_progress", f"Flow '{name}' is {status}.",
                       (PIPELINE_ID, update, f"{environment}.{name}"), json.dumps(details)))

    results = []
    try:
        run_refresh(spark, paths, lake)
        for layer, name in publish_tables(spark, lake, database):
            rows = spark.table(f"{database}.{name}").count()
            event(f"{layer}.{name}", "COMPLETED", rows)
            results.append((layer, name, table_properties(spark, f"{database}.{name}")["quality"], rows))
    except Exception as error:
        event("workflow.refresh", "FAILED", error=(f"{type(error).__name__}: {error}\n" + traceback.format_exc())[:MAX_TRACE_CHARS])
        raise
    finally:
        spark.createDataFrame(events, EVENT_SCHEMA).coalesce(1).write.mode("append").parquet(f"{lake}/events")
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {database}")
        logged = capture_run(spark, spark.read.schema(EVENT_SCHEMA).parquet(f"{lake}/events"), f"{database}.audit_log",
                             f"{lake}/audit_log", PIPELINE_ID, environment)
    tables = spark.createDataFrame(results, "layer string, table_name string, quality string, row_count long")
    return tables.join(logged.selectExpr("step_name AS table_name", "status AS logged_status"), "table_name", "left").select(
        "layer", "table_name", "quality", "row_count", "logged_status")
