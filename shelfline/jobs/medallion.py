"""The scheduled daily refresh: bronze, silver, history, gold.

One run, in order:

1. bronze: drain every CSV folder and both topics (one checkpointed stream
   each) and load each new document export;
2. silver: clean products and stores (batch), then drain the order,
   transaction and inventory streams against the product catalog;
3. history: apply new exports to the product and customer histories and the
   new store lines to the store history, each as a new version;
4. gold: rebuild the months of the sales fact that got new rows, add the new
   stock readings to the inventory fact and write the current dimensions anew.

Passed and failed rows per quality rule are gathered while the silver tables
are written and appended to a metrics table, and the rejected rows go to the
quarantine with their text and the reasons. A rerun with no new input
appends nothing and leaves every table with the same rows; a run
stopped part-way resumes from the streams' checkpoints and the history
versions already written.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.jobs.documents import load_snapshot
from shelfline.jobs.sales_fact import read_sales_fact, update_sales_fact
from shelfline.jobs.quarantine import quarantine_products, quarantine_stream
from shelfline.jobs.stock_fact import update_stock_totals
from shelfline.operators import gold, history, quality, rejects, silver, stock
from shelfline.schemas import CUSTOMER_DOCUMENT, PRODUCT_DOCUMENT
from shelfline.sinks.versions import read_latest, versions, write_version
from shelfline.sources.files import RESCUE_COLUMN, csv_stream, message_stream
from shelfline.sources.paths import partition_values, path_exists
from shelfline.operators.history import (
    CUSTOMER_COLUMNS, CUSTOMER_KEY, CUSTOMER_TRACKED, CUSTOMER_TYPES, PRODUCT_COLUMNS,
    PRODUCT_KEY, PRODUCT_TRACKED)
from shelfline.streaming import landing
from shelfline.streaming.history import current_history, history_versions, update_store_history
from shelfline.streaming.silver import SilverPaths, refresh_silver, silver_schemas
from shelfline.streaming.sinks import append_streams, table_stream

SALES_FACT = "fact_sales"
RULE_METRICS = ("quality", "rule_metrics")
QUARANTINE = ("quality", "quarantine")


@dataclass
class LandingPaths:
    """Landing folders: CSV sources, topic exports and document exports.

    A document folder holds one sub-folder ``snapshot_no=<n>`` per export.
    """

    transactions: str
    stores: str
    regions: str
    calendar: str
    returns: str
    orders: str
    inventory: str
    products: str
    customers: str


def together(*steps: Callable[[], object]) -> list:
    """Run independent steps at the same time and return their results in order.

    Most steps are many short jobs, which leave cores idle when they run one by
    one. All steps have ended when an error of one of them is raised.
    """
    with ThreadPoolExecutor(len(steps)) as pool:
        return [running.result() for running in [pool.submit(step) for step in steps]]


def _lake(root: str, *parts: str) -> str:
    return "/".join([root.rstrip("/"), *parts])


def export_numbers(spark: SparkSession, folder: str) -> list[int]:
    """Export numbers found in a document landing folder."""
    return sorted(int(v) for v in partition_values(spark, folder, "snapshot_no"))


def _apply_exports(spark: SparkSession, folder: str, bronze: str, history_root: str,
                   key: str, tracked: tuple[str, ...], columns: tuple[str, ...],
                   collection: str, schema, types: dict[str, str] | None = None
                   ) -> list[tuple[int, int, int]]:
    """Load each export newer than the history and fold it into the history.

    Returns ``(export, documents, null_keys)`` per export applied; documents
    with a NULL key are kept in bronze but left out of the history.
    """
    loaded = []
    applied = history_versions(spark, history_root)
    last = applied[-1] if applied else 0
    for number in [n for n in export_numbers(spark, folder) if n > last]:
        summary = load_snapshot(spark, f"{folder}/snapshot_no={number}", bronze, key, number,
                                collection, schema).first()
        if summary["documents"] == 0:
            continue
        loaded.append((number, summary["documents"], summary["null_keys"]))
        docs = read_latest(spark, bronze)
        for column, type_name in (types or {}).items():
            docs = docs.withColumn(column, F.col(column).try_cast(type_name))
        previous = current_history(spark, history_root)
        if previous is None:
            updated = history.scd2_from_snapshots(docs.withColumn("snapshot_no", F.lit(number)),
                                                  key, tracked, columns)
        else:
            updated = history.apply_snapshot(previous, docs, number, key, tracked, columns)
        write_version(updated, history_root, number)
    return loaded


def _metrics_rows(run_at: dt.datetime, dataset: str, rules, values: dict, whole_table: bool = False) -> list[tuple]:
    return [(run_at, *row, whole_table) for row in quality.observation_rows(dataset, rules, values)]


def run_refresh(spark: SparkSession, paths: LandingPaths, lake: str) -> None:
    """One scheduled refresh of every layer under ``lake``."""
    run_at = dt.datetime.now(dt.timezone.utc)
    bronze = {name: _lake(lake, "bronze", table)
              for name, table in landing.CSV_BRONZE_TABLES.items()}
    bronze_orders = _lake(lake, "bronze", "bronze_order_messages")
    bronze_inventory = _lake(lake, "bronze", "bronze_inventory_messages")
    append_streams({name: (csv_stream(spark, getattr(paths, name), landing.CSV_SCHEMAS[name]), table)
                    for name, table in bronze.items()}
                   | {"orders": (landing.bronze_messages(message_stream(spark, paths.orders)), bronze_orders),
                      "inventory": (landing.bronze_messages(message_stream(spark, paths.inventory)), bronze_inventory)})

    bronze_products = _lake(lake, "bronze", "bronze_products")
    bronze_customers = _lake(lake, "bronze", "bronze_customers")
    metrics: list[tuple] = []
    exports = together(
        lambda: _apply_exports(
            spark, paths.products, bronze_products, _lake(lake, "history", "products"),
            PRODUCT_KEY, PRODUCT_TRACKED, PRODUCT_COLUMNS, "products", PRODUCT_DOCUMENT),
        lambda: _apply_exports(
            spark, paths.customers, bronze_customers, _lake(lake, "history", "customers"),
            CUSTOMER_KEY, CUSTOMER_TRACKED, CUSTOMER_COLUMNS, "customers",
            CUSTOMER_DOCUMENT, CUSTOMER_TYPES))
    for name, loaded in zip(("scd2_products", "scd2_customers"), exports):
        for _, documents, null_keys in loaded:
            metrics.append((run_at, name, "non_null_key", documents - null_keys, null_keys, False))
    products_path = _lake(lake, "silver", "silver_products")
    bronze_product_rows = read_latest(spark, bronze_products)
    product_rows = (silver.product_rows(bronze_product_rows) if bronze_product_rows is not None
                    else spark.createDataFrame([], silver.PRODUCT_SCHEMA))
    rules = quality.TABLE_RULES["silver_products"]
    watched, obs = quality.observed(product_rows, "silver_products", rules)
    write_version(quality.expect_or_drop(watched, rules), products_path)
    metrics += _metrics_rows(run_at, "silver_products", rules, obs.get, True)

    stores = landing.read_bronze(spark, bronze["stores"],
                                 landing.bronze_csv_schema("stores")).select(
        "store_id", "region_id", "store_name", "store_type", "store_city", "store_state",
        "store_phone", F.col("_source_file_name").alias("source_file"),
        F.col("_file_arrived_at").alias("file_arrived_at"), "line_no")
    rules = quality.TABLE_RULES["silver_stores"]
    watched, obs = quality.observed(stores, "silver_stores", rules)
    regions = landing.read_bronze(spark, bronze["regions"],
                                  landing.bronze_csv_schema("regions"))
    write_version(silver.silver_stores(watched, regions), _lake(lake, "silver", "silver_stores"))
    metrics += _metrics_rows(run_at, "silver_stores", rules, obs.get, True)

    silver_paths = SilverPaths(bronze_orders, bronze_inventory, bronze["transactions"],
                               _lake(lake, "silver", "silver_orders"),
                               _lake(lake, "silver", "silver_transactions"),
                               _lake(lake, "silver", "silver_inventory"))
    catalog = read_latest(spark, products_path, silver.PRODUCT_SCHEMA)
    runs = refresh_silver(spark, silver_paths, catalog)
    for name, run in runs.items():
        counters = run.observed.get(f"{name}_rules", {})
        metrics += _metrics_rows(run_at, name, quality.TABLE_RULES[name], counters)
        if known := run.observed.get(f"{name}_unknown_products"):
            metrics.append((run_at, name, "known_product", int(known["known_products"]),
                            int(known["unknown_products"]), False))

    stores_run, *_ = together(
        lambda: update_store_history(spark, bronze["stores"], _lake(lake, "history", "stores"),
                                     _lake(lake, "history", "stores_checkpoint")),
        *_quarantine_steps(spark, lake, bronze, silver_paths, bronze_product_rows, catalog))
    null_stores = stores_run.observed["store_null_keys"]["null_key_rows"]
    metrics.append((run_at, "scd2_stores", "non_null_key", stores_run.rows - null_stores, null_stores, False))

    _, totals = together(
        lambda: update_sales_fact(spark, silver_paths, catalog, _lake(lake, "gold", SALES_FACT)),
        lambda: update_stock_totals(spark, silver_paths.silver_inventory, silver_schemas(spark, catalog)["silver_inventory"],
                                    _lake(lake, "gold", "stock_totals")))
    _write_gold(spark, lake, stock.summed_fact(totals), bronze["calendar"])
    if fresh := quality.new_metrics(metrics, read_rule_metrics(spark, lake)):
        spark.createDataFrame(fresh, quality.METRICS_SCHEMA).write.mode("append").parquet(_lake(lake, *RULE_METRICS))


def _quarantine_steps(spark: SparkSession, lake: str, bronze: dict[str, str], paths: SilverPaths,
                      product_rows: DataFrame | None, catalog: DataFrame) -> list[Callable[[], None]]:
    """Steps that keep what the silver tables of this run rejected, one per source."""
    quarantine = _lake(lake, *QUARANTINE)
    line = rejects.line_content_id("_source_file_name", [*landing.CSV_SCHEMAS["transactions"].fieldNames(), RESCUE_COLUMN])
    store_line = rejects.line_number_id("_source_file_name")
    steps = [partial(_quarantine_new, spark, path, schema, judged, quarantine, source) for source, path, schema, judged in (
            ("transactions", bronze["transactions"], landing.bronze_csv_schema("transactions"),
             lambda rows: rejects.rejected_transactions(rows, line)),
            ("stores", bronze["stores"], landing.bronze_csv_schema("stores"), lambda rows: rejects.rejected_stores(rows, store_line)),
            ("orders", paths.bronze_orders, landing.BRONZE_MESSAGES, lambda rows: rejects.rejected_orders(rows, catalog)),
            ("inventory", paths.bronze_inventory, landing.BRONZE_MESSAGES, rejects.rejected_inventory))]
    if product_rows is not None:
        export = versions(spark, _lake(lake, "bronze", "bronze_products"))[-1]
        steps.append(lambda: quarantine_products(rejects.rejected_products(product_rows), quarantine, export))
    return steps


def _quarantine_new(spark: SparkSession, path: str, schema, judged, quarantine: str, source: str) -> None:
    quarantine_stream(table_stream(spark, path, schema), judged, quarantine, source)


def _write_gold(spark: SparkSession, lake: str, fact_inventory: DataFrame, calendar: str) -> None:
    calendar_rows = landing.read_bronze(spark, calendar, landing.bronze_csv_schema("calendar"))
    tables = {"fact_inventory": fact_inventory, "dim_calendar": gold.dim_calendar(calendar_rows)}
    for name in ("products", "customers", "stores"):
        current = current_history(spark, _lake(lake, "history", name))
        if current is not None:
            tables[f"dim_{name}"] = history.current_dimension(current)
    for name, df in tables.items():
        write_version(df, _lake(lake, "gold", name))


def read_rule_metrics(spark: SparkSession, lake: str) -> DataFrame:
    """Every rule counter the refresh runs under ``lake`` have recorded."""
    path = _lake(lake, *RULE_METRICS)
    if not path_exists(spark, path):
        return spark.createDataFrame([], quality.METRICS_SCHEMA)
    return spark.read.schema(quality.METRICS_SCHEMA).parquet(path)


def read_gold(spark: SparkSession, lake: str, name: str) -> DataFrame:
    """The newest state of a gold table written by the refresh."""
    if name == SALES_FACT:
        return read_sales_fact(spark, _lake(lake, "gold", name))
    return read_latest(spark, _lake(lake, "gold", name))


