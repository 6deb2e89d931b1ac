"""Silver layer: cleaned, typed and enriched rows.

Each function takes bronze-shaped DataFrames (batch or streaming) and
returns the silver rows. Ids are normalised to decimal text on entry, so
that ids from files, documents and messages compare equal.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.columns import id_text
from shelfline.functions.dates import business_timestamp, order_timestamp
from shelfline.functions.messages import parse_json_object
from shelfline.operators.quality import TABLE_RULES, checked, expect_or_drop
from shelfline.schemas import INVENTORY_PAYLOAD, ORDER_PAYLOAD

PRODUCT_COLUMNS = ("_id", "product_id", "product_sku", "product_name", "product_brand",
                   "product_retail_price", "product_cost", "product_weight", "recyclable")

#: Schema of silver product rows (ids as text).
PRODUCT_SCHEMA = T.StructType([
    T.StructField("_id", T.StringType()), T.StructField("product_id", T.StringType()),
    T.StructField("product_sku", T.StringType()), T.StructField("product_name", T.StringType()),
    T.StructField("product_brand", T.StringType()),
    T.StructField("product_retail_price", T.DoubleType()),
    T.StructField("product_cost", T.DoubleType()), T.StructField("product_weight", T.DoubleType()),
    T.StructField("recyclable", T.BooleanType())])


def newest_export(docs: DataFrame) -> DataFrame:
    """Documents of the export with the highest ``snapshot_no``."""
    return docs.where(F.col("snapshot_no") == docs.select(F.max("snapshot_no")).scalar())


def product_rows(docs: DataFrame) -> DataFrame:
    """Product documents with the id as decimal text."""
    return docs.select(*[id_text("product_id").alias("product_id") if c == "product_id"
                         else F.col(c) for c in PRODUCT_COLUMNS])


def clean_products(newest_docs: DataFrame) -> DataFrame:
    """Catalog rows with an id and a positive, non-NaN retail price.

    Documents sharing a product id are all kept, so such an id matches twice.
    """
    return expect_or_drop(product_rows(newest_docs), TABLE_RULES["silver_products"])


def catalog_for_join(products: DataFrame) -> DataFrame:
    """The product columns that sales rows take from the catalog."""
    return products.select("product_id", "product_name", "product_brand",
                           "product_retail_price")


def parse_order_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Decode order message values into the nine typed order fields.

    A value that is not a JSON object gives no row; a missing or mistyped
    field is NULL on its own. ``partition`` and ``offset`` identify the
    message; columns in ``keep`` are carried along.
    """
    parsed = parse_json_object(messages, "value", ORDER_PAYLOAD, "m",
                               keep=("partition", "offset", *keep))
    return parsed.where("m_ok").select("m.*", "partition", "offset", *keep)


def resolve_order_date(orders: DataFrame, ingested_at: Column) -> DataFrame:
    """Add ``order_date``: the first transaction-date form that parses, else
    the event time, else ``ingested_at``, when the message reached the broker."""
    return orders.withColumn(
        "order_date", order_timestamp(F.col("transaction_date"), F.col("event_timestamp"),
                                      ingested_at))


def _known_counters() -> list[Column]:
    return [F.count_if(F.col("__known").isNull()).alias("unknown_products"), F.count("__known").alias("known_products")]


def silver_orders(messages: DataFrame, products: DataFrame, ingested_at: Column | None = None,
                  count_unknown_as: str | None = None,
                  count_rules_as: str | None = None, keep: tuple[str, ...] = ()) -> DataFrame:
    """Order messages inner-joined to clean products, priced at the message's price.

    Unparseable messages and orders of unknown products are dropped, then
    rows failing ``valid_quantity`` or ``valid_customer_id``. Redeliveries
    stay. ``ingested_at`` defaults to the messages' own ``_ingested_at``.
    With ``count_unknown_as`` the orders dropped for an unknown product are
    counted (``unknown_products``, beside ``known_products``) under that name, and with
    ``count_rules_as`` the passed and failed rows of each rule. ``keep`` may name
    ``partition`` and ``offset``.
    """
    catalog = catalog_for_join(products).withColumn("__known", F.lit(True))
    load_time = ingested_at if ingested_at is not None else F.col("_ingested_at")
    orders = parse_order_events(messages.withColumn("__ingested_at", load_time),
                                keep=("__ingested_at", "timestamp"))
    orders = resolve_order_date(orders, F.col("timestamp"))
    if count_unknown_as:
        joined = orders.join(catalog, "product_id", "left").observe(
            count_unknown_as, *_known_counters())
        joined = joined.where(F.col("__known"))
    else:
        joined = orders.join(catalog, "product_id", "inner")
    return checked(joined, TABLE_RULES["silver_orders"], count_rules_as).select(
        "order_id", "customer_id", "store_id", "product_id", "quantity", "unit_price",
        (F.col("quantity") * F.col("unit_price")).alias("total_amount"),
        "order_date", "stock_date", "event_timestamp", "product_name", "product_brand",
        "product_retail_price", F.col("__ingested_at").alias("_ingested_at"), *keep)


def standardize_transactions(pos: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Cast point-of-sale lines to the order shape; nothing is dropped.

    ``order_date`` is the business date at midnight UTC (NULL when it does not
    parse), ``quantity`` a whole number or NULL, and ``order_id`` the
    ``TXN-<customer>-<product>-<yyyyMMdd>`` key (NULL if any part is NULL).
    """
    order_date = business_timestamp(F.col("transaction_date"))
    customer_id = id_text("customer_id")
    product_id = id_text("product_id")
    return pos.select(
        F.concat(F.lit("TXN-"), customer_id, F.lit("-"), product_id, F.lit("-"),
                 F.date_format(order_date, "yyyyMMdd")).alias("order_id"),
        customer_id.alias("customer_id"),
        id_text("store_id").alias("store_id"),
        product_id.alias("product_id"),
        order_date.alias("order_date"),
        F.col("stock_date"),
        F.trim(F.col("quantity").cast("string")).try_cast("int").alias("quantity"),
        F.lit("POS_STORE").alias("order_channel"),
        *keep)


def silver_transactions(pos: DataFrame, products: DataFrame, ingested_at: Column | None = None,
                              count_unknown_as: str | None = None,
                        count_rules_as: str | None = None) -> DataFrame:
    """Point-of-sale lines left-joined to clean products and priced from the catalog.

    No catalog match leaves a NULL price and an amount of 0; rows failing
    ``valid_quantity`` or ``valid_product_id`` are dropped; repeats stay.
    ``ingested_at`` defaults to the lines' own ``_ingested_at``; with
    ``count_unknown_as`` kept lines of unknown products are counted.
    """
    # The same catalog projection as the order join, so one broadcast serves both.
    catalog = catalog_for_join(products).withColumn("__known", F.lit(True))
    load_time = ingested_at if ingested_at is not None else F.col("_ingested_at")
    std = standardize_transactions(pos.withColumn("__ingested_at", load_time),
                                   keep=("__ingested_at",))
    joined = std.join(catalog, "product_id", "left").withColumnRenamed(
        "product_retail_price", "unit_price")
    kept = checked(joined, TABLE_RULES["silver_transactions"], count_rules_as)
    if count_unknown_as:
        kept = kept.observe(count_unknown_as, *_known_counters())
    return kept.select(
        "order_id", "customer_id", "store_id", "product_id", "order_date", "stock_date",
        "quantity", "unit_price",
        F.coalesce(F.col("quantity") * F.col("unit_price"), F.lit(0.0)).alias("total_amount"),
        "order_channel", "product_name", "product_brand",
        F.col("__ingested_at").alias("_ingested_at"))


def parse_inventory_events(messages: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Stock readings with silver names; a value that is not JSON gives all NULLs."""
    parsed = parse_json_object(messages, "value", INVENTORY_PAYLOAD, "m",
                               keep=("partition", "offset", *keep))
    fields = [F.when(F.col("m_ok"), F.col(f"m.{f.name}")).alias(f.name)
              for f in INVENTORY_PAYLOAD.fields]
    return (parsed
            .select(*fields, "partition", "offset", *keep)
            .select("event_id", "store_id", "product_id",
                    F.col("stock_level").alias("stock_on_hand"),
                    F.col("reorder_threshold").alias("reorder_level"),
                    "restock_flag",
                    F.col("event_timestamp").alias("last_updated"),
                    "partition", "offset", *keep))


def silver_inventory(messages: DataFrame, ingested_at: Column | None = None,
                     count_rules_as: str | None = None) -> DataFrame:
    """Inventory readings, dropping a NULL or negative stock (``valid_stock_count``).

    ``ingested_at`` defaults to the messages' own ``_ingested_at``.
    """
    load_time = ingested_at if ingested_at is not None else F.col("_ingested_at")
    readings = parse_inventory_events(messages.withColumn("__ingested_at", load_time),
                                      keep=("__ingested_at",))
    return checked(readings.withColumnRenamed("__ingested_at", "_ingested_at"),
                   TABLE_RULES["silver_inventory"], count_rules_as)


def silver_stores(stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Store lines left-joined to their regions; lines without a store id dropped.

    Regions lose their lineage columns; a region id present twice gives two rows.
    """
    region_cols = regions.select(F.col("region_id").alias("__rid"), "sales_region",
                                 "sales_district")
    joined = stores.join(region_cols, stores["region_id"] == region_cols["__rid"], "left")
    kept = expect_or_drop(joined, TABLE_RULES["silver_stores"])
    return kept.select(
        id_text("store_id").alias("store_id"), id_text("region_id").alias("region_id"),
        "store_name", "store_type", "store_city", "store_state", "store_phone",
        "sales_region", "sales_district", "source_file", "file_arrived_at", "line_no")
