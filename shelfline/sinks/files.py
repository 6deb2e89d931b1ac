"""File and message writers."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: CSV options that round-trip text, NULLs, NaN and microsecond timestamps:
#: RFC 4180 quoting and NULL as an empty field (Spark quotes an empty text).
CSV_OPTIONS = {
    "header": "true",
    "quote": '"',
    "escape": '"',
    "nullValue": "",
    "nanValue": "NaN",
    "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
    "encoding": "UTF-8",
}


#: Stand-in for a quoted empty field while reading back: Spark writes NULL as
#: an empty field and empty text as a quoted empty field, but reads both as
#: its NULL value unless the quoted one is given another value.
_EMPTY_TEXT = "\u0000"


def read_exported_csv(spark, path: str, schema) -> DataFrame:
    """Read CSV written by ``export_csv`` with its schema; NULL and empty text stay apart."""
    raw = (spark.read.schema(schema).options(**CSV_OPTIONS).option("emptyValue", _EMPTY_TEXT)
           .option("multiLine", "true").option("mode", "FAILFAST").csv(path))
    return raw.select(*[
        F.when(F.col(f.name) == _EMPTY_TEXT, F.lit("")).otherwise(F.col(f.name)).alias(f.name)
        if f.dataType.simpleString() == "string" else F.col(f.name) for f in schema.fields])


def export_csv(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as header CSV files under ``path`` and read them back.

    The rows written are counted by the write itself; the read-back count
    must match or the export fails.
    """
    obs = Observation()
    df.observe(obs, F.count(F.lit(1)).alias("rows")).write.mode("errorifexists") \
        .options(**CSV_OPTIONS).csv(path)
    back = read_exported_csv(df.sparkSession, path, df.schema)
    written = obs.get["rows"]
    read = back.count()
    if read != written:
        raise RuntimeError(f"CSV export of {written} rows read back {read} rows")
    return back


def to_messages(df: DataFrame, key: Column, fields: list[Column], topic: str) -> DataFrame:
    """Keyed JSON messages: ``key`` and ``value`` as UTF-8 bytes, plus the topic."""
    return df.select(key.cast("binary").alias("key"),
                     F.to_json(F.struct(*fields)).cast("binary").alias("value"),
                     F.lit(topic).alias("topic"))


def inventory_messages(readings: DataFrame, topic: str = "retail.inventory") -> DataFrame:
    """Silver inventory readings as inventory-topic messages keyed ``store-product``."""
    key = F.concat(F.col("store_id"), F.lit("-"), F.col("product_id"))
    fields = [F.col("event_id"), F.col("store_id"), F.col("product_id"),
              F.col("stock_on_hand").alias("stock_level"),
              F.col("reorder_level").alias("reorder_threshold"),
              F.col("restock_flag"),
              F.date_format("last_updated", "yyyy-MM-dd'T'HH:mm:ss'Z'").alias("event_timestamp")]
    return to_messages(readings, key, fields, topic)


def order_messages(orders: DataFrame, topic: str = "retail.orders") -> DataFrame:
    """Parsed orders as order-topic messages keyed by order id."""
    fields = [F.col(c) for c in ("order_id", "transaction_date", "stock_date", "product_id",
                                 "customer_id", "store_id", "quantity", "unit_price")]
    fields.append(F.date_format("event_timestamp", "yyyy-MM-dd'T'HH:mm:ss'Z'")
                  .alias("event_timestamp"))
    return to_messages(orders, F.col("order_id"), fields, topic)
