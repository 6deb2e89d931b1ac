"""Source records that do not reach a silver table, each with its text and the reasons.

The same parsing and rules decide here and in the silver tables, so a record is
either there or here. Every rule is checked, whatever else fails. A message
whose value is no JSON object is only ``unreadable``.
"""

from __future__ import annotations

from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.functions.messages import parse_json_object
from shelfline.operators import silver
from shelfline.operators.quality import TABLE_RULES, rule_passes
from shelfline.schemas import INVENTORY_PAYLOAD, ORDER_PAYLOAD
from shelfline.sources.files import RESCUE_COLUMN

REJECT_SCHEMA = "record_id string, reason string, raw_record string"
UNREADABLE = "unreadable"
UNKNOWN_PRODUCT = "unknown_product"


def _rejected(rows: DataFrame, rules: tuple[str, ...], known: Column | None = None, readable: Column | None = None) -> DataFrame:
    """A row per record and failed rule; copies of a record count once."""
    passes = {rule: rule_passes(rule) for rule in rules}
    if known is not None:
        passes[UNKNOWN_PRODUCT] = known
    reasons, accepted = F.array(*(F.when(~passed, reason) for reason, passed in passes.items())), reduce(and_, passes.values())
    if readable is not None:
        reasons, accepted = F.when(readable, reasons).otherwise(F.array(F.lit(UNREADABLE))), readable & accepted
    # Most records pass; their reasons, text and ids need not be put together.
    return (rows.where(~accepted).select("record_id", F.explode(reasons).alias("reason"), "raw_record")
            .where("reason IS NOT NULL").dropDuplicates(["record_id", "reason"]))


def _as_arrived(lines: DataFrame, record_id: Column) -> DataFrame:
    """Lines with their id and text: the raw line if a field did not fit, else its fields as JSON."""
    fields = F.to_json(F.struct(*(name for name in lines.columns if name != RESCUE_COLUMN)))
    raw = F.coalesce(F.col(RESCUE_COLUMN), fields) if RESCUE_COLUMN in lines.columns else fields
    return lines.select("*", record_id.alias("record_id"), raw.alias("raw_record"))


def line_number_id(file: str = "source_file", line: str = "line_no") -> Column:
    return F.concat_ws(":", file, F.col(line).cast("string"))


def line_content_id(file: str, columns: list[str]) -> Column:
    """An id for lines of files without line numbers: equal lines of a file share it."""
    return F.concat_ws(":", file, F.hex(F.xxhash64(*columns)))


def rejected_transactions(lines: DataFrame, record_id: Column) -> DataFrame:
    rows = silver.standardize_transactions(_as_arrived(lines, record_id), keep=("record_id", "raw_record"))
    return _rejected(rows, TABLE_RULES["silver_transactions"])


def rejected_stores(lines: DataFrame, record_id: Column) -> DataFrame:
    return _rejected(_as_arrived(lines, record_id), TABLE_RULES["silver_stores"])


def rejected_products(newest_docs: DataFrame) -> DataFrame:
    return _rejected(_as_arrived(newest_docs, F.col("_id")), TABLE_RULES["silver_products"])


def _messages(messages: DataFrame, payload: T.StructType, fields: tuple[str, ...]) -> DataFrame:
    """Messages with the ``fields`` that their rules read, their id and their text, both put together after the parse."""
    judged = T.StructType([payload[name] for name in fields])
    text = F.col("value").cast("string")
    raw = F.when(F.is_valid_utf8(text), text).otherwise(F.hex("value"))
    return parse_json_object(messages, "value", judged, "m", keep=("value", "partition", "offset")).select(
        "m_ok", "m.*", F.concat_ws(":", "partition", "offset").alias("record_id"), F.coalesce(raw, F.lit("")).alias("raw_record"))


def rejected_orders(messages: DataFrame, products: DataFrame) -> DataFrame:
    """Orders that fail a rule or whose product is in no clean product."""
    known = products.select("product_id").distinct().withColumn("known", F.lit(True))
    rows = _messages(messages, ORDER_PAYLOAD, ("product_id", "customer_id", "quantity")).join(known, "product_id", "left")
    return _rejected(rows, TABLE_RULES["silver_orders"], F.col("known").isNotNull(), F.col("m_ok"))


def rejected_inventory(messages: DataFrame) -> DataFrame:
    rows = _messages(messages, INVENTORY_PAYLOAD, ("stock_level",)).withColumnRenamed("stock_level", "stock_on_hand")
    return _rejected(rows, TABLE_RULES["silver_inventory"], readable=F.col("m_ok"))
