"""Column-level helpers built from Spark's built-in functions (no UDFs)."""

from shelfline.functions.columns import (
    id_text,
    nan_to_null,
    null_safe_changed,
    round_money,
)
from shelfline.functions.dates import first_timestamp, order_timestamp
from shelfline.functions.messages import parse_json_object

__all__ = [
    "first_timestamp",
    "id_text",
    "nan_to_null",
    "null_safe_changed",
    "order_timestamp",
    "parse_json_object",
    "round_money",
]
