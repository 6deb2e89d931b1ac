"""Declared schemas of the lakehouse inputs and outputs.

Message payloads and the audit log have fixed schemas; CSV files are read
against a declared schema so that a streaming read never needs inference.
"""

from __future__ import annotations

from pyspark.sql import types as T

# Order message payload. Ids travel as text; quantity and price as numbers.
ORDER_PAYLOAD = T.StructType([
    T.StructField("order_id", T.StringType()),
    T.StructField("transaction_date", T.StringType()),
    T.StructField("stock_date", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("quantity", T.IntegerType()),
    T.StructField("unit_price", T.DoubleType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

# Inventory message payload: one stock level reading of a store-product pair.
INVENTORY_PAYLOAD = T.StructType([
    T.StructField("event_id", T.StringType()),
    T.StructField("store_id", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("stock_level", T.IntegerType()),
    T.StructField("reorder_threshold", T.IntegerType()),
    T.StructField("restock_flag", T.BooleanType()),
    T.StructField("event_timestamp", T.TimestampType()),
])

# Broker envelope of a message topic.
MESSAGE_ENVELOPE = T.StructType([
    T.StructField("key", T.BinaryType()),
    T.StructField("value", T.BinaryType()),
    T.StructField("topic", T.StringType()),
    T.StructField("partition", T.IntegerType()),
    T.StructField("offset", T.LongType()),
    T.StructField("timestamp", T.TimestampType()),
    T.StructField("timestampType", T.IntegerType()),
])

# The audit log; the first six columns are required.
AUDIT_REQUIRED = ("timestamp", "environment", "pipeline_name", "step_name",
                  "status", "records_processed")
AUDIT_LOG = T.StructType([
    T.StructField("timestamp", T.TimestampType(), False),
    T.StructField("environment", T.StringType(), False),
    T.StructField("pipeline_name", T.StringType(), False),
    T.StructField("step_name", T.StringType(), False),
    T.StructField("status", T.StringType(), False),
    T.StructField("records_processed", T.LongType(), False),
    T.StructField("execution_time_seconds", T.DoubleType()),
    T.StructField("error_message", T.StringType()),
    T.StructField("metadata", T.StringType()),
])
AUDIT_PARTITIONS = ("environment", "status")

# Point-of-sale CSV lines: dates and quantity stay text as written.
POS_CSV = T.StructType([
    T.StructField("transaction_date", T.StringType()),
    T.StructField("stock_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("quantity", T.StringType()),
])

# The same lines against the strict declared types used to rescue bad lines.
POS_CSV_STRICT = T.StructType([
    T.StructField("transaction_date", T.StringType()),
    T.StructField("stock_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("customer_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

STORES_CSV = T.StructType([
    T.StructField("store_id", T.LongType()),
    T.StructField("region_id", T.LongType()),
    T.StructField("store_name", T.StringType()),
    T.StructField("store_type", T.StringType()),
    T.StructField("store_city", T.StringType()),
    T.StructField("store_state", T.StringType()),
    T.StructField("store_phone", T.StringType()),
    T.StructField("line_no", T.IntegerType()),
])

REGIONS_CSV = T.StructType([
    T.StructField("region_id", T.LongType()),
    T.StructField("sales_region", T.StringType()),
    T.StructField("sales_district", T.StringType()),
])

CALENDAR_CSV = T.StructType([T.StructField("date", T.StringType())])

RETURNS_CSV = T.StructType([
    T.StructField("return_date", T.StringType()),
    T.StructField("product_id", T.LongType()),
    T.StructField("store_id", T.LongType()),
    T.StructField("quantity", T.IntegerType()),
])

# Product and customer documents as exported. Numbers are read as doubles
# (the document store keeps one numeric type), except the key: it is read as
# text, which keeps all digits, and becomes a bigint on load. Values JSON cannot hold, such as the export time, arrive as text.
PRODUCT_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("exported_at", T.StringType()),
    T.StructField("product_id", T.StringType()),
    T.StructField("product_sku", T.StringType()),
    T.StructField("product_name", T.StringType()),
    T.StructField("product_brand", T.StringType()),
    T.StructField("product_retail_price", T.DoubleType()),
    T.StructField("product_cost", T.DoubleType()),
    T.StructField("product_weight", T.DoubleType()),
    T.StructField("recyclable", T.BooleanType()),
])

CUSTOMER_DOCUMENT = T.StructType([
    T.StructField("_id", T.StringType()),
    T.StructField("exported_at", T.StringType()),
    T.StructField("customer_id", T.StringType()),
    *[T.StructField(c, T.StringType()) for c in (
        "first_name", "last_name", "customer_email", "customer_phone", "customer_city",
        "customer_state_province", "customer_postal_code", "customer_country",
        "marital_status", "yearly_income")],
    T.StructField("total_children", T.DoubleType()),
    T.StructField("education", T.StringType()),
    T.StructField("member_card", T.StringType()),
])

# Column tag that marks personal data; masked for readers outside the
# admin and compliance groups.
PII_TAG = "PII"
PII_COLUMNS = ("customer_email", "customer_phone")
