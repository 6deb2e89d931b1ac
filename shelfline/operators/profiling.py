"""Landing-table profiling: counts, per-file counts, column statistics,
reference keys and lineage stamps."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.functions.columns import nan_to_null

#: Price given to a product key whose price is missing, NaN or zero.
DEFAULT_UNIT_PRICE = 2.50

#: Relative error bound of the approximate quartiles (1 / accuracy).
QUARTILE_ACCURACY = 10000


def table_counts(tables: list[tuple[str, DataFrame, str]]) -> DataFrame:
    """Row count and latest time of several tables, one row each.

    ``tables`` holds ``(name, df, time_column)``; each table is one global
    aggregation and the results are unioned.
    """
    parts = [df.agg(F.lit(name).alias("table_name"), F.count(F.lit(1)).alias("row_count"),
                    F.max(time_col).cast("timestamp").alias("latest_at"))
             for name, df, time_col in tables]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def file_counts(df: DataFrame, file_col: str = "source_file",
                time_col: str = "file_arrived_at") -> DataFrame:
    """Rows per source file and ingestion time, repeats included."""
    return df.groupBy(file_col, time_col).agg(F.count(F.lit(1)).alias("record_count"))


def column_profile(df: DataFrame, columns: list[str]) -> DataFrame:
    """Count, mean, sample deviation, minimum, quartiles and maximum per column.

    The columns are unpivoted to ``(column_name, value)`` pairs and profiled
    with one grouped aggregation; NaN counts as NULL. Quartiles are
    approximate (values of the column, rank error at most 1/accuracy).
    """
    pairs = F.explode(F.array(*[F.struct(F.lit(c).alias("column_name"),
                                         nan_to_null(F.col(c).cast("double")).alias("v"))
                                for c in columns]))
    long = df.select(pairs.alias("p")).select("p.column_name", "p.v").where(F.col("v").isNotNull())
    q = F.percentile_approx("v", [0.25, 0.5, 0.75], QUARTILE_ACCURACY)
    prof = long.groupBy("column_name").agg(
        F.count("v").alias("value_count"), F.avg("v").alias("mean"),
        F.stddev_samp("v").alias("stddev"), F.min("v").alias("min_value"),
        q.alias("__q"), F.max("v").alias("max_value"))
    names = df.sparkSession.createDataFrame([(c,) for c in columns], "column_name string")
    full = names.join(prof, "column_name", "left")
    return full.select(
        "column_name", F.coalesce("value_count", F.lit(0)).cast("bigint").alias("value_count"),
        "mean", "stddev", "min_value",
        F.col("__q")[0].alias("p25"), F.col("__q")[1].alias("p50"), F.col("__q")[2].alias("p75"),
        "max_value")


def _keys(df: DataFrame, kind: str, key: Column, price: Column | None = None) -> DataFrame:
    k = F.trim(key)
    rows = df.select(k.alias("key_value"),
                     (price if price is not None else F.lit(None).cast("double")).alias("p"))
    rows = rows.where(F.col("key_value").isNotNull() & (F.col("key_value") != ""))
    return (rows.groupBy("key_value").agg(F.max("p").alias("unit_price"))
            .select(F.lit(kind).alias("kind"), "key_value", "unit_price"))


def reference_keys(stores: DataFrame, customers: DataFrame, calendar: DataFrame,
                   products: DataFrame) -> DataFrame:
    """Distinct trimmed keys of the store, customer, date and product dimensions.

    Product keys fall back to the document id and carry a unit price, the
    default price standing in for a missing, NaN or zero one.
    """
    price = nan_to_null("product_retail_price")
    unit_price = F.when(price.isNull() | (price == 0), F.lit(DEFAULT_UNIT_PRICE)).otherwise(price)
    return (_keys(stores, "store", F.col("store_id").cast("string"))
            .unionByName(_keys(customers, "customer", F.col("customer_id").cast("string")))
            .unionByName(_keys(calendar, "date", F.col("date")))
            .unionByName(_keys(products, "product",
                               F.coalesce(F.col("product_id").cast("string"), F.col("_id")),
                               unit_price)))


def with_lineage(df: DataFrame, at: Column, folder: str | None = None,
                 file_col: str | None = None, source_system: str | None = None) -> DataFrame:
    """Stamp rows with their load time and either their file or their source system."""
    if file_col is not None:
        path = F.concat(F.lit(folder.rstrip("/") + "/"), F.col(file_col))
        return (df.withColumn("_ingested_at", at)
                .withColumn("_source_file", path)
                .withColumn("_source_file_name", F.col(file_col))
                .withColumn("_source_system", F.lit(None).cast("string")))
    return (df.withColumn("_ingested_at", at)
            .withColumn("_source_file", F.lit(None).cast("string"))
            .withColumn("_source_file_name", F.lit(None).cast("string"))
            .withColumn("_source_system", F.lit(source_system)))


def rescued_counts(lines: DataFrame, rescue_col: str = "_rescued_data",
                   file_col: str = "_source_file_name") -> DataFrame:
    """Lines and rescued lines per source file of landed CSV lines."""
    return (lines.select(F.col(file_col).alias("source_file"),
                         F.col(rescue_col).isNotNull().alias("__rescued"))
            .groupBy("source_file")
            .agg(F.count(F.lit(1)).alias("lines"), F.count_if("__rescued").alias("rescued_lines")))
