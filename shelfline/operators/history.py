"""Type-2 dimension history.

Validity is half-open, ``[__START_AT, __END_AT)``; ``__END_AT`` is NULL while
a version is open and a key has at most one open version. A change in a
tracked column (NULLs compared as values, NaN equal to NaN) closes the open
version and opens another; a change in other columns only rewrites the open
version in place.

Two sources of change are supported:

* full snapshots (product and customer exports), numbered in time order. A
  key missing from an export is closed at that export and a key that
  returns opens a new version. An empty export is skipped.
* a change stream ordered by a sequence column (store lines ordered by
  arrival). There are no deletes; a late change is put in sequence order.

Both rebuild functions partition the work by key: a key's rows are bounded
by the number of exports (or of its distinct change times), so no key can
grow a task without bound. ``apply_snapshot`` is the incremental form used
by the scheduled refresh: it joins the open versions with one new export.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import id_text, null_safe_changed

START, END = "__START_AT", "__END_AT"

CUSTOMER_KEY = "customer_id"
CUSTOMER_TRACKED = ("customer_city", "customer_state_province", "customer_postal_code",
                    "customer_country", "marital_status", "yearly_income", "total_children",
                    "education")
CUSTOMER_COLUMNS = ("_id", "first_name", "last_name", "customer_email", "customer_phone",
                    "customer_city", "customer_state_province", "customer_postal_code",
                    "customer_country", "marital_status", "yearly_income", "total_children",
                    "education", "member_card")

PRODUCT_KEY = "product_id"
PRODUCT_TRACKED = ("product_retail_price", "product_cost", "product_brand")
PRODUCT_COLUMNS = ("_id", "product_sku", "product_name", "product_brand",
                   "product_retail_price", "product_cost", "product_weight", "recyclable")

#: Column types of the histories where the loaded documents differ (document
#: loads read every number as a double).
CUSTOMER_TYPES = {"total_children": "int"}

STORE_KEY = "store_id"
STORE_TRACKED = ("store_name", "region_id", "store_city", "store_state", "store_phone")
STORE_COLUMNS = ("region_id", "store_name", "store_type", "store_city", "store_state",
                 "store_phone")


def _changed(tracked: tuple[str, ...], prev: dict[str, Column]) -> Column:
    diffs = [~F.col(c).eqNullSafe(prev[c]) for c in tracked]
    out = diffs[0]
    for d in diffs[1:]:
        out = out | d
    return out


def snapshot_rows(docs: DataFrame, key: str, columns: tuple[str, ...]) -> DataFrame:
    """One row per key and export: NULL keys dropped, the greatest ``_id`` kept."""
    keyed = docs.where(F.col(key).isNotNull()).select(
        id_text(key).alias(key), "snapshot_no", *columns)
    latest = F.max_by(F.struct(*columns), F.col("_id"))
    return (keyed.groupBy(key, "snapshot_no").agg(latest.alias("__v"))
            .select(key, "snapshot_no", "__v.*"))


def scd2_from_snapshots(docs: DataFrame, key: str, tracked: tuple[str, ...],
                        columns: tuple[str, ...]) -> DataFrame:
    """Full history from every export in ``docs`` (column ``snapshot_no``)."""
    rows = snapshot_rows(docs, key, columns)
    # The export sequence: one row per export, so the unpartitioned window is tiny.
    seq = Window.orderBy("snapshot_no")
    exports = (docs.select("snapshot_no").distinct()
               .select("snapshot_no",
                       F.lag("snapshot_no").over(seq).alias("__prev_export"),
                       F.lead("snapshot_no").over(seq).alias("__next_export")))
    rows = rows.join(F.broadcast(exports), "snapshot_no")
    by_key = Window.partitionBy(key).orderBy("snapshot_no")
    prev = {c: F.lag(c).over(by_key) for c in tracked}
    prev_snap = F.lag("snapshot_no").over(by_key)
    starts = (prev_snap.isNull()
              | ~prev_snap.eqNullSafe(F.col("__prev_export"))
              | _changed(tracked, prev))
    versioned = (rows.withColumn("__start", starts.cast("int"))
                 .withColumn("__version", F.sum("__start").over(
                     by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    last = F.max_by(F.struct(*columns, "__next_export"), F.col("snapshot_no"))
    return (versioned.groupBy(key, "__version")
            .agg(F.min("snapshot_no").cast("bigint").alias(START), last.alias("__v"))
            .select(key, *[F.col(f"__v.{c}").alias(c) for c in columns],
                    START, F.col("__v.__next_export").cast("bigint").alias(END)))


def apply_snapshot(history: DataFrame, docs: DataFrame, snapshot_no: int, key: str,
                   tracked: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """History after applying one export numbered ``snapshot_no``.

    ``docs`` holds that export's documents. Closed versions are kept as they
    are; open versions are full-outer-joined with the export by key.
    Re-applying the newest export changes nothing. The caller skips empty
    exports and exports older than the history.
    """
    snap = (snapshot_rows(docs.withColumn("snapshot_no", F.lit(snapshot_no)), key, columns)
            .drop("snapshot_no"))
    closed = history.where(F.col(END).isNotNull())
    open_ = history.where(F.col(END).isNull())
    o, s = open_.alias("o"), snap.alias("s")
    j = o.join(s, F.col(f"o.{key}") == F.col(f"s.{key}"), "full_outer")
    in_o, in_s = F.col(f"o.{key}").isNotNull(), F.col(f"s.{key}").isNotNull()
    changed = null_safe_changed(list(tracked), "o", "s")
    snap_no = F.lit(snapshot_no).cast("bigint")
    null_end = F.lit(None).cast("bigint")

    def version(src: str, start: Column, end: Column) -> Column:
        return F.struct(F.col(f"{src}.{key}").alias(key),
                        *[F.col(f"{src}.{c}").alias(c) for c in columns],
                        start.alias(START), end.alias(END))

    # Each joined row yields one or two versions.
    out = F.when(in_o & ~in_s, F.array(version("o", F.col(f"o.{START}"), snap_no))) \
        .when(~in_o & in_s, F.array(version("s", snap_no, null_end))) \
        .when(changed, F.array(version("o", F.col(f"o.{START}"), snap_no),
                               version("s", snap_no, null_end))) \
        .otherwise(F.array(version("s", F.col(f"o.{START}"), null_end)))
    merged = j.select(F.explode(out).alias("v")).select("v.*")
    return closed.select(key, *columns, START, END).unionByName(merged)


def scd2_from_changes(lines: DataFrame, key: str, sequence: str, tie_break: str,
                      tracked: tuple[str, ...], columns: tuple[str, ...]) -> DataFrame:
    """Full history from a change stream ordered by ``sequence``.

    Among lines of one key with an equal sequence value only the greatest
    ``tie_break`` counts. A version ends where the key's next version starts.
    """
    keyed = lines.where(F.col(key).isNotNull()).select(
        id_text(key).alias(key), sequence, tie_break,
        *[id_text(c).alias(c) if c.endswith("_id") else F.col(c) for c in columns])
    per_time = (keyed.groupBy(key, sequence)
                .agg(F.max_by(F.struct(*columns), F.col(tie_break)).alias("__v"))
                .select(key, sequence, "__v.*"))
    by_key = Window.partitionBy(key).orderBy(sequence)
    prev = {c: F.lag(c).over(by_key) for c in tracked}
    starts = F.lag(sequence).over(by_key).isNull() | _changed(tracked, prev)
    versioned = (per_time.withColumn("__start", starts.cast("int"))
                 .withColumn("__version", F.sum("__start").over(
                     by_key.rowsBetween(Window.unboundedPreceding, Window.currentRow))))
    grouped = (versioned.groupBy(key, "__version")
               .agg(F.min(sequence).alias(START),
                    F.max_by(F.struct(*columns), F.col(sequence)).alias("__v")))
    by_start = Window.partitionBy(key).orderBy(START)
    return grouped.select(key, *[F.col(f"__v.{c}").alias(c) for c in columns], START,
                          F.lead(START).over(by_start).alias(END))


def current_dimension(history: DataFrame) -> DataFrame:
    """The open version of each key, with ``effective_from`` = ``__START_AT``."""
    return history.where(F.col(END).isNull()).withColumn("effective_from", F.col(START))
