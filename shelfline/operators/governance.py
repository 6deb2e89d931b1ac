"""Row and column governance.

These shape a result for a reader; they are not access control, since anyone
who can read the files can bypass them. Sales rows reach their region through
their store, so the row filter is a semi-join of the (large) sales side with
the small set of permitted stores, which Spark broadcasts by its size
estimate or, at run time, by its measured size.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from shelfline.schemas import PII_COLUMNS, PII_TAG

#: Groups whose members see every row and unmasked personal data.
PRIVILEGED_GROUPS = ("admins", "compliance")

#: Mask that replaces personal data.
PII_MASK = "***MASKED_PII***"

#: Scope shown for a user with no mapped region.
ADMIN_SCOPE = "ALL_REGIONS (ADMIN)"


def is_privileged(groups) -> bool:
    return any(g in PRIVILEGED_GROUPS for g in (groups or ()))


def user_regions(mapping: DataFrame, user: str) -> DataFrame:
    """Trimmed regions mapped to ``user`` (exact e-mail match)."""
    return (mapping.where(F.col("user_email") == F.lit(user))
            .select(F.trim("mapped_region").alias("__region"))
            .where(F.col("__region").isNotNull()).distinct())


def permitted_stores(stores: DataFrame, regions: DataFrame, mapping: DataFrame,
                     user: str) -> DataFrame:
    """Store ids whose region (via the store's region id) is mapped to ``user``."""
    allowed_regions = (regions.select("region_id", F.trim("sales_region").alias("__region"))
                       .join(user_regions(mapping, user), "__region", "left_semi")
                       .select(F.col("region_id").alias("__rid")).distinct())
    return (stores.join(allowed_regions,
                        F.col("region_id").try_cast("bigint") == F.col("__rid"), "left_semi")
            .select("store_id").distinct())


def filter_rows(sales: DataFrame, stores: DataFrame, regions: DataFrame, mapping: DataFrame,
                user: str, groups=None) -> DataFrame:
    """Sales rows of the user's mapped regions; privileged groups see every row.

    A store without a region, and every row for an unmapped user, is left out.
    """
    if is_privileged(groups):
        return sales
    allowed = permitted_stores(stores, regions, mapping, user)
    return sales.join(allowed, "store_id", "left_semi")


def tag_columns(df: DataFrame, columns=PII_COLUMNS, tag: str = PII_TAG) -> DataFrame:
    """Record ``tag`` in the metadata of ``columns`` so the tag travels with the schema."""
    out = df
    for c in columns:
        if c in df.columns:
            out = out.withMetadata(c, {"tags": [tag]})
    return out


def tagged_columns(schema: T.StructType, tag: str = PII_TAG) -> list[str]:
    return [f.name for f in schema.fields if tag in (f.metadata or {}).get("tags", [])]


def mask_columns(df: DataFrame, groups=None, tag: str = PII_TAG) -> DataFrame:
    """Replace every value of the tagged columns by the mask, NULLs included,
    unless the reader is in a privileged group."""
    if is_privileged(groups):
        return df
    masked = set(tagged_columns(df.schema, tag))
    return df.select(*[F.lit(PII_MASK).alias(c, metadata=df.schema[c].metadata)
                       if c in masked else F.col(c) for c in df.columns])


def user_scope(mapping: DataFrame, users: DataFrame) -> DataFrame:
    """For each user in ``users`` (column ``user``): one row per distinct mapped
    region, or one admin-scope row when the user has none."""
    regions = (users.join(mapping.select(F.col("user_email").alias("user"), "mapped_region")
                          .where(F.col("mapped_region").isNotNull()), "user", "left")
               .select("user", "mapped_region").distinct())
    # A user with no region keeps one row whose region is NULL.
    return regions.select(F.col("user").alias("logged_in_user"),
                          F.coalesce("mapped_region", F.lit(ADMIN_SCOPE))
                          .alias("active_governance_scope"))
