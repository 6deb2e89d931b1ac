"""Plans of the governed views: region row filter, PII mask and user scope."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shelfline.operators import dashboards, governance
from shelfline.plans import retail
from shelfline.plans.retail import REGIONAL_SALES_TAIL, SALES_CHAIN, STORE_HISTORY_CTE
from shelfline.sources.raw import read_raw

#: Reader used when none is given: a regional manager.
DEFAULT_USER = "manager1a@example.com"

#: An e-mail with no mapping, shown beside the mapped users in the scope report.
UNMAPPED_USER = "unmapped@example.com"


def region_row_filter(spark: SparkSession, root: str, user: str = DEFAULT_USER,
                      groups=None) -> DataFrame:
    """``fact_sales`` rows of the reader's mapped regions."""
    return governance.filter_rows(retail.fact_sales(spark, root), retail.dim_stores(spark, root),
                                  read_raw(spark, root, "region_records"),
                                  read_raw(spark, root, "user_region_map"), user, groups)


def governed_regional_sales(spark: SparkSession, root: str, user: str = DEFAULT_USER,
                            groups=None) -> DataFrame:
    """Regional store sales over the rows the reader may see."""
    rows = region_row_filter(spark, root, user, groups)
    return dashboards.regional_store_sales(rows, retail.dim_stores(spark, root),
                                           read_raw(spark, root, "region_records"))


def tagged_dim_customers(spark: SparkSession, root: str) -> DataFrame:
    """``dim_customers`` with its personal-data columns tagged."""
    return governance.tag_columns(retail.dim_customers(spark, root))


def pii_column_mask(spark: SparkSession, root: str, groups=None) -> DataFrame:
    """Current customers with personal data masked unless the reader is privileged."""
    return governance.mask_columns(tagged_dim_customers(spark, root), groups)


def user_scope(spark: SparkSession, root: str) -> DataFrame:
    """Scope of every mapped user and of one unmapped user."""
    mapping = read_raw(spark, root, "user_region_map")
    users = (mapping.select(F.col("user_email").alias("user"))
             .unionByName(spark.range(1).select(F.lit(UNMAPPED_USER).alias("user")))
             .distinct())
    return governance.user_scope(mapping, users)


# --- reference SQL (DuckDB, raw tables registered as views) -----------------

_PERMITTED_STORES_CTE = f""",
permitted_stores AS (
  SELECT DISTINCT d.store_id FROM dim_stores d
  JOIN region_records r ON TRY_CAST(d.region_id AS BIGINT) = r.region_id
  WHERE trim(r.sales_region) IN (
    SELECT trim(mapped_region) FROM user_region_map WHERE user_email = '{DEFAULT_USER}')),
visible_sales AS (
  SELECT * FROM fact_sales WHERE store_id IN (SELECT store_id FROM permitted_stores))
"""

REGION_ROW_FILTER_SQL = (SALES_CHAIN + "," + STORE_HISTORY_CTE + _PERMITTED_STORES_CTE
                         + " SELECT * FROM visible_sales")

GOVERNED_REGIONAL_SALES_SQL = (SALES_CHAIN + "," + STORE_HISTORY_CTE + _PERMITTED_STORES_CTE
                               + REGIONAL_SALES_TAIL.format(sales="visible_sales"))

USER_SCOPE_SQL = f"""
WITH users AS (
  SELECT DISTINCT user_email AS u FROM user_region_map
  UNION SELECT '{UNMAPPED_USER}'),
scopes AS (
  SELECT DISTINCT users.u, m.mapped_region FROM users
  LEFT JOIN (SELECT * FROM user_region_map WHERE mapped_region IS NOT NULL) m
    ON m.user_email = users.u)
SELECT u AS logged_in_user, COALESCE(mapped_region, 'ALL_REGIONS (ADMIN)')
       AS active_governance_scope
FROM scopes
"""
