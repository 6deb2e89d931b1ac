"""Dashboard queries over the star schema and the silver tables.

Money totals are exact decimal sums rounded half up and returned as doubles.
Every limit is taken over a total order so that results are repeatable.
Dimension sides (current products, stores, regions) carry no broadcast hint:
Spark broadcasts them when their estimated size is under
``spark.sql.autoBroadcastJoinThreshold``, and adaptive execution converts the
join at run time from measured sizes; larger dimensions are shuffle-joined.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shelfline.functions.columns import (
    as_money, money_sum, nan_to_null, round_money)
from shelfline.operators.gold import latest_readings

#: Share of the retail price taken as cost when a product has no cost.
DEFAULT_COST_RATIO = 0.6


def profit_margin(sales: DataFrame, products: DataFrame,
                  cost_ratio: float = DEFAULT_COST_RATIO) -> DataFrame:
    """One row: total revenue, total profit and the margin in percent.

    A sale with no product, or a product with neither cost nor price, has a
    NULL profit: it is left out of the profit but counts in the revenue.
    NaN costs and prices count as missing.
    """
    dims = products.select(
        "product_id",
        F.coalesce(nan_to_null("product_cost"),
                   nan_to_null("product_retail_price") * F.lit(cost_ratio)).alias("__cost"))
    joined = sales.join(dims, "product_id", "left")
    revenue = as_money("daily_revenue")
    profit = revenue - as_money(F.col("total_units_sold") * F.col("__cost"))
    totals = joined.agg(F.sum(revenue).alias("rev"),
                        F.sum(profit).alias("prof"))
    return totals.select(
        round_money(F.col("rev")).alias("total_revenue"),
        round_money(F.col("prof")).alias("total_profit"),
        F.round(F.try_divide(F.col("prof") * 100, F.nullif(F.col("rev"), F.lit(0))), 2)
        .cast("double").alias("profit_margin_pct"))


def yoy_revenue_growth(sales: DataFrame) -> DataFrame:
    """Monthly revenue against the same month one year earlier.

    The prior revenue comes from a range window over the years of each month
    (exactly one year back, so a missing year gives NULL rather than an older
    one), over the small monthly aggregate: the sales are read once, with no
    self-join. The NULL-date group has no prior year. Growth is NULL when the
    prior revenue is NULL or 0.
    """
    monthly = (sales.groupBy(F.year("order_date").alias("y"), F.month("order_date").alias("m"))
               .agg(money_sum("daily_revenue").alias("rev")))
    year_before = Window.partitionBy("m").orderBy("y").rangeBetween(-1, -1)
    prior = F.when(F.col("y").isNotNull(), F.max("rev").over(year_before))
    joined = monthly.withColumn("prior", prior)
    growth = F.try_divide((F.col("rev") - F.col("prior")) * 100,
                          F.nullif(F.col("prior"), F.lit(0)))
    return (joined.select(
        F.col("y").alias("current_year"),
        F.date_format(F.make_date(F.lit(2000), F.col("m"), F.lit(1)), "MMM").alias("month_name"),
        F.col("rev").cast("double").alias("current_year_revenue"),
        F.col("prior").cast("double").alias("prior_year_revenue"),
        F.round(growth, 2).cast("double").alias("yoy_growth_pct"),
        F.col("m").alias("__m"))
        .orderBy(F.col("current_year").desc_nulls_last(), F.col("__m").asc_nulls_last())
        .drop("__m"))


def brand_performance(sales: DataFrame, products: DataFrame) -> DataFrame:
    """Revenue and units per brand; sales of no current product are left out."""
    dims = products.select(
        "product_id", F.coalesce("product_brand", F.lit("Unbranded")).alias("product_brand"))
    return (sales.join(dims, "product_id", "inner")
            .groupBy("product_brand")
            .agg(round_money(money_sum("daily_revenue")).alias("brand_revenue"),
                 F.sum("total_units_sold").cast("bigint").alias("total_units_sold"))
            .orderBy(F.col("brand_revenue").desc_nulls_last(), "product_brand"))


def order_velocity(orders: DataFrame, as_of=None, hours: int = 24,
                   time_col: str = "order_date") -> DataFrame:
    """Distinct orders and units per minute over the ``hours`` before ``as_of``.

    ``as_of`` defaults to the latest order time. Later rows count too.
    """
    cutoff_base = (F.lit(as_of).cast("timestamp") if as_of is not None
                   else orders.select(F.max(time_col)).scalar())
    cutoff = cutoff_base - F.expr(f"INTERVAL {int(hours)} HOURS")
    return (orders.where(F.col(time_col) >= cutoff)
            .groupBy(F.date_trunc("minute", time_col).alias("streaming_minute"))
            .agg(F.count_distinct("order_id").alias("orders_per_minute"),
                 F.sum("quantity").cast("bigint").alias("units_per_minute"))
            .orderBy("streaming_minute"))


#: Buckets of an order sketch as a power of two; about 1% error at this size.
ORDER_SKETCH_SIZE = 14


def order_velocity_approx(orders: DataFrame, time_col: str = "order_date") -> DataFrame:
    """Approximate distinct orders and exact units per minute over the whole
    history. A minute's sketch grows with its orders, so quiet minutes stay small."""
    return (orders.where(F.col(time_col).isNotNull())
            .groupBy(F.date_trunc("minute", time_col).alias("streaming_minute"))
            .agg(F.hll_sketch_estimate(
                F.hll_sketch_agg("order_id", ORDER_SKETCH_SIZE)).alias("orders_per_minute_approx"),
                 F.sum("quantity").cast("bigint").alias("units_per_minute"))
            .orderBy("streaming_minute"))


def low_inventory_alerts(inventory: DataFrame) -> DataFrame:
    """The latest reading per store and product, kept when restock is flagged or
    the stock is at or below the reorder level. Older low readings never alert."""
    latest = latest_readings(inventory)
    keep = F.coalesce(F.col("restock_flag"), F.lit(False)) | F.coalesce(
        F.col("stock_on_hand") <= F.col("reorder_level"), F.lit(False))
    return (latest.where(keep)
            .select("store_id", "product_id", "stock_on_hand", "reorder_level",
                    "restock_flag", "last_updated")
            .orderBy(F.col("stock_on_hand").asc_nulls_first(), "store_id", "product_id"))


def regional_store_sales(sales: DataFrame, stores: DataFrame, regions: DataFrame) -> DataFrame:
    """Revenue and transactions per sales region and store; the region falls
    back to the store's state. A region id listed twice counts twice."""
    dims = stores.select("store_id", "region_id", "store_name", "store_city", "store_state")
    reg = regions.select(F.col("region_id").alias("__rid"), "sales_region")
    dims = dims.join(reg, F.col("region_id").try_cast("bigint") == F.col("__rid"), "left")
    dims = dims.select(
        "store_id", F.coalesce("sales_region", "store_state").alias("store_region"),
        "store_name", "store_city", "store_state")
    return (sales.join(dims, "store_id", "inner")
            .groupBy("store_region", "store_name", "store_city", "store_state")
            .agg(round_money(money_sum("daily_revenue")).alias("regional_revenue"),
                 F.sum("order_count").cast("bigint").alias("total_transactions"))
            .orderBy(F.col("regional_revenue").desc_nulls_last(), "store_region",
                     "store_name", "store_city", "store_state"))


def top_stores(sales: DataFrame, stores: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling stores (by name and city) with their rank.

    Ranks use unrounded revenue and skip after ties. The limit is taken
    first: every group with a larger revenue sorts before a kept group, so
    ranking the kept groups alone gives the same ranks.
    """
    dims = stores.select("store_id", "store_name", "store_city")
    per_store = (sales.join(dims, "store_id", "inner")
                 .groupBy("store_name", "store_city")
                 .agg(money_sum("daily_revenue").alias("rev")))
    order = [F.col("rev").desc_nulls_last(), F.col("store_name").asc_nulls_first(),
             F.col("store_city").asc_nulls_first()]
    top = per_store.orderBy(*order).limit(n)
    rank = F.rank().over(Window.orderBy(F.col("rev").desc_nulls_last()))
    return (top.select("store_name", "store_city", round_money(F.col("rev")).alias("store_revenue"),
                       rank.cast("int").alias("regional_rank"), "rev")
            .orderBy(F.col("regional_rank"), F.col("store_name").asc_nulls_first(),
                     F.col("store_city").asc_nulls_first())
            .drop("rev"))


def return_rates(returns: DataFrame, sales: DataFrame) -> DataFrame:
    """Returned against sold units per store and product that has returns.

    Return lines without a product, store or quantity are left out; sold
    units come from the daily sales fact (0 when the pair sold nothing), and
    the rate is NULL when nothing was sold. Both sides are aggregated to one
    row per pair before they are joined.
    """
    returned = (returns.where(F.col("product_id").isNotNull() & F.col("store_id").isNotNull()
                              & F.col("quantity").isNotNull())
                .groupBy(F.col("store_id").cast("string").alias("store_id"),
                         F.col("product_id").cast("string").alias("product_id"))
                .agg(F.sum("quantity").cast("bigint").alias("returned_units")))
    sold = (sales.groupBy("store_id", "product_id")
            .agg(F.sum("total_units_sold").cast("bigint").alias("units_sold")))
    joined = returned.join(sold, ["store_id", "product_id"], "left")
    units_sold = F.coalesce(F.col("units_sold"), F.lit(0)).cast("bigint")
    rate = F.round(F.try_divide(F.col("returned_units").cast("decimal(38,0)") * 100,
                                F.nullif(units_sold, F.lit(0)).cast("decimal(38,0)")), 2)
    return (joined.select("store_id", "product_id", "returned_units",
                          units_sold.alias("units_sold"),
                          rate.cast("double").alias("return_rate_pct"))
            .orderBy(F.col("return_rate_pct").desc_nulls_last(), "store_id", "product_id"))
