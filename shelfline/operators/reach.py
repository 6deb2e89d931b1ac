"""Distinct customers and typical sale amounts of any period, from daily summaries.

A summary holds sketches, small structures that merge: the customers of a month are
estimated from its days without counting a customer twice. Summaries of the same day
from separate sets of sales merge likewise.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Size of the customer sketch as a power of two; its standard error is 0.8%, also after merging.
CUSTOMER_SKETCH_BITS = 14
#: Size of the amount sketch; a quartile's rank is off by less than 0.5%.
AMOUNT_SKETCH_SIZE = 1000
PERIODS = ("month", "quarter", "year")
SUMMARY_SCHEMA = "day date, sales_rows bigint, customers binary, amounts binary"


def daily_summaries(sales: DataFrame) -> DataFrame:
    """One summary per UTC day of ``order_date``; sales without a date are left out."""
    return (sales.where("order_date IS NOT NULL").groupBy(F.to_date("order_date").alias("day"))
            .agg(F.count("*").alias("sales_rows"), F.hll_sketch_agg("customer_id", CUSTOMER_SKETCH_BITS).alias("customers"),
                 F.kll_sketch_agg_double("total_amount", AMOUNT_SKETCH_SIZE).alias("amounts")))


def _reach() -> list[Column]:
    """Figures of a group of summaries; the quartiles are null if no sale has an amount."""
    amounts = F.kll_merge_agg_double("amounts", AMOUNT_SKETCH_SIZE)
    return [F.sum("sales_rows").alias("sales_rows"), F.hll_sketch_estimate(F.hll_union_agg("customers")).alias("customers"),
            *(F.when(F.kll_sketch_get_n_double(amounts) > 0, F.kll_sketch_get_quantile_double(amounts, F.lit(share)))
              .alias(f"amount_p{round(100 * share)}") for share in (0.25, 0.5, 0.75))]


def reach_by_period(summaries: DataFrame) -> DataFrame:
    """Customers and quartiles of the sale amount per calendar month, quarter and year."""
    starts = F.array(*(F.struct(F.lit(period).alias("period"), F.trunc("day", period).alias("period_start")) for period in PERIODS))
    return summaries.select("*", F.inline(starts)).groupBy("period", "period_start").agg(*_reach())


def reach_between(summaries: DataFrame, first: dt.date, last: dt.date) -> DataFrame:
    """The same figures for the days from ``first`` to ``last``, in one row."""
    return summaries.where(F.col("day").between(F.lit(first), F.lit(last))).agg(*_reach())
