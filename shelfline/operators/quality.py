"""Named data-quality rules.

A rule is a name and a SQL predicate. A row passes a rule only when the
predicate is true, so a NULL in the rule's column fails it. Failing rows are
dropped from the silver tables; counts of passed and failed rows per rule are
gathered while a table is written (``observe``) or by one aggregation.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F

#: Rule name to SQL predicate. NaN fails the price rule: Spark orders NaN
#: above every number, so it is excluded explicitly.
RULES = {
    "valid_store_id": "store_id IS NOT NULL",
    "valid_product_id": "product_id IS NOT NULL",
    "valid_price": "product_retail_price > 0 AND NOT isnan(product_retail_price)",
    "valid_quantity": "quantity > 0",
    "valid_customer_id": "customer_id IS NOT NULL",
    "valid_stock_count": "stock_on_hand IS NOT NULL AND stock_on_hand >= 0",
}

#: Rules of each silver table.
TABLE_RULES = {
    "silver_products": ("valid_product_id", "valid_price"),
    "silver_orders": ("valid_quantity", "valid_customer_id"),
    "silver_transactions": ("valid_quantity", "valid_product_id"),
    "silver_inventory": ("valid_stock_count",),
    "silver_stores": ("valid_store_id",),
}


def rule_passes(rule: str) -> Column:
    """True only when ``rule`` holds; NULL counts as a failure."""
    return F.coalesce(F.expr(RULES[rule]), F.lit(False))


def all_rules_pass(rules: tuple[str, ...] | list[str]) -> Column:
    return reduce(lambda a, b: a & b, [rule_passes(r) for r in rules])


def expect_or_drop(df: DataFrame, rules: tuple[str, ...] | list[str]) -> DataFrame:
    """Keep exactly the rows that pass every rule, values unchanged."""
    return df.filter(all_rules_pass(rules))


def rule_metrics(df: DataFrame, dataset: str, rules: tuple[str, ...] | list[str]) -> DataFrame:
    """Passed rows, failed rows and drop rate per rule, in one aggregation.

    A row failing two rules is counted under both. The result has one row
    per rule: ``dataset, rule, passed_records, failed_records, drop_rate_pct``.
    """
    aggs = []
    for r in rules:
        aggs.append(F.count_if(rule_passes(r)).alias(f"p_{r}"))
        aggs.append(F.count_if(~rule_passes(r)).alias(f"f_{r}"))
    counts = df.agg(*aggs)
    stacked = F.explode(F.array(*[
        F.struct(F.lit(r).alias("rule"), F.col(f"p_{r}").alias("passed_records"),
                 F.col(f"f_{r}").alias("failed_records")) for r in rules]))
    return (counts.select(stacked.alias("m"))
            .select(F.lit(dataset).alias("dataset"), "m.rule", "m.passed_records",
                    "m.failed_records")
            .withColumn("drop_rate_pct", drop_rate(F.col("passed_records"),
                                                   F.col("failed_records"))))


def drop_rate(passed: Column, failed: Column) -> Column:
    """Failed share of all rows in percent, two places, half up; NULL with no rows."""
    total = passed + failed
    return F.round(F.try_divide(failed.cast("decimal(38,6)") * 100,
                                F.nullif(total, F.lit(0))), 2).cast("double")


def rule_counters(rules: tuple[str, ...] | list[str]) -> list[Column]:
    """``count_if`` counters of passed (``p_<rule>``) and failed (``f_<rule>``) rows."""
    out = []
    for r in rules:
        out.append(F.count_if(rule_passes(r)).alias(f"p_{r}"))
        out.append(F.count_if(~rule_passes(r)).alias(f"f_{r}"))
    return out


def checked(df: DataFrame, rules: tuple[str, ...] | list[str],
            observe_as: str | None = None) -> DataFrame:
    """``expect_or_drop``, optionally counting passed and failed rows per rule
    under the observation name ``observe_as`` (batch or streaming)."""
    if observe_as:
        df = df.observe(observe_as, *rule_counters(rules))
    return expect_or_drop(df, rules)


def observed(df: DataFrame, dataset: str, rules: tuple[str, ...] | list[str]
             ) -> tuple[DataFrame, Observation]:
    """Attach rule counters to ``df``; they are filled by the action that writes it."""
    obs = Observation()
    return df.observe(obs, *rule_counters(rules)), obs


def observation_rows(dataset: str, rules: tuple[str, ...] | list[str],
                     values: dict) -> list[tuple]:
    """Counter values of an observation as ``(dataset, rule, passed, failed)`` rows."""
    return [(dataset, r, int(values.get(f"p_{r}", 0) or 0), int(values.get(f"f_{r}", 0) or 0))
            for r in rules]


def new_metrics(metrics: list[tuple], recorded: DataFrame) -> list[tuple]:
    """The counters of a run that say something new.

    ``metrics`` holds rows of ``METRICS_SCHEMA``. Counters of arriving rows are
    left out if none arrived, those of whole tables if they equal the last
    ``recorded`` ones.
    """
    last = {(row.dataset, row.rule): tuple(row.counts) for row in recorded.where("whole_table").groupBy("dataset", "rule")
            .agg(F.max_by(F.struct("passed_records", "failed_records"), "run_at").alias("counts")).collect()}
    return [row for row in metrics if (last.get(row[1:3]) != row[3:5] if row[5] else any(row[3:5]))]


#: What a refresh run records per dataset and rule.
METRICS_SCHEMA = ("run_at timestamp, dataset string, rule string, passed_records bigint, failed_records bigint, "
                  "whole_table boolean")


def metrics_history(metrics: DataFrame) -> DataFrame:
    """Rule counters recorded by successive runs, per dataset and rule.

    Counters of arriving rows are added up; of those that cover a whole table
    each time the newest stand. Returns the number of runs that recorded any,
    passed and failed rows, the drop rate and the last run time.
    """
    def total(name: str) -> Column:
        return F.when(F.bool_or("whole_table"), F.max_by(name, "run_at")).otherwise(F.sum(name)).alias(name)

    agg = metrics.groupBy("dataset", "rule").agg(
        F.count_distinct("run_at").alias("runs"), total("passed_records"), total("failed_records"),
        F.max("run_at").alias("last_run_at"))
    return (agg.select("dataset", "rule", "runs", "passed_records", "failed_records",
                       drop_rate(F.col("passed_records"), F.col("failed_records")).alias("drop_rate_pct"),
                       "last_run_at")
            .orderBy("dataset", "rule"))
