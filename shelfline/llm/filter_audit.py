"""What each text filter removes, alone and in every order.

Every document gets the set of filters that it fails. Documents are counted per
part and set; 32 sets at most stand for any number of documents. A walk through
all subsets of filters switches one filter at a time and keeps the number of
survivors up to date. The difference of two subsets is what a filter removes at
that step of an order.
"""

from __future__ import annotations

import hashlib
import re
from itertools import permutations
from math import factorial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shelfline.llm.stored import stored
from shelfline.llm.tokens import rows_of

#: A: few words. B: repeated words. C: many capitals. D: marks of code or tables.
#: E: a copy of a document with a smaller id.
FILTERS = "ABCDE"
MIN_WORDS = 100
MIN_DISTINCT_PERCENT = 80
MAX_CAPITALS_PERCENT = 10
MARKS = re.compile(rb"[#$%&*|]")
CAPITALS = bytes(range(ord("A"), ord("Z") + 1))
#: Bytes that continue a character in UTF-8.
CONTINUED = bytes(range(0x80, 0xC0))
COPY = 1 << FILTERS.index("E")
FACTS_SCHEMA = "doc_id long, part string, failed int, digest binary"
AUDIT_SCHEMA = ("part string, filter_order string, step int, kept long, removed long, redundant long, "
                "unique_fails long, good_lost long, toxic_lost long, shapley long")


def text_failures(text: bytes) -> int:
    """Filters A to D that a whole text fails, as bits in their order."""
    words = text.split()
    characters = len(text.translate(None, CONTINUED))
    capitals = len(text) - len(text.translate(None, CAPITALS))
    return ((len(words) < MIN_WORDS)
            | (100 * len(set(words)) < MIN_DISTINCT_PERCENT * len(words)) << 1
            | (100 * capitals > MAX_CAPITALS_PERCENT * characters) << 2
            | (MARKS.search(text) is not None) << 3)


def audit_filters(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """One row per part (language), order of the filters and step.

    ``kept`` and ``removed`` count the step's documents, ``redundant`` those that
    an earlier filter had removed already, ``unique_fails`` those that fail this
    filter only, ``good_lost`` and ``toxic_lost`` the removed ones with such a
    label, and ``shapley`` the filter's removals summed over all orders.

    A null text counts as empty, a null language as the empty part. A document
    without an id is no copy and has no label. Of rows that repeat an id and its
    text none is a copy of the other. Without documents there are no rows.
    """
    import pyarrow as pa

    def measure(batches):
        for batch in batches:
            rows = [(doc_id, part, text_failures(text), hashlib.blake2b(text, digest_size=16).digest())
                    for doc_id, part, text in rows_of([batch], "doc_id", "part", "text")]
            yield pa.RecordBatch.from_arrays([pa.array(column, kind) for column, kind in zip(
                zip(*rows) if rows else [()] * 4, (pa.int64(), pa.string(), pa.int32(), pa.binary()))],
                names=["doc_id", "part", "failed", "digest"])

    facts = stored(documents.select("doc_id", F.coalesce("lang", F.lit("")).alias("part"),
                                    F.coalesce("text", F.lit("")).cast("binary").alias("text"))
                   .mapInArrow(measure, FACTS_SCHEMA), "filter-facts")
    first = facts.groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    marks = labels.groupBy("doc_id").agg(F.max((F.col("quality") == 1).cast("int")).alias("good"),
                                         F.max((F.col("toxic") == 1).cast("int")).alias("toxic"))
    copied = F.col("doc_id").isNotNull() & F.col("first").isNull()
    cells = (facts.join(first, ["doc_id", "digest"], "left").join(marks, "doc_id", "left")
             .groupBy("part", F.col("failed").bitwiseOR(F.when(copied, COPY).otherwise(0)).alias("failed"))
             .agg(F.count("*").alias("n"), F.coalesce(F.sum("good"), F.lit(0)).alias("good"),
                  F.coalesce(F.sum("toxic"), F.lit(0)).alias("toxic")))

    def walk(part):
        import pandas as pd

        counts = {row.failed: (row.n, row.good, row.toxic) for row in part.itertuples()}
        return pd.DataFrame([(part["part"].iloc[0], *row) for row in order_steps(counts)],
                            columns=[field.split()[0] for field in AUDIT_SCHEMA.split(", ")])

    return cells.groupBy("part").applyInPandas(walk, AUDIT_SCHEMA)


def subset_survivors(cells: dict[int, tuple[int, int, int]], filters: int = len(FILTERS)) -> list[tuple[int, int, int]]:
    """Documents (all, good, toxic) that survive each subset of filters.

    ``cells`` counts documents by the set of filters they fail. The subsets come
    in Gray-code order, so each differs from the one before in one filter.
    """
    failing = dict.fromkeys(cells, 0)
    survivors = tuple(map(sum, zip((0, 0, 0), *cells.values())))
    states, active = [survivors] * 2 ** filters, 0
    for step in range(1, 2 ** filters):
        switched = step & -step
        active ^= switched
        change = 1 if active & switched else -1
        for failed, counts in cells.items():
            if failed & switched:
                failing[failed] += change
                if failing[failed] == (change > 0):
                    survivors = tuple(total - change * count for total, count in zip(survivors, counts))
        states[active] = survivors
    return states


def order_steps(cells: dict[int, tuple[int, int, int]]) -> list[tuple]:
    """Rows of ``AUDIT_SCHEMA`` after the part, for one part's ``cells``."""
    states, size = subset_survivors(cells), len(FILTERS)
    full = 2 ** size - 1

    def removed(active: int, switched: int) -> int:
        return states[active][0] - states[active | switched][0]

    def shapley(switched: int) -> int:
        return sum(removed(active, switched) * factorial(active.bit_count()) * factorial(size - 1 - active.bit_count())
                   for active in range(full + 1) if not active & switched)

    totals = [shapley(1 << at) for at in range(size)]
    rows = []
    for order in permutations(range(size)):
        active, name = 0, "".join(FILTERS[at] for at in order)
        for step, at in enumerate(order, 1):
            before, after = states[active], states[active | 1 << at]
            lost = [b - a for b, a in zip(before, after)]
            rows.append((name, step, after[0], lost[0], removed(0, 1 << at) - lost[0],
                         removed(full ^ 1 << at, 1 << at), lost[1], lost[2], totals[at]))
            active |= 1 << at
    return rows
