"""Rules on word statistics and a likelihood ratio that keep or reject documents.

Words and word pairs are hashed into a fixed number of buckets. The ratio of a
bucket's share in trusted texts to its share in the whole corpus tells which of
the two a text resembles; the mean log ratio over its words does not depend on
its length. Counts cover every document, and every document gets a verdict.
"""

from __future__ import annotations

from math import log

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import bind, blank_split_words, whole, window_starts

BUCKETS = 16_384
#: Lowest mean log ratio per word of a text that is kept.
MIN_RATIO = -0.1
MIN_WORDS = 50
MAX_REPEATED_PERCENT = 50
REPEAT_WINDOW = 3


def word_statistics(text: Column, words: Column) -> dict[str, Column]:
    """Statistics of a whole text and its ``words``."""
    lines = F.filter(F.split(whole(text), "\n", -1), lambda line: F.btrim(line, F.lit(" \t\x0b\f\r")) != "")
    return {
        "n_words": F.size(words).cast("long"),
        "word_chars": F.length(F.array_join(words, "")).cast("long"),
        "n_symbols": F.length(F.regexp_replace(whole(text), r"[^#*$%&|<>]++", "")).cast("long"),
        "n_dup_lines": bind(lines, lambda kept: F.size(kept) - F.size(F.array_distinct(kept))).cast("long"),
        "n_repeat_words": repeated_words(words).cast("long"),
    }


def repeated_words(words: Column) -> Column:
    """Words inside 3-word windows that occur twice or more in the text.

    Windows are compared by 64-bit hashes. Sorting them brings equal ones
    together; the places of those are sorted again and their union measured.
    """
    def covered(hashes: Column) -> Column:
        placed = F.array_sort(F.transform(hashes, lambda value, at: F.struct(value.alias("value"), at.alias("at"))))
        repeated = bind(placed, lambda rows: F.transform(
            F.filter(rows, lambda row, i: F.coalesce(F.get(rows, i - 1)["value"] == row["value"], F.lit(False))
                     | F.coalesce(F.get(rows, i + 1)["value"] == row["value"], F.lit(False))), lambda row: row["at"]))
        return bind(F.array_sort(repeated), lambda places: F.aggregate(
            F.transform(places, lambda at, i: F.least(
                F.lit(REPEAT_WINDOW), F.coalesce(F.get(places, i + 1) - at, F.lit(REPEAT_WINDOW)))),
            F.lit(0), lambda total, width: total + width))

    hashes = F.transform(window_starts(F.size(words), REPEAT_WINDOW), lambda at: F.xxhash64(
        F.get(words, at), F.get(words, at + 1), F.get(words, at + 2)))
    return bind(hashes, lambda values: F.when(F.size(F.array_distinct(values)) == F.size(values), 0)
                .otherwise(covered(values)))


def word_buckets(words: Column) -> Column:
    """The buckets of every word and of every word with the one before it."""
    return F.flatten(F.transform(words, lambda word, at: F.array(
        F.pmod(F.xxhash64(word), F.lit(BUCKETS)).cast("int"),
        F.pmod(F.xxhash64(F.get(words, at - 1), word), F.lit(BUCKETS)).cast("int"))))


def bucket_ratios(documents: DataFrame, trusted: DataFrame) -> list[float]:
    """Log ratio of every bucket's share in trusted texts to its share in all texts.

    ``trusted`` names documents by ``doc_id``; all of them form the target. The
    result has one number per bucket, however large the corpus is. Without
    trusted texts it is all zeros.
    """
    # Texts meet the trusted ids by a shuffle at every size, as no bound holds for these ids.
    chosen = (trusted.select("doc_id").where("doc_id IS NOT NULL").distinct().withColumn("chosen", F.lit(1))
              .hint("shuffle_hash"))
    buckets = documents.join(chosen, "doc_id", "left").select(
        "chosen", F.explode(bind(blank_split_words(F.col("text")), word_buckets)).alias("bucket"))
    counts = buckets.groupBy("bucket").agg(F.count("*").alias("raw"), F.count("chosen").alias("target")).collect()
    raw, target = [1.0] * BUCKETS, [1.0] * BUCKETS
    for row in counts:
        raw[row.bucket] += row.raw
        target[row.bucket] += row.target
    if sum(target) == BUCKETS:
        return [0.0] * BUCKETS
    scale = log(sum(raw) / sum(target))
    return [log(t / r) + scale for t, r in zip(target, raw)]


def judge_documents(documents: DataFrame, ratios: list[float], min_ratio: float = MIN_RATIO) -> DataFrame:
    """``documents`` with word statistics, ``ratio``, ``base_failed`` and ``kept``.

    A text of fewer than 50 words, or with more than half of its words in
    repeated windows, fails the base rules and is not kept, whatever its ratio.
    Null and empty texts have no words. Columns of the same names are replaced.
    """
    table = F.split(F.lit(",".join(map(repr, ratios))), ",").cast("array<double>")

    def measured(words: Column) -> Column:
        total = F.aggregate(word_buckets(words), F.lit(0.0), lambda sum_, bucket: sum_ + F.get(table, bucket))
        ratio = F.when(F.size(words) > 0, total / F.size(words)).otherwise(0.0)
        return F.struct(*(value.alias(name) for name, value in word_statistics(F.col("text"), words).items()),
                        ratio.alias("ratio"))

    facts = documents.withColumn("_facts", bind(blank_split_words(F.col("text")), measured))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "ratio"]
    failed = ((F.col("_facts.n_words") < MIN_WORDS)
              | (100 * F.col("_facts.n_repeat_words") > MAX_REPEATED_PERCENT * F.col("_facts.n_words")))
    return facts.withColumns({**{name: F.col(f"_facts.{name}") for name in names}, "base_failed": failed,
                              "kept": ~failed & (F.col("_facts.ratio") >= min_ratio)}).drop("_facts")
