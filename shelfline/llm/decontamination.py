"""Benchmark questions inside training documents, also with changed numbers and names.

Numbers, units and names become typed placeholders, so a question and its
re-parameterised copies read the same. Windows of eight such words are looked
up by hash. A window with the question's own values always counts. One with other
values counts if each name and unit of the question is replaced by the same word
in the whole window. Numbers may change one by one, as equal numbers of a
question may stand for different things.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shelfline.llm.columns import bind, whole

WINDOW = 8
#: Questions of so many words up to a window are found inside longer texts too.
SHORT_WINDOWS = (5, 6, 7)
MIN_COVERAGE = 0.5
#: Benchmark windows that one pass over the documents looks for.
BLOCK_WINDOWS = 50_000
UNITS = ("mm", "cm", "m", "km", "inch", "inches", "feet", "foot", "yard", "yards", "mile", "miles", "mg", "g", "kg",
         "gram", "grams", "ounce", "ounces", "pound", "pounds", "ton", "tons", "ml", "l", "liter", "liters", "litre",
         "litres", "gallon", "gallons", "second", "seconds", "minute", "minutes", "hour", "hours", "day", "days",
         "week", "weeks", "month", "months", "year", "years", "dollar", "dollars", "euro", "euros", "cent", "cents",
         "percent", "degree", "degrees")
#: Set before a capitalised word inside a sentence; a character for private use.
NAME_MARK = "\ue000"
WORDS = NAME_MARK + r"?[\p{L}\p{M}]++|[0-9]++(?:[.,][0-9]++)*+"


def slot_words(text: Column) -> Column:
    """Words and numbers of a whole text, with names marked."""
    marked = F.regexp_replace(whole(text), r"(?<=[\p{Ll},;] )(?=\p{Lu}\p{Ll})", NAME_MARK)
    return F.regexp_extract_all(marked, F.lit(WORDS), F.lit(0))


def canonical(word: Column) -> Column:
    """The word in lower case, or the placeholder of its type."""
    return (F.when(word < F.lit(":"), "<number>").when(word.startswith(NAME_MARK), "<name>")
            .when(F.lower(word).isin(*UNITS), "<unit>").otherwise(F.lower(word)))


def template_windows(text: Column, wanted: list[int] | None = None, short: tuple[int, ...] = ()) -> Column:
    """Windows of the canonical text: hash, place and the words behind placeholders.

    A text shorter than a window is one window. ``short`` names shorter sizes whose
    windows are added, so that questions of that many words are found inside longer
    texts; one of fewer than five words is only found in a text that says nothing
    else. With ``wanted``, only windows with these hashes are returned.
    """
    def windows(words: Column, plain: Column) -> Column:
        def sized(size: int, places: Column) -> Column:
            def hashed(at: Column) -> Column:
                return F.xxhash64(F.slice(plain, at + 1, F.lit(size)))

            def window(at: Column) -> Column:
                slots = F.filter(F.slice(F.arrays_zip(words.alias("word"), plain.alias("plain")), at + 1, F.lit(size)),
                                 lambda pair: pair["plain"].startswith("<"))
                return F.struct(hashed(at).alias("hash"), at.alias("at"),
                                F.transform(slots, lambda pair: F.lower(pair["word"])).alias("slots"))

            if wanted is not None:
                places = F.filter(places, lambda at: hashed(at).isin(wanted))
            return F.transform(places, window)

        none = F.array().cast("array<int>")
        found = sized(WINDOW, F.when(F.size(plain) > 0, F.sequence(
            F.lit(0), F.greatest(F.size(plain) - WINDOW, F.lit(0)))).otherwise(none))
        # A text of just the short size is a window already.
        shorter = [sized(size, F.when(F.size(plain) > size, F.sequence(F.lit(0), F.size(plain) - size)).otherwise(none)) for size in short]
        return F.concat(found, *shorter) if shorter else found

    return bind(slot_words(text), lambda words: bind(
        F.transform(words, canonical), lambda plain: windows(words, plain)))


def find_leaks(documents: DataFrame, benchmark: DataFrame, min_coverage: float = MIN_COVERAGE) -> DataFrame:
    """One row per document and benchmark item that it contains.

    ``coverage`` is the share of the item's words found in the document,
    ``changed`` tells whether values behind placeholders differ. Items that read
    the same are searched once and all reported. Null and empty
    texts match nothing. A large benchmark is searched in blocks of windows,
    each in a pass of its own.
    """
    read = benchmark.select("item_id", F.size(slot_words(F.col("text"))).alias("item_words"),
                            template_windows(F.col("text")).alias("windows"))
    read = read.withColumn("content", F.xxhash64(F.transform("windows", lambda w: F.struct(w["hash"], w["slots"]))))
    alike = read.where("item_words > 0").select("content", F.col("item_id").alias("member")).distinct()
    items = (read.groupBy("content").agg(F.min_by(F.struct("item_id", "item_words", "windows"), "item_id").alias("item"))
             .select("item.item_id", "item.item_words", F.explode("item.windows").alias("window"))
             .select("item_id", "item_words", F.col("window.hash").alias("hash"), F.col("window.at").alias("item_at"),
                     F.col("window.slots").alias("item_slots")))
    short = tuple(row.item_words for row in read.where(F.col("item_words").isin(*SHORT_WINDOWS)).select("item_words").distinct().collect())
    blocks = max(1, ceil(items.count() / BLOCK_WINDOWS))
    found = None
    for number in range(blocks):
        block = items.where(F.pmod("hash", F.lit(blocks)) == number)
        wanted = [row.hash for row in block.select("hash").distinct().collect()]
        hits = (documents.select("doc_id", F.explode(template_windows(F.col("text"), wanted, short)).alias("window"))
                .select("doc_id", "window.*").join(F.broadcast(block), "hash"))
        found = hits if found is None else found.unionByName(hits)
    members = alike.join(alike.groupBy("content").agg(F.min("member").alias("item_id")), "content").select("item_id", "member")
    leaks = _consistent_copies(found, min_coverage)
    return leaks.join(members, "item_id").select("doc_id", F.col("member").alias("item_id"), *leaks.columns[2:])


def _consistent_copies(hits: DataFrame, min_coverage: float) -> DataFrame:
    pairs = F.array_distinct(F.filter(F.arrays_zip("item_slots", "slots"), lambda pair: pair["item_slots"] >= ":"))
    consistent = bind(pairs, lambda found: F.size(F.array_distinct(
        F.transform(found, lambda pair: pair["item_slots"]))) == F.size(found))
    changed = F.col("item_slots") != F.col("slots")
    copies = (hits.where(~changed | consistent)
              .groupBy("doc_id", "item_id", "item_words", (F.col("at") - F.col("item_at")).alias("begin"))
              .agg(F.collect_set("item_at").alias("places"), F.max(changed).alias("changed")))
    places = copies.select("doc_id", "item_id", "item_words", F.explode("places").alias("place"), "changed")
    words = F.array_distinct(F.flatten(F.transform(
        F.collect_set("place"), lambda at: F.sequence(at, at + WINDOW - 1))))
    return (places.groupBy("doc_id", "item_id", "item_words")
            .agg(F.least(F.size(words), F.col("item_words")).alias("matched_words"), F.min("changed").alias("changed"))
            .withColumn("coverage", F.col("matched_words") / F.col("item_words"))
            .where(F.col("coverage") >= min_coverage))
