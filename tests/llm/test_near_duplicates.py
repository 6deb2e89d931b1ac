"""Fingerprints and classes equal those of a plain pairwise comparison."""

from __future__ import annotations

import random
import re

from xxhash import xxh64_intdigest

from shelfline.llm.components import connected_components
from shelfline.llm.simhash import fingerprint_links, near_duplicate_classes


def plain_fingerprint(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda match: match[0].lower(), text or "")
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    shingles = [" ".join(words[i:i + 3]) for i in range(max(1, len(words) - 2))] if words else []
    hashes = [xxh64_intdigest(shingle.encode(), 42) for shingle in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def plain_classes(values: dict[int, int]) -> dict[int, int]:
    classes = {key: key for key in values}
    changed = True
    while changed:
        changed = False
        for a in values:
            for b in values:
                if (values[a] ^ values[b]).bit_count() <= 2 and classes[b] < classes[a]:
                    classes[a], changed = classes[b], True
    return classes


def test_documents(documents, no_documents):
    values = {row.doc_id: plain_fingerprint(row.text) for row in documents.collect()}
    found = near_duplicate_classes(documents.withColumn("fingerprint", documents.n_chars)).collect()
    assert {row.doc_id: row.fingerprint % 2 ** 64 for row in found} == values
    assert {row.doc_id: row.component_id for row in found} == plain_classes(values)
    assert near_duplicate_classes(no_documents).count() == 0


def signed(value: int) -> int:
    return value - 2 ** 64 if value >> 63 else value


def test_links_join_exactly_what_is_two_bits_apart(spark):
    rng = random.Random(5)
    values = {0, 2 ** 64 - 1, 1 << 63}
    for _ in range(25):
        value = rng.getrandbits(64)
        for _ in range(12):
            values.add(value)
            for _ in range(rng.choice([1, 2, 3])):
                value ^= 1 << rng.randrange(64)
    frame = spark.createDataFrame([(signed(value),) for value in values], "fingerprint long")
    found = {row.node: row.component for row in connected_components(fingerprint_links(frame)).collect()}
    classes = plain_classes({signed(value): value for value in values})
    groups: dict[int, set] = {}
    for value, first in classes.items():
        groups.setdefault(first, set()).add(value)
    assert found == {value: min(group) for group in groups.values() if len(group) > 1 for value in group}


def test_long_chain_is_one_component(spark):
    links = spark.range(300).selectExpr("id AS a", "id + 1 AS b")
    assert {row.component for row in connected_components(links).collect()} == {0}
