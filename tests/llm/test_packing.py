"""Packed sequences hold every token once; totals follow signed changes."""

from __future__ import annotations

import os
import random
import struct
from array import array
from collections import defaultdict

import pytest
from tokenizers import Tokenizer

from shelfline.llm.packing import WINDOWS, pack_documents, pack_sequences, step_groups
from shelfline.llm.token_counts import (
    changes_between, commit_changes, deleted, document_token_counts, inserted, token_totals)
from shelfline.llm.tokens import WordEncoder, tokenizer_definition
from shelfline.session import work_path

NAME = "word_bpe_49k.json"


@pytest.fixture(scope="module")
def definition():
    return tokenizer_definition(NAME)


@pytest.fixture(scope="module")
def expected(documents):
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], NAME))
    return {row.doc_id: tokenizer.encode(row.text or "", add_special_tokens=False).ids for row in documents.collect()}


def test_pieces_rebuild_every_document(documents, definition, expected):
    pieces = defaultdict(list)
    sequences = defaultdict(list)
    for row in pack_documents(documents.withColumn("ids", documents.doc_id), definition).collect():
        ids = list(struct.unpack(f"<{row.length}I", row.token_ids))
        pieces[row.doc_id].append((row.start, ids, row.doc_tokens))
        sequences[row.sequence_id].append((row.offset, row.length, row.window))
    assert pieces.keys() == expected.keys()
    for doc_id, found in pieces.items():
        found.sort()
        assert [i for _, ids, _ in found for i in ids] == expected[doc_id] + [1]
        assert {total for *_, total in found} == {len(expected[doc_id]) + 1}
    short = 0
    for placed in sequences.values():
        placed.sort()
        assert [offset for offset, *_ in placed] == [sum(n for _, n, _ in placed[:i]) for i in range(len(placed))]
        filled, window = sum(n for _, n, _ in placed), placed[0][2]
        assert filled <= window
        short += filled < window
    assert short <= 3


def test_blocks_and_step_groups():
    documents = [(i, struct.pack("<I", 5) * (1 + i * 37 % 5000)) for i in range(3000)]
    groups = defaultdict(int)
    tokens = 0
    for window, group, pieces in step_groups(pack_sequences(documents, WINDOWS), 8192):
        groups[group] += window
        tokens += sum(length for *_, length in pieces)
    assert tokens == sum(len(ids) // 4 for _, ids in documents)
    assert sum(size != 8192 for size in groups.values()) <= 1


def test_packing_nothing(no_documents, definition):
    assert pack_documents(no_documents, definition).count() == 0


def test_totals_follow_changes_and_ignore_repeats(spark, documents, no_documents, definition, expected):
    ledger = work_path(spark, "ledger")
    assert token_totals(spark, ledger).count() == 0
    counts = document_token_counts(documents, definition, "v1").persist()
    assert {row.doc_id: row.n_tokens for row in counts.collect()} == {k: len(v) for k, v in expected.items()}
    some = counts.where("doc_id % 2 = 0")
    assert commit_changes(spark, ledger, "first/batch", inserted(some))
    assert not commit_changes(spark, ledger, "first/batch", inserted(some))
    assert commit_changes(spark, ledger, "second", changes_between(some, counts))
    totals = {(row.source, row.lang): (row.n_documents, row.n_tokens) for row in token_totals(spark, ledger).collect()}
    sums = defaultdict(lambda: (0, 0))
    for row in documents.collect():
        n, total = sums[row.source, row.lang]
        sums[row.source, row.lang] = n + 1, total + len(expected[row.doc_id])
    assert totals == dict(sums)
    assert commit_changes(spark, ledger, "third", deleted(counts))
    assert commit_changes(spark, ledger, "empty", inserted(document_token_counts(no_documents, definition, "v1")))
    assert token_totals(spark, ledger).count() == 0


def test_ids_equal_the_plain_tokenizers_in_many_scripts():
    """Random texts made up from letters that change with case, place or neighbours."""
    definition, rng = tokenizer_definition("word_bpe_49k.json"), random.Random(1)
    parts = ["Σ", "İ", "I", "ß", "é", "漢字", "한국", "ا", "ب", "ǅ", "ﬁ", "'", "-", ".", " ", "  ", "\n", "a", "B", "<|", "|>", "9", "½",
             "़", "क", "😀"]
    texts = ["Σ İ.", *("".join(rng.choice(parts) for _ in range(rng.randint(1, 14))) for _ in range(3000))]
    plain = [array("I", found.ids).tobytes() for found in Tokenizer.from_str(definition).encode_batch(texts, add_special_tokens=False)]
    encoder = WordEncoder(definition)
    assert [encoder.encode([text])[0] for text in texts] == encoder.encode(texts) == plain
    held = len(encoder._known)
    assert encoder.encode(["漢字" * 400]) == [array("I", Tokenizer.from_str(definition).encode("漢字" * 400, add_special_tokens=False).ids).tobytes()]
    assert len(encoder._known) == held
