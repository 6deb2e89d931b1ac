"""Packing of documents into training sequences of several lengths.

A document goes to the tier of the shortest window that holds it; one longer
than the longest window fills whole windows first. Each window opens with the
longest waiting piece of its tier, its gap takes the longest shorter pieces
that fit, and the last gap takes the head of one more piece. Sequences are then
dealt into step groups of equal token counts and, as far as they last, equal
window lengths.

Each task packs its own partition in blocks, so texts are neither shuffled nor
held whole, and a lost task repeats its own work with the same result. Only
the last sequence of a partition can be shorter than its window.
"""

from __future__ import annotations

from bisect import bisect_right, insort
from collections.abc import Iterable, Iterator

from pyspark.sql import DataFrame

from shelfline.llm.tokens import encoded, encoder_for, rows_of

WINDOWS = (256, 512, 1024, 2048)
STEP_TOKENS = 16 * 2048
END_OF_DOCUMENT = 1
#: Tokens that wait in a task before they are packed.
BLOCK_TOKENS = 2_000_000
PIECE_SCHEMA = ("doc_id long, start long, length long, doc_tokens long, sequence_id long, offset long, "
                "window int, step_group long, token_ids binary")


def pack_documents(documents: DataFrame, definition: str, windows: tuple[int, ...] = WINDOWS,
                   step_tokens: int = STEP_TOKENS, end_id: int = END_OF_DOCUMENT) -> DataFrame:
    """One row per piece of a document with its place in a sequence.

    ``token_ids`` holds the piece's ids as little-endian unsigned 32-bit
    numbers; ``start`` counts the document's ids before the piece, ``offset``
    the sequence's ids before it. A null or empty text is one end mark. Other
    columns of ``documents`` are ignored.
    """
    import pyarrow as pa

    names = [field.split()[0] for field in PIECE_SCHEMA.split(", ")]
    types = [pa.int64()] * 6 + [pa.int32(), pa.int64(), pa.binary()]
    schema = pa.schema(list(zip(names, types)))
    end = end_id.to_bytes(4, "little")

    def pack(batches):
        from pyspark import TaskContext

        base = TaskContext.get().partitionId() << 40
        texts = encoded(rows_of(batches, "text", "doc_id"), encoder_for(definition))
        sequences = pack_sequences(((doc_id, ids + end) for ids, doc_id in texts), windows)
        rows, size = [], 0
        for sequence_id, (window, group, pieces) in enumerate(step_groups(sequences, step_tokens)):
            offset = 0
            for doc_id, ids, start, length in pieces:
                rows.append((doc_id, start, length, len(ids) // 4, base + sequence_id, offset, window,
                             base + group, ids[4 * start:4 * (start + length)]))
                offset += length
            size += offset
            if size >= BLOCK_TOKENS // 2:
                yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)
                rows, size = [], 0
        if rows:
            yield pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), types)], schema=schema)

    return documents.select("text", "doc_id").mapInArrow(pack, PIECE_SCHEMA)


def pack_sequences(documents: Iterable[tuple[int, bytes]], windows: tuple[int, ...]) -> Iterator[tuple[int, list]]:
    """(window, pieces) per sequence; a piece is (doc_id, ids, start, length)."""
    windows, longest = tuple(sorted(windows)), max(windows)
    waiting: list[tuple] = []
    tokens = 0
    for number, (doc_id, ids) in enumerate(documents):
        length, start = len(ids) // 4, 0
        while length - start >= longest:
            yield longest, [(doc_id, ids, start, longest)]
            start += longest
        if start < length:
            waiting.append((length - start, number, start, doc_id, ids))
            tokens += length - start
        if tokens >= BLOCK_TOKENS:
            waiting.sort()
            while tokens >= BLOCK_TOKENS // 10:
                window, pieces = _fill(waiting, windows)
                tokens -= window
                yield window, pieces
    waiting.sort()
    while waiting:
        fitting = tuple(window for window in windows if window <= tokens)
        window, pieces = _fill(waiting, fitting or windows[:1])
        tokens -= window
        yield window, pieces


def _fill(waiting: list[tuple], windows: tuple[int, ...]) -> tuple[int, list]:
    """Take one window's pieces from ``waiting``, which is sorted by length."""
    tier = next((window for window in windows if window >= waiting[-1][0]), windows[-1])
    gap, pieces = tier, []
    while gap and waiting:
        at = bisect_right(waiting, gap, key=lambda piece: piece[0])
        length, number, start, doc_id, ids = waiting.pop(at - 1 if at else 0)
        taken = min(length, gap)
        pieces.append((doc_id, ids, start, taken))
        gap -= taken
        if taken < length:
            insort(waiting, (length - taken, number, start + taken, doc_id, ids))
    return tier, pieces


def step_groups(sequences: Iterable[tuple[int, list]], step_tokens: int) -> Iterator[tuple[int, int, list]]:
    """(window, group, pieces), with ``step_tokens`` in every group but the last.

    A group holds sequences of one window; only what is left at the end is
    mixed, longest windows first.
    """
    open_groups: dict[int, list] = {}
    group = 0
    for window, pieces in sequences:
        held = open_groups.setdefault(window, [])
        held.append(pieces)
        if len(held) * window >= step_tokens:
            yield from ((window, group, pieces) for pieces in held)
            open_groups[window] = []
            group += 1
    filled = 0
    for window in sorted(open_groups, reverse=True):
        for pieces in open_groups[window]:
            if filled and filled + window > step_tokens:
                group, filled = group + 1, 0
            yield window, group, pieces
            filled += window
