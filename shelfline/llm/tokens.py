"""Token ids of whole texts inside Spark tasks.

The tokenizer's definition travels with the task, so executors need no copy
of its file. Word-based vocabularies never join characters across a blank, so
the ids of a text are those of its blank-separated pieces in order; each
worker keeps the ids of the pieces it has met.
"""

from __future__ import annotations

import hashlib
import os
from array import array
from collections.abc import Iterable

#: Characters of the pieces a worker remembers; beyond it the memory is emptied and fills again.
REMEMBERED_CHARS = 8_000_000
#: Longer pieces, as in languages without blanks, are not remembered.
LONG_PIECE = 32
#: Texts are encoded in groups of about this many characters.
GROUP_CHARS = 2_000_000

#: New words that are encoded as one text.
LINE_WORDS = 200
#: Marks that a tokenizer parts from the word before them, whatever the word.
MARKS = "!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~"
#: How a vocabulary marks tokens at the end of a word.
WORD_END = "</w>"

_encoders: dict[str, WordEncoder] = {}


def tokenizer_definition(name: str, folder: str | None = None) -> str:
    """The definition of a tokenizer file; ``folder`` defaults to ``TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


class WordEncoder:
    """Encodes texts with a tokenizer that drops case and the blanks between words."""

    def __init__(self, definition: str) -> None:
        import numpy as np
        from tokenizers import Tokenizer

        self._tokenizer = Tokenizer.from_str(definition)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        self._ends_word[[number for token, number in vocabulary.items() if token.endswith(WORD_END)]] = True
        self._known: dict[str, bytes] = {}
        self._chars = 0

    def encode(self, texts: Iterable[str]) -> list[bytes]:
        """Per text its ids as little-endian unsigned 32-bit numbers."""
        split = [_lower(text).replace("\n", " ").split(" ") for text in texts]
        if self._chars > REMEMBERED_CHARS:
            self._known.clear()
            self._chars = 0
        new = {piece for pieces in split for piece in pieces}.difference(self._known)
        self._learn(new)
        encoded = [b"".join(map(self._known.__getitem__, pieces)) for pieces in split]
        for piece in new:
            if len(piece) > LONG_PIECE:
                for part in (piece, word := piece.rstrip(MARKS), piece[len(word):]):
                    if len(part) > LONG_PIECE:
                        self._known.pop(part, None)
            else:
                self._chars += len(piece)
        return encoded

    def _learn(self, new: set[str]) -> None:
        """Remember the ids of new pieces.

        Words of letters only, also in lower case, are encoded together and told
        apart by the ids that end a word. Marks after such a word are tokens of their own.
        """
        marked = {piece: word for piece in new if (word := piece.rstrip(MARKS)) != piece and word.lower().isalpha()}
        words = {piece for piece in new if piece.lower().isalpha()}
        self._learn_words(list(words.union(marked.values()).difference(self._known)))
        marks = {piece[len(word):] for piece, word in marked.items()}
        self._learn_singly(list(new.difference(words, marked).union(marks).difference(self._known)))
        for piece, word in marked.items():
            self._known[piece] = self._known[word] + self._known[piece[len(word):]]

    def _learn_words(self, words: list[str]) -> None:
        import numpy as np

        lines = [" ".join(words[i:i + LINE_WORDS]) for i in range(0, len(words), LINE_WORDS)]
        ids = np.array([i for line in self._tokenizer.encode_batch_fast(lines, add_special_tokens=False)
                        for i in line.ids], dtype="<u4")
        ends = (np.flatnonzero(self._ends_word[ids]) + 1) * 4
        if len(ends) == len(words):
            data = ids.tobytes()
            self._known.update(zip(words, map(data.__getitem__, map(slice, [0, *ends[:-1].tolist()], ends.tolist()))))
        else:
            self._learn_singly(words)

    def _learn_singly(self, pieces: list[str]) -> None:
        for piece, encoding in zip(pieces, self._tokenizer.encode_batch_fast(pieces, add_special_tokens=False)):
            self._known[piece] = array("I", encoding.ids).tobytes()


def _lower(text: str) -> str:
    """The text in lower case, as the tokenizer reads it, so that more pieces are alike.

    Left alone are the names of special tokens and the letters whose lower case
    depends on their neighbours.
    """
    return text if "<|" in text or "Σ" in text or "İ" in text else text.lower()


def encoder_for(definition: str) -> WordEncoder:
    """The worker's encoder for a definition, built once."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    key = hashlib.sha256(definition.encode()).hexdigest()
    if key not in _encoders:
        _encoders[key] = WordEncoder(definition)
    return _encoders[key]


def encoded(rows: Iterable[tuple], encoder: WordEncoder) -> Iterable[tuple]:
    """``rows`` of (text, ...) with the text replaced by its ids, in order."""
    group, size = [], 0
    for row in rows:
        group.append(row)
        size += len(row[0] or "")
        if size >= GROUP_CHARS:
            yield from _encode_group(group, encoder)
            group, size = [], 0
    yield from _encode_group(group, encoder)


def _encode_group(group: list[tuple], encoder: WordEncoder) -> Iterable[tuple]:
    for ids, row in zip(encoder.encode(row[0] or "" for row in group), group):
        yield ids, *row[1:]


def rows_of(batches: Iterable, *columns: str) -> Iterable[tuple]:
    """The rows of Arrow batches as tuples of the named columns."""
    for batch in batches:
        for start in range(0, batch.num_rows, 500):
            part = batch.slice(start, 500)
            yield from zip(*(part.column(name).to_pylist() for name in columns))
