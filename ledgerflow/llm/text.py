"""Vectorised views of text columns: the words, lines and n-grams of many documents at once.

Operators that need per-word work run it in ``mapInArrow``.  The helpers here see an Arrow
string column as one array of UTF-8 bytes, so words are found and hashed for a few megabytes
of documents per numpy call instead of one Python object per word.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

CHUNK_BYTES = 1 << 21

_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_set(*parts: bytes | range) -> np.ndarray:
    """A lookup table that is true for the given byte values."""
    table = np.zeros(256, bool)
    for part in parts:
        table[list(part)] = True
    return table


SPACE = byte_set(b" ", range(0x09, 0x0E))
NEWLINE = byte_set(b"\n")
# Everything in ASCII except letters and digits; letters beyond ASCII stay inside words.
NOT_ALPHANUMERIC = byte_set(range(0x30), range(0x3A, 0x41), range(0x5B, 0x61), range(0x7B, 0x80))
CONTINUATION = byte_set(range(0x80, 0xC0))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit keys (the finaliser of splitmix64)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_BYTE_KEYS = mix(np.arange(1, 257, dtype=np.uint64) * np.uint64(_BASE))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base and of its inverse modulo 2**64, at least ``n`` of each."""
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, 2 * len(_powers))
        for base, name in ((_BASE, "_powers"), (pow(_BASE, -1, 1 << 64), "_inverses")):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            globals()[name] = np.cumprod(table)
    return _powers, _inverses


@dataclass
class Spans:
    """Byte ranges (words or lines) of the documents of a chunk, in text order."""

    doc: np.ndarray
    start: np.ndarray
    end: np.ndarray


@dataclass
class Chunk:
    """Some documents as one byte array; ``offsets[i]:offsets[i + 1]`` is document ``i``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def spans(self, separator: np.ndarray) -> Spans:
        """The longest runs of bytes that hold no separator, never across documents."""
        if not len(self.data):
            none = np.zeros(0, np.int64)
            return Spans(none, none, none)
        inside = ~separator[self.data]
        before, after = np.zeros_like(inside), np.zeros_like(inside)
        before[1:], after[:-1] = inside[:-1], inside[1:]
        first = self.offsets[:-1]
        before[first[first < len(inside)]] = False
        after[self.offsets[1:] - 1] = False
        start = np.flatnonzero(inside & ~before)
        return Spans(np.searchsorted(self.offsets, start, side="right") - 1, start,
                     np.flatnonzero(inside & ~after) + 1)

    def keys(self, spans: Spans) -> np.ndarray:
        """A 64-bit hash of the bytes of every span, independent of its position."""
        powers, inverses = _power_tables(len(self.data) + 1)
        total = np.zeros(len(self.data) + 1, np.uint64)
        np.cumsum(_BYTE_KEYS[self.data] * powers[:len(self.data)], out=total[1:])
        return mix((total[spans.end] - total[spans.start]) * inverses[spans.start])

    def running(self, table: np.ndarray) -> np.ndarray:
        """How many bytes of ``table`` precede each position."""
        return np.concatenate([[0], np.cumsum(table[self.data], dtype=np.int64)])

    def per_doc(self, running: np.ndarray) -> np.ndarray:
        return running[self.offsets[1:]] - running[self.offsets[:-1]]


def chunks(column: pa.Array, limit: int = CHUNK_BYTES) -> Iterator[Chunk]:
    """Cut a string column into chunks of whole documents of about ``limit`` bytes; a longer
    document is a chunk of its own.  Nulls count as empty texts."""
    column = pc.fill_null(column, "").cast(pa.large_string())
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset:][:len(column) + 1]
    held = column.buffers()[2]
    data = np.frombuffer(held, np.uint8) if held is not None and held.size else np.zeros(0, np.uint8)
    first = 0
    while first < len(column):
        last = int(np.searchsorted(offsets, offsets[first] + limit, side="right")) - 1
        last = min(max(last, first + 1), len(column))
        yield Chunk(first, data[offsets[first]:offsets[last]], offsets[first:last + 1] - offsets[first])
        first = last


def grams(keys: np.ndarray, doc: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all runs of ``n`` words within a document, and the index of their first word."""
    size = max(len(keys) - n + 1, 0)
    if not size:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64)
    at = np.flatnonzero(doc[:size] == doc[n - 1:])
    return gram_keys(keys, at, n), at


def gram_keys(keys: np.ndarray, at: np.ndarray, n: int) -> np.ndarray:
    """Hashes of the runs of ``n`` words that begin at the words ``at``."""
    total = np.zeros(len(at), np.uint64)
    for k in range(n):
        total = total * np.uint64(0xD6E8FEB86659FD93) + keys[at + k]
    return mix(total)


def repeats(keys: np.ndarray, doc: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Two masks over items in text order: those equal to an earlier item of their document,
    and those that occur more than once in it (first occurrence included)."""
    later = np.zeros(len(keys), bool)
    own = mix(keys ^ mix(doc.astype(np.uint64) + np.uint64(1)))
    order = np.argsort(own, kind="stable")
    same = own[order[1:]] == own[order[:-1]]
    later[order[1:]] = same
    more = later.copy()
    more[order[:-1]] |= same
    return later, more


def covered(at: np.ndarray, n: int, size: int) -> np.ndarray:
    """A mask over ``size`` words: those inside a run of ``n`` words that begins at ``at``."""
    change = np.zeros(size + 1, np.int64)
    np.add.at(change, at, 1)
    np.add.at(change, at + n, -1)
    return np.cumsum(change[:-1]) > 0


def map_texts(df, work, schema: str, text: str = "text"):
    """Run ``work(batch, column)``, which yields record batches, over the Arrow batches of
    ``df``; ``column`` is the text column of the batch."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield from work(batch, batch.column(batch.schema.get_field_index(text)))
    return df.mapInArrow(run, schema)


def text_slices(texts: pa.Array, limit: int = 2 * CHUNK_BYTES) -> Iterator[pa.Array]:
    """Runs of whole texts of about ``limit`` bytes; a longer text is a run of its own."""
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False), dtype=np.int64)
    first = 0
    while first < len(texts):
        before = ends[first - 1] if first else 0
        last = max(first + 1, int(np.searchsorted(ends, before + limit, side="right")))
        yield texts.slice(first, last - first)
        first = last


def coded_words(texts: pa.Array, between: str) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """The text and the code of every word, in order, and the words by code.  Capitals of ASCII
    are lowered first; ``between`` is the pattern of what separates words."""
    lists = pc.split_pattern_regex(pc.ascii_lower(pc.fill_null(texts, "")), between)
    doc, words = pc.list_parent_indices(lists).to_numpy(), pc.list_flatten(lists)
    real = pc.not_equal(words, "")
    coded = words.filter(real).dictionary_encode()
    return doc[real.to_numpy(zero_copy_only=False)], coded.indices.to_numpy().astype(np.int64), coded.dictionary
