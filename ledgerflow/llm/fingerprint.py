"""Fingerprints of texts by their Lempel-Ziv phrases.

A compressor of the Lempel-Ziv family cuts a text into phrases, each the shortest piece that isn't
in its dictionary yet.  Texts that would help to compress each other share many phrases.  A
fingerprint keeps the smallest hashes of a text's phrases, which estimate the shared part.
"""

from __future__ import annotations

import base64
import hashlib
from bisect import bisect_right
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import Chunk, Spans, map_texts
from ledgerflow.sources.tables import read_feed

HASHES = 128
# The dictionary starts anew after so many characters, which bounds the memory for a very long text.
BLOCK = 1 << 22
# One document in so many begins a range of its own, but there are about MOST_RANGES at most.
RANGE_DOCS, MOST_RANGES = 512, 1 << 16
LAST = (1 << 63) - 1


def phrases(text: str) -> Iterator[set[str]]:
    """The phrases of the whole text, one set for each dictionary."""
    for first in range(0, len(text), BLOCK):
        seen: set[str] = set()
        add, phrase = seen.add, ""
        for character in text[first:first + BLOCK]:
            phrase += character
            if phrase not in seen:
                add(phrase)
                phrase = ""
        yield seen


def fingerprint(text: str) -> np.ndarray:
    """The HASHES smallest hashes of the text's phrases, or all if it has fewer, in order."""
    least = np.zeros(0, np.uint32)
    for found in phrases(text):
        _, offsets, data = pa.array([*found], pa.large_string()).buffers()
        ends = np.frombuffer(offsets, np.int64)[:len(found) + 1]
        keys = Chunk(0, np.frombuffer(data, np.uint8), ends).keys(Spans(ends[:-1], ends[:-1], ends[1:]))
        least = np.unique(np.concatenate([least, (keys >> np.uint64(32)).astype(np.uint32)]))[:HASHES]
    return least


def spelled(hashes: np.ndarray) -> str:
    """A fingerprint as text: its hashes as base64 of big-endian words."""
    return base64.b64encode(hashes.astype(">u4").tobytes()).decode()


def read(fingerprint: str) -> np.ndarray:
    return np.frombuffer(base64.b64decode(fingerprint), ">u4").astype(np.uint32)


def likeness(a: np.ndarray, b: np.ndarray) -> float:
    """The estimated share of common phrases among all phrases of two texts: exact for texts of
    few phrases, 1 for two empty texts."""
    if not len(a) or not len(b):
        return float(len(a) == len(b))
    merged = np.sort(np.concatenate([a, b]))
    new = np.concatenate([[True], merged[1:] != merged[:-1]])
    place = np.cumsum(new)
    most = min(HASHES, int(place[-1]))
    return int(np.count_nonzero(~new & (place <= most))) / most


def fingerprints(docs: DataFrame) -> DataFrame:
    """``doc_id`` and ``fingerprint`` of every row of ``docs``; a null text counts as empty."""
    def work(batch, texts):
        yield pa.RecordBatch.from_arrays(
            [batch.column(0), pa.array([spelled(fingerprint(t.as_py() or "")) for t in texts], pa.string())],
            ["doc_id", "fingerprint"])

    return map_texts(docs.select("doc_id", "text"), work, "doc_id bigint, fingerprint string")


def in_ranges(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` by falling ``doc_id``, cut into ranges that each end with the row after them.

    Rows have ``doc_id``, ``text``, ``range`` and ``extra``, true for the copy of a row of the next
    range; the first row of all follows the last one.  Rows without an id come last; rows that
    share an id are ordered by a hash of their texts.  The ranges begin at rows picked by a hash,
    so only their keys reach the driver: MOST_RANGES or not many more.
    """
    keyed = docs.select("doc_id", F.coalesce("text", F.lit("")).alias("text")).select(
        F.coalesce(F.bitwise_not("doc_id"), F.lit(LAST)).alias("place"), F.xxhash64("text").alias("tie"), "doc_id", "text")
    spread = max(RANGE_DOCS, docs.count() // MOST_RANGES)
    begins = keyed.where(F.pmod(F.xxhash64("place", "tie"), F.lit(spread)) == 0).select("place", "tie").distinct()
    first = keyed.select(F.min(F.struct("place", "tie")).alias("first")).where("first is not null").select("first.*")
    starts = sorted({tuple(r) for r in begins.unionByName(first).collect()})

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            keys = zip(batch.column("place").to_pylist(), batch.column("tie").to_pylist())
            ranges, rows, before = [], [], []
            for row, key in enumerate(keys):
                ranges.append(bisect_right(starts, key) - 1)
                if starts[ranges[-1]] == key:
                    rows.append(row)
                    before.append((ranges[-1] - 1) % len(starts))
            for chosen, numbers, extra in ((batch, ranges, False), (batch.take(pa.array(rows, pa.int64())), before, True)):
                yield pa.RecordBatch.from_arrays(
                    [*chosen.columns, pa.array(numbers, pa.int32()), pa.array([extra] * len(numbers), pa.bool_())],
                    [*chosen.schema.names, "range", "extra"])

    return (keyed.mapInArrow(cut, "place bigint, tie bigint, doc_id bigint, text string, range int, extra boolean")
            .repartition("range").sortWithinPartitions("range", "extra", "place", "tie"))


def edited(text: str, other: str) -> str:
    """``text`` with its last half replaced by as many characters from the start of ``other``, or
    by all of them if there are fewer."""
    half = len(text) // 2
    return text[:len(text) - half] + other[:half]


def compare_with_next(docs: DataFrame) -> DataFrame:
    """Compare each document's fingerprint with those of an edited copy and of the next document.

    ``docs`` has ``doc_id`` and ``text``; the next document is the one before it by ``doc_id``, and the
    last one follows the first.  Returns one row per row: ``doc_id``, ``n_chars``, ``edited_sha256``,
    ``fingerprint``, ``edited_fingerprint``, ``near_edited`` and ``near_next``.  Null texts are empty.
    A lone document is its own next one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("n_chars", pa.int64()), ("edited_sha256", pa.string()),
                        ("fingerprint", pa.string()), ("edited_fingerprint", pa.string()),
                        ("near_edited", pa.float64()), ("near_next", pa.float64())])

    def compared(doc_id: int, text: str, own: np.ndarray, following: str, theirs: np.ndarray) -> dict:
        copy = edited(text, following)
        changed = fingerprint(copy)
        values = (doc_id, len(text), hashlib.sha256(copy.encode()).hexdigest(), spelled(own), spelled(changed),
                  likeness(own, changed), likeness(own, theirs))
        return dict(zip(schema.names, values))

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            done = []
            for doc_id, text, extra in zip(*((v.as_py() for v in batch.column(c)) for c in ("doc_id", "text", "extra"))):
                if extra and waiting is None:  # one more copy of a repeated row
                    continue
                own = fingerprint(text)
                if waiting:
                    done.append(compared(*waiting, text, own))
                waiting = None if extra else (doc_id, text, own)
            yield pa.RecordBatch.from_pylist(done, schema)

    return in_ranges(docs).mapInArrow(compare, "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, "
                                               "edited_fingerprint string, near_edited double, near_next double")


def document_fingerprints(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Fingerprint every document, and compare it with an edited copy and the next document."""
    return compare_with_next(read_feed(spark, tables_dir, "documents"))
