"""Benchmark passages inside documents, found with a few edits by the q-gram lemma."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.text import CONTINUATION, NOT_ALPHANUMERIC, Chunk, chunks, grams, map_texts, mix
from ledgerflow.sources.tables import read_feed

# A q-gram is eight bytes of letters and digits, so it is its own 64-bit key.
Q = 8
# Edits allowed per letter of a passage.
EDIT_RATE = 0.1
# Letters of benchmark text that one pass over the documents looks for.
PASS_LETTERS = 4_000_000
_SIEVE_BITS = 22
# Shared q-grams that are counted at a time.
STEP = 1 << 20

SCHEMA = "doc_id bigint, item_id bigint, start bigint, end bigint, edits int"


def qgrams(letters: np.ndarray) -> np.ndarray:
    """Every run of Q bytes as one number."""
    if len(letters) < Q:
        return np.zeros(0, np.uint64)
    return np.ndarray(len(letters) - Q + 1, "<u8", np.ascontiguousarray(letters), strides=(1,)).copy()


def _sieve(keys: np.ndarray) -> np.ndarray:
    return (mix(keys) >> np.uint64(64 - _SIEVE_BITS)).astype(np.int64)


@dataclass
class PassageIndex:
    """The q-grams of some passages, sorted, with the place each one has in its passage.  ``short``
    has the passages of fewer than Q letters: by number of words, their ids by a hash of the words."""

    ids: list[int]
    letters: list[np.ndarray]
    edits: np.ndarray
    needed: np.ndarray
    keys: np.ndarray
    item: np.ndarray
    place: np.ndarray
    short: dict[int, dict[int, list[int]]]

    @classmethod
    def build(cls, items: list[tuple[int, str]]) -> "PassageIndex":
        ids, letters, short = [], [], {}
        for item_id, text in items:
            whole = np.frombuffer(pc.utf8_lower(text).as_py().encode(), np.uint8)
            data = whole[~NOT_ALPHANUMERIC[whole]]
            if len(data) >= Q:
                ids.append(item_id)
                letters.append(data)
            elif len(data):
                chunk = Chunk(0, whole, np.array([0, len(whole)]))
                words = chunk.spans(NOT_ALPHANUMERIC)
                key = int(grams(chunk.keys(words), words.doc, len(words.doc))[0][0])
                short.setdefault(len(words.doc), {}).setdefault(key, []).append(item_id)
        length = np.array([len(x) for x in letters], np.int64)
        # k edits spoil at most k * Q of a passage's q-grams; the budget leaves one or more.
        edits = np.minimum((length * EDIT_RATE).astype(np.int64), (length - Q) // Q)
        found = [qgrams(x) for x in letters] or [np.zeros(0, np.uint64)]
        keys = np.concatenate(found)
        order = np.argsort(keys, kind="stable")
        return cls(ids, letters, edits, length - Q + 1 - edits * Q, keys[order],
                   np.repeat(np.arange(len(ids)), [len(x) for x in found][:len(ids)])[order],
                   np.concatenate([np.arange(len(x)) for x in found])[order], short)

    def regions(self, keys: np.ndarray, at: np.ndarray, doc: np.ndarray) -> Iterator[tuple[int, int, int]]:
        """Item, document and first diagonal of the bands that share enough q-grams.

        ``keys`` stand at the letters ``at`` of the documents ``doc``.  An occurrence with k edits
        keeps its q-grams within k diagonals; bands are 2 k + 1 wide and overlap by half.
        """
        low, high = np.searchsorted(self.keys, keys), np.searchsorted(self.keys, keys, side="right")
        upto = np.cumsum(high - low)
        bands, counts, first = np.zeros((3, 0), np.int64), np.zeros(0, np.int64), 0
        # A repeated run of letters shares its q-grams many times over, so they are counted in steps.
        while first < len(keys):
            last = max(first + 1, int(np.searchsorted(upto, (upto[first - 1] if first else 0) + STEP, side="right")))
            times = (high - low)[first:last]
            entry = np.repeat(low[first:last] - np.cumsum(times) + times, times) + np.arange(times.sum())
            item, diagonal = self.item[entry], np.repeat(at[first:last], times) - self.place[entry]
            band = diagonal // (self.edits[item] + 1)
            new = np.stack([np.tile(np.repeat(doc[first:last], times), 2), np.tile(item, 2), np.concatenate([band, band - 1])])
            new, more = summed(new, np.ones(new.shape[1], np.int64))
            bands, counts = summed(np.concatenate([bands, new], 1), np.concatenate([counts, more]))
            first = last
        for own, item, band in bands[:, counts >= self.needed[bands[1]]].T.tolist():
            yield item, own, band * (int(self.edits[item]) + 1)


def summed(keys: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct columns of ``keys``, in order, and the sums of their counts."""
    if not len(counts):
        return keys, counts
    order = np.lexsort(keys[::-1])
    keys, counts = keys[:, order], counts[order]
    first = np.flatnonzero(np.concatenate([[True], (keys[:, 1:] != keys[:, :-1]).any(0)]))
    return keys[:, first], np.add.reduceat(counts, first)


def banded_distance(passage: np.ndarray, text: np.ndarray, width: int) -> tuple[int, int]:
    """The fewest edits between the whole ``passage`` and a stretch of ``text`` that begins within
    its first ``width`` letters and stays within that band, and where the stretch ends."""
    padded = np.concatenate([text, np.zeros(max(0, len(passage) + width - len(text)), np.uint8)])
    offsets = np.arange(width)
    cost = np.zeros(width, np.int64)
    for i, letter in enumerate(passage):
        step = cost + (padded[i:i + width] != letter)
        step[:-1] = np.minimum(step[:-1], cost[1:] + 1)
        cost = np.minimum.accumulate(step - offsets) + offsets
    # Ends beyond the text would match padding only; those letters count as edits already.
    best = int(np.argmin(cost))
    return int(cost[best]), min(len(passage) + best, len(text))


def occurrences(index: PassageIndex, chunk: Chunk) -> Iterator[tuple[int, int, int, int, int]]:
    """Document, item, first and last character, and edits of every passage in a chunk."""
    kept = np.flatnonzero(~NOT_ALPHANUMERIC[chunk.data])
    letters = chunk.data[kept]
    keys = qgrams(letters)
    if not len(keys) or not len(index.keys):
        return
    sieve = np.zeros(1 << _SIEVE_BITS, bool)
    sieve[_sieve(index.keys)] = True
    at = np.flatnonzero(sieve[_sieve(keys)])
    doc = np.searchsorted(chunk.offsets, kept[at], side="right") - 1
    whole = kept[at + Q - 1] < chunk.offsets[doc + 1]
    at, doc = at[whole], doc[whole]
    bounds = np.searchsorted(kept, chunk.offsets)
    leads = None
    seen = set()
    for item, own, diagonal in index.regions(keys[at], at, doc):
        passage, edits = index.letters[item], int(index.edits[item])
        first = max(diagonal - edits, int(bounds[own]))
        last = min(diagonal + 3 * edits + 2 + len(passage), int(bounds[own + 1]))
        text = letters[first:last]
        exact = text.tobytes().find(passage.tobytes())
        if exact >= 0:
            distance, start, end = 0, exact, exact + len(passage)
        else:
            distance, end = banded_distance(passage, text, 4 * edits + 3)
            if distance > edits:
                continue
            start = end - banded_distance(passage[::-1], text[:end][::-1], 2 * edits + 1)[1]
        if (own, item, first + end) in seen:
            continue
        seen.add((own, item, first + end))
        leads = chunk.running(~CONTINUATION) if leads is None else leads
        origin = leads[chunk.offsets[own]]
        yield (own, index.ids[item], int(leads[kept[first + max(start, 0)]] - origin),
               int(leads[kept[first + end - 1] + 1] - origin), distance)


def short_occurrences(index: PassageIndex, chunk: Chunk) -> Iterator[tuple[int, int, int, int, int]]:
    """The same for passages of fewer than Q letters, which match exactly and as whole words."""
    if not index.short:
        return
    words = chunk.spans(NOT_ALPHANUMERIC)
    keys, leads = chunk.keys(words), chunk.running(~CONTINUATION)
    for size, ids in index.short.items():
        found, at = grams(keys, words.doc, size)
        for hit in np.flatnonzero(np.isin(found, np.array([*ids], np.uint64))):
            own, first, last = int(words.doc[at[hit]]), words.start[at[hit]], words.end[at[hit] + size - 1]
            origin = leads[chunk.offsets[own]]
            for item in ids[int(found[hit])]:
                yield own, item, int(leads[first] - origin), int(leads[last] - origin), 0


def find_passages(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Find every passage of ``benchmark`` (``item_id``, ``text``) in the whole texts of ``docs``
    (``doc_id``, ``text``), by letters and digits alone, with up to EDIT_RATE edits per letter.

    Candidate regions share the q-grams that the edit budget must leave intact; banded alignment
    then confirms them.  Returns ``doc_id``, ``item_id``, the characters ``start`` to ``end`` of
    the text and the number of ``edits``, one row per occurrence.  Null texts and passages without
    letters match nothing; passages of fewer than eight letters match exactly, as whole words.  A large benchmark is searched in several passes over
    the documents, each with an index of bounded size.
    """
    items = benchmark.where("text is not null").select("item_id", "text")
    letters = items.agg(F.coalesce(F.sum(F.octet_length("text")), F.lit(0))).first()[0]
    passes = max(1, -(-letters // PASS_LETTERS))
    found = []
    for turn in range(passes):
        own = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)) == turn)
        index = docs.sparkSession.sparkContext.broadcast(PassageIndex.build([tuple(r) for r in own.collect()]))

        def search(batch, texts, index=index) -> Iterator[pa.RecordBatch]:
            for chunk in chunks(pc.utf8_lower(texts)):
                rows = [*occurrences(index.value, chunk), *short_occurrences(index.value, chunk)]
                if rows:
                    doc, *columns = (pa.array(c, pa.int64()) for c in zip(*rows))
                    ids = batch.column(0).slice(chunk.first, len(chunk)).take(doc)
                    columns[-1] = columns[-1].cast(pa.int32())
                    yield pa.RecordBatch.from_arrays([ids, *columns], ["doc_id", "item_id", "start", "end", "edits"])

        found.append(map_texts(docs.select("doc_id", "text"), search, SCHEMA))
    result = found[0]
    for more in found[1:]:
        result = result.unionByName(more)
    return result


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """Remove the documents that hold a benchmark passage; rows without an id stay."""
    leaks = find_passages(docs, benchmark).select("doc_id").distinct()
    return docs.join(leaks, "doc_id", "left_anti").select(*docs.columns)


def benchmark_leaks(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every benchmark passage found in a document."""
    return find_passages(read_feed(spark, tables_dir, "documents"), read_feed(spark, tables_dir, "benchmark"))
