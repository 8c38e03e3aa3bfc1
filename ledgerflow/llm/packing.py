"""Fixed-length training sequences that all hold the target mixture of sources."""

from __future__ import annotations

from collections.abc import Iterator, Mapping

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import map_texts
from ledgerflow.llm.tokens import encode_whole, rank_path
from ledgerflow.sources.tables import read_feed

WINDOW = 2048
END_ID = 1
# The smallest piece cut from a document, unless the document or the window ends there.
LEAST_PIECE = 512
# Tokens of one packing task, and of one stored row of a long document.
SLICE_TOKENS = 4_000_000
ROW_TOKENS = 500_000
# Sources with a queue of their own, besides those with a target; the smaller ones share one queue.
QUEUES = 255

PIECE_SCHEMA = """doc_id bigint, source string, start bigint, length bigint, doc_tokens bigint,
sequence_id bigint, offset bigint, token_ids binary"""


def tokenize(docs: DataFrame, ranks: str, end_id: int = END_ID) -> DataFrame:
    """Token ids of every whole text, then ``end_id``, as 16-bit little-endian ``ids``.

    A document of more than ROW_TOKENS tokens becomes several rows; ``start`` counts its ids
    before the row and ``doc_tokens`` all of them.  A null text is an empty one.
    """
    schema = pa.schema([("doc_id", pa.int64()), ("source", pa.string()), ("start", pa.int64()),
                        ("doc_tokens", pa.int64()), ("n_tokens", pa.int64()), ("ids", pa.binary())])

    def rows(batch, texts) -> Iterator[tuple]:
        for doc_id, source, text in zip(batch.column(0), batch.column(1), texts):
            ids = np.array([*encode_whole(ranks, text.as_py() or ""), end_id], "<u2")
            for start in range(0, len(ids), ROW_TOKENS):
                part = ids[start:start + ROW_TOKENS]
                yield doc_id.as_py(), source.as_py(), start, len(ids), len(part), part.tobytes()

    def work(batch, texts):
        for first in range(0, batch.num_rows, 1000):
            part = batch.slice(first, 1000)
            columns = zip(*rows(part, texts.slice(first, 1000)))
            yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, schema)], schema=schema)

    return map_texts(docs.select("doc_id", "source", "text"), work,
                     "doc_id bigint, source string, start bigint, doc_tokens bigint, n_tokens bigint, ids binary")


class Mixture:
    """When each queue is due, if all are drawn on in proportion to their weights.

    After a turn of length r, queue q has given min(total[q], weight[q] * r) tokens: a queue that
    runs dry leaves its share to the others.
    """

    def __init__(self, totals: np.ndarray, weights: np.ndarray):
        self.totals, self.weights = totals.astype(float), weights.astype(float)
        self.turns = np.unique(np.concatenate([[0.0], self.totals / self.weights]))
        self.given = np.array([self.due(turn).sum() for turn in self.turns])

    def due(self, turn: float) -> np.ndarray:
        """Tokens that each queue should have given after a turn."""
        return np.minimum(self.totals, self.weights * turn)

    def due_after(self, tokens: float) -> np.ndarray:
        """Tokens that each queue should have given once all have given ``tokens``."""
        return self.due(np.interp(tokens, self.given, self.turns))


def round_robin(queues: list[list[int]], sizes: np.ndarray, share: np.ndarray, owed: np.ndarray,
                window: int, least: int) -> Iterator[tuple[int, int, int, int, int]]:
    """Fill windows from queues of documents; yields document, start, length, window, offset.

    Every window adds each queue's share of it to what the queue is owed.  Queues take turns, and
    one that is owed a piece worth cutting gives it.  When no queue is, the one that is owed most
    fills in and starts the next window with a debt.  Every window but the last is full.
    """
    heads, taken = [0] * len(queues), np.zeros(len(sizes), np.int64)
    live = [q for q in range(len(queues)) if queues[q]]
    number, turn = 0, 0
    while live:
        owed[live] += window * share[live] / share[live].sum()
        offset, idle = 0, 0
        while offset < window and live:
            queue = live[turn % len(live)]
            wants = min(int(owed[queue]), window - offset)
            if idle >= len(live):
                queue = max(live, key=owed.__getitem__)
                wants = min(least, window - offset)
            doc = queues[queue][heads[queue]]
            left = int(sizes[doc] - taken[doc])
            length = min(wants, left)
            if length < min(least, left, window - offset):
                turn, idle = turn + 1, idle + 1
                continue
            yield doc, int(taken[doc]), length, number, offset
            taken[doc] += length
            offset, idle = offset + length, 0
            owed[queue] -= length
            if length == left:
                heads[queue] += 1
                if heads[queue] == len(queues[queue]):
                    live.remove(queue)
        number += 1


def pack(docs: DataFrame, ranks: str, window: int = WINDOW, targets: Mapping[str, float] | None = None,
         slice_tokens: int = SLICE_TOKENS, least: int = LEAST_PIECE) -> DataFrame:
    """Pack the token ids of ``docs`` (``doc_id``, ``source``, ``text``) into sequences.

    ``targets`` gives the wanted share of tokens by source; sources it doesn't name keep their
    own share, and without it all do.  Each source is a queue of documents in hashed order.  The
    corpus is cut into slices that hold every queue's next tokens in the target proportions; a
    slice is one task.  What a queue is owed at its start follows from the tokens that earlier
    slices took from it, so deficits carry over from window to window and slice to slice.

    Returns one row per piece: ``start`` and ``length`` within the document's ``doc_tokens`` ids,
    ``sequence_id`` and ``offset`` of its place, and its ``token_ids`` (little-endian, 32 bits
    each).  Every id lies in exactly one piece.  Only the last sequence of a slice is shorter
    than ``window`` and may need padding.  A null source is a source too, and rows that repeat
    an id are packed like other documents.
    """
    tokens = saved(tokenize(docs, ranks), "tokens")
    source = F.coalesce(F.concat(F.lit("="), "source"), F.lit(""))
    wanted = {"=" + name: share for name, share in (targets or {}).items()}
    totals = (tokens.groupBy(source.alias("source")).agg(F.sum("n_tokens").alias("tokens"))
              .orderBy(F.col("source").isin(*wanted).desc(), F.desc("tokens"), "source"))
    own = totals.limit(QUEUES + len(wanted)).collect()
    whole = tokens.agg(F.coalesce(F.sum("n_tokens"), F.lit(0))).first()[0]
    names, sizes = [r["source"] for r in own], [r["tokens"] for r in own]
    if whole > sum(sizes):
        sizes.append(whole - sum(sizes))
    weights = [wanted.get(name, size / whole) for name, size in zip([*names, ""], sizes)]
    mixture = Mixture(np.array(sizes), np.array(weights))

    queue = F.lit(len(names))
    if names:
        numbers = F.create_map(*[F.lit(x) for pair in zip(names, range(len(names))) for x in pair])
        queue = F.coalesce(F.try_element_at(numbers, source), queue)
    # A hash places each row at a fraction of its queue; the mixture tells when that is due.
    place = F.shiftrightunsigned(F.xxhash64(F.lit(5), "doc_id", "start", "ids"), 11) / float(1 << 53)
    placed = tokens.select("*", queue.alias("queue"), place.alias("place"))
    due = F.col("place") * float(whole)
    if targets:
        size, weight = (F.array(*map(F.lit, x.tolist())) for x in (mixture.totals, mixture.weights))
        turn = F.col("place") * F.get(size, F.col("queue")) / F.get(weight, F.col("queue"))
        due = F.aggregate(F.zip_with(size, weight, lambda s, w: F.least(s, w * turn)), F.lit(0.0),
                          lambda a, b: a + b)
    placed = placed.withColumn("slice", F.floor(due / float(slice_tokens)))

    earlier = Window.partitionBy("queue").orderBy("slice").rowsBetween(Window.unboundedPreceding, -1)
    given = (placed.groupBy("slice", "queue").agg(F.sum("n_tokens").alias("n"))
             .select("slice", "queue", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("given")))

    def fill(key: tuple, rows: pa.Table) -> pa.Table:
        number = key[0].as_py()
        owed = mixture.due_after(number * slice_tokens)
        given, rows = rows.filter(pc.field("given").is_valid()), rows.filter(pc.field("given").is_null())
        owed[given["queue"].to_numpy()] -= given["given"].to_numpy()
        rows = rows.sort_by([("place", "ascending"), ("doc_id", "ascending"), ("ids", "ascending")])
        queues = [[] for _ in sizes]
        for row, at in enumerate(rows["queue"].to_pylist()):
            queues[at].append(row)
        pieces = np.array([*round_robin(queues, rows["n_tokens"].to_numpy(), mixture.weights, owed, window, least)])
        row, start, length, sequence, offset = pieces.T
        ids = [np.frombuffer(x.as_buffer(), "<u2") for x in rows["ids"].combine_chunks()]
        return pa.table({
            "doc_id": rows["doc_id"].take(row), "source": rows["source"].take(row),
            "start": rows["start"].to_numpy()[row] + start, "length": length,
            "doc_tokens": rows["doc_tokens"].take(row),
            "sequence_id": (number << 32) + sequence, "offset": offset,
            "token_ids": [ids[r][s:s + n].astype("<u4").tobytes() for r, s, n in zip(row, start, length)]})

    both = placed.unionByName(given, allowMissingColumns=True)
    return both.groupBy("slice").applyInArrow(fill, PIECE_SCHEMA)


def packed_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Pack every document into sequences of 2048 tokens; one row per piece."""
    return pieces_of(read_feed(spark, tables_dir, "documents"))


def pieces_of(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` and describe each piece by the checksum of its ids."""
    packed = pack(docs, rank_path())
    return packed.select("doc_id", "start", "length", F.crc32("token_ids").alias("ids_crc32"), "doc_tokens",
                         "sequence_id", "offset", "source")
