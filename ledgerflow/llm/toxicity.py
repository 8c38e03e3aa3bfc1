"""Toxicity scores from a sparse linear model of hashed word n-grams, learnt online."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.quality import held_out
from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import NOT_ALPHANUMERIC, Chunk, chunks, map_texts, mix
from ledgerflow.sources.tables import read_feed

# Labelled documents that the model is learnt from, at most, and the passes over them.
TRAINING_ROWS = 40_000
PASSES = 4
HASH_BITS = 22
# Distances between the two words of a pair: 1 is a bigram, the others skip words.
PAIR_DISTANCES = (1, 2, 3)
THRESHOLD = 0.7

ALPHA, BETA, L1, L2 = 3.0, 1.0, 8.0, 0.1


def features(chunk: Chunk) -> tuple[np.ndarray, np.ndarray]:
    """Document and hashed feature of every word, bigram and skip-gram, repeats included."""
    words = chunk.spans(NOT_ALPHANUMERIC)
    keys = chunk.keys(words)
    found, docs = [keys], [words.doc]
    for distance in PAIR_DISTANCES:
        near = words.doc[distance:] == words.doc[:-distance]
        found.append(mix(keys[:-distance] * np.uint64(2 * distance + 1) + keys[distance:])[near])
        docs.append(words.doc[distance:][near])
    return np.concatenate(docs), (np.concatenate(found) >> np.uint64(64 - HASH_BITS)).astype(np.int64)


def packed(at: np.ndarray) -> np.ndarray:
    """Feature numbers as rows of three bytes, which is all that HASH_BITS need."""
    return np.ascontiguousarray(at.astype("<u4").view(np.uint8).reshape(-1, 4)[:, :3])


def unpacked(held: pa.Buffer) -> np.ndarray:
    at = np.zeros((held.size // 3, 4), np.uint8)
    at[:, :3] = np.frombuffer(held, np.uint8).reshape(-1, 3)
    return at.view("<i4").ravel()


class FollowTheLeader:
    """Logistic regression by FTRL-Proximal (McMahan et al. 2013) over binary features.

    Every weight has a learning rate of its own, which falls with the gradients it has seen, and
    stays at zero until their sum outgrows the L1 penalty.
    """

    def __init__(self, size: int):
        self.sums, self.squares = np.zeros(size), np.zeros(size)
        self.bias_sum = self.bias_square = 0.0

    def weights(self, at) -> np.ndarray:
        sums = self.sums[at]
        rate = (BETA + np.sqrt(self.squares[at])) / ALPHA + L2
        return np.where(np.abs(sums) <= L1, 0.0, -(sums - np.sign(sums) * L1) / rate)

    @property
    def bias(self) -> float:
        return -self.bias_sum / ((BETA + np.sqrt(self.bias_square)) / ALPHA)

    def learn(self, at: np.ndarray, label: float) -> None:
        own, bias = self.weights(at), self.bias
        miss = 1 / (1 + np.exp(-np.clip(own.sum() + bias, -35, 35))) - label
        step = (np.sqrt(self.squares[at] + miss**2) - np.sqrt(self.squares[at])) / ALPHA
        self.sums[at] += miss - step * own
        self.squares[at] += miss**2
        self.bias_sum += miss - (np.sqrt(self.bias_square + miss**2) - np.sqrt(self.bias_square)) / ALPHA * bias
        self.bias_square += miss**2


def fit_weights(labelled: DataFrame, rows: int = TRAINING_ROWS) -> tuple[np.ndarray, np.ndarray, float]:
    """Learn from ``doc_id``, ``text`` and ``label`` (0, 1): the numbers and weights of the
    features that count, and the bias.

    One task learns from at most about ``rows`` documents, chosen and ordered by a hash of their
    id.  Only their distinct features reach it, and only weights other than zero leave it.
    """
    total = labelled.count()
    order = F.xxhash64(F.lit(7), "doc_id")
    chosen = F.pmod(order, F.lit(1 << 20)) < int((1 << 20) * min(1.0, rows / max(total, 1)))

    def extract(batch, texts) -> Iterator[pa.RecordBatch]:
        for chunk in chunks(pc.utf8_lower(texts)):
            doc, at = features(chunk)
            both = np.unique(doc << HASH_BITS | at)
            edges = np.searchsorted(both, np.arange(len(chunk) + 1) << HASH_BITS)
            at = packed(both & ((1 << HASH_BITS) - 1))
            held = pa.array([at[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())
            own = [batch.column(i).slice(chunk.first, len(chunk)) for i in range(2)]
            yield pa.RecordBatch.from_arrays([*own, held], ["turn", "label", "features"])

    def learn(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = [(f.as_buffer(), y.as_py()) for b in batches for y, f in zip(b.column(0), b.column(1))]
        model = FollowTheLeader(1 << HASH_BITS)
        for _ in range(PASSES):
            for at, label in held:
                model.learn(unpacked(at), label)
        at = np.flatnonzero(np.abs(model.sums) > L1)
        yield pa.RecordBatch.from_arrays([pa.array([-1, *at], pa.int64()), pa.array([model.bias, *model.weights(at)])],
                                         ["feature", "weight"])

    sample = map_texts(labelled.where(chosen).select(order.alias("turn"), F.col("label").cast("int"), "text"), extract,
                       "turn bigint, label int, features binary")
    learnt = (saved(sample, "toxicity-sample").repartition(1).sortWithinPartitions("turn", "features", "label")
              .select("label", "features").mapInArrow(learn, "feature bigint, weight double"))
    table = learnt.toArrow()
    at, weight = table["feature"].to_numpy(), table["weight"].to_numpy()
    if not len(at):
        return at, weight, 0.0
    return at[at >= 0], weight[at >= 0], float(weight[at < 0][0])


def toxicity_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) with weights learnt from
    ``labels`` (``doc_id``, ``toxic`` 0 or 1; others are ignored).

    Returns ``doc_id`` and ``score`` (0 to 1, higher is more toxic), one row per input row.  A
    feature counts once however often a text has it; a text without words gets the bias alone.
    """
    known = labels.where("toxic in (0, 1)").select("doc_id", F.col("toxic").alias("label"))
    at, weight, bias = fit_weights(docs.select("doc_id", "text").join(known, "doc_id"))
    # At most 2**HASH_BITS weights of four bytes, far fewer in practice.
    held = docs.sparkSession.sparkContext.broadcast((at.astype("<i4"), weight.astype("<f4")))

    def score(batch, texts) -> Iterator[pa.RecordBatch]:
        table = np.zeros(1 << HASH_BITS, "<f4")
        table[held.value[0]] = held.value[1]
        for chunk in chunks(pc.utf8_lower(texts)):
            doc, at = features(chunk)
            counts = table[at] != 0
            both = np.unique(doc[counts] << HASH_BITS | at[counts])
            total = np.bincount(both >> HASH_BITS, table[both & ((1 << HASH_BITS) - 1)], len(chunk)) + bias
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)), pa.array(1 / (1 + np.exp(-np.clip(total, -35, 35))))],
                ["doc_id", "score"])

    return map_texts(docs.select("doc_id", "text"), score, "doc_id bigint, score double")


def document_toxicity(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Toxicity score of every document, learnt from the labels that are not held out."""
    labels = read_feed(spark, tables_dir, "labels").where(~held_out())
    scores = toxicity_scores(read_feed(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
