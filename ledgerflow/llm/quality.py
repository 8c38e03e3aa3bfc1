"""Quality scores from a sparse ensemble of rules over text statistics."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml.classification import LogisticRegression, RandomForestClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import CONTINUATION, NEWLINE, SPACE, Chunk, byte_set, chunks, map_texts, repeats
from ledgerflow.sources.tables import read_feed

# Labelled documents that the rules are learnt from, at most.
TRAINING_ROWS = 40_000
TREES, DEPTH = 20, 3
LASSO = 0.002

STATISTICS = (
    "log_words", "word_length", "longest_word", "letter_share", "upper_share", "digit_share", "symbol_share",
    "mark_share", "stop_share", "distinct_share", "echo_share", "repeated_line_share", "line_words",
    "ended_line_share",
)

_LETTER = byte_set(range(0x41, 0x5B), range(0x61, 0x7B), range(0xC0, 0x100))
_DIGIT = byte_set(b"0123456789")
_SYMBOL = byte_set(b"#*$%&|<>{}[]=~^_\\/@+")
_MARK = byte_set(b"!?;:")
_STOP = byte_set(b".,")
_ENDING = byte_set(b".!?\"'")


def statistics(chunk: Chunk, capitals: np.ndarray) -> np.ndarray:
    """The STATISTICS of every document of the chunk, one row each; an empty text has zeros."""
    docs = len(chunk)
    words, lines = chunk.spans(SPACE), chunk.spans(NEWLINE)
    count = lambda doc, weight=None: np.bincount(doc, weight, docs).astype(float)
    n_words, n_lines = count(words.doc), count(lines.doc)
    leads = chunk.running(~CONTINUATION)
    length = leads[words.end] - leads[words.start]
    chars = np.maximum(count(words.doc, length), 1)
    of_class = lambda table: chunk.per_doc(chunk.running(table)) / chars
    letters = of_class(_LETTER)
    longest = np.zeros(docs)
    np.maximum.at(longest, words.doc, length)
    keys, line_keys = chunk.keys(words), chunk.keys(lines)
    echo = (keys[1:] == keys[:-1]) & (words.doc[1:] == words.doc[:-1])
    some, some_lines = np.maximum(n_words, 1), np.maximum(n_lines, 1)
    return np.stack([
        np.log1p(n_words), chars * (n_words > 0) / some, longest, letters,
        capitals / np.maximum(letters * chars, 1), of_class(_DIGIT), of_class(_SYMBOL), of_class(_MARK),
        of_class(_STOP), 1 - count(words.doc, repeats(keys, words.doc)[0]) / some,
        count(words.doc[1:], echo) / some, count(lines.doc, repeats(line_keys, lines.doc)[0]) / some_lines,
        n_words / some_lines, count(lines.doc, _ENDING[chunk.data[lines.end - 1]]) / some_lines], 1)


def text_statistics(docs: DataFrame) -> DataFrame:
    """``doc_id`` and the STATISTICS of every whole text, one row per input row."""
    names = ["doc_id", *STATISTICS]

    def work(batch, texts):
        capitals = pc.fill_null(pc.count_substring_regex(texts, r"\p{Lu}"), 0).to_numpy()
        for chunk in chunks(texts):
            last = chunk.first + len(chunk)
            table = statistics(chunk, capitals[chunk.first:last])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0).slice(chunk.first, len(chunk)), *(pa.array(c) for c in table.T)], names)

    return map_texts(docs.select("doc_id", "text"), work,
                     ", ".join(["doc_id bigint", *(f"{s} double" for s in STATISTICS)]))


Rule = tuple[tuple[str, str, float], ...]


def tree_rules(model) -> list[Rule]:
    """Every path from the root of a tree of the forest to any of its nodes, as the conjunction
    of its comparisons.  Of several bounds on one statistic only the tightest stays."""
    rules: dict[Rule, None] = {}

    def walk(node, path: dict) -> None:
        if path:
            rules[tuple((name, sign, bound) for (name, sign), bound in sorted(path.items()))] = None
        if node.numDescendants() == 0:
            return
        split = node.split()
        name, bound = STATISTICS[split.featureIndex()], float(split.threshold())
        below, above = path.get((name, "<="), bound), path.get((name, ">"), bound)
        walk(node.leftChild(), path | {(name, "<="): min(below, bound)})
        walk(node.rightChild(), path | {(name, ">"): max(above, bound)})

    for tree in model.trees:
        walk(tree._java_obj.rootNode(), {})
    return list(rules)


def condition(rule: Rule) -> Column:
    """A rule as a Spark condition."""
    met = F.lit(True)
    for name, sign, bound in rule:
        met = met & (F.col(name) <= bound if sign == "<=" else F.col(name) > bound)
    return met


class RuleEnsemble:
    """Weighted rules: the log-odds of good quality are ``bias`` plus the weights of those met."""

    def __init__(self, bias: float, weights: dict[Rule, float]):
        self.bias, self.weights = bias, weights

    def score(self) -> Column:
        """The probability of good quality as one column expression over the STATISTICS."""
        total = F.lit(self.bias)
        for rule, weight in self.weights.items():
            total = total + F.when(condition(rule), weight).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(labelled: DataFrame, rows: int = TRAINING_ROWS, lasso: float = LASSO) -> RuleEnsemble:
    """Learn a RuleFit ensemble (Friedman and Popescu 2008) from STATISTICS and ``label`` (0, 1).

    A small random forest proposes rules, the paths of its trees; a logistic regression with an L1
    penalty picks and weighs a few of them.  At most about ``rows`` rows take part, chosen by a
    hash of their id.  With labels of one kind only, the score is that label's smoothed share.
    """
    counts = {r["label"]: r["count"] for r in labelled.groupBy("label").count().collect()}
    total = sum(counts.values())
    if len(counts) < 2:
        share = (counts.get(1, 0) + 1) / (total + 2)
        return RuleEnsemble(float(np.log(share / (1 - share))), {})
    chosen = F.pmod(F.xxhash64(F.lit(3), "doc_id"), F.lit(1 << 20)) < int((1 << 20) * min(1.0, rows / total))
    sample = saved(labelled.where(chosen).withColumn("label", F.col("label").cast("double")), "quality-sample")
    vectors = VectorAssembler(inputCols=list(STATISTICS), outputCol="features").transform(sample)
    rules = tree_rules(RandomForestClassifier(numTrees=TREES, maxDepth=DEPTH, seed=11).fit(vectors))
    met = array_to_vector(F.array(*[condition(r).cast("double") for r in rules]))
    model = LogisticRegression(elasticNetParam=1.0, regParam=lasso, standardization=False, maxIter=60).fit(
        saved(sample.select("label", met.alias("features")), "quality-rules"))
    kept = {rule: float(w) for rule, w in zip(rules, model.coefficients.toArray()) if w}
    return RuleEnsemble(float(model.intercept), kept)


def quality_scores(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """Score every whole text of ``docs`` (``doc_id``, ``text``) with rules learnt from ``labels``
    (``doc_id``, ``quality`` 0 or 1; others are ignored).

    Returns ``doc_id``, ``score`` (0 to 1, higher is better) and the statistics, one row per
    input row.  Null and empty texts are scored by the rules that zeros meet.
    """
    measured = saved(text_statistics(docs), "text-statistics")
    known = labels.where("quality in (0, 1)").select("doc_id", F.col("quality").alias("label"))
    return measured.select("doc_id", fit_rules(measured.join(known, "doc_id")).score().alias("score"), *STATISTICS)


def held_out(doc_id: str = "doc_id") -> Column:
    """Whether a document is kept from training: a third of them, by the checksum of the id."""
    return F.coalesce(F.crc32(F.col(doc_id).cast("string").cast("binary")) % 3 == 1, F.lit(False))


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality score of every document, learnt from the labels that are not held out."""
    labels = read_feed(spark, tables_dir, "labels").where(~held_out())
    scores = quality_scores(read_feed(spark, tables_dir, "documents"), labels)
    return scores.select("doc_id", held_out().alias("held_out"), "score",
                         (F.col("score") >= 0.5).cast("int").alias("predicted"))
