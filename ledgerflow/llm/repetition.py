"""Repetition rules: how much of a text lies inside repeated word n-grams and repeated lines."""

from __future__ import annotations

from collections.abc import Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession

from ledgerflow.llm.text import (CONTINUATION, NEWLINE, SPACE, Chunk, byte_set, chunks, covered,
                                 gram_keys, grams, map_texts, repeats)
from ledgerflow.sources.tables import read_feed

# Largest share of characters inside repeated n-grams, by n-gram length, and inside repeated
# lines (the published limits of the Gopher corpus).
GRAM_LIMITS = {5: 0.15, 6: 0.14, 7: 0.13, 8: 0.12, 9: 0.11, 10: 0.10}
LINE_LIMIT = 0.20

SYMBOLS = byte_set(b"#*$%&|<>")

SCHEMA = """doc_id bigint, n_words bigint, word_chars bigint, n_symbols bigint, n_dup_lines bigint,
n_repeat_words bigint, dup_line_share double, dup_gram_share array<double>, base_failed boolean,
kept boolean"""


def measure(chunk: Chunk, gram_limits: Mapping[int, float], line_limit: float) -> dict[str, np.ndarray]:
    docs = len(chunk)
    words, leads = chunk.spans(SPACE), chunk.running(~CONTINUATION)
    count = lambda doc, weight=None: np.bincount(doc, weight, docs).astype(np.int64)
    length = leads[words.end] - leads[words.start]
    n_words, word_chars = count(words.doc), count(words.doc, length)

    lines = chunk.spans(NEWLINE)
    visible = chunk.running(~SPACE)
    worded = np.flatnonzero(visible[lines.end] > visible[lines.start])
    later, _ = repeats(chunk.keys(lines)[worded], lines.doc[worded])
    again = worded[later]
    letters = chunk.running(~SPACE & ~CONTINUATION)
    repeated_chars = count(lines.doc[again], (letters[lines.end] - letters[lines.start])[again])

    keys, shares = chunk.keys(words), []
    own = np.maximum(word_chars, 1)
    _, at = grams(keys, words.doc, 5)
    later, more = repeats(gram_keys(keys, at, 5), words.doc[at])
    n_repeat = count(words.doc, covered(at[more], 5, len(keys)))
    for n in sorted(gram_limits):
        # A longer run repeats only where the run of five that begins it repeats.
        now = at[more] if n >= 5 else grams(keys, words.doc, n)[1]
        now = now[now + n <= len(keys)]
        now = now[words.doc[now] == words.doc[now + n - 1]]
        late, _ = repeats(gram_keys(keys, now, n), words.doc[now])
        inside = covered(now[late], n, len(keys))
        shares.append(count(words.doc[inside], length[inside]) / own)
    failed = (n_words < 10) | (100 * n_repeat > 20 * n_words)
    shares = np.stack(shares, 1) if shares else np.zeros((docs, 0))
    limits = np.array([gram_limits[n] for n in sorted(gram_limits)])
    line_share = repeated_chars / own
    return {
        "n_words": n_words, "word_chars": word_chars,
        "n_symbols": chunk.per_doc(chunk.running(SYMBOLS)),
        "n_dup_lines": count(lines.doc[again]), "n_repeat_words": n_repeat,
        "dup_line_share": line_share, "dup_gram_share": list(shares), "base_failed": failed,
        "kept": ~failed & (line_share <= line_limit) & (shares <= limits).all(1),
    }


def repetition_coverage(docs: DataFrame, gram_limits: Mapping[int, float] = GRAM_LIMITS,
                        line_limit: float = LINE_LIMIT) -> DataFrame:
    """Measure repetition in every whole text of ``docs`` (``doc_id``, ``text``).

    Words are runs of non-blank characters.  ``dup_gram_share`` holds, for each length of
    ``gram_limits`` in order, the share of word characters inside n-grams that occurred earlier
    in the text; ``dup_line_share`` is the same for whole lines.  A text passes the basic rules
    with ten words or more, at most a fifth of them in repeated runs of five words; ``kept``
    also asks for every share to stay within its limit.

    A null or empty text has no words and is not kept.  Each input row gives one output row,
    repeated ids included; other input columns are ignored.
    """
    schema = pa.schema([("doc_id", pa.int64()), *[(c, pa.int64()) for c in (
        "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")],
        ("dup_line_share", pa.float64()), ("dup_gram_share", pa.list_(pa.float64())),
        ("base_failed", pa.bool_()), ("kept", pa.bool_())])

    def work(batch, texts):
        ids = batch.column(0)
        for chunk in chunks(texts):
            found = {"doc_id": ids.slice(chunk.first, len(chunk))} | measure(chunk, gram_limits, line_limit)
            yield pa.RecordBatch.from_arrays([pa.array(found[f.name], f.type) for f in schema], schema=schema)

    return map_texts(docs.select("doc_id", "text"), work, SCHEMA)


def repetition_rules(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Repetition coverage and verdict of every document."""
    return repetition_coverage(read_feed(spark, tables_dir, "documents"))
