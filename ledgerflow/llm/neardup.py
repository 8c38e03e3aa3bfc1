"""Near-duplicate documents by ProbMinHash signatures of weighted word shingles."""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ledgerflow.llm.components import components
from ledgerflow.llm.storage import saved
from ledgerflow.llm.text import NOT_ALPHANUMERIC, Chunk, chunks, gram_keys, grams, map_texts, mix
from ledgerflow.sources.tables import read_feed

SHINGLE_WORDS = 5
SIMILARITY = 0.8
# 25 bands of 5 registers find a pair of similarity 0.8 with probability 0.99995.  The number of
# registers is prime, so that steps through them reach every one.
BANDS, BAND_ROWS, REGISTERS = 25, 5, 127
SIGNATURE = BANDS * BAND_ROWS
# Pairs estimated below this are not verified: four standard errors under the threshold.
LEAST_ESTIMATE = 0.65
# Nearest members of a bucket that each member is verified against first, besides the spanning tree.
NEAREST = 2
# A larger bucket is compared as pairs of blocks of about this many members.
BLOCK = 2048
# Where whole texts are compared, a member counts once more for each so many bytes.
MEMBER_BYTES = 8192
GROUP = ("band", "i", "j")


def shingles(chunk: Chunk, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Document, key and weight of every distinct shingle.

    Words are runs of letters and digits, in lower case for the callers here; a text of fewer than ``size`` words is one shingle.  A
    shingle that occurs n times weighs 1 + ln n, so long repetitions don't drown the rest.
    """
    words = chunk.spans(NOT_ALPHANUMERIC)
    keys = chunk.keys(words)
    found, at = grams(keys, words.doc, size)
    parts, docs = [found], [words.doc[at]]
    n_words = np.bincount(words.doc, minlength=len(chunk))
    first = np.cumsum(n_words) - n_words
    for n in range(1, size):
        short = np.flatnonzero(n_words == n)
        parts.append(gram_keys(keys, first[short], n))
        docs.append(short)
    key, doc = np.concatenate(parts), np.concatenate(docs).astype(np.int64)
    _, index, count = np.unique(mix(key ^ mix(doc.astype(np.uint64) + np.uint64(1))),
                                return_index=True, return_counts=True)
    return doc[index], key[index], 1 + np.log(count)


def signatures(doc: np.ndarray, key: np.ndarray, weight: np.ndarray, docs: int) -> np.ndarray:
    """ProbMinHash registers (Ertl 2020) of every document: a register holds the shingle that
    arrived first, so two documents agree on one with the probability Jaccard of their weights.

    A shingle of weight w reaches the registers one after another in an order of its own, at the
    arrival times of a Poisson process of rate w.  It stops once it comes too late for the
    latest register of its document.
    """
    first = np.full(docs * REGISTERS, np.inf)
    holder = np.zeros(docs * REGISTERS, np.uint64)
    slot, step = mix(key) % np.uint64(REGISTERS), mix(key + np.uint64(1)) % np.uint64(REGISTERS - 1) + np.uint64(1)
    time = np.zeros(len(key))
    for turn in range(REGISTERS):
        if not len(doc):
            break
        draw = mix(key ^ mix(np.full(1, turn + 7, np.uint64))) >> np.uint64(11)
        time = time - np.log1p(-draw.astype(float) / float(1 << 53)) * REGISTERS / (REGISTERS - turn) / weight
        at = doc * REGISTERS + slot.astype(np.int64)
        np.minimum.at(first, at, time)
        won = first[at] == time
        holder[at[won]] = key[won]
        going = time < first.reshape(docs, REGISTERS).max(1)[doc]
        doc, key, weight, time, slot, step = (x[going] for x in (doc, key, weight, time, slot, step))
        slot = (slot + step) % np.uint64(REGISTERS)
    return holder.reshape(docs, REGISTERS)[:, :SIGNATURE]


def sketch(docs: DataFrame) -> DataFrame:
    """Signature of every whole text: the keys of its ``bands``, a ``signature`` of one byte per
    register, and the ``digest`` (its MD5) and ``size`` in bytes of the text.  All but the size are null for a text without words, except
    that an empty text has a digest."""
    schema = pa.schema([("doc_id", pa.int64()), ("digest", pa.binary()), ("bands", pa.list_(pa.int64())),
                        ("signature", pa.binary()), ("size", pa.int64())])

    def work(batch, texts):
        for chunk in chunks(pc.utf8_lower(texts)):
            own = texts.slice(chunk.first, len(chunk))
            digests = [hashlib.md5(t.as_buffer(), usedforsecurity=False).digest() if t.is_valid else None for t in own]
            doc, key, weight = shingles(chunk)
            held = signatures(doc, key, weight, len(chunk))
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), (len(chunk), BANDS))
            for row in range(BAND_ROWS):
                bands = mix(bands * np.uint64(31) + held[:, row::BAND_ROWS])
            worded = np.bincount(doc, minlength=len(chunk)) > 0
            yield pa.RecordBatch.from_arrays([
                batch.column(0).slice(chunk.first, len(chunk)), pa.array(digests, pa.binary()),
                pa.array([b if w else None for b, w in zip(bands.view(np.int64), worded)], schema.field(2).type),
                pa.array([s.tobytes() if w else None for s, w in zip(held.astype(np.uint8), worded)], pa.binary()),
                pc.binary_length(own).cast(pa.int64()),
            ], schema=schema)

    return map_texts(docs.select("doc_id", "text"), work,
                     "doc_id bigint, digest binary, bands array<bigint>, signature binary, size bigint")


def bucket_links(nodes: np.ndarray, held: np.ndarray) -> Iterator[tuple[int, int]]:
    """The links of a bucket to verify first: a spanning forest of the largest estimated
    similarities, and each member's NEAREST ones.  A group of n copies gives about n links."""
    order = np.argsort(nodes, kind="stable")
    nodes, held = nodes[order], held[order]
    best, parent = np.full(len(nodes), -1.0), np.zeros(len(nodes), np.int64)
    left = np.ones(len(nodes), bool)
    for _ in range(len(nodes)):
        at = int(np.argmax(np.where(left, best, -2.0)))
        if best[at] >= LEAST_ESTIMATE:
            yield int(nodes[parent[at]]), int(nodes[at])
        left[at] = False
        alike = (held == held[at]).mean(1)
        alike[at] = 0
        for other in np.argsort(-alike, kind="stable")[:NEAREST]:
            if alike[other] >= LEAST_ESTIMATE:
                yield int(nodes[at]), int(nodes[other])
        closer = alike > best
        best[closer], parent[closer] = alike[closer], at


def bucket_groups(texts: DataFrame, across: bool) -> DataFrame:
    """The members (``band``, ``node``) of all buckets that hold several classes, in groups ``band``,
    ``i``, ``j`` of bounded size.

    ``texts`` has ``node``, ``bands``, ``class`` and the ``share`` of a block that a text takes.  A large
    bucket is cut into blocks, in another way for every band; each member has the number of its
    ``block``.  A group is one block, or with ``across`` every pair of blocks (i up to j).
    """
    members = texts.select(F.explode("bands").alias("band"), "node", "class", "share")
    mixed = (members.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high"),
                                         F.ceil(F.sum("share")).cast("int").alias("blocks"))
             .where("low < high").select("band", "blocks"))
    placed = members.join(mixed, "band").withColumn("block", F.pmod(F.xxhash64("band", "node"), F.col("blocks")).cast("int"))
    other = F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)) if across else F.col("block")
    return (placed.withColumn("other", other)
            .select("band", F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), "block", "node"))


def map_groups(members: DataFrame, found: Callable[[pa.Table], Iterator[tuple]], schema: str) -> DataFrame:
    """The distinct rows of whole numbers that ``found`` yields for the groups of ``members``."""
    names = [column.split()[0] for column in schema.split(", ")]

    def work(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in whole_groups(batches, GROUP):
            rows = {row for at in group_ranges(table, GROUP) for row in found(table.slice(at.start, at.stop - at.start))}
            columns = zip(*rows) if rows else [()] * len(names)
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in columns], names)

    return members.repartition(*GROUP).sortWithinPartitions(*GROUP).mapInArrow(work, schema).distinct()


def ordered(pairs: Iterator[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    return ((min(pair), max(pair)) for pair in pairs if pair[0] != pair[1])


def signatures_in(table: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(table["signature"].to_pylist()), np.uint8).reshape(-1, SIGNATURE)


def candidate_links(texts: DataFrame) -> DataFrame:
    """Pairs ``a`` < ``b`` of texts that share a block of a bucket and look similar by their
    signatures: those that are likely to join most of each bucket."""
    grouped = (bucket_groups(texts.withColumns({"class": F.col("node"), "share": F.lit(1 / BLOCK)}), across=False)
               .drop("block").join(texts.select("node", "signature"), "node"))
    return map_groups(grouped, lambda group: ordered(bucket_links(group["node"].to_numpy(), signatures_in(group))),
                      "a bigint, b bigint")


def open_pairs(group: pa.Table) -> dict[int, np.ndarray]:
    """For the rows of a group, the later rows of other classes that look similar to them.  A pair
    counts in one group only: that of its first common band, and of its two blocks."""
    classes, blocks, held = group["class"].to_numpy(), group["block"].to_numpy(), signatures_in(group)
    bands = group["bands"].combine_chunks().flatten().to_numpy().reshape(-1, BANDS)
    band, i, j = (group[c][0].as_py() for c in GROUP)
    found = {}
    for at in range(len(classes)):
        others = at + 1 + np.flatnonzero((classes[at + 1:] != classes[at]) & ((i == j) | (blocks[at + 1:] != blocks[at])))
        others = others[(held[others] == held[at]).mean(1) >= LEAST_ESTIMATE]
        others = others[bands[at][(bands[others] == bands[at]).argmax(1)] == band]
        if len(others):
            found[at] = others
    return found


def open_members(group: pa.Table) -> Iterator[tuple[int, int, int, int, int]]:
    """The members of a group that have an open pair in it."""
    pairs = open_pairs(group)
    if pairs:
        key = [group[c][0].as_py() for c in GROUP]
        used = np.unique(np.concatenate([[*pairs], *pairs.values()]))
        yield from ((*key, b, n) for b, n in zip(group["block"].to_numpy()[used].tolist(), group["node"].to_numpy()[used].tolist()))


def joining_links(group: pa.Table, least: float) -> Iterator[tuple[int, int]]:
    """Links between the classes of a group whose whole texts reach the similarity ``least``.

    Every pair that looks similar is compared, the most similar ones of a text first, unless
    links found before have joined its classes.
    """
    pairs = open_pairs(group)
    if not pairs:
        return
    nodes, classes = group["node"].to_numpy(), np.array(group["class"].to_numpy())
    used = np.unique(np.concatenate([[*pairs], *pairs.values()]))
    texts = [*weighted_shingles(group["text"].take(pa.array(used)).combine_chunks())]
    sizes = np.array([len(key) for key, _ in texts])
    first = np.cumsum(sizes) - sizes
    distinct, keys = np.unique(np.concatenate([key for key, _ in texts]), return_inverse=True)
    weights = np.concatenate([weight for _, weight in texts])
    own = np.zeros(len(distinct))
    for at, others in pairs.items():
        others = others[classes[others] != classes[at]]
        if not len(others):
            continue
        x, ys = np.searchsorted(used, at), np.searchsorted(used, others)
        mine = slice(first[x], first[x] + sizes[x])
        own[keys[mine]] = weights[mine]
        owner = np.repeat(np.arange(len(ys)), sizes[ys])
        place = np.arange(len(owner)) + np.repeat(first[ys] - (np.cumsum(sizes[ys]) - sizes[ys]), sizes[ys])
        most = most_similar(own[keys[place]], weights[place], owner, weights[mine].sum(), len(ys))
        own[keys[mine]] = 0
        for k in np.argsort(-most, kind="stable"):
            if most[k] < least - 1e-9:
                break
            if classes[others[k]] != classes[at] and similarity(texts[x], texts[ys[k]]) >= least:
                yield int(nodes[at]), int(nodes[others[k]])
                classes[classes == classes[others[k]]] = classes[at]


def most_similar(a: np.ndarray, b: np.ndarray, owner: np.ndarray, total: float, texts: int) -> np.ndarray:
    """Upper bounds of the similarity of one text to ``texts`` others.

    ``b`` has the weights of the shingles of the others, ``owner`` the text of each, and ``a``
    their weights in the one text (0 where it lacks them), whose weights sum to ``total``.  The
    sum of max(a[e] / a[d], b[e] / b[d]) over the common shingles e is at least the larger of the
    two sums, so the bound is exact where the common shingles have the same weights.
    """
    rest_b = np.bincount(owner[a == 0], b[a == 0], texts)
    common = a > 0
    a, b, owner = a[common], b[common], owner[common]
    sum_a, sum_b = np.bincount(owner, a, texts), np.bincount(owner, b, texts)
    least = np.maximum(sum_a[owner] / a, sum_b[owner] / b) + (total - sum_a)[owner] / a + rest_b[owner] / b
    return np.bincount(owner, 1 / least, texts)


def remaining_links(texts: DataFrame, roots: DataFrame, whole: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """Links that join the classes ``roots`` further, so that no two texts of different classes
    share a band, look similar by their signatures and reach the similarity ``least``.

    Signatures alone tell which members of a bucket still have a pair to compare; only those
    send their ``whole`` texts there.
    """
    classed = saved(texts.join(roots, "node", "left")
                    .select("node", "bands", "signature", F.coalesce("root", "node").alias("class"),
                            ((1 + F.col("size") / MEMBER_BYTES) / BLOCK).alias("share")), "classes")
    signed = classed.drop("share")
    members = saved(map_groups(bucket_groups(classed, across=True).join(signed, "node"), open_members,
                               "band bigint, i bigint, j bigint, block bigint, node bigint"), "open-members")
    held = members.join(signed, "node").join(whole(members.select("node").distinct()), "node")
    return map_groups(held, lambda group: ordered(joining_links(group, least)), "a bigint, b bigint")


def group_ranges(table: pa.Table, keys: tuple[str, ...]) -> list[slice]:
    """The row ranges of equal ``keys`` in a sorted table."""
    columns = [table[k].to_numpy() for k in keys]
    change = np.any([c[1:] != c[:-1] for c in columns], axis=0)
    edges = [0, *(np.flatnonzero(change) + 1).tolist(), table.num_rows]
    return [slice(a, b) for a, b in zip(edges, edges[1:]) if b > a]


def whole_groups(batches: Iterator[pa.RecordBatch], keys: tuple[str, ...]) -> Iterator[pa.Table]:
    """Regroup sorted batches into tables that never split rows of equal ``keys``."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        table = pa.Table.from_batches(held)
        if table.num_rows and (last := group_ranges(table, keys)[-1].start):
            yield table.slice(0, last)
            held = table.slice(last).combine_chunks().to_batches()
    if held and sum(b.num_rows for b in held):
        yield pa.Table.from_batches(held)


def similarity(x: tuple[np.ndarray, np.ndarray], y: tuple[np.ndarray, np.ndarray]) -> float:
    """The probability Jaccard of two sets of weighted shingles (keys and weights)."""
    keys = np.union1d(x[0], y[0])
    a, b = np.zeros(len(keys)), np.zeros(len(keys))
    a[np.searchsorted(keys, x[0])], b[np.searchsorted(keys, y[0])] = x[1], y[1]
    both = (a > 0) & (b > 0)
    ratios, which = np.unique(a[both] / b[both], return_inverse=True)
    return float(sum(a[both][which == r].sum() / np.maximum(a, ratio * b).sum() for r, ratio in enumerate(ratios)))


def weighted_shingles(texts: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """The sorted shingle keys of every text, and their weights."""
    for chunk in chunks(pc.utf8_lower(texts)):
        doc, key, weight = shingles(chunk)
        order = np.lexsort((key, doc))
        edges = np.searchsorted(doc[order], np.arange(len(chunk) + 1))
        for first, last in zip(edges, edges[1:]):
            yield key[order[first:last]], weight[order[first:last]]


def verified_links(pairs: DataFrame, whole: Callable[[DataFrame], DataFrame], least: float) -> DataFrame:
    """Keep the pairs whose ``whole`` texts reach the similarity ``least``."""
    texts = saved(whole(pairs.select(F.explode(F.array("a", "b")).alias("node")).distinct()), "linked-texts")
    sides = [texts.select(F.col("node").alias(c), F.col("text").alias(f"text_{c}")) for c in "ab"]

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sides = zip(*(weighted_shingles(batch.column(batch.schema.get_field_index(f"text_{c}"))) for c in "ab"))
            alike = pa.array([similarity(x, y) >= least for x, y in sides], pa.bool_())
            yield batch.select(["a", "b"]).filter(alike)

    joined = pairs.join(sides[0], "a").join(sides[1], "b").select("a", "b", "text_a", "text_b")
    return joined.mapInArrow(verify, "a bigint, b bigint")


def text_digest(text: Column) -> Column:
    """The digest that ``sketch`` gives a text."""
    return F.unhex(F.md5(text.cast("binary")))


def classify(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """One row per row of ``docs``: ``doc_id``, ``digest``, ``class_id`` and ``kept``, true for the row or
    equal rows that stand for their class.  See ``duplicate_classes``.

    Each distinct text is a node of the graph of links, whatever ids its rows have.
    """
    sketched = saved(sketch(docs), "sketches")
    nodes = saved(sketched.where("digest is not null").groupBy("digest")
                  .agg(F.min("doc_id").alias("first"), *(F.first(c).alias(c) for c in ("bands", "signature", "size")))
                  .withColumn("node", F.monotonically_increasing_id()), "distinct-texts")
    texts = nodes.where("bands is not null").select("node", "bands", "signature", "size")

    def whole(wanted: DataFrame) -> DataFrame:
        """``node`` and ``text`` of the wanted nodes, from the row with the smallest id of each."""
        held = nodes.select("node", "digest", "first").join(wanted, "node", "left_semi")
        rows = docs.select("doc_id", "text").where("text is not null")
        return (rows.join(held, (text_digest(rows["text"]) == held["digest"]) & rows["doc_id"].eqNullSafe(held["first"]))
                .select("node", "text").dropDuplicates(["node"]))

    pairs = saved(candidate_links(texts), "candidate-links")
    roots = components(verified_links(pairs, whole, least))
    more = saved(remaining_links(texts, roots, whole, least), "remaining-links")
    if not more.isEmpty():
        roots = components(roots.select(F.col("node").alias("a"), F.col("root").alias("b")).unionByName(more))
    rooted = (nodes.select("node", "digest", "first").join(roots, "node", "left")
              .withColumn("root", F.coalesce("root", "node")))
    best = rooted.groupBy("root").agg(F.min(F.struct(F.col("first").isNull(), "first", "node")).alias("best"))
    named = rooted.join(best, "root").select("digest", "first", F.col("best.first").alias("class_id"),
                                             (F.col("node") == F.col("best.node")).alias("kept"))
    return (sketched.select("doc_id", "digest").join(named, "digest", "left")
            .select("doc_id", "digest", F.when(F.col("digest").isNull(), F.col("doc_id")).otherwise(F.col("class_id")).alias("class_id"),
                    (F.col("digest").isNull() | (F.col("kept") & F.col("doc_id").eqNullSafe(F.col("first")))).alias("kept")))


def duplicate_classes(docs: DataFrame, least: float = SIMILARITY) -> DataFrame:
    """Group near-duplicate documents of ``docs`` (``doc_id``, ``text``).

    Two documents are linked if their texts are equal or their weighted shingles of five words
    have a probability Jaccard of ``least`` or more; a class is a connected component.  Returns
    ``doc_id`` and ``class_id``, the smallest id of the class, one row per input row.

    Equal texts are collapsed first, so copies cost nothing later.  Null texts are alike to
    nothing; texts without words only to equal ones.  Rows are compared by their texts: rows that
    share an id but not a text may be in different classes.  A class whose rows all lack an id
    has none either.
    """
    return classify(docs, least).select("doc_id", "class_id")


def drop_near_duplicates(docs: DataFrame) -> DataFrame:
    """Keep one row of every class of near-duplicates, that with the smallest id, and all rows
    without a text."""
    rows = saved(classify(docs), "classified-rows")
    repeated = (rows.where("kept and digest is not null").groupBy("doc_id", "digest").agg(F.count(F.lit(1)).alias("n"))
                .where("n > 1").select("doc_id", "digest"))
    dropped = rows.where("not kept").select("doc_id", "digest").distinct().unionByName(repeated)

    def same(other: DataFrame) -> Column:
        return (text_digest(docs["text"]) == other["digest"]) & docs["doc_id"].eqNullSafe(other["doc_id"])

    once = docs.join(dropped, same(dropped), "left_anti")
    return once.unionByName(docs.join(repeated, same(repeated), "left_semi").dropDuplicates(["doc_id", "text"]))


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The near-duplicate class of every document."""
    return duplicate_classes(read_feed(spark, tables_dir, "documents"))
