"""Near-duplicate documents: an exact similarity join on sets of word shingles.

Two sets that are alike enough must share shingles near the front once both are
sorted by the same order, rarest first. So only the front of each set, its
prefix, is matched. A longer prefix must share more shingles, which rules out
more pairs but costs more to match; each document takes the length with the
lowest estimated cost. Pairs that share enough are compared on their whole texts.

Groups of near copies would make as many pairs as the square of their size. The
join is after groups, not pairs, so documents are first compared with one pivot
each, the most typical document that shares rare shingles with them. Documents
already grouped together are never compared with each other. What is left must
also pass a test of small sketches, which rules out pairs without losing any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.components import connected_components
from larder.llm.shingles import shingle_set
from larder.llm.texts import stored, whole_text
from larder.sources.tables import fresh_dir

WIDTH = 5
PERCENT = 80
# Shingle frequencies are estimated in this many counters, whatever the input size.
COUNTER_BITS = 17
# Long integers in the sketch of a set.
SKETCH_LONGS = 8


def _counter(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - COUNTER_BITS)).astype(np.int64)


def estimate_frequencies(docs: DataFrame, width: int) -> np.ndarray:
    """How many documents hold the shingles of each counter, over the usual counter.

    Common shingles stand out from the even background of rare ones.
    """
    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros(1 << COUNTER_BITS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                np.add.at(counts, _counter(shingle_set(text.as_py().encode(), width)), 1)
        used = np.flatnonzero(counts)
        yield pa.RecordBatch.from_arrays([pa.array(used, pa.int64()), pa.array(counts[used])], names=["counter", "n"])

    # At most 2 ** COUNTER_BITS rows come back.
    rows = (docs.select(whole_text().alias("text")).mapInArrow(count, "counter long, n long")
            .groupBy("counter").agg(F.sum("n").alias("n")).toPandas())
    counts = np.zeros(1 << COUNTER_BITS, np.int64)
    counts[rows["counter"]] = rows["n"]
    background = np.median(counts)
    return np.maximum(counts - int(background + 5 * np.sqrt(background)), 0)


def _prefix(shingles: np.ndarray, frequency: np.ndarray, percent: int) -> np.ndarray:
    """The rarest shingles, as many as must share one or more with any similar set."""
    n = len(shingles)
    if not n:
        return shingles
    often = frequency[_counter(shingles)]
    order = np.argsort(often, kind="stable")
    shortest = n - (percent * n + 99) // 100 + 1
    # With e more shingles in the prefix, e more must be shared.
    extra = np.arange(min(n - shortest, 8) + 1)
    met = np.cumsum(often[order] + 1)[shortest - 1 + extra]
    return shingles[order[:shortest + int(np.argmin(met * (1 + 4 / (1 + extra))))]]


def _sketch(shingles: np.ndarray) -> np.ndarray:
    """One bit per bucket of shingles: whether the set holds an odd number of them.

    Two sketches differ in no more bits than the sets differ in shingles.
    """
    buckets = 64 * SKETCH_LONGS
    odd = np.bincount((shingles % np.uint64(buckets)).astype(np.int64), minlength=buckets) & 1
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def shingle_prefixes(docs: DataFrame, frequency: np.ndarray, width: int, percent: int) -> DataFrame:
    """``doc_id, n_shingles, sign_1, sign_2, typical, sketch, prefix``; equal sets have equal signs.

    ``typical`` is high where other documents have most of the shingles too.
    """
    counters = docs.sparkSession.sparkContext.broadcast(frequency)
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text in batch.column(1):
                shingles = shingle_set(text.as_py().encode(), width)
                often = np.log1p(counters.value[_counter(shingles)])
                rows.append((len(shingles), shingles.sum(dtype=np.uint64).view(np.int64),
                             (shingles * (shingles >> np.uint64(7) | np.uint64(1))).sum(dtype=np.uint64).view(np.int64),
                             often.mean() if len(often) else 0.0, _sketch(shingles),
                             _prefix(shingles, counters.value, percent).view(np.int64)))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.float64(), pa.list_(pa.int64()), pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), *[pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]],
                names=["doc_id", "n_shingles", "sign_1", "sign_2", "typical", "sketch", "prefix"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(
        build, f"doc_id {doc_type}, n_shingles long, sign_1 long, sign_2 long, typical double, "
               "sketch array<long>, prefix array<long>")


def _side(facts: DataFrame, side: str) -> DataFrame:
    """``facts`` with columns named for one side of a pair."""
    return facts.select(F.col("doc_id").alias(side), *[F.col(c).alias(f"{c}_{side}") for c in facts.columns if c != "doc_id"])


def _sketches_allow(percent: int) -> Column:
    """False only for pairs whose sets differ in too many shingles to be similar."""
    differing = sum((F.bit_count(F.col("sketch_a")[i].bitwiseXOR(F.col("sketch_b")[i])) for i in range(SKETCH_LONGS)), F.lit(0))
    return (100 + percent) * differing <= (100 - percent) * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def _shared_allow(percent: int) -> Column:
    """Whether sets that share ``shared`` prefix shingles may reach the similarity.

    One of the two prefixes ends first in the common order. Beyond its end, at most
    its own other shingles are shared, and at most what the other set has after the
    last shared one (``last_a``, ``last_b``: its place in either prefix).
    """
    most = F.col("shared") + F.greatest(
        F.least(F.col("n_shingles_a") - F.col("n_prefix_a"), F.col("n_shingles_b") - F.col("last_b")),
        F.least(F.col("n_shingles_b") - F.col("n_prefix_b"), F.col("n_shingles_a") - F.col("last_a")))
    return (100 + percent) * most >= percent * (F.col("n_shingles_a") + F.col("n_shingles_b"))


def similar_pairs(docs: DataFrame, pairs: DataFrame, width: int, percent: int) -> DataFrame:
    """The pairs ``a, b`` whose shingle sets are alike enough, compared on whole texts."""
    texts = docs.select("doc_id", whole_text().alias("text"))
    doc_type = docs.schema["doc_id"].dataType.simpleString()

    def texts_of(side: str) -> DataFrame:
        asked = pairs.select(F.col(side).alias("doc_id")).distinct()
        return texts.join(asked, "doc_id", "left_semi").withColumnsRenamed({"doc_id": side, "text": f"text_{side}"})

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            known, keep = (None, None), []
            for text_a, text_b in zip(batch.column(2), batch.column(3)):
                text_a, text_b = text_a.as_py(), text_b.as_py()
                if text_b != known[0]:
                    known = text_b, shingle_set(text_b.encode(), width)
                one, other = shingle_set(text_a.encode(), width), known[1]
                both = len(np.intersect1d(one, other, assume_unique=True))
                keep.append(both > 0 and 100 * both >= percent * (len(one) + len(other) - both))
            yield batch.select(["a", "b"]).filter(pa.array(keep, pa.bool_()))

    return (pairs.select("a", "b").join(texts_of("a"), "a").join(texts_of("b"), "b")
            .select("a", "b", "text_a", "text_b").mapInArrow(compare, f"a {doc_type}, b {doc_type}"))


def _pivot_pairs(postings: DataFrame, facts: DataFrame, percent: int) -> DataFrame:
    """One pair per document: with the pivot of its shingles that looks most like it."""
    pivots = postings.groupBy("shingle").agg(F.max(F.struct("typical", "doc_id", "place")).alias("pivot"))
    shared = (postings.join(pivots, "shingle").where("doc_id != pivot.doc_id")
              .groupBy(F.col("doc_id").alias("a"), F.col("pivot.doc_id").alias("b"))
              .agg(F.count(F.lit(1)).alias("shared"), F.max("place").alias("last_a"), F.max("pivot.place").alias("last_b")))
    return (shared.join(_side(facts, "a"), "a").join(_side(facts, "b"), "b")
            .where(_shared_allow(percent) & _sketches_allow(percent))
            .groupBy("a").agg(F.max_by("b", F.struct("shared", "b")).alias("b")))


def _pairs_across(postings: DataFrame, facts: DataFrame, components: DataFrame, percent: int) -> DataFrame:
    """Every pair from different groups that may be similar."""
    grouped = postings.select("doc_id", "shingle", "place").join(components, "doc_id", "left").withColumn(
        "component", F.coalesce("component", "doc_id"))
    crossing = grouped.groupBy("shingle").agg(F.min("component").alias("low"), F.max("component").alias("high")).where("low < high")
    grouped = grouped.join(crossing.select("shingle"), "shingle", "left_semi").join(facts, "doc_id")
    a, b = (_side(grouped, side).withColumnRenamed(f"shingle_{side}", "shingle") for side in "ab")
    return (a.join(b, "shingle").where((F.col("component_a") < F.col("component_b")) & _sketches_allow(percent))
            .groupBy("a", "b", "n_shingles_a", "n_shingles_b", "n_prefix_a", "n_prefix_b")
            .agg(F.count(F.lit(1)).alias("shared"), F.max("place_a").alias("last_a"), F.max("place_b").alias("last_b"))
            .where(_shared_allow(percent)).select("a", "b"))


def link_near_copies(docs: DataFrame, width: int = WIDTH, percent: int = PERCENT) -> DataFrame:
    """``doc_id, n_shingles, component_id``: which documents are connected by similarity.

    Two documents link when the Jaccard similarity of their sets of ``width``-word
    shingles is at least ``percent`` / 100. ``component_id`` is the smallest id
    reachable by links. A text with fewer words is one shingle; a text without
    words, or NULL, links with nothing. Rows that repeat a ``doc_id`` each give a
    row; rows without one link with nothing. Other columns are ignored.
    """
    work = fresh_dir(docs.sparkSession, "near-copies")
    sets = stored(shingle_prefixes(docs, estimate_frequencies(docs, width), width, percent), f"{work}/sets")
    sign = ["n_shingles", "sign_1", "sign_2"]
    # Documents with equal sets are linked through the first of them.
    classes = stored(sets.where("n_shingles > 0 AND doc_id IS NOT NULL").groupBy(sign)
                     .agg(F.min(F.struct("doc_id", "typical", "sketch", "prefix")).alias("first"))
                     .select(*sign, "first.*"), f"{work}/classes")
    facts = classes.select("doc_id", "n_shingles", F.size("prefix").alias("n_prefix"), "sketch")
    postings = classes.select("doc_id", "typical", F.posexplode("prefix").alias("place", "shingle")).withColumn(
        "place", F.col("place") + 1)
    several = postings.groupBy("shingle").count().where("count > 1").select("shingle")
    postings = stored(postings.join(several, "shingle"), f"{work}/postings")

    pairs = stored(_pivot_pairs(postings, facts, percent), f"{work}/pivot-pairs")
    links = stored(similar_pairs(docs, pairs, width, percent), f"{work}/pivot-links")
    components = connected_components(links, f"{work}/pivot-components")
    pairs = stored(_pairs_across(postings, facts, components, percent), f"{work}/pairs")
    links = links.unionByName(stored(similar_pairs(docs, pairs, width, percent), f"{work}/links"))
    components = connected_components(links, f"{work}/components")

    first = classes.join(components, "doc_id", "left").select(*sign, F.coalesce("component", "doc_id").alias("component"))
    return (sets.join(first, sign, "left")
            .select("doc_id", "n_shingles", F.coalesce("component", "doc_id").alias("component_id")))


def keep_one_per_group(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose id is the smallest of its near-copy group, columns unchanged.

    Rows without a ``doc_id`` stay.
    """
    dropped = link_near_copies(docs).where("component_id != doc_id").select("doc_id").distinct()
    return docs.join(dropped, "doc_id", "left_anti")
