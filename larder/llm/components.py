"""Connected components of a link table, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import stored


def connected_components(links: DataFrame, path: str) -> DataFrame:
    """``doc_id, component`` (its smallest reachable id) for every id in ``links`` (``a, b``).

    Each step points the neighbours of an id at the smallest of them, which
    shortens every path while keeping what is connected. Only minima are
    gathered, so an id with very many links is no burden. Every step is written
    below ``path``. Ids without links are not in the result.
    """
    edges = stored(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b"))
                   .where("a != b").distinct(), f"{path}/0")
    step, before = 0, None
    while True:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        lowest = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.where("b > a").join(lowest, "a").select(F.col("b").alias("a"), F.col("low").alias("b"))
        star = larger.where("a != b").distinct()
        lowest = star.groupBy("a").agg(F.min("b").alias("low"))
        smaller = star.join(lowest, "a")
        linked = smaller.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select("a", F.col("low").alias("b")))
        step += 1
        edges = stored(linked.where("a != b").distinct(), f"{path}/{step}")
        now = edges.agg(F.count(F.lit(1)), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    return edges.select(F.col("a").alias("doc_id"), F.col("b").alias("component")).unionByName(
        edges.select(F.col("b").alias("doc_id"), F.col("b").alias("component")).distinct())
