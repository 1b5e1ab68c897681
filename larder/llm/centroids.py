"""K-means on whole numbers, with bounds taken from the history of the centroids.

Every vector keeps how near the second-nearest centroid was when all of them were
last measured, and in which round that was. The centroids of all rounds are kept too,
so a stored bound is loosened by the length of the centroids' total displacement since
that round. Adding up their moves round by round would loosen it more, because moves
that turn back count twice. A vector whose own centroid is nearer than the loosened
bound stays where it is. All others are measured against every centroid again.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import stored
from larder.sources.tables import fresh_dir

# Components beyond this have squared distances that 64-bit numbers cannot hold.
LARGEST = 1 << 27
# Rounding in square roots must never make a bound look tighter than it is.
SLACK = 1e-9


def whole_vectors(vectors: DataFrame, dimensions: int = 64, scale: int = 64) -> DataFrame:
    """``vec_id, v``: usable vectors, each component x turned into ``floor(scale * x)``.

    Vectors of another length go, and so do those with a component that is NULL,
    not finite, or beyond ``LARGEST`` after scaling.
    """
    scaled = F.transform("embedding", lambda x: x.cast("double") * scale)
    usable = (F.size("embedding") == dimensions) & F.forall(
        scaled, lambda x: F.coalesce(~F.isnan(x) & (F.abs(x) < LARGEST), F.lit(False)))
    return vectors.where(usable).select("vec_id", F.transform(scaled, lambda x: F.floor(x)).cast("array<int>").alias("v"))


def _measure(v: np.ndarray, centroids: np.ndarray) -> np.ndarray:
    return np.stack([((v - c) ** 2).sum(axis=1) for c in centroids], axis=1)


def assign_batch(v: np.ndarray, cluster: np.ndarray, bound: np.ndarray, measured: np.ndarray,
                 history: list[np.ndarray]) -> tuple[np.ndarray, ...]:
    """New ``cluster, distance, bound, measured`` and which vectors had to be measured again."""
    now, rows = history[-1], np.arange(len(v))
    moved = np.sqrt([((now - past) ** 2).sum(axis=1) for past in history])
    # The furthest that any centroid but the vector's own has come since each round.
    furthest = np.array([[np.delete(m, own).max(initial=0.0) for own in range(len(now))] for m in moved])
    distance = ((v - now[cluster]) ** 2).sum(axis=1)
    open_ = np.sqrt(distance) * (1 + SLACK) >= bound * (1 - SLACK) - furthest[measured, cluster] * (1 + SLACK)
    every = _measure(v[open_], now)
    nearest = every.argmin(axis=1)
    cluster, distance, bound, measured = cluster.copy(), distance, bound.copy(), measured.copy()
    cluster[open_], distance[open_] = nearest, every[rows[:len(every)], nearest]
    every[rows[:len(every)], nearest] = np.iinfo(np.int64).max
    bound[open_] = np.sqrt(every.min(axis=1)) if len(now) > 1 else np.inf
    measured[open_] = len(history) - 1
    return cluster, distance, bound, measured, open_


def _assign(history: list[np.ndarray]) -> Callable:
    def assign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            vec_id, v, cluster, bound, measured = batch.columns
            flat = v.flatten().to_numpy().astype(np.int64).reshape(len(v), history[-1].shape[1])
            state = assign_batch(flat, *(c.to_numpy(zero_copy_only=False) for c in (cluster, bound, measured)), history)
            yield pa.RecordBatch.from_arrays([vec_id, v, *map(pa.array, state[:4])],
                                             names=["vec_id", "v", "cluster", "distance", "bound", "measured"])
    return assign


def cluster_vectors(vectors: DataFrame, k: int = 16, rounds: int = 3, dimensions: int = 64, scale: int = 64,
                    seed: int = 1) -> DataFrame:
    """The cluster of each usable vector after ``rounds`` of k-means.

    Returns ``vec_id, cluster, distance`` (squared, to the final centroid), ``cluster_inertia``
    and ``inertia`` (distances summed over the cluster and over all), and
    ``centroid_sha256``. See :func:`whole_vectors` for which vectors are usable.

    The centroids start as the ``k`` vectors whose ``seed:vec_id`` has the smallest
    SHA-256; each round then moves every centroid to the rounded-down mean of its
    vectors. Ties go to the smaller cluster number, and a centroid without vectors
    stays. With fewer than ``k`` vectors there are fewer clusters, and an empty table
    gives no rows. Rows that repeat an id each count; rows without one can start a
    cluster only where too few others are left. Other columns are ignored.
    """
    work = fresh_dir(vectors.sparkSession, "centroids")
    whole = whole_vectors(vectors, dimensions, scale)
    order = F.sha2(F.concat(F.lit(f"{seed}:"), F.col("vec_id").cast("string")), 256)
    first = whole.orderBy(order.asc_nulls_last(), "v").limit(k).collect()
    history = [np.array([r["v"] for r in first], np.int64).reshape(len(first), dimensions)]

    # A bound below every distance has each vector measured in the first round.
    state = whole.select("*", F.lit(0).alias("cluster"), F.lit(-1.0).alias("bound"), F.lit(0).alias("measured"))
    schema = (f"vec_id {vectors.schema['vec_id'].dataType.simpleString()}, v array<int>, cluster long, distance long, "
              "bound double, measured long")
    for round_ in range(rounds + 1):
        state = stored(state.select("vec_id", "v", F.col("cluster").cast("long"), "bound", F.col("measured").cast("long"))
                       .mapInArrow(_assign(list(history)), schema), f"{work}/{round_}")
        if round_ < rounds:
            # One row per cluster reaches the driver, at most k.
            sums = state.groupBy("cluster").agg(F.count(F.lit(1)).alias("n"),
                                                F.array(*[F.sum(F.col("v")[i]) for i in range(dimensions)]).alias("sums"))
            centroids = history[-1].copy()
            for row in sums.collect():
                centroids[row["cluster"]] = [total // row["n"] for total in row["sums"]]
            history.append(centroids)
    inertia = {r["cluster"]: r["inertia"] for r in state.groupBy("cluster").agg(F.sum("distance").alias("inertia")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in history[-1]]
    summary = vectors.sparkSession.createDataFrame(
        [(c, total, sum(inertia.values()), digests[c]) for c, total in inertia.items()],
        "cluster long, cluster_inertia long, inertia long, centroid_sha256 string")
    return state.join(F.broadcast(summary), "cluster").select(
        "vec_id", F.col("cluster").cast("int").alias("cluster"), "distance", "cluster_inertia", "inertia", "centroid_sha256")
