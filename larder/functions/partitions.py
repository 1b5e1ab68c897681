"""Partition helpers for CPU-heavy stages on small inputs."""

from __future__ import annotations

from pyspark.sql import DataFrame


def spread(df: DataFrame) -> DataFrame:
    """Round-robin a scanned ``df`` over the cluster's cores when it has fewer partitions.

    File scans split by bytes, so a table of a few large rows (stored pages,
    a small catalog) can be one or two partitions although every row costs
    much CPU to parse or match. Call it on rows read from files: inputs that
    already have at least one partition per core are returned unchanged,
    without a shuffle, and so are streams, whose micro-batches Spark sizes
    itself. Rows that come out of a shuffle are sized by adaptive execution
    and should not be spread (counting their partitions would run the stages
    before the shuffle).
    """
    if df.isStreaming:
        return df
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df
