"""Exact deduplication with state that outlives each batch of arrivals.

Each arriving document is reduced to a digest of its text without white space.
A streaming aggregation keeps one entry per digest for good, on disk in the
RocksDB state store: how often the text came, the stable id of the copy to keep
and the file that holds it. Digests that several documents share are then
checked on the full texts, those of earlier deliveries being read from their
files, so two texts that only share a digest stay apart.
"""

from __future__ import annotations

import time
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import stored, unused_name, whole_text, without_white_space
from larder.sources.tables import fresh_dir

STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.boundedMemoryUsage": "true",
    "spark.sql.streaming.stateStore.rocksdb.maxMemoryUsageMB": "256",
    # Many small stores would each reserve disk space they never fill.
    "spark.sql.streaming.stateStore.rocksdb.allowFAllocate": "false",
}


def text_digest(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def _best(row: Column) -> Column:
    """The entry to keep: most code points, then smallest id, then first row."""
    return F.max(row)


def _order() -> list[Column]:
    """What decides among equal texts, largest first; ``_best`` takes the maximum."""
    return [F.col("n_points"), F.bitwise_not("doc_id").alias("id_order"),
            F.bitwise_not("delivery").alias("delivery_order"), F.bitwise_not("row_id").alias("row_order")]


def update_state(arrivals: str, schema, state_dir: str, files_per_batch: int | None = None) -> DataFrame:
    """Fold the arrivals not seen before into the keyed state; return every entry written so far.

    ``arrivals`` names folders to which fingerprint files are only ever added.
    Calling this again with the same ``state_dir`` goes on from the stored
    state, and a batch that failed is repeated whole. Of the entries of one
    digest, that of the latest ``batch`` holds.
    """
    from pyspark.sql import SparkSession

    spark = SparkSession.active()
    before = {k: spark.conf.get(k, None) for k in STATE_SETTINGS}
    for key, value in STATE_SETTINGS.items():
        spark.conf.set(key, value)
    try:
        reader = spark.readStream.schema(schema)
        if files_per_batch:
            reader = reader.option("maxFilesPerTrigger", files_per_batch)
        entries = reader.parquet(arrivals).groupBy("digest").agg(
            F.count(F.lit(1)).alias("group_size"),
            _best(F.struct(*_order(), "locator")).alias("best"))

        def write_changes(changed: DataFrame, batch: int) -> None:
            changed.write.mode("overwrite").parquet(f"{state_dir}/entries/batch={batch}")

        (entries.writeStream.outputMode("update").trigger(availableNow=True)
         .option("checkpointLocation", f"{state_dir}/checkpoint")
         .foreachBatch(write_changes).start().awaitTermination())
    finally:
        for key, value in before.items():
            spark.conf.unset(key) if value is None else spark.conf.set(key, value)
    entry_schema = f"digest binary, group_size long, best {entries.schema['best'].dataType.simpleString()}, batch int"
    return spark.read.schema(entry_schema).parquet(f"{state_dir}/entries")


def _newest(entries: DataFrame) -> DataFrame:
    newest = F.max_by(F.struct("group_size", "best"), "batch").alias("entry")
    return entries.groupBy("digest").agg(newest).select(
        "digest", "entry.group_size", F.bitwise_not("entry.best.id_order").alias("keep_id"),
        F.bitwise_not("entry.best.delivery_order").alias("keep_delivery"),
        F.bitwise_not("entry.best.row_order").alias("keep_row"), F.col("entry.best.locator").alias("keep_locator"))


def _located_texts(docs: DataFrame, known: DataFrame) -> DataFrame:
    """``doc_id, text`` of the ``known`` copies, read from the files that hold them.

    File names come to the driver, as they do whenever Spark lists a table; texts do not.
    """
    files = [r.keep_locator for r in known.select("keep_locator").where("keep_locator != ''").distinct().collect()]
    columns = docs.select("doc_id", "text")
    if not files:
        return columns.limit(0)
    texts = docs.sparkSession.read.schema(columns.schema).parquet(*files).withColumn("keep_locator", F.input_file_name())
    return texts.join(known.select(F.col("keep_id").alias("doc_id"), "keep_locator").distinct(),
                      ["doc_id", "keep_locator"], "left_semi").select("doc_id", "text")


def find_copies(docs: DataFrame, digest: Callable[[Column], Column] = text_digest, state_dir: str | None = None) -> DataFrame:
    """One row per document: which copy of its text stays.

    Texts are equal when they are identical without ASCII white space; NULL
    counts as empty. Of equal texts the one with the most code points stays,
    then the smallest ``doc_id``; of rows that repeat one ``doc_id``, the first.
    Returns ``doc_id, keep_id, group_size, kept, digest, keep_locator``.
    An empty table gives no rows. Other columns of ``docs`` are ignored.

    With a lasting ``state_dir`` in shared storage, ``docs`` is the next delivery:
    its documents are also compared with those of all earlier calls, whose files
    must still be there. Deliveries to one state come one after the other.
    """
    spark = docs.sparkSession
    work = fresh_dir(spark, "copies")
    state_dir, lasting = state_dir or work, state_dir is not None
    delivery = time.time_ns()
    text = whole_text()
    prints = docs.select(
        "doc_id", F.lit(delivery).alias("delivery"), F.monotonically_increasing_id().alias("row_id"),
        digest(without_white_space(text)).alias("digest"),
        F.char_length(text).alias("n_points"), F.input_file_name().alias("locator"))
    prints = stored(prints, f"{state_dir}/arrivals/{delivery}")
    entries = update_state(f"{state_dir}/arrivals/*", prints.schema, f"{state_dir}/state")
    marked = prints.join(_newest(entries), "digest").select(
        "doc_id", "keep_id", "group_size",
        ((F.col("row_id") == F.col("keep_row")) & (F.col("delivery") == F.col("keep_delivery"))).alias("kept"),
        "digest", "keep_locator")

    # Equal digests mean equal texts only if the smallest and the largest text
    # under a digest are the same bytes. The aggregates combine before the shuffle.
    texts = docs.select("doc_id", "text", F.lit(delivery).alias("delivery"))
    if lasting:
        earlier = _newest(entries.where(F.bitwise_not("best.delivery_order") != delivery))
        known = stored(earlier.join(prints.select("digest").distinct(), "digest", "left_semi"), f"{work}/known")
        texts = texts.unionByName(_located_texts(docs, known).withColumn("delivery", F.lit(0).cast("long")))
    bare = texts.withColumn("bare", without_white_space(text)).withColumn("digest", digest(F.col("bare")))
    clashes = stored(bare.groupBy("digest").agg(F.min("bare").alias("low"), F.max("bare").alias("high"))
                     .where("low != high").select("digest"), f"{work}/clashes")
    if clashes.isEmpty():
        return marked
    apart = bare.join(clashes, "digest", "left_semi").select(
        "doc_id", "delivery", F.monotonically_increasing_id().alias("row_id"), "digest", "bare",
        F.char_length(whole_text()).alias("n_points"))
    apart = stored(apart, f"{work}/apart")
    best = apart.groupBy("digest", "bare").agg(
        F.count(F.lit(1)).alias("group_size"), _best(F.struct(*_order())).alias("best"))
    apart = apart.where(F.col("delivery") == delivery).join(best, ["digest", "bare"]).select(
        "doc_id", F.bitwise_not("best.id_order").alias("keep_id"), "group_size",
        (F.bitwise_not("best.row_order") == F.col("row_id")).alias("kept"), "digest",
        F.lit(None).cast("string").alias("keep_locator"))
    return marked.join(clashes, "digest", "left_anti").select(apart.columns).unionByName(apart)


def drop_copies(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` whose copy stays, with their columns unchanged.

    Rows that repeat both id and text are kept once. Rows without a ``doc_id``
    cannot be told apart, so they all stay.
    """
    digest = unused_name(docs, "digest")
    kept = find_copies(docs).where("kept").select("doc_id", F.col("digest").alias(digest))
    named = docs.withColumn(digest, text_digest(without_white_space(whole_text())))
    rows = named.join(kept, ["doc_id", digest], "left_semi").dropDuplicates(["doc_id", digest])
    return rows.select(docs.columns).unionByName(docs.where("doc_id IS NULL"))
