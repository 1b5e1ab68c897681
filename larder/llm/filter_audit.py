"""What each document filter removes, in every order in which the filters could run.

Filters overlap: what one removes, another would often have removed as well. Each
document is reduced to a mask of the filters that it fails, and equal masks are counted
together. A recursive query then extends every sequence of filters by each filter that
it does not have yet, for each mask, so the documents are read once however many orders
there are.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import stored, whole_text
from larder.sources.tables import fresh_dir

# One row per sequence of filters and mask: the sequence, its last filter's bit and the bits before it.
SEQUENCES = """
WITH RECURSIVE sequences AS (
    SELECT CAST('' AS STRING) AS applied, 0 AS before, 0 AS bit, mask
    FROM (SELECT explode(sequence(0, {full})) AS mask)
    UNION ALL
    SELECT concat(applied, next.letter), before | bit, next.bit, mask
    FROM sequences
    LATERAL VIEW explode(filter({filters}, f -> f.bit & (before | bit) = 0)) AS next
)
SELECT * FROM sequences WHERE bit > 0
"""


def text_failures() -> dict[str, Column]:
    """Filters on one text each: few words, repeated words, capitals, symbols."""
    # The words are split once, in a column made beforehand.
    n_words = F.size("words").cast("long")
    text = F.col("text")
    return {
        "A": n_words < 200,
        "B": 100 * F.size(F.array_distinct("words")) < 50 * n_words,
        "C": 100 * F.regexp_count(text, F.lit("[A-Z]")).cast("long") > 2 * F.char_length(text),
        "D": text.rlike("[#$%&*|]"),
    }


def failure_masks(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """``part, mask, good, toxic`` per document; bit i of ``mask`` is set where filter i fails.

    Filter E fails texts that a smaller ``doc_id`` has too. Texts are compared by their
    SHA-256. ``part`` is the source, '' where there is none.
    """
    work = fresh_dir(docs.sparkSession, "filters")
    words = F.array_remove(F.split("text", "[\\x09-\\x0D\\x20]+"), "")
    texts = docs.select("doc_id", F.coalesce("source", F.lit("")).alias("part"), whole_text().alias("text")).withColumn("words", words)
    failures = text_failures()
    mask = sum((F.when(fails, 1 << i).otherwise(0) for i, fails in enumerate(failures.values())), F.lit(0))
    marked = stored(texts.select("doc_id", "part", mask.alias("mask"), F.unhex(F.sha2("text", 256)).alias("digest")), f"{work}/marked")
    # Joining on the id as well keeps a text of very many documents from landing in one task.
    first = marked.where("doc_id IS NOT NULL").groupBy("digest").agg(F.min("doc_id").alias("doc_id")).withColumn("first", F.lit(True))
    copied = F.when(F.col("first").isNull() & F.col("doc_id").isNotNull(), 1 << len(failures)).otherwise(0)
    known = labels.groupBy("doc_id").agg(F.max(F.col("quality") == 1).alias("good"), F.max(F.col("toxic") == 1).alias("toxic"))
    return (marked.join(first, ["doc_id", "digest"], "left").join(known, "doc_id", "left")
            .select("part", (F.col("mask") + copied).alias("mask"), "good", "toxic"))


def audit_orders(masks: DataFrame, letters: str) -> DataFrame:
    """One row per part, order of the filters and step, from rows of ``part, mask, good, toxic``."""
    spark = masks.sparkSession
    filters = ", ".join(f"named_struct('letter', '{letter}', 'bit', {1 << i})" for i, letter in enumerate(letters))
    # The size of this table is set by the number of filters alone.
    sequences = spark.sql(SEQUENCES.format(full=(1 << len(letters)) - 1, filters=f"array({filters})"))
    cells = masks.groupBy("part", "mask").agg(
        F.count(F.lit(1)).alias("n"), F.count(F.when(F.col("good"), 1)).alias("good"), F.count(F.when(F.col("toxic"), 1)).alias("toxic"))

    def total(count: str, condition: str) -> Column:
        return F.sum(F.when(F.expr(condition), F.col(count)).otherwise(0))

    removed = "mask & before = 0 AND mask & bit > 0"
    steps = cells.join(F.broadcast(sequences), "mask").groupBy("part", "applied").agg(
        total("n", "mask & (before | bit) = 0").alias("kept"), total("n", removed).alias("removed"),
        total("n", "mask & before > 0 AND mask & bit > 0").alias("redundant"), total("n", "mask = bit").alias("unique_fails"),
        total("good", removed).alias("good_lost"), total("toxic", removed).alias("toxic_lost"))
    orders = sequences.where((F.length("applied") == len(letters)) & (F.col("mask") == 0)).select(
        F.col("applied").alias("filter_order"), F.explode(F.sequence(F.lit(1), F.lit(len(letters)))).alias("step"))
    orders = orders.withColumn("applied", F.substring("filter_order", F.lit(1), F.col("step")))
    # Each step's filter is the last letter of what was applied by then.
    every = steps.join(F.broadcast(orders), "applied").withColumn("letter", F.right("applied", F.lit(1)))
    shares = every.groupBy("part", "letter").agg(F.sum("removed").alias("shapley"))
    return every.join(shares, ["part", "letter"]).select(
        "part", "filter_order", "step", "kept", "removed", "redundant", "unique_fails", "good_lost", "toxic_lost", "shapley")


def audit_filters(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """What five filters remove from each part of ``docs``, in all 120 orders.

    ``docs`` has ``doc_id, text, source``; ``labels`` has ``doc_id, quality, toxic``. Returns
    ``part, filter_order, step`` and, counted within the part: ``kept`` after the step,
    ``removed`` by it, ``redundant`` (failing its filter, but removed before),
    ``unique_fails`` (failing its filter only), ``good_lost`` and ``toxic_lost`` (of those
    removed), and ``shapley`` (what its filter removes, summed over all orders).

    NULL text counts as empty. Repeated rows all count, and rows that repeat an id are not
    copies of each other. A row without an id is neither a copy nor labelled. An empty
    table gives no rows. Other columns are ignored.
    """
    return audit_orders(failure_masks(docs, labels), "".join([*text_failures(), "E"]))
