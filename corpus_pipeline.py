"""Prepare a corpus for training: score, deduplicate, decontaminate, encode.

``run(spark, tables_dir)`` takes the ``documents`` table through ``STAGES``. Each
stage reads what the one before it wrote, so a lost executor costs one stage at
most. All stages but the last return the columns of ``documents``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from larder.llm.contamination import drop_contaminated
from larder.llm.exact_dedup import drop_copies
from larder.llm.jaccard_join import keep_one_per_group
from larder.llm.jobs import PIECE_MODEL, held_out, tokenizer_file
from larder.llm.pieces import encode_pieces
from larder.llm.quality import fit_quality, score_quality
from larder.llm.texts import stored
from larder.sources.tables import fresh_dir, read_table


def keep_good(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents that the quality classifier does not reject."""
    model = fit_quality(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"), ~held_out())
    return score_quality(docs, model).where("predicted = 1").select(docs.columns)


def drop_exact_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each text."""
    return drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """One document of each group of near copies."""
    return keep_one_per_group(docs)


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents of which less than a twentieth is benchmark text."""
    return drop_contaminated(docs, read_table(spark, tables_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """SentencePiece ids of the documents that are left."""
    return encode_pieces(docs, tokenizer_file(PIECE_MODEL))


STAGES = [
    ("quality", keep_good),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark texts", drop_benchmark_texts),
    ("encode", encode),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the ``documents`` table; return the encoded documents."""
    work = fresh_dir(spark, "corpus")
    docs = read_table(spark, tables_dir, "documents")
    for number, (_, stage) in enumerate(STAGES):
        docs = stored(stage(spark, docs, tables_dir), f"{work}/{number}")
    return docs
