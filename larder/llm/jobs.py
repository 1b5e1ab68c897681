"""One job per corpus operator: ``job(spark, tables_dir) -> DataFrame``.

Jobs read ``documents`` (with ``labels`` or ``benchmark`` where needed) or
``embeddings`` from ``tables_dir`` and cover every row and whole text.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from larder.llm.centroids import cluster_vectors
from larder.llm.contamination import contaminated, find_contamination
from larder.llm.exact_dedup import find_copies
from larder.llm.filter_audit import audit_filters
from larder.llm.jaccard_join import link_near_copies
from larder.llm.line_templates import drop_template_lines
from larder.llm.pieces import encode_pieces
from larder.llm.pseudonyms import pseudonymize
from larder.llm.quality import fit_quality, score_quality
from larder.llm.repeated_text import remove_repeated_text
from larder.llm.repeated_words import remove_repeated_words
from larder.llm.token_counts import count_tokens
from larder.sources.tables import read_table

PIECE_MODEL = "piece_bpe_32k.model"
BYTE_TOKENIZER = "byte_bpe_50k.json"
TOKEN_LIMIT = 1024


def tokenizer_file(name: str) -> bytes:
    """A vocabulary file from the folder that ``TOKENIZER_DIR`` names, read on the driver."""
    with open(os.path.join(os.environ["TOKENIZER_DIR"], name), "rb") as file:
        return file.read()


def held_out() -> Column:
    """One document in five, chosen by its id, is never learned from."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0


def exact_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Which copy of each text stays: ``doc_id, keep_id, group_size, kept, text_sha256``."""
    return find_copies(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How likely each text is good: ``doc_id, held_out, score, predicted``."""
    docs = read_table(spark, tables_dir, "documents")
    model = fit_quality(docs, read_table(spark, tables_dir, "labels"), ~held_out())
    return score_quality(docs.select("doc_id", "text"), model).select(
        "doc_id", held_out().alias("held_out"), "score", "predicted")


def near_copies(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Groups of near copies: ``doc_id, n_shingles, component_id``."""
    return link_near_copies(read_table(spark, tables_dir, "documents"))


def piece_ids(spark: SparkSession, tables_dir: str) -> DataFrame:
    """SentencePiece ids of every text: ``doc_id, n_chars, n_pieces, ids, restored``."""
    return encode_pieces(read_table(spark, tables_dir, "documents"), tokenizer_file(PIECE_MODEL))


def token_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Token counts and which texts exceed a context: ``doc_id, n_bytes, n_tokens, over_limit``."""
    counts = count_tokens(read_table(spark, tables_dir, "documents"), tokenizer_file(BYTE_TOKENIZER).decode())
    return counts.withColumn("over_limit", F.col("n_tokens") > TOKEN_LIMIT)


def benchmark_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark words per text: ``doc_id, n_words, n_hit, n_items, items_sha256, contaminated``."""
    found = find_contamination(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "benchmark"))
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
                        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"),
                        contaminated().alias("contaminated"))


def pseudonyms(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts with personal values replaced: ``doc_id, text, n_replaced, kinds``.

    The key is the setting ``spark.larder.pseudonymKey``. Where it is unset, a
    key is drawn that nobody keeps, so the pseudonyms of that run cannot be reversed.
    """
    key = spark.conf.get("spark.larder.pseudonymKey", None)
    return pseudonymize(read_table(spark, tables_dir, "documents"), key.encode() if key else os.urandom(32))


def template_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Texts without recurring template lines: ``doc_id, text, n_lines, n_dropped``."""
    return drop_template_lines(read_table(spark, tables_dir, "documents"))


def repeated_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left without repeated passages: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return remove_repeated_text(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def repeated_words(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What is left without repeated runs of 50 words: ``doc_id, n_words, n_removed, kept_sha256``."""
    return remove_repeated_words(read_table(spark, tables_dir, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("kept", 256).alias("kept_sha256"))


def vector_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Clusters of the embeddings: ``vec_id, cluster, distance, cluster_inertia, inertia, centroid_sha256``."""
    return cluster_vectors(read_table(spark, tables_dir, "embeddings"))


def filter_orders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What five text filters remove from each source, in every order in which they could run."""
    return audit_filters(read_table(spark, tables_dir, "documents"), read_table(spark, tables_dir, "labels"))
