"""Quality scores from compression against dictionaries of good and bad text.

A zstandard dictionary is built from texts labelled good and another from
texts labelled bad. Text like the good sample compresses better with the first.
The difference of the two compressed sizes, per byte of text, is turned into a
probability by a logistic fit on labelled texts that neither dictionary has seen.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from larder.llm.texts import whole_text

# A dictionary helps most at the start of what is compressed, so long texts
# are compressed in blocks, each of which starts afresh.
BLOCK_BYTES = 512
LEVEL = 3


@dataclass(frozen=True)
class QualityModel:
    """Two dictionaries and the logistic curve from size difference to score."""

    good: bytes
    bad: bytes
    slope: float
    intercept: float


def _compressor(content: bytes) -> zstandard.ZstdCompressor:
    kind = zstandard.DICT_TYPE_AUTO if content else zstandard.DICT_TYPE_RAWCONTENT
    dictionary = zstandard.ZstdCompressionDict(content or b"\n" * 8, dict_type=kind)
    dictionary.precompute_compress(level=LEVEL)
    return zstandard.ZstdCompressor(dict_data=dictionary, write_content_size=False,
                                    write_checksum=False, write_dict_id=False)


def _dictionary(texts: list[bytes], size: int) -> bytes:
    """A trained dictionary, or the joined texts where they are too few to train on."""
    try:
        return zstandard.train_dictionary(size, texts).as_bytes()
    except zstandard.ZstdError:
        return b"\n".join(texts)[:size]


def _size_difference(text: bytes, good, bad) -> float:
    """(bytes with the bad dictionary - bytes with the good one) per byte of text."""
    saved = 0
    for start in range(0, len(text), BLOCK_BYTES):
        block = text[start:start + BLOCK_BYTES]
        saved += len(bad.compress(block)) - len(good.compress(block))
    return saved / max(1, len(text))


def _logistic_fit(x: np.ndarray, y: np.ndarray, weight: np.ndarray) -> tuple[float, float]:
    """Weighted one-variable logistic regression by Newton steps, lightly regularised."""
    scale = max(float(np.abs(x).max(initial=0.0)), 1e-9)
    design = np.column_stack([x / scale, np.ones(len(x))])
    beta = np.zeros(2)
    for _ in range(50):
        p = 1 / (1 + np.exp(-np.clip(design @ beta, -30, 30)))
        gradient = design.T @ (weight * (y - p)) - 1e-3 * beta
        hessian = (design * (weight * p * (1 - p))[:, None]).T @ design + 1e-3 * np.eye(2)
        step = np.linalg.solve(hessian, gradient)
        beta += step
        if np.abs(step).max() < 1e-8:
            break
    return float(beta[0] / scale), float(beta[1])


def fit_quality(docs: DataFrame, labels: DataFrame, usable: Column, rows_per_class: int = 1000,
                sample_chars: int = 20_000, dictionary_bytes: int = 112_640) -> QualityModel:
    """Fit on at most ``2 * rows_per_class`` labelled texts of each class.

    ``labels`` has ``doc_id`` and ``quality`` (1 good, 0 bad); only its rows
    where ``usable`` holds are learned from. The sample is chosen by a hash of
    ``doc_id``, so it is the same in every run. One half builds the
    dictionaries. Of its texts longer than ``sample_chars``, blocks from all over the
    text are taken. The other half, on whole texts, calibrates the score with the
    classes weighted as often as they occur. Labels without text are passed over.
    With no usable labels every score is 0.5.
    """
    known = labels.where(usable & F.col("quality").isin(0, 1)).select("doc_id", "quality")
    shares = {int(r["quality"]): r["count"] for r in known.groupBy("quality").count().collect()}
    length, n_blocks = F.char_length("text"), sample_chars // BLOCK_BYTES
    blocks = F.transform(F.sequence(F.lit(0), F.lit(n_blocks - 1)), lambda i: F.substring(
        "text", (i * (length - BLOCK_BYTES) / (n_blocks - 1)).cast("int") + 1, F.lit(BLOCK_BYTES)))
    sample = F.when(length <= sample_chars, F.col("text")).otherwise(F.array_join(blocks, ""))
    texts: dict[int, list[bytes]] = {0: [], 1: []}
    held: list[tuple] = []
    for label in shares:
        picked = (known.where(F.col("quality") == label)
                  .orderBy(F.xxhash64("doc_id"), "doc_id").limit(2 * rows_per_class))
        # The picked side holds at most 2 * rows_per_class ids.
        rows = (docs.where(F.col("text") != "").join(F.broadcast(picked), "doc_id")
                .select("doc_id", sample.alias("text")).collect())
        rows.sort(key=lambda r: (r["doc_id"], r["text"]))
        texts[label] = [r["text"].encode() for r in rows[::2]]
        held += [(doc_id, label) for doc_id in {r["doc_id"] for r in rows[1::2] or rows}]
    good, bad = (_dictionary(texts[label], dictionary_bytes) for label in (1, 0))
    if not held:
        return QualityModel(good, bad, 0.0, 0.0)
    chosen = docs.sparkSession.createDataFrame(held, f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, label int")
    measured = docs.where(F.col("text") != "").join(F.broadcast(chosen), "doc_id").select(
        "label", _size_differences(good, bad)("text").alias("x")).toPandas()
    measured = measured.sort_values(["label", "x"])
    weight = measured["label"].map(shares) / measured["label"].map(measured["label"].value_counts()) / sum(shares.values()) * 1000
    return QualityModel(good, bad, *_logistic_fit(*(c.to_numpy(float) for c in (measured["x"], measured["label"], weight))))


def _size_differences(good: bytes, bad: bytes):
    @F.pandas_udf("double")
    def difference(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with_good, with_bad = _compressor(good), _compressor(bad)
        for batch in batches:
            yield pd.Series([_size_difference(t.encode(), with_good, with_bad) for t in batch], dtype=float)

    return difference


def quality_score(model: QualityModel, text: Column) -> Column:
    """The probability (0 to 1) that ``text`` is good; an empty text gets the curve's intercept."""
    z = _size_differences(model.good, model.bad)(text) * model.slope + model.intercept
    return 1 / (1 + F.exp(-z))


def score_quality(docs: DataFrame, model: QualityModel, threshold: float = 0.3) -> DataFrame:
    """``docs`` with ``score`` and ``predicted`` (1 where the score reaches ``threshold``).

    Every row is scored on its whole text, repeated rows alike; NULL is read as
    empty. Columns of ``docs`` named ``score`` or ``predicted`` are replaced.
    """
    scored = docs.withColumn("score", quality_score(model, whole_text()))
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))
