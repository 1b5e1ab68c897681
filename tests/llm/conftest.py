"""Made-up documents with the oddities that every corpus operator must take."""

from __future__ import annotations

import os
import random

import pytest

SCHEMA = "doc_id long, text string, lang string, digest string, score string"


def _odd_rows() -> list[tuple]:
    rng = random.Random(3)
    words = [f"w{i}é" if i % 7 == 0 else f"Word{i}" for i in range(400)]
    base = [" ".join(rng.choices(words, k=rng.randint(30, 120))) for _ in range(25)]
    texts = [None, "", " \t\n", "one", "ONE", "a b c", "the same text", "the  same\ntext", "日本 語 🙂", "x" * 3000]
    for text in base:
        texts.append(text)
        for _ in range(rng.randint(0, 4)):
            copy = text.split(" ")
            for _ in range(rng.randint(0, 3)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    texts += [base[0], base[0].lower(), " ".join(base), " ".join(base * 30)]
    # Columns named like those the operators use inside must not matter.
    rows = [(i, text, "en" if i % 3 else None, "clash", None) for i, text in enumerate(texts)]
    return rows


@pytest.fixture(scope="session")
def odd_rows() -> list[tuple]:
    return _odd_rows()


@pytest.fixture(scope="session")
def odd_docs(spark, odd_rows):
    return spark.createDataFrame(odd_rows, SCHEMA).repartition(5)


@pytest.fixture(scope="session")
def no_docs(spark):
    return spark.createDataFrame([], SCHEMA)


@pytest.fixture(scope="session")
def repeated_docs(spark):
    """Rows that repeat an id, with and without its text, and rows without an id."""
    return spark.createDataFrame(
        [(1, "a b c d e f", None, None, None)] * 2 + [(1, "other words", None, None, None),
                                                      (None, "a b c d e f", None, None, None), (None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="session")
def tokenizer_dir() -> str:
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR names no folder of tokenizer files")
    return folder
