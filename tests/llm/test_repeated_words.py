"""Removal of repeated runs of words against a search of every window."""

from __future__ import annotations

import random

import numpy as np
import pytest

from larder.llm.repeated_words import NO_CUT, cut_names, remove_repeated_words
from larder.llm.shingles import words_of


def _expected(rows, length):
    seen, texts = {}, [(i, (text or "").encode().split()) for i, text in rows]
    for doc_id, words in texts:
        for i in range(len(words) - length + 1):
            window = tuple(words[i:i + length])
            seen[window] = min(seen.get(window, doc_id), doc_id)
    out = {}
    for doc_id, words in texts:
        gone = set()
        for i in range(len(words) - length + 1):
            if seen[tuple(words[i:i + length])] < doc_id:
                gone.update(range(i, i + length))
        out[doc_id] = (len(words), len(gone), b" ".join(w for i, w in enumerate(words) if i not in gone).decode())
    return out


def _found(docs, length):
    return {r.doc_id: (r.n_words, r.n_removed, r.kept) for r in remove_repeated_words(docs, length).collect()}


@pytest.mark.parametrize("length", [4, 10, 50])
def test_removal_matches_a_search_of_every_window(spark, length):
    rng = random.Random(length)
    few, many = ["a", "b", "A"], [f"w{i}é" for i in range(300)]
    passages = [" ".join(rng.choices(rng.choice([few, many]), k=rng.randint(length - 2, 3 * length))) for _ in range(12)]
    passages += ["x " * 5 * length, "x y " * 3 * length, "x y z " * 2 * length]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "x")]
    for i in range(4, 160):
        parts = [rng.choice([rng.choice(passages), " ".join(rng.choices(many, k=rng.randint(1, 80)))]) for _ in range(rng.randint(1, 5))]
        rows.append((i, rng.choice([" ", "\n ", "\t"]).join(parts)))
    rows += [(200 + i, rows[20 + i % 3][1]) for i in range(9)]
    rng.shuffle(rows)
    docs = spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, first int").repartition(3)
    assert _found(docs, length) == _expected(rows, length)


def test_stored_and_odd_documents(spark, tiny_dir, odd_docs, odd_rows, no_docs, repeated_docs):
    stored = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for docs, rows in ((odd_docs, [r[:2] for r in odd_rows]), (stored, [tuple(r) for r in stored.select("doc_id", "text").collect()])):
        assert _found(docs, 50) == _expected(rows, 50)
    assert remove_repeated_words(no_docs).count() == 0
    assert remove_repeated_words(repeated_docs, 4).where("n_removed = 0").count() == 5


def test_equal_passages_are_cut_alike_inside():
    rng = random.Random(1)
    passage = [b"%d" % rng.randint(0, 40) for _ in range(300)]
    texts = [b" ".join([b"%d" % rng.randint(0, 40) for _ in range(n)] + passage) for n in (0, 5, 31)]
    names, bounds = words_of(texts)
    cuts = cut_names(names, bounds, 3)
    inside = [cuts[end - 293:end] for end in bounds[1:]]
    assert all(np.array_equal(inside[0], other) for other in inside[1:])
    assert 0.2 < (inside[0] == NO_CUT).mean() < 0.8
