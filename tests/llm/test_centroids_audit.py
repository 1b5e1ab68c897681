"""Clusters and filter orders against plain loops over the same rows."""

from __future__ import annotations

import hashlib
import itertools
import math
import random
import re

import numpy as np

from larder.llm.centroids import assign_batch, cluster_vectors
from larder.llm.filter_audit import audit_filters


def _clusters(rows, k, rounds):
    kept = [(i, [math.floor(64 * x) for x in v]) for i, v in rows
            if v is not None and len(v) == 64 and all(x is not None and math.isfinite(x) for x in v)]
    centroids = [v for _, v in sorted(kept, key=lambda r: hashlib.sha256(f"1:{r[0]}".encode()).hexdigest())[:k]]
    for left in range(rounds, -1, -1):
        near = [min((sum((a - b) ** 2 for a, b in zip(v, c)), j) for j, c in enumerate(centroids)) for _, v in kept]
        if left:
            for j in range(len(centroids)):
                if own := [v for (_, v), (_, c) in zip(kept, near) if c == j]:
                    centroids[j] = [sum(column) // len(own) for column in zip(*own)]
    inertia = {j: sum(d for d, c in near if c == j) for j in range(k)}
    return {i: (j, d, inertia[j], sum(inertia.values()), hashlib.sha256(",".join(map(str, centroids[j])).encode()).hexdigest())
            for (i, _), (d, j) in zip(kept, near)}


def test_clusters_equal_those_of_a_full_search(spark):
    rng = random.Random(5)
    centres = [[rng.uniform(-1, 1) for _ in range(64)] for _ in range(9)]
    rows = [(i, [x + rng.gauss(0, 0.3) for x in rng.choice(centres)]) for i in range(400)]
    rows += [(400 + i, rows[7][1]) for i in range(30)]
    rows += [(500, None), (501, []), (502, [0.5] * 63), (503, [None] + [0.5] * 63), (504, [math.nan] + [0.5] * 63),
             (505, [math.inf] + [0.5] * 63), (506, [0.0] * 64), (507, [-0.001] * 64)]
    vectors = spark.createDataFrame([(i, v, 0, "x") for i, v in rows], "vec_id long, embedding array<double>, cluster int, v string")
    for k, rounds in ((16, 3), (3, 6), (1, 2)):
        found = {r.vec_id: tuple(r)[1:] for r in cluster_vectors(vectors.repartition(4), k, rounds).collect()}
        assert found == _clusters(rows, k, rounds)
    few = vectors.where("vec_id < 5 OR vec_id = 501")
    assert {r.vec_id: r.distance for r in cluster_vectors(few).collect()} == {i: 0 for i in range(5)}
    assert cluster_vectors(vectors.limit(0)).count() == 0
    twice = vectors.where("vec_id < 9").selectExpr("IF(vec_id > 3, vec_id % 2, NULL) AS vec_id", "embedding")
    assert cluster_vectors(twice, 2).count() == 9


def test_bounds_spare_vectors_whose_centroids_came_back():
    v = np.array([[0, 0], [100, 0]])
    start = np.array([[1, 0], [90, 0]])
    state = assign_batch(v, np.zeros(2, int), np.full(2, -1.0), np.zeros(2, int), [start])
    assert state[4].all() and list(state[0]) == [0, 1]
    # Far away and back again: summed drifts would spoil the bound, the total displacement is small.
    back = start + 1
    state = assign_batch(v, *state[:1], *state[2:4], [start, start + 80, back])
    assert not state[4].any() and list(state[1]) == [5, 82]


def _audit(docs, labels):
    rows = []
    for doc_id, text, source in docs:
        text = text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        fails = {"A": len(words) < 200, "B": 100 * len(set(words)) < 50 * len(words),
                 "C": 100 * len(re.findall("[A-Z]", text)) > 2 * len(text), "D": bool(re.search(r"[#$%&*|]", text)),
                 "E": any((t or "") == text and i < doc_id for i, t, _ in docs)}
        rows.append((source or "", {f for f in fails if fails[f]}, *labels.get(doc_id, (0, 0))))
    out, shapley = {}, {}
    for part in {r[0] for r in rows}:
        for order in map("".join, itertools.permutations("ABCDE")):
            left = [r for r in rows if r[0] == part]
            for step, letter in enumerate(order, 1):
                gone = [r for r in left if letter in r[1]]
                left = [r for r in left if letter not in r[1]]
                failing = [r for r in rows if r[0] == part and letter in r[1]]
                out[part, order, step] = (len(left), len(gone), len(failing) - len(gone), sum(r[1] == {letter} for r in failing),
                                          sum(r[2] == 1 for r in gone), sum(r[3] == 1 for r in gone))
                shapley[part, letter] = shapley.get((part, letter), 0) + len(gone)
    return {key: (*value, shapley[key[0], key[1][key[2] - 1]]) for key, value in out.items()}


def test_audit_equals_filtering_in_every_order(spark):
    rng = random.Random(8)
    words = [f"w{i}" for i in range(900)]
    docs = [(0, None, None), (1, "", "web"), (2, " \t\n", "web"), (3, "ÄÖ A", "books")]
    for i in range(4, 120):
        text = " ".join(rng.choices(words[:rng.choice([90, 900])], k=rng.choice([150, 260])))
        text = rng.choice([text, text.upper(), text + " 5%", docs[-1][1]])
        docs.append((i, text, rng.choice(["web", "books", None, ""])))
    labels = {i: (rng.randint(0, 1), rng.randint(0, 1)) for i in range(0, 120, 2)}
    table = spark.createDataFrame([(*d, "x") for d in docs], "doc_id long, text string, source string, mask string").repartition(3)
    known = spark.createDataFrame([(i, *v) for i, v in labels.items()], "doc_id long, quality int, toxic int")
    found = {tuple(r)[:3]: tuple(r)[3:] for r in audit_filters(table, known).collect()}
    assert found == _audit(docs, labels)
    assert audit_filters(table.limit(0), known).count() == 0


def test_rows_that_repeat_an_id_or_lack_one_are_no_copies(spark):
    rows = [(1, "a", "x"), (1, "a", "x"), (None, "a", "x"), (None, "a", "x"), (2, "a", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    labels = spark.createDataFrame([(1, 1, None), (1, 1, 0), (None, 1, 1)], "doc_id long, quality int, toxic int")
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 1").first()
    assert (row.kept, row.removed, row.good_lost) == (4, 1, 0)
    row = audit_filters(docs, labels).where("filter_order = 'EABCD' AND step = 2").first()
    assert (row.kept, row.removed, row.redundant, row.good_lost, row.toxic_lost) == (0, 4, 1, 2, 0)
