"""Exact and near copies against plain comparisons of every text."""

from __future__ import annotations

import hashlib
import random
import re
from collections import defaultdict

from pyspark.sql import functions as F

from larder.llm.exact_dedup import drop_copies, find_copies
from larder.llm.jaccard_join import keep_one_per_group, link_near_copies


def _expected_copies(rows):
    groups = defaultdict(list)
    for doc_id, text, *_ in rows:
        groups[re.sub(r"[\x20\x09-\x0D]", "", text or "")].append((-len(text or ""), doc_id))
    return {d: (min(g)[1], len(g), d == min(g)[1], hashlib.sha256(bare.encode()).digest())
            for bare, g in groups.items() for _, d in g}


def test_copies_match_a_plain_grouping(odd_docs, odd_rows):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, bytes(r.digest)) for r in find_copies(odd_docs).collect()}
    assert found == _expected_copies(odd_rows)


def test_texts_that_only_share_a_digest_stay_apart(odd_docs, odd_rows):
    found = find_copies(odd_docs, digest=lambda text: F.unhex(F.substring(F.sha2(text, 256), 1, 2)))
    expected = {d: v[:3] for d, v in _expected_copies(odd_rows).items()}
    assert {r.doc_id: (r.keep_id, r.group_size, r.kept) for r in found.collect()} == expected


def test_later_deliveries_are_compared_with_earlier_ones(spark, tmp_path):
    deliveries = [[(5, "a b"), (6, "other"), (7, None)], [(1, "ab"), (5, "a b"), (8, "a  b"), (9, "new"), (10, "")], [(2, "a b"), (3, "new")]]
    found = []
    for i, rows in enumerate(deliveries):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs{i}")
        docs = spark.read.parquet(f"{tmp_path}/docs{i}")
        found.append({r.doc_id: (r.keep_id, r.group_size, r.kept) for r in find_copies(docs, state_dir=f"{tmp_path}/state").collect()})
    assert found[0] == {5: (5, 1, True), 6: (6, 1, True), 7: (7, 1, True)}
    assert found[1] == {1: (8, 4, False), 5: (8, 4, False), 8: (8, 4, True), 9: (9, 1, True), 10: (7, 2, False)}
    assert found[2] == {2: (8, 5, False), 3: (3, 2, True)}


def test_earlier_texts_that_only_share_a_digest_are_read_and_kept_apart(spark, tmp_path):
    found = []
    for i, rows in enumerate([[(1, "first text")], [(2, "second"), (3, "first  text"), (4, "firsttext")]]):
        spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/docs{i}")
        copies = find_copies(spark.read.parquet(f"{tmp_path}/docs{i}"), lambda text: F.lit(b"same"), f"{tmp_path}/state")
        found.append({r.doc_id: (r.keep_id, r.kept) for r in copies.collect()})
    assert found == [{1: (1, True)}, {2: (2, True), 3: (3, True), 4: (3, False)}]


def test_dropping_copies_keeps_columns_and_one_row_each(odd_docs, odd_rows, repeated_docs, no_docs):
    kept = drop_copies(odd_docs)
    assert kept.schema == odd_docs.schema
    assert {r.doc_id for r in kept.collect()} == {d for d, v in _expected_copies(odd_rows).items() if v[2]}
    assert sorted((r.doc_id or 0, r.text or "") for r in drop_copies(repeated_docs).collect()) == [
        (0, ""), (0, "a b c d e f"), (1, "a b c d e f"), (1, "other words")]
    assert drop_copies(no_docs).count() == 0


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    width = min(5, len(words))
    return {tuple(words[i:i + width]) for i in range(len(words) - width + 1)} if words else set()


def _expected_groups(rows):
    sets = {r[0]: _shingles(r[1]) for r in rows}
    group = {d: d for d in sets}

    def top(d):
        while group[d] != d:
            d = group[d]
        return d

    for a in sets:
        for b in sets:
            both = len(sets[a] & sets[b])
            if a < b and both and 100 * both >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((top(a), top(b)))
                group[high] = low
    return {d: (len(s), top(d)) for d, s in sets.items()}


def test_near_copies_match_all_pairs(odd_docs, odd_rows):
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(odd_docs).collect()}
    assert found == _expected_groups(odd_rows)


def test_large_groups_of_ever_further_copies_match_all_pairs(spark):
    """Copies of copies: most are alike to some others, but not to the typical document."""
    rng = random.Random(8)
    texts = [[f"w{rng.randrange(900)}" for _ in range(90)]]
    for _ in range(250):
        copy = list(rng.choice(texts))
        for _ in range(rng.randint(1, 3)):
            copy[rng.randrange(len(copy))] = f"w{rng.randrange(900)}"
        texts.append(copy)
    rows = [(i, " ".join(text)) for i, text in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(4)
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(docs).collect()}
    assert found == _expected_groups(rows)


def test_near_copies_of_stored_documents_match_all_pairs(spark, tiny_dir):
    docs = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    rows = [(r.doc_id, r.text) for r in docs.select("doc_id", "text").collect()]
    found = {r.doc_id: (r.n_shingles, r.component_id) for r in link_near_copies(docs).collect()}
    assert found == _expected_groups(rows)


def test_one_document_of_each_group_stays(odd_docs, odd_rows, repeated_docs, no_docs):
    kept = keep_one_per_group(odd_docs)
    assert kept.schema == odd_docs.schema
    assert {r.doc_id for r in kept.collect()} == {top for _, top in _expected_groups(odd_rows).values()}
    assert link_near_copies(repeated_docs).count() == 5
    assert keep_one_per_group(no_docs).count() == 0
