"""Quality scores on held-out labels; benchmark passages against a plain search."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from larder.llm.contamination import contaminated, drop_contaminated, find_contamination, proximity_matches
from larder.llm.jobs import held_out
from larder.llm.quality import fit_quality, score_quality


def test_scores_separate_held_out_labels(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    labels = spark.read.parquet(f"{small_dir}/labels.parquet")
    scored = score_quality(docs, fit_quality(docs, labels, ~held_out())).join(labels, "doc_id").where(held_out())
    rows = [(r.score, r.quality) for r in scored.collect()]
    good, bad = ([s for s, q in rows if q == label] for label in (1, 0))
    ordered = sum((g > b) + (g == b) / 2 for g in good for b in bad)
    assert ordered >= 0.9 * len(good) * len(bad)
    assert sum(s >= 0.3 for s in good) >= 0.95 * len(good)


def test_odd_texts_get_scores_and_no_labels_mean_no_opinion(spark, odd_docs, no_docs):
    labels = spark.createDataFrame([(i, i % 2) for i in range(10, 60)], "doc_id long, quality int")
    scores = [r.score for r in score_quality(odd_docs, fit_quality(odd_docs, labels, F.lit(True))).collect()]
    assert len(scores) == odd_docs.count() and all(0 <= s <= 1 for s in scores)
    unsure = fit_quality(odd_docs, labels, F.lit(False))
    assert {r.score for r in score_quality(odd_docs, unsure).collect()} == {0.5}
    assert score_quality(no_docs, unsure).count() == 0


def test_long_labelled_texts_count_with_their_ends(spark):
    rng = random.Random(3)
    styles = [[f"{letter}{i * 7919 % 10007}" for i in range(300)] for letter in "bg"]
    opening = " ".join(rng.choices([f"same{i}" for i in range(3000)], k=5000))
    rows = [(i, f"{opening} {' '.join(rng.choices(styles[i % 2], k=5000))}") for i in range(60)]
    rows += [(100 + i, " ".join(rng.choices(styles[i % 2], k=80))) for i in range(20)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    labels = spark.createDataFrame([(i, i % 2) for i in range(60)], "doc_id long, quality int")
    found = {r.doc_id: r.score for r in score_quality(docs, fit_quality(docs, labels, F.lit(True))).where("doc_id >= 100").collect()}
    assert min(found[i] for i in range(101, 120, 2)) > 0.5 > max(found[i] for i in range(100, 120, 2))


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def _expected(docs, benchmark):
    windows = {}
    for item, text in benchmark:
        words = _words(text)
        for i in range(max(1, len(words) - 12) if words else 0):
            windows.setdefault(tuple(words[i:i + 13]), set()).add(str(item))
    sizes, out = {len(w) for w in windows}, {}
    for doc_id, text in docs:
        words, hit, items = _words(text), set(), set()
        for size in sizes:
            for i in range(len(words) - size + 1):
                if found := windows.get(tuple(words[i:i + size])):
                    hit.update(range(i, i + size))
                    items |= found
        out[doc_id] = (len(words), len(hit), sorted(items))
    return out


def test_hits_match_a_plain_search(spark, tiny_dir, odd_dir, odd_docs, odd_rows):
    for folder in (tiny_dir, odd_dir):
        docs, benchmark = (spark.read.parquet(f"{folder}/{t}.parquet") for t in ("documents", "benchmark"))
        docs = docs.dropna(subset=["doc_id"]).dropDuplicates(["doc_id"])
        expected = _expected([tuple(r) for r in docs.select("doc_id", "text").collect()], [tuple(r) for r in benchmark.collect()])
        found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(docs, benchmark).collect()}
        assert found == expected
    # Short items, repeated terms, no words, and an item that a document repeats.
    items = [(1, "one"), (2, "A b, C"), (3, None), (4, "..."), (5, odd_rows[10][1]), (6, "x " * 20), (7, "the same")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    found = {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in find_contamination(odd_docs, benchmark).collect()}
    assert found == _expected([r[:2] for r in odd_rows], items)
    clean = {d for d, (n, hit, _) in found.items() if not (hit and 20 * hit >= n)}
    assert {r.doc_id for r in drop_contaminated(odd_docs, benchmark).collect()} == clean


def test_odd_tables(spark, repeated_docs, no_docs, odd_docs):
    benchmark = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    found = find_contamination(repeated_docs, benchmark)
    assert sorted(r.n_hit for r in found.collect()) == [0, 0, 0, 3, 3]
    assert found.where(contaminated()).count() == 2
    assert find_contamination(no_docs, benchmark).count() == 0
    assert find_contamination(odd_docs, benchmark.limit(0)).where("n_hit > 0").count() == 0


def _expected_near(docs, items, slack):
    out = set()
    for doc_id, text in docs:
        words = _words(text)
        for item, passage in items:
            terms = _words(passage)
            for window in {tuple(terms[i:i + 13]) for i in range(max(1, len(terms) - 12) if terms else 0)}:
                for start in range(len(words)):
                    end = start - 1
                    for term in window if words[start] == window[0] else [None]:
                        end = next((i for i in range(end + 1, len(words)) if words[i] == term), len(words) + slack + 99)
                    if end - start + 1 - len(window) <= slack:
                        out.add((doc_id, " ".join(window), start, end - start + 1 - len(window)))
    return out


def test_windows_with_words_put_in_match_a_plain_search(spark):
    rng = random.Random(5)
    items = [(1, "red fox"), (2, "one"), (3, " ".join(f"t{i % 9}" for i in range(15))), (4, None), (5, "a a b")]
    docs = [(1, "Red fox ran far, one day"), (2, "red quick fox ran red"), (3, "fox far red"), (4, None), (5, "a a a c b b a")]
    for i in range(6, 40):
        words = _words(items[2][1]) + ["a", "b", "red"]
        for _ in range(rng.randint(0, 4)):
            words.insert(rng.randrange(len(words)), rng.choice(["new", "t3", "a", "fox"]))
        docs.append((i, " ".join(words)))
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    table = spark.createDataFrame(docs + [(None, "red fox"), (1, docs[0][1])], "doc_id long, text string")
    for slack in (0, 3):
        found = [(r.doc_id, r.phrase, r.start, r.spread) for r in proximity_matches(table, benchmark, slack).collect()]
        assert len(found) == len(set(found)) and set(found) == _expected_near(docs, items, slack)


def test_a_clean_text_stays_when_its_id_repeats(spark):
    docs = spark.createDataFrame([(1, "b c d", "x"), (1, "other words", "y"), (None, "b c d", "z")], "doc_id long, text string, starts string")
    benchmark = spark.createDataFrame([(1, "b c d")], "item_id long, text string")
    kept = drop_contaminated(docs, benchmark)
    assert kept.schema == docs.schema and sorted(r.starts for r in kept.collect()) == ["y", "z"]
