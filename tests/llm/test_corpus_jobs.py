"""The corpus jobs and the whole preparation, on a small folder of tables made up for this test."""

from __future__ import annotations

import hashlib
import random
import re

import pytest

import corpus_pipeline
from larder.llm import jobs

RNG = random.Random(11)
GOOD, BAD = ([f"{a}{b}{c}" for a in first for b in "aeiou" for c in last]
             for first, last in ((("riv", "mead", "tim", "gard"), ("er", "ow", "ber", "en")), (("$$", "xx", "!!"), ("9", "77", "zz"))))
PASSAGE = " ".join(RNG.choices(GOOD, k=20))


def _text(words: list[str], n: int = 150) -> str:
    return " ".join(RNG.choices(words, k=n))


def _documents() -> list[tuple]:
    rows = [(i, _text(GOOD)) for i in range(40)] + [(i, _text(BAD)) for i in range(40, 80)]
    rows.append((100, rows[0][1].replace(" ", "  ")))
    rows.append((101, rows[1][1] + " more"))
    rows.append((102, f"{_text(GOOD)} {PASSAGE}"))
    return [(*row, "en", None if row[0] % 2 else "web", len(row[1])) for row in rows]


@pytest.fixture(scope="module")
def documents() -> list[tuple]:
    return _documents()


@pytest.fixture(scope="module")
def tables(spark, documents, tmp_path_factory) -> str:
    folder = str(tmp_path_factory.mktemp("corpus"))
    extra = [(103, None, None, None, None), (104, "", None, None, 0)]
    for name, rows, schema in (
            ("documents", documents + extra, "doc_id long, text string, lang string, source string, n_chars long"),
            ("labels", [(i, int(i < 40), 0) for i in range(80)], "doc_id long, quality int, toxic int"),
            ("benchmark", [("q2", PASSAGE), ("q1", "x " + PASSAGE), ("q3", "never seen anywhere")], "item_id string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder


def _sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def test_prepared_corpus_keeps_good_single_clean_documents(spark, tables, documents, tokenizer_dir):
    rows = {r.doc_id: r for r in corpus_pipeline.run(spark, tables).collect()}
    # 0 has a longer copy (100), 101 is nearly 1, and 102 holds a benchmark passage.
    assert set(rows) - {103, 104} == set(range(1, 40)) | {100}
    texts = {d: t for d, t, *_ in documents}
    assert all(rows[d].n_pieces == len(rows[d].ids) > 0 and rows[d].n_chars == len(texts[d]) for d in rows if d < 103)


def test_copies_carry_the_digest_of_their_bare_text(spark, tables, documents):
    found = {r.doc_id: (r.keep_id, r.group_size, r.kept, r.text_sha256) for r in jobs.exact_copies(spark, tables).collect()}
    bare = {d: _sha(re.sub(r"\s", "", t)) for d, t, *_ in documents}
    assert found[0] == (100, 2, False, bare[0]) and found[100] == (100, 2, True, bare[0])
    assert found[103] == (103, 2, True, _sha("")) and found[104] == (103, 2, False, _sha(""))
    assert {d: f[3] for d, f in found.items() if d < 103} == bare


def test_contaminated_documents_name_their_items(spark, tables):
    found = {r.doc_id: r for r in jobs.benchmark_contamination(spark, tables).collect()}
    hit = found[102]
    assert (hit.n_words, hit.n_hit, hit.n_items, hit.items_sha256, hit.contaminated) == (170, 20, 2, _sha("q1,q2"), True)
    assert {(r.n_hit, r.n_items, r.items_sha256, r.contaminated) for d, r in found.items() if d != 102} == {(0, 0, _sha(""), False)}
