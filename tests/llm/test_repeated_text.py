"""Removal of repeated passages against a search of every string."""

from __future__ import annotations

from larder.llm.repeated_text import remove_repeated_text


def _expected(rows, length=50):
    seen, out = {}, {}
    for doc_id, text in sorted(rows):
        data = (text or "").encode()
        for i in range(len(data) - length + 1):
            seen.setdefault(data[i:i + length], doc_id)
    for doc_id, text in rows:
        data = (text or "").encode()
        gone = bytearray(len(data))
        for i in range(len(data) - length + 1):
            if seen[data[i:i + length]] < doc_id:
                gone[i:i + length] = b"\x01" * length
        spans = sum(1 for i, g in enumerate(gone) if g and (i == 0 or not gone[i - 1]))
        out[doc_id] = (len(data), sum(gone), spans, bytes(b for b, g in zip(data, gone) if not g))
    return out


def test_removal_matches_a_search_of_every_string(spark, tiny_dir, odd_docs, odd_rows, no_docs, repeated_docs):
    stored = spark.read.parquet(f"{tiny_dir}/documents.parquet")
    for docs, rows in ((odd_docs, [r[:2] for r in odd_rows]),
                       (stored, [tuple(r) for r in stored.select("doc_id", "text").collect()])):
        found = {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in remove_repeated_text(docs).collect()}
        assert found == _expected(rows)
    assert remove_repeated_text(no_docs).count() == 0
    assert remove_repeated_text(repeated_docs).where("n_removed = 0").count() == 5
