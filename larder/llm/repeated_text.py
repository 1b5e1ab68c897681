"""Removal of passages that an earlier document already has, byte for byte.

Sorting every suffix of a large corpus would move many times its size. Only a
sample of the suffixes is sorted into groups: in each string of ``length`` bytes
the piece of ``ANCHOR_BYTES`` with the lowest hash is its anchor, so equal strings
have equal anchors wherever they stand, and about one position in eighteen is one.
Neighbouring strings with the same anchor form a stretch. Stretches with equal text
are settled at once, those of one batch before anything is shuffled. Where stretches
share an anchor and differ, a common string must also agree on half of the bytes
around the anchor, on its left or on its right. Only stretches that do are compared
string by string.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.shingles import piece_hashes, prefix_sums, stretch_hashes
from larder.llm.texts import stored, whole_text
from larder.sources.tables import fresh_dir

LENGTH = 50
ANCHOR_BYTES = 16
# Marks of the bytes beside an anchor; 0 where no string of the stretch reaches that far.
MARKS = 4096
SETTLED = -1


def _stretches(text: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Anchor hash, text hash, first string, number of strings and marks of each stretch."""
    if len(text) < length:
        return (np.zeros(0, np.int64),) * 5
    data = np.frombuffer(text, np.uint8)
    pieces = piece_hashes(text)
    width = length - ANCHOR_BYTES + 1
    lowest, covered = pieces, 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    # The anchor changes with the lowest hash, or when its own place falls behind.
    moved = (lowest[1:] != lowest[:-1]) | (pieces[:len(lowest) - 1] == lowest[:-1])
    first = np.concatenate([[0], np.flatnonzero(moved) + 1])
    anchor = first + np.lib.stride_tricks.sliding_window_view(pieces, width)[first].argmin(axis=1)
    count = np.diff(first, append=len(lowest))
    sums = prefix_sums(data)
    end = first + count + length - 1
    content = stretch_hashes(sums, first, end) + (anchor - first).astype(np.uint64)
    half, after = width // 2, anchor + ANCHOR_BYTES
    marks = []
    for start, stop, there in ((anchor - half, anchor, anchor - half >= first), (after, after + half, after + half <= end)):
        hashes = stretch_hashes(sums, np.where(there, start, 0), np.where(there, stop, 0))
        marks.append(np.where(there, hashes % np.uint64(MARKS - 1) + np.uint64(1), np.uint64(0)).astype(np.int64))
    return pieces[anchor].view(np.int64), content.view(np.int64), first, count, marks[0] * MARKS + marks[1]


def _settle(rank: np.ndarray, anchor: np.ndarray, content: np.ndarray, marks: np.ndarray) -> None:
    """Mark stretches that a smaller id of the same batch has, and move them out of the group.

    A passage that many documents share so leaves one row per batch in its group.
    """
    order = np.lexsort((rank, content, anchor))
    a, c, r = anchor[order], content[order], rank[order]
    fresh = np.concatenate([[True], (a[1:] != a[:-1]) | (c[1:] != c[:-1])])[:len(a)]
    leader = np.maximum.accumulate(np.where(fresh, np.arange(len(a)), 0))
    later = order[r > r[leader]]
    marks[later], content[later], anchor[later] = SETTLED, 0, np.arange(len(later))


def _flat(batch: pa.RecordBatch, columns: list[tuple], names: list[str]) -> pa.RecordBatch:
    """One row per array element, with the document's id beside it."""
    repeat = np.repeat(np.arange(len(columns)), [len(c[0]) for c in columns])
    arrays = [pa.array(np.concatenate(c).astype(np.int64)) for c in zip(*columns)]
    return pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(repeat)), *arrays], names=["doc_id", *names])


def remove_repeated_text(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_bytes, n_removed, n_spans, kept`` (bytes) of every document.

    A byte goes if it lies in a string of ``length`` bytes that also starts in a
    document with a smaller ``doc_id``, judged on the texts as given. NULL counts
    as empty. Rows without a ``doc_id`` stay whole and take nothing from others;
    rows that repeat an id do not count as earlier than each other.
    """
    work = fresh_dir(docs.sparkSession, "repeated")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", whole_text().alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 4096):
                part = batch.slice(start, 4096)
                found = [_stretches(t.as_py().encode(), length) for t in part.column(1)]
                rows = np.repeat(np.arange(len(found)), [len(f[0]) for f in found])
                anchor, content, first, count, marks = map(np.concatenate, zip(*found))
                rank = pc.rank(part.column(0), tiebreaker="dense").to_numpy()[rows]
                _settle(rank, anchor, content, marks)
                yield pa.RecordBatch.from_arrays(
                    [part.column(0).take(pa.array(rows)), *map(pa.array, (anchor, content, first * length + count, marks))],
                    names=["doc_id", "anchor", "content", "place", "marks"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part, columns = batch.slice(start, 256), []
                for text, asked in zip(part.column(1), part.column(2)):
                    data = np.frombuffer(text.as_py().encode(), np.uint8)
                    first, count = np.divmod(np.array(asked.as_py(), np.int64), length)
                    places = np.concatenate([*map(np.arange, first, first + count)])
                    places = places[places + length <= len(data)]
                    columns.append((stretch_hashes(prefix_sums(data), places, places + length).view(np.int64),
                                    places * length + 1))
                yield _flat(part, columns, ["string", "place"])

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, spans in zip(batch.column(1), batch.column(2)):
                data = np.frombuffer(text.as_py().encode(), np.uint8)
                edges = np.zeros(len(data) + 1, np.int64)
                first, count = np.divmod(np.array(spans.as_py() or (), np.int64), length)
                np.add.at(edges, np.minimum(first, len(data)), 1)
                np.add.at(edges, np.minimum(first + count + length - 1, len(data)), -1)
                gone = np.cumsum(edges)[:-1] > 0
                rows.append((len(data), int(gone.sum()), int((np.diff(gone.astype(np.int8), prepend=0) == 1).sum()),
                             data[~gone].tobytes()))
            kinds = (pa.int64(), pa.int64(), pa.int64(), pa.binary())
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate(kinds)]
            yield pa.RecordBatch.from_arrays([batch.column(0), *columns],
                                             names=["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    def over(value: Column, *keys: str) -> tuple[Column, Column]:
        group = Window.partitionBy("anchor", *keys)
        return F.min(value).over(group), F.max(value).over(group)

    # All groups lie within those of one anchor, so the stretches are shuffled once.
    stretches = texts.mapInArrow(cut, f"doc_id {doc_type}, anchor long, content long, place long, marks long")
    low, high = over(F.col("doc_id"))
    shared = (stretches.select("*", low.alias("low"), high.alias("high")).where(f"marks = {SETTLED} OR low < high")
              .select("doc_id", "anchor", "content", "place", "marks", over(F.col("doc_id"), "content")[0].alias("owner"))
              .withColumn("whole", F.expr(f"marks = {SETTLED} OR doc_id > owner"))
              .withColumn("left", F.expr(f"marks DIV {MARKS}")).withColumn("right", F.expr(f"marks % {MARKS}")))
    # Of equal stretches only the first document's can have strings left to compare.
    open_id = F.when(~F.col("whole"), F.col("doc_id"))
    for side in ("left", "right"):
        low, high = over(open_id, side)
        shared = shared.withColumn(f"{side}_low", low).withColumn(f"{side}_high", high)
    found = stored(shared.where("whole OR (left > 0 AND left_low < left_high) OR (right > 0 AND right_low < right_high)")
                   .select("doc_id", "place", "whole"), f"{work}/found")

    asked = found.where("NOT whole").groupBy("doc_id").agg(F.collect_list("place").alias("asked"))
    strings = texts.join(asked, "doc_id").mapInArrow(single, f"doc_id {doc_type}, string long, place long")
    partly = strings.withColumn("owner", F.min("doc_id").over(Window.partitionBy("string"))).where("doc_id > owner")
    partly = stored(partly.select("doc_id", "place"), f"{work}/partly")
    spans = (found.where("whole").select("doc_id", "place").unionByName(partly)
             .groupBy("doc_id").agg(F.collect_list("place").alias("spans")))
    return (docs.select("doc_id", whole_text().alias("text")).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(erase, f"doc_id {doc_type}, n_bytes long, n_removed long, n_spans long, kept binary"))
