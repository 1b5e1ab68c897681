"""Removal of long runs of words that an earlier document already has.

The words of all texts are recompressed. In each round every symbol is a left or a
right one by its name, a left one and the right one after it become a new symbol, and
its name follows from theirs. Names are hashes, so all tasks name equal pairs alike
without an exchange between rounds. Whether two words end up in one symbol depends
on a few words around them, so the inside of equal passages is cut alike.

Of the cuts inside a window of ``length`` words, the one between the symbols with the
lowest joint name marks the window. Neighbouring windows with one mark form a stretch,
and stretches that repeat one after the other are kept as a run. Only stretches that
agree on the words around their mark can share a window. Equal stretches are settled
at once. The windows of the others are compared one by one.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.shingles import pair_names, running_sums, stretch_hashes, words_of
from larder.llm.texts import stored, whole_text
from larder.sources.tables import fresh_dir

LENGTH = 50
ROUNDS = 3
TEXTS_AT_ONCE = 256
# Windows ``first + i * stride + j`` of a document, for i below ``times`` and j below ``count``.
SPAN = ["first", "count", "stride", "times"]
SPAN_TYPE = ", ".join(f"{name} long" for name in SPAN)
NO_CUT = np.uint64(2 ** 64 - 1)


def cut_names(names: np.ndarray, bounds: np.ndarray, rounds: int) -> np.ndarray:
    """Joint name of the symbols that meet before each word; ``NO_CUT`` inside symbols and at the start of texts."""
    begins = np.zeros(len(names) + 1, bool)
    begins[bounds] = True
    at, symbols = np.arange(len(names)), names
    for round_ in range(rounds):
        right = pair_names(symbols, np.uint64(round_)) >> np.uint64(63) == 1
        met = pair_names(symbols[:-1], symbols[1:])
        joined = np.flatnonzero(~right[:-1] & right[1:] & ~begins[at[1:]])
        cuts = np.full(len(names), NO_CUT)
        cuts[at[1:]] = met
        cuts[at[joined + 1]] = NO_CUT
        symbols = symbols.copy()
        symbols[joined] = met[joined]
        symbols, at = np.delete(symbols, joined + 1), np.delete(at, joined + 1)
    cuts[begins[:-1]] = NO_CUT
    return cuts


def _twice(names: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Sums for two independent hashes, together 128 bits."""
    return running_sums(names), running_sums(pair_names(names, np.uint64(1)))


def _stretches(names: np.ndarray, bounds: np.ndarray, length: int, rounds: int) -> dict[str, np.ndarray]:
    """The stretches of all texts, in order; ``text`` is the number of the text."""
    reach = 2 ** rounds - 1
    texts = np.repeat(np.arange(len(bounds) - 1), np.diff(bounds))
    windows = np.flatnonzero(np.arange(length, len(names) + length) <= bounds[texts + 1])
    if not len(windows):
        return {name: np.zeros(0, np.int64) for name in ("text", *SPAN)} | {name: names[:0] for name in ("core", "high", "low")}
    # Equal names: the first cut of the window marks it.
    lowest = cut_names(names, bounds, rounds) >> np.uint64(32) << np.uint64(32) | np.arange(len(names), dtype=np.uint64)
    covered, width = 1, length - 2 * reach + 1
    while covered < width:
        step = min(covered, width - covered)
        lowest = np.minimum(lowest[:-step], lowest[step:])
        covered += step
    mark = (lowest[windows + reach] & np.uint64(2 ** 32 - 1)).astype(np.int64)
    fresh = np.flatnonzero(np.concatenate([[True], (mark[1:] != mark[:-1]) | (texts[windows[1:]] != texts[windows[:-1]])]))
    first, mark, count = windows[fresh], mark[fresh], np.diff(fresh, append=len(windows))
    sums = _twice(names)
    core = stretch_hashes(sums[0], mark - reach, mark + reach)
    high, low = (stretch_hashes(s, first, first + count + length - 1) for s in sums)
    again = (high[1:] == high[:-1]) & (low[1:] == low[:-1]) & (texts[first[1:]] == texts[first[:-1]])
    run = np.flatnonzero(np.concatenate([[True], ~again]))
    text = texts[first[run]]
    return {"text": text, "core": core[run], "high": high[run], "low": low[run], "first": first[run] - bounds[text],
            "count": count[run], "stride": count[run], "times": np.diff(run, append=len(first))}


def _settle(rows: dict[str, np.ndarray], rank: np.ndarray) -> dict[str, np.ndarray]:
    """Mark what a smaller id among these texts has too, and join what so becomes one piece.

    Marked rows get a group of their own. A passage that very many documents share
    thus leaves one row per batch of texts in its group.
    """
    high, low, rank = rows["high"], rows["low"], rank[rows["text"]]
    order = np.lexsort((rank, low, high))
    h, w, r = high[order], low[order], rank[order]
    leader = np.maximum.accumulate(np.where(np.concatenate([[True], (h[1:] != h[:-1]) | (w[1:] != w[:-1])])[:len(h)], np.arange(len(h)), 0))
    settled = np.zeros(len(h), bool)
    settled[order[r > r[leader]]] = True
    plain = settled & (rows["stride"] * (rows["times"] - 1) + rows["count"] == rows["count"] * rows["times"])
    count = np.where(plain, rows["count"] * rows["times"], rows["count"])
    next_to = plain[1:] & plain[:-1] & (rows["text"][1:] == rows["text"][:-1]) & (rows["first"][1:] == rows["first"][:-1] + count[:-1])
    head = np.flatnonzero(np.concatenate([[True], ~next_to])[:len(h)])
    out = {name: values[head] for name, values in rows.items()}
    out["count"] = np.add.reduceat(count, head) if len(head) else count
    out["times"] = np.where(plain[head], 1, out["times"])
    out["settled"] = settled[head]
    own = pair_names(out["high"] + out["text"].astype(np.uint64), out["first"].astype(np.uint64))
    for name in {"core", "high"} & set(out):
        out[name] = np.where(out["settled"], own, out[name])
    return out


def _batch(ids: pa.Array, rows: dict[str, np.ndarray], names: list[str]) -> pa.RecordBatch:
    columns = [pa.array(rows[n].view(np.int64) if rows[n].dtype == np.uint64 else rows[n]) for n in names]
    return pa.RecordBatch.from_arrays([ids.take(pa.array(rows["text"])), *columns], names=["doc_id", *names])


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, list[bytes]]]:
    for batch in batches:
        for start in range(0, batch.num_rows, TEXTS_AT_ONCE):
            part = batch.slice(start, TEXTS_AT_ONCE)
            yield part, part.column(1).cast(pa.binary()).to_pylist()


def remove_repeated_words(docs: DataFrame, length: int = LENGTH) -> DataFrame:
    """``doc_id, n_words, n_removed, kept`` (words joined by one space) of every document.

    Words are parted by ASCII white space. A word goes if it lies in a window of
    ``length`` words (4 or more) that also starts in a document with a smaller
    ``doc_id``, judged on the texts as given. NULL has no words. Rows without a
    ``doc_id`` stay whole and take nothing from others; rows that repeat an id do not
    count as earlier than each other, and lose what a smaller id has of any of them.
    An empty table gives no rows. Other columns are ignored.
    """
    work = fresh_dir(docs.sparkSession, "repeated-words")
    doc_type = docs.schema["doc_id"].dataType.simpleString()
    # All cuts that a window is marked by must follow from its own words.
    rounds = max(r for r in range(1, ROUNDS + 1) if r == 1 or 3 * 2 ** r - 2 <= length)
    texts = docs.where("doc_id IS NOT NULL").select("doc_id", whole_text().alias("text"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data in _parts(batches):
            rank = pc.rank(part.column(0), tiebreaker="dense").to_numpy()
            rows = _settle(_stretches(*words_of(data), length, rounds), rank)
            yield _batch(part.column(0), rows, ["core", "high", "low", *SPAN, "settled"])

    def single(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data in _parts(batches):
            names, bounds = words_of(data)
            asked = part.column(2)
            text = np.repeat(np.arange(len(asked)), pc.list_value_length(asked).to_numpy(zero_copy_only=False))
            first, count, _, times = (c.to_numpy() for c in asked.flatten().flatten())
            row = np.repeat(np.arange(len(first)), count)
            place = first[row] + np.arange(len(row)) - np.repeat(np.cumsum(count) - count, count)
            # Of rows that repeat an id, one may be shorter than the other.
            row, place = (a[place + length <= np.diff(bounds)[text[row]]] for a in (row, place))
            start = bounds[text[row]] + place
            high, low = (stretch_hashes(s, start, start + length) for s in _twice(names))
            rows = {"text": text[row], "high": high, "low": low, "first": place, "count": np.ones_like(place),
                    "stride": count[row], "times": times[row]}
            rank = pc.rank(part.column(0), tiebreaker="dense").to_numpy()
            yield _batch(part.column(0), _settle(rows, rank), ["high", "low", *SPAN, "settled"])

    def erase(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part, data in _parts(batches):
            rows = []
            for text, spans in zip(data, part.column(2)):
                words = text.split()
                edges = np.zeros(len(words) + 1, np.int64)
                for span in spans.as_py() or ():
                    starts = span["first"] + span["stride"] * np.arange(span["times"])
                    np.add.at(edges, np.minimum(starts, len(words)), 1)
                    np.add.at(edges, np.minimum(starts + span["count"] + length - 1, len(words)), -1)
                stays = np.cumsum(edges)[:-1] == 0
                rows.append((len(words), len(words) - int(stays.sum()), b" ".join(compress(words, stays.tolist())).decode()))
            columns = [pa.array([r[i] for r in rows], kind) for i, kind in enumerate((pa.int64(), pa.int64(), pa.string()))]
            yield pa.RecordBatch.from_arrays([part.column(0), *columns], names=["doc_id", "n_words", "n_removed", "kept"])

    # Equal stretches agree around their marks too, so one shuffle serves both groupings.
    around, equal = Window.partitionBy("core"), Window.partitionBy("core", "high", "low")
    stretches = texts.mapInArrow(cut, f"doc_id {doc_type}, core long, high long, low long, {SPAN_TYPE}, settled boolean").repartition("core")
    # Of equal stretches only the first document's can have windows left to compare.
    open_id = F.when(~F.col("whole"), F.col("doc_id"))
    found = (stretches.withColumn("whole", F.col("settled") | (F.col("doc_id") > F.min("doc_id").over(equal)))
             .withColumn("smallest", F.min(open_id).over(around)).withColumn("largest", F.max(open_id).over(around))
             .where("whole OR smallest < largest").select("doc_id", F.struct(*SPAN).alias("span"), "whole"))
    found = stored(found, f"{work}/found")
    asked = found.where("NOT whole").groupBy("doc_id").agg(F.collect_list("span").alias("asked"))
    windows = texts.join(asked, "doc_id").select("doc_id", "text", "asked").mapInArrow(
        single, f"doc_id {doc_type}, high long, low long, {SPAN_TYPE}, settled boolean")
    partly = windows.withColumn("owner", F.min("doc_id").over(Window.partitionBy("high", "low"))).where("settled OR doc_id > owner")
    partly = stored(partly.select("doc_id", F.struct(*SPAN).alias("span")), f"{work}/partly")
    spans = (found.where("whole").select("doc_id", "span").unionByName(partly)
             .groupBy("doc_id").agg(F.collect_list("span").alias("spans")))
    return (docs.select("doc_id", whole_text().alias("text")).join(spans, "doc_id", "left").select("doc_id", "text", "spans")
            .mapInArrow(erase, f"doc_id {doc_type}, n_words long, n_removed long, kept string"))
