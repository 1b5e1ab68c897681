"""Token counts from a byte-pair tokenizer compiled to a finite-state transducer.

A state holds what later bytes can still depend on: the pieces that are begun but
not ended, each with the piece before it and its count so far. A transition reads
one byte and carries the change of the token count, so counting a text is adding
up the transitions it takes. States and transitions are made when first needed.

Long texts are cut into chunks that are counted at the same time. A chunk does not
know the state it starts in, but every state leads to the same one at the first
place where white space follows another character, since a token always starts
there. A chunk's state map is therefore kept as the text before that place, the
count from there to the last such place, and the text after it. Maps compose by a
running sum over the chunks of a text, which pairs each open end with the heads
that follow it.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import pandas as pd
import pyarrow as pa
import regex
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from larder.llm.merges import PieceGrammar, kept_between_tasks
from larder.llm.texts import whole_text

# Splits a text into the words that pieces never cross.
WORDS = regex.compile(
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
TOKEN_START = regex.compile(r"(?<=\S)(?=\s)")
LAST_TOKEN_START = regex.compile(r"(?r)(?<=\S)(?=\s)")
CHUNK_CHARS = 65_536
MAX_STATES = 500_000
REMEMBERED_WORDS = 500_000


def _byte_of_letter() -> dict[str, int]:
    """Vocabulary files write each byte as a visible letter: itself if printable, else U+0100 on."""
    visible = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    hidden = [b for b in range(256) if b not in visible]
    return {chr(b): b for b in visible} | {chr(256 + i): b for i, b in enumerate(hidden)}


class CountTransducer:
    """Counts the tokens that a byte-level byte-pair tokenizer file gives."""

    def __init__(self, tokenizer_json: str):
        content = json.loads(tokenizer_json)
        letters = _byte_of_letter()

        def raw(piece: str) -> bytes:
            return bytes(letters[c] for c in piece)

        special = [t["content"] for t in content["added_tokens"]]
        self.special = regex.compile("|".join(map(regex.escape, special))) if special else None
        merges = [m.split(" ") if isinstance(m, str) else m for m in content["model"]["merges"]]
        ranks = {(raw(a), raw(b)): i for i, (a, b) in enumerate(merges)}
        pieces = [raw(p) for p in content["model"]["vocab"] if p not in special]
        self.grammar = PieceGrammar(pieces, lambda a, b: ranks.get((a, b)))
        self.remembered: dict[str, int] = {}
        self._reset()

    def _reset(self) -> None:
        start = ((b"", None, 0),)
        self.states = [start]
        self.numbers = {start: 0}
        self.steps: list[dict[int, tuple[int, int]]] = [{}]

    def _step(self, state: int, byte: int) -> tuple[int, int]:
        """Add the transition that reads ``byte``: the next state and the change of the count."""
        grown = [(begun + bytes([byte]), before, count) for begun, before, count in self.states[state]]
        piece, change = next((piece, count + 1) for piece, before, count in grown
                             if piece in self.grammar.pieces and self.grammar.follows(before, piece))
        after = (*((begun, before, count - change) for begun, before, count in grown
                   if begun in self.grammar.prefixes), (b"", piece, 0))
        if after not in self.numbers:
            self.numbers[after] = len(self.states)
            self.states.append(after)
            self.steps.append({})
        self.steps[state][byte] = self.numbers[after], change
        return self.steps[state][byte]

    def count_word(self, word: str) -> int:
        state = total = 0
        for byte in word.encode():
            state, change = self.steps[state].get(byte) or self._step(state, byte)
            total += change
            if len(self.states) > MAX_STATES:
                here = self.states[state]
                self._reset()
                self.numbers[here] = state = 1
                self.states.append(here)
                self.steps.append({})
        return total

    def _count_plain(self, text: str) -> int:
        total, remembered = 0, self.remembered
        for word in WORDS.findall(text):
            count = remembered.get(word)
            if count is None:
                count = self.count_word(word)
                if len(word) <= 64:
                    if len(remembered) >= REMEMBERED_WORDS:
                        remembered.clear()
                    remembered[word] = count
            total += count
        return total

    def count(self, text: str) -> int:
        """Tokens of a text; the tokenizer's special strings count as one token each."""
        if self.special is None:
            return self._count_plain(text)
        plain = self.special.split(text)
        return len(plain) - 1 + sum(map(self._count_plain, plain))

    def state_map(self, chunk: str) -> tuple[str, int | None, str]:
        """(text before the first sure token start, count up to the last one, text after it).

        The count is None where the chunk has no sure token start.
        """
        first = TOKEN_START.search(chunk)
        if first is None:
            return chunk, None, ""
        last = LAST_TOKEN_START.search(chunk)
        return chunk[:first.start()], self.count(chunk[first.start():last.start()]), chunk[last.start():]


@lru_cache(maxsize=1)
def _transducer(tokenizer_json: str) -> CountTransducer:
    """Cached with its states and the words it remembers."""
    return CountTransducer(tokenizer_json)


def count_tokens(docs: DataFrame, tokenizer_json: str, chunk_chars: int = CHUNK_CHARS) -> DataFrame:
    """``doc_id, n_bytes, n_tokens`` of every document's whole text; NULL counts as empty.

    Every row is counted by itself: repeated rows and rows without a ``doc_id``
    each give a row. Other columns are ignored, and an empty table gives no rows.
    """
    text = whole_text()
    n_chunks = F.greatest(F.ceil(F.char_length(text) / chunk_chars), F.lit(1)).cast("int")
    # The row number is set before the text is cut, so its chunks share it.
    rows = docs.select("doc_id", F.monotonically_increasing_id().alias("row_id"), text.alias("text"))
    chunks = rows.select("doc_id", "row_id", "text", F.explode(F.sequence(F.lit(0), n_chunks - 1)).alias("chunk")).select(
        "doc_id", "row_id", "chunk", F.substring("text", F.col("chunk") * chunk_chars + 1, F.lit(chunk_chars)).alias("text"))

    def map_chunks(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept_between_tasks(_transducer, tokenizer_json) as transducer:
            for batch in batches:
                texts = [t.as_py() for t in batch.column(3)]
                heads, counts, tails = zip(*map(transducer.state_map, texts)) if texts else ((), (), ())
                yield pa.RecordBatch.from_arrays(
                    [*batch.columns[:3], pa.array([len(t.encode()) for t in texts], pa.int64()),
                     pa.array(heads, pa.string()), pa.array(counts, pa.int64()), pa.array(tails, pa.string())],
                    names=["doc_id", "row_id", "chunk", "n_bytes", "head", "inner", "tail"])

    @F.pandas_udf("long")
    def seam_tokens(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
        with kept_between_tasks(_transducer, tokenizer_json) as transducer:
            for batch in batches:
                yield pd.Series([transducer.count(t) for t in batch], dtype="int64")

    doc_type = docs.schema["doc_id"].dataType.simpleString()
    maps = chunks.mapInArrow(map_chunks, f"doc_id {doc_type}, row_id long, chunk int, n_bytes long, "
                                         "head string, inner long, tail string")
    # An open tail and the heads after it, up to the next sure token start, form one seam.
    before = Window.partitionBy("row_id").orderBy("chunk").rowsBetween(Window.unboundedPreceding, -1)
    seam = F.coalesce(F.count("inner").over(before), F.lit(0))
    ends = F.array(F.struct(F.col("seam"), F.col("chunk"), F.lit(0).alias("side"), F.col("head").alias("text")),
                   F.struct((F.col("seam") + 1).alias("seam"), F.col("chunk"), F.lit(1).alias("side"), F.col("tail").alias("text")))
    own = F.col("end.side") == 0
    seams = (maps.withColumn("seam", seam)
             .select("doc_id", "row_id", "n_bytes", "inner", F.explode(ends).alias("end"))
             .groupBy("row_id", "end.seam")
             .agg(F.first("doc_id").alias("doc_id"), F.sum(F.when(own, F.col("n_bytes"))).alias("n_bytes"),
                  F.sum(F.when(own, F.col("inner"))).alias("inner"),
                  F.array_sort(F.collect_list(F.struct("end.chunk", "end.side", "end.text"))).alias("ends")))
    return (seams.withColumn("n_seam", seam_tokens(F.array_join("ends.text", "")))
            .groupBy("row_id")
            .agg(F.first("doc_id").alias("doc_id"), F.sum("n_bytes").alias("n_bytes"),
                 (F.coalesce(F.sum("inner"), F.lit(0)) + F.sum("n_seam")).alias("n_tokens"))
            .drop("row_id"))
