"""SentencePiece ids by a left-to-right Viterbi pass with a bounded window.

The pass keeps one backpointer for each of the last positions, about twice as many
as the longest piece has characters. As soon as all backpointer paths that can still be
continued run through one boundary, the pieces before it are final: their ids are
given out and forgotten. So a text of any length needs only the window.

Where every path has the same form of score the best path would be chosen by its
sum. The models read here are byte-pair models, whose pieces are defined by merge
order instead, so a path survives a position only if its last two pieces may
stand next to each other under that order. That leaves one path per position.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache

import pyarrow as pa
import sentencepiece
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from larder.llm.merges import PieceGrammar, kept_between_tasks
from larder.llm.texts import whole_text

SPACE = "▁"
# Words repeat, so their ids are remembered up to this many words per task.
REMEMBERED_WORDS = 400_000
# Cut before each run of blanks: no piece has a blank after another character.
WORDS = re.compile(f"{SPACE}*[^{SPACE}]+|{SPACE}+")


class PieceEncoder:
    """Encode and decode with the pieces of one SentencePiece byte-pair model."""

    def __init__(self, model: bytes):
        library = sentencepiece.SentencePieceProcessor(model_proto=model)
        ids = range(library.vocab_size())
        names = [library.id_to_piece(i) for i in ids]
        self.byte_ids = {int(names[i][3:5], 16): i for i in ids if library.is_byte(i)}
        control = {i for i in ids if library.is_control(i) or library.is_unknown(i)}
        self.bytes_of = [b"" if i in control else name.encode() for i, name in enumerate(names)]
        for byte, i in self.byte_ids.items():
            self.bytes_of[i] = bytes([byte])
        self.unknown = library.unk_id()
        self.ids = {names[i]: i for i in ids if i not in control and not library.is_byte(i)}
        scores = {p: -library.get_score(i) for p, i in self.ids.items()}
        self.grammar = PieceGrammar(list(self.ids), lambda a, b: scores.get(a + b))
        self.remembered: dict[str, list[int]] = {}

    def _ids_of(self, piece: str) -> list[int]:
        """Ids of a character that is no piece."""
        if not self.byte_ids:
            return [self.unknown]
        return [self.byte_ids[b] for b in piece.encode()]

    def stream(self, characters: Iterable[str]) -> Iterator[int]:
        """Ids of the characters, given out as soon as no later character can change them."""
        grammar = self.grammar
        steps, known = grammar.steps, grammar.known
        last: list[str | None] = [None]          # last piece of each prefix of the window
        state = ""                               # end of the window from which a piece may still grow
        for char in characters:
            state, endings = steps.get((state, char)) or grammar.step(state, char)
            for piece in endings:
                left = last[-len(piece)]
                follows = known.get((left, piece))
                if follows or follows is None and grammar.follows(left, piece):
                    last.append(piece)
                    break
            if len(last) > 2 * grammar.longest:
                end = len(last) - 1
                live = [end, *[end - n for n in range(1, len(state) + 1) if state[-n:] in grammar.prefixes]]
                paths = [self._boundaries(last, start) for start in live]
                if settled := max(set(paths[0]).intersection(*paths[1:])):
                    yield from self._walk(last, settled)
                    # The piece before the boundary stays known: the next one must suit it.
                    last = last[settled:]
        yield from self._walk(last, len(last) - 1)

    @staticmethod
    def _boundaries(last: list, end: int) -> list[int]:
        path = [end]
        while end > 0:
            end -= len(last[end])
            path.append(end)
        return path

    def _walk(self, last: list, end: int) -> list[int]:
        pieces = []
        while end > 0:
            pieces.append(last[end])
            end -= len(last[end])
        ids = self.ids
        return [i for piece in reversed(pieces) for i in ((ids[piece],) if piece in ids else self._ids_of(piece))]

    def encode(self, text: str) -> list[int]:
        """Ids of a whole text; a blank before a word belongs to the word."""
        if not text:
            return []
        ids: list[int] = []
        remembered = self.remembered
        for word in WORDS.findall(SPACE + text.replace(" ", SPACE)):
            known = remembered.get(word)
            if known is None:
                known = list(self.stream(word))
                if len(word) <= 64:
                    if len(remembered) >= REMEMBERED_WORDS:
                        remembered.clear()
                    remembered[word] = known
            ids += known
        return ids

    def decode(self, ids: list[int]) -> str:
        """The text of ``ids``; control ids have none, and the blank put first is taken off."""
        text = b"".join(map(self.bytes_of.__getitem__, ids)).decode("utf-8", "replace").replace(SPACE, " ")
        return text[1:] if text.startswith(" ") else text


@lru_cache(maxsize=1)
def _encoder(model: bytes) -> PieceEncoder:
    """Cached with the words it remembers."""
    return PieceEncoder(model)


def encode_pieces(docs: DataFrame, model: bytes) -> DataFrame:
    """Ids of every document's whole text: ``doc_id, n_chars, n_pieces, ids, restored``.

    ``restored`` tells whether decoding the ids gives the text back, which holds
    for all texts without U+2581, the character that stands for a blank in pieces.
    NULL counts as empty and has no ids. Each row is answered by itself, so
    repeated rows, missing ids and other columns make no difference.
    """
    schema = "doc_id {}, n_chars long, n_pieces long, ids array<int>, restored boolean".format(
        docs.schema["doc_id"].dataType.simpleString())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with kept_between_tasks(_encoder, model) as encoder:
            for batch in batches:
                for start in range(0, batch.num_rows, 256):
                    part = batch.slice(start, 256)
                    texts = part.column(1).to_pylist()
                    ids = [encoder.encode(t) for t in texts]
                    yield pa.RecordBatch.from_arrays([
                        part.column(0), pa.array(map(len, texts), pa.int64()), pa.array(map(len, ids), pa.int64()),
                        pa.array(ids, pa.list_(pa.int32())),
                        pa.array([encoder.decode(i) == t for i, t in zip(ids, texts)], pa.bool_())],
                        names=["doc_id", "n_chars", "n_pieces", "ids", "restored"])

    return docs.select("doc_id", whole_text().alias("text")).mapInArrow(encode, schema)
