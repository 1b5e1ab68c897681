"""Byte-pair segmentation read left to right.

Byte-pair encoding is defined by merging neighbours in order of rank, which
needs the whole word. The same answer can be built from left to right: for every
prefix of a word there is exactly one last piece, namely the one that ends there
and may follow the last piece of the shorter prefix. Two pieces may follow each
other when merging their joined text gives back just those two.
"""

from __future__ import annotations

from collections.abc import Callable, Hashable, Iterator, Sequence
from contextlib import contextmanager
from threading import Timer

# Answers kept per grammar before it starts afresh.
REMEMBERED = 1_000_000
# A worker process that runs no task for so long gives back what it remembers.
IDLE_SECONDS = 5.0

_releases: dict[Callable, Timer] = {}


@contextmanager
def kept_between_tasks(make: Callable, argument) -> Iterator:
    """``make(argument)``, where ``make`` caches its answer: kept for the next task, dropped if none comes soon."""
    if make in _releases:
        _releases.pop(make).cancel()
    yield make(argument)
    _releases[make] = timer = Timer(IDLE_SECONDS, make.cache_clear)
    timer.daemon = True
    timer.start()


class PieceGrammar:
    """Which pieces exist and which may stand next to each other.

    ``rank(left, right)`` is the priority of merging two neighbours, smallest
    first, or None where they do not merge.
    """

    def __init__(self, pieces: Sequence[Hashable], rank: Callable):
        self.pieces = set(pieces)
        self.rank = rank
        self.longest = max(map(len, self.pieces), default=1)
        self.prefixes = {p[:n] for p in self.pieces for n in range(1, len(p) + 1)}
        self.known: dict = {}                    # answers of ``follows``
        self.steps: dict = {}                    # answers of ``step``

    def merge(self, text) -> list:
        """Merge neighbours by rank, leftmost first among equals."""
        parts = [text[i:i + 1] for i in range(len(text))]
        while len(parts) > 1:
            ranked = [(r, i) for i in range(len(parts) - 1)
                      if (r := self.rank(parts[i], parts[i + 1])) is not None]
            if not ranked:
                break
            _, i = min(ranked)
            parts[i:i + 2] = [parts[i] + parts[i + 1]]
        return parts

    def follows(self, left, right) -> bool:
        """Whether ``right`` may come after ``left``; None as ``left`` is the start of a word."""
        key = (left, right)
        if key not in self.known:
            if len(self.known) > REMEMBERED:
                self.known.clear()
            joined = right if left is None else left + right
            self.known[key] = self.merge(joined) == ([right] if left is None else [left, right])
        return self.known[key]

    def step(self, state, unit) -> tuple:
        """Read one more ``unit`` after ``state``, the longest end of the text that begins a piece.

        Returns the next state and all pieces that end here, longest first. A unit
        counts as a piece by itself.
        """
        grown = state + unit
        while grown and grown not in self.prefixes:
            grown = grown[1:]
        endings = [grown[i:] for i in range(len(grown) - 1) if grown[i:] in self.pieces]
        if len(self.steps) > REMEMBERED:
            self.steps.clear()
        self.steps[state, unit] = answer = grown, (*endings, unit)
        return answer
