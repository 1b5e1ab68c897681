"""Hashes of word shingles, computed on whole arrays of bytes."""

from __future__ import annotations

import numpy as np

_BASE = 0x9E3779B97F4A7C15 | 1
_INVERSE = pow(_BASE, -1, 1 << 64)
_BYTE_CODES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_IS_SPACE = np.zeros(256, bool)
_IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[0x41:0x5B] += 32


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[0] = 1
    return np.multiply.accumulate(out)


_cached = {"n": 0}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if _cached["n"] < n:
        size = max(1 << 17, 1 << n.bit_length())
        _cached.update(n=size, up=_powers(_BASE, size), down=_powers(_INVERSE, size))
    return _cached["up"], _cached["down"]


def _mixed(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


def word_hashes(text: bytes) -> np.ndarray:
    """One 64-bit hash per word: runs of anything but ASCII white space, A-Z lower-cased."""
    data = np.frombuffer(text, np.uint8)
    inside = np.concatenate([[False], ~_IS_SPACE[data], [False]])
    edges = np.flatnonzero(inside[1:] != inside[:-1])
    starts, ends = edges[::2], edges[1::2]
    up, down = _power_tables(len(data) + 1)
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum(_BYTE_CODES[_LOWER[data]] * up[:len(data)], out=sums[1:])
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))


def shingle_set(text: bytes, width: int) -> np.ndarray:
    """Sorted distinct hashes of ``width`` consecutive words; fewer words make one shingle."""
    words = word_hashes(text)
    if not len(words):
        return words
    width = min(width, len(words))
    total = np.full(len(words) - width + 1, width, np.uint64)
    for i in range(width):
        total = _mixed(total + words[i:len(words) - width + 1 + i])
    return np.unique(total)


def words_of(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the words of all texts, unchanged, and where each text's words begin and end."""
    offsets = np.cumsum([0, *map(len, texts)])
    data = np.frombuffer(b"".join(texts), np.uint8)
    inside = ~_IS_SPACE[data]
    before, after = np.concatenate([[False], inside[:-1]])[:len(data)], np.concatenate([inside[1:], [False]])[:len(data)]
    before[offsets[offsets < len(data)]] = False
    after[offsets[offsets > 0] - 1] = False
    starts, ends = np.flatnonzero(inside & ~before), np.flatnonzero(inside & ~after) + 1
    return stretch_hashes(prefix_sums(data), starts, ends), np.searchsorted(starts, offsets)


def pair_names(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return _mixed(_mixed(left + np.uint64(_BASE)) + right)


def piece_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of the 16 bytes from each position on."""
    words = np.ndarray(len(text) - 7, "<u8", text, strides=(1,)).astype(np.uint64)
    return _mixed(_mixed(words[:-8] + np.uint64(_BASE)) + words[8:])


def running_sums(codes: np.ndarray) -> np.ndarray:
    """Sums from which ``stretch_hashes`` takes the hash of any stretch of ``codes``."""
    sums = np.zeros(len(codes) + 1, np.uint64)
    np.cumsum(codes * _power_tables(len(codes) + 1)[0][:len(codes)], out=sums[1:])
    return sums


def prefix_sums(data: np.ndarray) -> np.ndarray:
    """The same for bytes."""
    return running_sums(_BYTE_CODES[data])


def stretch_hashes(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of what is in each ``[start, end)``, wherever it stands."""
    down = _power_tables(len(sums))[1]
    return _mixed((sums[ends] - sums[starts]) * down[starts] + (ends - starts).astype(np.uint64))
