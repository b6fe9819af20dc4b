"""Vectorised 64-bit hashes of the words and word sequences of many texts.

All arithmetic wraps at 64 bits, so a hash depends only on the bytes of its
word: never on the text around it, the batch or the machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

#: Bytes of text hashed at once; bounds the temporary arrays of a task.
CHUNK_BYTES = 1 << 19

_BASE = 0x9E3779B97F4A7C15
_MASK = (1 << 64) - 1
_BYTE_VALUES = np.random.default_rng(20).integers(1, 1 << 63, 256, dtype=np.uint64)
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[65:91] += 32
_SPACE = np.zeros(256, dtype=bool)
_SPACE[[32, 9, 10, 11, 12, 13]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def text_buffers(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Bytes of all texts in a row, and the offset where each begins (one more
    than there are texts). Null texts are empty."""
    texts = texts.cast(pa.large_string()).fill_null("")
    _, offsets, data = texts.buffers()
    bounds = np.frombuffer(offsets, dtype=np.int64)[texts.offset : texts.offset + len(texts) + 1]
    raw = np.frombuffer(data, dtype=np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[bounds[0] : bounds[-1]], bounds - bounds[0]


def chunks(texts: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, pa.Array]]:
    """Consecutive slices of about `size` bytes with the row each starts at; a
    longer text is a slice of its own."""
    _, bounds = text_buffers(texts)
    start = 0
    while start < len(texts):
        end = int(np.searchsorted(bounds, bounds[start] + size, side="right")) - 1
        end = min(max(end, start + 1), len(texts))
        yield start, texts.slice(start, end - start)
        start = end


def _powers(base: int, n: int) -> np.ndarray:
    """base**0 .. base**(n-1), doubling the computed part each step."""
    out = np.ones(max(n, 1), dtype=np.uint64)
    done = 1
    while done < n:
        step = min(done, n - done)
        out[done : done + step] = out[:step] * np.uint64(pow(base, done, 1 << 64))
        done += step
    return out


_cache: dict[str, np.ndarray] = {}


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    if len(_cache.get("up", ())) < n:
        size = max(n, CHUNK_BYTES + 1)
        _cache["up"], _cache["down"] = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
    return _cache["up"], _cache["down"]


def spans(inside: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First index, and the one after the last, of each run of true values; runs
    end where a text begins."""
    if not len(inside):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    starts, ends = inside.copy(), inside.copy()
    starts[1:] &= ~inside[:-1]
    firsts = bounds[:-1][bounds[:-1] < len(inside)]
    starts[firsts] = inside[firsts]
    ends[:-1] &= ~inside[1:]
    lasts = bounds[1:][bounds[1:] > 0] - 1
    ends[lasts] = inside[lasts]
    return np.flatnonzero(starts), np.flatnonzero(ends) + 1


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the white-space separated words of all texts, letters A-Z
    lower-cased, and the index of each text's first word (one more than texts)."""
    return word_spans(texts)[:2]


def word_spans(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """As `word_hashes`, with the first byte of each word and the one after its last."""
    raw, bounds = text_buffers(texts)
    if not len(raw):
        none = np.zeros(0, np.int64)
        return none.astype(np.uint64), np.zeros(len(texts) + 1, np.int64), none, none
    begin, end = spans(~_SPACE[raw], bounds)
    up, down = _power_tables(len(raw) + 1)
    sums = np.zeros(len(raw) + 1, dtype=np.uint64)
    np.cumsum(_BYTE_VALUES[_LOWER[raw]] * up[: len(raw)], out=sums[1:])
    hashes = mix((sums[end] - sums[begin]) * down[begin] + (end - begin).astype(np.uint64))
    return hashes, np.searchsorted(begin, bounds), begin, end


def sequence_hashes(words: np.ndarray, size: int) -> np.ndarray:
    """Hash of every run of `size` consecutive words."""
    n = len(words) - size + 1
    if n <= 0:
        return np.zeros(0, np.uint64)
    out = mix(words[:n] + np.uint64(size))
    for k in range(1, size):
        out = mix(out * np.uint64(_BASE) + words[k : k + n])
    return out


def shingle_sets(texts: pa.Array, size: int) -> Iterator[np.ndarray]:
    """Sorted distinct hashes of each text's word sequences of length `size`. A
    shorter text has its whole word sequence as one; a text without words none."""
    for _, part in chunks(texts):
        words, first = word_hashes(part)
        runs = sequence_hashes(words, size)
        for a, b in zip(first[:-1].tolist(), first[1:].tolist()):
            if b - a >= size:
                yield np.unique(runs[a : b - size + 1])
            else:
                yield sequence_hashes(words[a:b], b - a) if b > a else np.zeros(0, np.uint64)
