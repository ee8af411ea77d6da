"""Vectorised reading of texts inside Arrow tasks: blocks, words, word and shingle hashes.

Words are runs of bytes other than space and ``\\x09``-``\\x0D``. Hashes are 64 bits
wide and the same in every task and session, so they can serve as join keys.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

BLOCK_BYTES = 1 << 20
IS_SPACE = np.zeros(256, dtype=bool)
IS_SPACE[[0x20, *range(0x09, 0x0E)]] = True

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_MIX = np.uint64(0xD6E8FEB86659FD93)
_powers: dict[int, np.ndarray] = {}


def text_blocks(
    batches: Iterable[pa.RecordBatch], column: str = "text", max_bytes: int = BLOCK_BYTES
) -> Iterator[tuple[pa.RecordBatch, pa.Array]]:
    """Slices of the batches with at most ``max_bytes`` of text each, or one row.

    Yields each slice with its texts; a null text is read as an empty one.
    """
    for batch in batches:
        texts = pc.fill_null(batch.column(column), "")
        ends = np.cumsum(pc.binary_length(texts).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < len(texts):
            done = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
            yield batch.slice(first, last - first), texts.slice(first, last - first)
            first = last
    pa.default_memory_pool().release_unused()  # workers outlive their tasks


def text_bytes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The UTF-8 bytes of all texts in one array, and where each text starts (plus the end)."""
    offsets = np.frombuffer(texts.buffers()[1], dtype=np.int32)[texts.offset : texts.offset + len(texts) + 1]
    if len(texts) == 0 or texts.buffers()[2] is None:
        return np.zeros(0, dtype=np.uint8), np.zeros(len(texts) + 1, dtype=np.int64)
    data = np.frombuffer(texts.buffers()[2], dtype=np.uint8)[offsets[0] : offsets[-1]]
    return data, offsets.astype(np.int64) - int(offsets[0])


class Words(NamedTuple):
    """Byte spans of the words of a block; ``first[i]`` is the index of text i's first word."""

    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray


def find_words(data: np.ndarray, offsets: np.ndarray, is_space: np.ndarray = IS_SPACE) -> Words:
    """Spans of the runs of other bytes than spaces, none running on into the next text."""
    if not len(data):
        none = np.zeros(0, dtype=np.int64)
        return Words(none, none, np.zeros(len(offsets), dtype=np.int64))
    inside = ~is_space[data]
    begins = inside.copy()
    begins[1:] &= ~inside[:-1]
    closes = inside.copy()
    closes[:-1] &= ~inside[1:]
    edges = offsets[offsets < len(data)]
    begins[edges] = inside[edges]
    edges = offsets[offsets > 0] - 1
    closes[edges] = inside[edges]
    starts = np.flatnonzero(begins)
    return Words(starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def _power_table(base: int, size: int) -> np.ndarray:
    table = _powers.get(base)
    if table is None or len(table) < size:
        table = np.full(max(size, BLOCK_BYTES + 1), np.uint64(base))
        table[0] = 1
        _powers[base] = table = np.cumprod(table, dtype=np.uint64)
    return table


def mix(values: np.ndarray) -> np.ndarray:
    """Spread 64-bit values so that all bits depend on all bits."""
    values = (values ^ (values >> np.uint64(32))) * _MIX
    values = (values ^ (values >> np.uint64(29))) * _MIX
    return values ^ (values >> np.uint64(32))


def span_hashes(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """A 64-bit hash of the bytes of each span, equal for equal bytes anywhere.

    Polynomial prefix sums give every span's hash in a fixed number of array steps.
    """
    sums = np.zeros(len(data) + 1, dtype=np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * _power_table(_BASE, len(data) + 1)[: len(data)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * _power_table(_INVERSE, len(data) + 1)[starts])


def ranges(starts: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """The numbers ``starts[i] .. starts[i] + counts[i] - 1``, one run after another."""
    before = np.cumsum(counts) - counts
    return np.arange(int(counts.sum()), dtype=np.int64) + np.repeat(starts - before, counts)


def shingle_hashes(hashes: np.ndarray, first: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of each text's windows of ``size`` words, and where each text's windows start.

    A text with words, but fewer than ``size``, has one window holding all of them.
    """
    words = np.diff(first)
    counts = np.where(words > 0, np.maximum(words - size + 1, 1), 0)
    at = ranges(first[:-1], counts)
    last = np.repeat(first[1:], counts)
    total = np.zeros(len(at), dtype=np.uint64)
    for j in range(size):
        here = at + j
        word = np.where(here < last, hashes[np.minimum(here, len(hashes) - 1)] if len(hashes) else 0, 0)
        total = total * np.uint64(_BASE) + word.astype(np.uint64)
    return mix(total), np.concatenate([[0], np.cumsum(counts)]).astype(np.int64)


def spelled(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> list[str]:
    """The spans as strings."""
    raw = data.tobytes()
    return [raw[a:b].decode() for a, b in zip(starts.tolist(), ends.tolist(), strict=True)]


class WordCache:
    """A number for each word, worked out once and then found by the word's hash.

    Two sorted arrays take 16 bytes a word, so that a worker can remember many. When
    ``max_words`` is passed, the cache starts again from nothing.
    """

    def __init__(self, work_out: Callable[[list[str]], list[int]], max_words: int = 500_000):
        self._work_out, self._max_words = work_out, max_words
        self.clear()

    def clear(self) -> None:
        self._keys, self._values = np.zeros(0, dtype=np.uint64), np.zeros(0, dtype=np.int64)

    def __len__(self) -> int:
        return len(self._keys)

    def full(self) -> bool:
        return len(self._keys) > self._max_words

    def look_up(self, data: np.ndarray, starts: np.ndarray, ends: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """The number of each span, whose hash is given."""
        keys, example, which = np.unique(hashes, return_index=True, return_inverse=True)
        place = np.searchsorted(self._keys, keys)
        known = np.zeros(len(keys), dtype=bool)
        inside = place < len(self._keys)
        known[inside] = self._keys[place[inside]] == keys[inside]
        if not known.all():
            new = example[~known]
            values = np.array(self._work_out(spelled(data, starts[new], ends[new])), dtype=np.int64)
            self._values = np.insert(self._values, place[~known], values)
            self._keys = np.insert(self._keys, place[~known], keys[~known])
            place = np.searchsorted(self._keys, keys)
        return self._values[place][which]
