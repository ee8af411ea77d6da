"""Token counts of whole texts, without moving a word of them between executors.

A sentencepiece model whose pieces never continue past a space splits a text into
pre-tokens that can be measured one by one. Two tiers give their lengths: a compact
table of the corpus's frequent pre-tokens, broadcast to all tasks, and a cache in each
worker for the rest, which fills as it meets them.

Defined cases: a null or empty text has no tokens; repeated rows are counted each;
an empty table gives no rows; columns besides the id and the text are ignored.
"""

from __future__ import annotations

import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor

from prairie.llm.texts import WordCache, find_words, span_hashes, text_blocks, text_bytes

COUNT_SCHEMA = "doc_id long, n_bytes long, n_tokens long, over_limit boolean"
FREQUENT_SCHEMA = "word long, n long, n_tokens long"
SPACE_ONLY = np.zeros(256, dtype=bool)
SPACE_ONLY[0x20] = True


class PieceCounter:
    """Pre-token lengths under one sentencepiece model, remembered within a worker."""

    def __init__(self, path: str):
        self.model = SentencePieceProcessor(model_file=path)
        pieces = map(self.model.id_to_piece, range(self.model.get_piece_size()))
        self.by_word = not any(re.search("[^▁]▁", piece) for piece in pieces)
        self.cache = WordCache(self.lengths)
        self._one_space = len(self.model.encode("a ")) - len(self.model.encode("a"))

    def lengths(self, words: list[str]) -> list[int]:
        return list(map(len, self.model.encode(words, num_threads=1))) if words else []

    def of_spaces(self, n: int) -> int:
        """Tokens of ``n`` spaces that no word follows; the model adds one before any text."""
        return self._one_space if n == 1 else len(self.model.encode(" " * (n - 1)))


@lru_cache(maxsize=2)
def piece_counter(path: str) -> PieceCounter:
    """One counter per worker process, kept from task to task."""
    return PieceCounter(path)


class PreTokens(NamedTuple):
    """Spans without their first space, their hashes, each text's first, its closing spaces."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    hashes: np.ndarray
    first: np.ndarray
    closing: np.ndarray


def pre_tokens(texts: pa.Array) -> PreTokens:
    """Split texts before each run of spaces, which belongs to the word after it.

    The model reads U+2581 as a space, and every text as if one more space came before it.
    """
    if pc.any(pc.match_substring(texts, "▁")).as_py():
        texts = pc.replace_substring(texts, "▁", " ")
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets, SPACE_ONLY)
    before = np.concatenate([[0], words.ends[:-1] + 1])[: len(words.starts)]
    has_words = np.diff(words.first) > 0
    before[words.first[:-1][has_words]] = offsets[:-1][has_words]
    last_end = np.where(has_words, np.concatenate([words.ends, [0]])[words.first[1:] - 1], offsets[:-1])
    closing = offsets[1:] - last_end
    closing += ~has_words & (closing > 0)
    return PreTokens(data, before, words.ends, span_hashes(data, before, words.ends), words.first, closing)


def frequent_lengths(texts: DataFrame, model_path: str, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes, in order, and token counts of the corpus's ``size`` most frequent pre-tokens.

    Every task reports its own ``size`` most frequent ones, so what leaves a task is
    bounded. A word missed here is only looked up in the second tier.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        hashes, totals, lengths = (np.zeros(0, dtype=t) for t in (np.uint64, np.int64, np.int64))
        for _, block in text_blocks(batches):
            if counter.cache.full():
                counter.cache.clear()
            words = pre_tokens(block)
            seen, example, n = np.unique(words.hashes, return_index=True, return_counts=True)
            example = example[n > 1]
            found = counter.cache.look_up(words.data, words.starts[example], words.ends[example], seen[n > 1])
            hashes, place = np.unique(np.concatenate([hashes, seen[n > 1]]), return_inverse=True)
            totals = np.bincount(place, np.concatenate([totals, n[n > 1]]), len(hashes)).astype(np.int64)
            merged = np.zeros(len(hashes), dtype=np.int64)
            merged[place] = np.concatenate([lengths, found])
            top = np.argsort(-totals, kind="stable")[: 4 * size]
            hashes, totals, lengths = hashes[top], totals[top], merged[top]
        columns = (hashes[:size].view(np.int64), totals[:size], lengths[:size])
        yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], names=["word", "n", "n_tokens"])

    counts = texts.mapInArrow(count, FREQUENT_SCHEMA).groupBy("word", "n_tokens").agg(F.sum("n").alias("n"))
    rows = counts.orderBy(F.desc("n"), "word").limit(size).select("word", "n_tokens").collect()
    hashes = np.array([row.word for row in rows], dtype=np.int64).view(np.uint64)
    order = np.argsort(hashes)
    return hashes[order], np.array([row.n_tokens for row in rows], dtype=np.int64)[order]


def count_tokens(
    documents: DataFrame,
    model_path: str,
    max_tokens: int,
    id_column: str = "doc_id",
    text_column: str = "text",
    frequent: int = 1 << 14,
) -> DataFrame:
    """Bytes and tokens of every text, and whether it has more than ``max_tokens``.

    ``frequent`` bounds the broadcast table: that many pairs of 8-byte numbers.
    """
    chosen = documents.select(F.col(id_column).cast("long").alias("id"), F.col(text_column).alias("text"))
    table = documents.sparkSession.sparkContext.broadcast(
        frequent_lengths(chosen.select("text"), model_path, frequent)
    )

    def tokens_of(counter: PieceCounter, texts: pa.Array) -> np.ndarray:
        words = pre_tokens(texts)
        keys, lengths = table.value
        place = np.minimum(np.searchsorted(keys, words.hashes), max(len(keys) - 1, 0))
        rare = keys[place] != words.hashes if len(keys) else np.ones(len(place), dtype=bool)
        each = np.zeros(len(place), dtype=np.int64)
        each[~rare] = lengths[place[~rare]]
        each[rare] = counter.cache.look_up(words.data, words.starts[rare], words.ends[rare], words.hashes[rare])
        total = np.diff(np.concatenate([[0], np.cumsum(each)])[words.first])
        for i in np.flatnonzero(words.closing):
            total[i] += counter.of_spaces(int(words.closing[i]))
        return total

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counter = piece_counter(model_path)
        for rows, texts in text_blocks(batches):
            if counter.cache.full():
                counter.cache.clear()
            if counter.by_word:
                tokens = tokens_of(counter, texts)
            else:
                tokens = np.array(counter.lengths(texts.to_pylist()), dtype=np.int64)
            yield pa.RecordBatch.from_pydict(
                {
                    "doc_id": rows.column("id"),
                    "n_bytes": pc.binary_length(texts).cast(pa.int64()),
                    "n_tokens": pa.array(tokens, pa.int64()),
                    "over_limit": pa.array(tokens > max_tokens),
                }
            )

    return chosen.mapInArrow(count, COUNT_SCHEMA)
