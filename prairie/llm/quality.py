"""Quality rules whose thresholds follow each language and source.

Every text is measured once. Quantile sketches of the measures, one per language and
source, merge from any number of partial ones, so a source with a third of all texts
costs no more than another. Their quartiles give the limits beyond which a text is out
of line with its own kind. A group of few texts takes the limits of its language.

Defined cases: a null text has no words and fails the base rules; null languages and
sources form groups of their own; repeated rows are measured and returned each; an
empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.texts import find_words, shingle_hashes, span_hashes, text_blocks, text_bytes

MEASURES = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "n_lines", "n_upper", "n_marks")
MEASURE_SCHEMA = "doc_id long, lang string, source string, " + ", ".join(f"{m} long" for m in MEASURES)

MIN_WORDS = 50
MAX_REPEATED = 0.5
MIN_GROUP = 100
FENCE = 3.0

#: What a text is judged by, and how far beyond its group's quartiles it may lie at least.
RATIOS = {
    "word_length": ("word_chars", "n_words", 1.0),
    "symbols": ("n_symbols", "n_words", 0.05),
    "marks": ("n_marks", "n_words", 0.1),
    "upper": ("n_upper", "word_chars", 0.1),
    "dup_lines": ("n_dup_lines", "n_lines", 0.3),
    "repeats": ("n_repeat_words", "n_words", 0.3),
}


def _is(characters: str) -> np.ndarray:
    table = np.zeros(256, dtype=bool)
    table[list(characters.encode())] = True
    return table


SYMBOLS, MARKS, UPPER = _is("#*$%&|<>"), _is("!?"), _is("ABCDEFGHIJKLMNOPQRSTUVWXYZ")
FIRST_BYTE = (np.arange(256) & 0xC0) != 0x80


def _repeats(keys: np.ndarray) -> np.ndarray:
    """Which keys occur more than once."""
    _, which, n = np.unique(keys, return_inverse=True, return_counts=True)
    return n[which] > 1


def _repeated_words(hashes: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Words of each text that lie in a window of three words found twice or more in it."""
    windows, start = shingle_hashes(hashes, first, 3)
    out = np.zeros(len(first) - 1, dtype=np.int64)
    for i in np.flatnonzero(np.diff(first) > 3):
        twice = _repeats(windows[start[i] : start[i + 1]])
        covered = np.zeros(len(twice) + 2, dtype=bool)
        for shift in range(3):
            covered[shift : shift + len(twice)] |= twice
        out[i] = covered.sum()
    return out


def _lines(text: str) -> tuple[int, int]:
    """Lines that hold a word, and how many of them equal an earlier one."""
    lines = [line for line in text.split("\n") if line.strip(" \t\n\v\f\r")]
    return len(lines), len(lines) - len(set(lines))


def measure_texts(documents: DataFrame) -> DataFrame:
    """The counts that the rules rest on, one row per document."""

    def measure(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            data, offsets = text_bytes(texts)
            words = find_words(data, offsets)

            def per_text(flags: np.ndarray, offsets: np.ndarray = offsets) -> np.ndarray:
                return np.diff(np.concatenate([[0], np.cumsum(flags)])[offsets])

            characters = np.concatenate([[0], np.cumsum(FIRST_BYTE[data])])
            lengths = np.concatenate([[0], np.cumsum(characters[words.ends] - characters[words.starts])])
            lines = np.array([_lines(text) for text in texts.to_pylist()], dtype=np.int64).reshape(-1, 2)
            columns = (
                np.diff(words.first),
                np.diff(lengths[words.first]),
                per_text(SYMBOLS[data]),
                lines[:, 1],
                _repeated_words(span_hashes(data, words.starts, words.ends), words.first),
                lines[:, 0],
                per_text(UPPER[data]),
                per_text(MARKS[data]),
            )
            kept = [rows.column(name) for name in ("doc_id", "lang", "source")]
            names = ["doc_id", "lang", "source", *MEASURES]
            yield pa.RecordBatch.from_arrays([*kept, *(pa.array(c, pa.int64()) for c in columns)], names=names)

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text", "lang", "source")
    return chosen.mapInArrow(measure, MEASURE_SCHEMA)


def _ratio(name: str) -> Column:
    part, whole, _ = RATIOS[name]
    return F.try_divide(F.col(part), F.col(whole))


def _limits(name: str, sketch: Column) -> list[Column]:
    low, high = (F.kll_sketch_get_quantile_double(sketch, F.lit(q)) for q in (0.25, 0.75))
    slack = F.greatest(FENCE * (high - low), F.lit(RATIOS[name][2]))
    return [(low - slack).alias(f"{name}_low"), (high + slack).alias(f"{name}_high")]


def adaptive_limits(measured: DataFrame) -> DataFrame:
    """Limits of every ratio for each language and source, from merged quantile sketches."""
    sketches = measured.groupBy("lang", "source").agg(
        F.count("*").alias("n"), *(F.kll_sketch_agg_double(_ratio(name)).alias(name) for name in RATIOS)
    )
    sketches = written(sketches, "sketches")
    by_language = sketches.groupBy("lang").agg(
        *(F.kll_merge_agg_double(name).alias(f"{name}_lang") for name in RATIOS)
    )
    joined = sketches.join(by_language.withColumnRenamed("lang", "of"), F.col("lang").eqNullSafe(F.col("of")))
    own = F.col("n") >= MIN_GROUP
    limits = [
        limit for name in RATIOS for limit in _limits(name, F.when(own, F.col(name)).otherwise(F.col(f"{name}_lang")))
    ]
    return joined.select(F.col("lang").alias("of_lang"), F.col("source").alias("of_source"), *limits)


def judge_quality(documents: DataFrame) -> DataFrame:
    """Measures and verdict for every document.

    ``base_failed`` marks texts of under 50 words or with more than half of their words in
    repeated three-word windows. ``kept`` is false for those and for texts with a ratio
    beyond the limits of their language and source; ``out_of_line`` names these ratios.
    """
    failed = (F.col("n_words") < MIN_WORDS) | (F.col("n_repeat_words") > MAX_REPEATED * F.col("n_words"))
    measured = written(measure_texts(documents).withColumn("base_failed", failed), "measures")
    limits = adaptive_limits(measured.where(~F.col("base_failed")))
    same = F.col("lang").eqNullSafe(F.col("of_lang")) & F.col("source").eqNullSafe(F.col("of_source"))
    beyond = F.array_compact(
        F.array(*(F.when(~_ratio(n).between(F.col(f"{n}_low"), F.col(f"{n}_high")), F.lit(n)) for n in RATIOS))
    )
    kept = ~F.col("base_failed") & (F.size("out_of_line") == 0)
    return (
        measured.join(limits, same, "left")
        .withColumn("out_of_line", beyond)
        .select("doc_id", *MEASURES[:5], "base_failed", kept.alias("kept"), "lang", "source", "out_of_line")
    )
