"""Removal of lines that many documents share, such as menus, licences and signatures.

How many documents hold a line is kept in sorted runs of line hashes, in levels:

1. A new batch of documents is counted by itself. Lines already known to be common are left
   out by an anti-join; the rest becomes a run of the lowest level.
2. When a level has ``FAN_IN`` runs, they are merged into one of the next level, so a hash is
   rewritten only a few times however many batches follow. Lines that reach the wanted number
   of documents move to the common ones.
3. To clean documents, their lines are looked up among the common ones by a join, and each
   text is cut once.

A line counts by its key: white space at both ends is taken off and A-Z are lower-cased. Keys
are compared by 128 bits of hash.

Defined cases: a null text is read as an empty one, which has one empty line; empty lines are
never common; a line repeated within a text counts once; each row is a document of its own,
also where ids or whole rows repeat; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import reduce

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.texts import text_blocks

FAN_IN = 2
SPACES = " \t\n\x0b\f\r"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
HASH = ["high", "low"]
RESULT_SCHEMA = "doc_id long, n_lines long, n_dropped long, kept_sha256 string"


def line_keys(text: Column) -> Column:
    """The key of each line of a text, in order."""
    lines = F.split(F.coalesce(text, F.lit("")), "\n")
    return F.transform(lines, lambda line: F.translate(F.btrim(line, F.lit(SPACES)), UPPER, LOWER))


def _hashed(keys: DataFrame, *others: str) -> DataFrame:
    """Keys of at least one character as two 64-bit hashes."""
    return keys.where("key <> ''").select(
        *others, F.xxhash64("key").alias("high"), F.xxhash64(F.lit(1), "key").alias("low"))


class LineRuns:
    """How many documents hold each line, over all batches added so far."""

    def __init__(self, min_documents: int):
        self._min_documents = min_documents
        self._levels: list[list[DataFrame]] = []
        self._common: list[DataFrame] = []

    def add(self, documents: DataFrame, text_column: str = "text") -> None:
        """Count the lines of another batch."""
        keys = documents.select(F.explode(F.array_distinct(line_keys(F.col(text_column)))).alias("key"))
        run = _hashed(keys).groupBy(*HASH).agg(F.count("*").alias("n"))
        if self._common:
            run = run.join(reduce(DataFrame.unionByName, self._common), HASH, "left_anti")
        self._keep(self._sorted(run), 0)

    def _sorted(self, run: DataFrame) -> DataFrame:
        return written(run.sortWithinPartitions(*HASH), "line-run")

    def _keep(self, run: DataFrame, level: int) -> None:
        if level == len(self._levels):
            self._levels.append([])
        self._levels[level].append(run)
        if len(self._levels[level]) == FAN_IN:
            merged = self._sorted(self._sums(self._levels[level]))
            self._levels[level] = []
            self._common.append(merged.where(F.col("n") >= self._min_documents).select(*HASH))
            self._keep(merged.where(F.col("n") < self._min_documents), level + 1)

    def _sums(self, runs: list[DataFrame]) -> DataFrame:
        return reduce(DataFrame.unionByName, runs).groupBy(*HASH).agg(F.sum("n").alias("n"))

    def common(self) -> DataFrame | None:
        """The hashes of all lines that enough documents hold; None before the first batch."""
        open_runs = [run for level in self._levels for run in level]
        if not open_runs:
            return None
        found = self._sums(open_runs).where(F.col("n") >= self._min_documents).select(*HASH)
        return reduce(DataFrame.unionByName, self._common, found).distinct()


def cut_lines(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Take the lines at ``places`` out of each text and describe what is left."""
    for rows, texts in text_blocks(batches):
        sizes, dropped, digests = [], [], []
        for text, places in zip(texts.to_pylist(), rows.column("places").to_pylist(), strict=True):
            lines, gone = text.split("\n"), set(places or ())
            kept = "\n".join(line for place, line in enumerate(lines) if place not in gone) if gone else text
            sizes.append(len(lines))
            dropped.append(len(gone))
            digests.append(hashlib.sha256(kept.encode()).hexdigest())
        yield pa.RecordBatch.from_pydict({
            "doc_id": rows.column("doc_id"), "n_lines": pa.array(sizes, pa.int64()),
            "n_dropped": pa.array(dropped, pa.int64()), "kept_sha256": pa.array(digests, pa.string())})


def drop_common_lines(
    documents: DataFrame, common: DataFrame, id_column: str = "doc_id", text_column: str = "text"
) -> DataFrame:
    """Each document without its common lines: lines before, lines dropped, SHA-256 of the rest.

    A common line has one row, so the join adds at most one row for each line of a text.
    """
    text = F.col(text_column)
    # Equal rows have equal lines to lose, so an id and its text may stand for all of them.
    document = F.struct(F.col(id_column).cast("long").alias("doc_id"), F.xxhash64(text).alias("text"))
    texts = documents.select(document.alias("document"), text.alias("text"))
    places = texts.select("document", F.posexplode(line_keys(F.col("text"))).alias("place", "key"))
    found = _hashed(places, "document", "place").join(common, HASH)
    gone = found.groupBy("document").agg(F.collect_set("place").alias("places"))
    return texts.join(gone, "document", "left").select("document.doc_id", "text", "places").mapInArrow(cut_lines, RESULT_SCHEMA)


def file_batches(documents: DataFrame, batches: int) -> list[DataFrame]:
    """A table read from files as up to ``batches`` frames with about as many files each."""
    files = sorted(documents.inputFiles())
    read = documents.sparkSession.read.schema(documents.schema)
    return [read.parquet(*files[i::batches]) for i in range(min(batches, len(files)))]
