"""Removal of common lines against a plain count, on small made-up texts."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from prairie.llm.repeated_lines import LineRuns, drop_common_lines, file_batches

SCHEMA = "doc_id long, text string, key string, n int"


def _key(line):
    return "".join(c.lower() if "A" <= c <= "Z" else c for c in line.strip(" \t\n\x0b\f\r"))


def _by_hand(rows, least):
    texts = [(doc_id, text or "") for doc_id, text, *_ in rows]
    known = Counter(key for _, text in texts for key in {_key(line) for line in text.split("\n")})
    for doc_id, text in texts:
        lines = text.split("\n")
        kept = [line for line in lines if not _key(line) or known[_key(line)] < least]
        yield doc_id, len(lines), len(lines) - len(kept), hashlib.sha256("\n".join(kept).encode()).hexdigest()


def _sorted(rows):
    return sorted(map(tuple, rows), key=str)


@pytest.mark.parametrize("batches", [1, 2, 5, 8])
def test_lines_dropped_equal_those_counted_by_hand(spark, batches):
    pick = random.Random(batches)
    words = ["menu", " Menu\t", "MENU", "É", "é", "\x0bhome", "home\r", "", " ", "a b", "a  b", " menu", *map(str, range(40))]
    rows = [(i, "\n".join(pick.choices(words, k=pick.randint(0, 9))), "x", 1) for i in range(90)]
    rows += [(100, None, "x", 1), (101, "", "x", 1), (102, "\n\n", "x", 1), (103, "menu\n" * 5000, "x", 1), (104, "home", "x", 1)]
    rows += [(105, "same\nrow", "x", 1)] * 4 + [(106, "one id", "x", 1), (106, "menu\nother text", "x", 1), (None, "menu\nno id", "x", 1)]
    runs = LineRuns(4)
    for i in range(batches):
        runs.add(spark.createDataFrame(rows[i::batches], SCHEMA))
    corpus = spark.createDataFrame(rows, SCHEMA).repartition(3)
    assert _sorted(drop_common_lines(corpus, runs.common()).collect()) == _sorted(_by_hand(rows, 4))


def test_empty_table_and_batches_of_files(spark, scratch_root):
    runs = LineRuns(2)
    runs.add(spark.createDataFrame([], SCHEMA))
    assert drop_common_lines(spark.createDataFrame([], SCHEMA), runs.common()).count() == 0
    path = f"{scratch_root}/documents-in-files"
    spark.range(100).repartition(5).write.parquet(path)
    batches = file_batches(spark.read.parquet(path), 3)
    assert len(batches) == 3
    assert sorted(row.id for batch in batches for row in batch.collect()) == list(range(100))
