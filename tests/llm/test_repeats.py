"""Removal of repeated passages against a brute-force count of all strings."""

from __future__ import annotations

import hashlib
import random
from collections import Counter

import pytest

from prairie.llm import repeats
from prairie.llm.repeats import SPAN, remove_repeats
from prairie.llm.string_order import sorted_numbers

SCHEMA = "doc_id long, text string, text_id int, n int, whole string, strings string"


def _by_hand(texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(r[i : i + SPAN] for r in raw for i in range(len(r) - SPAN + 1))
    for i, r in enumerate(raw):
        gone = bytearray(len(r))
        for s in range(len(r) - SPAN + 1):
            if seen[r[s : s + SPAN]] > 1:
                gone[s : s + SPAN] = b"\1" * SPAN
        spans = sum(g and not (j and gone[j - 1]) for j, g in enumerate(gone))
        kept = bytes(b for b, g in zip(r, gone, strict=True) if not g)
        yield i, len(r), sum(gone), spans, hashlib.sha256(kept).hexdigest()


def _found(spark, texts):
    rows = spark.createDataFrame([(i, t, 1, 1, "x", "y") for i, t in enumerate(texts)], SCHEMA).repartition(3)
    return sorted(map(tuple, remove_repeats(rows).collect()))


def test_strings_come_in_byte_order():
    pick = random.Random(2)
    strings = [b"", b"", b"a" * 40, b"a" * 41]
    strings += [b"a" * pick.randint(0, 30) + bytes(pick.choices(b"ab\0", k=pick.randint(0, 9))) for _ in range(500)]
    assert [strings[i] for i in sorted_numbers(strings)] == sorted(strings)


@pytest.mark.parametrize("crowd", [3, repeats.CROWD])
def test_repeats_equal_those_counted_by_hand(spark, monkeypatch, crowd):
    monkeypatch.setattr(repeats, "CROWD", crowd)
    pick = random.Random(5)

    def prose(n):
        return "".join(pick.choices("abcdefgh é漢\n", k=n))

    passage, base = prose(300), prose(1500)
    edited = [base[:cut] + "#" + base[cut + 1 :] for cut in (10, 199, 700, 1490)]
    exact = "".join(pick.choices("xyz", k=SPAN))
    texts = [None, "", "short", "short", base, *edited, base[300:900] + prose(50) + base[500:1000]]
    texts += [prose(pick.randint(0, 300)) + passage + prose(pick.randint(0, 300)) for _ in range(12)]
    texts += [prose(90) + exact + prose(90), exact, exact[1:], exact[:-1] + "é", "a" * 600, "word " * 400, "-" * 199, "-" * 199]
    texts += [prose(150) + pick.choice(["", "a", "ab", "cab"]) + passage for _ in range(12)]
    texts += [prose(400)] * 5 + [prose(2000) for _ in range(5)]
    assert _found(spark, texts) == list(_by_hand(texts))


def test_nothing_to_remove(spark):
    assert _found(spark, ["one", None]) == list(_by_hand(["one", None]))
    assert remove_repeats(spark.createDataFrame([], SCHEMA)).count() == 0
