"""Connected components of chains, stars and scattered pairs."""

from __future__ import annotations

import random

import pytest

from prairie.operators import components as module
from prairie.operators.components import components


def _labels(links):
    root = {n: n for link in links for n in link}

    def top(n):
        while root[n] != n:
            n = root[n]
        return n

    for a, b in links:
        low, high = sorted((top(a), top(b)))
        root[high] = low
    return {n: top(n) for n in root}


@pytest.mark.parametrize("shuffled", [False, True])
def test_a_long_chain_takes_few_rounds(spark, monkeypatch, shuffled):
    tables = []
    monkeypatch.setattr(module, "written", lambda frame, purpose, write=module.written: tables.append(purpose) or write(frame, purpose))
    nodes = list(range(401))
    if shuffled:
        random.Random(1).shuffle(nodes)
    links = list(zip(nodes[:-1], nodes[1:], strict=True)) + [(5000, 5001), (7000, 7000)]
    members = spark.createDataFrame([(n, key) for key, link in enumerate(links) for n in link], "node long, key long")
    assert {r.node: r.label for r in components(members).collect()} == _labels(links)
    assert tables.count("heard") <= 10


def test_scattered_links(spark):
    pick = random.Random(4)
    links = [(pick.randint(0, 400), pick.randint(0, 400)) for _ in range(220)]
    members = spark.createDataFrame([(n, key) for key, link in enumerate(links) for n in link], "node long, key long")
    assert {r.node: r.label for r in components(members).collect()} == _labels(links)
