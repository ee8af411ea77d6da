"""Text scores against frequencies counted in plain Python, and what a model must satisfy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from prairie.llm import language_model

SCHEMA = "doc_id long, text string, held_out string, n long, row int"


def _tokens(text: str | None) -> list[str]:
    lower = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [*re.findall(r"[^\x20\x09-\x0D]+", lower), "\n"]


def _texts() -> list[str | None]:
    pick = random.Random(5)
    words = ["The", "the", "of", "été", "ÉTÉ", "漢字", "x", " ", *(f"word{i}" for i in range(60))]
    made = [" ".join(pick.choices(words, k=pick.randint(1, 80))) for _ in range(300)]
    return [None, "", " \n", "never seen twice", *made, "the of " * 30_000, made[0], made[0]]


@pytest.mark.parametrize("coded", [8, 1 << 16])
def test_frequencies_equal_a_plain_count(spark, monkeypatch, coded):
    monkeypatch.setattr(language_model, "MAX_CODED", coded)
    texts = _texts()
    rows = [(i, t, "x", 1, 1) for i, t in enumerate(texts)] + [(7, texts[7], "x", 1, 1)]
    found = language_model.score_texts(spark.createDataFrame(rows, SCHEMA), F.col("doc_id") % 5 == 1).collect()
    counts = Counter(t for i, text, *_ in rows if i % 5 != 1 for t in _tokens(text))
    total, floor = counts.total(), counts.total() + 0.5 * (len(counts) + 1)
    assert sorted(r.doc_id for r in found) == sorted(r[0] for r in rows)
    for row in found:
        tokens = _tokens(texts[row.doc_id])
        assert (row.held_out, row.n_tokens, row.train_tokens) == (row.doc_id % 5 == 1, len(tokens), total)
        assert row.n_known == sum(counts[t] > 0 for t in tokens)
        own = Counter() if row.held_out else Counter(tokens)
        assert row.n_novel == sum(counts[t] == own[t] for t in tokens)
        assert row.base_score == pytest.approx(sum(math.log10((counts[t] + 0.5) / floor) for t in tokens))
        assert row.score < 0 and (row.bits_per_byte is None) == (not texts[row.doc_id])


def test_order_of_words_is_learned(spark):
    pick, texts = random.Random(2), []
    for _ in range(2000):
        starts = pick.choices(range(20), k=20)
        texts.append(" ".join(f"first{i} second{i}" for i in starts))
    documents = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    held_out = language_model.score_texts(documents, F.col("doc_id") % 5 == 1).where("held_out")
    score, base = held_out.agg(F.sum("score"), F.sum("base_score")).first()
    assert score > 0.7 * base


def test_probabilities_of_all_next_words_add_up_to_one_at_most():
    pick = random.Random(1)
    text = pa.array([" ".join(f"w{int(pick.expovariate(0.2))}" for _ in range(5000))])
    tokens = language_model.read_tokens(text)
    words, n = np.unique(tokens.hashes, return_counts=True)
    falling = np.argsort(-n)
    codes = language_model.WordCodes(words[falling], n[falling], len(tokens.hashes))
    learner = language_model.Learner()
    for _ in range(3):
        learner.learn(language_model.symbols_of(tokens, codes, codes.find(tokens.hashes)))
    model = language_model.Model(learner.opinions, learner.weights, language_model.corrections(learner.outcomes))
    everything = language_model.Symbols(codes.codes, codes.lengths, np.zeros((3, len(codes.codes)), np.uint32))
    assert 0.5 < np.exp(-model.cost(everything)).sum() <= 1.001


def test_new_words_cost_no_more_than_by_frequencies(spark):
    pick = random.Random(3)
    texts = [" ".join(f"w{int(pick.expovariate(0.002) ** 1.5)}" for _ in range(60)) for _ in range(1500)]
    documents = spark.createDataFrame([(i, t, "x", 1, 1) for i, t in enumerate(texts)], SCHEMA)
    held_out = language_model.score_texts(documents, F.col("doc_id") % 5 == 1).where("held_out and n_known < n_tokens")
    score, base, n = held_out.agg(F.sum("score"), F.sum("base_score"), F.count("*")).first()
    assert n > 50 and score > 1.02 * base


def test_odd_tables(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert language_model.score_texts(empty, F.col("doc_id") % 5 == 1).count() == 0
    untrained = spark.createDataFrame([(1, "a b", "x", 1, 1), (None, None, None, None, None)], SCHEMA)
    rows = language_model.score_texts(untrained, F.lit(True)).orderBy("doc_id").collect()
    assert [(r.n_tokens, r.n_known, r.train_tokens, r.base_score) for r in rows] == [(1, 0, 0, 0), (3, 0, 0, 0)]
