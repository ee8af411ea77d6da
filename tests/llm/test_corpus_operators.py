"""Corpus operators on small made-up texts, against brute force, round trips and known cases."""

from __future__ import annotations

import os
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

import corpus_pipeline
from prairie.llm import (
    decontamination,
    mixing,
    near_duplicates,
    pseudonyms,
    quality,
    queries,
    token_counts,
    token_files,
    toxicity,
)
from prairie.sources.storage import shared_folder

SCHEMA = "doc_id long, text string, lang string, source string, copies int, n long, votes string"


def _file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def _documents(spark, texts):
    return spark.createDataFrame([(i, t, None, "s", 7, 7, "x") for i, t in enumerate(texts)], SCHEMA)


def _odd_texts() -> list[str | None]:
    pick = random.Random(3)
    pieces = ["The", " the ", "été", "ß", ",", ".", "'s", "12", " ", "  ", "\n", "\t", "漢", "▁", "</s>", "<|endoftext|>", "İ", "́"]
    return [None, "", " ", "\n", "a", *("".join(pick.choices(pieces, k=pick.randint(1, 50))) for _ in range(300)), "word " * 20_000]


def test_token_files_give_back_what_the_tokenizer_says(spark):
    texts, folder = _odd_texts(), shared_folder(spark, "test")
    token_files.write_token_files(_documents(spark, texts), folder, _file("word_bpe_49k.json"), end_id=1)
    whole, start, expected = Tokenizer.from_file(_file("word_bpe_49k.json")), 0, []
    for i, text in enumerate(texts):
        ids = [*whole.encode(text or "", add_special_tokens=False).ids, 1]
        expected.append((i, start, len(ids), zlib.crc32(np.array(ids, "<u4").tobytes())))
        start += len(ids)
    assert sorted(map(tuple, token_files.read_token_files(spark, folder).collect())) == expected


def test_token_counts_equal_those_of_whole_texts(spark):
    texts, model = _odd_texts(), SentencePieceProcessor(model_file=_file("piece_bpe_32k.model"))
    found = token_counts.count_tokens(_documents(spark, texts), _file("piece_bpe_32k.model"), 100, frequent=20)
    counts = [(i, len((t or "").encode()), len(model.encode(t or ""))) for i, t in enumerate(texts)]
    assert sorted(map(tuple, found.collect())) == [(*row, row[2] > 100) for row in counts]


def test_quality_counts_and_base_rules(spark):
    good = " ".join(f"w{i}" for i in range(60))
    texts = [None, "a b c a b c", "x #1\nx #1\n\n \n", good, "a b c d " * 20]
    rows = {r.doc_id: r for r in quality.judge_quality(_documents(spark, texts)).collect()}
    assert [rows[i].n_repeat_words for i in range(5)] == [0, 6, 0, 0, 80]
    assert (rows[2].n_words, rows[2].word_chars, rows[2].n_symbols, rows[2].n_dup_lines) == (4, 6, 2, 1)
    assert [rows[i].kept for i in range(5)] == [False, False, False, True, False]


def test_near_duplicates_share_a_class(spark):
    base = [f"w{i}" for i in range(100)]
    near = [*base[:50], "other", *base[51:]]
    texts = [" ".join(base), " ".join(near), " ".join(base), "short text", "short text", None, "", " ".join(base[:60])]
    rows = {r.doc_id: (r.class_id, r.n_links) for r in near_duplicates.near_duplicates(_documents(spark, texts)).collect()}
    assert rows == {0: (0, 2), 1: (0, 2), 2: (0, 2), 3: (3, 1), 4: (3, 1), 5: (5, 0), 6: (6, 0), 7: (7, 0)}


def test_one_row_of_each_class_stays_where_ids_repeat(spark):
    first, second = (" ".join(f"{name}{i}" for i in range(60)) for name in "ab")
    rows = [(1, first), (1, first), (2, first), (2, second), (3, second), (4, None)]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    kept = corpus_pipeline.drop_near_duplicates(spark, documents, "")
    assert kept.columns == documents.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", first, second]


def test_leaks_survive_other_values_but_not_mixed_up_ones(spark):
    item = "Mary has 12 apples and gives 5 kg of them to John who then sells 12 more."
    changed = "so Anna has 70 apples and gives 3 km of them to Paul who then sells 70 more"
    texts = [f"x y z. {item} end", changed, changed.replace("sells 70", "sells 71"), None, "", "nothing of the kind"]
    items = spark.createDataFrame([(9, item), (10, None), (11, "short")], "item_id long, text string")
    found = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert {(r.doc_id, r.item_id, r.n_changed > 0) for r in found} == {(0, 9, False), (1, 9, True)}


def test_leaks_are_found_at_every_offset_with_other_names_opening_sentences(spark):
    item = "Tom buys 5 red apples on Monday. Ann buys 3 green apples on Tuesday."
    changed = "Bob buys 7 red apples on Friday. Eve buys 4 green apples on Sunday."
    texts = ["so " * offset + changed for offset in range(11)]
    items = spark.createDataFrame([(9, item)], "item_id long, text string")
    found = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert sorted(r.doc_id for r in found) == list(range(11))


def test_short_items_leak_as_a_whole_only(spark):
    texts = ["they asked which river flows through old Vienna today", "which river flows through new towns"]
    items = spark.createDataFrame([(9, "which river flows through old Vienna")], "item_id long, text string")
    found = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert [(r.doc_id, r.share, r.n_changed) for r in found] == [(0, 1.0, 0)]


def test_a_phrase_that_many_items_share_pairs_no_document_with_all_of_them(spark):
    phrase = "which of the following is"
    rows = [(i, f"{phrase} p{i}a q{i}b r{i}c s{i}d t{i}e u{i}f, {phrase}") for i in range(60)]
    items = spark.createDataFrame(rows, "item_id long, text string")
    texts = [f"{phrase} x{i}a y{i}b" for i in range(60)] + [f"so {text}" for _, text in rows]
    windows = items.select("item_id", F.posexplode(_hashes("text")).alias("at", "window"))
    probes = _documents(spark, texts).select("doc_id", F.posexplode(_hashes("text")).alias("n", "window"))
    places = decontamination.find_places(probes, windows).where("shift = 1 or doc_id < 60").collect()
    assert sorted((r.doc_id, r.item_id) for r in places) == [(60 + i, i) for i in range(60)]
    # With the phrase at both ends, 10 of an item's 16 words agree with every other item.
    found = decontamination.find_leaks(_documents(spark, texts), items).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(60 + i, item) for i in range(60) for item in range(60)]


def test_leaks_that_agree_in_a_row_only_in_a_common_phrase_are_found(spark):
    phrase = "which of the following is"
    items = [f"{phrase} " + " ".join(f"{c}{chr(97 + i)}" for c in "pqrstuvwxyzo") for i in range(20)]
    texts = [" ".join("changed" if i > 5 and i % 3 == 0 else word for i, word in enumerate(item.split())) for item in items]
    texts.append(f"{phrase} none of them at all")
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = decontamination.find_leaks(_documents(spark, texts), frame).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(i, i) for i in range(20)]


def _hashes(column):
    return decontamination.window_hashes(decontamination.template(decontamination.words(F.col(column))))


def test_leaks_equal_those_of_every_item_laid_at_every_place(spark):
    pick = random.Random(4)
    stems = ["how many of the", "which of the following is", "what is the sum of all"]
    vocabulary = [f"w{chr(97 + i)}{chr(97 + j)}" for i in range(12) for j in range(12)]
    items = [" ".join([pick.choice(stems), *pick.choices(vocabulary, k=pick.randint(6, 20))]) for _ in range(80)]
    texts = []
    for item in items * 2:
        words = item.split()
        for _ in range(pick.randint(0, 3)):
            words[pick.randrange(len(words))] = "changed"
        texts.append(" ".join([*pick.choices(vocabulary, k=pick.randint(0, 9)), *words, pick.choice(stems)]))

    def leaks(text: list[str], item: list[str]) -> bool:
        """Whether enough words agree at some place, five of them in a row."""
        for shift in range(-len(item), len(text)):
            agreed = "".join("x" if 0 <= i + shift < len(text) and text[i + shift] == word else " " for i, word in enumerate(item))
            if agreed.count("x") >= max(min(9, len(item)), len(item) / 2) and "xxxxx" in agreed:
                return True
        return False

    expected = {(a, b) for a, text in enumerate(texts) for b, item in enumerate(items) if leaks(text.split(), item.split())}
    frame = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    found = {(r.doc_id, r.item_id) for r in decontamination.find_leaks(_documents(spark, texts), frame).collect()}
    assert found == expected


# The personal data below is made up for the test.
PRIVATE = "call +1 (555) 010-7788 or mail jo.doe7@mail.example.com from 10.20.30.40 on 1999-12-31, card 4111 1111 1111 1111"


def test_pseudonyms_keep_format_and_turn_back():
    new, counts = pseudonyms.pseudonymise_text(PRIVATE, b"key")
    assert counts == {"email": 1, "address": 1, "date": 1, "social": 0, "card": 1, "phone": 1, "key": 0}
    assert pseudonyms.pseudonymise_text(new, b"key", back=True)[0] == PRIVATE
    digits = new[-19:].replace(" ", "")
    assert pseudonyms.check_digit(digits[:-1]) == digits[-1]
    assert new != pseudonyms.pseudonymise_text(PRIVATE, b"other")[0]


def test_toxic_words_are_learned(spark):
    pick = random.Random(1)
    words = [f"word{chr(97 + i)}" for i in range(26)]
    texts = [" ".join(pick.choices(words, k=30)) + (" zorgly!" if i % 5 == 0 else "") for i in range(400)]
    labels = spark.createDataFrame([(i, int(i % 5 == 0)) for i in range(300)], "doc_id long, toxic int")
    rows = toxicity.score_toxicity(_documents(spark, texts), labels).collect()
    assert all(r.predicted == int(r.doc_id % 5 == 0) for r in rows) and len(rows) == 400


def test_stretched_words_of_letters_get_a_vote(spark):
    texts = ["how stuuuupid", "how stuuuupid!", "how stupid"]
    rows = toxicity.cast_votes(_documents(spark, texts), []).orderBy("doc_id").collect()
    assert [r.votes for r in rows] == [[1], [1], [3]]


def test_classifier_learns_from_every_combination_of_votes(spark):
    voters = ", ".join(f"if(id & {1 << i} > 0, {i}, null)" for i in range(16))
    ballots = spark.range(1 << 16).selectExpr(f"array_compact(array({voters})) votes", "1L n")
    model = toxicity.LabelModel(16, 0.1)
    model.rates[1] = np.linspace(0.005, 0.03, 16)
    weights = toxicity.fit_linear(ballots, model)
    votes = (np.arange(1 << 16)[:, None] >> np.arange(16) & 1).astype(float)
    missed = model.posterior(votes) - 1 / (1 + np.exp(-(votes @ weights[:-1] + weights[-1])))
    assert np.abs(votes.T @ missed - 0.1 * weights[:-1]).max() < 0.1


def test_mix_reaches_its_targets(spark):
    texts = [("plain words here " if i % 4 else "### %%% $$$ ") * 10 for i in range(200)]
    labels = spark.createDataFrame([(i, "plain" if i % 4 else "marks") for i in range(100)], "doc_id long, domain string")
    documents = _documents(spark, texts)
    mix = mixing.mix_to_targets(documents, labels, {"plain": 0.5, "marks": 0.5})
    rows = mix.collect()
    tokens = np.sum([np.array(r.domains) * r.n_tokens * r.rate for r in rows], axis=0)
    assert abs(tokens[0] / tokens.sum() - 0.5) < 0.02
    drawn = mixing.draw_copies(documents, mix)
    assert drawn.columns == documents.columns and drawn.count() == sum(r.copies for r in rows)


@pytest.mark.parametrize("targets,least,most", [
    ([0.3, 0.3, 0.4], 0.0, 4.0),
    ([0.9, 0.1, 0.0], 1.0, 4.0),
    ([0.0, 0.0, 1.0], 0.0, 2.0),
])
def test_no_other_rates_within_bounds_come_nearer_to_the_targets(spark, targets, least, most):
    draw = np.random.default_rng(2)
    domains, n_tokens = draw.dirichlet([0.4, 0.1, 0.1], 500), draw.integers(0, 400, 500)
    rows = [(i, int(n), list(map(float, p))) for i, (n, p) in enumerate(zip(n_tokens, domains, strict=True))]
    members = spark.createDataFrame(rows, "doc_id long, n_tokens long, domains array<double>")
    rates = mixing.fit_rates(members, np.array(targets), 1.0, least, most).of(domains)
    excess = (n_tokens * rates) @ domains / n_tokens.sum() - targets
    # At the least squares, a further step leads nowhere: it is zero or leaves the bounds.
    assert np.abs(np.clip(rates - domains @ excess, least, most) - rates).max() < 0.01


def test_production_mixes_reach_their_targets(spark):
    kinds = {"good": "plain words here ", "poor": "### %%% $$$ ", "toxic": "zorgly words here "}
    names = ["toxic" if i % 8 == 0 else "poor" if i % 8 == 1 else "good" for i in range(800)]
    documents, folder = _documents(spark, [kinds[name] * 10 for name in names]), shared_folder(spark, "test")
    labels = [(i, int(name == "toxic"), int(name == "good")) for i, name in enumerate(names)]
    spark.createDataFrame(labels, "doc_id long, toxic int, quality int").write.parquet(f"{folder}/labels.parquet")
    documents.write.parquet(f"{folder}/documents.parquet")
    tokens = Counter()
    for row in queries.mixing_rates(spark, folder).collect():
        tokens[names[row.doc_id]] += row.n_tokens * row.rate
    assert all(abs(tokens[name] / tokens.total() - weight) < 0.01 for name, weight in queries.DOMAIN_WEIGHTS.items())

    clean = documents.where("doc_id % 8 > 0")
    drawn = Counter(row.doc_id for row in corpus_pipeline.mix_domains(spark, clean, folder).collect())
    poor = sum(n for i, n in drawn.items() if names[i] == "poor")
    assert len(drawn) == 700 and abs(poor / drawn.total() - 0.08 / 0.98) < 0.02


LABELS = "doc_id long, toxic int, domain string, item_id long, text string"


@pytest.mark.parametrize("judge", [
    quality.judge_quality,
    near_duplicates.near_duplicates,
    lambda empty: decontamination.find_leaks(empty, empty.sparkSession.createDataFrame([], LABELS)),
    lambda empty: toxicity.score_toxicity(empty, empty.sparkSession.createDataFrame([], LABELS)),
    lambda empty: mixing.mix_to_targets(empty, empty.sparkSession.createDataFrame([], LABELS), {"a": 0.5, "b": 0.5}),
    lambda empty: pseudonyms.pseudonymise(empty, b"key"),
    lambda empty: token_counts.count_tokens(empty, _file("piece_bpe_32k.model"), 100),
    queries.encode_corpus,
])
def test_empty_tables_give_no_rows(spark, judge):
    assert judge(spark.createDataFrame([], SCHEMA)).count() == 0


def test_near_duplicates_equal_those_of_all_pairs(spark):
    pick = random.Random(8)
    texts = []
    for _ in range(25):
        words = [f"w{pick.randint(0, 5000)}" for _ in range(pick.randint(5, 120))]
        for _ in range(pick.randint(1, 5)):
            texts.append(" ".join(words))
            words = list(words)
            words[pick.randrange(len(words))] = "changed"
    shingles = [{tuple(w[i : i + 5]) for i in range(max(len(w) - 4, 1))} for w in map(str.split, texts)]
    links = {(a, b) for a, one in enumerate(shingles) for b, two in enumerate(shingles)
             if a != b and len(one & two) >= 0.8 * len(one | two)}
    found = near_duplicates.near_duplicates(_documents(spark, texts)).collect()
    assert {r.doc_id: r.n_links for r in found} == {a: sum(one == a for one, _ in links) for a in range(len(texts))}
    classes = {r.doc_id: r.class_id for r in found}
    assert all(classes[a] == classes[b] for a, b in links)


def test_rows_without_an_id_are_compared_with_nothing(spark):
    rows = [(None, None), (None, ""), (1, None), (2, "a b c d e f")]
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert sorted((r.doc_id or 0, r.class_id or 0) for r in found) == [(0, 0), (0, 0), (1, 1), (2, 2)]
