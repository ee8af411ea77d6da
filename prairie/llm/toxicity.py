"""Toxicity scores from weak supervision.

Many weak voters look for a word stem or a pattern in a text. Labelled rows suggest the
stems. A generative model of the votes of all texts then estimates how often each voter
fires on toxic and on clean texts, and how strongly voters repeat each other; it gives
every text a posterior label. A linear classifier trained on these posteriors scores
the texts.

Defined cases: a null or empty text has no votes and gets the score of such texts;
repeated rows are scored each; without a single toxic label all scores are 0; an empty
table gives no rows. Columns other than the id and the text are never read.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.texts import WordCache, find_words, span_hashes, text_blocks, text_bytes

STEM_LENGTHS = (4, 5, 6)
PUNCTUATION = "!\"#$%&'()*+,-./:;<=>?@[\\]^_`{|}~"
PATTERNS = {
    "masked word": re.compile(r"\w[*#@$%]{2,}\w"),
    "stretched word": re.compile(r"([^\W\d_])\1{3}"),
    "shouted word": re.compile(r"[A-Z]{4,}!"),
}
IN_PLAIN_WORDS = {"stretched word"}  #: the other patterns never fit a word of letters only
MAX_LABELLED = 20_000
MAX_STEMS = 61
MIN_RATING = 10.0  #: a stem without bearing on toxicity passes about once in 100,000 times
MAX_STEPS = 25
CLOSE_ENOUGH = 1e-4
ROUNDS = 5


def stems(word: str) -> set[str]:
    """The lower-case word without punctuation around it, and its first letters."""
    word = word.lower().strip(PUNCTUATION)
    return {word[:n] for n in STEM_LENGTHS if len(word) > n} | ({word} if word else set())


def choose_stems(labelled: DataFrame, limit: int) -> list[str]:
    """Stems that mark toxic texts: at most ``limit``, none the beginning of another.

    ``labelled`` has text and toxic (0 or 1). Each stem is rated by the log-likelihood
    ratio of its texts' labels.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = (Counter(), Counter())
        for batch in batches:
            for text, toxic in zip(batch.column("text").to_pylist(), batch.column("toxic").to_pylist(), strict=True):
                seen[toxic].update({s for word in set((text or "").split()) for s in stems(word)})
        found = list(seen[0].keys() | seen[1].keys())
        columns = [found, [seen[1][s] for s in found], [seen[0][s] for s in found]]
        yield pa.RecordBatch.from_arrays(
            [pa.array(c, t) for c, t in zip(columns, (pa.string(), pa.int64(), pa.int64()), strict=True)],
            names=["stem", "toxic", "clean"],
        )

    totals = labelled.agg(F.sum("toxic"), F.sum(1 - F.col("toxic"))).first()
    n_toxic, n_clean = (int(n or 0) for n in totals)
    if not n_toxic or not n_clean:
        return []
    counts = labelled.mapInArrow(count, "stem string, toxic long, clean long").groupBy("stem")
    counts = counts.agg(F.sum("toxic").alias("t"), F.sum("clean").alias("c")).where("t > 0")
    share = (F.col("t") + F.col("c")) / (n_toxic + n_clean)
    rating = F.col("t") * F.log(F.col("t") / (n_toxic * share))
    rating += F.when(F.col("c") > 0, F.col("c") * F.log(F.col("c") / (n_clean * share))).otherwise(0)
    marked = counts.where(rating >= MIN_RATING).where((F.col("t") + 0.5) / n_toxic > 10 * (F.col("c") + 0.5) / n_clean)
    chosen: list[str] = []
    for row in marked.orderBy(rating.desc(), F.length("stem"), "stem").limit(20 * limit).collect():
        if not any(row.stem.startswith(s) or s.startswith(row.stem) for s in chosen):
            chosen.append(row.stem)
    return chosen[:limit]


def cast_votes(documents: DataFrame, lexicon: list[str]) -> DataFrame:
    """Each document's id and the numbers of the voters that fire on it, in order.

    The last voter fires where no other does.
    """
    silence = len(lexicon) + len(PATTERNS)

    def vote(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        numbers = {stem: i for i, stem in enumerate(lexicon)}
        ballots: dict[tuple[int, ...], int] = {(): 0}

        def ballot(word: str) -> int:
            fired = [numbers[s] for s in stems(word) if s in numbers]
            plain = word.isalpha()
            for i, (name, pattern) in enumerate(PATTERNS.items()):
                if (name in IN_PLAIN_WORDS or not plain) and pattern.search(word):
                    fired.append(len(lexicon) + i)
            return ballots.setdefault(tuple(sorted(fired)), len(ballots))

        cache = WordCache(lambda words: [ballot(word) for word in words])
        for rows, texts in text_blocks(batches):
            if cache.full():
                cache.clear()
            data, offsets = text_bytes(texts)
            words = find_words(data, offsets)
            found = cache.look_up(data, words.starts, words.ends, span_hashes(data, words.starts, words.ends))
            votes: list[set[int]] = [set() for _ in range(len(texts))]
            kinds, hits = list(ballots), np.flatnonzero(found)
            for text, kind in zip(np.searchsorted(words.first, hits, side="right") - 1, found[hits], strict=True):
                votes[text].update(kinds[kind])
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array([sorted(v) or [silence] for v in votes], pa.list_(pa.int32()))],
                names=["doc_id", "votes"],
            )

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(vote, "doc_id long, votes array<int>")


def as_matrix(votes: list[list[int]], width: int) -> np.ndarray:
    """One row per text, 1 where a voter fires."""
    out = np.zeros((len(votes), width))
    counts = [len(v) for v in votes]
    out[np.repeat(np.arange(len(votes)), counts), [j for v in votes for j in v]] = 1
    return out


class LabelModel:
    """How often each voter fires on toxic and on clean texts, and how far voters overlap."""

    def __init__(self, width: int, toxic_share: float):
        self.toxic_share = toxic_share
        self.rates = np.stack([np.full(width, 0.01), np.full(width, 0.1)])
        self.overlap = np.eye(width)

    def posterior(self, votes: np.ndarray) -> np.ndarray:
        """The probability that each row of votes comes from a toxic text.

        A voter that does not fire abstains. Voters that fire together and overlap share
        one voice as far as they do.
        """
        clean, toxic = self.rates
        shared = votes / np.maximum(votes @ self.overlap, 1)
        odds = shared @ np.log(toxic / clean) + np.log(self.toxic_share / (1 - self.toxic_share))
        return 1 / (1 + np.exp(-np.clip(odds, -30, 30)))

    def learn(self, totals: np.ndarray, together: np.ndarray) -> None:
        """Fit to the texts and joint votes expected of each class, clean then toxic."""
        fired = np.diagonal(together, axis1=1, axis2=2)
        self.rates = (fired + 0.05) / (totals[:, None] + 1.0)
        rates = self.rates[1]
        spread = np.sqrt(rates * (1 - rates))
        correlation = (together[1] / (totals[1] + 1.0) - np.outer(rates, rates)) / np.outer(spread, spread)
        np.fill_diagonal(correlation, 1.0)
        self.overlap = np.clip(correlation, 0, 1)
        self.toxic_share = float(np.clip(totals[1] / totals.sum(), 1e-4, 0.5))


def fit_label_model(ballots: DataFrame, width: int, toxic_share: float) -> LabelModel:
    """Expectation maximisation over all texts' votes; known labels stay as they are.

    ``ballots`` has votes, toxic (null where unknown) and n, the number of such texts. What a
    round returns to the driver is 16 pairs of ``width`` x ``width`` tables at most.
    """
    model = LabelModel(width, toxic_share)

    def expect(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals, together = np.zeros(2), np.zeros((2, width, width))
        for batch in batches:
            votes, n = as_matrix(batch.column("votes").to_pylist(), width), batch.column("n").to_numpy()
            toxic = batch.column("toxic").cast(pa.float64()).to_numpy(zero_copy_only=False)
            toxic = np.where(np.isnan(toxic), model.posterior(votes), toxic)
            for side, share in enumerate((n * (1 - toxic), n * toxic)):
                totals[side] += share.sum()
                together[side] += (votes * share[:, None]).T @ votes
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([totals, together.ravel()]).tobytes()]})

    for _ in range(ROUNDS):
        parts = ballots.coalesce(16).mapInArrow(expect, "sums binary").collect()
        sums = np.sum([np.frombuffer(row.sums) for row in parts], axis=0)
        model.learn(sums[:2], sums[2:].reshape(2, width, width))
    return model


def fit_linear(ballots: DataFrame, model: LabelModel) -> np.ndarray:
    """Weights of a logistic regression on the model's posteriors, the constant last.

    ``ballots`` has votes and n. Each step of Newton's method sums over all of them.
    """
    width = len(model.overlap)
    weights, ridge = np.zeros(width + 1), np.full(width + 1, 0.1)
    ridge[-1] = 1e-6

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slope, bend = np.zeros(width + 1), np.zeros((width + 1, width + 1))
        for batch in batches:
            votes, n = as_matrix(batch.column("votes").to_pylist(), width), batch.column("n").to_numpy()
            x = np.hstack([votes, np.ones((len(votes), 1))])
            p = 1 / (1 + np.exp(-np.clip(x @ weights, -30, 30)))
            slope += x.T @ (n * (model.posterior(votes) - p))
            bend += (x * (n * np.maximum(p * (1 - p), 1e-6))[:, None]).T @ x
        yield pa.RecordBatch.from_pydict({"sums": [np.concatenate([slope, bend.ravel()]).tobytes()]})

    for _ in range(MAX_STEPS):
        parts = ballots.select("votes", "n").coalesce(16).mapInArrow(add_up, "sums binary").collect()
        sums = np.sum([np.frombuffer(row.sums) for row in parts], axis=0)
        bend = sums[width + 1 :].reshape(width + 1, width + 1) + np.diag(ridge)
        step = np.linalg.solve(bend, sums[: width + 1] - ridge * weights)
        weights += step * min(1.0, 4 / max(np.abs(step).max(), 1e-9))
        if np.abs(step).max() < CLOSE_ENOUGH:
            break
    return weights


def score_toxicity(documents: DataFrame, labels: DataFrame) -> DataFrame:
    """``doc_id``, ``score`` from 0 to 1 and ``predicted`` (1 from 0.5 on) for every document.

    ``labels`` holds doc_id and toxic (0 or 1) of the rows to learn from. At most 20,000 of
    them, taken by a hash of their id, suggest stems and anchor the label model; the
    classifier learns from the votes of all documents.
    """
    known = labels.select(F.col("doc_id").cast("long").alias("doc_id"), F.col("toxic").cast("int").alias("toxic"))
    known = known.dropna().where("toxic in (0, 1)").groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    known = written(known.orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED), "labels")
    texts = written(documents.select("doc_id", "text").join(F.broadcast(known), "doc_id"), "labelled")
    lexicon = choose_stems(texts.dropDuplicates(["text"]), MAX_STEMS)
    votes = written(cast_votes(documents, lexicon), "votes")
    if not lexicon:
        return votes.select("doc_id", F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))

    width = len(lexicon) + len(PATTERNS) + 1
    ballots = votes.join(F.broadcast(known), "doc_id", "left").groupBy("votes", "toxic").agg(F.count("*").alias("n"))
    ballots = written(ballots, "ballots")
    model = fit_label_model(ballots, width, known.agg(F.avg("toxic")).first()[0])

    weights = fit_linear(ballots, model)
    table = F.array(*(F.lit(float(w)) for w in weights[:-1]))
    total = F.aggregate("votes", F.lit(float(weights[-1])), lambda sum_, voter: sum_ + F.get(table, voter))
    score = 1 / (1 + F.exp(-total))
    return votes.select("doc_id", score.alias("score"), (score >= 0.5).cast("int").alias("predicted"))
