"""Mixing a corpus to target domain weights when documents only partly belong to a domain.

A classifier trained on labelled rows gives every document a probability for each domain, by
its bytes and by words that mark a domain.
Document rates, the expected number of copies, start equal and are then fitted by projected
gradient descent, so that the expected tokens of each domain come as near to their targets,
in the sense of least squares, as the bounds on the rates allow. Each step sums over all
documents in Spark; only a few numbers per domain reach the driver.

Defined cases: a null or empty text has no tokens and does not sway the fit; repeated rows
count and are drawn each; a domain without labelled rows gets no documents; an empty table
gives no rows; columns besides the id and the text are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.texts import find_words, span_hashes, text_blocks, text_bytes

MAX_LABELLED = 10_000
MAX_STEPS = 60
CLOSE_ENOUGH = 1e-4
LEAST_GAIN = 1e-5
COPIES = "copies_drawn"
MAX_MARKS = 256
MIN_RATING = 10.0  #: a word without bearing on the domain hardly ever passes
#: ASCII letters in lower case, other ASCII characters but digits as spaces.
PLAIN = np.array([ord(chr(i).lower() if chr(i).isalnum() else " ") for i in range(128)] + list(range(128, 256)), np.uint8)


def byte_profile(texts: pa.Array) -> np.ndarray:
    """Square roots of the shares of each byte value in each text, and a constant."""
    data, offsets = text_bytes(texts)
    profile = np.ones((len(texts), 257))
    for i, (a, b) in enumerate(zip(offsets[:-1], offsets[1:], strict=True)):
        profile[i, :256] = np.sqrt(np.bincount(data[a:b], minlength=256) / max(b - a, 1))
    return profile


def plain_words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the lower-case words without punctuation, and the text of each."""
    data, offsets = text_bytes(texts)
    data = PLAIN[data]
    words = find_words(data, offsets)
    return span_hashes(data, words.starts, words.ends), np.repeat(np.arange(len(texts)), np.diff(words.first))


def features(texts: pa.Array, marks: np.ndarray) -> np.ndarray:
    """The byte profile of each text, and 1 for each of the sorted ``marks`` among its words."""
    found = np.zeros((len(texts), len(marks)))
    if len(marks):
        hashes, text = plain_words(texts)
        place = np.searchsorted(marks, hashes).clip(max=len(marks) - 1)
        hits = marks[place] == hashes
        found[text[hits], place[hits]] = 1
    return np.hstack([found, byte_profile(texts)])


def choose_marks(labelled: DataFrame) -> np.ndarray:
    """Sorted hashes of the words whose texts' domains differ most from those of all texts."""

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            hashes, text = plain_words(texts)
            columns = [rows.column("domain").take(pa.array(text)), pa.array(hashes.view(np.int64)), pa.array(text)]
            once = pa.Table.from_arrays(columns, names=["domain", "word", "text"]).group_by(["domain", "word", "text"])
            yield from once.aggregate([]).select(["domain", "word"]).to_batches()

    sizes = {row.domain: row["count"] for row in labelled.groupBy("domain").count().collect()}
    if len(sizes) < 2:
        return np.zeros(0, np.uint64)
    words = labelled.select("text", "domain").mapInArrow(split, "domain string, word long")
    counts = words.groupBy("word").pivot("domain", list(sizes)).count().na.fill(0)
    total = sum((F.col(f"`{name}`") for name in sizes), F.lit(0))
    rating = F.lit(0.0)
    for name, n in sizes.items():
        own = F.col(f"`{name}`")
        rating += F.when(own > 0, own * F.log(own / (total * (n / sum(sizes.values()))))).otherwise(0)
    rated = counts.select("word", rating.alias("rating")).where(F.col("rating") >= MIN_RATING)
    best = rated.orderBy(F.desc("rating"), "word").limit(MAX_MARKS).collect()
    return np.sort(np.array([row.word for row in best], dtype=np.int64).view(np.uint64))


def softmax(scores: np.ndarray) -> np.ndarray:
    powers = np.exp(scores - scores.max(axis=1, keepdims=True))
    return powers / powers.sum(axis=1, keepdims=True)


def fit_classifier(labelled: DataFrame, domains: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Marking words and softmax regression weights from ``MAX_LABELLED`` rows of text and domain at most."""
    marks = choose_marks(labelled)

    def profile(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            found = features(texts, marks).astype(np.float32)
            yield pa.RecordBatch.from_arrays(
                [rows.column("domain"), pa.array([x.tobytes() for x in found], pa.binary())], names=["domain", "profile"]
            )

    rows = labelled.select("text", "domain").mapInArrow(profile, "domain string, profile binary").collect()
    weights = np.zeros((len(marks) + 257, len(domains)))
    weights[-1] = -50.0
    if not rows:
        return marks, weights
    x = np.stack([np.frombuffer(row.profile, dtype=np.float32) for row in rows]).astype(float)
    y = np.array([[row.domain == name for name in domains] for row in rows], dtype=float)
    present = y.any(axis=0)
    weights[-1, present] = 0.0
    momentum, pace = np.zeros_like(weights), min(2.0, 2 / np.linalg.eigvalsh(x.T @ x / len(x))[-1])
    for _ in range(400):
        slope = x.T @ (y - softmax(x @ weights)) / len(x)
        slope[:, ~present] = 0
        momentum = 0.9 * momentum + slope
        weights += pace * momentum
    return marks, weights


def domain_posteriors(documents: DataFrame, marks: np.ndarray, weights: np.ndarray) -> DataFrame:
    """Each document's words and its probability of belonging to each domain."""

    def predict(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            posteriors = softmax(features(texts, marks) @ weights)
            lists = pa.ListArray.from_arrays(
                np.arange(len(texts) + 1, dtype=np.int32) * weights.shape[1], pa.array(posteriors.ravel())
            )
            n_tokens = pa.array(np.diff(find_words(*text_bytes(texts)).first), pa.int64())
            yield pa.RecordBatch.from_arrays([rows.column("doc_id"), n_tokens, lists], names=["doc_id", "n_tokens", "domains"])

    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    return chosen.mapInArrow(predict, "doc_id long, n_tokens long, domains array<double>")


class Rates:
    """Document rates: equal ones, then moved along each step and put back within bounds.

    A step has one number per domain, the slope of the misfit. A document's rate follows from
    the steps and its domains alone, so that no pass has to write the rates.
    """

    def __init__(self, start: float, least: float, most: float):
        self.start, self.least, self.most = start, least, most
        self.steps: list[np.ndarray] = []

    def of(self, domains: np.ndarray, steps: list[np.ndarray] | None = None) -> np.ndarray:
        rates = np.full(len(domains), self.start)
        for step in self.steps if steps is None else steps:
            rates = np.clip(rates - domains @ step, self.least, self.most)
        return rates


def _columns(batch: pa.RecordBatch, width: int) -> tuple[np.ndarray, np.ndarray]:
    return batch.column("domains").flatten().to_numpy().reshape(-1, width), batch.column("n_tokens").to_numpy()


def fit_rates(members: DataFrame, targets: np.ndarray, epochs: float, least: float, most: float) -> Rates:
    """Projected gradient descent on the squares of what the domains' tokens miss their targets by.

    A step's length comes from how much the last one changed the slope. One that makes the
    misfit worse is taken back and shortened.
    """
    width, rates, steps = len(targets), Rates(epochs, least, most), []
    best, length, slope = np.inf, 1.0, np.zeros(len(targets))

    def add_up(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = np.zeros(2 + width)
        for batch in batches:
            domains, n_tokens = _columns(batch, width)
            found = rates.of(domains, steps)
            moved = found - rates.of(domains, steps[:-1])
            sums += np.concatenate([[n_tokens.sum(), n_tokens @ moved**2], (n_tokens * found) @ domains])
        yield pa.RecordBatch.from_pydict({"sums": [sums.tobytes()]})

    for _ in range(MAX_STEPS):
        parts = members.coalesce(64).mapInArrow(add_up, "sums binary").collect()
        sums = sum((np.frombuffer(row.sums) for row in parts), np.zeros(2 + width))
        if not sums[0]:
            break
        excess = sums[2:] / sums[0] - epochs * targets
        misfit = excess @ excess
        if misfit < best:
            if steps:
                length = sums[1] / sums[0] / max((excess - slope) @ (excess - slope), 1e-30)
            settled = np.abs(excess).max() < CLOSE_ENOUGH or best - misfit < LEAST_GAIN * misfit
            best, slope, rates.steps = misfit, excess, steps
            if settled:
                break
        else:
            length /= 4
            if length < 0.25:  # a step of length 1 never makes it worse
                break
        steps = [*rates.steps, length * slope]
    return rates


def mix_to_targets(
    documents: DataFrame,
    labelled: DataFrame,
    targets: dict[str, float],
    epochs: float = 1.0,
    least_rate: float = 0.0,
    most_rate: float = 4.0,
) -> DataFrame:
    """``doc_id``, ``n_tokens``, ``domains`` (probabilities in the order of ``targets``), ``rate``
    and ``copies`` for every document.

    ``labelled`` has doc_id and domain. ``epochs`` is the size of the mix in multiples of the
    corpus. A document gets its rate's whole part in copies, and one more with the probability
    of the rest, decided by a hash of its id.
    """
    names = list(targets)
    weights = np.array([targets[name] for name in names], dtype=float)
    known = labelled.select(F.col("doc_id").cast("long").alias("doc_id"), "domain").where(F.col("domain").isin(names))
    known = known.dropDuplicates(["doc_id"]).orderBy(F.xxhash64("doc_id"), "doc_id").limit(MAX_LABELLED)
    examples = documents.select("doc_id", "text").join(F.broadcast(written(known, "labels")), "doc_id")
    members = written(domain_posteriors(documents, *fit_classifier(examples, names)), "domains")
    rates = fit_rates(members, weights / weights.sum(), epochs, least_rate, most_rate)

    def rate(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = rates.of(_columns(batch, len(names))[0])
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found)], names=[*batch.schema.names, "rate"])

    rated = members.mapInArrow(rate, "doc_id long, n_tokens long, domains array<double>, rate double")
    draw = F.pmod(F.xxhash64("doc_id"), F.lit(1_000_003)) / 1_000_003
    return rated.withColumn("copies", (F.floor("rate") + (draw < F.col("rate") % 1).cast("int")).cast("int"))


def draw_copies(documents: DataFrame, mix: DataFrame) -> DataFrame:
    """The documents, each as often as the mix says."""
    copies = mix.groupBy("doc_id").agg(F.max("copies").alias(COPIES))
    drawn = documents.join(copies, "doc_id").where(F.col(COPIES) > 0)
    repeated = drawn.withColumn(COPIES, F.explode(F.array_repeat(F.lit(0), F.col(COPIES))))
    return repeated.select(*(F.col(f"`{name}`") for name in documents.columns))
