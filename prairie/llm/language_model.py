"""Log-probabilities of whole texts from an online mix of hashed-context bit predictors.

A text is read as lower-case words and one closing token. Frequent words have a binary
code of their own; the others share an escape and are told apart by their exact counts, so
the vocabulary grows with the corpus. Every bit of a code is predicted from several
contexts (none, the last common word, the last word). Each context is hashed to a slot that
counts zeros and ones. A logistic mix combines the predictions, with weights that the bit's
depth in the code selects. A last table then corrects the mix by what followed predictions
like it.

Training runs online in every task: it predicts a block of text, moves the weights against
the errors, then counts the block. Counts add up over tasks, weights are averaged. The
model is then fixed, so that a score depends on the text alone. Its table of contexts has a
set number of slots, whatever the size of the corpus; contexts in one slot share their counts.

Next to it stands a plain word-frequency score from exact counts of all training words. Both
scores treat words without any count as one symbol, so they can be compared. Frequent
words are looked up in the broadcast code table, the others by a join.

Defined cases: a null text is an empty one, which has only its closing token; repeated
rows count and are scored each; without any training text the frequency score is 0 and
every bit costs one bit; an empty table gives no rows; other columns are ignored.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.texts import find_words, mix, ranges, span_hashes, text_blocks, text_bytes

MAX_CODED = 1 << 17
N_COMMON = 32
N_CONTEXTS = 3
SLOT_BITS = 21
N_SLOTS = N_CONTEXTS << SLOT_BITS
FEWEST_TOKENS, TASK_TOKENS = 1 << 19, 1 << 24  #: of a training task: fewer teach no weights, more take long
BLOCK_BYTES = 1 << 18
REFRESH_BLOCKS = 6
CODE_BITS = 31
PRIOR = 0.4
BINS, PER_UNIT = 33, 2  #: of the last correction: log-odds from -8 to 8 in halves
BIN_PRIOR = 20.0  #: outcomes as predicted that each bin starts with
END = np.uint64(0x656E64)  #: stands for the closing token among word hashes
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
ONE_MORE = np.array([1, 1 << 32])  #: a zero counts in the lower half of a slot, a one in the upper half

SCORE_COLUMNS = ["doc_id", "held_out", "n_bytes", "n_tokens", "coded", "coded_novel", "coded_score", "mixed_score", "rare"]
SCORE_TYPES = ["long", "boolean", "long", "long", "long", "long", "double", "double", "array<struct<word: long, n: long>>"]


class Tokens(NamedTuple):
    """Hashes of a block's tokens, and where each text's begin."""

    hashes: np.ndarray
    first: np.ndarray


def read_tokens(texts: pa.Array) -> Tokens:
    """The lower-case words of each text and its closing token."""
    data, offsets = text_bytes(texts)
    data = LOWER[data]
    words = find_words(data, offsets)
    first = words.first + np.arange(len(words.first))
    hashes = np.full(first[-1], END)
    hashes[ranges(first[:-1], np.diff(words.first))] = span_hashes(data, words.starts, words.ends)
    return Tokens(hashes, first)


def count_words(texts: DataFrame) -> DataFrame:
    """How often each token, named by its hash, occurs in all texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            words, n = np.unique(read_tokens(block).hashes, return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words.view(np.int64)), pa.array(n)], names=["word", "n"])

    return texts.mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


class Symbols(NamedTuple):
    """What is coded: code and length of each symbol, and a hash of each of its contexts."""

    codes: np.ndarray
    lengths: np.ndarray
    contexts: np.ndarray


class WordCodes:
    """Prefix codes of the frequent words; the last entry is the escape that all other words share.

    ``words`` are hashes in falling order of their counts ``n``; ``total`` counts all tokens.
    """

    def __init__(self, words: np.ndarray, n: np.ndarray, total: int):
        counts = np.append(n, max(total - int(n.sum()), 1)).astype(np.int64)
        lengths = np.ceil(np.log2(counts.sum() / counts)).astype(np.int64).clip(0, CODE_BITS - 1)
        by_length = np.argsort(lengths, kind="stable")
        widths = 1 << (CODE_BITS - lengths[by_length])
        codes = np.zeros(len(counts), dtype=np.int64)
        codes[by_length] = np.cumsum(widths) - widths
        common = np.arange(len(counts)) < min(N_COMMON, len(n))
        order = np.append(np.argsort(words), len(words)).astype(np.int64)
        self.words, self.counts = words[order[:-1]], counts[order]
        self.codes = (codes[order] | 1 << CODE_BITS).astype(np.uint32)
        self.lengths, self.common = lengths[order].astype(np.uint8), common[order]

    def find(self, hashes: np.ndarray) -> np.ndarray:
        """Each token's entry; words without a code get the escape."""
        place = np.searchsorted(self.words, hashes)
        known = np.append(self.words, np.uint64(0))[place] == hashes
        return np.where(known & (place < len(self.words)), place, len(self.words))


def fold_hash(values: np.ndarray) -> np.ndarray:
    return (mix(values) >> np.uint64(32)).astype(np.uint32)


def symbols_of(tokens: Tokens, codes: WordCodes, entries: np.ndarray) -> Symbols:
    """The tokens' codes and contexts.

    A closing token comes before each text, so that no word sees the text before its own.
    """
    last = np.concatenate([[END], tokens.hashes[:-1]])
    marks = np.where(codes.common[entries] | (tokens.hashes == END), np.arange(1, len(last) + 1), 0)
    latest = np.concatenate([[0], np.maximum.accumulate(marks)[:-1]]) if len(marks) else marks
    common = np.concatenate([[END], tokens.hashes])[latest]
    contexts = [np.zeros(len(last), np.uint32), fold_hash(common), fold_hash(last)]
    return Symbols(codes.codes[entries], codes.lengths[entries], np.stack(contexts))


def bits_of(symbols: Symbols) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Depth by depth: the slots of each context, and the bit, of all symbols that long.

    Symbols must come with the longest first.
    """
    part = np.arange(N_CONTEXTS)[:, None] << SLOT_BITS
    for depth in range(int(symbols.lengths.max(initial=0))):
        n = int(np.count_nonzero(symbols.lengths > depth))
        node = symbols.codes[:n] >> np.uint32(CODE_BITS - depth)
        slots = symbols.contexts[:, :n] ^ (node * np.uint32(0x9E3779B1))
        slots *= np.uint32(0x85EBCA6B)
        slots >>= np.uint32(32 - SLOT_BITS)
        yield depth, slots + part, symbols.codes[:n] >> np.uint32(CODE_BITS - 1 - depth) & np.uint32(1)


def longest_first(symbols: Symbols) -> tuple[np.ndarray, Symbols]:
    order = np.argsort(~symbols.lengths, kind="stable")
    return order, Symbols(symbols.codes[order], symbols.lengths[order], np.take(symbols.contexts, order, axis=1))


def first_weights() -> np.ndarray:
    """The weights of the contexts at each depth, before any training."""
    return np.full((CODE_BITS, N_CONTEXTS), 0.4, dtype=np.float32)


def bin_place(mixed: np.ndarray) -> np.ndarray:
    """Where log-odds lie among the bins, as a fraction."""
    return np.clip(mixed * PER_UNIT + BINS // 2, 0, BINS - 1)


def log_odds(counts: np.ndarray) -> np.ndarray:
    """What each slot says for a 1."""
    zeros, ones = (counts.view(np.int32)[half::2].astype(np.float32) + np.float32(PRIOR) for half in (0, 1))
    return np.log(ones / zeros)


class Learner:
    """Counts and weights of one task, refined block by block.

    Predictions use the counts as they were some blocks ago, and the latest weights.
    """

    def __init__(self):
        self.blocks = 0
        self.counts = np.zeros(N_SLOTS, dtype=np.int64)
        self.opinions = np.zeros(N_SLOTS, dtype=np.float32)
        self.weights = first_weights()
        self.seen = np.zeros(self.weights.shape)
        self.outcomes = np.zeros((CODE_BITS, BINS, 2))

    def learn(self, symbols: Symbols) -> None:
        self.refine(symbols)
        self.blocks += 1
        if self.blocks <= REFRESH_BLOCKS or self.blocks % REFRESH_BLOCKS == 0:
            self.opinions = log_odds(self.counts)

    def refine(self, symbols: Symbols) -> None:
        for depth, slots, bits in bits_of(longest_first(symbols)[1]):
            opinions = np.take(self.opinions, slots)
            weights = self.weights[depth]
            mixed = np.clip(weights @ opinions, -20, 20)
            missed = bits.astype(np.float32) - 1 / (1 + np.exp(-mixed))
            bend = np.einsum("ij,ij->i", opinions, opinions) / 4
            weights += opinions @ missed / (N_CONTEXTS * (bend + 10))
            self.seen[depth] += len(bits)
            np.add.at(self.counts, slots.ravel(), np.tile(ONE_MORE[bits], N_CONTEXTS))
            near = np.rint(bin_place(mixed)).astype(np.int64) * 2 + bits
            self.outcomes[depth] += np.bincount(near, minlength=2 * BINS).reshape(BINS, 2)

    def report(self) -> Iterator[pa.RecordBatch]:
        """Used slots with their counts; then each weight, times its uses, and its uses; then each bin's outcomes."""
        zeros, ones = self.counts.view(np.int32).reshape(-1, 2).T
        used, seen, outcomes = np.flatnonzero(self.counts), self.seen.ravel(), self.outcomes.reshape(-1, 2).T
        weights = N_SLOTS + np.arange(len(seen))
        bins = weights[-1] + 1 + np.arange(outcomes.shape[1])
        parts = [(used, zeros[used], ones[used]), (weights, self.weights.ravel() * seen, seen), (bins, *outcomes)]
        for columns in parts:
            arrays = [pa.array(c.astype(t)) for c, t in zip(columns, (np.int32, np.float64, np.float64), strict=True)]
            yield from pa.Table.from_arrays(arrays, names=["slot", "zeros", "ones"]).to_batches(max_chunksize=1 << 16)


class Model(NamedTuple):
    """Each slot's log-odds of a 1, the weights of the mix, and the log-odds that each bin turned out to have."""

    opinions: np.ndarray
    weights: np.ndarray
    corrections: np.ndarray

    def cost(self, symbols: Symbols) -> np.ndarray:
        """What each symbol costs: minus the natural logarithm of its probability."""
        order, symbols = longest_first(symbols)
        total = np.zeros(len(order))
        for depth, slots, bits in bits_of(symbols):
            mixed = np.clip(self.weights[depth] @ np.take(self.opinions, slots), -20, 20)
            corrected = np.interp(bin_place(mixed), np.arange(BINS), self.corrections[depth])
            final = (mixed + corrected) / 2
            total[: len(bits)] += np.log(1 + np.exp(final * (1 - 2 * bits.astype(np.float32))))
        out = np.empty(len(order))
        out[order] = total
        return out


def corrections(outcomes: np.ndarray) -> np.ndarray:
    """The log-odds of each bin from its zeros and ones; its own middle without any."""
    expected = 1 / (1 + np.exp(-(np.arange(BINS) - BINS // 2) / PER_UNIT))
    zeros, ones = outcomes[..., 0] + BIN_PRIOR * (1 - expected), outcomes[..., 1] + BIN_PRIOR * expected
    return np.log(ones / zeros)


def train(texts: DataFrame, codes: WordCodes, n_tokens: int) -> Model:
    """Learn from all texts, in tasks large enough that their reports stay small beside them."""
    context = texts.sparkSession.sparkContext
    shared = context.broadcast(codes)

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        learner = Learner()
        for _, block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            tokens = read_tokens(block)
            learner.learn(symbols_of(tokens, shared.value, shared.value.find(tokens.hashes)))
        yield from learner.report()

    tasks = max(min(context.defaultParallelism, n_tokens // FEWEST_TOKENS), n_tokens // TASK_TOKENS, 1)
    reports = texts.coalesce(tasks).mapInArrow(learn, "slot int, zeros double, ones double")
    sums = written(reports.groupBy("slot").agg(F.sum("zeros").alias("zeros"), F.sum("ones").alias("ones")), "trained")
    odds = F.log((F.col("ones") + PRIOR) / (F.col("zeros") + PRIOR)).cast("float")
    slots = sums.where(F.col("slot") < N_SLOTS).select("slot", odds.alias("odds")).toArrow()
    opinions = np.zeros(N_SLOTS, np.float32)
    opinions[slots.column("slot").to_numpy()] = slots.column("odds").to_numpy()
    rest = np.zeros((first_weights().size + CODE_BITS * BINS, 2))
    for row in sums.where(F.col("slot") >= N_SLOTS).collect():
        rest[row.slot - N_SLOTS] = row.zeros, row.ones
    weighted, outcomes = np.split(rest, [first_weights().size])
    weights = np.where(weighted[:, 1] > 0, weighted[:, 0] / np.maximum(weighted[:, 1], 1), first_weights().ravel())
    return Model(opinions, weights.reshape(first_weights().shape).astype(np.float32), corrections(outcomes.reshape(CODE_BITS, BINS, 2)))


def count_in_texts(texts: np.ndarray, words: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """How often each word occurs in each text: text, word and number, in the order of texts."""
    order = np.lexsort((words, texts))
    texts, words = texts[order], words[order]
    new = np.flatnonzero(np.append(True, (texts[1:] != texts[:-1]) | (words[1:] != words[:-1]))[: len(order)])
    return texts[new], words[new], np.diff(np.append(new, len(order)))


def score_texts(documents: DataFrame, held_out: Column) -> DataFrame:
    """Log10 probability of every text, under the mix and under plain word frequencies.

    Learns from the rows where ``held_out`` is not true. Returns doc_id, held_out, n_tokens,
    n_known (tokens that occur in training texts), n_novel (tokens that occur in no other
    training text), train_tokens, base_score (frequencies), score (the mix) and bits_per_byte
    (the mix's total bits over the text's bytes).
    """
    held_out = F.coalesce(held_out, F.lit(False))
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), held_out.alias("held_out"), "text")
    training = chosen.where(~F.col("held_out")).select("text")
    counts = written(count_words(training), "word-counts")
    n_tokens, n_distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    # Words seen once have no code: how often they turn up teaches how often new words will.
    frequent = counts.where("n > 1").orderBy(F.desc("n"), "word").limit(MAX_CODED).toArrow()
    words = frequent.column("word").to_numpy().view(np.uint64)
    codes = WordCodes(words, frequent.column("n").to_numpy(), n_tokens)
    model = train(training, codes, n_tokens)
    shared = documents.sparkSession.sparkContext.broadcast((codes, model))
    floor = n_tokens + 0.5 * (n_distinct + 1)
    rare_floor = floor - float((codes.counts[:-1] + 0.5).sum())  # the same for the words behind the escape

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        codes, model = shared.value
        base = np.append(np.log10((codes.counts[:-1] + 0.5) / floor), 0)
        for rows, block in text_blocks(batches, max_bytes=BLOCK_BYTES):
            tokens = read_tokens(block)
            sizes = np.diff(tokens.first)
            text = np.repeat(np.arange(len(block)), sizes)
            entries = codes.find(tokens.hashes)
            rare = np.flatnonzero(entries == len(codes.words))
            cost = model.cost(symbols_of(tokens, codes, entries))
            learned = ~rows.column("held_out").to_numpy(zero_copy_only=False)[text]
            own = np.flatnonzero(learned & (codes.counts[entries] <= sizes[text]) & (entries < len(codes.words)))
            texts, words, n = count_in_texts(text[own], entries[own])
            novel = np.bincount(texts, n * (n == codes.counts[words]), len(block)).astype(np.int64)
            texts, words, n = count_in_texts(text[rare], tokens.hashes[rare])
            fields = [words.view(np.int64), n]
            lists = pa.StructArray.from_arrays([pa.array(f, pa.int64()) for f in fields], names=["word", "n"])
            bounds = np.searchsorted(texts, np.arange(len(block) + 1)).astype(np.int32)
            columns = [
                rows.column("doc_id"),
                rows.column("held_out"),
                pc.binary_length(block).cast(pa.int64()),
                pa.array(sizes),
                pa.array(sizes - np.bincount(text[rare], minlength=len(block))),
                pa.array(novel),
                pa.array(np.bincount(text, base[entries], len(block))),
                pa.array(np.bincount(text, cost, len(block)) / -np.log(10)),
                pa.ListArray.from_arrays(pa.array(bounds), lists),
            ]
            yield pa.RecordBatch.from_arrays(columns, names=SCORE_COLUMNS)

    schema = ", ".join(map(" ".join, zip(SCORE_COLUMNS, SCORE_TYPES, strict=True)))
    scored = chosen.mapInArrow(score, schema).withColumn("row", F.monotonically_increasing_id())
    scored = written(scored, "text-scores")
    rare = scored.select("row", "held_out", F.inline("rare")).withColumnRenamed("n", "times")
    n = F.coalesce("n", F.lit(0))
    elsewhere = n - F.when(F.col("held_out"), 0).otherwise(F.col("times"))
    rare = rare.join(counts, "word", "left").groupBy("row").agg(
        F.sum("times").alias("n_rare"),
        F.sum(F.col("times") * F.log10(n + 0.5)).alias("rare_counts"),
        F.sum(F.when(n > 0, F.col("times"))).alias("rare_known"),
        F.sum(F.when(elsewhere == 0, F.col("times"))).alias("rare_novel"),
    )
    found = scored.join(rare, "row", "left").fillna(0, ["n_rare", "rare_counts", "rare_known", "rare_novel"])
    score = F.col("mixed_score") + F.col("rare_counts") - F.col("n_rare") * F.log10(F.lit(rare_floor))
    return found.select(
        "doc_id",
        "held_out",
        "n_tokens",
        (F.col("coded") + F.col("rare_known")).alias("n_known"),
        (F.col("coded_novel") + F.col("rare_novel")).alias("n_novel"),
        F.lit(n_tokens).cast("long").alias("train_tokens"),
        (F.col("coded_score") + F.col("rare_counts") - F.col("n_rare") * F.log10(F.lit(floor))).alias("base_score"),
        score.alias("score"),
        F.try_divide(-score / F.log10(F.lit(2.0)), "n_bytes").alias("bits_per_byte"),
    )
