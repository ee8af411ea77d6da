"""Near-duplicate documents: an n-gram Jaccard join with Bayesian pruning.

Texts are compared as sets of five-word shingles, held as 64-bit hashes. MinHash bands
bring similar texts into families. Within a family, pairs are compared a few MinHash
values at a time and dropped once it is improbable that they reach the threshold; the
rest is verified on the whole sets. Equal texts stand for one. A large family is compared
block by block, each pair of blocks in a task of its own, and only counts and class
representatives leave a task, never pairs.

Defined cases: texts under five words are one shingle; a null text or one without words
is like no other; repeated ids count as copies of each other if their texts are equal, and
one id must not stand for different texts (number the rows first where it may); a row without
an id is compared with nothing and has a class only if it has copies; an empty table gives no
rows; columns besides the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import groupby
from math import comb

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.operators.components import components
from prairie.sources.storage import written
from prairie.llm.texts import find_words, mix, shingle_hashes, span_hashes, text_blocks, text_bytes

SHINGLE_WORDS = 5
THRESHOLD = 0.8
BANDS, ROWS = 40, 7  #: a pair at the threshold shares no band once in 12,000 times
STEP = 28
TOLERANCE = 1e-4
BLOCK_TEXTS = 256
FACTORS = np.random.default_rng(5).integers(1, 1 << 31, BANDS * ROWS, dtype=np.uint32)[:, None] * np.uint32(2) + np.uint32(1)


def shingle_sets(texts: pa.Array) -> list[np.ndarray]:
    """The distinct shingle hashes of each text."""
    data, offsets = text_bytes(texts)
    words = find_words(data, offsets)
    hashes, first = shingle_hashes(span_hashes(data, words.starts, words.ends), words.first, SHINGLE_WORDS)
    return [np.unique(hashes[a:b]) for a, b in zip(first[:-1], first[1:], strict=True)]


def min_hashes(shingles: np.ndarray) -> np.ndarray:
    """The smallest value of a non-empty set under each hash function."""
    high = (shingles >> np.uint64(32)).astype(np.uint32)
    parts = [(FACTORS * high[i : i + 1024]).min(axis=1) for i in range(0, len(high), 1024)]
    return parts[0] if len(parts) == 1 else np.min(parts, axis=0)


def band_keys(signatures: np.ndarray) -> np.ndarray:
    """One 64-bit key per text and band."""
    rows = signatures.reshape(len(signatures), BANDS, ROWS).astype(np.uint64)
    keys = np.arange(1, BANDS + 1, dtype=np.uint64)[None, :].repeat(len(rows), axis=0)
    for i in range(ROWS):
        keys = mix(keys + rows[:, :, i])
    return keys.view(np.int64)


@lru_cache
def least_matches(compared: int, threshold: float) -> int:
    """How many of ``compared`` values must agree for a pair to stay.

    With no prior knowledge of a pair's similarity, the probability that it reaches the
    threshold after m agreements is that of at most m successes in one more trial.
    """
    total = 0.0
    for m in range(compared + 1):
        total += comb(compared + 1, m) * threshold**m * (1 - threshold) ** (compared + 1 - m)
        if total >= TOLERANCE:
            return m
    return compared


def similar_pairs(
    sets: list[np.ndarray], left: np.ndarray, right: np.ndarray, threshold: float
) -> Iterator[tuple[int, np.ndarray]]:
    """For each text of ``left``, the later texts of ``right`` with Jaccard similarity in reach."""
    signatures = np.stack([min_hashes(s) for s in sets])
    _, codes = np.unique(np.concatenate(sets), return_inverse=True)
    sizes = np.array([len(s) for s in sets])
    starts = np.cumsum(sizes) - sizes
    for a in left:
        others = right[right > a] if left is right else right
        agreed = np.zeros(len(others), dtype=np.int64)
        for i in range(0, BANDS * ROWS, STEP):
            agreed += (signatures[others, i : i + STEP] == signatures[a, i : i + STEP]).sum(axis=1)
            stay = agreed >= least_matches(i + STEP, threshold)
            others, agreed = others[stay], agreed[stay]
        if len(others):
            own = np.zeros(codes.max() + 1, dtype=bool)
            own[codes[starts[a] : starts[a] + sizes[a]]] = True
            shared = np.array([np.count_nonzero(own[codes[starts[b] : starts[b] + sizes[b]]]) for b in others])
            others = others[shared >= threshold * (sizes[a] + sizes[others] - shared) - 1e-9]
            if len(others):
                yield a, others


def sign_texts(documents: DataFrame) -> DataFrame:
    """Each document's id, a key equal for equal texts, and its band keys."""

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_blocks(batches):
            sets, ids = shingle_sets(texts), rows.column("doc_id").to_pylist()
            filled = np.array([len(s) > 0 for s in sets], dtype=bool)
            signatures = [min_hashes(s) for s in sets if len(s)]
            keys = iter(band_keys(np.stack(signatures)).tolist() if signatures else [])
            copies = [
                hashlib.blake2b(text.encode() if full else b"\0" + str(i).encode(), digest_size=16).digest()
                for text, full, i in zip(texts.to_pylist(), filled, ids, strict=True)
            ]
            bands = pa.array([next(keys) if full else [] for full in filled], pa.list_(pa.int64()))
            yield pa.RecordBatch.from_arrays(
                [rows.column("doc_id"), pa.array(copies, pa.binary()), bands], names=["doc_id", "copy", "bands"]
            )

    return documents.mapInArrow(sign, "doc_id long, copy binary, bands array<long>")


def find_links(blocks: DataFrame, threshold: float) -> DataFrame:
    """Compare the texts of each pair of blocks.

    ``blocks`` has family, low, high (the two blocks), block (the text's own), node, copies
    and text. Returns for each linked text the number of documents it is linked to there,
    and the smallest text that it is connected with.
    """

    def compare(group: list[tuple]) -> Iterator[tuple[int, int, int]]:
        _, low, high, block, nodes, copies, texts = zip(*group, strict=True)
        block = np.array(block)
        left = np.flatnonzero(block == low[0])
        right = left if low[0] == high[0] else np.flatnonzero(block == high[0])
        if not len(left) or not len(right):
            return
        links, root = np.zeros(len(nodes), dtype=np.int64), list(range(len(nodes)))

        def top(i: int) -> int:
            while root[i] != i:
                root[i] = i = root[root[i]]
            return i

        copies = np.array(copies)
        for a, others in similar_pairs(shingle_sets(pa.array(texts, pa.string())), left, right, threshold):
            links[a] += copies[others].sum()
            links[others] += copies[a]
            for b in others.tolist():
                one, two = sorted((top(int(a)), top(b)), key=nodes.__getitem__)
                root[two] = one
        yield from ((nodes[i], int(links[i]), nodes[top(i)]) for i in np.flatnonzero(links).tolist())

    def run(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            row
            for batch in batches
            for part, _ in text_blocks([batch])
            for row in zip(*(column.to_pylist() for column in part.columns), strict=True)
        )
        for _, group in groupby(rows, key=lambda row: row[:3]):
            found = list(compare(list(group)))
            if found:
                columns = [pa.array(c, pa.int64()) for c in zip(*found, strict=True)]
                yield pa.RecordBatch.from_arrays(columns, names=["node", "n_links", "key"])

    ordered = blocks.repartition("family", "low", "high").sortWithinPartitions("family", "low", "high")
    return ordered.mapInArrow(run, "node long, n_links long, key long")


def near_duplicates(documents: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """``doc_id``, ``class_id`` and ``n_links`` for every document.

    Documents with Jaccard similarity ``threshold`` or more have the same class, whose id is
    its smallest document's; ``n_links`` counts the other documents that similar to this one,
    copies included. Families that no band brings together are not compared.
    """
    chosen = documents.select(F.col("doc_id").cast("long").alias("doc_id"), "text")
    signed = written(sign_texts(chosen), "signatures")
    copies = signed.groupBy("copy").agg(F.min("doc_id").alias("node"), F.count("*").alias("copies"))
    copies = written(copies, "copies")

    single = signed.join(copies, (signed.doc_id == copies.node) & (signed.copy == copies.copy), "left_semi")
    banded = single.select(F.col("doc_id").alias("node"), F.explode("bands").alias("key"))
    shared = banded.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    family = components(written(banded.join(shared, "key"), "members")).withColumnRenamed("label", "family")

    n_blocks = F.ceil(F.col("n") / BLOCK_TEXTS).cast("int")
    sizes = family.groupBy("family").agg(F.count("*").alias("n")).select("family", n_blocks.alias("n_blocks"))
    placed = family.join(sizes, "family").join(copies.select("node", "copies"), "node")
    placed = placed.withColumn("block", F.pmod(F.xxhash64("node"), "n_blocks").cast("int"))
    texts = placed.join(chosen.withColumnRenamed("doc_id", "node").dropDuplicates(["node"]), "node")
    other = F.explode(F.sequence(F.lit(0), F.col("n_blocks") - 1)).alias("other")
    low, high = F.least("block", "other").alias("low"), F.greatest("block", "other").alias("high")
    blocks = texts.select("*", other).select("family", low, high, "block", "node", "copies", "text")
    links = written(find_links(blocks, threshold), "links")

    classes = components(links.select("node", "key")).withColumnRenamed("label", "class_id")
    totals = links.groupBy("node").agg(F.sum("n_links").alias("n_links")).join(classes, "node")
    known = copies.join(totals, "node", "left").select(
        "copy",
        F.coalesce("class_id", "node").alias("class_id"),
        (F.coalesce("n_links", F.lit(0)) + F.col("copies") - 1).alias("n_links"),
    )
    return signed.select("doc_id", "copy").join(known, "copy").select("doc_id", "class_id", "n_links")
