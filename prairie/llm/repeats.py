"""Removal of long passages that occur more than once anywhere in a corpus.

Every string of ``SPAN`` bytes is judged, at every byte. Only one in about eighty needs
to be moved for that. The least hash among the short grams of a string, its anchor, depends
on nothing but the string, so equal strings have equal anchors. Neighbouring strings with
the same anchor form a run:

1. Runs that occur twice as a whole hold repeated strings only.
2. Runs that share nothing but their anchor may still have some strings in common. One
   copy of each goes to the task of its anchor, where deep-shallow sorting of what lies on
   both sides of the anchor shows how far they agree.
3. Where more than ``CROWD`` different runs share an anchor, as at the edges of a passage
   that many texts quote, the group is split: each run is cut into parts by how far before
   the anchor a string starts, and parts meet only if they agree on what all such strings
   have in common. Equal parts are repeated as a whole, small groups are sorted as before,
   and those still crowded are cut again, down to single strings. No group is gathered that
   grows with the corpus.
4. Each text learns which of its runs are repeated, in whole or in part, and loses those bytes.

Defined cases: a null text is read as an empty one; texts under ``SPAN`` bytes lose nothing;
repeated rows are copies of each other, whatever their ids; an empty table gives no rows;
columns besides the id and the text are ignored.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.sources.storage import written
from prairie.llm.string_order import common_length, sorted_numbers
from prairie.llm.texts import mix, ranges, span_hashes, text_blocks, text_bytes

SPAN = 200
GRAM = 50
CROWD = 64
PART_WIDTHS = (16, 1)  #: places at which the strings of a part may start
PIECE_SCHEMA = "text_id long, anchor long, whole long, base long, at long, piece binary, crowded boolean"
SPLIT_SCHEMA = "text_id long, whole long, base long, at long, piece binary, key long, content long"
PART_SCHEMA = "text_id long, whole long, first long, last long"
RESULT_SCHEMA = "doc_id long, n_bytes long, n_removed long, n_spans long, kept_sha256 string"


class Runs(NamedTuple):
    """Strings with one anchor: where the first, the last and the anchor start, hashes, their text."""

    first: np.ndarray
    last: np.ndarray
    at: np.ndarray
    anchor: np.ndarray
    whole: np.ndarray
    text: np.ndarray


def find_runs(data: np.ndarray, offsets: np.ndarray) -> Runs:
    """All runs of a block of texts; every string of ``SPAN`` bytes is in exactly one."""
    counts = np.maximum(np.diff(offsets) - SPAN + 1, 0)
    starts = ranges(offsets[:-1], counts)
    if not len(starts):
        none = np.zeros(0, dtype=np.int64)
        return Runs(none, none, none, none.view(np.uint64), none.view(np.uint64), none)
    at = np.arange(len(data) - GRAM + 1)
    grams = span_hashes(data, at, at + GRAM)
    least = (grams >> np.uint64(32) << np.uint64(32)) | at.astype(np.uint64)  # the first of equals wins
    reach, wanted = 1, SPAN - GRAM + 1
    while reach < wanted:
        step = min(reach, wanted - reach)
        least = np.minimum(least[:-step], least[step:])
        reach += step
    anchors = (least[starts] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    begins = np.flatnonzero(np.concatenate([[True], anchors[1:] != anchors[:-1]]))
    first, last = starts[begins], starts[np.concatenate([begins[1:], [len(starts)]]) - 1]
    text = np.searchsorted(offsets, first, side="right") - 1
    return Runs(first, last, anchors[begins], grams[anchors[begins]], span_hashes(data, first, last + SPAN), text)


def _within(text: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Hashes that differ between the texts of a block."""
    return mix(hashes ^ mix(text.astype(np.uint64) + np.uint64(1)))


def _listed(column: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """The elements of a column of lists, and the row of each."""
    lengths = np.nan_to_num(pc.list_value_length(column).to_numpy(zero_copy_only=False)).astype(np.int64)
    return column.flatten(), np.repeat(np.arange(len(column)), lengths)


def _hashes(column: pa.Array) -> np.ndarray:
    return column.to_numpy(zero_copy_only=False).astype(np.int64).view(np.uint64)


def _places(runs: Runs, text: np.ndarray, wholes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each wanted run that is there, its number in the list and in ``runs``."""
    code, wanted = _within(runs.text, runs.whole), _within(text, wholes)
    if not len(code):
        return np.zeros(0, dtype=np.int64), np.zeros(0, dtype=np.int64)
    order = np.argsort(code, kind="stable")
    place = order[np.minimum(np.searchsorted(code[order], wanted), len(code) - 1)]
    there = np.flatnonzero(code[place] == wanted)
    return there, place[there]


def _batch(**columns: np.ndarray | pa.Array) -> pa.RecordBatch:
    signed = {k: v.view(np.int64) if isinstance(v, np.ndarray) else v for k, v in columns.items()}
    return pa.RecordBatch.from_pydict(signed)


def list_runs(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The different runs of each text, with their number."""
    for rows, texts in text_blocks(batches):
        runs = find_runs(*text_bytes(texts))
        _, example, n = np.unique(_within(runs.text, runs.whole), return_index=True, return_counts=True)
        text_ids = rows.column("text_id").to_numpy()[runs.text[example]]
        yield _batch(text_id=text_ids, anchor=runs.anchor[example], whole=runs.whole[example], n=n)


def list_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of the runs named in ``doubts``, and where their anchor lies in them.

    A run that occurs twice is a witness: its strings are repeated anyway, so it has no
    text to report to.
    """
    for rows, texts in text_blocks(batches):
        data, offsets = text_bytes(texts)
        runs = find_runs(data, offsets)
        doubts, text = _listed(rows.column("doubts"))
        there, place = _places(runs, text, _hashes(doubts.field("whole")))
        raw = data.tobytes()
        spans = zip(runs.first[place].tolist(), (runs.last[place] + SPAN).tolist(), strict=True)
        lone = doubts.field("lone").take(pa.array(there))
        yield _batch(
            text_id=pc.if_else(lone, rows.column("text_id").take(pa.array(text[there])), pa.scalar(None, pa.int64())),
            anchor=runs.anchor[place],
            whole=runs.whole[place],
            base=np.zeros(len(place), dtype=np.int64),
            at=runs.at[place] - runs.first[place],
            piece=pa.array([raw[a:b] for a, b in spans], pa.binary()),
            crowded=doubts.field("crowded").take(pa.array(there)),
        )


def _ranked(groups: list[list[bytes]]) -> tuple[np.ndarray, np.ndarray]:
    """Each string's rank, group after group, and what each rank shares with the one before."""
    ranks, shared, done = [], [], 0
    for strings in groups:
        order = sorted_numbers(strings)
        rank = np.empty(len(order), dtype=np.int64)
        rank[order] = np.arange(done, done + len(order))
        ranks.append(rank)
        shared.append(-1)
        shared += [common_length(strings[a], strings[b]) for a, b in zip(order[:-1], order[1:], strict=True)]
        done += len(order)
    return np.concatenate(ranks), np.array(shared, dtype=np.int64)


def compare_pieces(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The strings that pieces with one anchor have in common, as stretches of their runs.

    The pieces are sorted by what follows the start of the anchor and by what comes before
    it, read backwards. Two of them share a string if they are alike far enough both ways.
    """
    for batch in batches:
        for begin in range(0, batch.num_rows, 1000):
            pieces, group = _listed(batch.column("pieces").slice(begin, 1000))
            raw, at = pieces.field("piece").to_pylist(), pieces.field("at").to_numpy()
            edges = np.flatnonzero(np.diff(group, prepend=-1)).tolist() + [len(raw)]
            groups = [range(a, b) for a, b in zip(edges[:-1], edges[1:], strict=True)]
            after, after_shared = _ranked([[raw[i][at[i] + GRAM :] for i in g] for g in groups])
            before, before_shared = _ranked([[raw[i][: at[i]][::-1] for i in g] for g in groups])
            least = at - np.array([len(piece) - SPAN for piece in raw])
            common = np.zeros((len(raw), SPAN - GRAM + 3), dtype=np.int8)
            for back in range(SPAN - GRAM + 1):  # strings that start so far before the anchor
                here = np.flatnonzero((least <= back) & (back <= at))
                left = np.cumsum(before_shared < back)[before[here]]
                right = np.cumsum(after_shared < SPAN - GRAM - back)[after[here]]
                _, which, n = np.unique(left * (len(raw) + 1) + right, return_inverse=True, return_counts=True)
                common[here, at[here] - back + 1] = n[which] > 1
            common[pc.is_null(pieces.field("text_id")).to_numpy(zero_copy_only=False)] = 0
            change = np.diff(common, axis=1)
            piece, first = np.nonzero(change == 1)
            last = np.nonzero(change == -1)[1] - 1
            chosen = pa.array(piece)
            base = pieces.field("base").to_numpy()[piece]
            yield _batch(
                text_id=pieces.field("text_id").take(chosen), whole=pieces.field("whole").take(chosen), first=first + base, last=last + base
            )


def split_pieces(width: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Cut pieces into parts whose strings start at ``width`` neighbouring places before the anchor.

    ``key`` hashes what all strings that start there have in common, ``content`` the part itself.
    """

    def split(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, pieces in text_blocks(batches, "piece"):
            data, offsets = text_bytes(pieces)
            at, base = rows.column("at").to_numpy(), rows.column("base").to_numpy()
            least = at - (np.diff(offsets) - SPAN)
            counts = at // width - least // width + 1
            piece, part = np.repeat(np.arange(len(at)), counts), ranges(least // width, counts)
            near, far = part * width, np.minimum(part * width + width - 1, SPAN - GRAM)
            most, anchor = np.minimum(far, at[piece]), offsets[piece] + at[piece]
            starts, ends = anchor - most, anchor - np.maximum(near, least[piece]) + SPAN
            raw, chosen = data.tobytes(), pa.array(piece)
            place = mix(part.astype(np.uint64) + np.uint64(1))
            yield _batch(
                text_id=rows.column("text_id").take(chosen),
                whole=rows.column("whole").take(chosen),
                base=base[piece] + at[piece] - most,
                at=most,
                piece=pa.array([raw[a:b] for a, b in zip(starts.tolist(), ends.tolist(), strict=True)], pa.binary()),
                key=mix(span_hashes(data, anchor - near, anchor - far + SPAN) ^ place),
                content=mix(span_hashes(data, starts, ends) ^ place),
            )

    return split


def _groups(pieces: DataFrame, key: str) -> DataFrame:
    piece = F.struct("text_id", "whole", "base", "at", "piece")
    return pieces.groupBy(key).agg(F.collect_set(piece).alias("pieces")).select("pieces")


def compare_crowds(pieces: DataFrame) -> DataFrame:
    """The strings that pieces of crowded anchors have in common, as stretches of their runs."""
    found = []
    for width in PART_WIDTHS:
        parts = written(pieces.mapInArrow(split_pieces(width), SPLIT_SCHEMA), "parts")
        kinds = parts.groupBy("key", "content").agg(F.count("*").alias("n"), *(F.min(c).alias(c) for c in ("text_id", "whole", "base", "at", "piece")))
        equal = parts.where("text_id is not null").join(kinds.where("n > 1").select("key", "content"), ["key", "content"])
        last = F.col("base") + F.octet_length("piece") - SPAN
        found.append(equal.select("text_id", "whole", F.col("base").alias("first"), last.alias("last")))
        if width > 1:  # else what agrees in its key is equal
            kinds = kinds.withColumn("text_id", F.when(F.col("n") == 1, F.col("text_id")))  # the others are witnesses
            variants = kinds.groupBy("key").agg(F.count("*").alias("variants")).where("variants > 1")
            doubts = written(kinds.join(variants, "key"), "part-kinds")
            found.append(_groups(doubts.where(F.col("variants") <= CROWD), "key").mapInArrow(compare_pieces, PART_SCHEMA))
            pieces = doubts.where(F.col("variants") > CROWD)
    return reduce(DataFrame.unionByName, found)


def cut_repeats(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Remove the runs that ``wholes`` names and the stretches of runs in ``parts``, and describe what is left."""
    for rows, texts in text_blocks(batches):
        data, offsets = text_bytes(texts)
        runs = find_runs(data, offsets)
        wholes, text = _listed(rows.column("wholes"))
        repeated = np.isin(_within(runs.text, runs.whole), _within(text, _hashes(wholes)))
        parts, text = _listed(rows.column("parts"))
        there, place = _places(runs, text, _hashes(parts.field("whole")))
        first, last = (
            np.concatenate([ends[repeated], runs.first[place] + parts.field(name).to_numpy(zero_copy_only=False)[there].astype(np.int64)])
            for name, ends in (("first", runs.first), ("last", runs.last))
        )
        size = len(data) + 1
        removed = np.cumsum(np.bincount(first, minlength=size) - np.bincount(last + SPAN, minlength=size))[:-1] > 0
        begins = removed.copy()
        begins[1:] &= ~removed[:-1]
        edges = offsets[offsets < len(data)]
        begins[edges] = removed[edges]
        totals = [np.diff(np.concatenate([[0], np.cumsum(x)])[offsets]) for x in (removed, begins)]
        kept = data[~removed].tobytes()
        ends = np.concatenate([[0], np.cumsum(~removed)])[offsets].tolist()
        digests = [hashlib.sha256(kept[a:b]).hexdigest() for a, b in zip(ends[:-1], ends[1:], strict=True)]
        yield _batch(
            doc_id=rows.column("doc_id"),
            n_bytes=np.diff(offsets),
            n_removed=totals[0],
            n_spans=totals[1],
            kept_sha256=pa.array(digests, pa.string()),
        )


def remove_repeats(documents: DataFrame, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """What is left of each text without the strings of ``SPAN`` bytes that start elsewhere too.

    Returns one row per document: its bytes, the bytes removed, the number of gaps they
    leave, and the SHA-256 of the rest. Strings are judged on the texts as given.
    """
    text = F.coalesce(F.col(text_column), F.lit(""))
    texts = documents.select(F.col(id_column).cast("long").alias("doc_id"), text.alias("text"), F.xxhash64(text).alias("text_id"))
    long_texts = texts.where(F.octet_length("text") >= SPAN).select("text_id", "text")

    runs = long_texts.select("text_id", "text").mapInArrow(list_runs, "text_id long, anchor long, whole long, n long")
    wholes = runs.groupBy("anchor", "whole").agg(F.sum("n").alias("n"), F.min("text_id").alias("text_id"))
    mixed = wholes.groupBy("anchor").agg(F.count("*").alias("variants")).where("variants > 1")
    known = written(
        wholes.join(mixed, "anchor", "left").where("n > 1 or variants > 1").select("whole", "n", "text_id", "variants"), "runs"
    )

    doubt = F.struct("whole", (F.col("n") == 1).alias("lone"), (F.col("variants") > CROWD).alias("crowded"))
    doubts = known.where("variants > 1").groupBy("text_id").agg(F.collect_list(doubt).alias("doubts"))
    pieces = written(long_texts.join(doubts, "text_id").mapInArrow(list_pieces, PIECE_SCHEMA), "pieces")
    compared = _groups(pieces.where("not crowded"), "anchor").mapInArrow(compare_pieces, PART_SCHEMA)
    crowds = compare_crowds(pieces.where("crowded").dropDuplicates(["whole"]))

    parts = compared.unionByName(crowds).groupBy("text_id").agg(F.collect_list(F.struct("whole", "first", "last")).alias("parts"))
    repeated = runs.select("text_id", "whole").join(known.where("n > 1").select("whole"), "whole")
    repeated = repeated.groupBy("text_id").agg(F.collect_set("whole").alias("wholes"))
    marks = written(repeated.join(parts, "text_id", "full"), "repeats")
    return texts.join(marks, "text_id", "left").select("doc_id", "text", "wholes", "parts").mapInArrow(cut_repeats, RESULT_SCHEMA)
