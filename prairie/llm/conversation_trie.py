"""The prefix trie of conversations: which openings are shared, and what sharing them saves.

A node is a sequence of first turns; its members are the conversations that begin with it.

1. Every conversation becomes a path of turn hashes. Sorting by path puts the members of a
   node next to each other, so the corpus is dealt into shards by range. Copies of one
   conversation sort by id and may lie in several shards.
2. Each shard writes its part of the trie as balanced parentheses. The closing parenthesis
   delimits a subtree; running totals over the sequence then give its members, leaves and savings.
3. Only the nodes on the way to a shard's first and last conversation may go on in another
   shard. These spines, two paths per shard, are merged; everything else is final at once.

Defined cases: turns are ordered by turn (null first), then role, then text (its first 32
characters, then its hash); a null role or text is empty; repeated rows are turns of their own;
rows without a conversation id are left out; a conversation may be empty after
rebuilding, and then ends at the root; an empty table gives no rows.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from prairie.llm.parentheses import RangeMinimum, Tree
from prairie.sources.storage import written
from prairie.llm.texts import ranges, text_bytes

NO_ENDS = hashlib.sha256(b"").hexdigest()
BATCH_ROWS = 50_000
COUNTS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
NODE_SCHEMA = (
    "conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long, "
    "ends_sha256 string"
)
SPINE_SCHEMA = "key string, conv_id long, depth long, parent_conv_id long, n_convs long, n_children long, n_leaves long, saved_tokens long"
SPINE_COLUMNS = [name.split()[0] for name in SPINE_SCHEMA.split(", ")]
#: ``key`` is set for nodes on a spine only, and their counts leave out children on a spine.
SHARD_SCHEMA = NODE_SCHEMA + ", key string, parent string, size long, first_end long, ends string"


def conversation_turns(messages: DataFrame) -> DataFrame:
    """One row per conversation: its turns in order, each as a hash and its number of characters."""
    role, text = (F.coalesce(F.col(c), F.lit("")) for c in ("role", "text"))
    content = F.md5(F.concat(F.length(role).cast("string"), F.lit(":"), role, text))
    turn = F.struct("turn", role.alias("role"), F.left(text, F.lit(32)).alias("start"), content.alias("hash"), F.length(text).alias("size"))
    ordered = F.sort_array(F.collect_list(turn))
    return messages.where("conv_id is not null").groupBy("conv_id").agg(
        F.transform(ordered, lambda t: F.struct(t["hash"].alias("hash"), t["size"].alias("size"))).alias("turns"))


def branch_off(conversations: DataFrame, every: int = 100, most: int = 6) -> DataFrame:
    """Let each conversation begin like the first of its hundred, as retries and edits do.

    The number of turns taken over, under ``most``, comes from the id. Up to ``every``
    conversations share one opening, and only openings are joined.
    """
    own = conversations.withColumn("base", F.col("conv_id") - F.col("conv_id") % every)
    shared = (F.crc32(F.col("conv_id").cast("string").cast("binary")) % most).cast("int")
    openings = conversations.where(F.col("conv_id") % every == 0).select(
        F.col("conv_id").alias("base"), F.slice("turns", 1, most - 1).alias("opening"))
    rest = F.slice("turns", shared + 1, F.greatest(F.size("turns") - shared, F.lit(0)))
    start = F.coalesce(F.slice("opening", F.lit(1), shared), F.slice("turns", 1, 0))
    return own.join(openings, "base", "left").select("conv_id", F.concat(start, rest).alias("turns"))


def _shared_turns(hashes: np.ndarray, depths: np.ndarray) -> np.ndarray:
    """For each conversation, how many first turns it shares with the one before it."""
    starts = np.cumsum(depths) - depths
    conversation = np.repeat(np.arange(len(depths)), depths)
    place = np.arange(len(hashes)) - starts[conversation]
    known = np.flatnonzero((conversation > 0) & (place < depths[conversation - 1]))
    new = np.ones(len(hashes), dtype=bool)
    before = starts[conversation[known] - 1] + place[known]
    new[known] = (hashes[known] != hashes[before]).any(axis=1)
    shared = depths.copy()
    np.minimum.at(shared, conversation[new], place[new])
    return shared


def summarise_shard(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The nodes of a shard's conversations, which come sorted by path and id."""
    filled = [batch for batch in batches if batch.num_rows]
    if not filled:
        return
    ids = np.concatenate([batch.column("conv_id").to_numpy() for batch in filled])
    depths = np.concatenate([pc.list_value_length(batch.column("sizes")).to_numpy() for batch in filled]).astype(np.int64)
    sizes = np.concatenate([batch.column("sizes").flatten().to_numpy() for batch in filled]).astype(np.int64)
    spelled = np.concatenate([text_bytes(batch.column("path"))[0] for batch in filled])
    hashes = spelled.view(np.uint64).reshape(len(sizes), -1)

    shared = _shared_turns(hashes, depths)
    opened, closed = depths - shared, np.concatenate([[0], depths[:-1] - shared[1:]])
    steps = np.repeat(np.tile([False, True], len(ids)), np.column_stack([closed, opened]).ravel())
    tree = Tree(np.concatenate([[True], steps, np.zeros(depths[-1] + 1, dtype=bool)]))
    turn = ranges(np.cumsum(depths) - opened, opened)  # of each node but the root
    size = np.concatenate([[0], sizes[turn]])
    ends_at = np.cumsum(opened)
    ended = np.bincount(ends_at, minlength=len(size))
    first = np.concatenate([[0], np.cumsum(ended)])
    smallest = RangeMinimum(ids).least(first[:-1], first[tree.end])
    n_convs = tree.subtree_sums(ended)
    n_leaves, saved = tree.subtree_sums(tree.is_leaf), tree.subtree_sums((n_convs - 1) * size)
    n_children = np.bincount(tree.parent[1:], minlength=len(size))

    keys: dict[int, str] = {}
    on_spine = np.zeros(len(size), dtype=bool)
    on_spine[: depths[0] + 1] = True
    node = int(ends_at[-1])
    while node >= 0:
        on_spine[node] = True
        node = int(tree.parent[node])
    for node in np.flatnonzero(on_spine).tolist():
        above = keys.get(int(tree.parent[node]))
        keys[node] = "" if above is None else hashlib.md5(above.encode() + hashes[turn[node - 1]].tobytes()).hexdigest()
    whole = np.flatnonzero(~on_spine & on_spine[tree.parent])
    for totals, values in ((n_children, np.ones_like(size)), (n_leaves, n_leaves.copy()), (saved, saved.copy())):
        totals[on_spine] = 0
        np.add.at(totals, tree.parent[whole], values[whole])

    digests: list[str | None] = [NO_ENDS] * len(size)
    ends: list[str | None] = [None] * len(size)
    for node in np.flatnonzero(ended).tolist():
        listed = ",".join(map(str, ids[first[node] : first[node + 1]].tolist()))
        if on_spine[node]:
            ends[node] = listed
        else:
            digests[node] = hashlib.sha256(listed.encode()).hexdigest()
    parent_on_spine = on_spine[tree.parent]
    parent_on_spine[0] = False
    rows = pa.RecordBatch.from_pydict({
        "conv_id": smallest,
        "depth": tree.depth,
        "parent_conv_id": pa.array(smallest[tree.parent], mask=on_spine | parent_on_spine),
        "n_convs": n_convs,
        "n_children": n_children,
        "n_leaves": n_leaves,
        "saved_tokens": saved,
        "ends_sha256": pa.array(digests, pa.string()),
        "key": pa.array([keys.get(node) for node in range(len(size))], pa.string()),
        "parent": pa.array([keys[p] if up else None for p, up in zip(tree.parent.tolist(), parent_on_spine, strict=True)], pa.string()),
        "size": size,
        "first_end": ids[np.minimum(first[:-1], len(ids) - 1)],
        "ends": pa.array(ends, pa.string()),
    })
    for begin in range(0, len(size), BATCH_ROWS):
        yield rows.slice(begin, BATCH_ROWS)


def digest_ends(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The SHA-256 of each node's ids, whose pieces come in order."""
    keys, digests = [], []
    for batch in batches:
        for key, ends in zip(batch.column("key").to_pylist(), batch.column("ends").to_pylist(), strict=True):
            if keys and keys[-1] == key:
                digests[-1].update(b",")
            else:
                keys.append(key)
                digests.append(hashlib.sha256())
            digests[-1].update(ends.encode())
    yield pa.RecordBatch.from_pydict(
        {"key": pa.array(keys, pa.string()), "ends_sha256": pa.array([d.hexdigest() for d in digests], pa.string())})


def merge_spines(frames: Iterable[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Add up the nodes of all spines from the deepest to the root."""
    found = [node for frame in frames for node in frame.to_dict("records")]
    nodes = {node["key"]: node | {"parent_conv_id": None} for node in sorted(found, key=lambda node: -node["depth"])}
    for node in nodes.values():
        node["n_leaves"] += node["n_children"] == 0
        node["saved_tokens"] += (node["n_convs"] - 1) * node["size"]
        if node["depth"]:
            above = nodes[node["parent"]]
            above["n_children"] += 1
            above["n_leaves"] += node["n_leaves"]
            above["saved_tokens"] += node["saved_tokens"]
            node["parent_conv_id"] = above["conv_id"]
    if nodes:
        yield pd.DataFrame(nodes.values()).astype({"parent_conv_id": "Int64"})[SPINE_COLUMNS]


def prefix_trie(conversations: DataFrame) -> DataFrame:
    """All nodes of the trie of ``conversations`` (``conv_id`` and ``turns`` of hash and size).

    Per node: its smallest member and depth, its parent's smallest member, members, children,
    leaves below it, the characters that storing its subtree once saves, and a SHA-256 of the
    ids, in order and joined by commas, of the conversations that end at it.
    """
    paths = conversations.select("conv_id", F.array_join("turns.hash", "").alias("path"), F.col("turns.size").alias("sizes"))
    ordered = paths.repartitionByRange("path", "conv_id").sortWithinPartitions("path", "conv_id")
    nodes = written(ordered.mapInArrow(summarise_shard, SHARD_SCHEMA), "trie-nodes")

    parts = nodes.where("key is not null")
    pieces = parts.where("ends is not null").select("key", "first_end", "ends")
    pieces = pieces.repartition("key").sortWithinPartitions("key", "first_end")
    digests = pieces.select("key", "ends").mapInArrow(digest_ends, "key string, ends_sha256 string")
    sums = parts.groupBy("key").agg(
        *(F.max(c).alias(c) for c in ("parent", "depth", "size")), F.min("conv_id").alias("conv_id"), *(F.sum(c).alias(c) for c in COUNTS))
    merged = sums.repartition(1).mapInPandas(merge_spines, SPINE_SCHEMA)
    spines = written(merged.join(digests, "key", "left").fillna(NO_ENDS, "ends_sha256"), "trie-spines")

    columns = [name.split()[0] for name in NODE_SCHEMA.split(", ")]
    whole = nodes.where("key is null")
    inner = whole.where("parent is null").select(*columns)
    above = spines.select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    outer = whole.where("parent is not null").join(above, "parent").withColumn("parent_conv_id", F.col("above"))
    return inner.unionByName(outer.select(*columns)).unionByName(spines.select(*columns))
