"""The tree of common beginnings of conversations: what a cache of prefixes can share.

Conversations are sorted by their turns and cut into ranges.  In a range, a node of the tree is a
block of neighbouring rows, so all nodes of one depth are summed at once.  Only the nodes on the
way to a range's first and last conversation can go on in the next range; their sums are added up.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.operators.ordered import previous_row

WORD = r"[^\x20\x09-\x0D]+"
CELLS = 1_000_000  # turns of a matrix, padding included, unless one conversation is longer
SUMS = ["n_convs", "n_children", "n_leaves", "saved_tokens"]
EDGE = pa.list_(pa.struct([("node", pa.binary()), ("words", pa.int64())]))
PARTS = pa.schema([
    ("node", pa.binary()), ("parent", pa.binary()), ("range", pa.int64()), ("conv_id", pa.int64()), ("depth", pa.int64()),
    ("parent_conv_id", pa.int64()), *((name, pa.int64()) for name in SUMS), ("ends_sha256", pa.string()),
    ("ends", pa.list_(pa.int64())), ("first", EDGE), ("last", EDGE)])
PARTS_SQL = ("node binary, parent binary, range long, conv_id long, depth long, parent_conv_id long, n_convs long, "
             "n_children long, n_leaves long, saved_tokens long, ends_sha256 string, ends array<long>, "
             "first array<struct<node: binary, words: long>>, last array<struct<node: binary, words: long>>")


def _matrices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows in order, in parts that make matrices of a bounded size."""
    for batch in batches:
        sizes = np.maximum(1, pc.list_value_length(batch.column("turns")).to_numpy())
        at = 0
        while at < len(sizes):
            cells = np.maximum.accumulate(sizes[at:]) * np.arange(1, len(sizes) - at + 1)
            rows = max(1, int(np.searchsorted(cells, CELLS, "right")))
            yield batch.slice(at, rows)
            at += rows


def _way(turns: list[bytes], words: list[int]) -> list[dict]:
    """The nodes from the root to a conversation, with the words said up to each."""
    way = [{"node": b"", "words": 0}]
    for turn, n in zip(turns, words, strict=True):
        digest = hashlib.sha256(way[-1]["node"] + turn).digest()[:16]
        way.append({"node": digest, "words": way[-1]["words"] + n})
    return way


def _nodes(rows: pa.RecordBatch, number: int) -> Iterator[pa.RecordBatch]:
    """A range's nodes, one batch for each depth.  Those on the way to its first and last row
    have a ``node`` and hold what this range adds; the root has both ways as well."""
    turns, conv = rows.column("turns"), rows.column("conv_id").to_numpy()
    sizes = pc.list_value_length(turns).to_numpy().astype(np.int64)
    depth = int(sizes.max())
    filled = np.arange(depth + 1) < sizes[:, None]  # the last column is never filled
    ids, words = np.full(filled.shape, -1), np.zeros(filled.shape, np.int64)
    ids[filled] = turns.flatten().dictionary_encode().indices.to_numpy()
    words[filled] = rows.column("words").flatten().to_numpy()
    order = np.lexsort((conv, *ids.T[::-1]))
    ids, words, sizes, conv = ids[order], words[order], sizes[order], conv[order]
    outer = [int(np.flatnonzero(order == row)[0]) for row in (0, len(order) - 1)]  # where they are now
    ways = [_way(turns[row].as_py(), rows.column("words")[row].as_py()) for row in (0, len(order) - 1)]

    # Where a conversation leaves the one before it, and stays apart from there on.
    apart = np.vstack([np.ones((1, depth + 1), bool), np.logical_or.accumulate(ids[1:] != ids[:-1], axis=1)])
    starts_node = apart & (ids >= 0)
    # Turns that an earlier row had as well are saved, from each depth to the end.
    later_saved = np.cumsum((words * ~starts_node)[:, ::-1], axis=1)[:, ::-1]
    # The last of the equal conversations that no other one continues is a leaf.
    leaf = np.append((sizes[:-1] > 0) & apart[np.arange(1, len(sizes)), sizes[:-1] - 1], True)
    above, block, names = conv.copy(), np.zeros(len(sizes), np.int64), [None]  # one level up
    for d in range(depth + 1):
        live = np.flatnonzero(sizes >= d)
        starts = np.flatnonzero(starts_node[live, d - 1]) if d else np.zeros(1, np.int64)
        first = live[starts]
        parents, own_parents = [names[b] for b in block[first].tolist()], above[first] if d else [None]
        smallest, counts = np.minimum.reduceat(conv[live], starts), np.diff(np.append(starts, len(live)))
        sums = [np.add.reduceat(x.astype(np.int64), starts) for x in (
            starts_node[live, d], leaf[live], later_saved[live, max(d - 1, 0)], sizes[live] == d)]
        members = [conv[a:a + n].tolist() for a, n in zip(first.tolist(), sums.pop().tolist(), strict=True)]
        digests = [hashlib.sha256(",".join(map(str, m)).encode()).hexdigest() for m in members]
        block[live], names = np.repeat(np.arange(len(starts)), counts), [None] * len(starts)
        above[live] = smallest[block[live]]
        for row, way in zip(outer, ways, strict=True):
            if d < len(way):
                names[block[row]] = way[d]["node"]
        edges = [[way] if d == 0 else [None] * len(starts) for way in ways]
        columns = [names, parents, np.full(len(starts), number), smallest, np.full(len(starts), d), own_parents,
                   counts, *sums, digests, [m if name is not None else None for m, name in zip(members, names)], *edges]
        yield pa.RecordBatch.from_arrays([pa.array(c, f.type) for c, f in zip(columns, PARTS, strict=True)], schema=PARTS)


def _parts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    first = TaskContext.get().partitionId() << 32
    for number, rows in enumerate(_matrices(batches)):
        yield from _nodes(rows, first + number)


def _digest_ends(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """One digest for the members of each node, which come in order and in parts."""
    rows = (row for batch in batches for row in zip(batch.column("node").to_pylist(), batch.column("ends"), strict=True))
    for node, parts in groupby(rows, key=lambda row: row[0]):
        digest, gap = hashlib.sha256(), ""
        for _, ends in parts:
            digest.update((gap + ",".join(map(str, ends.as_py()))).encode())
            gap = ","
        yield pa.RecordBatch.from_pydict({"node": [node], "ends_sha256": [digest.hexdigest()]})


def _counted_twice(outer: DataFrame) -> DataFrame:
    """What to add for nodes that the last conversation of a range shares with the first of the next."""
    ranges = outer.where("depth = 0").select("range", "first", "last", F.lit(0).alias("_all"))
    met = previous_row(ranges, ["_all"], "range", ["last"], width=1 << 32)
    same = F.filter(F.zip_with("first", "prev_last", lambda a, b: F.when(a.node == b.node, a)), lambda x: x.isNotNull())
    met = met.where("prev_last is not null").select(same.alias("same"), F.size("prev_last").alias("n_last"))
    upto = F.col("same")[F.greatest(F.col("depth") - 1, F.lit(0))].words
    return met.select("same", "n_last", F.posexplode("same").alias("depth", "_")).select(
        F.col("_.node").alias("node"), F.lit(0).alias("n_convs"),
        F.when(F.col("depth") < F.size("same") - 1, -1).otherwise(0).alias("n_children"),
        F.when(F.size("same") == F.col("n_last"), -1).otherwise(0).alias("n_leaves"),
        (F.element_at("same", -1).words - upto).alias("saved_tokens"))


def turn_paths(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """``conv_id, turns, words``: a row per conversation with its turns' 128-bit digests of role and
    text, in order, and how many words each has."""
    said = [F.coalesce(c, F.lit("")) for c in ("role", "text")]
    key = F.unhex(F.sha2(F.concat(F.length(said[0]).cast("string"), F.lit(":"), *said).cast("binary"), 256))
    rows = turns.select("conv_id", F.struct("turn", F.substring(key, 1, 16).alias("key"),
                                            F.regexp_count(said[1], F.lit(WORD)).alias("words")).alias("one"))
    if conversations is not None:
        rows = rows.unionByName(conversations.select("conv_id"), allowMissingColumns=True)
    own = rows.where("conv_id is not null").groupBy(F.col("conv_id").cast("long").alias("conv_id")).agg(
        F.sort_array(F.collect_list("one")).alias("own"))
    return own.select("conv_id", F.col("own.key").alias("turns"), F.col("own.words").alias("words"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None) -> DataFrame:
    """Every distinct beginning of the conversations in ``turns`` (``conv_id`` long, ``turn``,
    ``role``, ``text``), from the empty one on, as a node of a tree.

    A node is named by its smallest member ``conv_id`` and its ``depth`` in turns;
    ``parent_conv_id`` names its parent (null: the root).  ``n_convs`` conversations begin so, and
    those that end there are in ``ends_sha256``, the digest of their ids in ascending order with commas
    between.  ``n_children`` nodes follow, ``n_leaves`` of the subtree's nodes have no child, and
    ``saved_tokens`` words need not be read again in the subtree if each node is read once.

    Turns come in order of ``turn``, nulls first, and equal numbers in a fixed order.  Null roles and
    texts are empty, and repeated rows are turns each.  Turns without a ``conv_id`` belong to no
    conversation and are left out.  ``conversations`` may name more ``conv_id``, those without any
    turn.  Without conversations there is no node.
    """
    paths = turn_paths(turns, conversations)
    ordered = paths.repartitionByRange("turns", "conv_id").sortWithinPartitions("turns", "conv_id")
    parts = saved(ordered.mapInArrow(_parts, PARTS_SQL), "prefix-ranges")
    outer = parts.where("node is not null")
    sums = outer.select("node", *SUMS).unionByName(_counted_twice(outer)).groupBy("node").agg(
        *[F.sum(c).alias(c) for c in SUMS])
    facts = outer.groupBy("node").agg(F.min("conv_id").alias("conv_id"), F.first("depth").alias("depth"),
                                      F.first("parent").alias("parent"))
    ends = outer.where(F.size("ends") > 0).select("node", "range", "ends").repartition("node").sortWithinPartitions(
        "node", "range").mapInArrow(_digest_ends, "node binary, ends_sha256 string")
    outer = facts.join(sums, "node").join(ends, "node", "left").withColumn(
        "ends_sha256", F.coalesce("ends_sha256", F.sha2(F.lit("").cast("binary"), 256)))
    columns = ["conv_id", "depth", "parent_conv_id", *SUMS, "ends_sha256"]
    inner = parts.where("node is null")
    above = facts.select(F.col("node").alias("parent"), F.col("conv_id").alias("parent_conv_id"))
    rest = inner.where("parent is not null").drop("parent_conv_id").select("parent", *[c for c in columns if c != "parent_conv_id"])
    joined = rest.unionByName(outer.select(*rest.columns)).join(above, "parent", "left")
    return inner.where("parent is null").select(*columns).unionByName(joined.select(*columns))
