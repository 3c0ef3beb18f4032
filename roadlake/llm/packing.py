"""Packing of tokenised documents into training sequences of a fixed length.

Only the number of pieces of each length decides how full sequences get, and there are at
most as many lengths as tokens in a sequence.  So the packing is planned on that small
histogram, whatever the number of documents, and each piece then looks up its place by its
rank among the pieces of its length.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.llm.tokens import SPECIAL, encoder, vocabulary

PIECE_FIELDS = "piece int, start long, length long, ids_crc32 long"
RANK_BLOCK = 50_000  # pieces that one task ranks together, on average


def pieces(docs: DataFrame, size: int, end_id: int = 0, with_ids: bool = False,
           vocabulary_path: str | None = None) -> DataFrame:
    """One row per piece of each document: ``doc_id, piece, start, length, ids_crc32`` and,
    on demand, its ``ids`` (array<int>).

    A document is the ids of its text (null: none), special tokens included, and then ``end_id``.  Only documents of
    over ``size`` ids are cut, from the end, so that their first piece may be shorter.
    """
    ranks = vocabulary(docs.sparkSession, vocabulary_path)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    schema = f"doc_id {id_type}, {PIECE_FIELDS}" + ", ids array<int>" * with_ids

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(ranks.value, SPECIAL)
        for batch in (b.slice(at, 1000) for b in batches for at in range(0, b.num_rows, 1000)):
            rows, out = [], []
            for row, text in enumerate(batch.column("text").to_pylist()):
                ids = np.append(np.array(encode(text or ""), "<u4"), np.uint32(end_id)).astype("<u4")
                start, end = 0, (len(ids) - 1) % size + 1
                while start < len(ids):
                    part = ids[start:end]
                    rows.append(row)
                    out.append((start, len(part), zlib.crc32(part.tobytes()), part))
                    start, end = end, end + size
            columns = {"doc_id": batch.column("doc_id").take(pa.array(rows, pa.int64())),
                       "piece": pa.array([-(-x[0] // size) for x in out], pa.int32())}
            columns |= {name: pa.array([x[i] for x in out], pa.int64())
                        for i, name in enumerate(("start", "length", "ids_crc32"))}
            if with_ids:
                columns["ids"] = pa.array([x[3].astype(np.int32) for x in out], pa.list_(pa.int32()))
            yield pa.RecordBatch.from_pydict(columns)

    return docs.select("doc_id", "text").mapInArrow(cut, schema)


def _pattern(left: np.ndarray, size: int) -> list[int]:
    """The lengths of one sequence: filled greedily with the longest piece that still fits;
    then, while it helps, its shortest piece gives way to two others that fit the widened
    gap more tightly.  ``left``: the number of unpacked pieces by length."""
    left = left.copy()
    fits = np.maximum.accumulate(np.where(left > 0, np.arange(size + 1), 0))  # longest of at most x
    lengths, gap = [], size
    while fits[gap]:
        longest = int(fits[gap])
        count = int(min(left[longest], gap // longest))
        lengths += [longest] * count
        gap -= longest * count
        left[longest] -= count
        if not left[longest]:
            fits = np.maximum.accumulate(np.where(left > 0, np.arange(size + 1), 0))
    while gap:
        shortest, room = lengths[-1], gap + lengths[-1]
        first = np.flatnonzero(left[:room // 2 + 1])
        second = fits[room - first] if len(first) else first
        # The second of a pair must be there besides the first.
        alone = (second == first) & (left[first] < 2)
        second = np.where(alone, fits[np.maximum(second - 1, 0)], second)
        both = np.where(second > 0, first + second, 0)
        if not len(both) or both.max() <= shortest:
            break
        best = int(both.argmax())
        pair = [int(first[best]), int(second[best])]
        lengths = sorted([*lengths[:-1], *pair], reverse=True)
        left[shortest] += 1
        for x in pair:
            left[x] -= 1
        gap = room - sum(pair)
        fits = np.maximum.accumulate(np.where(left > 0, np.arange(size + 1), 0))
    return lengths


def plan(counts: dict[int, int], size: int) -> np.ndarray:
    """Places for ``counts[length]`` pieces of each length, as rows ``(length, first rank,
    first sequence, offset)``: from that rank on, pieces of that length go to that sequence and
    the following ones, at that offset.

    The same filling is repeated for as many sequences as the pieces left allow, which uses
    up a length each time.  So the work depends on the number of lengths alone.
    """
    left = np.zeros(size + 1, np.int64)
    for length, count in counts.items():
        left[length] = count
    used, rows, sequence = np.zeros(size + 1, np.int64), [], 0
    while left.any():
        lengths = _pattern(left, size)
        need = np.bincount(lengths, minlength=size + 1)
        times = int((left[need > 0] // need[need > 0]).min())
        offset = 0
        for length in lengths:
            rows.append((length, used[length], sequence, offset))
            used[length] += times
            offset += length
        left -= need * times
        sequence += times
    return np.array(rows, np.int64).reshape(-1, 4)


def pack(cut: DataFrame, size: int) -> DataFrame:
    """``cut`` (``doc_id``, ``piece``, ``length`` of 1 to ``size``, and any other columns) with
    ``sequence_id`` and ``offset`` (long): every row has a place, sequences have no gaps and
    hold at most ``size`` tokens.  Repeated rows and rows without ``doc_id`` are packed like
    any other; an empty table gives an empty one.
    """
    cut = saved(cut, "packing")
    counts = {r["length"]: r["count"] for r in cut.groupBy("length").count().collect()}  # at most `size` rows
    places = plan(counts, size)
    places = places[np.lexsort((places[:, 1], places[:, 0]))]
    table = cut.sparkSession.sparkContext.broadcast(places)  # a few places per length

    # A length may be that of a third of all pieces, so blocks of it are ranked on their own.
    blocks = max(1, sum(counts.values()) // RANK_BLOCK)
    names = cut.columns
    row = cut.select(F.struct(*names).alias("row"), F.col("length").alias("of"),
                     F.pmod(F.xxhash64("doc_id", "piece"), F.lit(blocks)).alias("block"))
    before = Window.partitionBy("of").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    first = row.groupBy("of", "block").count().select(
        "of", "block", F.coalesce(F.sum("count").over(before), F.lit(0)).alias("first"))
    in_block = Window.partitionBy("of", "block").orderBy(
        *[F.col("row")[name] for name, kind in cut.dtypes if not kind.startswith("array")])
    ranked = row.withColumn("rank", F.row_number().over(in_block) - 1).join(first, ["of", "block"]).select(
        "row.*", (F.col("first") + F.col("rank")).alias("_rank"))
    schema = cut.select("*", F.lit(0).cast("long").alias("sequence_id"), F.lit(0).cast("long").alias("offset")).schema

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        length, rank, sequence, offset = table.value.T
        span = int(rank.max(initial=0)) + 1
        for batch in batches:
            own_length, own_rank = (batch.column(c).to_numpy(zero_copy_only=False) for c in ("length", "_rank"))
            # The last place of the piece's length that starts at or before its rank.
            at = np.searchsorted(length * span + rank, own_length * span + np.minimum(own_rank, span - 1), "right") - 1
            found = [pa.array(sequence[at] + own_rank - rank[at]), pa.array(offset[at])]
            yield pa.RecordBatch.from_arrays([*(batch.column(c) for c in names), *found],
                                             names=[*names, "sequence_id", "offset"])

    return ranked.mapInArrow(place, schema)


def sequences(packed: DataFrame) -> DataFrame:
    """The training sequences themselves: ``sequence_id, ids`` from packed pieces with ids."""
    parts = F.array_sort(F.collect_list(F.struct("offset", "ids")))
    return packed.groupBy("sequence_id").agg(F.flatten(F.transform(parts, lambda p: p["ids"])).alias("ids"))


def pack_documents(docs: DataFrame, size: int = 2048, end_id: int = 0, with_ids: bool = False,
                   vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` (``doc_id``, ``text``; other columns are ignored) cut and packed into as few
    sequences of ``size`` tokens as the method finds."""
    return pack(pieces(docs, size, end_id, with_ids, vocabulary_path), size)
