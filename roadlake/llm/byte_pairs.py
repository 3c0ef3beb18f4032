"""Byte-level BPE worked out merge by merge, from texts to token ids and back.

A text is cut into units (words, numbers, white space), and within a unit the neighbouring
tokens whose union has the lowest rank are merged again and again, the leftmost ones first.
"""

from __future__ import annotations

import base64
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.slices import slices
from roadlake.llm.tokens import UNITS, vocabulary

NEVER = 1 << 62  # stands for a pair that is no token
PLACE = (1 << 31) - 1
AT_ONCE = 1 << 20  # bytes whose trees are held at once, at most, unless one unit is longer
REMEMBERED = 300_000  # units that a task remembers at most


def read_ranks(ranks: bytes) -> dict[bytes, int]:
    """Tokens and their ids from the lines of a file of ranks."""
    return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, ranks.splitlines())}


class Merger:
    """Merges the bytes of many units in step, each by its own segment tree.

    A unit's tree has a leaf for each byte where a token with a right neighbour starts: the rank of
    the two together, then the place.  So its root names the unit's next merge, after which the
    leaves of at most three places change, and with them the nodes above.
    """

    def __init__(self, ranks: dict[bytes, int]) -> None:
        self.ranks, self.many = ranks, max(ranks.values(), default=0) + 1
        self.byte = np.array([ranks.get(bytes([b]), -1) for b in range(256)])
        pairs = {ranks[token[:i]] * self.many + ranks[token[i:]]: rank for token, rank in ranks.items()
                 for i in range(1, len(token)) if token[:i] in ranks and token[i:] in ranks}
        self.pairs = np.array(sorted(pairs), np.int64)
        self.unions = np.array([pairs[p] for p in self.pairs.tolist()], np.int64)

    def _leaves(self, left: np.ndarray, right: np.ndarray, place: np.ndarray) -> np.ndarray:
        """The leaves for pairs of tokens; a token of -1 is none."""
        if not len(self.pairs):
            return np.full(len(place), NEVER)
        pair = left * self.many + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where((self.pairs[at] == pair) & (left >= 0) & (right >= 0), self.unions[at] << 31 | place, NEVER)

    def _merge(self, units: list[bytes], width: int) -> list[bytes]:
        """The ids of units of 2 to ``width`` bytes, a power of two."""
        rows, sizes = np.arange(len(units)), np.array([len(u) for u in units])
        filled = np.arange(width + 1) < sizes[:, None]
        tokens = np.full((len(units), width + 1), -1)
        tokens[filled] = self.byte[np.frombuffer(b"".join(units), np.uint8)]
        places = np.arange(width)
        ends = np.tile(np.arange(1, width + 2), (len(units), 1))  # of the token that starts at a byte
        before = np.tile(np.arange(-1, width), (len(units), 1))  # where the token before it starts
        tree = np.empty((len(units), 2 * width), np.int64)
        tree[:, width:] = self._leaves(tokens[:, :-1].ravel(), tokens[:, 1:].ravel(), np.tile(places, len(units))).reshape(-1, width)
        level = width
        while level > 1:
            tree[:, level // 2:level] = np.minimum(tree[:, level:2 * level:2], tree[:, level + 1:2 * level:2])
            level //= 2
        while len(rows := rows[tree[rows, 1] != NEVER]):
            first = tree[rows, 1]
            start = first & PLACE
            gone = ends[rows, start]
            end = ends[rows, gone]
            previous = before[rows, start]
            tokens[rows, start], tokens[rows, gone] = first >> 31, -1
            ends[rows, start], before[rows, end] = end, start
            tree[rows, width + gone] = NEVER
            tree[rows, width + start] = self._leaves(tokens[rows, start], tokens[rows, end], start)
            follows = previous >= 0
            own, place = rows[follows], previous[follows]
            tree[own, width + place] = self._leaves(tokens[own, place], tokens[own, start[follows]], place)
            changed, node = np.concatenate([rows, rows, own]), width + np.concatenate([start, gone, place])
            for _ in range(width.bit_length() - 1):
                node >>= 1
                tree[changed, node] = np.minimum(tree[changed, 2 * node], tree[changed, 2 * node + 1])
        live = tokens >= 0
        ids, stops = tokens[live].astype("<i4").tobytes(), (4 * np.cumsum(live.sum(axis=1))).tolist()
        return [ids[a:b] for a, b in zip([0, *stops], stops)]

    def ids(self, units: list[bytes]) -> list[bytes]:
        """The ids of each unit, as 32-bit numbers; a unit that is a token has that one."""
        found = [self.ranks[u].to_bytes(4, "little") if u in self.ranks else b"" for u in units]
        open_ = sorted((i for i, u in enumerate(units) if u and not found[i]), key=lambda i: len(units[i]))
        at = 0
        while at < len(open_):
            width = 1 << (len(units[open_[at]]) - 1).bit_length()
            upto = at + 1
            while upto < len(open_) and len(units[open_[upto]]) <= width and (upto - at) * width < AT_ONCE:
                upto += 1
            for i, own in zip(open_[at:upto], self._merge([units[i] for i in open_[at:upto]], width), strict=True):
                found[i] = own
            at = upto
        return found


def encoder(ranks: dict[bytes, int]) -> Callable[[list[str]], Iterator[np.ndarray]]:
    """A function from texts to the ids of each.  Strings of special tokens in a text are ordinary text."""
    import regex

    units, merger = regex.compile(UNITS), Merger(ranks)
    known: dict[str, bytes] = {}

    def ids_of(texts: list[str]) -> Iterator[np.ndarray]:
        if len(known) > REMEMBERED:
            known.clear()
        split = [units.findall(text) for text in texts]
        new = list(set().union(*split).difference(known))
        known.update(zip(new, merger.ids([unit.encode() for unit in new]), strict=True))
        return (np.frombuffer(b"".join(map(known.__getitem__, own)), "<i4") for own in split)

    return ids_of


def _replace(table: DataFrame, column: str, new: str, kind: str,
             start: Callable[[], Callable[[pa.Array], pa.Array]]) -> DataFrame:
    """``table`` with ``new`` of SQL type ``kind`` behind its columns instead of ``column``.  Each
    task calls ``start`` for its function from the old column to the new."""
    keep = [c for c in table.columns if c not in (column, new)]
    schema = table.select(*keep, F.lit(None).cast(kind).alias(new)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        apply = start()
        for batch in slices(batches, column):
            yield pa.RecordBatch.from_arrays([*batch.columns[:-1], apply(batch.column(column))], names=[*keep, new])

    return table.select(*keep, column).mapInArrow(run, schema)


def encode(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``docs`` with ``ids`` (array of int), the token ids of the whole ``text``, in its place.

    A null or empty text has no ids.  Rows are encoded one by one, so repeated rows and an empty
    table need no rule.  An ``ids`` column of ``docs`` is replaced.
    """
    ranks = vocabulary(docs.sparkSession, vocabulary_path)

    def start() -> Callable[[pa.Array], pa.Array]:
        ids_of = encoder(read_ranks(ranks.value))

        def apply(texts: pa.Array) -> pa.Array:
            found = list(ids_of([t or "" for t in texts.to_pylist()]))
            ends = np.cumsum([0, *map(len, found)], dtype=np.int32)
            return pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(found)))

        return apply

    return _replace(docs, "text", "ids", "array<int>", start)


def decode(encoded: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``encoded`` with ``text`` in place of ``ids``, as the bytes that the ids stand for: a list
    that was cut may begin or end within a character.  Null ids give null, and an id outside the
    vocabulary raises an error."""
    ranks = vocabulary(encoded.sparkSession, vocabulary_path)

    def start() -> Callable[[pa.Array], pa.Array]:
        of = {rank: token for token, rank in read_ranks(ranks.value).items()}
        tokens = pa.array([of.get(i) for i in range(max(of) + 1)], pa.binary())

        def apply(ids: pa.Array) -> pa.Array:
            ends = np.cumsum([0, *pc.fill_null(pc.list_value_length(ids), 0).to_pylist()], dtype=np.int32)
            own = pa.ListArray.from_arrays(pa.array(ends), tokens.take(ids.flatten()), mask=ids.is_null())
            return pc.binary_join(own, b"")

        return apply

    return _replace(encoded, "ids", "text", "binary", start)
