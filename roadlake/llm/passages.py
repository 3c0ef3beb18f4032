"""Removal of passages that an earlier document has too.

A suffix automaton of reference texts gives, at every word of a document that streams through
it, the longest match that ends there (matching statistics).  Here the corpus is its own
reference, so no set of automata that is sent to every task could be bounded.  Instead,
both references and documents are cut into runs of windows that share an anchor, the
longest three neighbouring words in them.  Equal windows have equal anchors, so a shard of
anchors holds all that its part of the documents can match, and each shard builds its automata.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import compress, repeat

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved

ANCHOR = 3  # words
CROWDED = 5_000  # documents with one anchor, from which on each of its windows is its own anchor
SHARD = 5_000  # words in an automaton, from which on the next anchor starts another; small ones stay in cache
TOGETHER = 1 << 20  # bytes of texts whose anchors are sought at once; a longer text is alone

FIRST_BYTES = np.array([(1 << 8 * n) - 1 for n in range(9)], np.uint64)
MIXER = np.uint64(0x9E3779B97F4A7C15)  # 2**64 by the golden ratio


class SuffixAutomaton:
    """All word sequences within some texts, each with the smallest number given for a text that
    has it.  A state stands for sequences that end at the same places."""

    def __init__(self, texts: list[tuple[list[bytes], int]]):
        following: list[dict] = [{}]
        link, length, first = [-1], [0], [1 << 62]
        last = 0
        for number, (words, holder) in enumerate(texts):
            for word in (*words, number):  # a number ends each text, as no text has it
                new, at = len(link), last
                following.append({})
                length.append(length[last] + 1)
                first.append(holder)
                while at >= 0 and word not in following[at]:
                    following[at][word] = new
                    at = link[at]
                if at < 0:
                    link.append(0)
                else:
                    old = following[at][word]
                    link.append(old)
                    if length[old] > length[at] + 1:
                        # Only the shorter sequences of the old state end here too: they get their own.
                        split = new + 1
                        following.append(following[old].copy())
                        length.append(length[at] + 1)
                        first.append(1 << 62)
                        link.append(link[old])
                        link[old] = link[new] = split
                        while at >= 0 and following[at].get(word) == old:
                            following[at][word] = split
                            at = link[at]
                last = new
        for state in np.argsort(length)[:0:-1].tolist():
            up = link[state]
            if first[state] < first[up]:
                first[up] = first[state]
        self.next, self.link, self.length, self.first = following, link, length, first

    def first_holders(self, words: list[bytes], size: int) -> list[int | None]:
        """For each window of ``size`` words, the smallest number of a text that has it (None:
        no text does), from the matching statistics at its last word."""
        following, link, length, first = self.next, self.link, self.length, self.first
        state, matched, found = 0, 0, []
        for word in words:
            while state and word not in following[state]:
                state = link[state]
                matched = length[state]
            if word in following[state]:
                state, matched = following[state][word], matched + 1
            # What is over the window's length doesn't matter.
            while length[link[state]] >= size:
                state = link[state]
            if matched > length[state]:
                matched = length[state]
            found.append(first[state] if matched >= size else None)
        return found[size - 1:]


@dataclass
class Windows:
    """The windows of one text: the bytes that it lies in, where its words start and end there,
    a number for each word, and each window's anchor."""

    text: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    codes: np.ndarray
    anchors: np.ndarray

    def words(self, first: np.ndarray, last: np.ndarray) -> Iterator[bytes]:
        """The words from each of ``first`` to that of ``last``, joined by spaces."""
        if not len(first):
            return iter(())
        joined = b" ".join(self.text[self.starts[0]:self.ends[-1]].tobytes().split())
        after = np.cumsum(self.ends - self.starts + 1)
        begins = (after - (self.ends - self.starts + 1))[first].tolist()
        return (joined[a:b] for a, b in zip(begins, (after[last] - 1).tolist(), strict=True))


class Anchors:
    """Finds the anchors of windows of ``size`` words, for many texts at once."""

    def __init__(self, size: int):
        self.size, self.words = size, min(ANCHOR, size)
        self.factors = np.random.default_rng(size).integers(1, 1 << 63, size, dtype=np.uint64) | np.uint64(1)

    def of(self, column: pa.Array) -> Iterator[Windows]:
        """The windows of each text."""
        column = column.fill_null("")
        ends = np.frombuffer(column.buffers()[1], np.int32, len(column) + 1, 4 * column.offset).astype(np.int64)
        at = 0
        while at < len(column):
            # A few texts at a time, so that arrays stay in the processor's cache.
            to = max(at + 1, int(np.searchsorted(ends, ends[at] + TOGETHER, "right")) - 1)
            data = column.buffers()[2]
            yield from self._of(data[int(ends[at]):int(ends[to])] if data else b"", ends[at:to + 1] - ends[at])
            at = to

    def _of(self, text: pa.Buffer | bytes, edges: np.ndarray) -> Iterator[Windows]:
        padded = np.frombuffer(bytes(text) + bytes(8), np.uint8)
        outside = np.append(True, (padded == 32) | (padded - np.uint8(9) < 5))
        outside[-8:] = True
        starts, ends = outside[:-1] & ~outside[1:], ~outside[:-1] & outside[1:]
        inner = edges[1:-1]
        inner = inner[inner < len(padded) - 8]
        touching = inner[~outside[inner] & ~outside[inner + 1]]  # words that only the texts' edge parts
        starts[touching] = ends[touching] = True
        starts, ends = np.flatnonzero(starts), np.flatnonzero(ends)
        bounds = np.searchsorted(starts, edges).tolist()
        codes = self._codes(padded, starts, ends - starts)
        anchors = self._anchors(codes, ends - starts)
        for first, last in zip(bounds[:-1], bounds[1:], strict=True):
            yield Windows(padded, starts[first:last], ends[first:last], codes[first:last],
                          anchors[first:max(first, last - self.size + 1)])

    def _codes(self, padded: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """A number for each word, from its length and first 64 bytes: words are told apart by
        the automata, so longer ones with equal numbers do no harm."""
        eights = np.ndarray(len(padded) - 7, "<u8", padded, strides=(1,))
        codes = lengths.astype(np.uint64)
        rows = np.arange(len(starts))
        for done in range(0, 64, 8):
            rows = rows[lengths[rows] > done]
            if not len(rows):
                break
            own = eights[starts[rows] + done] & FIRST_BYTES[np.minimum(lengths[rows] - done, 8)]
            mixed = (codes[rows] ^ own) * MIXER
            codes[rows] = mixed ^ (mixed >> np.uint64(32))
        return codes * MIXER

    def _mixed(self, codes: np.ndarray, words: int) -> np.ndarray:
        n = max(0, len(codes) - words + 1)
        mixed = np.zeros(n, np.uint64)
        for i in range(words):
            mixed += codes[i:i + n] * self.factors[i]
        return (mixed ^ (mixed >> np.uint64(29))) * self.factors[0]

    def wholes(self, windows: Windows) -> np.ndarray:
        """A hash of all words of each window."""
        return self._mixed(windows.codes, self.size).view(np.int64)

    def _anchors(self, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """The anchor of each window."""
        if len(codes) < self.size:
            return np.zeros(0, np.int64)
        letters = np.append(0, np.cumsum(lengths))
        letters = np.minimum(letters[self.words:] - letters[:-self.words], 127).astype(np.uint64)
        # The smallest has most letters, so that anchors are rare; then chance decides.  48 bits of it
        # are enough, as equal anchors of other words do no harm, and a byte of zeros shuffles for free.
        least = (np.uint64(127) - letters) << np.uint64(56) | self._mixed(codes, self.words) >> np.uint64(16) << np.uint64(8)
        width, covered = self.size - self.words + 1, 1
        while covered < width:
            step = min(covered, width - covered)
            least = np.minimum(least[:-step], least[step:])
            covered += step
        return least.view(np.int64)


def split_words(text: str | None) -> list[bytes]:
    return text.encode().split() if text else []  # on bytes, this splits at ASCII white space only


def _shared_anchors(docs: DataFrame, size: int) -> DataFrame:
    """``doc_id, anchor`` for the anchors that several documents have."""
    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        anchors = Anchors(size)
        for batch in batches:
            if not batch.num_rows:
                continue
            own = [np.unique(w.anchors) for w in anchors.of(batch.column("text"))]
            rows = np.repeat(np.arange(len(own)), [len(x) for x in own])
            yield pa.RecordBatch.from_arrays([batch.column("doc_id").take(pa.array(rows)), pa.array(np.concatenate(own))],
                                             names=["doc_id", "anchor"])

    def keep_shared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Rows come in order of anchor and document, so only the last one is held."""
        before, told = None, True
        for batch in batches:
            if not batch.num_rows:
                continue
            doc, anchor = (batch.column(c).to_numpy() for c in ("doc_id", "anchor"))
            if before is not None:
                doc, anchor = np.append(before[0], doc), np.append(before[1], anchor)
            like_last = np.append(False, anchor[1:] == anchor[:-1])
            like_next = np.append(like_last[1:], False)
            shared = like_last | like_next
            shared[0] &= before is None or not told
            told = bool(like_last[-1] | like_next[-1])
            before = doc[-1], anchor[-1]
            yield pa.RecordBatch.from_arrays([pa.array(doc[shared]), pa.array(anchor[shared])], names=["doc_id", "anchor"])

    schema = "doc_id long, anchor long"
    rows = docs.mapInArrow(find, schema).repartition("anchor").sortWithinPartitions("anchor", "doc_id")
    return rows.mapInArrow(keep_shared, schema)


def _runs(docs: DataFrame, anchors: DataFrame, size: int, distinct: bool) -> DataFrame:
    """The runs of windows with shared anchors: ``doc_id, start, anchor, digest``, or only the
    distinct ones of each batch, ``anchor, words, first, last``, with their outer document ids."""
    def runs(batch: pa.RecordBatch, find: Anchors) -> Iterator[tuple[int, int, int, bytes]]:
        for windows, doc_id, shared, crowded in zip(find.of(batch.column("text")), *(
                batch.column(c).to_pylist() for c in ("doc_id", "shared", "crowded")), strict=True):
            anchor = windows.anchors
            keep = np.isin(anchor, np.array(shared, np.int64))
            if crowded:
                anchor = np.where(np.isin(anchor, np.array(crowded, np.int64)), find.wholes(windows), anchor)
            new = np.append(True, (anchor[1:] != anchor[:-1]) | (keep[1:] != keep[:-1]))[:len(anchor)]
            starts = np.flatnonzero(new)
            ends = np.append(starts[1:], len(anchor))[keep[starts]]
            starts = starts[keep[starts]]
            yield from zip(repeat(doc_id), starts.tolist(), anchor[starts].tolist(), windows.words(starts, ends + size - 2))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        find = Anchors(size)
        for batch in batches:
            if distinct:
                held: dict[tuple, tuple] = {}
                for doc_id, _, anchor, words in runs(batch, find):
                    first, last = held.get((anchor, words), (doc_id, doc_id))
                    held[anchor, words] = min(first, doc_id), max(last, doc_id)
                out = [(a, w.decode(), *ends) for (a, w), ends in held.items()]
                yield _record_batch(out, {"anchor": pa.int64(), "words": pa.string(), "first": pa.int64(), "last": pa.int64()})
            else:
                yield _record_batch([(d, s, a, _signed(xxh64_intdigest(w))) for d, s, a, w in runs(batch, find)], {
                    "doc_id": pa.int64(), "start": pa.int32(), "anchor": pa.int64(), "digest": pa.int64()})

    schema = "anchor long, words string, first long, last long" if distinct else "doc_id long, start int, anchor long, digest long"
    return docs.join(anchors, "id").select("id.doc_id", "text", "shared", "crowded").mapInArrow(cut, schema)


def _signed(number: int) -> int:
    return number - (1 << 64) if number >> 63 else number


def _record_batch(rows: list[tuple], types: dict[str, pa.DataType]) -> pa.RecordBatch:
    columns = zip(*rows, strict=True) if rows else [()] * len(types)
    return pa.RecordBatch.from_arrays([pa.array(c, t) for c, t in zip(columns, types.values(), strict=True)], names=list(types))


def _first_holders(runs: DataFrame, size: int) -> DataFrame:
    """``anchor, digest, holders``: for each distinct run, per window the smallest ``doc_id`` that
    has it; only runs that some document has to drop windows of."""
    def match(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        from xxhash import xxh64_intdigest

        def shard(rows: list[list]) -> pa.RecordBatch:
            texts = [(words.encode().split(b" "), first) for _, words, first, _ in rows]
            automaton = SuffixAutomaton(texts)
            found = [automaton.first_holders(words, size) for words, _ in texts]
            return _record_batch([(r[0], _signed(xxh64_intdigest(r[1])), f) for r, f in zip(rows, found, strict=True)
                                  if min(f) < r[3]],
                                 {"anchor": pa.int64(), "digest": pa.int64(), "holders": pa.list_(pa.int64())})

        rows, total = [], 0
        for batch in batches:
            for row in zip(*(batch.column(c).to_pylist() for c in ("anchor", "words", "first", "last")), strict=True):
                if rows and row[:2] == tuple(rows[-1][:2]):
                    rows[-1][2:] = min(row[2], rows[-1][2]), max(row[3], rows[-1][3])
                    continue
                if total > SHARD and row[0] != rows[-1][0]:
                    yield shard(rows)
                    rows, total = [], 0
                rows.append(list(row))
                total += row[1].count(" ") + 1
        if rows:
            yield shard(rows)

    return runs.repartition("anchor").sortWithinPartitions("anchor", "words").mapInArrow(
        match, "anchor long, digest long, holders array<long>")


def drop_repeated_passages(docs: DataFrame, size: int = 13) -> DataFrame:
    """``doc_id, text, n_words, n_removed`` (long): the words of ``docs`` (``doc_id``, ``text``)
    without those in a window of ``size`` words that a document with a smaller ``doc_id`` has
    too, joined by spaces.

    Words are separated by ASCII white space.  Windows are judged on the texts as given, not on
    what is left of them.  A null text has no words.  Ids are whole numbers, and rows that repeat
    one repeat its text.  Rows without an id stay whole and are no reference.
    """
    # An id within a struct is never null, so both joins below read the same shuffled documents.
    by_id = docs.select(F.struct(F.col("doc_id").cast("long").alias("doc_id")).alias("id"), "text")
    numbered = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").where("doc_id is not null")
    shared = saved(_shared_anchors(numbered, size), "anchors")
    crowded = shared.groupBy("anchor").count().where(F.col("count") > CROWDED).select("anchor", F.lit(True).alias("many"))
    anchors = shared.join(crowded, "anchor", "left").groupBy(F.struct("doc_id").alias("id")).agg(
        F.collect_list("anchor").alias("shared"), F.collect_list(F.when(F.col("many"), F.col("anchor"))).alias("crowded"))
    holders = _first_holders(_runs(by_id, anchors, size, distinct=True), size)
    held = _runs(by_id, anchors, size, distinct=False).join(holders, ["anchor", "digest"])
    drops = held.groupBy(F.struct("doc_id").alias("id")).agg(F.collect_list(F.struct("start", "holders")).alias("drops"))

    def drop(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out, drops = [], batch.column("drops")
            run_of = np.append(0, np.cumsum(drops.value_lengths().fill_null(0).to_numpy(zero_copy_only=False))).astype(int)
            starts, holders = drops.flatten().flatten()
            window_of = np.append(0, np.cumsum(holders.value_lengths().to_numpy())).astype(int)
            holders, starts = holders.flatten().to_numpy(), starts.to_numpy()
            # Each window's first word, in the order of the holders.
            firsts = np.arange(len(holders)) + np.repeat(starts - window_of[:-1], np.diff(window_of))
            bounds = window_of[run_of].tolist()
            for row, (doc_id, text) in enumerate(zip(batch.column("doc_id").to_pylist(), batch.column("text").to_pylist(), strict=True)):
                words = kept = split_words(text)
                own = slice(bounds[row], bounds[row + 1])
                if own.start < own.stop:
                    at = firsts[own][holders[own] < doc_id]
                    edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + size, minlength=len(words) + 1)
                    kept = list(compress(words, (np.cumsum(edges) == 0).tolist()))
                out.append((doc_id, b" ".join(kept).decode(), len(words), len(words) - len(kept)))
            yield _record_batch(out, {"doc_id": pa.int64(), "text": pa.string(), "n_words": pa.int64(), "n_removed": pa.int64()})

    return by_id.join(drops, "id", "left").select("id.doc_id", "text", "drops").mapInArrow(
        drop, "doc_id long, text string, n_words long, n_removed long")
