"""Stretches of text that repeat themselves, like a stuck record, cut to their first round.

A run is a stretch of words in which each word equals the one a period before it, at least two
periods long.  To find runs of any period in texts of any length, a text is cut into overlapping
tiles, small ones for short periods and larger ones for each doubling of the period.  Tiles are
solved apart from each other, and what they find of one run is stitched together.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from roadlake.llm.slices import slices
from roadlake.llm.store import saved

TILE = 1 << 15  # words of the smallest tiles; a shorter text is one tile
RUNS = "array<struct<start: bigint, length: bigint, period: bigint>>"


def word_numbers(words: list[bytes]) -> np.ndarray:
    numbers = {word: i for i, word in enumerate(dict.fromkeys(words))}
    return np.fromiter(map(numbers.__getitem__, words), np.int32, len(words))


def may_repeat(numbers: np.ndarray, size: int) -> bool:
    """False if no ``size`` neighbouring words recur; they do in every run of twice as many words."""
    if len(numbers) <= size:
        return False
    mixed = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    sums = np.zeros(len(numbers) - size + 1, np.uint64)
    for i in range(size):
        sums = sums * np.uint64(0x100000001B3) + mixed[i:len(mixed) - size + 1 + i]
    sums.sort()
    return bool((sums[1:] == sums[:-1]).any())


def tiles(size: int, least: int) -> Iterator[tuple[int, int, int, int]]:
    """Start, end, and the periods from and up to, of a text's tiles.  Every stretch of two periods
    (and of ``least`` words) lies in a tile for its period."""
    width, low = max(TILE, 4 * least), 1
    while width < size:
        shared = width // 4
        for start in range(0, size - shared, width - shared):
            yield start, min(size, start + width), low, shared // 2
        low, width = shared // 2, 2 * width
    yield 0, size, low, size // 2 + 1


def _stretch_names(numbers: np.ndarray) -> list[np.ndarray]:
    """For each power of two, a number per place that equal stretches of that many words share;
    up to the power at which no stretch recurs."""
    names, width = [np.unique(numbers, return_inverse=True)[1].astype(np.int64)], 1
    while 2 * width <= len(numbers):
        last = names[-1]
        both, name = np.unique(last[:-width] * len(numbers) + last[width:], return_inverse=True)
        if len(both) == len(name):
            break
        names.append(name)
        width *= 2
    return names


def _agreement(names: list[np.ndarray], left: np.ndarray, right: np.ndarray, step: int) -> np.ndarray:
    """How many words from ``left`` on equal those from ``right`` on (``step`` 1), or how many before
    them do (``step`` -1): the Z-function of the text from ``left``, at ``right``."""
    length = np.zeros(len(left), np.int64)
    for level in range(len(names) - 1, -1, -1):
        name, width = names[level], 1 << level
        a, b = (left + length, right + length) if step > 0 else (left - length - width, right - length - width)
        inside = np.flatnonzero((a >= 0) & (b < len(name)))
        length[inside[name[a[inside]] == name[b[inside]]]] += width
    return length


def find_runs(numbers: np.ndarray, low: int, high: int, least: int) -> np.ndarray:
    """Period, start and end of all runs in a tile with a period from ``low`` up to ``high`` (excluded)
    and ``least`` words or more.

    Periods of one octave are compared at boundaries so close that each run has one where its words
    agree with those a period on.  How far they agree to both sides gives the run's ends.
    """
    size, names = len(numbers), _stretch_names(numbers)
    apart = 1 << ((least + 1) // 2).bit_length() - 1  # between boundaries
    found, first = [np.zeros((0, 3), np.int64)], 1
    # In a run, words agree over ``apart`` places, so over half of them to one side of a boundary.
    while first <= size // 2 and (half := max(1, apart // 2)).bit_length() <= len(names):
        periods = np.arange(max(low, first), min(high, 2 * apart, size // 2 + 1))
        at, period = (x.ravel() for x in np.meshgrid(np.arange(0, size, apart), periods, indexing="ij"))
        name = np.append(names[half.bit_length() - 1], np.full(half, -1))  # no stretch starts near the end
        inside = at + period < size
        at, period = at[inside], period[inside]
        ahead = (name[at] == name[at + period]) & (name[at + period] >= 0)
        behind = (at >= half) & (name[at - half] == name[at + period - half])
        at, period = at[ahead | behind], period[ahead | behind]
        after, before = (_agreement(names, at, at + period, step) for step in (1, -1))
        real = (before + after >= period) & (before + after + period >= least)
        found.append(np.column_stack([period, at - before, at + period + after])[real])
        first = apart = 2 * apart
    runs = np.concatenate(found)
    # A run also has the multiples of its period: the smallest counts.
    runs = runs[np.lexsort(runs.T)]
    return runs[np.append(True, (runs[1:, 1:] != runs[:-1, 1:]).any(axis=1))[:len(runs)]]


def _kept(words: list[bytes], runs: list[dict]) -> bytes:
    """The words but for those that a run repeats."""
    depth = np.zeros(len(words) + 1, np.int64)
    for run in runs:
        depth[run["start"] + run["period"]] += 1
        depth[run["start"] + run["length"]] -= 1
    return b" ".join(word for word, repeated in zip(words, np.cumsum(depth).tolist()) if not repeated)


def collapse_runs(docs: DataFrame, least: int = 12) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, sorted by start, then period), and in
    ``text`` the words, joined by single spaces, without those that runs repeat.

    Words are parted by white space (ASCII) and numbered from 0.  A run is at least ``least`` words and
    two periods long, no neighbouring word continues it, and its period is the smallest it has.  A word
    goes if it lies in a run behind that run's first period.  Null and empty texts have no words and
    give empty texts.  Rows are treated one by one, repeated ones too; a ``runs`` column is replaced.
    """
    names = [c for c in docs.columns if c != "runs"]
    rest = F.struct(*[c for c in names if c != "text"]).alias("rest")
    table = docs.select(rest, "text")

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at = TaskContext.get().partitionId() << 40
        for batch in slices(batches):
            split = [(t or "").encode().split() for t in batch.column("text").to_pylist()]
            repeats = [may_repeat(word_numbers(words), (least + 1) // 2) for words in split]
            texts = pa.array([b" ".join(words) for words in split], pa.binary()).cast(pa.string())
            numbers = pa.array(range(at, at + len(split)), pa.int64())
            yield pa.RecordBatch.from_arrays([batch.column("rest"), texts, numbers, pa.array(repeats)],
                                             names=["rest", "text", "number", "repeats"])
            at += len(split)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            for number, text in zip(batch.column("number").to_pylist(), batch.column("text").to_pylist(), strict=True):
                words = word_numbers(text.encode().split())
                for start, end, low, high in tiles(len(words), least):
                    yield pa.RecordBatch.from_pydict({
                        "number": [number], "start": pa.array([start], pa.int64()), "low": pa.array([low], pa.int64()),
                        "high": pa.array([high], pa.int64()), "words": pa.array([words[start:end]], pa.list_(pa.int32()))})

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches, "words"):
            found = []
            for row, (start, low, high) in enumerate(zip(*(batch.column(c).to_pylist() for c in ("start", "low", "high")), strict=True)):
                runs = find_runs(batch.column("words")[row].values.to_numpy(), low, high, least)
                found.append(np.column_stack([np.full(len(runs), row), runs[:, 0], runs[:, 1:] + start]))
            row, *columns = np.concatenate(found).T
            yield pa.RecordBatch.from_arrays([batch.column("number").take(pa.array(row)), *map(pa.array, columns)],
                                             names=["number", "period", "start", "end"])

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            texts = [_kept(text.encode().split(), runs or []) for text, runs in zip(
                batch.column("text").to_pylist(), batch.column("runs").to_pylist(), strict=True)]
            yield batch.set_column(1, "text", pa.array(texts, pa.binary()).cast(pa.string()))

    read_schema = table.select("rest", "text", F.lit(0).cast("long").alias("number"), F.lit(True).alias("repeats")).schema
    own = saved(table.mapInArrow(read, read_schema), "document-words")
    dealt = own.where("repeats").select("number", "text").mapInArrow(
        cut, "number long, start long, low long, high long, words array<int>")
    # Tiles are small but take long, so they are dealt to all partitions, however few bytes they are.
    dealt = dealt.repartition(int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions")), "number", "low", "start")
    parts = dealt.mapInArrow(solve, "number long, period long, start long, end long")
    # Parts of one run overlap by its period or more, two runs of one period by less.
    run = Window.partitionBy("number", "period").orderBy("start", "end")
    new = F.col("start") > F.max("end").over(run.rowsBetween(Window.unboundedPreceding, -1)) - F.col("period")
    stitched = parts.withColumn("_new", F.coalesce(new, F.lit(True)).cast("long")).withColumn("_run", F.sum("_new").over(run)).groupBy(
        "number", "period", "_run").agg(F.min("start").alias("start"), F.max("end").alias("end"))
    runs = stitched.groupBy("number", "start", "end").agg(F.min("period").alias("period")).groupBy("number").agg(
        F.sort_array(F.collect_list(F.struct("start", (F.col("end") - F.col("start")).alias("length"), "period"))).cast(RUNS).alias("runs"))
    none = F.array().cast(RUNS).alias("runs")
    repeating = own.where("repeats").join(runs, "number", "left").select("rest", "text", F.coalesce("runs", none).alias("runs"))
    whole = own.where("not repeats").select("rest", "text", none).unionByName(repeating.mapInArrow(collapse, repeating.schema))
    return whole.select(*["text" if c == "text" else f"rest.{c}" for c in names], "runs")


def run_report(docs: DataFrame, least: int = 12) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, how many runs its text has, where the longest is (the first of
    equals; nulls without a run), how often it goes round in thousandths, and digests of all runs and of
    the text left by ``collapse_runs``."""
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r.length.alias("length"), (-r.start).alias("start"), (-r.period).alias("period"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    found = collapse_runs(docs.select("doc_id", "text"), least).withColumn("longest", longest)
    return found.select(
        "doc_id", F.size("runs").cast("long").alias("n_runs"), (-F.col("longest.start")).alias("start"), "longest.length",
        (-F.col("longest.period")).alias("period"),
        F.floor(1000 * F.col("longest.length") / -F.col("longest.period")).alias("exponent_milli"),
        F.sha2(F.concat_ws("", lines).cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("text").cast("binary"), 256).alias("collapsed_sha256"))
