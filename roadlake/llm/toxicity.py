"""Toxicity of texts by a support vector machine over a subsequence string kernel.

Insults are written with letters left out, put in or set apart, and inflected.  So words are
compared by the three-letter subsequences that they share, which may have gaps: the kernel.
A text's features are how near its words come to each of some landmark words (Nystroem's
method), and a linear machine over these is trained on labelled texts.
"""

from __future__ import annotations

import math
import re
import string
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.slices import slices

DECAY = 0.6  # factor for each letter that a subsequence spans
REACH = 4  # letters from the first to the last of a subsequence, at most
GAPS = [(a, b) for b in range(2, REACH + 1) for a in range(1, b)]
NEAR = 0.45  # words less alike than this are unrelated and count as 0
REMEMBERED = 200_000  # words that a task remembers at most
LUCKY = 1  # landmarks that chance may choose
TEXT_AT_ONCE = 1_000_000  # bytes of the texts scored at once, unless one is longer
AT_ONCE = 20_000  # words compared with the landmarks at once
SPACED = re.compile(r"(?<!\S)(?:\S ){2,}\S(?!\S)")  # a word with its letters set apart


def subsequences(words: list[str]) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """The subsequences of three letters of all words: their word's number, code and weight;
    and each word's length as a vector, by which its kernel values are divided."""
    letters = np.frombuffer("".join(words).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    word = np.repeat(np.arange(len(words)), [len(w) for w in words])
    found = []
    for a, b in GAPS:
        first = np.flatnonzero(word[b:] == word[:len(word) - b]) if len(word) > b else np.zeros(0, np.int64)
        code = (letters[first] << 42) | (letters[first + a] << 21) | letters[first + b]
        found.append((word[first], code, np.full(len(first), DECAY ** b)))
    of, code, weight = (np.concatenate(x) for x in zip(*found, strict=True))
    return of, code, weight, np.sqrt(np.bincount(of, weight ** 2, len(words)))


@dataclass
class Landmarks:
    """Words with their subsequences as a table: a row of weights, one per word, for each code."""

    words: list[str]

    def __post_init__(self) -> None:
        of, code, weight, length = subsequences(self.words)
        self.codes, row = np.unique(code, return_inverse=True)
        self.table = np.zeros((len(self.codes), len(self.words)), np.float32)
        np.add.at(self.table, (row, of), weight / length[of])
        self.most = self.table.max(axis=1, initial=0)

    def likeness(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """The numbers of the words that are near a landmark, and a row for each with its kernel
        values (0 for landmarks that aren't near)."""
        none = np.zeros(0, np.int64), np.zeros((0, len(self.words)), np.float32)
        if not words or not len(self.codes):
            return none
        of, code, weight, length = subsequences(words)
        at = np.minimum(np.searchsorted(self.codes, code), len(self.codes) - 1)
        hit = self.codes[at] == code
        of, at, weight = of[hit], at[hit], weight[hit] / length[of[hit]]
        # No kernel value is over the sum of its largest terms.
        possible = np.bincount(of, weight * self.most[at], len(words)) >= NEAR
        hit = possible[of]
        if not hit.any():
            return none
        of, at, weight = of[hit], at[hit], weight[hit]
        order = np.argsort(of, kind="stable")
        of, at, weight = of[order], at[order], weight[order]
        starts = np.flatnonzero(np.append(True, of[1:] != of[:-1]))
        values = np.add.reduceat(self.table[at] * weight[:, None].astype(np.float32), starts, axis=0)
        values[values < NEAR] = 0
        near = values.any(axis=1)
        return of[starts][near], values[near]


@dataclass
class Model:
    """Landmarks, their factors in a text's margin, and the line from margins to scores."""

    landmarks: Landmarks
    factors: np.ndarray
    slope: float
    offset: float

    def score(self, nearness: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(self.slope * (nearness @ self.factors) + self.offset, -30, 30)))


def words_of(text: str) -> set[str]:
    text = text.lower()
    return {*text.split(), *(m[0].replace(" ", "") for m in SPACED.finditer(text))}


def nearness(texts: Iterator[list[str | None]], landmarks: Landmarks) -> Iterator[np.ndarray]:
    """For each list of texts a row per text: its words' largest kernel value by landmark."""
    known: dict[str, np.ndarray | None] = {}
    for some in texts:
        split = [words_of(t) if t else set() for t in some]
        if len(known) > REMEMBERED:
            known.clear()
        new = list(set().union(*split).difference(known))
        known.update(dict.fromkeys(new))
        for at in range(0, len(new), AT_ONCE):
            which, values = landmarks.likeness([w.strip(string.punctuation) for w in new[at:at + AT_ONCE]])
            known.update((new[at + i], v) for i, v in zip(which, values, strict=True))
        out = np.zeros((len(some), len(landmarks.words)), np.float32)
        for row, words in enumerate(split):
            near = [v for v in map(known.__getitem__, words) if v is not None]
            if near:
                out[row] = np.max(near, axis=0)
        yield out


def _labelled_sample(docs: DataFrame, labels: DataFrame, max_rows: int) -> DataFrame:
    """``text, toxic`` of at most ``max_rows`` labelled documents, half of them of each label
    at most, chosen by a hash of their id."""
    halves = [labels.where(F.col("toxic") == label).select(F.col("doc_id").alias("_id"), "toxic").orderBy(
        F.xxhash64("_id"), "_id").limit(max_rows // 2) for label in (0, 1)]
    chosen = F.broadcast(halves[0].union(halves[1]))  # at most max_rows ids
    return docs.join(chosen, docs["doc_id"] == chosen["_id"]).select("text", "toxic")


def _choose_landmarks(sample: DataFrame, most: int) -> list[str]:
    """Words that toxic texts have oftener than chance explains, the clearest first, unlike each other.

    If a word had nothing to do with the labels, the odds of finding it in so many toxic texts would
    be under exp(-evidence).  The bound lets chance choose ``LUCKY`` words, on average."""
    words = F.array_distinct(F.split(F.lower("text"), r"[^\p{L}]+"))
    seen = sample.select("toxic", F.explode(words).alias("word")).where(F.length("word").between(3, 40))
    of = {r["toxic"]: r["count"] for r in sample.groupBy("toxic").count().collect()}
    bad, good = of.get(1, 0), of.get(0, 0)
    if not bad or not good:
        return []
    counts = seen.groupBy("word").agg(F.count(F.lit(1)).alias("n"), F.sum("toxic").alias("bad"))
    share, usual = F.col("bad") / F.col("n"), bad / (bad + good)
    clean = F.when(share < 1, (1 - share) * F.log((1 - share) / (1 - usual))).otherwise(0.0)
    evidence = F.when(share > usual, F.col("n") * (share * F.log(share / usual) + clean)).otherwise(0.0)
    bound = math.log(max(1, seen.select("word").distinct().count()) / LUCKY)
    telling = [r["word"] for r in counts.withColumn("evidence", evidence).where(F.col("evidence") > bound).orderBy(
        F.desc("evidence"), "word").limit(20 * most).collect()]
    chosen: list[str] = []
    for word in telling:
        if len(chosen) < most and (not chosen or not (Landmarks(chosen).likeness([word])[1] > 0.8).any()):
            chosen.append(word)
    return chosen


def _support_vector_machine(x: np.ndarray, y: np.ndarray, strength: float = 1.0) -> np.ndarray:
    """Weights that minimise squared hinge losses, both classes counting alike, by Newton steps."""
    x = np.hstack([x, np.ones((len(x), 1))])
    balance = np.where(y > 0, 0.5 / max(1, (y > 0).sum()), 0.5 / max(1, (y < 0).sum())) * len(y)
    weights = np.zeros(x.shape[1])
    for _ in range(50):
        inside = y * (x @ weights) < 1
        own = x[inside] * balance[inside, None]
        new = np.linalg.solve(own.T @ x[inside] + strength * np.eye(x.shape[1]), own.T @ y[inside])
        if np.allclose(new, weights, atol=1e-9):
            break
        weights = new
    return weights


def train(docs: DataFrame, labels: DataFrame, max_rows: int = 20_000, max_landmarks: int = 96) -> Model:
    """A model of ``labels`` (``doc_id``, ``toxic`` 0 or 1) on the texts of ``docs``.

    It learns from at most ``max_rows`` labelled documents, of which only features reach the
    driver.  Without labels of both kinds, every score is the share of toxic ones (or 0).
    """
    sample = _labelled_sample(docs, labels, max_rows)
    landmarks = Landmarks(_choose_landmarks(sample, max_landmarks))
    schema = "toxic int, nearness array<float>"

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        labels: list[pa.Array] = []

        def texts() -> Iterator[list]:
            for batch in slices(batches, most=TEXT_AT_ONCE):
                labels[:] = [batch.column("toxic").cast(pa.int32())]
                yield batch.column("text").to_pylist()

        for rows in nearness(texts(), landmarks):
            yield pa.RecordBatch.from_arrays([labels[0], pa.array(list(rows), pa.list_(pa.float32()))], names=["toxic", "nearness"])

    found = sample.mapInArrow(features, schema).toPandas()
    y = np.where(found["toxic"] == 1, 1.0, -1.0)
    share = float((y > 0).mean()) if len(y) else 0.0
    if not landmarks.words:
        return Model(landmarks, np.zeros(0), 0.0, float(np.log((share + 1e-9) / (1 - share + 1e-9))))
    x = np.array(found["nearness"].tolist(), float)
    # Features whose inner products are kernel values: nearness times the root of the landmarks' inverse kernel matrix.
    kernel = landmarks.table.T.astype(float) @ landmarks.table
    values, vectors = np.linalg.eigh(kernel)
    root = vectors / np.sqrt(np.maximum(values, 1e-3)) @ vectors.T
    weights = _support_vector_machine(x @ root, y)
    factors = root @ weights[:-1]
    # A logistic curve of the margin gives the score.
    margin = np.column_stack([x @ factors + weights[-1], np.ones(len(x))])
    line = np.zeros(2)
    for _ in range(30):
        p = 1 / (1 + np.exp(-np.clip(margin @ line, -30, 30)))
        slope = margin.T @ ((y > 0) - p) - 1e-2 * line
        line += np.linalg.solve((margin * (p * (1 - p))[:, None]).T @ margin + 1e-2 * np.eye(2), slope)
    return Model(landmarks, factors, float(line[0]), float(line[0] * weights[-1] + line[1]))


def with_toxicity(docs: DataFrame, model: Model, name: str = "score") -> DataFrame:
    """``docs`` with ``name`` (double, 0 to 1): the toxicity of the whole ``text``.  Null and
    empty texts have the score of a text without any insult, and repeated rows score alike."""
    keep = [c for c in docs.columns if c != name]
    schema = docs.select(*keep, F.lit(0.0).alias(name)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        now: list[pa.RecordBatch] = []

        def texts() -> Iterator[list]:
            for batch in slices(batches, most=TEXT_AT_ONCE):
                now[:] = [batch]
                yield batch.column("text").to_pylist()

        for rows in nearness(texts(), model.landmarks):
            yield pa.RecordBatch.from_arrays([*now[0].columns, pa.array(model.score(rows), pa.float64())], names=[*keep, name])

    return docs.select(*keep).mapInArrow(run, schema)
