"""Runs of words against a search over all periods."""

import random

import pytest

from roadlake.llm import runs
from tests.llm.texts import documents, odd_texts


def brute(words, least):
    """All runs by definition: for each period, the longest stretches whose words agree."""
    found = {}
    for q in range(1, len(words) // 2 + 1):
        start = 0
        for i in range(q, len(words) + 1):
            if i == len(words) or words[i] != words[i - q]:
                if i - start >= max(least, 2 * q):
                    found.setdefault((start, i - start), q)  # the smallest period comes first
                start = i - q + 1
    kept = [w for i, w in enumerate(words) if not any(s + q <= i < s + n for (s, n), q in found.items())]
    return b" ".join(kept).decode(), sorted((*run, q) for run, q in found.items())


@pytest.mark.parametrize("tile", [48, 1 << 15])
def test_runs_equal_those_of_all_periods(spark, monkeypatch, tile):
    monkeypatch.setattr(runs, "TILE", tile)
    rand = random.Random(tile)
    texts = [t if t is None or len(t) < 5000 else t[:3000] for t in odd_texts(7, 20)]
    for period in (1, 2, 3, 5, 8, 13, 40, 90):
        part = [rand.choice("abcdefgh") for _ in range(period)]
        own = [rand.choice("abc") for _ in range(rand.randrange(60))]
        texts.append(" ".join(own + (part * 30)[:rand.randrange(2 * period + 12, 4 * period + 14)] + own))
    texts += ["x " * 700, "a b " * 300 + "b", " ".join(rand.choice("ab") for _ in range(400)), "a " * 11, "a " * 12]
    docs = documents(spark, texts).withColumnRenamed("score", "runs").withColumnRenamed("line", "number")
    found = runs.collapse_runs(docs)
    assert found.columns == [c for c in docs.columns if c != "runs"] + ["runs"]
    assert {r.doc_id: (r.text, list(map(tuple, r.runs))) for r in found.collect()} == {
        i: brute((t or "").encode().split(), 12) for i, t in enumerate(texts)}


@pytest.mark.parametrize("least", [2, 3, 7])
def test_short_runs_are_found_as_well(least):
    rand = random.Random(least)
    for _ in range(60):
        words = [rand.choice("ab") for _ in range(rand.randrange(1, 60))]
        numbers = runs.word_numbers(words)
        found = runs.find_runs(numbers, 1, len(words) // 2 + 1, least)
        expected = brute([w.encode() for w in words], least)[1]
        assert sorted((s, e - s, q) for q, s, e in found.tolist()) == expected
        assert runs.may_repeat(numbers, (least + 1) // 2) or not expected


def test_an_empty_table_has_no_rows(spark):
    assert runs.collapse_runs(documents(spark, ["a"]).limit(0)).count() == 0


def test_the_report_names_the_longest_run(spark):
    docs = documents(spark, ["a b c " * 5 + "x " * 15, "once", None])
    first, *others = runs.run_report(docs).orderBy("doc_id").collect()
    assert tuple(first)[:6] == (0, 2, 0, 15, 3, 5000)
    assert [tuple(r)[1:6] for r in others] == [(0, None, None, None, None)] * 2 and None not in others[1][6:]
