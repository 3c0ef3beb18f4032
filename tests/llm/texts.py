"""Small tables of made-up texts for the tests."""

from __future__ import annotations

import random

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, score string, row int, line string, pass string"


def documents(spark, texts, sources=None):
    """A row per text, with extra columns whose names operators might use themselves."""
    rows = [(i, t, "en", (sources or ["a"])[i % len(sources or "a")], len(t or ""), "x", 1, "y", "z") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, SCHEMA)


def odd_texts(seed: int = 0, n: int = 120) -> list[str | None]:
    """Sentences of few words, so that passages repeat, with copies, nulls, empty and long texts."""
    rand = random.Random(seed)
    words = ["Alpha", "beta,", "gamma", "délta", "EPSILON", "zeta", "eta.", "theta"]

    def text(size: int) -> str:
        return "".join(rand.choice(words) + rand.choice([" ", " ", " ", "\n", "\t ", " "]) for _ in range(size))

    texts: list[str | None] = [text(rand.choice([0, 1, 5, 20, 60])) for _ in range(n)]
    part = text(30)
    texts += [None, "", " \n ", part, part, part + text(9), text(9) + part, text(4000), "x" * 20000, texts[5]]
    return texts
