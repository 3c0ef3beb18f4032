"""The toxicity model on labelled texts that the test makes up, insults included."""

import random

from pyspark.sql import functions as F

from roadlake.llm import toxicity
from tests.llm.texts import documents

INSULTS = ["blockhead", "nitwit", "dunderklutz"]


def test_disguised_insults_are_found_and_clean_texts_left_alone(spark):
    rand = random.Random(0)
    syllables = ["ta", "ren", "mo", "il", "sha", "ve", "con", "ur"]

    def text(insult=None):
        words = ["".join(rand.choices(syllables, k=rand.randint(1, 4))) for _ in range(30)]
        return " ".join(words[:15] + [insult] * bool(insult) + words[15:])

    marks = [int(i % 4 == 0) for i in range(1200)]
    docs = documents(spark, [text(rand.choice(INSULTS) if m else None) for m in marks])
    labels = docs.select("doc_id", F.when(F.col("doc_id") % 4 == 0, 1).otherwise(0).alias("toxic"))
    model = toxicity.train(docs, labels, max_rows=1000)
    disguised = ["bl.ockhead", "nit-wit", "nitwits", "b l o c k h e a d", "DUNDERKLUTZ!", "dunderxklutz"]
    new = [text(x) for x in disguised] + [text() for _ in range(100)] + [None, "", "a"]
    scores = [r["score"] for r in toxicity.with_toxicity(documents(spark, new), model).orderBy("doc_id").collect()]
    assert min(scores[:6]) > 0.3 > max(scores[6:]) and 0 <= min(scores)


def test_without_both_labels_the_score_is_their_share(spark):
    docs = documents(spark, ["a", None])
    for toxic, score in ((0, 0.0), (1, 1.0), (None, 0.0)):
        labels = docs.select("doc_id", F.lit(toxic).cast("int").alias("toxic"))
        found = toxicity.with_toxicity(docs, toxicity.train(docs, labels)).collect()
        assert all(abs(r["score"] - score) < 1e-6 for r in found)


def test_one_long_text_of_new_words_needs_little_memory():
    import tracemalloc

    rand = random.Random(1)
    text = " ".join("".join(rand.choices("abcdefghijklmnop", k=9)) for _ in range(200_000)) + " nitwit"
    landmarks = toxicity.Landmarks(INSULTS)
    tracemalloc.start()
    rows = next(toxicity.nearness(iter([[text, None]]), landmarks))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert rows[0].max() > 0.99 and not rows[1].any() and peak < 100_000_000


def test_repeated_rows_score_alike_and_empty_tables_have_no_rows(spark):
    docs = documents(spark, ["you nitwit", "well met"] * 100)
    model = toxicity.train(docs, docs.select("doc_id", F.when(F.col("doc_id") % 2 == 0, 1).otherwise(0).alias("toxic")))
    assert toxicity.with_toxicity(docs, model).select("text", "score").distinct().count() == 2
    none = docs.limit(0)
    assert toxicity.with_toxicity(none, toxicity.train(none, none.selectExpr("doc_id", "1 as toxic"))).count() == 0
