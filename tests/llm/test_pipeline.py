"""The corpus pipeline stage by stage, on documents that the test makes up."""

import random

import pytest

import corpus_pipeline
from tests.llm.texts import SCHEMA

LINE = "All rights reserved, and so is the good seat by the window."


@pytest.fixture(scope="module")
def root(spark, tmp_path_factory):
    rand, folder = random.Random(0), str(tmp_path_factory.mktemp("corpus"))
    words = ["".join(rand.choices("abcdefgh", k=6)) for _ in range(3000)]
    texts = [" ".join(rand.choices(words, k=60)) for _ in range(900)]
    texts = [t + " nitwit" if i % 3 == 0 else t for i, t in enumerate(texts)]  # the insult that labels mark
    texts += [f"{LINE}\n{' '.join(rand.choices(words, k=40))}" for _ in range(8)]
    texts += [texts[1]] * 3 + [None, ""]
    rows = [(i, t, "en", "big" if i % 5 else "small", len(t or ""), "x", 1, "y", "z") for i, t in enumerate(texts)]
    spark.createDataFrame([*rows, rows[2]], SCHEMA).write.parquet(f"{folder}/documents.parquet")
    spark.createDataFrame([(i, int(i % 3 == 0)) for i in range(600)], "doc_id long, toxic int").write.parquet(f"{folder}/labels.parquet")
    return folder


def test_each_stage_does_its_part(spark, root):
    docs = spark.read.parquet(f"{root}/documents.parquet")
    names = [name for name, _ in corpus_pipeline.STAGES]
    assert names == ["toxicity", "line dedup", "near-duplicates", "source mixing", "packing"]
    kept = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        docs = stage(spark, docs, root).cache()
        assert docs.columns == SCHEMA.replace(",", "").split()[::2]
        kept[name] = docs.collect()
    assert {r.doc_id for r in kept["toxicity"]} == {i for i in range(913) if i >= 900 or i % 3}
    assert sum(LINE in (r.text or "") for r in kept["line dedup"]) == 1 and len(kept["line dedup"]) == len(kept["toxicity"])
    ids = [r.doc_id for r in kept["near-duplicates"]]
    assert len(ids) == len(set(ids)) == len({r.doc_id for r in kept["toxicity"]}) - 4  # three copies, and null is like empty
    assert {r.doc_id for r in kept["source mixing"]} == set(ids)
    packed = corpus_pipeline.STAGES[-1][1](spark, docs, root)
    assert packed.where("piece = 0").count() == len(kept["source mixing"])


def test_the_whole_run_packs_what_is_left(spark, root):
    packed = corpus_pipeline.run(spark, root)
    assert packed.count() > 500 and packed.where("length < 1 or length > 2048").count() == 0


def test_an_empty_corpus_gives_no_sequences(spark, root, tmp_path):
    for name in ("documents", "labels"):
        spark.read.parquet(f"{root}/{name}.parquet").limit(0).write.parquet(f"{tmp_path}/{name}.parquet")
    assert corpus_pipeline.run(spark, str(tmp_path)).count() == 0
