"""From raw documents to packed training sequences.

Each stage takes the documents that the one before it kept, as a table with the columns of
``documents``, and returns such a table; the last returns the packed pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import lines, mixing, packing, simhash, toxicity
from roadlake.llm.store import saved
from roadlake.llm.tokens import with_token_counts


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that a model of the labelled ones doesn't find toxic."""
    model = toxicity.train(docs, spark.read.parquet(f"{root}/labels.parquet"))
    return toxicity.with_toxicity(docs, model, "_toxicity").where("_toxicity < 0.3").select(*docs.columns)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """All documents, without lines of 40 characters or more that 5 documents have, but for one."""
    kept = lines.drop_repeated_lines(docs, min_length=40, min_docs=5)
    return kept.withColumn("n_chars", F.length("text").cast("long")).select(*docs.columns)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each group with nearly the same SimHash fingerprint."""
    return simhash.one_per_group(docs, shingle=3, max_bits=2)


def mix_sources(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Every document once, and those of small sources more often, so that the sources' entropy
    reaches 90% of that of equal ones."""
    return mixing.mix(with_token_counts(docs), evenness=0.9, max_repeats=4.0).select(*docs.columns)


def pack_sequences(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """The documents' tokens in pieces, with their places in sequences of 2048 tokens."""
    return packing.pack_documents(docs, size=2048, with_ids=True)


STAGES = [
    ("toxicity", drop_toxic),
    ("line dedup", drop_repeated_lines),
    ("near-duplicates", drop_near_duplicates),
    ("source mixing", mix_sources),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the documents in ``root``; each stage's result is stored before the next."""
    docs = spark.read.parquet(f"{root}/documents.parquet")
    for number, (_, stage) in enumerate(STAGES):
        docs = stage(spark, docs, root)
        if number < len(STAGES) - 1:
            docs = saved(docs, "corpus-stage")
    return docs
