"""Ready-made jobs ``(spark, root) -> DataFrame`` over the tables of one folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from roadlake.llm import byte_pairs, lines, mixing, neighbours, packing, passages, simhash, token_counts, top_k, toxicity
from roadlake.llm.tokens import with_token_counts


def _table(spark: SparkSession, root: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{root}/{name}.parquet")


def pack_corpus(spark: SparkSession, root: str) -> DataFrame:
    """All documents packed into sequences of 2048 tokens: one row per piece with its place."""
    return packing.pack_documents(_table(spark, root, "documents"), size=2048)


def corpus_near_duplicates(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and near-duplicate group."""
    groups = simhash.near_duplicates(_table(spark, root, "documents"), shingle=3, max_bits=2)
    return groups.withColumn("fingerprint", F.lpad(F.lower(F.hex("fingerprint")), 16, "0"))


def corpus_line_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its lines, how many went as repeated, and a digest of the text left."""
    kept = lines.drop_repeated_lines(_table(spark, root, "documents"), min_length=40, min_docs=5)
    digest = F.sha2(F.coalesce("text", F.lit("")).cast("binary"), 256)
    return kept.select("doc_id", "n_lines", "n_dropped", digest.alias("kept_sha256"))


def corpus_token_counts(spark: SparkSession, root: str) -> DataFrame:
    """Documents and tokens within, over and cut by every context limit that is a document's length."""
    return token_counts.context_report(token_counts.length_histogram(_table(spark, root, "documents")))


def corpus_mix(spark: SparkSession, root: str) -> DataFrame:
    """The reading schedule of a corpus whose small sources are raised until the sources'
    entropy is 95% of that of equal ones: one row per reading of a document."""
    docs = _table(spark, root, "documents").select("doc_id", "source", "text")
    counted = with_token_counts(docs).drop("text")
    return mixing.mix(counted, evenness=0.95, max_repeats=4.0)


def embedding_products(spark: SparkSession, root: str) -> DataFrame:
    """The 5 largest inner products with all other vectors, for every 50th vector."""
    vectors = _table(spark, root, "embeddings")
    return top_k.largest_products(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def embedding_neighbours(spark: SparkSession, root: str) -> DataFrame:
    """The 5 nearest other vectors by cosine that hashing finds, for every 50th vector."""
    vectors = _table(spark, root, "embeddings")
    return neighbours.nearest_neighbours(vectors, vectors.where("vec_id % 50 = 0"), k=5)


def corpus_toxicity(spark: SparkSession, root: str) -> DataFrame:
    """Every document's toxicity, learned from three quarters of the labels; ``held_out`` marks
    the documents whose labels were not used."""
    docs, labels = _table(spark, root, "documents"), _table(spark, root, "labels")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    model = toxicity.train(docs, labels.where(~held_out))
    scored = toxicity.with_toxicity(docs.select("doc_id", "text"), model)
    return scored.select("doc_id", held_out.alias("held_out"), "score", (F.col("score") >= 0.3).cast("int").alias("predicted"))


def corpus_passage_dedup(spark: SparkSession, root: str) -> DataFrame:
    """Per document: its words, how many went because an earlier document has the passage of 13
    words or more that they are in, and a digest of the text left."""
    kept = passages.drop_repeated_passages(_table(spark, root, "documents"), size=13)
    return kept.select("doc_id", "n_words", "n_removed", F.sha2(F.col("text").cast("binary"), 256).alias("kept_sha256"))


def corpus_byte_pairs(spark: SparkSession, root: str) -> DataFrame:
    """Per document: how many tokens it has, a digest of their ids, and one of what they decode to."""
    encoded = byte_pairs.encode(_table(spark, root, "documents").select("doc_id", "text")).select(
        "doc_id", F.size("ids").cast("long").alias("n_tokens"), "ids",
        F.sha2(F.concat_ws(" ", F.col("ids").cast("array<string>")).cast("binary"), 256).alias("ids_sha256"))
    return byte_pairs.decode(encoded).select(
        "doc_id", "n_tokens", "ids_sha256", F.sha2("text", 256).alias("decoded_sha256"))
