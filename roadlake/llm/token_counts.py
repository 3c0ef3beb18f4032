"""Exact counts of a corpus's tokens for every context limit."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.llm.tokens import with_token_counts
from roadlake.operators.ordered import running_sums


def length_histogram(docs: DataFrame, vocabulary_path: str | None = None) -> DataFrame:
    """``n_tokens, n_docs`` (long): how many documents encode to each length.  A null text
    has length 0; repeated rows count each."""
    counted = with_token_counts(docs.select("text"), vocabulary_path=vocabulary_path)
    return counted.groupBy("n_tokens").agg(F.count(F.lit(1)).alias("n_docs"))


def context_report(histogram: DataFrame) -> DataFrame:
    """What each context limit means for the corpus: one row per length that occurs.

    ``context_limit, n_docs`` (of just that length), ``docs_longer`` and ``tokens_longer``
    (documents over the limit), ``share_within`` (of documents up to the limit: the limit is
    that quantile of the lengths), ``tokens_kept`` (if longer documents are truncated to the
    limit) and ``tokens_total``.  Between two lengths, ``tokens_kept`` grows by the number of
    longer documents per token, so the rows answer every limit.  An empty table has no rows.
    """
    histogram = saved(histogram, "token-lengths")
    total = histogram.agg(F.coalesce(F.sum("n_docs"), F.lit(0)).alias("docs"),
                          F.coalesce(F.sum(F.col("n_docs") * F.col("n_tokens")), F.lit(0)).alias("tokens")).first()
    rows = histogram.select("n_tokens", "n_docs", (-F.col("n_tokens")).alias("_down"), F.lit(0).alias("_all"))
    # Sums over this length and all longer ones.
    suffix = running_sums(rows, ["_all"], "_down", {
        "_docs": F.col("n_docs"), "_tokens": F.col("n_docs") * F.col("n_tokens")}, width=4096)
    longer = F.col("_docs") - F.col("n_docs")
    tokens_longer = F.col("_tokens") - F.col("n_docs") * F.col("n_tokens")
    return suffix.select(
        F.col("n_tokens").alias("context_limit"), "n_docs", longer.alias("docs_longer"),
        tokens_longer.alias("tokens_longer"),
        (1 - longer / F.lit(total["docs"])).alias("share_within"),
        (F.lit(total["tokens"]) - tokens_longer + longer * F.col("n_tokens")).alias("tokens_kept"),
        F.lit(total["tokens"]).cast("long").alias("tokens_total"))
