"""Removal of lines that many documents repeat: menus, banners, licence notes."""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved

HOT = 1000
SPACE = " \t\n\x0b\x0c\r"


def lines_of(text: Column) -> Column:
    """The lines of a text; a null or empty one has one empty line."""
    return F.split(F.coalesce(text, F.lit("")), "\n", -1)


def line_digest(line: Column, min_length: int) -> Column:
    """128 bits of a line without its case (A-Z) and outer white space; null for lines of
    under ``min_length`` characters then, which are never compared."""
    trimmed = F.btrim(line, F.lit(SPACE))
    # lower() is faster but changes other letters too, so it is for pure ASCII.
    key = F.when(F.length(line) == F.octet_length(line), F.lower(trimmed)).otherwise(
        F.translate(trimmed, string.ascii_uppercase, string.ascii_lowercase))
    # As an array's element, the key is worked out once, not wherever it is named.
    digest = F.transform(F.array(key), lambda k: F.when(
        F.length(k) >= min_length, F.struct(F.xxhash64(k).alias("a"), F.xxhash64(F.lit(1), k).alias("b"))))[0]
    return F.when(F.length(line) >= min_length, digest)


def drop_repeated_lines(docs: DataFrame, min_length: int = 40, min_docs: int = 5) -> DataFrame:
    """``docs`` with all their columns, repeated lines cut from ``text``, and ``n_lines`` and
    ``n_dropped`` (long).

    A line that at least ``min_docs`` documents hold stays only in the document with the
    largest ``doc_id`` among them.  Short lines stay everywhere.  A null text stays null and
    has one empty line.  Repeated rows count as documents each, and are treated alike.  Rows
    without ``doc_id`` count too, and keep such a line only if no numbered document has it.
    """
    names = [c for c in docs.columns if c not in ("n_lines", "n_dropped")]
    # Only digests are shuffled here, once per document and line.
    held = docs.select("doc_id", F.explode(F.array_distinct(F.filter(
        F.transform(lines_of(F.col("text")), lambda x: line_digest(x, min_length)),
        lambda x: x.isNotNull()))).alias("line"))
    held = saved(held.select("doc_id", "line.a", "line.b"), "line-digests")
    frequent = saved(held.groupBy("a", "b").agg(F.count(F.lit(1)).alias("n"), F.max("doc_id").alias("keeper")).where(
        F.col("n") >= min_docs), "frequent-lines")
    # Lines that hold more than a HOT-th of all rows are under HOT in number.  They go to the rows,
    # wherever those are, so that the holders of one line don't meet in one task.
    bound = held.count() / HOT
    hot = F.broadcast(frequent.where(F.col("n") > bound))
    others = held.join(hot, ["a", "b"], "left_anti").join(frequent.where(F.col("n") <= bound), ["a", "b"])
    drops = held.join(hot, ["a", "b"]).unionByName(others).where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy(
        F.col("doc_id").alias("_id")).agg(F.collect_set(F.struct("a", "b")).alias("_drops"))
    rows = docs.select(F.struct(*names).alias("row")).join(drops, F.col("row.doc_id").eqNullSafe(F.col("_id")), "left")
    rows = rows.select("row", "_drops", lines_of(F.col("row.text")).alias("_lines"))
    rows = rows.withColumn("_kept", F.when(F.col("_drops").isNull(), F.col("_lines")).otherwise(F.filter(
        "_lines", lambda x: ~F.coalesce(F.array_contains("_drops", line_digest(x, min_length)), F.lit(False)))))
    text = F.when(F.col("row.text").isNotNull(), F.concat_ws("\n", "_kept"))
    return rows.select(*[text.alias(c) if c == "text" else F.col("row")[c].alias(c) for c in names],
                       F.size("_lines").cast("long").alias("n_lines"),
                       (F.size("_lines") - F.size("_kept")).cast("long").alias("n_dropped"))
