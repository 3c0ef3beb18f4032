"""Mixing of a corpus's sources to target weights.

Sources are weighted by their share of tokens to a power (the exponent) of at most 1: lower
exponents favour small sources more.  The weights become whole and partial passes over each
source's documents, in an order of permuted blocks that differs from pass to pass.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roadlake.llm.store import saved
from roadlake.operators.ordered import running_sums

BLOCKS = 4096  # blocks that each source's documents are dealt to
_SPOTS = 1 << 62  # places in the order of a pass


def _bisect(shares: DataFrame, holds: Column, rounds: int = 6, cuts: int = 32) -> float:
    """The largest exponent from 0 to 1 for which ``holds``, a condition on ``entropy`` and
    ``repeats`` that ends at some exponent; 0 if it never holds.

    Each round halves the interval five times at once: one job tries all the exponents that
    those halvings could reach, over one row per source.
    """
    low, width = 0.0, 1.0
    for _ in range(rounds):
        tried = [low + width * i / cuts for i in range(cuts + 1)]
        at = shares.select("share", F.explode(F.array(*map(F.lit, tried))).alias("exponent"))
        raised = F.pow("share", F.col("exponent"))
        times = raised / F.col("share")
        # With weights r / sum(r), entropy is log(sum(r)) - sum(r log r) / sum(r).
        found = at.groupBy("exponent").agg(
            (F.log(F.sum(raised)) - F.sum(raised * F.log(raised)) / F.sum(raised)).alias("entropy"),
            (F.max(times) / F.min(times)).alias("repeats"))
        low = found.where(holds).agg(F.max("exponent")).first()[0] or low
        width = min(width / cuts, 1.0 - low)
    return low


def source_weights(counted: DataFrame, evenness: float = 0.9, max_repeats: float = 4.0) -> DataFrame:
    """``source, tokens, exponent, weight, repeats`` from rows with ``source`` and ``n_tokens``.

    The exponent is the largest at which the weights' entropy is at least ``evenness`` of what
    equal weights have.  It rises if a source would then be read over ``max_repeats`` times.
    ``repeats`` is how often each source is read: once for the one that is read least, so that
    every document is used.  Null is a source of its own; sources without tokens are left out.
    """
    tokens = saved(counted.groupBy("source").agg(F.sum("n_tokens").alias("tokens")).where("tokens > 0"), "sources")
    total, n = tokens.agg(F.sum("tokens"), F.count(F.lit(1))).first()
    shares = tokens.withColumn("share", F.col("tokens") / F.lit(total))
    exponent = 1.0
    if n > 1:
        even = _bisect(shares, F.col("entropy") >= evenness * math.log(n) - 1e-12)
        # Sources are read more evenly often as the exponent rises: this is the last one that is too low.
        exponent = max(even, _bisect(shares, F.col("repeats") > max_repeats))
    raised = F.pow("share", F.lit(exponent))
    least, whole = shares.agg(F.min(raised / F.col("share")), F.sum(raised)).first()
    return shares.select("source", "tokens", F.lit(exponent).alias("exponent"), (raised / F.lit(whole)).alias("weight"),
                         (raised / F.col("share") / F.lit(least)).alias("repeats"))


def _number(*parts: Column) -> Column:
    """A pseudo-random number from 0 to 2**62 - 1."""
    return F.shiftrightunsigned(F.xxhash64(*parts), 2)


def draw(counted: DataFrame, weights: DataFrame, seed: int = 0) -> DataFrame:
    """The rows of ``counted`` (``doc_id``, ``source``, ``n_tokens`` and any others) as often as
    their source is read, with ``pass`` (int, from 0) and ``progress`` (double, from 0 to about 1).

    Reading in order of ``progress`` meets all sources at their weights all the way.  Every
    row is in all whole passes; the last pass of a source stops when its token budget is
    spent.  Rows without tokens are drawn like others.  Columns of those names are replaced.
    """
    names = [c for c in counted.columns if c not in ("pass", "progress")]
    rows = counted.select(F.struct(*names).alias("_row"), F.col("source").alias("_source"), F.col("n_tokens").alias("_n"))
    read = weights.select(F.struct("source").alias("_of"), "repeats", F.floor("repeats").alias("_whole"), (
        F.col("repeats") % 1 * F.col("tokens")).alias("_budget"))
    rows = rows.withColumn("_of", F.struct(F.col("_source").alias("source"))).join(read, "_of", "left")
    rows = rows.fillna({"repeats": 1.0, "_whole": 1, "_budget": 0.0})
    order = _number(F.lit(seed), F.col("_row.doc_id"), F.col("_n"))
    block = (order % BLOCKS).cast("int")

    def spot(turn: Column) -> Column:
        """Each pass permutes the blocks (an odd factor does, as their number is a power of
        two); documents keep their order within a block."""
        factor, shift = (_number(F.lit(seed), turn, F.lit(i)) % BLOCKS for i in range(2))
        place = (block * (factor.bitwiseOR(F.lit(1))) + shift) % BLOCKS
        return place * F.lit(_SPOTS // BLOCKS) + F.shiftright(order, 12)

    rows = rows.withColumn("_spot", spot(F.col("_whole")))
    rows = running_sums(rows, ["_source"], "_spot", {"_upto": F.col("_n")}, width=_SPOTS // BLOCKS)
    turns = F.col("_whole") + F.when(F.col("_upto") - F.col("_n") < F.col("_budget"), 1).otherwise(0)
    drawn = rows.withColumn("_pass", F.explode(F.sequence(F.lit(0).cast("long"), turns - 1)))
    return drawn.select("_row.*", F.col("_pass").cast("int").alias("pass"),
                        ((F.col("_pass") + spot(F.col("_pass")) / F.lit(float(_SPOTS))) / F.col("repeats")).alias("progress"))


def mix(counted: DataFrame, evenness: float = 0.9, max_repeats: float = 4.0, seed: int = 0) -> DataFrame:
    """``counted`` (``doc_id``, ``source``, ``n_tokens`` and any others) drawn once or more per
    row, so that each source has its weight: see ``source_weights`` and ``draw``."""
    counted = saved(counted, "token-counts")
    return draw(counted, source_weights(counted, evenness, max_repeats), seed)
