"""Order-dependent computations per key that stay balanced when one key is huge.

A plain ``Window.partitionBy(key).orderBy(order)`` puts every row of a key into one
task, so a device carrying a third of all readings would sort a third of the data on
one core.  These operators cut each key's order range into fixed-width blocks instead:

1. work inside ``(key, block)`` window partitions, which spread a hot key over many
   tasks;
2. summarise each block with a map-side-combined aggregate (one row per block);
3. carry totals across block edges with a window over that small block table;
4. join the per-block carry back on ``(key, block)``.

The input is scanned once: both branches start from the same plan, which adaptive
execution reuses, because keys are packed into one non-null struct (nulls form a
group of their own and no inferred filter splits the plan in two).  Only the window
shuffles whole rows; the block summary shuffles one row per block and task.
Results equal the single-window computation exactly (integer sums stay integers).
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Default block widths: readings per block for sequence numbers, seconds for time.
SEQ_BLOCK = 1 << 16
TIME_BLOCK_SECONDS = 3600
_NO_BLOCK = -(1 << 62)  # block of rows whose order value is null (they sort first)


def _blocked(df: DataFrame, keys: list[str], block_on: Column, width: int) -> DataFrame:
    blk = F.coalesce(F.floor(block_on / F.lit(width)).cast("long"), F.lit(_NO_BLOCK))
    return df.withColumn("_key", F.struct(*[F.col(k) for k in keys])).withColumn("_blk", blk)


def _carry_join(d: DataFrame, carry: DataFrame) -> DataFrame:
    return d.join(carry, ["_key", "_blk"], "left")


def running_sums(df: DataFrame, keys: list[str], order: str, sums: dict[str, Column],
                 width: int = SEQ_BLOCK) -> DataFrame:
    """Add inclusive running sums ``name = sum(expr)`` over each key's rows up to and
    including the current row, in ``order`` (which must be unique within a key)."""
    d = _blocked(df, keys, F.col(order), width)
    # Block totals combine map-side: the shuffle carries one row per block and task.
    totals = d.groupBy("_key", "_blk").agg(*[F.coalesce(F.sum(e), F.lit(0)).alias(f"_t_{n}")
                                             for n, e in sums.items()])
    upto = Window.partitionBy("_key", "_blk").orderBy(order).rowsBetween(Window.unboundedPreceding, 0)
    for n, e in sums.items():
        d = d.withColumn(f"_r_{n}", F.coalesce(F.sum(e).over(upto), F.lit(0)))
    before = Window.partitionBy("_key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)
    carry = totals.select("_key", "_blk", *[
        F.coalesce(F.sum(f"_t_{n}").over(before), F.lit(0)).alias(f"_c_{n}") for n in sums])
    d = _carry_join(d, carry)
    for n in sums:
        d = d.withColumn(n, F.col(f"_c_{n}") + F.col(f"_r_{n}"))
    return d.drop("_key", "_blk", *[f"_{p}_{n}" for n in sums for p in ("r", "c")])


def previous_row(df: DataFrame, keys: list[str], order: str | list[str], cols: list[str],
                 width: int = SEQ_BLOCK, prefix: str = "prev_", block_on: str | None = None) -> DataFrame:
    """Add ``prev_<col>`` holding each column of the key's previous row in ``order``
    (null on a key's first row).

    ``order`` is a column or a list of columns (lexicographic) that must be unique
    within a key; blocks are cut on ``block_on`` (default: the first order column),
    which must be numeric and non-decreasing along the order.
    """
    order = [order] if isinstance(order, str) else list(order)
    d = _blocked(df, keys, F.col(block_on or order[0]), width)
    # Each block's last row, combined map-side: one row per block and task is shuffled.
    last = d.groupBy("_key", "_blk").agg(
        F.max_by(F.struct(*[F.col(c) for c in cols]), F.struct(*order)).alias("_last"))
    w = Window.partitionBy("_key", "_blk").orderBy(*order)
    d = d.withColumn("_first", F.row_number().over(w) == 1)
    for c in cols:
        d = d.withColumn(f"_lag_{c}", F.lag(c).over(w))
    carry = last.select("_key", "_blk", F.lag("_last").over(Window.partitionBy("_key").orderBy("_blk"))
                        .alias("_carry"))
    d = _carry_join(d, carry)
    for c in cols:
        d = d.withColumn(prefix + c, F.when(F.col("_first"), F.col("_carry").getField(c))
                         .otherwise(F.col(f"_lag_{c}")))
    return d.drop("_key", "_blk", "_carry", "_first", *[f"_lag_{c}" for c in cols])


def sessions(df: DataFrame, keys: list[str], ts: str, gap_seconds: int,
             width: int = TIME_BLOCK_SECONDS) -> DataFrame:
    """Session numbers per key: one row per key and distinct time with ``rows`` (how
    many input rows share that time) and ``session``.

    A key's times in order start a new session at the first time and at every time
    more than ``gap_seconds`` after the previous one.  Rows with equal times always
    share a session.  Collapsing equal times first (a map-side-combined count) makes
    the order unique and shrinks what the windows sort.
    """
    times = df.groupBy(*keys, ts).agg(F.count(F.lit(1)).alias("rows")).withColumn(
        "_t", F.unix_micros(F.col(ts)))
    p = previous_row(times, keys, "_t", ["_t"], width * 1_000_000, prefix="_prev")
    p = p.withColumn("_start", (F.col("_prev_t").isNull()
                                | ((F.col("_t") - F.col("_prev_t")) > F.lit(gap_seconds * 1_000_000))).cast("long"))
    s = running_sums(p, keys, "_t", {"session": F.col("_start")}, width * 1_000_000)
    return s.drop("_t", "_prev_t", "_start")


def asof_join(left: DataFrame, right: DataFrame, keys: list[str], left_time: str, right_time: str,
              right_cols: list[str], width: int = TIME_BLOCK_SECONDS * 24) -> DataFrame:
    """For each left row, the right row of the same key with the greatest
    ``right_time <= left_time`` (its ``right_cols`` added, null when there is none).

    Both sides are stacked into one time-ordered relation and each left row takes the
    last right row before it: inside (key, block) windows, then across blocks through a
    per-block carry, so a busy key is spread over many tasks.  At equal times the
    right row counts.  ``right_time`` must be unique within a key.
    """
    cols = [c for c in left.columns]
    rec = F.struct(F.col(right_time).alias("_rt"), *[F.col(c) for c in right_cols]).alias("_rec")
    l = left.select(*cols, F.unix_micros(F.col(left_time)).alias("_t"), F.lit(1).alias("_side"),
                    F.lit(None).cast(right.select(rec).schema["_rec"].dataType).alias("_rec"))
    r = right.where(F.col(right_time).isNotNull()).select(
        *[F.col(k) for k in keys], *[F.lit(None).cast(left.schema[c].dataType).alias(c) for c in cols if c not in keys],
        F.unix_micros(F.col(right_time)).alias("_t"), F.lit(0).alias("_side"), rec)
    both = _blocked(l.unionByName(r.select(*l.columns)), keys, F.col("_t"), width * 1_000_000)
    # Per block (map-side combined): its last right row, or null when it has none, so
    # blocks holding only left rows still receive the carry from earlier blocks.
    blocks = both.groupBy("_key", "_blk").agg(
        F.max_by(F.when(F.col("_side") == 0, F.col("_rec")),
                 F.when(F.col("_side") == 0, F.col("_t"))).alias("_last"))
    carry = blocks.select("_key", "_blk", F.last("_last", ignorenulls=True).over(
        Window.partitionBy("_key").orderBy("_blk").rowsBetween(Window.unboundedPreceding, -1)).alias("_carry"))
    upto = Window.partitionBy("_key", "_blk").orderBy("_t", "_side").rowsBetween(Window.unboundedPreceding, 0)
    d = both.withColumn("_inblk", F.last("_rec", ignorenulls=True).over(upto))
    d = d.where(F.col("_side") == 1).join(carry, ["_key", "_blk"], "left")
    match = F.coalesce(F.col("_inblk"), F.col("_carry"))
    return d.select(*cols, *[match.getField(c).alias(c) for c in right_cols])
