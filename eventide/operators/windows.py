"""Row-count windows and early (periodic) results of open time windows.

Count windows are defined on each key's rows in a fixed order. They are
computed from running totals: the sum of rows ``n - size + 1 .. n`` is
``P(n) - P(n - size)``, where ``P`` is the key's running sum, so every window
needs one equi-join to the row ``size`` places back instead of a per-key
window partition. See :mod:`eventide.operators.sequence`.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import keyed_positions, rows_back, time_bucket


def running_totals(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   bucket: Column, ) -> DataFrame:
    """Add ``row_no`` and ``running_sum`` (inclusive) of ``value`` per key in ``order``."""
    rows = df.withColumn("_bucket", bucket)
    seq = keyed_positions(rows, keys, order, "_bucket", sums=[value])
    return seq.withColumnRenamed(f"{value}_upto", "running_sum").drop("_bucket")


def count_window_sums(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                      bucket: Column, size: int, slide: int, partial: bool = True) -> DataFrame:
    """On every ``slide``-th row of a key, the sum of its last ``size`` rows.

    With ``partial`` the first windows cover fewer rows (rows before the first
    count as absent); without it only windows of ``size`` full rows emit.
    Returns keys, ``row_no`` and ``window_sum``.
    """
    keys = list(keys)
    totals = running_totals(df, keys, order, value, bucket)
    fires = totals.where(F.col("row_no") % slide == 0)
    if not partial:
        fires = fires.where(F.col("row_no") >= size)
    back = rows_back(fires, keys, size, ["running_sum"], "_back_", right=totals)
    return back.select(*keys, "row_no",
                       (F.col("running_sum") - F.coalesce("_back_running_sum", F.lit(0)))
                       .alias("window_sum"))


def max_window_sum(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                   bucket: Column, size: int) -> DataFrame:
    """Largest sum of ``size`` consecutive values per key; keys with fewer rows give nothing."""
    sums = count_window_sums(df, keys, order, value, bucket, size, 1, partial=False)
    return sums.groupBy(*keys).agg(F.max("window_sum").alias("max_sum"))


def early_results(df: DataFrame, group: Sequence[str], arrival_ts: str, tick_seconds: int,
                  sums: dict[str, Column]) -> DataFrame:
    """Cumulative totals of each group at the end of every arrival tick it changed in.

    Ticks are ``tick_seconds`` intervals of ``arrival_ts`` aligned to the
    epoch. ``sums`` maps output names to per-row values that are summed. Rows
    are first reduced to one per (group, tick), so the running sum over a
    group's ticks never sees raw rows.
    """
    group = list(group)
    tick = time_bucket(arrival_ts, tick_seconds)
    per_tick = (df.withColumn("_tick", tick).groupBy(*group, "_tick")
                .agg(*[F.sum(expr).alias(name) for name, expr in sums.items()]))
    w = (Window.partitionBy(*group).orderBy("_tick")
         .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return per_tick.select(
        *group, F.timestamp_seconds((F.col("_tick") + 1) * tick_seconds).alias("tick_end"),
        *[F.sum(name).over(w).alias(name) for name in sums])


def hour_bucket(ts: str) -> Column:
    return time_bucket(ts, 3600)


def session_numbers(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                    gap_seconds: float, bucket_seconds: int = 3600) -> DataFrame:
    """Number each key's sessions: a new session starts when a row follows the
    previous row of its key by more than ``gap_seconds`` (rows exactly one gap
    apart stay together). Adds ``session_no`` (1-based). ``order`` begins with ``ts``.

    Sessions are first counted inside each time bucket of a key, so one very
    active key is split over many tasks. What a row needs from earlier buckets,
    the number of sessions so far and whether the last of them goes on, is worked
    out on one row per key and bucket. Rows without a key or time are left out.
    """
    keys = list(keys)
    part = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", time_bucket(ts, bucket_seconds))
    for c in part:  # before the first shuffle, so that all steps can read the same one
        rows = rows.where(F.col(c).isNotNull())
    gap = F.expr(f"INTERVAL {int(gap_seconds * 1_000_000)} MICROSECONDS")
    in_order = Window.partitionBy(*part).orderBy(*order)
    prev = F.lag(ts).over(in_order)
    starts = rows.withColumn("_start", (prev.isNull() | (F.col(ts) > prev + gap)).cast("int"))

    buckets = starts.groupBy(*part).agg(F.sum("_start").alias("_starts"),
                                        F.min(ts).alias("_first"), F.max(ts).alias("_last"))
    in_turn = keyed_positions(buckets, keys, ["_bucket"], "_bucket")
    joined = rows_back(in_turn, keys, 1, ["_last"], "_prev").drop("row_no")
    goes_on = F.coalesce(F.col("_first") <= F.col("_prev_last") + gap, F.lit(False)).cast("int")
    totals = keyed_positions(joined.withColumn("_new", F.col("_starts") - goes_on), keys,
                             ["_bucket"], "_bucket", sums=["_new"])
    before = totals.select(*part, (F.col("_new_upto") - F.col("_starts")).alias("_before"))

    upto = in_order.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return (starts.withColumn("_no", F.sum("_start").over(upto)).join(before, part)
            .withColumn("session_no", F.col("_before") + F.col("_no"))
            .drop("_bucket", "_start", "_no", "_before"))
