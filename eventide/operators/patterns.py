"""Pattern detection on ordered rows per key: runs of matching rows and step sequences.

Semantics follow a pattern of ``times`` strictly adjacent rows of one key
that all satisfy a predicate, with the last row less than ``within`` after the
first. Matches overlap (no skip strategy): four failures in a row give two
matches of three. Any other row of the key breaks the run, so callers must
not filter the input down to matching rows first.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import time_bucket


def _with_rows_before(df: DataFrame, ts: str, within_seconds: float, bucket_seconds: int) -> DataFrame:
    """Rows dealt to time buckets, each with the rows up to ``within_seconds`` before it.

    A run that is shorter than the limit then lies whole in the bucket of its last row, so it
    is found with one shuffle and a busy key is spread over its buckets. ``_own`` is false
    for the rows from before the bucket.
    """
    size = max(bucket_seconds, int(-(-within_seconds // 1)))
    own = time_bucket(ts, size)
    left = (own + 1) * (size * 1_000_000) - F.unix_micros(F.col(ts))
    near = left <= int(within_seconds * 1_000_000)
    return (df.withColumn("_home", own)
            .withColumn("_bucket", F.explode(F.when(near, F.array("_home", F.col("_home") + 1))
                                             .otherwise(F.array("_home"))))
            .withColumn("_own", F.col("_bucket") == F.col("_home")))


def consecutive_matches(df: DataFrame, keys: Sequence[str], ts: str,
                        order: Sequence[str], predicate: Column, times: int,
                        within_seconds: float, carry: Sequence[str] = (),
                        bucket_seconds: int = 3600) -> DataFrame:
    """One row per run of ``times`` adjacent matching rows within the time limit.

    ``order`` sorts a key's rows (it must start with ``ts`` and be unique).
    Returns the keys, ``first_<c>`` and ``last_<c>`` for ``ts`` and every
    column of ``carry``.
    """
    cols = [ts, *carry]
    rows = _with_rows_before(
        df.select(*keys, *dict.fromkeys([*order, *cols]),
                  F.coalesce(predicate, F.lit(False)).cast("int").alias("_hit")),
        ts, within_seconds, bucket_seconds)
    in_order = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    seen = rows.select(*keys, *cols, "_own",
                       F.sum("_hit").over(in_order.rowsBetween(1 - times, 0)).alias("_hits"),
                       F.lag(F.struct(*cols), times - 1).over(in_order).alias("_first"))
    within = F.expr(f"INTERVAL {int(within_seconds * 1_000_000)} MICROSECONDS")
    matched = seen.where(F.col("_own") & (F.col("_hits") == times)
                         & (F.col(ts) < F.col(f"_first.{ts}") + within))
    return matched.select(*keys, *[F.col(f"_first.{c}").alias(f"first_{c}") for c in cols],
                          *[F.col(c).alias(f"last_{c}") for c in cols])


def match_sequence(df: DataFrame, keys: Sequence[str], ts: str, order: Sequence[str],
                   steps: Sequence[tuple[str, Column]], within_seconds: float,
                   carry: Sequence[str] = (), bucket_seconds: int = 3600) -> DataFrame:
    """Named steps on strictly adjacent rows of a key, each with its own predicate.

    A match is ``len(steps)`` consecutive rows (in ``order``) where row ``i``
    satisfies step ``i``, and the last row is less than ``within_seconds``
    after the first. Matches may overlap. Returns the keys and, per step name
    ``s``, ``s_<c>`` for ``ts`` and each ``carry`` column.
    """
    cols = [ts, *carry]
    flags = [F.coalesce(predicate, F.lit(False)).alias(f"_step{i}")
             for i, (_, predicate) in enumerate(steps)]
    rows = _with_rows_before(df.select(*keys, *dict.fromkeys([*order, *cols]), *flags),
                             ts, within_seconds, bucket_seconds)
    in_order = Window.partitionBy(*keys, "_bucket").orderBy(*order)
    last = len(steps) - 1
    seen = rows.select(*keys, "_own", *[F.lag(F.struct(*cols, F.col(f"_step{i}").alias("_hit")), last - i)
                                        .over(in_order).alias(f"_row{i}") for i in range(len(steps))])
    within = F.expr(f"INTERVAL {int(within_seconds * 1_000_000)} MICROSECONDS")
    hit = F.col("_own") & (F.col(f"_row{last}.{ts}") < F.col(f"_row0.{ts}") + within)
    for i in range(len(steps)):
        hit = hit & F.col(f"_row{i}._hit")
    return seen.where(hit).select(*keys, *[F.col(f"_row{i}.{c}").alias(f"{name}_{c}")
                                           for i, (name, _) in enumerate(steps) for c in cols])
