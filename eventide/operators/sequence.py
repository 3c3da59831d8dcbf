"""Order-dependent operators per key that stay balanced when one key is huge.

Row numbers, running totals and "the row k places earlier" are usually a
window partitioned by the key. A window partition is one task, so a key that
holds a third of the data would hold a third of the work. Here every key is
cut into *buckets*: a coarse value that never decreases along the order
(for example the hour of the first order column). Rows are ranked inside
``(key, bucket)``, the per-bucket totals are summed over earlier buckets on
the small table of bucket totals, and the two are joined back. "k rows
earlier" is an equi-join on ``(key, row_no)``, which has no hot value.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def time_bucket(ts: Column | str, seconds: int) -> Column:
    """Bucket number of an instant: whole ``seconds``-wide intervals since the epoch."""
    ts = F.col(ts) if isinstance(ts, str) else ts
    return F.floor(F.unix_micros(ts) / F.lit(seconds * 1_000_000)).cast("bigint")


def keyed_positions(df: DataFrame, keys: Sequence[str], order: Sequence[str | Column],
                    bucket: str, sums: Sequence[str] = (), maxes: Sequence[str] = (),
                    row_no: str = "row_no", read_twice: bool = False) -> DataFrame:
    """Add the 1-based position of each row within its key, and running totals.

    For every column ``c`` in ``sums`` adds ``c_upto`` (sum over the key's rows
    up to and including this one), and for every column in ``maxes`` adds
    ``c_before`` (maximum over the key's strictly earlier rows; null for the
    first). ``bucket`` must not decrease along ``order`` within a key, and
    ``order`` must be unique within a key. Keys must not be null.

    The totals of the buckets are an aggregate of ``df``, which computes its rows a second time
    but shuffles few. With ``read_twice`` they are taken from the ranked rows instead: ``df`` is
    computed and shuffled once, and that shuffle is read twice. This suits a ``df`` that is costly
    to compute, has no columns beyond those named here and no nullable ``keys`` or ``bucket``.
    """
    keys = list(keys)
    part = [*keys, bucket]
    lw = Window.partitionBy(*part).orderBy(*order)
    upto = lw.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    before = lw.rowsBetween(Window.unboundedPreceding, -1)
    local = df.withColumn("_pos_local", F.row_number().over(lw))
    for c in sums:
        local = local.withColumn(f"_sum_local_{c}", F.sum(c).over(upto))
    for c in maxes:
        local = local.withColumn(f"_max_local_{c}", F.max(c).over(before))

    if read_twice:  # running totals of the last row of each bucket
        totals_of, aggs = local, [F.max("_pos_local").alias("_n_bucket")]
        aggs += [F.max_by(f"_sum_local_{c}", "_pos_local").alias(f"_sum_bucket_{c}") for c in sums]
    else:
        totals_of, aggs = df, [F.count(F.lit(1)).alias("_n_bucket")]
        aggs += [F.sum(c).alias(f"_sum_bucket_{c}") for c in sums]
    aggs += [F.max(c).alias(f"_max_bucket_{c}") for c in maxes]
    earlier = (Window.partitionBy(*keys).orderBy(bucket)
               .rowsBetween(Window.unboundedPreceding, -1))
    offsets = totals_of.groupBy(*part).agg(*aggs).select(
        *part,
        F.coalesce(F.sum("_n_bucket").over(earlier), F.lit(0)).alias("_n_base"),
        *[F.coalesce(F.sum(f"_sum_bucket_{c}").over(earlier), F.lit(0)).alias(f"_sum_base_{c}")
          for c in sums],
        *[F.max(f"_max_bucket_{c}").over(earlier).alias(f"_max_base_{c}") for c in maxes])

    out = local.join(offsets, part).withColumn(row_no, F.col("_n_base") + F.col("_pos_local"))
    for c in sums:
        out = out.withColumn(f"{c}_upto", F.col(f"_sum_base_{c}") + F.col(f"_sum_local_{c}"))
    for c in maxes:
        out = out.withColumn(f"{c}_before",
                             F.greatest(F.col(f"_max_base_{c}"), F.col(f"_max_local_{c}")))
    helpers = ["_pos_local", "_n_base"]
    helpers += [f"_sum_local_{c}" for c in sums] + [f"_sum_base_{c}" for c in sums]
    helpers += [f"_max_local_{c}" for c in maxes] + [f"_max_base_{c}" for c in maxes]
    return out.drop(*helpers)


def rows_back(df: DataFrame, keys: Sequence[str], k: int, columns: Sequence[str],
              prefix: str, row_no: str = "row_no", right: DataFrame | None = None,
              how: str = "left") -> DataFrame:
    """Attach columns of the row ``k`` positions earlier in the same key.

    ``right`` (default ``df``) supplies those rows and may be pre-filtered to
    the rows that can matter. Joined columns are named ``prefix + column``.
    """
    source = df if right is None else right
    earlier = source.select(*keys, (F.col(row_no) + F.lit(k)).alias(row_no),
                            *[F.col(c).alias(prefix + c) for c in columns])
    return df.join(earlier, [*keys, row_no], how)


def arrival_watermark(df: DataFrame, event_ts: str, arrival_order: Sequence[str],
                      arrival_ts: str, delay_seconds: float, bucket_seconds: int = 60,
                      out: str = "watermark") -> DataFrame:
    """Event-time watermark each row saw on arrival.

    The watermark at a row is the largest ``event_ts`` of all rows that
    arrived strictly earlier (by ``arrival_order``), minus ``delay_seconds``;
    null before anything has arrived. This is a running maximum over the
    whole log in arrival order, computed per arrival-time bucket and combined
    through the small table of bucket maxima, so no single task sees more
    than one bucket of rows.
    """
    bucket = "_arrival_bucket"
    keyed = df.withColumn(bucket, time_bucket(arrival_ts, bucket_seconds))
    lw = (Window.partitionBy(bucket).orderBy(*arrival_order)
          .rowsBetween(Window.unboundedPreceding, -1))
    local = keyed.withColumn("_max_local", F.max(event_ts).over(lw))
    earlier = Window.orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    maxima = (keyed.groupBy(bucket).agg(F.max(event_ts).alias("_max_bucket"))
              .select(bucket, F.max("_max_bucket").over(earlier).alias("_max_base")))
    delay = F.expr(f"INTERVAL {int(delay_seconds * 1_000_000)} MICROSECONDS")
    return (local.join(maxima, bucket)
            .withColumn(out, F.greatest("_max_base", "_max_local") - delay)
            .drop(bucket, "_max_local", "_max_base"))
