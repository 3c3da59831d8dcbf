"""Running aggregates as a changelog: each change retracts the old total and adds the new."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.operators.sequence import keyed_positions


def aggregate_changelog(df: DataFrame, keys: Sequence[str], order: Sequence[str], value: str,
                        bucket: Column, adds_only: bool = False) -> DataFrame:
    """The running sum of ``value`` per key as a retract stream, in ``order``.

    Every row after a key's first emits ``is_add = false`` with the total before
    it, then ``is_add = true`` with the total after it; the first row only adds.
    ``adds_only`` keeps the additions, the form a sink that upserts needs.
    Totals come from :func:`keyed_positions`, so a hot key is split into
    ``bucket`` ranges.
    """
    keys = list(keys)
    totals = keyed_positions(df.withColumn("_bucket", bucket), keys, order, "_bucket",
                             sums=[value])
    new = F.col(f"{value}_upto")
    old = new - F.col(value)
    pairs = F.array(
        F.when(F.col("row_no") > 1, F.struct(F.lit(0).alias("step"), F.lit(False).alias("is_add"),
                                              old.alias("total"))),
        F.struct(F.lit(1).alias("step"), F.lit(True).alias("is_add"), new.alias("total")))
    out = totals.select(*keys, *order, F.inline(F.filter(pairs, lambda p: p.isNotNull())))
    if adds_only:
        out = out.where(F.col("is_add"))
    return out
