"""Keyed state re-expressed on tables: first-seen filters and floored daily counters."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from eventide.operators.sequence import time_bucket
from eventide.session import checkpoint_dir


def materialize(df: DataFrame) -> DataFrame:
    """Cut the lineage of an iteration's result by a checkpoint in the shared folder.

    A lost executor then only costs a re-read. Without a checkpoint folder the
    job cannot run.
    """
    if not checkpoint_dir(df.sparkSession):
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return df.checkpoint(eager=True)


def first_seen_ttl(df: DataFrame, key: str, ts: str, tie_breakers: Sequence[str],
                   ttl_seconds: int = 86400, last: DataFrame | None = None,
                   rows_at_once: int = 10_000) -> DataFrame:
    """Rows that pass a first-seen filter whose suppression lasts ``ttl_seconds``.

    A key's first row passes; a later row passes when the key's last *passed*
    row is at least ``ttl_seconds`` earlier. Suppressed rows do not extend the
    period. Returns the passed rows (key, ts and tie-breakers). ``last`` may hold
    rows ``(key, ts)`` that passed earlier, one per key; the filter goes on from them.

    A key of at most ``rows_at_once`` rows is walked through in order, all such keys at once. The
    few busier ones go through :func:`_advance`, which never holds a key whole. ``df`` is read
    several times.
    """
    counts = df.groupBy(key).count().where(F.col("count") > rows_at_once)
    busy = materialize(counts.select(key))
    passed = _walk(df.join(busy, key, "left_anti"), key, ts, tie_breakers, ttl_seconds, last)
    if busy.isEmpty():
        return passed
    return passed.unionByName(_advance(df.join(busy, key, "left_semi"), key, ts, tie_breakers,
                                       ttl_seconds, last))


def _walk(df: DataFrame, key: str, ts: str, tie_breakers: Sequence[str], ttl_seconds: int,
          last: DataFrame | None) -> DataFrame:
    """First-seen rows of keys whose rows fit into one array."""
    row = F.struct(ts, *tie_breakers)
    keys = df.groupBy(key).agg(F.sort_array(F.collect_list(row)).alias("_rows"))
    if last is None:
        keys = keys.withColumn("_last", F.lit(None).cast(df.schema[ts].dataType))
    else:
        keys = keys.join(last.select(key, F.col(ts).alias("_last")), key, "left")
    ttl = F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    none = F.slice("_rows", F.lit(1), F.lit(0))

    def step(found: Column, row: Column) -> Column:
        fresh = found["last"].isNull() | (row[ts] >= found["last"] + ttl)
        return F.when(fresh, F.struct(row[ts].alias("last"),
                                      F.concat(found["passed"], F.array(row)).alias("passed"))
                      ).otherwise(found)

    passed = F.aggregate("_rows", F.struct(F.col("_last").alias("last"), none.alias("passed")), step,
                         lambda found: found["passed"])
    return keys.select(key, F.inline(passed))


def _advance(df: DataFrame, key: str, ts: str, tie_breakers: Sequence[str], ttl_seconds: int,
             last: DataFrame | None) -> DataFrame:
    """First-seen rows of keys of any size.

    Each key passes at most one row per ``ttl_seconds`` of its time span, so
    the passed rows are found by advancing a frontier of one row per key,
    round by round: the number of rounds is bounded by the time span divided
    by the TTL, not by the data volume. To find "the first row at or after T"
    a round only reads the key's rows in the TTL-wide bucket holding T, plus a
    per-bucket summary of first rows for later buckets, so a hot key is never
    scanned whole.
    """
    order = F.struct(ts, *tie_breakers)
    rows = materialize(df.select(key, ts, *tie_breakers)
                        .withColumn("_b", time_bucket(ts, ttl_seconds))
                        .repartition(key, "_b"))
    firsts = (rows.groupBy(key, "_b").agg(F.min(order).alias("_first"))
              .select(key, "_b", F.col("_first").alias("_row")))
    firsts = materialize(firsts)
    frontier = firsts.groupBy(key).agg(F.min("_row").alias("_row"))
    if last is None:
        frontier = materialize(frontier)
        passed = [frontier]
    else:
        earlier = F.struct(F.col(ts), *[F.lit(None).cast(df.schema[c].dataType).alias(c)
                                        for c in tie_breakers])
        earlier = last.select(key, earlier.alias("_earlier"))
        known = F.col("_earlier").isNotNull()
        frontier = materialize(frontier.join(earlier, key, "left").select(
            key, F.when(known, F.col("_earlier")).otherwise(F.col("_row")).alias("_row"),
            known.alias("_known")))
        passed = [frontier.where("NOT _known").drop("_known")]
    ttl = F.expr(f"INTERVAL {ttl_seconds} SECONDS")
    while True:
        target = frontier.select(key, (F.col(f"_row.{ts}") + ttl).alias("_t"))
        target = target.withColumn("_b", time_bucket("_t", ttl_seconds))
        same_bucket = (rows.join(target, [key, "_b"]).where(F.col(ts) >= F.col("_t"))
                       .select(key, order.alias("_row")))
        later_bucket = (firsts.join(target.withColumnRenamed("_b", "_tb"), [key])
                        .where(F.col("_b") > F.col("_tb")).select(key, "_row"))
        # Checkpoint every round: the next round's plan then starts from
        # stored rows instead of carrying all earlier rounds' plans.
        nxt = materialize(same_bucket.unionByName(later_bucket)
                          .groupBy(key).agg(F.min("_row").alias("_row")))
        if nxt.isEmpty():
            break
        passed.append(nxt)
        frontier = nxt
    out = passed[0]
    for part in passed[1:]:
        out = out.unionByName(part)
    return out.select(key, *[F.col(f"_row.{c}").alias(c) for c in (ts, *tie_breakers)])


def first_per_group(df: DataFrame, group: Sequence[str], order: Sequence[str],
                    columns: Sequence[str]) -> DataFrame:
    """The first row of every group by ``order``, as a partial (map-side) aggregate.

    Unlike ``row_number`` over a window, a hot group is reduced inside every
    task before the shuffle.
    """
    first = F.min(F.struct(*order, *[c for c in columns if c not in order])).alias("_first")
    picked = df.groupBy(*group).agg(first)
    return picked.select(*group, *[F.col(f"_first.{c}").alias(c)
                                   for c in dict.fromkeys([*order, *columns])
                                   if c not in group])


def counter_runs(df: DataFrame, keys: Sequence[str], order: Sequence[str], delta: str,
                 bucket: Column) -> DataFrame:
    """Each counter's deltas reduced to two numbers: their sum, and the lowest sum on the way.

    That is all a counter with a floor at zero needs to know of them: :func:`after_run` turns
    its value before them into its value after the last. Runs are reduced per ``bucket``, which
    must not decrease along ``order``. Returns the keys, ``total`` and ``low``.
    """
    part = [*keys, "_bucket"]
    upto = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    runs = (df.withColumn("_bucket", bucket).withColumn("_sum", F.sum(delta).over(upto))
            .groupBy(*part).agg(F.sum(delta).alias("_total"), F.min("_sum").alias("_low")))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = F.coalesce(F.sum("_total").over(earlier), F.lit(0))
    return (runs.withColumn("_before", before).groupBy(*keys)
            .agg(F.sum("_total").alias("total"), F.min(F.col("_before") + F.col("_low")).alias("low")))


def after_run(value: Column) -> Column:
    """Value of a counter that never drops below zero after ``total`` and ``low`` of its deltas."""
    return F.greatest(value + F.col("total"), F.col("total") - F.col("low"))


def floored_counter(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                    delta: str, bucket: Column) -> DataFrame:
    """Value after each delta of a counter that never drops below zero.

    The counter follows ``c = max(0, c + delta)`` from 0 (absent). With ``S``
    the running sum of deltas, ``c_n = S_n - min(0, min_{k<=n} S_k)``: a
    running sum and a running minimum, both split per ``bucket`` and combined
    over the small table of bucket totals. Adds ``value`` (0 means absent).
    """
    keys = list(keys)
    part = [*keys, "_bucket"]
    rows = df.withColumn("_bucket", bucket)
    upto = (Window.partitionBy(*part).orderBy(*order)
            .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = (rows.withColumn("_s_local", F.sum(delta).over(upto))
             .withColumn("_min_local", F.min("_s_local").over(upto)))
    totals = local.groupBy(*part).agg(F.sum(delta).alias("_bsum"),
                                      F.min("_min_local").alias("_bmin"))
    earlier = Window.partitionBy(*keys).orderBy("_bucket").rowsBetween(
        Window.unboundedPreceding, -1)
    base = totals.select(*part,
                       F.coalesce(F.sum("_bsum").over(earlier), F.lit(0)).alias("_s_base"),
                       "_bsum", "_bmin")
    # Lowest running sum reached in earlier buckets: each bucket's own minimum
    # shifted by the sum of the buckets before it.
    base = base.select(*part, "_s_base",
                       F.min(F.col("_s_base") + F.col("_bmin")).over(earlier).alias("_min_base"))
    out = local.join(base, part)
    s = F.col("_s_base") + F.col("_s_local")
    lowest = F.least(F.lit(0), F.coalesce(F.col("_min_base"), F.lit(0)),
                     F.col("_s_base") + F.col("_min_local"))
    return out.withColumn("value", s - lowest).drop(
        "_bucket", "_s_local", "_min_local", "_s_base", "_min_base")
