"""Housing communities: weekly asking prices, and which communities share their viewers."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.operators.rows import keep_rows
from eventide.plans.views import parse_views
from eventide.sources.topics import ARRIVAL_ORDER, read_table

# A phone that viewed more communities than this has its pairs formed in several tasks.
PAIR_BLOCK = 1000


def price_index(views: DataFrame) -> DataFrame:
    """Median asking price per community, kind of offer and local week, and its change.

    A listing counts once a week, with the price of its last view. ``ratio`` compares with the
    calendar week before; it is null if that week has no listing or a median of 0.
    """
    priced = keep_rows(
        views.select(F.col("comName").alias("community"), F.col("rentSellType").alias("rent_sell_type"),
                     F.trunc(lt.local_date("src_ts"), "week").alias("week_start"), "fhId",
                     *ARRIVAL_ORDER, "topic", "price_value"),
        F.col("community").isNotNull() & F.col("rent_sell_type").isNotNull()
        & F.col("fhId").isNotNull() & F.col("price_value").isNotNull())
    group = ("community", "rent_sell_type", "week_start")
    weekly = (priced.groupBy(*group, "fhId")
              .agg(F.max_by("price_value", F.struct(*ARRIVAL_ORDER, "topic")).alias("price"))
              .groupBy(*group)
              .agg(F.count(F.lit(1)).alias("listings"), F.median("price").alias("median_price")))
    weeks = Window.partitionBy("community", "rent_sell_type").orderBy("week_start")
    follows = F.lag("week_start").over(weeks) == F.date_sub("week_start", 7)
    before = F.when(follows, F.lag("median_price").over(weeks))
    return weekly.withColumn("ratio", F.try_divide("median_price", before))


def community_price_index(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Weekly median asking price of every community, rentals and sales apart."""
    return price_index(parse_views(read_table(spark, tables_dir, "view_log")))


def shared_viewers(viewers: DataFrame) -> DataFrame:
    """``a, b, common`` for every two communities (``a < b``) that a phone viewed both of.

    ``viewers`` has distinct ``(phone, community)``. Pairs are counted in the task that forms
    them, so what is shuffled grows with the communities and not with the phones. A phone with
    very many communities is dealt to blocks of them, each paired with all of its others.
    """
    sizes = Window.partitionBy("phone")
    blocks = F.ceil(F.count(F.lit(1)).over(sizes) / PAIR_BLOCK).cast("int")
    dealt = viewers.withColumn("blocks", blocks)
    one = dealt.select("phone", F.col("community").alias("a"),
                       F.pmod(F.xxhash64("community"), "blocks").cast("int").alias("block"))
    other = dealt.select("phone", F.col("community").alias("b"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("block"))
    return (one.join(other, ["phone", "block"]).where("a < b")
            .groupBy("a", "b").agg(F.count(F.lit(1)).alias("common")))


def most_similar(views: DataFrame, most: int = 10) -> DataFrame:
    """Per community, the ``most`` others with the largest share of common viewers."""
    viewers = keep_rows(views.select("phone", F.col("comName").alias("community")),
                        F.col("phone").isNotNull() & F.col("community").isNotNull()).distinct()
    sizes = viewers.groupBy("community").agg(F.count(F.lit(1)).alias("viewers"))
    both = F.array(F.struct(F.col("a").alias("community"), F.col("b").alias("similar_community")),
                   F.struct(F.col("b").alias("community"), F.col("a").alias("similar_community")))
    pairs = shared_viewers(viewers).select(F.col("common").alias("common_viewers"), F.inline(both))
    rated = (pairs.join(sizes, "community")
             .join(sizes.select(F.col("community").alias("similar_community"),
                                F.col("viewers").alias("other_viewers")), "similar_community")
             .withColumn("similarity", F.expr(
                 "common_viewers / (viewers + other_viewers - common_viewers)")))
    best = Window.partitionBy("community").orderBy(F.desc("similarity"), "similar_community")
    return (rated.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= most)
            .select("community", "rank", "similar_community", "common_viewers", "similarity"))


def similar_communities(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every community the ten others that share most of its viewers."""
    return most_similar(parse_views(read_table(spark, tables_dir, "view_log")))
