"""Change-data warehouse: keyed stores from the change log, the area dimension and city totals.

The change log (``binlog``) carries database changes as JSON envelopes. Each
source table's changes sit in one topic partition in commit order, so a
change's position is ``(src_partition, src_offset, position in data)``.

* order and area stores: the current row per key after every change;
* area dimension: each area with its parent city and grandparent province;
* city totals: order money and count per city, as a table, a changelog and a stream.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from eventide.functions import localtime as lt
from eventide.functions.text import COMMA, integer_or_null, jvm_trim, split_fields
from eventide.operators import cdc
from eventide.operators.hierarchy import ancestry, flatten_three_levels
from eventide.operators.rows import keep_rows
from eventide.operators.sequence import keyed_positions
from eventide.sources.cells import latest_cells
from eventide.sources.topics import once_per_record, read_table

CHANGE_ORDER = ("src_partition", "src_offset", "pos")

# Order row fields as they arrive, and their snake_case column names.
ORDER_FIELDS = (
    ("orderId", "order_id"), ("orderNo", "order_no"), ("userId", "user_id"),
    ("status", "status"), ("productMoney", "product_money"), ("totalMoney", "total_money"),
    ("payMethod", "pay_method"), ("isPay", "is_pay"), ("areaId", "area_id"),
    ("tradeSrc", "trade_src"), ("tradeType", "trade_type"), ("isRefund", "is_refund"),
    ("dataFlag", "data_flag"), ("createTime", "create_time"), ("payTime", "pay_time"),
    ("modifiedTime", "modified_time"),
)
# Area row fields as they arrive, and the store's column names.
AREA_FIELDS = (
    ("id", "id"), ("name", "name"), ("pid", "pid"), ("sname", "sname"), ("level", "level"),
    ("citycode", "citycode"), ("yzcode", "yzcode"), ("mername", "mername"), ("Lng", "lng"),
    ("Lat", "lat"), ("pinyin", "pinyin"),
)


def envelopes(binlog: DataFrame) -> DataFrame:
    """The change log parsed, as delivered.

    Readers drop the copies of a record once they have picked their table and fields,
    so that no raw value is shuffled.
    """
    return cdc.parse_envelopes(binlog.select("topic", "src_partition", "src_offset", "src_ts",
                                             "value"))


# ---------------------------------------------------------------------------
# Orders
# ---------------------------------------------------------------------------

def order_changes(binlog: DataFrame, *carry: str) -> DataFrame:
    """Every change of ``shop.trade_orders`` (case ignored) that names an order.

    ``carry`` names record columns to keep besides the position.
    """
    rows = cdc.change_rows(envelopes(binlog), "shop", "trade_orders")
    fields = [cdc.field("row", src).alias(dst) for src, dst in ORDER_FIELDS]
    named = rows.select("topic", "src_partition", "src_offset", *carry, "pos", "op", "es",
                        *fields).where(F.col("order_id").isNotNull())
    return once_per_record(named).drop("topic")


def order_store(binlog: DataFrame) -> DataFrame:
    """Current row of every order whose last change is not a delete."""
    changes = order_changes(binlog)
    columns = [dst for _, dst in ORDER_FIELDS if dst != "order_id"]
    current = cdc.apply_changes(changes, "order_id", CHANGE_ORDER, columns)
    return current.select("order_id", *columns, F.col("src_offset").alias("last_offset"))


def order_store_from_binlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The keyed order store after applying the change log."""
    return order_store(read_table(spark, tables_dir, "binlog"))


def order_change_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Typed history of every order change, one row per changed row."""
    changes = order_changes(read_table(spark, tables_dir, "binlog"))
    return changes.select(
        F.col("src_offset").alias("change_offset"), F.col("pos").alias("change_pos"), "op",
        lt.epoch_millis(integer_or_null(jvm_trim("es"))).alias("es"),
        "order_id",
        integer_or_null(jvm_trim("status"), "int").alias("status"),
        jvm_trim("total_money").try_cast("decimal(18,2)").alias("total_money"),
        integer_or_null(jvm_trim("area_id")).alias("area_id"),
        lt.parse_local(F.col("modified_time")).alias("modified_time"))


def order_history(changes: DataFrame) -> DataFrame:
    """Each state an order had at the end of a day, with the days it held.

    Of an order's changes in one local day of arrival only the last counts. It holds to
    the day before the order's next change; a delete ends the state before it.
    """
    columns = [dst for _, dst in ORDER_FIELDS if dst != "order_id"]
    last = F.max_by(F.struct("op", *columns), F.struct(*CHANGE_ORDER))
    daily = (changes.withColumn("start_day", lt.local_date("src_ts"))
             .groupBy("order_id", "start_day").agg(last.alias("state")))
    following = F.lead("start_day").over(Window.partitionBy("order_id").orderBy("start_day"))
    return (daily.withColumn("end_day", F.date_sub(following, 1))
            .where(F.col("state.op") != "DELETE")
            .select("order_id", "start_day", "end_day", *[f"state.{c}" for c in columns]))


def order_history_daily(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Past states of every order, to read the order store as of any day."""
    return order_history(order_changes(read_table(spark, tables_dir, "binlog"), "src_ts"))


# ---------------------------------------------------------------------------
# Areas
# ---------------------------------------------------------------------------

def area_base(area_cells: DataFrame) -> DataFrame:
    """Stored area rows: latest ``info`` cell per qualifier, addressed by name."""
    qualifiers = [src for src, _ in AREA_FIELDS]
    cells = latest_cells(area_cells, "info", qualifiers)
    return cells.select(F.col("row_key").alias("area_key"),
                        *[F.col(src).alias(dst) for src, dst in AREA_FIELDS])


def area_changes(binlog: DataFrame) -> DataFrame:
    rows = cdc.change_rows(envelopes(binlog), "shop", "area")
    named = rows.select("topic", "src_partition", "src_offset", "pos", "op",
                        cdc.field("row", "id").alias("area_key"),
                        *[cdc.field("row", src).alias(dst) for src, dst in AREA_FIELDS]
                        ).where(F.col("area_key").isNotNull())
    return once_per_record(named).drop("topic")


def changed_areas(area_cells: DataFrame, changes: DataFrame) -> DataFrame:
    """Stored area cells overlaid by area changes."""
    columns = [dst for _, dst in AREA_FIELDS]
    current = cdc.apply_changes(changes, "area_key", CHANGE_ORDER, columns, base=area_base(area_cells))
    return current.select(*columns)


def area_store(area_cells: DataFrame, binlog: DataFrame) -> DataFrame:
    """Stored area cells overlaid by the change log's area changes."""
    return changed_areas(area_cells, area_changes(binlog))


def area_store_from_binlog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The area store brought up to date with the change log."""
    return area_store(read_table(spark, tables_dir, "area_cells", spread=False),
                      read_table(spark, tables_dir, "binlog"))


def area_nodes(areas: DataFrame) -> DataFrame:
    """Areas typed by name: integer id and pid, trimmed name; unusable rows drop."""
    return (areas.select(integer_or_null(jvm_trim("id")).alias("id"),
                         integer_or_null(jvm_trim("pid")).alias("pid"),
                         jvm_trim("name").alias("name"))
            .where(F.col("id").isNotNull() & F.col("pid").isNotNull()
                   & F.col("name").isNotNull()))


def area_dimension_from(area_cells: DataFrame, changes: DataFrame) -> DataFrame:
    """One row per area with its city and province, after the area changes."""
    return flatten_three_levels(area_nodes(changed_areas(area_cells, changes)))


def area_dimension_of(area_cells: DataFrame, binlog: DataFrame) -> DataFrame:
    return area_dimension_from(area_cells, area_changes(binlog))


def area_dimension(spark: SparkSession, tables_dir: str) -> DataFrame:
    """One row per area with its parent city and grandparent province."""
    return area_dimension_of(read_table(spark, tables_dir, "area_cells", spread=False),
                             read_table(spark, tables_dir, "binlog"))


def area_ancestry(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every area: root, depth and the id path up the parent links."""
    nodes = area_nodes(area_store(read_table(spark, tables_dir, "area_cells", spread=False),
                                  read_table(spark, tables_dir, "binlog")))
    return ancestry(nodes)


# ---------------------------------------------------------------------------
# City totals
# ---------------------------------------------------------------------------

def order_facts(orders: DataFrame) -> DataFrame:
    """Typed order columns used by the totals: money and area id."""
    return orders.select(
        "order_id",
        jvm_trim("total_money").try_cast("decimal(18,2)").alias("money"),
        integer_or_null(jvm_trim("area_id")).alias("area_id"))


def city_totals(orders: DataFrame, dimension: DataFrame) -> DataFrame:
    """Sum and count of non-null money per (city, province) name pair.

    The dimension is small and fixed in size, so the join is broadcast by the
    planner; the aggregate is partial, so a hot district is reduced per task.
    """
    joined = order_facts(orders).join(dimension, "area_id")
    return (joined.groupBy("city", "province")
            .agg(F.sum("money").alias("order_money"), F.count("money").alias("order_count")))


def city_order_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Order money and count per city from the current order store."""
    binlog = read_table(spark, tables_dir, "binlog")
    dimension = area_dimension_of(read_table(spark, tables_dir, "area_cells", spread=False), binlog)
    return city_totals(order_store(binlog), dimension)


def city_changelog(changes: DataFrame, dimension: DataFrame) -> DataFrame:
    """New totals of every city that an order change altered, in change order.

    Each change moves one order from its previous state (from the order's
    previous change) to its new state. That is a negative contribution to the
    old city and a positive one to the new city; a city's totals after a change
    are running sums of its contributions, computed per city with
    :func:`keyed_positions` so a hot city is split into buckets of the change
    order. Cities left without any joined order emit nothing.
    """
    dim = dimension.select("area_id", "city", "province")
    facts = (changes.select(*CHANGE_ORDER, "order_id", "op",
                            jvm_trim("total_money").try_cast("decimal(18,2)").alias("money"),
                            integer_or_null(jvm_trim("area_id")).alias("area_id"))
             .join(dim, "area_id", "left"))
    state = F.when((F.col("op") != "DELETE") & F.col("city").isNotNull(),
                   F.struct("city", "province", "money"))
    by_order = Window.partitionBy("order_id").orderBy(*CHANGE_ORDER)
    moves = (facts.withColumn("_new", state)
             .withColumn("_old", F.lag("_new").over(by_order)))

    def contribution(col: str, sign: int) -> F.Column:
        money = F.coalesce(F.col(f"{col}.money"), F.lit(0).cast("decimal(18,2)"))
        return F.when(F.col(col).isNotNull(), F.struct(
            F.col(f"{col}.city").alias("city"), F.col(f"{col}.province").alias("province"),
            (money * sign).cast("decimal(18,2)").alias("d_money"),
            (F.col(f"{col}.money").isNotNull().cast("int") * sign).cast("bigint").alias("d_count"),
            F.lit(sign).cast("bigint").alias("d_orders")))

    parts = F.filter(F.array(contribution("_old", -1), contribution("_new", 1)),
                     lambda x: x.isNotNull())
    deltas = (moves.select(*CHANGE_ORDER, F.explode(parts).alias("d"))
              .groupBy(*CHANGE_ORDER, "d.city", "d.province")
              .agg(F.sum("d.d_money").alias("d_money"), F.sum("d.d_count").alias("d_count"),
                   F.sum("d.d_orders").alias("d_orders")))
    bucket = F.struct("src_partition", F.floor(F.col("src_offset") / 4096).alias("b"))
    seq = keyed_positions(deltas.withColumn("_bucket", bucket), ["city", "province"],
                          list(CHANGE_ORDER), "_bucket", sums=["d_money", "d_count", "d_orders"])
    money_after = F.when(F.col("d_count_upto") > 0, F.col("d_money_upto"))
    count_before = F.col("d_count_upto") - F.col("d_count")
    money_before = F.when(count_before > 0, F.col("d_money_upto") - F.col("d_money"))
    was_absent = (F.col("d_orders_upto") - F.col("d_orders")) == 0
    changed = ~(money_after.eqNullSafe(money_before)) | (F.col("d_count") != 0) | was_absent
    return (seq.where(changed & (F.col("d_orders_upto") > 0))
            .select(F.col("src_offset").alias("change_offset"),
                    F.col("pos").cast("int").alias("change_pos"), "city", "province",
                    money_after.cast("decimal(28,2)").alias("order_money"),
                    F.col("d_count_upto").alias("order_count")))


def city_order_changelog(spark: SparkSession, tables_dir: str) -> DataFrame:
    """City totals emitted after every order change that alters them (additions only)."""
    binlog = read_table(spark, tables_dir, "binlog")
    dimension = area_dimension_of(read_table(spark, tables_dir, "area_cells", spread=False), binlog)
    return city_changelog(order_changes(binlog), dimension)


# ---------------------------------------------------------------------------
# Listing scores and worker memos
# ---------------------------------------------------------------------------

SCORE_FIELDS = (("ID", "id"), ("WORKER_ID", "worker_id"), ("CREATE_DATE", "create_date"),
                ("FH_ID", "fh_id"), ("RS_TYPE", "rs_type"), ("DETAIL_CONTENT", "detail_content"),
                ("TYPE", "type"))


def score_changes(binlog: DataFrame) -> DataFrame:
    """Typed columns from the first row of every listing-score change message."""
    env = envelopes(binlog)
    db, tb = F.lower(F.col("env.database")), F.lower(F.col("env.table"))
    kept = keep_rows(env, F.col("is_envelope") & (db == "qa") & (tb == "listing_score"))
    first = F.try_element_at(F.col("env.data"), F.lit(1))
    out = once_per_record(kept.select(
        "topic", "src_partition", "src_offset",
        *[cdc.field(first, src).alias(dst) for src, dst in SCORE_FIELDS])).drop("topic")
    return out.withColumn("create_day",
                          F.try_to_date(F.substring("create_date", 1, 10), "yyyy-MM-dd"))


def score_change_table(spark: SparkSession, tables_dir: str) -> DataFrame:
    """A typed table over listing-score change messages."""
    return score_changes(read_table(spark, tables_dir, "binlog"))


# Tags with their own dashboard counters, and the counter each one feeds.
TAG_COUNTERS = (("13", "bt"), ("17", "st"), ("21", "mf"))
ALL_COUNTER = "all"
SKIPPED_TAG = "1"


def memo_tags(other2: F.Column) -> F.Column:
    """Tags of a memo: ``other2`` split on commas, without tag ``1``."""
    return F.filter(split_fields(other2, COMMA), lambda t: t != SKIPPED_TAG)


def memo_deltas(binlog: DataFrame) -> DataFrame:
    """+1 and -1 per activity tag when a worker memo starts, is retagged or ends.

    Only the first element of ``data`` and ``old`` is read; absent or null
    fields count as empty text. Deltas keep their order within the record.
    """
    env = envelopes(binlog)
    kept = keep_rows(env, F.col("is_envelope") & (F.col("env.database") == "crm")
                     & (F.col("env.table") == "worker_memo"))
    data0 = F.try_element_at(F.col("env.data"), F.lit(1))
    old0 = F.try_element_at(F.col("env.old"), F.lit(1))

    def text(row: F.Column, name: str) -> F.Column:
        return F.coalesce(cdc.field(row, name), F.lit(""))

    other2, old_other2 = text(data0, "other2"), text(old0, "other2")
    start, end = text(data0, "start_time"), text(data0, "end_time")
    op = F.coalesce(F.col("env.type"), F.lit(""))
    is_open = (start != "") & (end == "")
    old_has_start = F.coalesce(F.map_contains_key(old0, F.lit("start_time")), F.lit(False))
    tags, old_tags = memo_tags(other2), memo_tags(old_other2)
    own = [t for t, _ in TAG_COUNTERS]

    def plus(label_of=None) -> F.Column:
        return F.transform(tags, lambda t: F.struct(
            (t if label_of is None else label_of(t)).alias("tag"), F.lit(1).alias("delta")))

    minus_old = F.transform(old_tags, lambda t: F.struct(t.alias("tag"), F.lit(-1).alias("delta")))
    minus_new = F.transform(tags, lambda t: F.struct(t.alias("tag"), F.lit(-1).alias("delta")))
    retag_label = (lambda t: F.when(t.isin(*own), t).otherwise(other2))
    empty = F.array().cast("array<struct<tag:string,delta:int>>")
    deltas = (F.when(is_open & (op == "INSERT"), plus())
              .when(is_open & (op == "UPDATE") & ~old_has_start & (old_other2 != ""),
                    F.concat(plus(retag_label), minus_old))
              .when(is_open & (op == "UPDATE") & old_has_start, plus())
              .when(~is_open & end.contains("20"), minus_new)
              .otherwise(empty))
    rows = kept.select("topic", "src_partition", "src_offset", "src_ts",
                       F.concat_ws("-", text(data0, "id_path"), text(data0, "worker_id"))
                       .alias("worker_key"),
                       F.posexplode(deltas).alias("delta_pos", "d")).select(
        "topic", "src_partition", "src_offset", "src_ts", F.col("delta_pos").cast("int"),
        "worker_key", F.col("d.tag").alias("tag"), F.col("d.delta").cast("int").alias("delta"))
    return once_per_record(rows).drop("topic")


def memo_tag_deltas(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Tag deltas of worker-memo changes."""
    return memo_deltas(read_table(spark, tables_dir, "binlog")).drop("src_ts")
