"""Topic records: parquet dumps of delivered records, and live Kafka topics.

A record is named by ``(topic, src_partition, src_offset)``. At-least-once
delivery can store a record twice; the copies are identical rows, so jobs
drop them with :func:`once_per_record` after they have projected and filtered
down to the columns they need, which keeps that shuffle narrow.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

RECORD_KEY = ("topic", "src_partition", "src_offset")
POSITION_KEY = ("src_partition", "src_offset")  # the key within one topic
ARRIVAL_ORDER = ("src_ts", "src_partition", "src_offset")


# Tables of fewer splits than this are small whatever the cluster.
SMALL_SPLITS = 8


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, tables_dir: str, name: str, spread: bool = True
               ) -> DataFrame:
    """Load one parquet table of a tables folder.

    With ``spread``, a small table stored as a few large row groups is dealt to
    `SMALL_SPLITS` partitions, so that the row-by-row parsing that follows does not
    run in one task. Anything larger is read as its files are laid out.
    """
    df = spark.read.parquet(table_path(tables_dir, name))
    if spread and df.rdd.getNumPartitions() < SMALL_SPLITS:
        df = df.repartition(SMALL_SPLITS)
    return df


def once_per_record(df: DataFrame, key=RECORD_KEY) -> DataFrame:
    """Keep one row per delivered record.

    Copies of a record are identical rows and ``df`` keeps the key columns, so
    a whole-row ``distinct`` leaves exactly one row per record. ``distinct`` is
    a hash aggregate that drops copies inside each task before the shuffle;
    ``dropDuplicates`` on string columns would plan a sort-based aggregate.
    """
    missing = [k for k in key if k not in df.columns]
    if missing:
        raise ValueError(f"record key columns missing: {missing}")
    return df.distinct()


def read_kafka_stream(spark: SparkSession, servers: str, topic: str,
                      starting_offsets: str = "latest", **options) -> DataFrame:
    """A live topic as a streaming DataFrame with the dump's column names.

    The query resumes from its checkpoint; ``starting_offsets`` only applies to
    the first run. Needs the Kafka connector on the classpath.
    """
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", servers)
              .option("subscribe", topic)
              .option("startingOffsets", starting_offsets))
    for key, value in options.items():
        reader = reader.option(key, value)
    return reader.load().selectExpr(
        "topic", "partition AS src_partition", "offset AS src_offset",
        "timestamp AS src_ts", "CAST(value AS STRING) AS value")


def read_dump_stream(spark: SparkSession, tables_dir: str, name: str,
                     max_files_per_trigger: int | None = None) -> DataFrame:
    """Replay a parquet dump as a stream with the same schema as the table.

    The dump may be one file or a folder of files; a file is matched through a
    one-file glob because the file source lists folders, not single files.
    """
    path = table_path(tables_dir, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path[:-1] + "[" + path[-1] + "]")
