"""Helpers shared by the text operators: stored intermediate tables and bounded collection."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.session import checkpoint_dir


def read_table(spark: SparkSession, tables: str, name: str) -> DataFrame:
    """The Parquet table ``name`` in the folder ``tables``."""
    return spark.read.parquet(f"{tables}/{name}.parquet")


def shared_folder(spark: SparkSession) -> str:
    """The folder that driver and executors share, from ``spark.checkpoint.dir``.

    Only a local session may name none; it gets a temporary folder.
    """
    path = checkpoint_dir(spark)
    if not path:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        path = tempfile.mkdtemp(prefix="eventide-shared-")
        spark.sparkContext.setCheckpointDir(path)
    return path


def stored(df: DataFrame) -> DataFrame:
    """Write ``df`` as Parquet in the shared folder and return it read back.

    Work that several later steps read (a scan through Python, an iteration's
    result) then runs once, and losing an executor costs a read, not the work.
    """
    spark = df.sparkSession
    path = f"{shared_folder(spark)}/eventide-{uuid.uuid4().hex}"
    # What the write shuffled is of no use once it is stored; Spark then removes it at once.
    clean_up = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
    before = spark.conf.get(clean_up, None)
    spark.conf.set(clean_up, "true")
    try:
        df.write.option("compression", "zstd").parquet(path)
    finally:
        if before is None:
            spark.conf.unset(clean_up)
        else:
            spark.conf.set(clean_up, before)
    return spark.read.schema(df.schema).parquet(path)


def remainder(doc_id: str, divisor: int) -> Column:
    """CRC-32 of the id's decimal text modulo ``divisor``: a fixed split into folds."""
    return F.crc32(F.col(doc_id).cast("string").cast("binary")) % divisor


def sample_classes(rows: DataFrame, key: str, label: str, size: int) -> DataFrame:
    """About ``size`` rows of each class of ``label``, all of a smaller class, picked by ``key``'s hash.

    Meant for labels with few classes: their counts are collected.
    """
    share = F.lit(0.0)
    for value, count in rows.where(F.col(label).isNotNull()).groupBy(label).count().collect():
        share = F.when(F.col(label) == value, F.lit(size / count)).otherwise(share)
    return rows.where(F.pmod(F.xxhash64(key), F.lit(1_000_003)) / 1_000_003 < share)
