"""Writers for the job outputs: delimited text, topics, latest values and document indexes.

All writers are plain DataFrame writes, so they run in the executors; nothing
is gathered on the driver. Streaming callers use them from ``foreachBatch``.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from eventide.sinks.keyed_table import KeyedTable


def write_delimited(df: DataFrame, path: str, sep: str = ",", style: str = "csv",
                    mode: str = "overwrite") -> None:
    """Write rows as separated fields (``style='csv'``) or as ``(a,b)`` tuple lines
    (``style='tuple'``, the word-count text format)."""
    if style == "tuple":
        fields = [F.coalesce(F.col(c).cast("string"), F.lit("null")) for c in df.columns]
        lines = df.select(F.concat(F.lit("("), F.concat_ws(sep, *fields), F.lit(")")).alias("value"))
        lines.write.mode(mode).text(path)
    else:
        (df.write.mode(mode).option("sep", sep).option("header", "false")
         .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
         .csv(path))


def topic_records(df: DataFrame, value_col: str = "value", key_col: str | None = None
                  ) -> DataFrame:
    """Rows shaped as Kafka producer records: ``value`` (and optional ``key``) as text."""
    cols = [F.col(value_col).cast("string").alias("value")]
    if key_col:
        cols.insert(0, F.col(key_col).cast("string").alias("key"))
    return df.select(*cols)


def write_topic(df: DataFrame, servers: str, topic: str, value_col: str = "value",
                key_col: str | None = None) -> None:
    """Publish rows to a Kafka topic (batch). Needs the Kafka connector on the classpath."""
    (topic_records(df, value_col, key_col).write.format("kafka")
     .option("kafka.bootstrap.servers", servers).option("topic", topic).save())


def document_actions(df: DataFrame, id_col: str, doc_col: str) -> DataFrame:
    """Bulk-index lines: an ``index`` action naming the document id, then the document.

    Indexing by an id taken from the source position makes a replay overwrite
    the same documents instead of adding copies. A request body is read line by line, so line
    breaks between the parts of a JSON document become spaces (inside its texts they are escaped).
    """
    action = F.to_json(F.struct(F.struct(F.col(id_col).alias("_id")).alias("index")))
    return df.select(F.concat_ws("\n", action, F.translate(doc_col, "\r\n", "  ")).alias("value"))


def write_documents(df: DataFrame, path: str, id_col: str, doc_col: str,
                    mode: str = "overwrite") -> None:
    """Write documents as bulk-index request bodies, one file per partition."""
    document_actions(df, id_col, doc_col).write.mode(mode).text(path)


def write_latest_values(df: DataFrame, table: KeyedTable, key: Sequence[str], value: str,
                        order: Sequence[str], version: int,
                        expires_at: F.Column | None = None) -> bool:
    """Key-value ``SET`` semantics: the last value per key (by ``order``) wins, stored as text.

    Reduced per key with a partial aggregate before it reaches the keyed table.
    """
    last = F.struct(*order)
    latest = df.groupBy(*key).agg(F.max_by(F.col(value).cast("string"), last).alias("value"),
                                  F.max(last).alias("_order"))
    if expires_at is not None:
        latest = latest.withColumn("expires_at", expires_at)
    return table.apply(latest.withColumn("_version", F.lit(version)), version)
