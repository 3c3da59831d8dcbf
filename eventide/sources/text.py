"""Text files as rows of lines, bounded or streamed."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_lines(spark: SparkSession, path: str, streaming: bool = False) -> DataFrame:
    """One row per line of the text files under ``path``, in a ``value`` column.

    With ``streaming`` the folder is watched and new files are read as they
    arrive (the file source keeps track of what it read in its checkpoint).
    """
    if streaming:
        return spark.readStream.text(path)
    return spark.read.text(path)
