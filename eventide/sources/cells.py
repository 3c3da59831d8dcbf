"""Wide-column stores kept in long form: ``(row_key, family, qualifier, value, cell_ts)``."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def latest_cells(cells: DataFrame, family: str, qualifiers: Sequence[str]) -> DataFrame:
    """One row per row key of a column family, one column per qualifier.

    Each qualifier takes the value of its latest version (largest
    ``cell_ts``); a qualifier a row lacks is null. Cells are addressed by name,
    so a missing cell never shifts the others. The pivot values are given, so
    Spark needs no extra pass to discover them.
    """
    return (cells.where(F.col("family") == family)
            .groupBy("row_key")
            .pivot("qualifier", list(qualifiers))
            .agg(F.max_by("value", "cell_ts")))


def to_cells(df: DataFrame, row_key: str, family: str, columns: Sequence[str],
             cell_ts: str | None = None) -> DataFrame:
    """Unpivot a table into cells, skipping null values."""
    ts = F.col(cell_ts) if cell_ts else F.current_timestamp()
    long = df.select(F.col(row_key).cast("string").alias("row_key"), ts.alias("cell_ts"),
                     *[F.col(c).cast("string").alias(c) for c in columns])
    return (long.unpivot(["row_key", "cell_ts"], list(columns), "qualifier", "value")
            .where(F.col("value").isNotNull())
            .select("row_key", F.lit(family).alias("family"), "qualifier", "value", "cell_ts"))
