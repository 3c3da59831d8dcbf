"""Row selection that keeps expensive parsing evaluated once per row."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def keep_rows(df: DataFrame, condition: Column | str) -> DataFrame:
    """Rows of ``df`` where ``condition`` is true (null counts as false).

    A plain ``where`` on columns derived by parsing lets the optimizer push
    the filter below the projections and copy every expression behind those
    columns into the filter condition, so a row is decoded and split once for
    the filter and again for the output. Here each row becomes a zero- or
    one-element array that is inlined: the filter lives inside the
    generator, which the optimizer does not rewrite, and the parsing above
    it runs once.
    """
    cond = F.col(condition) if isinstance(condition, str) else condition
    flagged = df.withColumn("_keep", F.coalesce(cond, F.lit(False)))
    packed = F.filter(F.array(F.struct(*[F.col(c) for c in flagged.columns])),
                      lambda r: r["_keep"])
    return flagged.select(F.inline(packed)).drop("_keep")
