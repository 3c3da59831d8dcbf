"""Routing: split a stream of records into clean and quarantined, or by owner."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventide.functions.jsontext import is_json_object, string_field
from eventide.functions.text import has_non_space, integer_or_null, split_fields
from eventide.operators.rows import keep_rows


def quarantine_json(df: DataFrame, col: str = "value") -> tuple[DataFrame, DataFrame]:
    """``(clean, dirty)``: rows whose text is one JSON object, and all others unchanged."""
    flagged = df.withColumn("_json", is_json_object(F.col(col)))
    clean = keep_rows(flagged, F.col("_json")).drop("_json")
    dirty = keep_rows(flagged, ~F.col("_json")).drop("_json")
    return clean, dirty


def unwrap_envelope(df: DataFrame, col: str = "value", field: str = "message"
                    ) -> tuple[DataFrame, DataFrame]:
    """``(clean, dirty)`` for shipper envelopes: clean rows get ``field`` (the inner JSON
    object text) as column ``field``; a failure at either level is dirty."""
    flagged = df.withColumn(field, string_field(F.col(col), field))
    flagged = flagged.withColumn("_ok", is_json_object(F.col(field)))
    clean = keep_rows(flagged, F.col("_ok")).drop("_ok")
    dirty = keep_rows(flagged, ~F.col("_ok")).drop("_ok", field)
    return clean, dirty


def route_by_owner(df: DataFrame, owner: Column | str) -> tuple[DataFrame, DataFrame]:
    """``(private, public)``: an owner holding a non-white-space character is private."""
    owner = F.col(owner) if isinstance(owner, str) else owner
    flagged = df.withColumn("_private", has_non_space(owner))
    private = keep_rows(flagged, F.col("_private")).drop("_private")
    public = keep_rows(flagged, ~F.col("_private")).drop("_private")
    return private, public


def parse_delimited(df: DataFrame, columns: Sequence[tuple[str, str]], sep: str = ",",
                    col: str = "value", on_error: str = "quarantine") -> DataFrame:
    """Typed columns from separated text; ``columns`` are ``(name, type)`` by position.

    Fields split like a JVM ``String.split`` (trailing empty fields drop);
    extra fields are ignored. A line with too few fields, or a field that does
    not read as its type, is bad: with ``on_error='quarantine'`` all rows are
    returned with a ``problem`` column (null when good), ``'drop'`` keeps the
    good rows only, and ``'fail'`` raises on the first bad row. Integer types
    accept only optionally signed digits.
    """
    if on_error not in ("quarantine", "drop", "fail"):
        raise ValueError("on_error must be quarantine, drop or fail")
    fields = split_fields(F.col(col), sep)
    out = df.withColumn("_fields", fields)
    problems = [F.when(F.coalesce(F.size("_fields"), F.lit(0)) < len(columns),
                       F.lit("too_few_fields"))]
    for i, (name, type_name) in enumerate(columns):
        text = F.get(F.col("_fields"), i)
        if type_name in ("int", "bigint", "smallint", "tinyint"):
            typed = integer_or_null(text, type_name)
        elif type_name == "string":
            typed = text
        else:
            typed = text.try_cast(type_name)
        out = out.withColumn(name, typed)
        problems.append(F.when(text.isNotNull() & F.col(name).isNull(), F.lit(f"bad_{name}")))
    out = out.withColumn("problem", F.coalesce(*problems)).drop("_fields")
    if on_error == "drop":
        return keep_rows(out, F.col("problem").isNull()).drop("problem")
    if on_error == "fail":
        # A filter is evaluated on every row, so the first bad line stops the job.
        fails = F.when(F.col("problem").isNotNull(),
                       F.raise_error(F.concat(F.lit("bad line: "), F.col(col)))).cast("boolean")
        return out.where(F.coalesce(fails, F.lit(True))).drop("problem")
    return out
