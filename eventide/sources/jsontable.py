"""Typed tables over JSON messages."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DataType, MapType, StructType

from eventide.functions.jsontext import is_json_object
from eventide.operators.rows import keep_rows


def _as_text(dtype: DataType) -> str:
    """Atomic fields read as text, so a quoted number never nulls a row; nested
    structs keep their shape and arrays and maps their declared type."""
    if isinstance(dtype, StructType):
        return "struct<" + ",".join(f"`{f.name}`:{_as_text(f.dataType)}" for f in dtype.fields) + ">"
    if isinstance(dtype, (ArrayType, MapType)):
        return dtype.simpleString()
    return "string"


def read_json_table(messages: DataFrame, schema: StructType, col: str = "value",
                    view_name: str | None = None) -> DataFrame:
    """Rows of JSON object messages as a typed table; other messages drop.

    Fields are read as text and then cast with ``try_cast``, so a
    missing field is null and a value that does not fit its type is null
    instead of failing the job. With ``view_name`` the table is also
    registered as a temporary view for SQL.
    """
    text_ddl = ", ".join(f"`{f.name}` {_as_text(f.dataType)}" for f in schema.fields)
    objects = keep_rows(messages, is_json_object(F.col(col)))
    parsed = objects.select(F.from_json(F.col(col), text_ddl).alias("_m"))
    typed = parsed.select(*[F.col(f"_m.`{f.name}`").try_cast(f.dataType).alias(f.name)
                            for f in schema.fields])
    if view_name:
        typed.createOrReplaceTempView(view_name)
    return typed
