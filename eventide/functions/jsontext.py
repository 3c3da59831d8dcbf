"""JSON checks that stay inside the JVM."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def is_json_object(col: Column | str) -> Column:
    """True when the whole text, white space aside, is exactly one JSON object.

    ``json_object_keys`` alone accepts text after a valid object, so the value
    is also put into an array before an end mark: only a single complete value
    leaves the mark in second and last place. The parser takes single quotes and raw
    control characters too; a text that has any is parsed again strictly. Null gives false.
    """
    col = F.col(col) if isinstance(col, str) else col
    wrapped = F.concat(F.lit("["), col, F.lit(',"end of value"]'))
    strict = ~F.rlike(col, F.lit(r"['\x00-\x1f]")) | F.try_parse_json(col).isNotNull()
    return F.coalesce(
        F.json_object_keys(col).isNotNull()
        & (F.get_json_object(wrapped, "$[1]") == "end of value")
        & F.get_json_object(wrapped, "$[2]").isNull() & strict, F.lit(False))


def string_field(value: Column, field: str) -> Column:
    """A top-level field of a JSON object; null unless the value is one JSON object
    and the field a JSON string."""
    parsed = F.try_parse_json(value)
    return F.when(is_json_object(value)
                  & (F.schema_of_variant(F.variant_get(parsed, f"$.{field}", "variant")) == "STRING"),
                  F.try_variant_get(parsed, f"$.{field}", "string"))
