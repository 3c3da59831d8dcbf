"""String column helpers shared by the log parsers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field separators of the raw logs (literal text).
SOH = "\u0001"            # web hits and beacons: U+0001 between fields
DOUBLE_PIPE = "||"        # app hits: two pipes between fields
COMMA = ","
SPACE = " "

_MAX_LEN = 2 ** 31 - 1


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def _java_regex(literal: str) -> str:
    """A regular expression matching ``literal`` exactly."""
    return "".join(f"\\x{ord(ch):02x}" if ord(ch) < 128 and not ch.isalnum() else ch
                   for ch in literal)


def split_fields(col: Column | str, sep: str) -> Column:
    """Split on the literal ``sep`` like a JVM ``String.split``: trailing empty fields drop.

    ``""`` gives one empty field and a value made only of separators gives no
    field at all; leading and inner empty fields are kept. Null stays null.
    ``sep`` is one character or one character repeated (such as ``||``).
    Trailing separators are trimmed before the one ``split``. Separators match
    left to right, so with a multi-character separator a run of ``k``
    separator characters at the end is trailing empty fields only when ``k``
    is a multiple of the separator's length; otherwise the run ends in a
    non-empty last field (``a|||`` split on ``||`` is ``a`` and ``|``).
    """
    if len(set(sep)) != 1:
        raise ValueError("separator must be one character, possibly repeated")
    col = _col(col)
    regex = _java_regex(sep)
    stripped = F.rtrim(col, F.lit(sep[0]))
    out = (F.when(col.isNull(), F.lit(None).cast("array<string>"))
           .when(col == "", F.array(F.lit(""))))
    if len(sep) > 1:
        run = F.length(col) - F.length(stripped)
        out = out.when(run % len(sep) != 0, F.split(col, regex, -1))
    return (out.when(stripped == "", F.array().cast("array<string>"))
            .otherwise(F.split(stripped, regex, -1)))


def after_first(col: Column | str, marker: str) -> Column:
    """Text after the first ``marker``; null when the marker does not occur."""
    col = _col(col)
    pos = F.instr(col, marker)
    return F.when(pos > 0, col.substr(pos + F.lit(len(marker)), F.lit(_MAX_LEN)))


def between_markers(col: Column | str, start: str, stop: str) -> Column:
    """Text after the first ``start`` up to the next ``stop`` or the end.

    Null when ``start`` does not occur.
    """
    return F.substring_index(after_first(col, start), stop, 1)


def split_lines(col: Column | str) -> Column:
    """Split text at ``\\r\\n``, ``\\n`` or ``\\r``; null text gives null."""
    return F.split(_col(col), "\r\n|\n|\r", -1)


def has_non_space(col: Column | str) -> Column:
    """True when the text holds a character that is not white space (tabs count as space)."""
    return F.coalesce(_col(col).rlike(r"\S"), F.lit(False))


def jvm_trim(col: Column | str) -> Column:
    """Remove leading and trailing characters at or below U+0020, like ``String.trim``."""
    return F.regexp_replace(_col(col), r"^[\x00-\x20]+|[\x00-\x20]+$", "")


INTEGER_TEXT = r"^[+-]?[0-9]+$"


def integer_or_null(col: Column | str, type_name: str = "bigint") -> Column:
    """Optionally signed decimal digits read as an integer; anything else (or overflow) is null."""
    col = _col(col)
    return F.when(col.rlike(INTEGER_TEXT), col.try_cast(type_name))
