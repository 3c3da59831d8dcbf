"""Report-page rules of the BI site: which URLs are report visits and of which type."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from eventide.functions.text import after_first

# Report detail page markers and the report type each one names, tried in this
# order; the first marker the URL contains decides the type.
REPORT_RULES = (
    ("analysis/report/toDetail?id", "event_tracking"),
    ("analysis/funnel/detail?id", "funnel"),
    ("analysis/newreport/detail?id", "self_service"),
    ("analysis/retained/detail?id", "retention"),
)

# A report page: the (decoded) URL fully matches `.*/analysis/.*id=\d.*`.
REPORT_URL_PATTERN = r"^.*/analysis/.*id=\d.*\z"


def report_type(url: Column) -> Column:
    """Type named by the first matching rule; null when no rule matches."""
    expr = None
    for marker, label in REPORT_RULES:
        cond = url.contains(marker)
        expr = F.when(cond, F.lit(label)) if expr is None else expr.when(cond, F.lit(label))
    return expr


def report_id(url: Column) -> Column:
    """Text after the first ``id=`` up to the next ``id=`` or ``&``, without ``#``."""
    tail = after_first(url, "id=")
    return F.replace(F.substring_index(F.substring_index(tail, "id=", 1), "&", 1),
                     F.lit("#"), F.lit(""))


def is_report_url(decoded_url: Column) -> Column:
    return F.coalesce(decoded_url.rlike(REPORT_URL_PATTERN), F.lit(False))
