"""Finding secrets in texts: known shapes, and random-looking strings by sliding-window entropy.

Everything is built-in column expressions. A match's place follows from the
lengths of what `split` leaves between the matches and of the matches before it.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from functools import reduce
from operator import or_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.shared import read_table

SPAN = "array<struct<start:int,rank:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Shape:
    """A known form of secret: what to match, and how long the ``group`` of a match must be."""

    kind: str
    pattern: str
    group: int
    min_chars: int


# In the order in which spans that start together are listed.
SHAPES = (
    Shape("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?"""
                    r"([A-Za-z0-9+/_.=-]+)", 2, 12),
    Shape("access", r"AKIA[A-Z0-9]+", 0, 18),
    Shape("hex", r"[0-9a-f]{16,}", 0, 16),
)


@dataclass(frozen=True)
class CharacterClass:
    """Strings matching ``pattern`` count as random from ``min_bits`` of entropy a character."""

    pattern: str
    min_bits: float


# Runs of these characters are candidates; a window of 20 holds at most log2(20) = 4.32 bits each.
CANDIDATE = "[A-Za-z0-9+/_=-]"
WINDOW = 20
CLASSES = (
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-F])[0-9A-F]+$", 2.8),
    CharacterClass(r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[a-z])[a-z0-9]+$", 3.6),
    CharacterClass(r"^(?=.*[0-9])(?=.*[a-z])(?=.*[A-Z])", 3.7),
    # Base32 and access keys: only 32 or 36 characters to draw from, so some repeat.
    CharacterClass(r"^(?=.*[0-9])(?=.*[A-Z])[A-Z0-9]+$", 3.3),
    # One case with separators. Digits between letters tell a key from words with numbers.
    CharacterClass(r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[a-z][0-9]+[a-z])[a-z0-9+/_=-]+$", 3.6),
    CharacterClass(r"^(?=.*[0-9].*[0-9].*[0-9])(?=.*[A-Z][0-9]+[A-Z])[A-Z0-9+/_=-]+$", 3.5),
)

# Random-looking strings that are no secrets: sample values, UUIDs, paths of words, long dates.
ALLOWED = (
    r"(?i)example|sample|placeholder|changeme|dummy|xxxx",
    r"^[0-9a-fA-F]{8}(-[0-9a-fA-F]{4}){3}-[0-9a-fA-F]{12}$",
    r"^/?([A-Za-z]+|[0-9]+)([/_=-]([A-Za-z]+|[0-9]+))+/?$",
)


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body`` of a value that is computed once, however often the body uses it."""
    return F.transform(F.array(value), body)[0]


def matches(text: Column, pattern: str, group: int, keep: Callable[[Column], Column],
            rank: int, kind: str) -> Column:
    """Spans of the leftmost non-overlapping matches whose ``group`` passes ``keep``."""
    def step(state: Column, part: Column) -> Column:
        start = state.at + F.length(part["0"])
        end = start + F.coalesce(F.length(part["1"]), F.lit(0))
        span = F.struct(start.alias("start"), F.lit(rank).alias("rank"), F.lit(kind).alias("kind"),
                        end.alias("end"))
        wanted = part["1"].isNotNull() & keep(part["2"])
        return F.struct(end.alias("at"), F.when(wanted, F.array_append(state.spans, span))
                        .otherwise(state.spans).alias("spans"))

    parts = F.arrays_zip(F.split(text, pattern, -1),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(0)),
                         F.regexp_extract_all(text, F.lit(pattern), F.lit(group)))
    none = F.array().cast(SPAN)
    walked = F.aggregate(parts, F.struct(F.lit(0).alias("at"), none.alias("spans")), step)
    return F.when(text.rlike(pattern), walked.spans).otherwise(none)


def window_entropy(string: Column, window: int) -> Column:
    """The highest entropy of any ``window`` successive characters, in bits a character.

    Sliding by one character changes two counts, and the sum of c log2 c by
    their two terms only.
    """
    def term(count: Column) -> Column:
        return F.when(count > 1, count * F.log2(count.cast("double"))).otherwise(F.lit(0.0))

    def slide(letters: Column) -> Column:
        alphabet = F.array_distinct(letters)
        codes = F.transform(letters, lambda c: F.array_position(alphabet, c).cast("int") - 1)

        def step(state: Column, place: Column) -> Column:
            enters = state.codes[place]
            leaves = F.when(place >= window, state.codes[F.greatest(place - window, F.lit(0))]
                            ).otherwise(F.lit(-1))
            changed = F.transform(state.counts, lambda count, code: (
                count + (code == enters).cast("int") - (code == leaves).cast("int")))
            moved = enters != leaves
            added = state.counts[enters]
            removed = F.when(leaves >= 0, state.counts[F.greatest(leaves, F.lit(0))]
                             ).otherwise(F.lit(0))
            total = state.total + F.when(moved, term(added + 1) - term(added)
                                         + term(removed - 1) - term(removed)).otherwise(F.lit(0.0))
            full = place >= window - 1
            return F.struct(state.codes.alias("codes"), changed.alias("counts"),
                            total.alias("total"),
                            F.when(full, F.least(state.lowest, total)).otherwise(state.lowest)
                            .alias("lowest"))

        start = F.struct(codes.alias("codes"), F.transform(alphabet, lambda c: F.lit(0)).alias("counts"),
                         F.lit(0.0).alias("total"), F.lit(float("inf")).alias("lowest"))
        places = F.sequence(F.lit(0), F.size(letters) - 1)
        return F.aggregate(places, start, step, lambda state: state.lowest)

    lowest = let(F.split(string, "(?!^)(?!$)", -1), slide)
    return F.log2(F.lit(float(window))) - lowest / window


def find_secrets(docs: DataFrame, shapes: tuple[Shape, ...] = SHAPES,
                 classes: tuple[CharacterClass, ...] = CLASSES,
                 allowed: tuple[str, ...] = ALLOWED) -> DataFrame:
    """Spans of secrets in every text, in code points with exclusive ends.

    Adds ``secrets`` (``known``, the shapes' spans, and ``random``, spans that only their
    entropy gives away: not on the allow-list, clear of the known ones), both in
    order. A null text is empty and has none.
    """
    text = F.coalesce("text", F.lit(""))
    known = [matches(text, shape.pattern, shape.group,
                     lambda value, n=shape.min_chars: F.length(value) >= n, rank, shape.kind)
             for rank, shape in enumerate(shapes)]

    def is_random(string: Column) -> Column:
        suppressed = reduce(or_, [string.rlike(pattern) for pattern in allowed], F.lit(False))
        least = F.lit(float("inf"))
        for group in reversed(classes):
            least = F.when(string.rlike(group.pattern), F.lit(group.min_bits)).otherwise(least)
        plausible = ~suppressed & (least < float("inf"))
        return F.when(plausible, window_entropy(string, WINDOW) >= least).otherwise(F.lit(False))

    # Looking back first spares a scan from every character of a word that is too short.
    random = matches(text, f"(?<!{CANDIDATE}){CANDIDATE}{{{WINDOW},}}", 0, is_random, len(shapes),
                     "entropy")
    found = let(F.struct(F.array_sort(F.concat(*known)).alias("known"),
                         random.alias("random")),
                lambda both: F.struct(both.known.alias("known"), F.filter(
                    both.random, lambda span: ~F.exists(both.known, lambda base: (
                        (base.start < span.end) & (span.start < base.end)))).alias("random")))
    return docs.withColumn("secrets", found)


def listed(spans: Column) -> Column:
    """Spans as text: ``kind:start:end``, joined by commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s.kind, s.start, s.end)), ",")


def document_secrets(spark: SparkSession, tables: str) -> DataFrame:
    """Per document, how many secrets of each known shape it holds, and where all secrets are."""
    found = find_secrets(read_table(spark, tables, "documents"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets.known", lambda s: s.kind == kind)).cast("long")

    known, added = F.col("secrets.known"), F.col("secrets.random")
    return found.select(
        "doc_id", *[count(kind).alias(f"n_{kind}") for kind in ("assign", "access", "hex")],
        F.sha2(listed(known), 256).alias("base_sha256"),
        listed(F.array_sort(F.concat(known, added))).alias("spans"))
