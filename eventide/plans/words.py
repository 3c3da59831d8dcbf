"""Word counts over text lines: totals, running counts per word and per whole line.

Lines are the text split at ``\\n``, ``\\r\\n`` or ``\\r``. Tokens are a line
split on single spaces, the way a JVM ``split(" ")`` does it: trailing empty
tokens drop, an empty line is one empty token, a line of spaces has none;
leading and inner empty tokens, case and punctuation are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.functions.text import SPACE, split_fields, split_lines
from eventide.operators.sequence import keyed_positions
from eventide.sources.topics import read_table

TOKEN_ORDER = ("doc_id", "line_no", "token_pos")

# A line is repeated for each of its tokens. Parquet stores a repeated value once as long as
# the different values of a file's column stay below 1 MB, and in full for every row after that.
TEXT_BYTES_PER_PARTITION = 768 * 1024
MOST_PARTITIONS = 20_000  # more would strain a shuffle; partitions of larger tables grow instead


def lines_of(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """One row per line: ``doc_id``, 0-based ``line_no`` and ``line``."""
    return docs.select(F.col(id_col).alias("doc_id"),
                       F.posexplode(split_lines(text_col)).alias("line_no", "line"))


def tokens_of(lines: DataFrame) -> DataFrame:
    """One row per token occurrence with its 0-based position in the line."""
    return lines.select("doc_id", "line_no", "line",
                        F.posexplode(split_fields("line", SPACE)).alias("token_pos", "word"))


def word_totals(tokens: DataFrame) -> DataFrame:
    """Occurrences per distinct token; a partial aggregate, so frequent words stay cheap."""
    return tokens.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def documents_tokens(spark: SparkSession, tables_dir: str) -> DataFrame:
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    return tokens_of(lines_of(docs))


def word_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Count every space-separated token across all lines of the documents."""
    return word_totals(documents_tokens(spark, tables_dir))


def running_counts(tokens: DataFrame, key: str, out: str, docs_per_bucket: int = 1024
                   ) -> DataFrame:
    """Occurrences of the same ``key`` up to and including each token, in token order.

    Work is split by blocks of document ids, so a frequent word or a common
    line is counted in many tasks and stitched together by block totals.
    """
    bucket = F.floor(F.col("doc_id") / docs_per_bucket)
    counted = keyed_positions(tokens.withColumn("_bucket", bucket), [key], list(TOKEN_ORDER),
                              "_bucket", row_no=out)
    return counted.drop("_bucket")


def word_running_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """For every token occurrence, the running count of its word."""
    tokens = documents_tokens(spark, tables_dir).select(*TOKEN_ORDER, "word")
    return running_counts(tokens, "word", "running_count").select(
        *TOKEN_ORDER, "word", "running_count")


def result_partitions(docs: DataFrame, text_col: str = "text") -> int:
    """How many partitions the rows of :func:`line_totals` need, by the bytes of the texts."""
    size = docs.agg(F.sum(F.octet_length(text_col))).first()[0] or 0
    return min(max(1, -(-size // TEXT_BYTES_PER_PARTITION)), MOST_PARTITIONS)


def line_totals(lines: DataFrame, partitions: int, docs_per_bucket: int = 1024) -> DataFrame:
    """Running totals keyed by whole line text, one per token, in token order.

    All tokens of a line are adjacent in token order, so the total at token
    ``k`` of a line is the number of tokens of equal lines earlier in the
    order plus ``k + 1``. It is worked out on one narrow row per line, keyed
    by half a SHA-256 digest of the text, and the tokens (each repeating its
    line's text) are only produced at the end, without another shuffle.

    The result is many times larger than the texts, so lines are dealt over
    ``partitions`` by what they become, see :func:`result_partitions`. The narrow
    rows are made from the lines as dealt, so the texts are read and split once.
    That holds while both uses need the same lines: a filter that only one of them
    allows, such as on nulls, would part them. So keys are never null here, and
    lines of documents without an id, which count but give no rows, drop at the end.
    """
    place = ["doc_id", "line_no"]
    dealt = lines.repartition(partitions, *place)
    digest = F.substring(F.unhex(F.sha2("line", 256)), 1, 16)
    block = F.floor(F.col("doc_id") / docs_per_bucket)
    narrow = dealt.select(*place,
                          F.coalesce(digest, F.lit(b"")).alias("_line_key"),
                          F.size(split_fields("line", SPACE)).alias("_n"),
                          F.coalesce(block, F.lit(-2 ** 63)).alias("_bucket"))
    counted = keyed_positions(narrow, ["_line_key"], place, "_bucket", sums=["_n"],
                              read_twice=True).select(
        *place, (F.col("_n_upto") - F.col("_n")).alias("_base"))
    with_base = dealt.join(counted.repartition(partitions, *place), place, "left")
    counting = with_base.select(*place, "_base",
                                F.when(F.col("_base").isNotNull(), F.col("line")).alias("line"))
    return counting.select(
        *place, "line", "_base",
        F.posexplode(split_fields("line", SPACE)).alias("token_pos", "_word")).select(
        *TOKEN_ORDER, "line", (F.col("_base") + F.col("token_pos") + 1).alias("running_total"))


def line_token_totals(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Running totals keyed by the whole line text, one added per token of the line."""
    docs = read_table(spark, tables_dir, "documents").select("doc_id", "text")
    partitions = result_partitions(read_table(spark, tables_dir, "documents", spread=False))
    return line_totals(lines_of(docs), partitions)
