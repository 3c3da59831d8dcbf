"""From raw documents to packed training sequences, in five stages.

Each stage takes ``(spark, docs, tables)`` and works on all that the one before it
kept. Stages keep the columns of ``docs``; the last returns token pieces.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from eventide.llm.compression_quality import quality_of, train_quality_model
from eventide.llm.decontamination import drop_contaminated
from eventide.llm.line_dedup import drop_repeated_lines
from eventide.llm.minhash_dedup import near_duplicates
from eventide.llm.packing import default_vocabulary, pack_documents
from eventide.llm.shared import read_table, stored

LEAST_QUALITY = 0.3


def keep_good(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that the classifier, trained on all labels, gives a fair chance to be good."""
    model = train_quality_model(docs, read_table(spark, tables, "labels"))
    return docs.where(quality_of("text", model) >= LEAST_QUALITY)


def drop_lines(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents without the lines that later documents repeat; ``n_chars`` follows the text."""
    text = F.when(F.col("text").isNotNull(), F.col("cleaned.text"))
    changed = {"text": text, "n_chars": F.length(text).cast("long")}
    cleaned = drop_repeated_lines(docs)
    return cleaned.select(*[changed[c].alias(c) if c in changed else F.col(c) for c in docs.columns])


def keep_one_of_each(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """One document of each group of near-duplicates, linked from a similarity of 0.8."""
    found = near_duplicates(docs, percent=80)
    return docs.join(found.where("doc_id <> component_id").select("doc_id"), "doc_id",
                     "left_anti").select(*docs.columns)


def drop_benchmark(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """Documents that contain no benchmark item."""
    return drop_contaminated(docs, read_table(spark, tables, "benchmark"))


def pack(spark: SparkSession, docs: DataFrame, tables: str) -> DataFrame:
    """The documents' tokens in sequences of 1024."""
    return pack_documents(docs, default_vocabulary())


STAGES = [
    ("quality classifier", keep_good),
    ("line dedup", drop_lines),
    ("near-duplicate documents", keep_one_of_each),
    ("benchmark decontamination", drop_benchmark),
    ("sequence packing", pack),
]


def run(spark: SparkSession, tables: str) -> DataFrame:
    """All stages over the table ``documents``, each stored before the next begins."""
    docs = read_table(spark, tables, "documents")
    for _, stage in STAGES[:-1]:
        docs = stored(stage(spark, docs, tables))
    return STAGES[-1][1](spark, docs, tables)
