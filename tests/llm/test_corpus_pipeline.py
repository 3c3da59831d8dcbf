"""Every stage of the corpus pipeline acts on documents made up for it, and leaves the others."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

import corpus_pipeline

LINE = "Made up for the test: a line of more than forty characters that many documents share."


def test_each_stage_takes_effect(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    docs = spark.read.parquet(f"{tables}/documents.parquet")
    labels = spark.read.parquet(f"{tables}/labels.parquet")
    good = docs.join(labels.where("quality = 1 AND toxic = 0"), "doc_id", "left_semi").where(
        "n_chars BETWEEN 600 AND 6000 AND lang = 'en'").orderBy("doc_id").limit(8).collect()
    item = spark.read.parquet(f"{tables}/benchmark.parquet").orderBy("item_id").first().text
    new = [r.asDict() | {"doc_id": 9000 + i, "text": f"{r.text}\n{LINE}"} for i, r in enumerate(good)]
    new += [new[0] | {"doc_id": 9100}, new[0] | {"doc_id": 9101}]
    new += [good[7].asDict() | {"doc_id": 9200, "text": f"{good[7].text[::-1]} {good[6].text}\n{item}"}]
    made = spark.createDataFrame(new, docs.schema)

    stages = dict(corpus_pipeline.STAGES)
    assert list(stages) == ["quality classifier", "line dedup", "near-duplicate documents",
                            "benchmark decontamination", "sequence packing"]
    # The classifier needs more labels than the smallest tables have.
    larger = os.path.join(data_root, "sf0.1")
    kept = stages["quality classifier"](spark, spark.read.parquet(f"{larger}/documents.parquet"), larger)
    assert kept.columns == docs.columns
    known = spark.read.parquet(f"{larger}/labels.parquet")
    rates = {r.quality: r.rate for r in known.join(kept.withColumn("kept", F.lit(1)), "doc_id", "left").groupBy(
        "quality").agg(F.avg(F.coalesce("kept", F.lit(0))).alias("rate")).collect()}
    assert rates[1] > 0.9 > 0.5 > rates[0]

    lines = stages["line dedup"](spark, made, tables)
    assert lines.columns == docs.columns
    assert [r.doc_id for r in lines.where(F.contains("text", F.lit(LINE))).collect()] == [9101]
    assert lines.where("n_chars <> length(text)").isEmpty()

    single = stages["near-duplicate documents"](spark, lines, tables)
    assert single.columns == docs.columns
    assert {r.doc_id for r in single.collect()} & {9000, 9100, 9101} == {9000}

    clean = stages["benchmark decontamination"](spark, single, tables)
    assert clean.columns == docs.columns
    left = {r.doc_id for r in clean.collect()}
    assert 9200 not in left and 9000 in left

    packed = stages["sequence packing"](spark, clean, tables).collect()
    assert {r.doc_id for r in packed} == left
    filled = {}
    for r in packed:
        filled[r.sequence_id] = filled.get(r.sequence_id, 0) + r.length
    # Packing by best fit leaves no two sequences that would fit into one.
    emptiest = sorted(filled.values())[:2]
    assert max(filled.values()) <= 1024 and (len(filled) == 1 or sum(emptiest) > 1024)
