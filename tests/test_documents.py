"""Indexing with a made-up index that rejects documents, as rows of a folder."""

from __future__ import annotations

import os

from pyspark.sql import functions as F

from compare import spark_rows
from eventide.plans.leads import lead_daily_public_index
from eventide.sinks.documents import DocumentIndex
from eventide.streaming.lead_routing import DailyLeads


def index_in(folder: str, rejections: int):
    """A stand-in for an index: one file per document, after ``rejections`` rejected tries."""
    def send(request: list[tuple[str, str]]) -> list[str]:
        rejected = []
        for doc_id, document in request:
            tries = sum(name.startswith(f"{doc_id}.try") for name in os.listdir(folder))
            if tries < rejections and not doc_id.endswith("7"):
                open(os.path.join(folder, f"{doc_id}.try{tries}"), "w").close()
                rejected.append(doc_id)
            else:
                with open(os.path.join(folder, doc_id), "a", encoding="utf-8") as out:
                    out.write(document)
        return rejected

    return send


def stored(folder) -> dict[str, str]:
    return {p.name: p.read_text() for p in folder.iterdir() if ".try" not in p.name}


def test_rejected_documents_are_sent_until_they_are_taken(spark, tmp_path):
    (tmp_path / "index").mkdir()
    index = DocumentIndex(spark, str(tmp_path), index_in(str(tmp_path / "index"), 2), per_request=3)
    docs = spark.range(1, 11).select(F.format_string("d%02d", "id").alias("doc_id"),
                                     F.format_string("text %d", "id").alias("document"))
    assert index.append(docs, 0) and not index.append(docs, 0)
    assert set(stored(tmp_path / "index")) == {"d07"}
    for version in range(1, 4):
        index.append(docs.limit(0), version)
    assert stored(tmp_path / "index") == {f"d{i:02d}": f"text {i}" for i in range(1, 11)}
    assert index.waiting.read().count() == index.refused.read().count() == 0


def test_documents_that_are_never_taken_are_kept_apart(spark, tmp_path):
    (tmp_path / "index").mkdir()
    index = DocumentIndex(spark, str(tmp_path), index_in(str(tmp_path / "index"), 99), most_tries=2)
    docs = spark.createDataFrame([("a", "x")], "doc_id string, document string")
    index.append(docs, 0)
    index.append(docs.limit(0), 1)
    assert [r.doc_id for r in index.refused.read().collect()] == ["a"] and index.waiting.read().count() == 0


def test_public_first_views_of_a_day_are_indexed_once(spark, data_root, tmp_path):
    tables = os.path.join(data_root, "sf0.001")
    (tmp_path / "index").mkdir()
    records = spark.read.parquet(os.path.join(tables, "view_log.parquet"))
    middle = records.agg(F.percentile_approx("src_ts", 0.5)).first()[0]
    for batch_id, part in enumerate((F.col("src_ts") <= middle, F.col("src_ts") > middle)):
        index = DocumentIndex(spark, f"{tmp_path}/job", index_in(str(tmp_path / "index"), 0))
        job = DailyLeads(spark, f"{tmp_path}/job", index)
        job.process(records.where(part), batch_id)
    expected = lead_daily_public_index(spark, tables)
    assert spark_rows(job.routes.read().select(*expected.columns))[1] == spark_rows(expected)[1]
    ids = {r.doc_id for r in expected.where("doc_id IS NOT NULL").collect()}
    assert set(stored(tmp_path / "index")) == ids
    assert all(text.count('"phone"') == 1 for text in stored(tmp_path / "index").values())
