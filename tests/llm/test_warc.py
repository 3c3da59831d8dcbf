"""Archives: written records come back whole, filters meet headers first, broken files say where."""

from __future__ import annotations

import gzip
import hashlib

import pytest
from pyspark.errors import PySparkException

from eventide.llm import warc
from eventide.llm.warc import archived_pages, page_records, read_archives, write_archives

# Made up: copies above and below 100 bytes, null and empty html, line breaks that look like records.
PAGE = "<p>" + "é" * 60 + "</p>\r\n\r\nWARC/1.1\r\nContent-Length: 5\r\n\r\n"
PAGES = [(4, "http://a/1", PAGE), (2, "http://a/2\nWARC-Type: x", PAGE), (9, None, PAGE), (5, "http://b", "x" * 99),
         (6, "http://b", "x" * 99), (7, "http://b", None), (8, "http://b", ""), (3, "http://c", "x" * 100)]


@pytest.fixture
def pages(spark):
    return spark.createDataFrame(PAGES, "page_id long, url string, html string").repartition(3)


def test_pages_survive_the_round_trip(spark, pages, tmp_path):
    pages.write.parquet(f"{tmp_path}/pages.parquet")
    got = {r.page_id: tuple(r)[1:5] for r in archived_pages(spark, str(tmp_path)).collect()}
    expected = {}
    for page_id, _, html in PAGES:
        payload = (html or "").encode()
        revisit = html == PAGE and page_id > 2
        expected[page_id] = (len(payload), hashlib.sha256(payload).hexdigest(),
                             "revisit" if revisit else "response", 2 if revisit else None)
    assert got == expected


def test_filters_and_columns_reach_the_reader(spark, pages, tmp_path, monkeypatch):
    write_archives(page_records(pages), f"{tmp_path}/out")
    found = read_archives(spark, f"{tmp_path}/out")
    chosen = found.where("record_type = 'response' and target_uri like 'http://b%' and payload_bytes > 0")
    assert sorted(r.record_id for r in chosen.collect()) == ["urn:page:5", "urn:page:6"]
    assert found.where("target_uri is null").first().record_id == "urn:page:9"
    assert found.where("record_id in ('urn:page:2', 'none')").first().target_uri == "http://a/2%0AWARC-Type:%20x"
    reader = warc.WarcDataSource({"path": f"{tmp_path}/out"}).reader(found.select("record_id").schema)
    condition = warc.EqualTo(("record_type",), "revisit")
    other = warc.EqualTo(("payload_bytes",), 3)
    assert list(reader.pushFilters([condition, other])) == [other]
    monkeypatch.setattr(warc.ArchiveReader, "_payload", lambda self, *_: pytest.fail("read")
                        if "payload" in self.columns else {})
    rows = [r for part in reader.partitions() for batch in reader.read(part) for r in batch.to_pylist()]
    assert sorted(r["record_id"] for r in rows) == ["urn:page:4", "urn:page:9"]


def test_files_are_dealt_to_tasks_by_size(spark, pages, tmp_path):
    write_archives(page_records(pages.repartition(8)), f"{tmp_path}/out")
    whole = read_archives(spark, f"{tmp_path}/out", ["record_id"], partition_bytes=1 << 20)
    each = read_archives(spark, f"{tmp_path}/out", ["record_id"], partition_bytes=1)
    assert whole.rdd.getNumPartitions() == 1 < each.rdd.getNumPartitions()
    assert whole.count() == each.count() == len(PAGES)


def test_other_records_and_plain_files(spark, tmp_path):
    # Made up: an information record whose header goes on in a second line, then a request.
    text = (b"WARC/1.0\r\nWARC-Type: warcinfo\r\nContent-Type: text/plain;\r\n charset=x\r\nContent-Length: 4\r\n"
            b"\r\na\r\nb\r\n\r\nWARC/1.0\r\nwarc-type: request\r\ncontent-length: 0\r\n\r\n\r\n\r\n")
    (tmp_path / "plain.warc").write_bytes(text)
    (tmp_path / "packed.warc.gz").write_bytes(gzip.compress(text))
    (tmp_path / "_partial.warc").write_bytes(b"unfinished")
    got = sorted((r.record_type, r.payload_bytes, bytes(r.payload)) for r in
                 read_archives(spark, str(tmp_path)).collect())
    assert got == [("request", 0, b"")] * 2 + [("warcinfo", 4, b"a\r\nb")] * 2


@pytest.mark.parametrize("text", [b"something else", b"WARC/1.0\r\nContent-Length: 9\r\n\r\nshort"])
def test_broken_files_are_named(spark, tmp_path, text):
    (tmp_path / "broken.warc").write_bytes(text)
    with pytest.raises(PySparkException, match="broken.warc"):
        read_archives(spark, str(tmp_path)).collect()


def test_no_pages_give_no_records(spark, pages, tmp_path):
    pages.where("false").write.parquet(f"{tmp_path}/pages.parquet")
    assert archived_pages(spark, str(tmp_path)).count() == 0
