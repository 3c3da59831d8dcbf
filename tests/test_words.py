"""Running totals per whole line: their rows, and the room they take when stored."""

from __future__ import annotations

import random

from eventide.plans.words import line_token_totals


def test_line_totals_repeat_long_lines_without_storing_them_again(spark, tmp_path):
    rng = random.Random(5)
    docs = []
    for doc_id in range(0, 40_000, 1000):
        lines = [" ".join(f"{rng.getrandbits(24):06x}" for _ in range(150)) for _ in range(100)]
        docs.append((doc_id, "\n".join(["the same", *lines, "the same"])))
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))

    out = tmp_path / "out"
    line_token_totals(spark, str(tmp_path)).write.parquet(str(out))

    stored = sum(p.stat().st_size for p in out.glob("*.parquet"))
    assert stored < 2 * sum(len(text) for _, text in docs)
    rows = spark.read.parquet(str(out))
    assert rows.count() == 40 * (100 * 150 + 4)
    same = rows.where("line = 'the same'").orderBy("doc_id", "line_no", "token_pos").collect()
    assert [(r.doc_id, r.line_no, r.token_pos, r.running_total) for r in same] == [
        (doc_id, line_no, pos, 4 * i + 2 * (line_no > 0) + pos + 1)
        for i, (doc_id, _) in enumerate(docs) for line_no in (0, 101) for pos in (0, 1)]


def test_line_totals_read_the_lines_once(spark, tmp_path, capsys):
    docs = [(None, "a b\nc"), (1, "a b\n\n  \na b"), (2, None), (2, ""), (5000, "a b\r\nx"),
            (7000, "a b"), (7000, "a b")]
    spark.createDataFrame(docs, "doc_id bigint, text string").write.parquet(
        str(tmp_path / "documents.parquet"))
    totals = line_token_totals(spark, str(tmp_path))

    got = sorted(map(tuple, totals.collect()))
    # A document without an id counts but has no rows. One that comes twice has every pair of rows.
    assert got == sorted([
        (1, 0, 0, "a b", 3), (1, 0, 1, "a b", 4), (1, 1, 0, "", 1), (1, 3, 0, "a b", 5),
        (1, 3, 1, "a b", 6), (5000, 0, 0, "a b", 7), (5000, 0, 1, "a b", 8), (5000, 1, 0, "x", 1),
        *2 * [(7000, 0, 0, "a b", 9), (7000, 0, 1, "a b", 10),
              (7000, 0, 0, "a b", 11), (7000, 0, 1, "a b", 12)],
        (2, 0, 0, "", 2)])

    capsys.readouterr()
    totals.explain()
    ran = capsys.readouterr().out.split("Initial Plan")[0]
    assert ran.count("FileScan") == 1
