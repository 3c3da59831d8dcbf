"""The manifest against a plain Merkle tree, with blocks small enough for several rounds."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from eventide.llm import merkle_manifest
from eventide.llm.merkle_manifest import fold, leaf_hash, manifest

FIELDS = ["doc_id", "source", "text"]


def digest(*parts: str) -> str:
    return hashlib.sha256("".join(parts).encode()).hexdigest()


def field(value) -> str:
    return "-" if value is None else f"{len(str(value).encode())}:{value}"


def top(nodes: list[str]) -> str:
    while len(nodes) > 1:
        nodes = [digest(*nodes[i:i + 3]) for i in range(0, len(nodes), 3)]
    return nodes[0]


@pytest.fixture(params=[1, 2, 6])
def small_blocks(request, monkeypatch):
    monkeypatch.setattr(merkle_manifest, "LEVELS", request.param)
    monkeypatch.setattr(merkle_manifest, "BLOCK", 3 ** request.param)


def test_roots_and_proofs_equal_a_plain_tree(spark, small_blocks):
    # Made up: one source with most rows, a lone row, a null and an empty source, a repeated row.
    rows = [(i, "most", f"text {i}", "x") for i in range(40)] + [(100, "lone", "é" * 9, "x")]
    rows += [(200 + i, None, None, "x") for i in range(4)] + [(300, "", "", "x"), (300, "", "", "x")]
    docs = spark.createDataFrame(rows, "doc_id long, source string, text string, root string")
    got = manifest(docs, FIELDS).withColumn("folded", fold("leaf", "proof")).withColumn(
        "other", fold(F.sha2("leaf", 256), "proof")).collect()
    leaves = {}
    for doc_id, source, text, _ in rows:
        leaves.setdefault(source, []).append(digest(field(doc_id), field(source), field(text)))
    order = sorted(leaves, key=lambda s: (s is not None, s or ""))
    whole = top([top(leaves[s]) for s in order])
    assert sorted((r.doc_id, r.leaf) for r in got) == sorted(
        (d, digest(field(d), field(s), field(t))) for d, s, t, _ in rows)
    for r in got:
        assert r.subroot == top(leaves[r.source])
        assert r.root == whole == r.folded != r.other


def test_empty_dataset_has_an_empty_manifest(spark):
    docs = spark.createDataFrame([], "doc_id long, source string, text string")
    assert manifest(docs, FIELDS).collect() == []


def test_null_is_not_empty(spark):
    row = spark.createDataFrame([(None, "")], "a string, b string").select(
        leaf_hash(["a"]).alias("a"), leaf_hash(["b"]).alias("b")).first()
    assert (row.a, row.b) == (digest("-"), digest("0:"))
