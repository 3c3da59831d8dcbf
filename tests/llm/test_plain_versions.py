"""The cuckoo filter against a set, and the secret scan against regular expressions and a direct entropy."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import numpy as np

from eventide.llm import secrets
from eventide.llm.cuckoo import CuckooFilter


def test_filter_holds_what_was_added_and_not_removed():
    keys = np.random.default_rng(3).integers(0, 1 << 62, 6000).astype(np.uint64)
    held, gone, foreign = keys[:2000], keys[2000:4000], keys[4000:]
    found = CuckooFilter.for_keys(keys[:4000])
    assert found.contains(keys[:4000]).all() and found.contains(foreign).mean() < 0.005
    assert all(found.remove(key) for key in gone)
    again = CuckooFilter.from_bytes(found.to_bytes())
    assert again.contains(held).all() and again.contains(gone).mean() < 0.005


def plain_spans(text: str) -> tuple[list[tuple], list[tuple]]:
    known = [(m.start(), rank, shape.kind, m.end()) for rank, shape in enumerate(secrets.SHAPES)
             for m in re.finditer(shape.pattern, text) if len(m[shape.group]) >= shape.min_chars]
    added = []
    for m in re.finditer(f"{secrets.CANDIDATE}{{{secrets.WINDOW},}}", text):
        bits = [-sum(n / secrets.WINDOW * math.log2(n / secrets.WINDOW) for n in Counter(
            m[0][i:i + secrets.WINDOW]).values()) for i in range(len(m[0]) - secrets.WINDOW + 1)]
        least = next((c.min_bits for c in secrets.CLASSES if re.search(c.pattern, m[0])), math.inf)
        if (max(bits) >= least and not any(re.search(a, m[0]) for a in secrets.ALLOWED)
                and not any(k[0] < m.end() and m.start() < k[3] for k in known)):
            added.append((m.start(), len(secrets.SHAPES), "entropy", m.end()))
    return sorted(known), added


def test_spans_equal_a_plain_scan(spark):
    # Made-up credentials between other pieces, joined at random.
    choose = random.Random(11)
    alphabets = ["0123456789abcdef", "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567", "abcdefgh0123456789-", "aB3/+xYz9Qw7Lk2"]
    pieces = ["password: ", "API_KEY='", "token=", "AKIA", " ", "\n", "é", "😀", ".", "example-", "words and more "]
    texts = []
    for _ in range(400):
        strings = ["".join(choose.choices(choose.choice(alphabets), k=choose.randint(5, 45))) for _ in range(4)]
        texts.append("".join(choose.choices(pieces + strings, k=choose.randint(1, 14))))
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id int, text string").repartition(4)
    for row in secrets.find_secrets(rows).collect():
        assert ([tuple(s) for s in row.secrets.known], [tuple(s) for s in row.secrets.random]
                ) == plain_spans(row.text), row.text
