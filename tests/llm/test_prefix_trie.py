"""The trie of conversations against a plain one, with a long chain and spans of four rows."""

from __future__ import annotations

import hashlib
import re

from eventide.llm import prefix_trie as trie

TURNS = "conv_id long, turn long, role string, text string, depth string"


def expected(conversations: dict[int, list[tuple[str, str]]]) -> set[tuple]:
    members, ends = {}, {}
    for conv_id, turns in sorted(conversations.items()):
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
        ends.setdefault(tuple(turns), []).append(conv_id)
    rows = set()
    for node, ids in members.items():
        below = [m for m in members if m[:len(node)] == node]
        children = [m for m in below if len(m) == len(node) + 1]
        leaves = [m for m in below if not any(o[:-1] == m for o in below if o)]
        saved = sum((len(members[m]) - 1) * len(re.findall(trie.WORD, m[-1][1])) for m in below if m)
        listed = ",".join(map(str, ends.get(node, [])))
        rows.add((ids[0], len(node), members[node[:-1]][0] if node else None, len(ids), len(children),
                  len(leaves), saved, hashlib.sha256(listed.encode()).hexdigest()))
    return rows


def test_nodes_equal_a_plain_trie(spark, monkeypatch):
    monkeypatch.setattr(trie, "SPAN", 4)
    # Made up: a long chat that others leave at several turns, copies, nulls, swapped turns, an empty chat.
    chat = [("user" if i % 2 == 0 else "bot", f"turn {i} " + "word " * (i % 5)) for i in range(40)]
    made = {i: chat[:cut] + [("user", f"leaves {i % 3}")] for i, cut in enumerate((40, 3, 3, 17, 17, 17, 30, 9))}
    made |= {50 + i: [("user", "same"), ("bot", "a\x0bb")] for i in range(9)}
    made |= {70: [("bot", "a\x0bb"), ("user", "same")], 71: [("", ""), ("", "")], 72: [("us", "ersame")], 73: []}
    rows = [(c, 10 * t if t else None, role or None, text or None, "x")
            for c, turns in made.items() for t, (role, text) in enumerate(turns)]
    turns = spark.createDataFrame(rows + [(None, 0, "user", "of no chat", "x")], TURNS).repartition(5)
    got = trie.prefix_trie(turns, spark.createDataFrame([(73,), (1,), (None,)], "conv_id long"))
    assert sorted(map(str, map(tuple, got.collect()))) == sorted(map(str, expected(made)))


def test_equal_turns_follow_role_and_text(spark):
    rows = [(1, 0, "b", "x", ""), (1, 0, "a", "y", ""), (1, 0, "a", "x", ""), (1, None, "z", None, "")]
    got = trie.numbered_turns(spark.createDataFrame(rows, TURNS)).orderBy("depth").collect()
    assert [(r.role, r.text) for r in got] == [("z", ""), ("a", "x"), ("a", "y"), ("b", "x")]


def test_no_conversations_give_no_nodes(spark):
    none = spark.createDataFrame([], TURNS)
    assert trie.prefix_trie(none, none.select("conv_id")).collect() == []
