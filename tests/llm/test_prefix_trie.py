"""The trie of conversations against a plain one built in memory. All turns are made up for the tests."""

from __future__ import annotations

import hashlib

import numpy as np
import pytest

from quarry.llm import prefix_trie as P

SCHEMA = "conv_id long, turn long, role string, text string, path string, depth int"


def trie(conversations):
    """Rows as of ``trie_report`` from a dictionary of conversations, each a list of (role, text)."""
    nodes = {}
    for conv, turns in conversations.items():
        for d in range(len(turns) + 1):
            nodes.setdefault(tuple(turns[:d]), []).append(conv)
    found = []
    for turns, members in nodes.items():
        below = {t: m for t, m in nodes.items() if t[: len(turns)] == turns}
        parents = {t[:-1] for t in nodes if t}
        ends = ",".join(str(c) for c in sorted(members) if len(conversations[c]) == len(turns))
        found.append((
            min(members), len(turns), min(nodes[turns[:-1]]) if turns else None, len(members),
            sum(len(t) == len(turns) + 1 for t in below), sum(t not in parents for t in below),
            sum((len(m) - 1) * len(t[-1][1]) for t, m in below.items() if t), hashlib.sha256(ends.encode()).hexdigest(),
        ))
    return sorted(found, key=str)


def rows(spark, conversations):
    found = [(c, i, r, t, "p", 1) for c, turns in conversations.items() for i, (r, t) in enumerate(turns)]
    return spark.createDataFrame(found, SCHEMA).repartition(5)


def some_conversations(seed):
    rng = np.random.default_rng(seed)
    found = {}
    for c in rng.permutation(600)[:300].tolist():
        first = [("system", "S" * 40)] if rng.random() < 0.5 else []
        found[c] = first + [(str(rng.choice(["user", "assistant"])), "äb" * int(rng.integers(1, 3))) for _ in range(rng.integers(1, 6))]
    for c in range(1000, 1040):  # a large group of equal ones, and long ones that differ in their last turn only
        found[c] = [("user", "copy"), ("assistant", "copy")]
    for c in range(2000, 2006):
        found[c] = [("user", str(i)) for i in range(60)] + [("user", f"end {c}")]
    return found


@pytest.mark.parametrize("fewest", [8, 60, 1_000])
def test_trie_matches_brute_force(spark, monkeypatch, fewest):
    monkeypatch.setattr(P, "FEWEST_ROWS", fewest)
    conversations = some_conversations(fewest)
    paths = P.conversation_paths(rows(spark, conversations))
    assert sorted(map(tuple, P.trie_report(paths).collect()), key=str) == trie(conversations)


def test_order_nulls_and_repeated_rows(spark):
    turns = [(1, 5, "user", "b"), (1, None, None, "a"), (1, 7, "user", None), (1, 7, "user", None), (None, 1, "user", "lost"),
             (2, 0, "", "a"), (2, 1, "user", "b"), (3, 2, "user", "x"), (3, 2, "user", "y"), (4, 2, "user", "y"), (4, 2, "user", "x")]
    paths = P.conversation_paths(spark.createDataFrame([(*t, "p", 1) for t in turns], SCHEMA))
    found = {(r["conv_id"], r["depth"]): r for r in P.prefix_trie(paths).collect()}
    assert found[1, 0]["n_convs"] == 4 and found[1, 0]["n_children"] == 2
    assert found[1, 2]["n_convs"] == 2 and found[1, 4]["n_convs"] == 1
    assert found[3, 2]["n_convs"] == 2  # turns of one number have the same order in both


def test_conversations_without_turns_and_empty_tables(spark):
    found = P.trie_report(spark.createDataFrame([(4, b""), (3, b"")], "conv_id long, path binary")).collect()
    assert [tuple(r) for r in found] == [(3, 0, None, 2, 0, 1, 0, hashlib.sha256(b"3,4").hexdigest())]
    assert P.trie_report(P.conversation_paths(spark.createDataFrame([], SCHEMA))).count() == 0


def test_checksums_cover_any_number_of_copies(spark):
    ids = [*range(0, 3000, 7), -5]
    paths = spark.createDataFrame([(i, b"x" * 20) for i in ids], "conv_id long, path binary").repartition(7)
    assert [r["ends_sha256"] for r in P.end_checksums(paths).collect()] == [
        hashlib.sha256(",".join(map(str, sorted(ids))).encode()).hexdigest()]
