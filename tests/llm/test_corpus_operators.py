"""Operators across documents against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import os

import duckdb
import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from quarry.llm import mixing
from quarry.llm.lines import SHARED_LINE_REMOVAL_SQL, drop_shared_lines, shared_line_removal
from quarry.llm.mixing import fair_slots, mix_sources, root_shares, schedule
from quarry.llm.near_duplicates import components, near_duplicate_groups
from quarry.llm.passages import drop_repeated_passages
from quarry.llm.ranks import rank_in_buckets
from quarry.llm.sharding import stratified_shards
from quarry.llm.superminhash import signatures
from quarry.session import materialize

SCHEMA = "doc_id long, text string, source string, row string, n_words string, id int"


def rows(spark, texts, sources=None, ids=None):
    """Documents with other columns whose names the operators also use inside."""
    sources = sources or ["s"] * len(texts)
    ids = ids or range(len(texts))
    return spark.createDataFrame([(i, t, s, "r", "w", 7) for i, t, s in zip(ids, texts, sources)], SCHEMA)


def test_shared_lines_stay_in_the_last_document_only(spark):
    shared = "All rights reserved by nobody"
    texts = [f"one\n  {shared.upper()} ", f"{shared}\ntwo\n{shared}", None, f"{shared}\nthree\n{shared}", "", "short\nshort", "short", "short"]
    found = {r["doc_id"]: r for r in drop_shared_lines(rows(spark, texts)).collect()}
    assert [found[i]["text"] for i in range(8)] == ["one", "two", None, texts[3], "", "short\nshort", "short", "short"]
    assert [found[i]["n_dropped"] for i in range(8)] == [1, 2, 0, 0, 0, 0, 0, 0]
    assert found[0]["row"] == "r" and found[0]["id"] == 7
    assert drop_shared_lines(rows(spark, [])).count() == 0
    twice = drop_shared_lines(rows(spark, [shared] * 3, ids=[1, 1, 2])).collect()
    assert [r["n_dropped"] for r in twice] == [0, 0, 0]  # two documents hold the line, one of them on two rows


@pytest.mark.parametrize("folder", ["sf0.001", "sf0.01"])
def test_shared_lines_match_sql(spark, folder):
    tables = f"{os.environ['TEST_DATA_DIR']}/{folder}"
    duck = duckdb.connect()
    duck.execute(f"CREATE VIEW documents AS SELECT * FROM read_parquet('{tables}/documents.parquet')")
    found = sorted(map(tuple, shared_line_removal(spark, tables).collect()))
    assert found == sorted(duck.sql(SHARED_LINE_REMOVAL_SQL).fetchall())


def without_repeats(texts):
    seen, out = set(), []
    for text in texts:
        words = (text or "").encode().split()
        gone = np.zeros(len(words), bool)
        for i in range(len(words) - 19):
            window = tuple(words[i : i + 20])
            if window in seen:
                gone[i : i + 20] = True
            seen.add(window)
        out.append(b" ".join(w for w, g in zip(words, gone) if not g).decode())
    return out


@pytest.mark.parametrize("seed", range(3))
def test_repeated_passages_match_brute_force(spark, seed):
    rng = np.random.default_rng(seed)
    vocabulary = [f"w{i}" for i in range(400)]
    passages = [rng.choice(vocabulary, rng.integers(15, 60)).tolist() for _ in range(12)]
    texts = [None, "", "x " * 500, "a b " * 200]
    for _ in range(60):
        parts = [passages[rng.integers(12)] if rng.random() < 0.5 else rng.choice(vocabulary, 10).tolist() for _ in range(rng.integers(1, 8))]
        texts.append(" ".join(w for p in parts for w in p))
    docs = rows(spark, texts).repartition(5)
    found = {r["doc_id"]: r for r in drop_repeated_passages(docs).collect()}
    assert [found[i]["text"] for i in range(len(texts))] == without_repeats(texts)
    assert all(r["n_removed"] <= r["n_words"] and r["row"] == "r" for r in found.values())


def test_repeated_rows_keep_their_passages(spark):
    text = " ".join(f"w{i}" for i in range(30))
    found = drop_repeated_passages(rows(spark, [text, text, text], ids=[1, 1, 2])).collect()
    assert sorted((r["doc_id"], r["n_removed"]) for r in found) == [(1, 0), (1, 0), (2, 30)]
    assert drop_repeated_passages(rows(spark, [])).count() == 0


def groups_by_brute_force(texts, size, percent):
    sets = []
    for text in texts:
        words = (text or "").lower().split()
        sets.append({tuple(words[i : i + size]) for i in range(max(1, len(words) - size + 1))} if words else set())
    group = list(range(len(texts)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = max(group[i], group[j]), min(group[i], group[j])
                group = [new if g == old else g for g in group]
    return group


@pytest.mark.parametrize("size,percent,block", [(3, 85, 512), (5, 80, 4)])
def test_near_duplicates_match_brute_force(spark, monkeypatch, size, percent, block):
    monkeypatch.setattr("quarry.llm.near_duplicates.GROUP_ROWS", block)
    rng = np.random.default_rng(size)
    vocabulary = [f"w{i}" for i in range(1000)]
    texts = [None, "", " \n", "one", "One", "two words", "two words"]
    for _ in range(8):
        base = rng.choice(vocabulary, 120).tolist()
        for _ in range(15):
            copy = list(base)
            for i in rng.integers(0, 120, rng.integers(0, 8)):
                copy[i] = vocabulary[rng.integers(1000)]
            texts.append(" ".join(copy))
    found = {r["doc_id"]: r for r in near_duplicate_groups(rows(spark, texts), size, percent).collect()}
    expected = groups_by_brute_force(texts, size, percent)
    assert [found[i]["component_id"] for i in range(len(texts))] == expected
    assert [found[i]["kept"] for i in range(len(texts))] == [i == g for i, g in enumerate(expected)]
    assert near_duplicate_groups(rows(spark, [])).count() == 0


def test_rows_without_id_are_kept(spark):
    found = near_duplicate_groups(rows(spark, ["a b c d e f"] * 3, ids=[None, None, 4])).collect()
    assert all(r["kept"] for r in found)


def test_components_of_long_chains(spark):
    chain = [(i, i + 1) for i in range(0, 60)] + [(100, 101), (102, 101)]
    links = spark.createDataFrame(chain, "u long, v long").repartition(7)
    found = dict(map(tuple, components(links).collect()))
    assert found == {**{i: 0 for i in range(61)}, 100: 100, 101: 100, 102: 100}


def test_signatures_estimate_similarity():
    rng = np.random.default_rng(5)
    errors = []
    for _ in range(40):
        pool = rng.integers(0, 2**63, 300).astype(np.uint64)
        elements = np.concatenate([pool[:240], pool[60:]])
        a, b, empty = signatures(np.repeat([0, 1], 240), elements, 3, 128)
        errors.append((a == b).mean() - 0.6)
        assert np.isinf(empty).all()
    assert abs(np.mean(errors)) < 0.02
    assert np.std(errors) < (0.6 * 0.4 / 128) ** 0.5 * 1.1


def test_fair_slots_stay_within_a_block_of_their_share():
    for shares in ({"a": 50, "b": 1, "c": 1, "d": 48}, {"a": 1}, {str(i): i + 1 for i in range(12)}):
        total = sum(shares.values())
        slots = fair_slots(shares)
        assert sorted(t for s in slots.values() for t in s) == list(range(total))
        for s, n in shares.items():
            done = np.zeros(total + 1)
            done[np.array(slots[s]) + 1] = 1
            assert np.abs(np.cumsum(done) - np.arange(total + 1) * n / total).max() < 1


def test_schedule_uses_every_block_once():
    blocks = {"a": 7, "b": 100, "": 3}
    plan = schedule(blocks, {"a": 3, "b": 2, "": 1})
    taken = []
    for source, first, end, start, share, length, slots in plan:
        taken += [start + (i - first) // share * length + slots[(i - first) % share] for i in range(first, end)]
    assert sorted(taken) == list(range(110))


def test_mixing_keeps_rows_and_weights(spark):
    sources = ["big"] * 300 + ["small"] * 60 + [None] * 20 + ["rare"] * 4
    docs = rows(spark, ["t"] * 384, sources)
    found = mix_sources(docs, {"big": 2, "small": 1, "": 1}, block_rows=1).collect()
    assert sorted(r["doc_id"] for r in found) == list(range(384))
    assert [r["position"] for r in found] == list(range(384))
    head = [r["source"] for r in found[:80]]
    assert abs(head.count("big") - 40) <= 1 and abs(head.count("small") - 20) <= 1
    assert mix_sources(docs, {"big": 2, "small": 1, "": 1}, block_rows=1).filter("position < 100").count() == 100
    assert mix_sources(rows(spark, []), {"a": 1}).count() == 0


@pytest.mark.parametrize("most_sent", [0, 4_000_000])
def test_each_of_many_sources_has_its_weight(spark, monkeypatch, most_sent):
    monkeypatch.setattr(mixing, "MOST_SENT", most_sent)
    sources = [f"large {i}" for i in range(4) for _ in range(900)] + [f"small {i}" for i in range(67) for _ in range(25)]
    docs = rows(spark, ["t"] * len(sources), sources)
    shares = root_shares(docs)
    assert len(shares) == 71
    found = mix_sources(docs, shares, block_rows=1).filter("position < 1000").groupBy("source").count().collect()
    roots = 4 * 30 + 67 * 5
    for r in found:
        weight = (30 if r["source"].startswith("large") else 5) / roots
        assert abs(r["count"] - 1000 * weight) < 1.5


def test_packed_sequences_follow_the_mixture(spark):
    texts = ["word " * 900] * 400 + ["a few words"] * 80
    mixed = corpus_pipeline.mix(spark, rows(spark, texts, ["big"] * 400 + ["small"] * 80), "")
    place = {r["doc_id"]: i for i, r in enumerate(mixed.select("doc_id").collect())}
    pieces = corpus_pipeline.pack(spark, materialize(mixed), "").select("doc_id", "sequence_id").collect()
    parts = {}
    for r in pieces:
        parts.setdefault(r["sequence_id"] >> 40, set()).add(place[r["doc_id"]])
    assert len(parts) > 1
    assert [i for _, found in sorted(parts.items()) for i in sorted(found)] == list(range(480))


def test_shards_hold_the_same_mixture(spark):
    sources = ["a"] * 500 + ["b"] * 100 + [None] * 50
    found = stratified_shards(rows(spark, ["t"] * 650, sources), 10).toPandas()
    assert found["doc_id"].is_unique and len(found) == 650
    assert (found.groupby("shard")["slot"].max() == 64).all()
    assert found[found["source"] == "b"].groupby("shard").size().between(8, 12).all()
    few = stratified_shards(rows(spark, ["t"] * 3), 10)
    assert few.select("shard").distinct().count() == 3
    assert stratified_shards(rows(spark, []), 4).count() == 0


def test_ranks_over_buckets(spark):
    data = spark.range(1000).withColumn("g", F.col("id") % 3)
    found = rank_in_buckets(data, F.floor(F.col("id") / 37), [F.col("id")], "g").toPandas()
    assert (found["rank"] == found["id"] // 3).all()
    assert found.groupby("g")["total"].first().tolist() == [334, 333, 333]
