"""Operators on single texts against brute-force versions. All texts are made up for the tests."""

from __future__ import annotations

import math
import os
import re
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer, models

from quarry.llm.fingerprints import edit_likeness, fingerprints, likeness, with_next
from quarry.llm.hashing import word_blocks
from quarry.llm.language_model import judge_fluency
from quarry.llm.packing import OpenWindows, pack, pack_documents, read_byte_pairs
from quarry.llm.rules import judge_quality
from quarry.llm.tokens import TokenCounter, count_tokens, read_vocabulary

WORD = re.compile(r"[^\x20\x09-\x0D]+")
TEXTS = [
    None,
    "",
    " ",
    "a",
    "one two  three four\n\x0b five",
    "ÄÖ ß 日本語 text 🙂🙂",
    "a b c a b c\na b c\n\na b c",
    "#* $% x",
    "x " * 3000,
    "word" * 2000,
    "tab\there <|endoftext|> it's 12345 ...  \n\n end ",
]


def rows(spark, texts=TEXTS, lang="en"):
    return spark.createDataFrame(
        [(i, t, lang, "kept as it is") for i, t in enumerate(texts)], "doc_id long, text string, lang string, rank string"
    )


def test_words_are_found_in_every_text():
    for block in (8, 1 << 20):
        found = {}
        for words in word_blocks(pa.array(TEXTS, pa.string()), block_bytes=block):
            for text, start, end in zip(words.text, words.start, words.end):
                found.setdefault(words.first + text, []).append(words.data[start:end].tobytes().decode())
        assert found == {i: WORD.findall(t) for i, t in enumerate(TEXTS) if t and WORD.findall(t)}


def measures(text):
    words = WORD.findall(text or "")
    runs = [tuple(words[i : i + 3]) for i in range(len(words) - 2)]
    count, covered = Counter(runs), set()
    for i, run in enumerate(runs):
        if count[run] > 1:
            covered |= {i, i + 1, i + 2}
    lines = [line for line in (text or "").split("\n") if WORD.search(line)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_measures_match_brute_force(spark):
    found = {r["doc_id"]: r for r in judge_quality(rows(spark)).collect()}
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words")
    assert {i: tuple(r[n] for n in names) for i, r in found.items()} == {i: measures(t) for i, t in enumerate(TEXTS)}
    assert found[8]["base_failed"] and not found[8]["kept"]


def test_quality_rules_tell_prose_from_symbols(spark):
    rng = np.random.default_rng(1)
    common = "the of and to in a that is was for it with he on from house river stone".split()
    prose = [" ".join(rng.choice(common, 80)) for _ in range(20)]
    noise = [" ".join(f"{c}#*$%" for c in rng.choice(list("qxzvk"), 80)) + f" {i}" for i in range(2)]
    kept = {r["doc_id"]: r["kept"] for r in judge_quality(rows(spark, prose + noise)).collect()}
    assert all(kept[i] for i in range(20)) and not kept[20] and not kept[21]
    assert judge_quality(rows(spark, [])).count() == 0


def test_fluency_keeps_text_like_the_trusted(spark):
    rng = np.random.default_rng(2)
    syllables = "the er on in tion ment ing re al".split()
    prose = ["".join(rng.choice(syllables + [" "] * 4, 300)) for _ in range(40)]
    odd = ["".join(rng.choice(list("qxzj#@%&0"), 900)), None, "", "ab"]
    docs = rows(spark, prose + odd)
    trusted = spark.range(30).withColumnRenamed("id", "doc_id")
    found = {r["doc_id"]: r for r in judge_fluency(docs, trusted).collect()}
    assert all(found[i]["kept"] for i in range(40)) and not found[40]["kept"]
    assert all(found[i]["kept"] and found[i]["perplexity"] is None for i in (41, 42, 43))
    assert found[0]["rank"] == "kept as it is"
    other = judge_fluency(rows(spark, ["some text"], "xx"), trusted.limit(0)).first()
    assert other["kept"] and other["perplexity"] is None


def test_a_sample_of_trusted_texts_is_enough(spark):
    rng = np.random.default_rng(8)
    syllables = "the er on in tion ment ing re al".split()
    texts = ["".join(rng.choice(syllables + [" "] * 4, 300)) for _ in range(60)] + ["".join(rng.choice(list("qxzj#@%&0"), 900))]
    docs, trusted = rows(spark, texts).union(rows(spark, texts[:1])), spark.range(50).withColumnRenamed("id", "doc_id")
    found = judge_fluency(docs, trusted, most_trusted=20).collect()
    assert sorted((r["doc_id"], r["kept"]) for r in found) == [(0, True), *[(i, i < 60) for i in range(61)]]
    assert judge_fluency(rows(spark, []), trusted).count() == 0


def test_every_trusted_text_counts(spark):
    # More documents than a sample would hold; their words are made up, and each pair of texts shares one of its own.
    texts = [f"common words around the {chr(97 + i % 26)}{i // 2}word here" for i in range(0, 12_000)]
    docs = rows(spark, texts)
    judged = judge_fluency(docs, spark.range(len(texts)).withColumnRenamed("id", "doc_id"))
    bits = {r["doc_id"]: r["perplexity"] for r in judged.select("doc_id", "perplexity").collect()}
    again = judge_fluency(docs, spark.range(len(texts)).withColumnRenamed("id", "doc_id"), most_trusted=len(texts)).select("doc_id", "perplexity")
    assert {r["doc_id"]: r["perplexity"] for r in again.collect()} == pytest.approx(bits)


def test_texts_that_repeat_common_words_are_not_fluent(spark):
    rng = np.random.default_rng(5)
    syllables = "the er on in tion ment ing re al".split()
    prose = ["".join(rng.choice(syllables + [" "] * 4, 300)) for _ in range(40)]
    docs = rows(spark, [*prose, "the " * 200, prose[0][:200] + " ering" * 150])
    found = judge_fluency(docs, spark.range(30).withColumnRenamed("id", "doc_id")).collect()
    assert {r["doc_id"] for r in found if not r["kept"]} == {40, 41}


def test_usual_words_in_a_wrong_order_are_not_fluent(spark):
    rng = np.random.default_rng(6)
    # All words begin and end alike, so their order does not show in characters.
    words = ["qu" + "".join(rng.choice(list("abcdefghij"), 5)) + "qu" for _ in range(60)]

    def text():
        at = [0]
        for step in rng.integers(1, 3, 400):
            at.append((at[-1] + step) % 60)
        return [words[i] for i in at]

    good = [" ".join(text()) for _ in range(60)]
    docs = rows(spark, [*good, " ".join(rng.permutation(text()))])
    found = {r["doc_id"]: r for r in judge_fluency(docs, spark.range(50).withColumnRenamed("id", "doc_id")).collect()}
    assert all(found[i]["kept"] for i in range(60))
    assert not found[60]["kept"] and found[60]["perplexity"] <= found[60]["limit"]
    # One of two words follows each.
    assert 1 <= found[55]["word_bits"] < 1.2


def test_likeness_follows_the_shared_part():
    rng = np.random.default_rng(3)
    text = "".join(rng.choice(list("abcdefgh "), 40_000))
    half = text[:20_000] + "".join(rng.choice(list("ijklmnop "), 20_000))
    whole, small, mixed, none = fingerprints([t.encode() for t in (text, text[500:700], half, "z" * 900)])
    assert likeness(whole, whole) == 1.0
    assert likeness(whole, small) > 0.9
    assert abs(likeness(whole, mixed) - 0.5) < 0.05
    assert likeness(whole, none) == 0.0


def test_likeness_is_as_good_on_both_sides_of_any_length():
    rng = np.random.default_rng(4)

    def errors(size: int) -> np.ndarray:
        found = []
        for _ in range(300):
            text = "".join(rng.choice(list("abcdefgh "), size))
            other = text[: size // 2] + "".join(rng.choice(list("ijklmnop "), size - size // 2))
            shared = (size // 2 - 11) / (size - 11)
            found.append(likeness(*fingerprints([text.encode(), other.encode()])) - shared)
        return np.array(found)

    spread = [errors(size).std() for size in (100, 139, 141, 200, 400)]
    assert all(0.6 < b / a < 1.2 for a, b in zip(spread, spread[1:]))
    assert abs(errors(141).mean()) < 0.03


def test_next_document_crosses_partitions(spark):
    docs = rows(spark, [f"text {i}" for i in range(50)] + [None])
    pairs = with_next(docs).rdd.glom().collect()
    seen = []
    for part in pairs:
        for a, b in zip(part, part[1:]):
            if not a["ahead"]:
                seen.append((a["id"], b["id"]))
    assert sorted(seen) == [(i, (i + 1) % 51) for i in range(51)]


def test_edited_copies_are_told_from_neighbours(spark, small_dir):
    found = edit_likeness(spark, small_dir).toPandas()
    assert len(found) == 200 and found["doc_id"].is_unique
    assert (found["near_edited"] > found["near_next"]).mean() > 0.95


@pytest.fixture(scope="module")
def folder():
    return os.environ["TOKENIZER_DIR"]


@pytest.mark.parametrize("byte_fallback", [False, True])
def test_token_counts_equal_the_tokenizer(spark, folder, byte_fallback):
    pieces = read_vocabulary(f"{folder}/piece_bpe_32k.model")
    pieces = dict(list(pieces.items())[:3000])  # leaves many characters unknown
    vocabulary = [("<unk>", 0.0), *pieces.items()]
    if byte_fallback:
        vocabulary += [(f"<0x{b:02X}>", 0.0) for b in range(256)]
    model = Tokenizer(models.Unigram(vocabulary, unk_id=0, byte_fallback=byte_fallback))
    texts = [t for t in TEXTS if t is None or "<" not in t]
    texts += ["a        b", "  two first and last  ", " ", "   ", "x  \n  y = 1", "word " * 50_000]
    found = count_tokens(rows(spark, texts), pieces, byte_fallback=byte_fallback).collect()
    # The model sees the whole text with a mark for each space, cut nowhere.
    marked = [("▁" + (t or "").removeprefix(" ")).replace(" ", "▁") if t else "" for t in texts]
    assert {r["doc_id"]: r["n_tokens"] for r in found} == {i: len(model.encode(t).ids) for i, t in enumerate(marked)}


def test_longest_last_piece_wins_ties():
    counter = TokenCounter({"a": -1.0, "b": -1.0, "ab": -2.0, "c": -1.0, "bc": -2.0})
    assert counter.count("ab") == 1
    assert counter.count("abc") == 2
    assert TokenCounter({}).count("é") == 2


def test_packing_keeps_every_token(spark, folder):
    texts = [*TEXTS, "one <|endoftext|> two<|endoftext|><|endoftext|>", "<|endoftext|>\n x"]
    docs = rows(spark, texts)
    model = Tokenizer.from_file(f"{folder}/byte_bpe_50k.json")
    pieces = pack_documents(docs, read_byte_pairs(f"{folder}/byte_bpe_50k.json"), length=64).toPandas()
    for i, text in enumerate(texts):
        own = pieces[pieces["doc_id"] == i].sort_values("start")
        ids = np.frombuffer(b"".join(own["ids"]), "<u4").tolist()
        assert ids == [*model.encode(text or "", add_special_tokens=False).ids, 0]
        assert own["start"].tolist() == [0, *own["length"].cumsum()[:-1]]
    for _, sequence in pieces.sort_values("offset").groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["length"].cumsum()[:-1]]
        assert sequence["length"].sum() <= 64
    assert pack_documents(rows(spark, []), read_byte_pairs(f"{folder}/byte_bpe_50k.json")).count() == 0


def test_best_fit_takes_the_tightest_window():
    rng = np.random.default_rng(4)
    windows, rooms = OpenWindows(100), {}
    for step in range(3000):
        size = int(rng.integers(1, 100))
        found = windows.take(size)
        fitting = [r for r in rooms.values() if r >= size]
        assert (found is None) == (not fitting)
        room, window = found or (100, step)
        if found:
            assert room == min(fitting) == rooms.pop(window)
        if room > size:
            rooms[window] = room - size
        windows.add(room - size, window)
    sizes = rng.integers(1, 100, 2000).tolist()
    places = pack(sizes, OpenWindows(100), iter(range(5000)))
    assert len({w for w, _ in places}) <= math.ceil(sum(sizes) / 100 * 1.03)


def test_near_duplicate_links_take_one_python_worker_a_task(spark, monkeypatch):
    from quarry.llm import near_duplicates

    plans, join = [], near_duplicates.components

    def watched(links):
        plans.append(links._jdf.queryExecution().executedPlan().toString())
        return join(links)

    monkeypatch.setattr(near_duplicates, "components", watched)
    text = "one two three four five six seven eight nine ten"
    docs = spark.createDataFrame([(1, text), (2, text), (3, "quite another text of a few words")], "doc_id long, text string")
    found = {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicate_groups(docs).collect()}
    assert found == {1: 1, 2: 1, 3: 3}
    # Links are grouped by a Python step, so none may be left in the plan that makes them.
    assert len(plans) == 2 and not any("InPandas" in p or "InArrow" in p or "EvalPython" in p for p in plans)
