"""Packing into few sequences against exhaustive search and the tokenizer library. All texts are made up."""

from __future__ import annotations

import os
import zlib
from functools import cache

import numpy as np
import pytest
from tokenizers import Tokenizer

from quarry.llm import repacking
from quarry.llm.repacking import fewest_sequences, fill_sequences, tightly_packed_corpus, token_pieces

FILE = f"{os.environ['TOKENIZER_DIR']}/word_bpe_49k.json"


def optimum(sizes, capacity):
    """The least number of sequences, by trying every set of pieces as the last sequence."""
    @cache
    def least(left):
        if not left:
            return 0
        first, rest, best = left[0], left[1:], len(left)
        for chosen in range(1 << len(rest)):
            taken = [s for i, s in enumerate(rest) if chosen >> i & 1]
            if first + sum(taken) <= capacity:
                best = min(best, 1 + least(tuple(s for i, s in enumerate(rest) if not chosen >> i & 1)))
        return best
    return least(tuple(sorted(sizes, reverse=True)))


@pytest.mark.parametrize("seed", range(40))
def test_bound_never_exceeds_the_optimum(seed):
    rng = np.random.default_rng(seed)
    capacity = int(rng.integers(5, 40))
    sizes = rng.integers(1, capacity + 1, rng.integers(1, 9))
    bound, least = fewest_sequences(sizes, capacity), optimum(sizes.tolist(), capacity)
    assert -(-int(sizes.sum()) // capacity) <= bound <= least


def test_bound_sees_pieces_that_do_not_share_a_sequence():
    assert fewest_sequences(np.full(10, 60), 100) == 10
    assert fewest_sequences(np.array([34] * 9), 100) == 5
    assert fewest_sequences(np.zeros(0, np.int64), 100) == 0


@pytest.mark.parametrize("group", [30, 100_000])
def test_sequences_are_few_and_gapless(spark, monkeypatch, group):
    monkeypatch.setattr(repacking, "GROUP_PIECES", group)
    sizes = np.random.default_rng(3).integers(0, 101, 1500).tolist() + [None, 100, 100]
    rows = spark.createDataFrame([(1, s, 7) for s in sizes], "id int, size int, offset int").repartition(6)
    found = fill_sequences(rows, 100, "size").toPandas().fillna({"size": 0})
    assert list(found.columns) == ["id", "size", "sequence_id", "offset"] and len(found) == len(sizes)
    for _, sequence in found.sort_values(["offset", "size"]).groupby("sequence_id"):
        assert sequence["offset"].tolist() == [0, *sequence["size"].cumsum().tolist()[:-1]]
        assert sequence["size"].sum() <= 100
    least = fewest_sequences(found["size"].to_numpy(np.int64), 100)
    assert found["sequence_id"].nunique() <= least * (1.06 if group == 30 else 1.01)


def test_empty_tables_and_too_large_pieces(spark):
    empty = spark.createDataFrame([], "length long")
    assert fill_sequences(empty).columns == ["length", "sequence_id", "offset"] and fill_sequences(empty).count() == 0
    with pytest.raises(Exception, match="a piece of 9 does not fit"):
        fill_sequences(spark.createDataFrame([(9,)], "length long"), 8).count()


def test_pieces_hold_the_tokenizers_ids(spark):
    texts = [None, "", " ", "It's THE end,\n\tisn't it?  1234 x²", "a<|endoftext|>b <|ENDOFTEXT|>", "ΣΑΣ Größe İstanbul éa",
             "\x1cfile\x00sep\x85next one", "漢字かな 한국어 \U0001f600\U0001f600!!", "word " * 9000, "x" * 20_000]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)], "doc_id int, text string, piece int")
    with open(FILE, encoding="utf-8") as file:
        found = token_pieces(docs, file.read(), length=4096).toPandas()
    library = Tokenizer.from_file(FILE)
    for i, text in enumerate(texts):
        parts = found[found["doc_id"] == i].sort_values("piece")
        ids = np.frombuffer(b"".join(map(bytes, parts["ids"])), "<u4").tolist()
        assert ids == [*library.encode(text or "", add_special_tokens=False).ids, 1]
        assert parts["start"].tolist() == list(range(0, len(ids), 4096))
        assert parts["length"].sum() == len(ids)


def test_documents_of_a_corpus(spark):
    folder = f"{os.environ['TEST_DATA_DIR']}/sf0.01"
    found = tightly_packed_corpus(spark, folder).toPandas()
    docs = spark.read.parquet(f"{folder}/documents.parquet").toPandas()
    ids = {d: [*e.ids, 1] for d, e in zip(docs["doc_id"], Tokenizer.from_file(FILE).encode_batch(
        docs["text"].fillna("").tolist(), add_special_tokens=False))}
    for r in found.itertuples():
        part = ids[r.doc_id][r.start : r.start + 4096]
        assert r.start == 4096 * r.piece and r.length == len(part)
        assert r.ids_crc32 == zlib.crc32(np.array(part, "<u4").tobytes())
    assert found["length"].sum() == sum(map(len, ids.values()))
    assert found["sequence_id"].nunique() == fewest_sequences(found["length"].to_numpy(), 4096)
