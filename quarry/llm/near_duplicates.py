"""Groups of near-duplicate documents, by SuperMinHash, banding and exact checks."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.hashing import Words, mix, word_blocks
from quarry.llm.superminhash import signatures
from quarry.session import materialize

BANDS, BAND_SLOTS = 25, 5
GROUP_ROWS = 512
_U = np.uint64


def shingle_sets(words: Words, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The text and the hash of every distinct shingle. A text of fewer words than ``size`` is one shingle."""
    at, hashes = words.windows(size)
    counts = words.counts()
    short = np.flatnonzero((counts > 0) & (counts < size))
    ends = np.cumsum(counts)
    owner = np.concatenate([words.text[at], short])
    hashes = np.concatenate([hashes, words.ranges((ends - counts)[short], ends[short])])
    order = np.lexsort((hashes, owner))
    owner, hashes = owner[order], hashes[order]
    new = np.ones(len(owner), bool)
    new[1:] = (owner[1:] != owner[:-1]) | (hashes[1:] != hashes[:-1])
    return owner[new], hashes[new]


def _sign(size: int):
    """Rows (id, n, a, b, bands): the size of each document's set, 128 bits that stand for the set, and its band keys."""
    salts = mix(np.arange(1, BANDS * BAND_SLOTS + 1, dtype=np.uint64)).reshape(BANDS, BAND_SLOTS)

    def sign(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), fold_case=True):
                owner, hashes = shingle_sets(words, size)
                slots = signatures(owner, hashes, words.n_texts, BANDS * BAND_SLOTS)
                keys = mix((mix(slots.view(np.uint64)).reshape(-1, BANDS, BAND_SLOTS) * salts).sum(axis=2, dtype=np.uint64))
                sums = [np.zeros(words.n_texts, np.uint64) for _ in range(2)]
                for total, salt in zip(sums, (_U(0), _U(0x5851F42D4C957F2D))):
                    np.add.at(total, owner, mix(hashes ^ salt))
                ends = np.arange(0, keys.size + 1, BANDS, dtype=np.int32)
                yield pa.record_batch(
                    {
                        "id": batch.column(0)[words.first : words.first + words.n_texts],
                        "n": np.bincount(owner, minlength=words.n_texts),
                        "a": sums[0].view(np.int64),
                        "b": sums[1].view(np.int64),
                        "bands": pa.ListArray.from_arrays(ends, keys.view(np.int64).ravel()),
                    }
                )

    return sign


def _sets(size: int):
    """Rows (id, shingles): each document's distinct shingle hashes in rising order, 8 bytes each."""

    def sets(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for words in word_blocks(batch.column(1), fold_case=True):
                owner, hashes = shingle_sets(words, size)
                parts = np.split(hashes, np.searchsorted(owner, np.arange(1, words.n_texts)))
                yield pa.record_batch(
                    {
                        "id": batch.column(0)[words.first : words.first + words.n_texts],
                        "shingles": pa.array([p.tobytes() for p in parts], pa.binary()),
                    }
                )

    return sets


def _similar(percent: int):
    """Whether the intersection of two sets is at least ``percent`` of their union."""

    def similar(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            x, y = np.frombuffer(a, np.uint64), np.frombuffer(b, np.uint64)
            common = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * common >= percent * (len(x) + len(y) - common))
        return pd.Series(out, dtype=bool)

    return similar


def _cross_links(percent: int):
    """Links between the components of one bucket, from its rows (side, id, component, shingles).

    Each row of side 0 is compared with all rows of other components, on both sides. A component that it joined is not tried again.
    """

    def links(group: pd.DataFrame) -> pd.DataFrame:
        sets = [np.frombuffer(s, np.uint64) for s in group["shingles"]]
        sizes = np.array([len(s) for s in sets])
        values, codes = np.unique(np.concatenate(sets), return_inverse=True)
        ends = np.cumsum(sizes)
        _, component = np.unique(group["component"], return_inverse=True)
        ids, found = group["id"].to_numpy(), []
        for i in np.flatnonzero(group["side"].to_numpy() == 0):
            own = np.zeros(len(values), np.int64)
            own[codes[ends[i] - sizes[i] : ends[i]]] = 1
            common = np.add.reduceat(own[codes], ends - sizes)
            near = np.flatnonzero(
                (100 * common >= percent * (sizes + sizes[i] - common)) & (component != component[i])
            )
            for j in near:
                if component[j] != component[i]:
                    found.append((ids[i], ids[j]))
                    component[component == component[j]] = component[i]
        return pd.DataFrame(found, columns=["u", "v"]).astype("int64")

    return links


def _forests(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Union-find over each batch of links: one link from every node to the smallest of its component."""
    for batch in batches:
        parent: dict[int, int] = {}

        def root(x: int) -> int:
            while parent.setdefault(x, x) != x:
                parent[x] = x = parent[parent[x]]
            return x

        for u, v in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
            a, b = root(u), root(v)
            parent[max(a, b)] = min(a, b)
        nodes = [x for x in parent if root(x) != x]
        yield pa.record_batch({"u": pa.array(nodes, pa.int64()), "v": pa.array([root(x) for x in nodes], pa.int64())})


def components(links: DataFrame) -> DataFrame:
    """The smallest id that each node of ``links`` (u, v) reaches, as rows (id, component).

    Each batch of links first shrinks to a forest. Then every node takes the smallest
    component among its neighbours and itself, and that component's own, until nothing changes.
    """
    forest = links.mapInArrow(_forests, "u long, v long")
    both = materialize(forest.union(forest.select("v", "u")).distinct(), "links")
    labels = materialize(both.groupBy(F.col("u").alias("id")).agg(F.least("id", F.min("v")).alias("component")), "labels")
    while True:
        near = both.join(labels, both.v == labels.id).groupBy("u").agg(F.min("component").alias("near"))
        hop = labels.join(near, labels.id == near.u).select("id", "component", F.least("component", "near").alias("next"))
        ends = labels.select(F.col("id").alias("e"), F.col("component").alias("end"))
        moved = materialize(
            hop.join(ends, hop.next == ends.e).select("id", F.col("component").alias("old"), F.least("next", "end").alias("component")),
            "labels",
        )
        labels = moved.select("id", "component")
        if moved.filter("old <> component").isEmpty():
            return labels


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """The group of every document: rows (``id_col``, ``n_shingles``, ``component_id``, ``kept``).

    Two documents are linked if their sets of word shingles (A to Z in lower case) have an
    intersection of at least ``percent`` of their union; groups are what links connect.
    ``component_id`` is the smallest id of the group, and the document with that id is ``kept``. A document of fewer
    words than a shingle has is one shingle; a null text or one without words is linked with nothing. Ids are whole
    numbers; rows with one id count as one document, and rows without an id stay by themselves, with a null component, and are kept.

    Documents with equal sets are first joined to one representative. Signatures fall into 25 bands of 5 slots (a link at
    85 % is missed with a chance below one in a million), and all members of a
    bucket are checked against its first, on their full sets. What then still lies in different components of a bucket is checked
    within it, in blocks of bounded size, where the largest component is held only against the rest: only links leave a block, never its pairs.
    """
    base = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    signed = materialize(
        base.mapInArrow(_sign(shingle_words), "id long, n long, a long, b long, bands array<long>"), "signatures"
    )
    full = signed.filter("n > 0 AND id IS NOT NULL")
    first = materialize(full.groupBy("a", "b").agg(F.min("id").alias("first"), F.count(F.lit(1)).alias("copies")), "sets")
    copies = full.join(first.filter("copies > 1"), ["a", "b"]).filter("id <> first").select("id", "first")

    single = full.join(first, (full.a == first.a) & (full.b == first.b) & (full.id == first["first"]), "left_semi")
    keyed = single.select("id", "n", F.explode("bands").alias("key"))
    buckets = materialize(
        keyed.groupBy("key").agg(F.min(F.struct("id", "n")).alias("hub"), F.count(F.lit(1)).alias("size")).filter("size > 1"),
        "buckets",
    )
    members = materialize(keyed.join(buckets, "key").select("key", "size", "id", "n", "hub"), "members")
    shingles = materialize(
        base.join(members.select("id").distinct(), "id", "left_semi").mapInArrow(_sets(shingle_words), "id long, shingles binary"),
        "shingles",
    )

    sized = 100 * F.least("n", "hub.n") >= percent * F.greatest("n", "hub.n")
    pairs = members.filter(sized & (F.col("id") != F.col("hub.id"))).select("id", F.col("hub.id").alias("hub")).distinct()
    similar = F.pandas_udf(_similar(percent), "boolean")
    links = materialize(
        pairs.join(shingles, "id")
        .join(shingles.select(F.col("id").alias("hub"), F.col("shingles").alias("hub_shingles")), "hub")
        .filter(similar("shingles", "hub_shingles"))
        .select(F.col("id").alias("u"), F.col("hub").alias("v")),
        "links",
    )
    known = components(links)
    placed = members.filter("size > 2").join(known, "id", "left").withColumn("component", F.coalesce("component", "id"))
    # The largest component of a bucket needs no comparison within itself: its blocks only meet those of the other rows.
    blocks = (
        placed.groupBy("key", "component").agg(F.count(F.lit(1)).alias("n"))
        .groupBy("key").agg(F.max(F.struct("n", "component")).alias("main"), F.sum("n").alias("size"))
        .filter("main.n < size")
        .select(
            "key", F.col("main.component").alias("main"),
            F.ceil(F.col("main.n") / GROUP_ROWS).cast("int").alias("n_main"),
            F.ceil((F.col("size") - F.col("main.n")) / GROUP_ROWS).cast("int").alias("n_other"),
        )
    )
    in_main, draw = F.col("component") == F.col("main"), F.xxhash64("id")
    own = F.when(in_main, F.col("n_other") + F.pmod(draw, "n_main")).otherwise(F.pmod(draw, "n_other")).cast("int")
    last = F.col("n_other") - 1 + F.when(in_main, 0).otherwise(F.col("n_main"))
    # Every pair of blocks meets once: the lower block on side 0 and the other on side 1.
    meets = F.transform(
        F.filter(F.sequence(F.lit(0), last), lambda other: other != own),
        lambda other: F.struct(F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), F.when(own < other, 0).otherwise(1).alias("side")),
    )
    rest = (
        placed.select("key", "id", "component").join(blocks, "key")
        .select("key", "id", "component", F.explode(meets).alias("m"))
        .join(shingles, "id")
        .select("key", "m.*", "id", "component", "shingles")
        .groupBy("key", "low", "high")
        .applyInPandas(_cross_links(percent), "u long, v long")
    )
    # Written out, as two Python steps in one task need two workers, and those keep their memory for later jobs.
    every = links.union(materialize(rest, "cross-links")).union(copies)
    groups = components(every)
    out = signed.join(groups, "id", "left")
    component = F.coalesce("component", "id")
    return out.select(
        F.col("id").alias(id_col), F.col("n").alias("n_shingles"), component.alias("component_id"),
        F.coalesce(F.col("id") == component, F.lit(True)).alias("kept"),
    )


def document_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Groups of documents whose three-word shingles agree to 85 % or more."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return near_duplicate_groups(docs, shingle_words=3, percent=85)
