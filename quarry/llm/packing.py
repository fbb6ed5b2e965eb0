"""Packing of documents into training sequences of a fixed length."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterable, Iterator

import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type

from quarry.llm.worker_store import kept

PATTERN = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
CACHED_WORDS = 300_000
# A space between two characters that are no white space always begins a token.
_CUT = re.compile(r"(?<!\s) (?!\s)")


def read_byte_pairs(path: str) -> tuple[dict[bytes, int], dict[str, int]]:
    """Ids of the byte strings of a byte-level BPE vocabulary in a tokenizer's JSON file, and of its special tokens.

    In such a file printable bytes stand for themselves and the others for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    with open(path, encoding="utf-8") as file:
        found = json.load(file)
    special = {t["content"]: t["id"] for t in found["added_tokens"]}
    return {bytes(byte[c] for c in t): i for t, i in found["model"]["vocab"].items() if t not in special}, special


class Encoder(dict):
    """Little-endian 32-bit token ids of words with a space before them, worked out on first use.

    The names of special tokens in a text stand for these tokens.
    """

    def __init__(self, ranks: dict[bytes, int], special: dict[str, int]) -> None:
        super().__init__()
        self.special = special
        self.model = tiktoken.Encoding("ranks", pat_str=PATTERN, mergeable_ranks=ranks, special_tokens=special)

    def ids(self, text: str) -> bytes:
        if any(name in text for name in self.special):
            found = self.model.encode(text, allowed_special="all")
        else:
            found = self.model.encode_ordinary(text)
        return b"".join(i.to_bytes(4, "little") for i in found)

    def __missing__(self, word: str) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        ids = self.ids(" " + word)
        if len(word) < 100:
            self[word] = ids
        return ids

    def text(self, text: str) -> bytes:
        first, *rest = _CUT.split(text)
        return self.ids(first) + b"".join(map(self.__getitem__, rest))


class OpenWindows:
    """Windows that still have room, found by best fit.

    The leaves of a segment tree stand for remaining capacities, and a node says whether any window below has
    one. The leftmost such leaf at or beyond a length is the tightest window that holds it.
    """

    def __init__(self, length: int) -> None:
        self.length = length
        self.width = 1 << length.bit_length()
        self.any = [False] * (2 * self.width)
        self.windows: list[list[int]] = [[] for _ in range(length + 1)]

    def _mark(self, room: int) -> None:
        node = self.width + room
        self.any[node] = bool(self.windows[room])
        while node > 1:
            node >>= 1
            now = self.any[2 * node] or self.any[2 * node + 1]
            if self.any[node] == now:
                break
            self.any[node] = now

    def add(self, room: int, window: int) -> None:
        if room:
            self.windows[room].append(window)
            if len(self.windows[room]) == 1:
                self._mark(room)

    def take(self, size: int) -> tuple[int, int] | None:
        """The room and number of the tightest window for ``size`` tokens, which is then no longer open."""
        node = self.width + size
        while not self.any[node]:
            while node & 1:  # a right child has nothing to its right below its parent
                node >>= 1
            if not node:
                return None
            node += 1
        while node < self.width:
            node = 2 * node if self.any[2 * node] else 2 * node + 1
        room = node - self.width
        window = self.windows[room].pop()
        if not self.windows[room]:
            self._mark(room)
        return room, window


def pack(pieces: list[int], open_windows: OpenWindows, new: Iterator[int]) -> list[tuple[int, int]]:
    """A window and an offset for each piece (no longer than a window), the longest pieces first."""
    length, places = open_windows.length, [(0, 0)] * len(pieces)
    for i in sorted(range(len(pieces)), key=lambda i: -pieces[i]):
        room, window = open_windows.take(pieces[i]) or (length, next(new))
        places[i] = (window, length - room)
        open_windows.add(room - pieces[i], window)
    return places


PIECES = "start long, length long, ids binary, doc_tokens long, sequence_id long, offset long"


def pack_documents(
    docs: DataFrame,
    vocabulary: tuple[dict[bytes, int], dict[str, int]],
    length: int = 1024,
    end_id: int = 0,
    id_col: str = "doc_id",
    text_col: str = "text",
) -> DataFrame:
    """Put the tokens of all documents into sequences of at most ``length`` tokens with little padding.

    Each text (null: empty) becomes its byte-level BPE ids and ``end_id``. ``vocabulary`` is
    what ``read_byte_pairs`` returns. Long documents are first cut into full sequences;
    the remainders go, longest first, into the fullest open sequence that has room.
    One row per piece comes back: the document's id (under ``id_col``), ``start`` and ``length`` of the piece in the document,
    ``ids`` (little-endian, 32 bits each), ``doc_tokens``, ``sequence_id``, and ``offset`` in the sequence. Other columns are
    left out. Equal or null ids do no harm, as no row is matched by its id.

    Every partition fills sequences of its own, batch after batch, and keeps only the room left in
    its open ones, so nothing is shuffled and memory does not grow with the
    partition. At most the last few sequences of a partition stay part empty.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = hash(frozenset(vocabulary[0].items()))
    end = end_id.to_bytes(4, "little")

    def packed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, windows = kept(name, lambda: Encoder(*sent.value)), OpenWindows(length)
        new = iter(range(TaskContext.get().partitionId() << 40, 1 << 62))
        for batch in batches:
            rows, rest = [], []
            for doc, text in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                ids = encoder.text(text or "") + end
                total = len(ids) // 4
                for at in range(0, total, length):
                    piece = ids[4 * at : 4 * (at + length)]
                    size = len(piece) // 4
                    rows.append([doc, at, size, piece, total, next(new) if size == length else None, 0])
                    if size < length:
                        rest.append(rows[-1])
            for row, (window, offset) in zip(rest, pack([r[2] for r in rest], windows, new)):
                row[5:] = window, offset
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], names=names)

    kind = docs.schema[id_col].dataType.simpleString()
    base = docs.select(F.col(id_col), F.col(text_col))
    long = pa.int64()
    names = [id_col, "start", "length", "ids", "doc_tokens", "sequence_id", "offset"]
    types = [to_arrow_type(docs.schema[id_col].dataType), long, long, pa.binary(), long, long, long]
    return base.mapInArrow(packed, f"`{id_col}` {kind}, {PIECES}")


def packed_corpus(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Where every piece of every document lies in sequences of 1024 tokens, with a checksum of its ids."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text")
    return pack_documents(docs, read_byte_pairs(f"{folder}/byte_bpe_50k.json")).select(
        "doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset"
    )
