"""Perplexity per word under bigrams of trusted text, whose number grows with the corpus.

No table of the model is sent to all executors. Interpolated Kneser-Ney makes a text's
log-probability a sum over its distinct words and bigrams, each with one value:
what a word adds by itself and as a context, and what a known bigram adds to both. So the
n-grams of documents meet these values in one join, dealt by n-gram.
"""

from __future__ import annotations

from collections.abc import Callable, Iterable, Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark import Broadcast, TaskContext
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from quarry.llm.hashing import mix, word_blocks
from quarry.llm.worker_store import release
from quarry.session import discard, materialize

# Words that are sorted together.
PACK_WORDS = 1 << 18
# N-grams are known by 48 bits: among a thousand million, an unknown one is taken for another once in 280,000 times.
DROPPED_BITS = 16
# The first so many bits of the known n-grams are marked in a map of 8 MB, whatever their number.
MARKED_BITS = 26
# The n-grams of all texts take more room than the texts, so a part of them is dealt at a time.
ROUNDS = 8


def press(values: np.ndarray) -> bytes:
    """Numbers of one type, compressed with equal bytes of all side by side."""
    data = np.ascontiguousarray(values.view(np.uint8).reshape(len(values), values.itemsize).T).tobytes()
    return len(data).to_bytes(8, "little") + pa.compress(data, "zstd", asbytes=True)


def unpress(data: bytes, kind: type) -> np.ndarray:
    size = int.from_bytes(data[:8], "little")
    raw = np.frombuffer(pa.decompress(data[8:], size, "zstd", asbytes=True), np.uint8) if size else np.zeros(0, np.uint8)
    return np.ascontiguousarray(raw.reshape(np.dtype(kind).itemsize, -1).T).view(kind).ravel()


def _pairs(batches: Iterable[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, ...]]:
    """Of rows (digest, model, text), packs of digests and models by text, and each word's text, context and hash.

    A text is read as a ring, so each word is once a context and once follows one.
    """
    release()
    parts: list[tuple[np.ndarray, ...]] = []
    heads: list[np.ndarray] = []
    texts = words_so_far = 0
    for batch in batches:
        head = np.stack([batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1)])
        for words in word_blocks(batch.column(2), fold_case=True):
            own = head[:, words.first : words.first + words.n_texts]
            word = mix(words.hash ^ own[1].view(np.uint64)[words.text]) >> np.uint64(DROPPED_BITS)
            starts = np.flatnonzero(np.diff(words.text, prepend=-1))
            context = np.roll(word, 1)
            context[starts] = word[np.append(starts[1:], len(word))[: len(starts)] - 1]
            parts.append((words.text + texts, context, word))
            heads.append(own)
            texts += words.n_texts
            words_so_far += len(word)
            if words_so_far >= PACK_WORDS:
                yield *np.concatenate(heads, axis=1), *map(np.concatenate, zip(*parts))
                parts, heads, texts, words_so_far = [], [], 0, 0
    if texts:
        yield *np.concatenate(heads, axis=1), *map(np.concatenate, zip(*parts))


def _bigram(context: np.ndarray, word: np.ndarray) -> np.ndarray:
    """Words and n-grams alike are numbers of 48 bits."""
    bits = 64 - DROPPED_BITS
    return context ^ (word << np.uint64(1) | word >> np.uint64(bits - 1)) & np.uint64((1 << bits) - 1)


def _by_shard(grams: np.ndarray, shards: int) -> np.ndarray:
    """Where each shard begins in sorted n-grams, and their end."""
    found = (grams >> np.uint64(32 - DROPPED_BITS)) * np.uint64(shards) >> np.uint64(32)
    return np.searchsorted(found, np.arange(shards + 1, dtype=np.uint64))


def _shard(gram: str, shards: int) -> Column:
    """The shard of one n-gram, as ``_by_shard`` has it."""
    return F.shiftright(F.shiftright(gram, 32 - DROPPED_BITS) * F.lit(shards).cast("long"), 32).cast("int")


def _press_pairs(first: np.ndarray, second: np.ndarray, value: np.ndarray) -> tuple[bytes, ...]:
    """Rows in the order of ``first``, each of whose numbers is stored once with how many rows it has."""
    new = np.flatnonzero(np.diff(first, prepend=~first[:1]))
    held = np.diff(new, append=len(first)).astype(np.uint32)
    return press(np.diff(first[new], prepend=np.uint64(0))), press(held), press(second), press(value)


def _unpress_pairs(row: dict, kind: type) -> tuple[np.ndarray, ...]:
    first = np.cumsum(unpress(row["first"], np.uint64), dtype=np.uint64)
    return np.repeat(first, unpress(row["held"], np.uint32)), unpress(row["second"], np.uint64), unpress(row["value"], kind)


def _joined(parts: list[tuple[np.ndarray, ...]], *kinds: type) -> list[np.ndarray]:
    return [np.concatenate([np.zeros(0, kind), *column]) for kind, column in zip(kinds, zip(*parts) if parts else [()] * len(kinds))]


PAIRS = ", ".join(f"{c} binary" for c in ("first", "held", "second", "value"))
COUNTED = pa.schema([("model", pa.int64()), ("shard", pa.int32()), *[(c, pa.binary()) for c in ("first", "held", "second", "value")]])
MERGED = pa.schema([*COUNTED, ("seen", pa.list_(pa.int64()))])


def _merged(context: np.ndarray, word: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each bigram once, by context and word, with the sum of its counts."""
    order = np.lexsort((word, context))
    context, word = context[order], word[order]
    new = np.flatnonzero((np.diff(context, prepend=~context[:1]) != 0) | (np.diff(word, prepend=~word[:1]) != 0))
    return context[new], word[new], np.add.reduceat(n[order], new).astype(np.uint32)


def _count(shards: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Bigram counts of each pack by model and by the shard of their context."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, models, text, contexts, words in _pairs(batches):
            for model in np.unique(models[text]):
                own = models[text] == model
                context, word, n = _merged(contexts[own], words[own], np.ones(own.sum(), np.uint32))
                at = _by_shard(context, shards)
                rows = [(model, i, *_press_pairs(context[a:b], word[a:b], n[a:b])) for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]
                yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), COUNTED.types)], schema=COUNTED)

    return count


def _add_counts(found: pa.Table) -> pa.Table:
    """The counts of a model's shard over all packs, and how many bigrams were ``seen`` once, twice, three and four times."""
    rows = found.to_pylist()
    context, word, n = _merged(*_joined([_unpress_pairs(r, np.uint32) for r in rows], np.uint64, np.uint64, np.uint32))
    row = rows[0]["model"], rows[0]["shard"], *_press_pairs(context, word, n), np.bincount(n[n < 5], minlength=5)[1:]
    return pa.Table.from_arrays([pa.array([v], t) for v, t in zip(row, MERGED.types)], schema=MERGED)


def _contexts(row: dict) -> tuple[np.ndarray, ...]:
    """A shard's bigrams with what is taken from their counts, and the place and the two sums of each context."""
    context, word, n = _unpress_pairs(row, np.uint32)
    cut = np.array([row["d1"], row["d2"], row["d3"]])[np.minimum(n, 3) - 1]
    new = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    return context, word, n, cut, new, np.add.reduceat(n, new, dtype=np.int64), np.add.reduceat(cut, new)


def _words(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each word's number of contexts in a shard; and where it is a context, what it leaves to words that never followed it."""
    for batch in batches:
        for row in batch.to_pylist():
            context, word, _, _, new, total, left = _contexts(row)
            words, n = np.unique(word, return_counts=True)
            none = np.zeros(len(new), np.int64)
            yield pa.record_batch({
                "model": np.full(len(words) + len(new), row["model"]),
                "word": np.concatenate([words, context[new]]).view(np.int64),
                "n": np.concatenate([n, none]),
                "rest": np.concatenate([np.zeros(len(words)), left / total]),
            })


def _shares(shards: int, part: int) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """By the shard of its word, each known bigram and its share in its context over what the context leaves to others.

    Of the shards, it returns those of one of ``ROUNDS`` parts.
    """

    def packed(waiting: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        word, gram, own = map(np.concatenate, zip(*waiting))
        order = np.argsort(word, kind="stable")
        word, gram, own = word[order], gram[order], own[order]
        at = _by_shard(word, shards)
        rows = [(i, *_press_pairs(word[a:b], gram[a:b], own[a:b])) for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        return pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), COUNTED.types[1:])], COUNTED.names[1:])

    def share(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[tuple[np.ndarray, ...]] = []
        for batch in batches:
            for row in batch.to_pylist():
                context, word, n, cut, new, _, left = _contexts(row)
                own = ((n - cut) / np.repeat(left, np.diff(new, append=len(n)))).astype(np.float32)
                asked = ((word >> np.uint64(32 - DROPPED_BITS)) * np.uint64(shards) >> np.uint64(32)) % np.uint64(ROUNDS) == part
                waiting.append((word[asked], _bigram(context, word)[asked], own[asked]))
                if sum(len(w[0]) for w in waiting) >= 4 * PACK_WORDS:
                    yield packed(waiting)
                    waiting.clear()
        if sum(len(w[0]) for w in waiting):
            yield packed(waiting)

    return share


VALUES = pa.schema([("shard", pa.int32()), ("grams", pa.binary()), ("bits", pa.binary())])


def _values(shards: int) -> Callable[[pa.Table, pa.Table], pa.Table]:
    """From a shard's words and the bigrams that end in them, the value of each n-gram by its own shard."""

    def value(known: pa.Table, shares: pa.Table) -> pa.Table:
        words = known["word"].to_numpy().view(np.uint64)
        order = np.argsort(words)
        words, p = words[order], known["p"].to_numpy()[order]
        word, gram, own = _joined([_unpress_pairs(r, np.float32) for r in shares.to_pylist()], np.uint64, np.uint64, np.float32)
        grams = np.concatenate([words, gram])
        bits = np.concatenate([known["value"].to_numpy()[order], np.log2(1 + own / p[np.searchsorted(words, word)])])
        order = np.argsort(grams)
        grams, bits = grams[order], bits[order].astype(np.float32)
        at = _by_shard(grams, shards)
        rows = [(i, press(np.diff(grams[a:b], prepend=np.uint64(0))), press(bits[a:b])) for i, (a, b) in enumerate(zip(at, at[1:])) if a < b]
        return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*rows), VALUES.types)], schema=VALUES)

    return value


def estimate(trusted: DataFrame, discounts: Callable[..., DataFrame], shards: int) -> tuple[list[DataFrame], DataFrame]:
    """From rows (digest, model, text), the values of all n-grams, packed by shard in several tables, and the bits of an unknown word by model.

    Bigrams are counted, merged and valued in packs of sorted numbers, which take a third of the room of one row for each.
    """
    packs = trusted.mapInArrow(_count(shards), f"model long, shard int, {PAIRS}")
    merged = materialize(packs.groupBy("model", "shard").applyInArrow(_add_counts, f"model long, shard int, {PAIRS}, seen array<long>"), "bigram-counts")
    seen = merged.select("model", F.posexplode("seen").alias("at", "grams")).withColumn("n", F.col("at") + 1)
    counts = merged.drop("seen").join(F.broadcast(materialize(discounts(seen, "model", "grams"), "bigram-discounts")), "model")
    words = counts.mapInArrow(_words, "model long, word long, n long, rest double").groupBy("model", "word")
    words = materialize(words.agg(F.sum("n").alias("n"), F.max("rest").alias("rest")), "word-contexts")
    cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
    words = words.join(F.broadcast(discounts(words, "model")), "model").withColumn("cut", cut)
    models = materialize(
        words.groupBy("model").agg(F.sum("n").alias("all"), (F.sum("cut") / F.sum("n") / (F.count(F.lit(1)) + 1)).alias("unknown")),
        "word-models",
    )
    p = (F.col("n") - F.col("cut")) / F.col("all") + F.col("unknown")
    known = words.join(F.broadcast(models), "model").select("word", p.alias("p"), F.log2(p / F.col("unknown") * F.col("rest")).alias("value"))
    known = materialize(known.withColumn("shard", _shard("word", shards)), "word-estimates")
    values = []
    for i in range(ROUNDS):
        shares = counts.mapInArrow(_shares(shards, i), f"shard int, {PAIRS}")
        words = known.filter(F.col("shard") % ROUNDS == i)
        valued = words.groupBy("shard").cogroup(shares.groupBy("shard")).applyInArrow(_values(shards), "shard int, grams binary, bits binary")
        values.append(materialize(valued, "ngram-values"))
    discard(merged)
    return values, models.select("model", (-F.log2("unknown")).alias("unknown_bits"))


def _mark(values: pa.Table) -> pa.Table:
    """The marks of a shard's known n-grams, 64 to a number."""
    marks = np.zeros(1 << MARKED_BITS - 6, np.uint64)
    for pressed in values["grams"].to_pylist():
        slots = np.cumsum(unpress(pressed, np.uint64), dtype=np.uint64) >> np.uint64(64 - DROPPED_BITS - MARKED_BITS)
        at = (slots >> np.uint64(6)).astype(np.int64)
        first = np.flatnonzero(np.diff(at, prepend=-1))
        marks[at[first]] |= np.bitwise_or.reduceat(np.uint64(1) << (slots & np.uint64(63)), first)
    at = np.flatnonzero(marks)
    return pa.table({"at": at, "marks": marks[at].view(np.int64)})


def _marked(grams: np.ndarray, marks: np.ndarray) -> np.ndarray:
    """Whether n-grams may be known; those for which this is false are not."""
    slots = grams >> np.uint64(64 - DROPPED_BITS - MARKED_BITS)
    return (marks[slots >> np.uint64(6)] >> (slots & np.uint64(63)) & np.uint64(1)).astype(bool)


ASKED = ["shard", "pack", "digests", "sizes", "grams", "texts", "gaps", "times"]


def _deal_texts(shards: int, marks: Broadcast) -> Callable[[Iterable[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Each pack's distinct n-grams by shard, with the texts that hold them and how often; and one row with its digests.

    N-grams without a mark have no value to ask for and are left out.
    """

    def deal(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for i, (digests, _, text, context, word) in enumerate(_pairs(batches)):
            pack = (TaskContext.get().partitionId() << 32) + i
            sizes = np.bincount(text, minlength=len(digests)).astype(np.uint32)
            rows = [(pack % shards, pack, press(digests), press(sizes), None, None, None, None)]
            grams = np.concatenate([word, _bigram(context, word)])
            asked = _marked(grams, marks.value)
            grams, text = grams[asked], np.concatenate([text, text])[asked]
            order = np.argsort(grams, kind="stable")
            grams, text = grams[order], text[order]
            new = np.flatnonzero((np.diff(grams, prepend=~grams[:1]) != 0) | (np.diff(text, prepend=-1) != 0))
            times = np.diff(new, append=len(grams)).astype(np.uint32)
            grams, text = grams[new], text[new]
            at = _by_shard(grams, shards)
            for shard, (a, b) in enumerate(zip(at, at[1:])):
                if a < b:
                    first = np.flatnonzero(np.diff(grams[a:b], prepend=~grams[a : a + 1]))
                    gaps = np.diff(text[a:b], prepend=0)
                    gaps[first] = text[a:b][first]
                    held = np.diff(first, append=b - a).astype(np.uint32)
                    steps = np.diff(grams[a:b][first], prepend=np.uint64(0))
                    rows.append((shard, pack, None, None, press(steps), press(held), press(gaps.astype(np.int32)), press(times[a:b])))
            types = [pa.int32(), pa.int64(), *[pa.binary()] * 6]
            yield pa.record_batch([pa.array(c, t) for c, t in zip(zip(*rows), types)], ASKED)

    return deal


FOUND = pa.schema([("pack", pa.int64()), ("digests", pa.binary()), ("sizes", pa.binary()), ("texts", pa.binary()), ("bits", pa.binary())])


def _look_up(values: pa.Table, asked: pa.Table) -> pa.Table:
    """What a shard's n-grams add to the texts of each pack."""
    parts = [(np.cumsum(unpress(r["grams"], np.uint64), dtype=np.uint64), unpress(r["bits"], np.float32)) for r in values.to_pylist()]
    known, bits = map(np.concatenate, zip(*parts)) if parts else (np.zeros(0, np.uint64), np.zeros(0, np.float32))
    order = np.argsort(known)
    known, bits = np.append(known[order], ~np.uint64(0)), np.append(bits[order], np.float32(0))
    out = []
    for r in asked.to_pylist():
        if r["digests"] is not None:
            out.append((r["pack"], r["digests"], r["sizes"], None, None))
            continue
        grams = np.cumsum(unpress(r["grams"], np.uint64), dtype=np.uint64)
        held, gaps = unpress(r["texts"], np.uint32).astype(np.int64), unpress(r["gaps"], np.int32).astype(np.int64)
        at = np.searchsorted(known, grams)
        value = np.repeat(np.where(known[at] == grams, bits[at], 0), held)
        sums, first = np.cumsum(gaps), np.cumsum(held) - held
        text = sums - np.repeat(sums[first] - gaps[first], held)
        hit = value != 0
        total = np.bincount(text[hit], (value * unpress(r["times"], np.uint32))[hit])
        some = np.flatnonzero(total)
        out.append((r["pack"], None, None, press(np.diff(some, prepend=0).astype(np.uint32)), press(total[some].astype(np.float32))))
    return pa.Table.from_arrays([pa.array(c, t) for c, t in zip(zip(*out), FOUND.types)], schema=FOUND) if out else FOUND.empty_table()


def _add_up(found: pa.Table) -> pa.Table:
    """The mean value per word, and the number of words, of each text of a pack."""
    rows = found.to_pylist()
    head = next(r for r in rows if r["digests"] is not None)
    digests, sizes = unpress(head["digests"], np.int64), unpress(head["sizes"], np.uint32).astype(np.int64)
    total = np.zeros(len(digests))
    for r in rows:
        if r["texts"] is not None:
            total[np.cumsum(unpress(r["texts"], np.uint32), dtype=np.int64)] += unpress(r["bits"], np.float32)
    some = sizes > 0
    return pa.table({"digest": digests[some], "gain": total[some] / sizes[some], "words": sizes[some]})


def text_digest(text: Column, lang: Column) -> Column:
    return F.xxhash64(lang, text)


def _model(lang: Column, half: Column) -> Column:
    return F.xxhash64(lang, half.cast("int"))


def word_bits(texts: DataFrame, trusted: DataFrame, discounts: Callable[..., DataFrame]) -> DataFrame:
    """Bits per word of each distinct text, as rows (digest, word_bits, words). Both inputs have the columns (lang, text).

    A text's own bigrams would make it look fluent, so each language has two models, and
    a text is scored by the one that learnt from the other half of the trusted texts. Equal texts are in one half.
    Texts without words, and languages without trusted text in the other half, are left out.
    """
    digest = text_digest(F.col("text"), F.col("lang"))
    half = digest.bitwiseAND(F.lit(1))
    shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    taught = trusted.select(digest.alias("digest"), _model(F.col("lang"), 1 - half).alias("model"), "text")
    values, models = estimate(taught, discounts, shards)
    dealt = reduce(DataFrame.unionByName, values)
    marked = materialize(dealt.select("shard", "grams").groupBy("shard").applyInArrow(_mark, "at long, marks long"), "known-ngrams").toArrow()
    marks = np.zeros(1 << MARKED_BITS - 6, np.uint64)
    np.bitwise_or.at(marks, marked["at"].to_numpy(), marked["marks"].to_numpy().view(np.uint64))  # neighbours may share a number
    known = texts.sparkSession.sparkContext.broadcast(marks)
    own = texts.select(digest.alias("digest"), _model(F.col("lang"), half).alias("model"), "text")
    gains = []
    for i in range(ROUNDS):
        part = own.filter(F.pmod(F.shiftright("digest", 1), F.lit(ROUNDS)) == i)
        asked = part.mapInArrow(_deal_texts(shards, known), "shard int, pack long, " + ", ".join(f"{c} binary" for c in ASKED[2:]))
        found = dealt.groupBy("shard").cogroup(asked.groupBy("shard")).applyInArrow(
            _look_up, "pack long, digests binary, sizes binary, texts binary, bits binary"
        )
        gain = found.groupBy("pack").applyInArrow(_add_up, "digest long, gain double, words long")
        gains.append(materialize(gain.groupBy("digest").agg(F.max("gain").alias("gain"), F.max("words").alias("words")), "word-gains"))
    by_text = own.select("digest", "model").distinct().join(F.broadcast(models), "model")
    found = materialize(
        reduce(DataFrame.unionByName, gains).join(by_text, "digest")
        .select("digest", (F.col("unknown_bits") - F.col("gain")).alias("word_bits"), "words"),
        "word-bits",
    )
    for stage in (*values, *gains):
        discard(stage)
    return found
