"""Quality rules: documents whose characters and words are spread unlike their language's."""

from __future__ import annotations

from collections.abc import Callable
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.session import materialize

WHITE_SPACE = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"

# Character classes beside small letters and white space; what is in none of them is one more class.
CHARACTER_CLASSES = {
    "capital": "[A-Z]+",
    "digit": "[0-9]+",
    "punctuation": r"[.,;:!?'\"()-]+",
    "symbol": r"[#*$%&|<>@^_=+~`/\\\[\]{}]+",
}

# Frequent words of each language, most of them articles, prepositions and pronouns.
COMMON_WORDS = {
    "en": ["the", "of", "and", "to", "in", "a", "that", "is", "was", "for", "it", "with", "he", "on", "from"],
    "de": ["der", "die", "und", "in", "den", "von", "zu", "das", "mit", "ist", "ein", "eine", "auf", "für", "sich"],
    "fr": ["de", "la", "le", "et", "les", "des", "un", "une", "en", "du", "que", "est", "qui", "dans", "pour"],
    "es": ["de", "la", "que", "el", "en", "y", "a", "los", "un", "las", "se", "del", "una", "con", "por"],
}


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` evaluated once, however often ``use`` refers to it."""
    return F.transform(F.array(value), use)[0]


def repeated_words(words: Column, size: int = 3) -> Column:
    """How many of ``words`` lie in a run of ``size`` words that occurs twice or more, the first time included.

    Each run becomes one number: its hash in the high bits and its place in as
    many low bits as the text needs. Sorted, equal runs are neighbours.
    """

    def of(hashes: Column) -> Column:
        bits = F.length(F.bin(F.size(hashes).cast("long")))
        return _let(F.pow(F.lit(2.0), bits).cast("long"), lambda scale: counted(hashes, scale))

    def counted(hashes: Column, scale: Column) -> Column:
        n = F.size(hashes) - (size - 1)

        def placed(h: Column, i: Column) -> Column:
            run = F.shiftrightunsigned(F.xxhash64(h, *[hashes[i + j] for j in range(1, size)]), 1)
            return run - F.pmod(run, scale) + i

        def count(runs: Column) -> Column:
            twice = F.zip_with(
                F.slice(runs, F.lit(1), n - 1),
                F.slice(runs, F.lit(2), n - 1),
                # Sorted, so equal high bits leave a difference below the scale.
                lambda a, b: F.when(
                    (b - a < scale) & (F.pmod(b, scale) > F.pmod(a, scale)),
                    F.array(F.pmod(a, scale), F.pmod(b, scale)),
                ),
            )
            places = F.sort_array(F.array_distinct(F.flatten(F.filter(twice, lambda x: x.isNotNull()))))

            # Each run adds the words that the runs before it have not covered.
            def add(seen: Column, at: Column) -> Column:
                new = F.least(F.lit(size).cast("long"), at + size - seen["end"])
                return F.struct((at + size).alias("end"), (seen["n"] + new).alias("n"))

            none = F.struct(F.lit(0).cast("long").alias("end"), F.lit(0).cast("long").alias("n"))
            return F.aggregate(places, none, add, lambda seen: seen["n"])

        return _let(F.sort_array(F.transform(F.slice(hashes, F.lit(1), n), placed)), count)

    hashes = F.transform(words, lambda w: F.xxhash64(w))
    return F.when(F.size(words) > size, _let(hashes, of)).otherwise(0).cast("long")


def _length_without(text: Column, pattern: str) -> Column:
    return F.char_length(F.regexp_replace(text, pattern, ""))


def text_measures(text: Column, lang: Column) -> Column:
    """Counts and histograms of a text, as a struct.

    ``characters`` counts small letters, white space, ``CHARACTER_CLASSES`` and the rest;
    ``common`` counts each of the language's ``COMMON_WORDS`` and all other
    words (of a language without such a list, all words are others).
    """
    words = F.filter(F.split(text, WHITE_SPACE), lambda w: w != "")
    written = F.filter(F.split(text, "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]"))
    lists = reduce(
        lambda rest, item: F.when(lang == item[0], F.array(*map(F.lit, item[1]))).otherwise(rest),
        COMMON_WORDS.items(),
        F.array().cast("array<string>"),
    )
    every = sorted({w for ws in COMMON_WORDS.values() for w in ws})

    def of_words(w: Column) -> Column:
        def histogram(common: Column) -> Column:
            counts = F.transform(lists, lambda x: F.size(common) - F.size(F.array_remove(common, x)))
            return _let(
                counts,
                lambda c: F.concat(c, F.array(F.size(w) - F.aggregate(c, F.lit(0), lambda a, b: a + b))),
            )

        return F.struct(
            F.size(w).cast("long").alias("n_words"),
            repeated_words(w).alias("n_repeat_words"),
            _let(F.filter(w, lambda x: x.isin(every)), histogram).alias("common"),
        )

    # Most characters are small letters and white space; the other classes are counted without them.
    def of_large(large: Column) -> Column:
        return _let(F.regexp_replace(large, WHITE_SPACE, ""), lambda rest: of_rest(large, rest))

    def of_rest(large: Column, rest: Column) -> Column:
        counts = [F.char_length(rest) - _length_without(rest, p) for p in CHARACTER_CLASSES.values()]
        space = F.char_length(large) - F.char_length(rest)
        known = reduce(lambda a, b: a + b, counts)
        return F.struct(
            (F.char_length(text) - space).cast("long").alias("word_chars"),
            (F.char_length(rest) - _length_without(rest, f"[{SYMBOLS}]")).cast("long").alias("n_symbols"),
            F.array(
                F.char_length(text) - F.char_length(large), space, *counts, F.char_length(rest) - known
            ).alias("characters"),
        )

    return F.struct(
        _let(words, of_words).alias("words"),
        _let(F.regexp_replace(text, "[a-z]+", ""), of_large).alias("chars"),
        _let(written, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def _shares(counts: Column) -> Column:
    total = F.aggregate(counts, F.lit(0), lambda a, b: a + b)
    return _let(total, lambda n: F.transform(counts, lambda c: F.when(n > 0, c / n).otherwise(0.0)))


def jensen_shannon(p: Column, q: Column) -> Column:
    """Jensen-Shannon distance of two distributions given as arrays of shares: 0 if equal, 1 if disjoint."""

    def part(a: Column, b: Column) -> Column:
        return F.when(a > 0, a * F.log2(2 * a / (a + b))).otherwise(0.0)

    parts = F.zip_with(p, q, lambda a, b: part(a, b) + part(b, a))
    return F.sqrt(F.greatest(F.lit(0.0), F.aggregate(parts, F.lit(0.0), lambda a, b: a + b) / 2))


def judge_quality(
    docs: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    max_character_distance: float = 0.22,
    max_word_distance: float = 0.22,
    short_text_slack: float = 0.6,
    min_words: int = 50,
) -> DataFrame:
    """One row per document: its counts, its distances from its language, and whether it is kept.

    A document fails the base rule with fewer than ``min_words`` words or with
    over half of its words in repeated runs. The others are compared with the
    mean histograms of their language over all documents that pass the base rule:
    those further away than a limit are not kept. Histograms of short texts
    scatter more, so both limits are raised by ``short_text_slack`` over the root of the number of words.

    A null text is an empty one; a null language is a language of its own. Languages
    without a list of common words are judged by their characters alone.
    """
    text = F.coalesce(F.col(text_col), F.lit(""))
    base = docs.select(
        F.col(id_col).alias(id_col), F.coalesce(F.col(lang_col), F.lit("")).alias("lang"), text.alias("text")
    )
    m = base.select(id_col, "lang", text_measures(F.col("text"), F.col("lang")).alias("m")).select(
        id_col, "lang", "m.words.*", "m.chars.*", "m.n_dup_lines"
    )
    failed = (F.col("n_words") < min_words) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = materialize(m.withColumn("base_failed", failed), "text-measures")
    shares = measured.withColumns({c: _shares(F.col(c)) for c in ("characters", "common")})

    sizes = {"characters": len(CHARACTER_CLASSES) + 3, "common": 1 + max(map(len, COMMON_WORDS.values()))}
    means = [
        F.array_compact(F.array(*[F.avg(F.get(c, F.lit(i))) for i in range(n)])).alias(f"{c}_mean")
        for c, n in sizes.items()
    ]
    references = shares.filter(~F.col("base_failed")).groupBy("lang").agg(*means)
    judged = shares.join(references, "lang", "left").withColumns(
        {
            "character_distance": jensen_shannon(F.col("characters"), F.col("characters_mean")),
            "word_distance": jensen_shannon(F.col("common"), F.col("common_mean")),
        }
    )
    slack = short_text_slack / F.sqrt(F.greatest("n_words", F.lit(1)))
    near = (F.col("character_distance") <= max_character_distance + slack) & (
        F.col("word_distance") <= max_word_distance + slack
    )
    return judged.select(
        id_col, "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
        (~F.col("base_failed") & near).alias("kept"), "character_distance", "word_distance",
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts, distances and verdict of the quality rules for every document."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "text", "lang")
    return judge_quality(docs)
