"""A quality classifier: character trigrams of trusted text, smoothed by interpolated modified Kneser-Ney.

Texts are read as sequences of 128 symbols, so the counts of one language have at most
128**3 entries, however large the corpus. Counting, the Kneser-Ney estimates and their
joins run on Spark, dealt by language and n-gram; only the finished table goes to the executors,
where scoring a text is one look-up per character and shuffles nothing.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.word_model import text_digest, word_bits
from quarry.llm.worker_store import kept, release
from quarry.session import materialize

SYMBOLS, ORDER = 128, 3
# A trigram that came up within so many characters before is a repeat.
NEAR = 256
# At most so many ids of trusted documents are sent to all executors.
SENT_IDS = 5_000_000


def _folds() -> np.ndarray:
    """Symbols of the ASCII characters: capitals are small letters, digits are one symbol, and so are controls."""
    order = [10, *range(32, 48), 48, *range(58, 65), *range(91, 127)]
    table = np.zeros(128, np.int64)
    table[order] = np.arange(1, len(order) + 1)
    table[48:58] = table[48]
    table[65:91] = table[97:123]
    return table


_FOLDS = _folds()
_FIRST_OTHER = int(_FOLDS.max()) + 1


def symbols(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The symbols of all texts together, and the bounds of each. Characters beyond ASCII share the last symbols."""
    points = np.frombuffer("".join(texts).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64)
    plain = points < 128
    found = np.where(plain, _FOLDS[np.where(plain, points, 0)], _FIRST_OTHER + points % (SYMBOLS - _FIRST_OTHER))
    return found, np.cumsum([0] + [len(t) for t in texts])


def trigrams(texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """The codes of all trigrams that lie within one text, and the text of each."""
    found, bounds = symbols(texts)
    if len(found) < ORDER:
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    codes = (found[:-2] * SYMBOLS + found[1:-1]) * SYMBOLS + found[2:]
    text = np.repeat(np.arange(len(texts)), np.diff(bounds))
    whole = text[:-2] == text[2:]
    return codes[whole], text[:-2][whole]


def _slices(texts: list[str], characters: int = 1 << 18) -> Iterator[tuple[int, int]]:
    """Ranges of texts with about so many characters together."""
    at = size = 0
    for i, t in enumerate(texts):
        if size and size + len(t) > characters:
            yield at, i
            at, size = i, 0
        size += len(t)
    if at < len(texts):
        yield at, len(texts)


def _count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Trigram counts of a partition by language."""
    release()
    totals: dict[str, np.ndarray] = {}
    for batch in batches:
        frame = pd.DataFrame({"lang": batch.column(0).to_pylist(), "text": batch.column(1).to_pylist()})
        for lang, part in frame.groupby("lang")["text"]:
            texts = part.tolist()
            total = totals.setdefault(lang, np.zeros(SYMBOLS**ORDER, np.int64))
            for lo, hi in _slices(texts):
                codes, n = np.unique(trigrams(texts[lo:hi])[0], return_counts=True)
                total[codes] += n
    for lang, total in totals.items():
        codes = np.flatnonzero(total)
        yield pa.record_batch({"lang": pa.array([lang] * len(codes), pa.string()), "gram": codes, "n": total[codes]})


def _discounts(counts: DataFrame, group: str = "lang", grams: str | None = None) -> DataFrame:
    """Per ``group``, what is taken from n-grams seen once, twice and more often, from how many there are of each.

    A row of ``counts`` stands for one n-gram, or for as many as its column ``grams`` says.
    """
    one = F.col(grams) if grams else F.lit(1)
    c = [F.sum(F.when(F.col("n") == i, one).otherwise(0)).cast("double") for i in range(1, 5)]
    seen = counts.groupBy(group).agg(*[x.alias(f"c{i}") for i, x in enumerate(c, 1)])
    y = F.col("c1") / F.greatest(F.col("c1") + 2 * F.col("c2"), F.lit(1.0))

    def cut(i: int) -> Column:
        raw = i - (i + 1) * y * F.col(f"c{i + 1}") / F.greatest(F.col(f"c{i}"), F.lit(1.0))
        # With too few n-grams to tell, half a count for each.
        return F.when(F.col(f"c{i}") > 0, F.greatest(F.lit(0.1), F.least(raw, F.lit(i - 0.1)))).otherwise(0.5)

    return seen.select(group, *[cut(i).alias(f"d{i}") for i in (1, 2, 3)])


def estimate(trigram_counts: DataFrame) -> DataFrame:
    """Interpolated modified Kneser-Ney estimates from rows (lang, gram, n).

    Rows (lang, size, gram, p) hold the probability of an n-gram's last symbol after
    the others; rows with a null p and a ``rest`` hold what the n-grams after a context leave to shorter ones. Orders below the highest
    count in how many contexts an n-gram occurs, not how often.
    """
    levels = {ORDER: trigram_counts}
    for size in range(ORDER - 1, 0, -1):
        suffix = F.col("gram") % SYMBOLS**size
        levels[size] = levels[size + 1].groupBy("lang", suffix.alias("gram")).agg(F.count(F.lit(1)).alias("n"))
    lower: DataFrame | None = None
    out: list[DataFrame] = []
    for size in range(1, ORDER + 1):
        context = F.floor(F.col("gram") / SYMBOLS)
        cut = F.when(F.col("n") == 1, F.col("d1")).when(F.col("n") == 2, F.col("d2")).otherwise(F.col("d3"))
        counts = levels[size].join(_discounts(levels[size]), "lang").select("lang", "gram", context.alias("context"), "n", cut.alias("cut"))
        contexts = counts.groupBy("lang", "context").agg(F.sum("n").alias("total"), (F.sum("cut") / F.sum("n")).alias("rest"))
        own = counts.join(contexts, ["lang", "context"]).withColumn("own", (F.col("n") - F.col("cut")) / F.col("total"))
        if lower is None:
            full = own.withColumn("p", F.col("own") + F.col("rest") / SYMBOLS)
        else:
            shorter = lower.select("lang", F.col("gram").alias("suffix"), F.col("p").alias("shorter"))
            full = own.withColumn("suffix", F.col("gram") % SYMBOLS ** (size - 1)).join(shorter, ["lang", "suffix"])
            full = full.withColumn("p", F.col("own") + F.col("rest") * F.col("shorter"))
        lower = materialize(full.select("lang", F.lit(size).alias("size"), "gram", "p"), "ngram-estimates")
        out.append(lower.withColumn("rest", F.lit(None).cast("double")))
        rest = contexts.select("lang", F.lit(size).alias("size"), F.col("context").alias("gram"), F.lit(None).cast("double").alias("p"), "rest")
        out.append(rest)
    table = out[0]
    for part in out[1:]:
        table = table.unionByName(part)
    return table


def log_table(rows: pd.DataFrame) -> np.ndarray:
    """Base-2 logarithms of the probabilities of all trigrams of one language, seen or not."""
    p = np.full((1, SYMBOLS), 1 / SYMBOLS)
    for size in range(1, ORDER + 1):
        level = rows[rows["size"] == size]
        contexts, seen = level[level["p"].isna()], level[level["p"].notna()]
        # One row per context; what it leaves goes by the context without its first symbol.
        shorter = p if size == 1 else np.tile(p, (SYMBOLS, 1))
        rest = np.ones(len(shorter))
        rest[contexts["gram"].to_numpy()] = contexts["rest"]
        p = rest[:, None] * shorter
        p.reshape(-1)[seen["gram"].to_numpy()] = seen["p"]
    return np.log2(p).astype(np.float32).ravel()


class CharacterModel:
    """Scores texts by language. Its table has a fixed largest size per language and is sent to executors once.

    Python workers keep the tables they have built, as a table takes longer to build than a small task to score.
    """

    def __init__(self, spark: SparkSession, estimates: pd.DataFrame) -> None:
        self.name = uuid.uuid4().hex
        self.rows = spark.sparkContext.broadcast({lang: part for lang, part in estimates.groupby("lang")})

    def score(self, text: Column, lang: Column) -> Column:
        """``perplexity`` per character of a text under its language's model, and its ``news``.

        News are the bits per character where repeats tell nothing: a text that says one thing over and over
        has few, however usual or rare its words are. Both are null for a
        language without a model and for texts of fewer than three characters.
        """
        rows, name = self.rows, self.name

        @F.pandas_udf("perplexity double, news double")
        def score(parts: Iterator[tuple[pd.Series, pd.Series]]) -> Iterator[pd.DataFrame]:
            for texts, langs in parts:
                out = np.full((len(texts), 2), np.nan)
                tables = kept(name, dict)
                for lang, at in langs.groupby(langs).indices.items():
                    if lang in rows.value:
                        if lang not in tables:
                            tables[lang] = log_table(rows.value[lang])
                        out[at] = _scores(texts.iloc[at].tolist(), tables[lang])
                yield pd.DataFrame(out, columns=["perplexity", "news"]).astype("Float64")

        return score(text, lang)


def _repeats(codes: np.ndarray, text: np.ndarray) -> np.ndarray:
    """Whether each trigram came up in the same text at most ``NEAR`` places before."""
    key = text * SYMBOLS**ORDER + codes
    order = np.argsort(key, kind="stable")
    found = np.zeros(len(codes), bool)
    found[order[1:]] = (np.diff(key[order]) == 0) & (np.diff(order) <= NEAR)
    return found


def _scores(texts: list[str], logs: np.ndarray) -> np.ndarray:
    """Perplexity and news of each text."""
    out = []
    for lo, hi in _slices(texts):
        codes, text = trigrams(texts[lo:hi])
        n = np.bincount(text, minlength=hi - lo)
        total = np.bincount(text, logs[codes], hi - lo)
        fresh = np.bincount(text, np.where(_repeats(codes, text), 0, logs[codes]), hi - lo)
        bits = -np.stack([total, fresh], axis=1) / np.maximum(n, 1)[:, None]
        bits[:, 0] = 2.0 ** bits[:, 0]
        out.append(np.where(n[:, None] > 0, bits, np.nan))
    return np.concatenate(out)


def train(texts: DataFrame) -> CharacterModel:
    """A model of rows (lang, text)."""
    counts = texts.mapInArrow(_count, "lang string, gram long, n long").groupBy("lang", "gram").agg(F.sum("n").alias("n"))
    return CharacterModel(texts.sparkSession, estimate(materialize(counts, "trigram-counts")).toPandas())


def judge_fluency(
    docs: DataFrame,
    trusted: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    lang_col: str = "lang",
    quantile: float = 0.9,
    spread: float = 14.0,
    slack: float = 3.0,
    news_spread: float = 3.5,
    word_spread: float = 4.0,
    word_slack: float = 10.0,
    most_trusted: int | None = None,
) -> DataFrame:
    """``docs`` with scores, their limits and ``kept`` (they replace input columns of these names).

    The scores are ``perplexity`` (per character; ``limit``), ``news`` (``least_news``) and ``word_bits`` (``most_word_bits``).

    The model learns from all documents whose ids are in ``trusted`` (a column named as
    ``id_col``), each language by itself. For a quick trial, ``most_trusted`` makes it learn from so many of them, chosen by a hash; limits
    come from the scores of all trusted documents in any case.
    A language's limit lies ``spread`` times as far
    above the median of its trusted documents as their ``quantile`` does, measured in bits per character.
    Texts that repeat themselves have a usual perplexity but few news (see ``CharacterModel.score``), so there
    is a lower limit too: ``news_spread`` times as far below the median news of trusted documents as their lower quantile.
    Usual letters may form wrong words, or words in a wrong order: ``word_bits`` are the bits per word under word bigrams of trusted text,
    with a limit of the same kind (``word_spread``, and ``word_slack`` over the root of the number of words).
    Short texts scatter more, so ``slack`` bits over the root of the text's length are allowed on both sides.

    Null texts are empty. Texts too short to score, and languages without trusted text, are kept, with a null
    perplexity or limit. A null language is a language of its own. Equal texts of a language are judged once, and repeated rows alike.
    """
    lang, text = F.coalesce(F.col(lang_col), F.lit("")), F.coalesce(F.col(text_col), F.lit(""))
    plain = [lang.alias("lang"), text.alias("text")]
    ids = trusted.select(id_col).filter(F.col(id_col).isNotNull()).distinct()
    ids = materialize(ids, "trusted-ids")
    taught = ids if most_trusted is None else ids.orderBy(F.xxhash64(id_col), id_col).limit(most_trusted)
    # Up to so many ids, no text is shuffled to find the trusted ones.
    taught = F.broadcast(taught) if ids.count() <= SENT_IDS else taught
    good = docs.join(taught, id_col, "left_semi").select(*plain)
    model = train(good)
    words = word_bits(docs.select(*plain), good, _discounts)
    digest = text_digest(text, lang)
    scored = materialize(
        docs.select(F.col(id_col).alias("id"), digest.alias("digest"), lang.alias("lang"), F.char_length(text).alias("n"),
                    model.score(text, lang).alias("score")).select("id", "digest", "lang", "n", "score.*"),
        "document-scores")
    known = scored.join(ids.withColumnRenamed(id_col, "id"), "id", "left_semi").join(words, "digest", "left")
    bits = F.log2("perplexity")
    marks = (
        known.groupBy("lang")
        .agg(
            F.percentile_approx(bits, F.array(F.lit(0.5), F.lit(quantile)), F.lit(10000)).alias("q"),
            F.percentile_approx("news", F.array(F.lit(0.5), F.lit(1 - quantile)), F.lit(10000)).alias("low"),
            F.percentile_approx("word_bits", F.array(F.lit(0.5), F.lit(quantile)), F.lit(10000)).alias("word"),
        )
        .select(
            "lang",
            (F.col("q")[0] + spread * (F.col("q")[1] - F.col("q")[0])).alias("most"),
            (F.col("low")[0] + news_spread * (F.col("low")[1] - F.col("low")[0])).alias("least"),
            (F.col("word")[0] + word_spread * (F.col("word")[1] - F.col("word")[0])).alias("most_word"),
        )
    )
    allowed = slack / F.sqrt(F.greatest("n", F.lit(1)))
    fluent = (F.col("perplexity") <= F.col("limit")) & (F.col("news") >= F.col("least_news"))
    usual = F.coalesce(F.col("word_bits") <= F.col("most_word_bits"), F.lit(True))
    new = ("perplexity", "limit", "news", "least_news", "word_bits", "most_word_bits", "kept")
    verdicts = (
        scored.drop("id").dropDuplicates(["digest"])
        .join(words, "digest", "left")
        .join(materialize(marks, "perplexity-limits"), "lang", "left")
        .withColumn("limit", F.pow(F.lit(2.0), F.col("most") + allowed))
        .withColumn("least_news", F.col("least") - allowed)
        .withColumn("most_word_bits", F.col("most_word") + word_slack / F.sqrt("words"))
        .select(F.col("digest").alias("judged text"), F.struct(*new[:-1], (F.coalesce(fluent, F.lit(True)) & usual).alias("kept")).alias("verdict"))
    )
    # The documents' own columns stay apart, so that a text nobody asks for is not shuffled.
    verdicts = materialize(verdicts, "text-verdicts")
    return docs.join(verdicts, digest == F.col("judged text")).select(
        *[F.col(c) for c in docs.columns if c not in new], *[F.col("verdict")[c].alias(c) for c in new])


def trusted_ids(labels: DataFrame) -> DataFrame:
    """The documents that were labelled as good and not toxic."""
    return labels.filter("quality = 1 AND toxic = 0").select("doc_id").distinct()


def fluency_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Perplexity of every document under a model of its language's trusted text, and whether it is kept."""
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "lang", "text")
    return judge_fluency(docs, trusted_ids(spark.read.parquet(f"{data_dir}/labels.parquet"))).drop("text")
