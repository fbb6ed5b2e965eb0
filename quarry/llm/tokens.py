"""Token counts of texts under a unigram tokenizer."""

from __future__ import annotations

import os
import re
from collections.abc import Iterator

import ahocorasick
import pandas as pd
import sentencepiece
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from quarry.llm.worker_store import kept

SPACE = "▁"
_WORD_START = re.compile(f"(?<=[^{SPACE}])(?={SPACE})")
# What an unknown character scores below the worst piece.
UNKNOWN_PENALTY = 10.0
CACHED_WORDS = 500_000


def read_vocabulary(path: str) -> dict[str, float]:
    """Pieces and scores of a SentencePiece model file, without its control, byte and unknown pieces."""
    model = sentencepiece.SentencePieceProcessor(model_file=path)
    return {
        model.id_to_piece(i): model.get_score(i)
        for i in range(model.get_piece_size())
        if not (model.is_control(i) or model.is_byte(i) or model.is_unknown(i) or model.is_unused(i))
    }


class TokenCounter(dict):
    """How many tokens each word has, worked out on first use; the store is emptied when it is full.

    A word is cut into the pieces with the highest total score. If several
    cuts reach an end with the same score, the longest last piece wins. A character that is no
    piece by itself scores ``UNKNOWN_PENALTY`` below the worst piece and stands for its UTF-8 bytes, one token
    each, or, with ``byte_fallback`` off, joins its unknown neighbours in one token.
    """

    def __init__(self, vocabulary: dict[str, float], byte_fallback: bool = True) -> None:
        super().__init__()
        self.byte_fallback = byte_fallback
        self.unknown = min(vocabulary.values(), default=0.0) - UNKNOWN_PENALTY
        self.pieces = ahocorasick.Automaton()
        for piece, score in vocabulary.items():
            self.pieces.add_word(piece, (len(piece), score))
        if vocabulary:
            self.pieces.make_automaton()
        self.single = {p for p in vocabulary if len(p) == 1}

    def __missing__(self, word: str) -> int:
        if len(self) >= CACHED_WORDS:
            self.clear()
        self[word] = n = self.count(word)
        return n

    def count(self, word: str) -> int:
        """Tokens of ``word``: per end, only the best score, its piece count and whether it ends unknown are kept."""
        best: list[tuple[float, int, bool] | None] = [None] * (len(word) + 1)
        best[0] = (0.0, 0, False)
        matches = self.pieces.iter(word) if len(self.pieces) else iter(())
        end, at = next(matches, (len(word), None))
        for i, character in enumerate(word):
            found = None
            while end == i:  # longest piece first
                size, score = at
                before = best[i + 1 - size]
                if found is None or before[0] + score > found[0]:
                    found = (before[0] + score, before[1] + 1, False)
                end, at = next(matches, (len(word), None))
            if character not in self.single:
                score, n, after_unknown = best[i]
                if found is None or score + self.unknown > found[0]:
                    more = len(character.encode()) if self.byte_fallback else int(not after_unknown)
                    found = (score + self.unknown, n + more, True)
            best[i + 1] = found
        return best[-1][1]

    def text(self, text: str | None) -> int:
        """Tokens of a text: its words each begin with the mark that stands for a space.

        Where the mark is no piece, unknown characters of several words may join, so the text is counted as a whole.
        """
        if not text:
            return 0
        return sum(map(self.__getitem__, words(text))) if SPACE in self.single else self.count("".join(words(text)))


def words(text: str) -> list[str]:
    """``text`` with marks for its spaces and one before it, cut where a mark follows another character.

    Marks that stand together stay with the word after them, as there are pieces of several marks.
    """
    marked = text.replace(" ", SPACE)
    if not marked.startswith(SPACE):
        marked = SPACE + marked
    if 2 * SPACE in marked:
        return _WORD_START.split(marked)
    return [SPACE + part for part in marked[1:].split(SPACE)]


def count_tokens(
    docs: DataFrame, vocabulary: dict[str, float], text_col: str = "text", byte_fallback: bool = True, out: str = "n_tokens"
) -> DataFrame:
    """Add ``out``: how many tokens a unigram tokenizer with this vocabulary makes of each text.

    Only counts are worked out, no tokens. A null or empty text has 0. The vocabulary (of a fixed size, whatever the
    data) is sent to each executor once, and every Python worker builds its matcher once.
    ``out`` replaces an input column of this name.
    """
    sent = docs.sparkSession.sparkContext.broadcast(vocabulary)
    name = f"{hash(frozenset(vocabulary.items()))}-{byte_fallback}"

    @F.pandas_udf("long")
    def count(parts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        counter = kept(name, lambda: TokenCounter(sent.value, byte_fallback))
        for texts in parts:
            yield texts.map(counter.text).astype("int64")

    return docs.withColumn(out, count(F.col(text_col)))


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token count of every document under the 32,000 pieces of ``piece_bpe_32k.model``, read as a unigram vocabulary."""
    folder = tokenizer_dir or os.environ["TOKENIZER_DIR"]
    docs = spark.read.parquet(f"{data_dir}/documents.parquet").select("doc_id", "source", "n_chars", "text")
    return count_tokens(docs, read_vocabulary(f"{folder}/piece_bpe_32k.model")).drop("text")
