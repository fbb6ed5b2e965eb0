"""Token ids of a BPE vocabulary whose words carry an end mark, for lower-cased text without white space."""

from __future__ import annotations

import json

import regex
import tiktoken
from tokenizers import Tokenizer

END_MARK = "</w>"
WORDS = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d|\p{L}+|\p{N}|[^\p{White_Space}\p{L}\p{N}]+")
CACHED_CHUNKS = 300_000
# Letters below this one have a single form, and each of them is lower-cased by itself.
FIRST_OTHER = "ɐ"


def _byte_strings(tokenizer: dict) -> dict[bytes, int]:
    """The vocabulary as byte strings, with a zero byte for the end of a word.

    Printable bytes stand for themselves and the others for the characters from U+0100 on.
    """
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    others = [b for b in range(256) if b not in plain]
    byte = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(others)}
    special = {t["content"] for t in tokenizer["added_tokens"]}
    return {
        bytes(byte[c] for c in token.removesuffix(END_MARK)) + b"\0" * token.endswith(END_MARK): i
        for token, i in tokenizer["model"]["vocab"].items() if token not in special
    }


class WordPieces(dict):
    """Little-endian 32-bit ids of the parts of a text between spaces, worked out on first use.

    Parts with letters outside the Latin blocks, zero bytes or special tokens go to the tokenizer itself. For
    the others a faster encoder gives the same ids.
    """

    def __init__(self, file: str) -> None:
        super().__init__()
        self.file = file
        self.special = [t["content"] for t in json.loads(file)["added_tokens"]]
        self.fast = tiktoken.Encoding(
            "words", pat_str=r"[^\s\x00]+\x00", mergeable_ranks=_byte_strings(json.loads(file)), special_tokens={})
        self.full = None

    def __missing__(self, chunk: str) -> bytes:
        if len(self) >= CACHED_CHUNKS:
            self.clear()
        if chunk and (max(chunk) >= FIRST_OTHER or "\0" in chunk or any(t in chunk for t in self.special)):
            self.full = self.full or Tokenizer.from_str(self.file)
            found = self.full.encode(chunk, add_special_tokens=False).ids
        else:
            found = self.fast.encode_ordinary("".join(f"{w}\0" for w in WORDS.findall(chunk.lower())))
        ids = b"".join(i.to_bytes(4, "little") for i in found)
        if len(chunk) < 100:
            self[chunk] = ids
        return ids

    def text(self, text: str) -> bytes:
        return b"".join(map(self.__getitem__, text.replace("\n", " ").split(" ")))
