"""Byte-pair encoding and decoding of whole texts, by splitting at forced boundaries.

A byte pair that occurs inside no token of the vocabulary can never end up inside one token of an
encoded text, so a cut between its two bytes is certain. Such pairs are read off the vocabulary.
Cuts before a space are the useful ones: nearly every byte followed by a space is such a pair, they
leave short fragments, and they keep white space together with what follows it, which is all that
the vocabulary's own word pattern looks at. Fragments repeat a lot; each is encoded once per worker
process and its ids are kept as bytes, so a text's ids are the concatenation of its fragments' ids.
"""

from __future__ import annotations

import json
import os
import re
from array import array
from collections.abc import Callable, Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
import tiktoken
from pyspark.sql import Column, functions as F

from fleetlake.llm.workers import ship_package

# How the vocabulary's words are told apart before merging: contractions, letters, digits, other
# signs, each with one leading space, and white space.
WORD_PATTERN = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
CACHED_FRAGMENTS = 1 << 17  # per worker process; emptied when full
CACHED_LENGTH = 64  # bytes; longer fragments hardly repeat
ID_BYTES = 4


def vocabulary_path(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The vocabulary file ``name`` in ``folder``, by default the folder in TOKENIZER_DIR."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], name)


def read_vocabulary(path: str) -> str:
    """The vocabulary file's text, to travel with the functions that use it; executors need no file."""
    ship_package()
    with open(path, encoding="utf-8") as file:
        return file.read()


def _byte_signs() -> dict[str, int]:
    """The vocabulary file writes bytes as printable signs: themselves, or from U+0100 on in order."""
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in plain]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(rest)}


class _Fragments(dict):
    """Ids of fragments, as little-endian 32-bit integers; a missing fragment is encoded when asked for."""

    def __init__(self, encode: Callable[[str], list[int]], before: bytes):
        super().__init__()
        self.encode, self.before = encode, before

    def __missing__(self, fragment: bytes) -> bytes:
        ids = np.array(self.encode((self.before + fragment).decode()), dtype="<u4").tobytes()
        if len(fragment) <= CACHED_LENGTH:
            if len(self) >= CACHED_FRAGMENTS:
                self.clear()
            self[fragment] = ids
        return ids


class Codec:
    """Encodes and decodes texts by a byte-level vocabulary file (its JSON as text)."""

    def __init__(self, vocabulary: str):
        file = json.loads(vocabulary)
        signs, vocab, merges = _byte_signs(), file["model"]["vocab"], file["model"]["merges"]
        added = {t["content"]: t["id"] for t in file.get("added_tokens", [])}
        tokens = {bytes(signs[c] for c in t): i for t, i in vocab.items() if t not in added}
        made = [vocab["".join(m if isinstance(m, list) else m.split(" "))] for m in merges]
        if made != sorted(made):
            raise ValueError("merges must be listed in the order of the ids they make")
        self.added = {t: np.array([i], dtype="<u4").tobytes() for t, i in added.items()}
        self._at_added = re.compile("(" + "|".join(map(re.escape, sorted(added, key=len, reverse=True))) + ")")
        self.bytes_of = {i: t for t, i in tokens.items()} | {i: t.encode() for t, i in added.items()}
        pairs = {t[i:i + 2] for t in tokens for i in range(len(t) - 1)}
        #: Bytes after which a cut before a space is not certain.
        self.unsure = [bytes([b]) for b in range(256) if bytes([b, 0x20]) in pairs]
        self._space = re.compile(b"".join(b"(?<!" + re.escape(b) + b")" for b in self.unsure) + b" ")
        words = tiktoken.Encoding("vocabulary", pat_str=WORD_PATTERN, mergeable_ranks=tokens, special_tokens={})
        self._first = _Fragments(words.encode_ordinary, b"")
        self._spaced = _Fragments(words.encode_ordinary, b" ")

    def fragments(self, text: bytes) -> list[bytes]:
        """``text`` cut before every space where the cut is certain; the space itself is left out."""
        if any(b + b" " in text for b in self.unsure):
            return self._space.split(text)
        return text.split(b" ")

    def _plain(self, text: str) -> bytes:
        if not text:
            return b""
        first, *rest = self.fragments(text.encode())
        ids = b"".join(map(self._spaced.__getitem__, rest))
        return (self._first[first] if first else b"") + ids

    def encode(self, text: str | None) -> bytes:
        """The ids of a text as little-endian unsigned 32-bit integers; a null text is empty.

        The string of an added token stands for that token, as in the vocabulary's own library.
        """
        if not text:
            return b""
        if not any(t in text for t in self.added):
            return self._plain(text)
        return b"".join(self.added.get(x) or self._plain(x) for x in self._at_added.split(text))

    def decode(self, ids: bytes) -> str:
        """The text of encoded ids; bytes that are no UTF-8 become U+FFFD."""
        numbers = array("I")
        numbers.frombytes(ids)
        return b"".join(map(self.bytes_of.__getitem__, numbers)).decode("utf-8", "replace")


@lru_cache(maxsize=2)
def codec(vocabulary: str) -> Codec:
    """One codec per worker process, kept between tasks."""
    return Codec(vocabulary)


def encoder(path: str) -> Callable[[Column], Column]:
    """A column function from text to its token ids (binary, four bytes an id)."""
    vocabulary = read_vocabulary(path)

    @F.pandas_udf("binary")
    def encode(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(vocabulary)
        for batch in texts:
            yield batch.map(own.encode)

    return encode


def decoder(path: str) -> Callable[[Column], Column]:
    """A column function from token ids, as :func:`encoder` makes them, to text."""
    vocabulary = read_vocabulary(path)

    @F.pandas_udf("string")
    def decode(ids: Iterator[pd.Series]) -> Iterator[pd.Series]:
        own = codec(vocabulary)
        for batch in ids:
            yield batch.map(own.decode)

    return decode


def round_trip(path: str) -> Callable[[Column], Column]:
    """A column function from text to its ids and to what these decode to, in one pass: ``ids, decoded``."""
    vocabulary = read_vocabulary(path)

    @F.pandas_udf("struct<ids:binary,decoded:string>")
    def recode(texts: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        own = codec(vocabulary)
        for batch in texts:
            ids = batch.map(own.encode)
            yield pd.DataFrame({"ids": ids, "decoded": ids.map(own.decode)})

    return recode


def token_count(ids: Column) -> Column:
    return (F.octet_length(ids) / ID_BYTES).cast("long")
