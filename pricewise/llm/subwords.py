"""Encode texts with a given byte-pair vocabulary, and decode them again.

The distinct words of many texts form a trie. A word's encoding ends in the token that fits
the encoding of the letters before it, so a walk down the trie finds the last token of a
prefix once, however many words begin with it.
"""

from __future__ import annotations

import json
import re
from collections.abc import Iterable, Iterator
from functools import lru_cache
from itertools import batched, chain
from math import inf

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from tokenizers import Tokenizer

# A task forgets its words beyond so many and encodes them anew when they come up again.
REMEMBERED_CHUNKS = 500_000
TEXTS_AT_ONCE = 500


def coded_id(number: int) -> bytes:
    return number.to_bytes(4, "little")


class Merges:
    """Tokens of a vocabulary, the merge that made each, and which of them can be neighbours."""

    def __init__(self, model: dict):
        self.coded = {token: coded_id(i) for token, i in model["vocab"].items()}
        self.suffix: str = model["end_of_word_suffix"] or ""
        pairs = [tuple(m.split(" ")) if isinstance(m, str) else tuple(m) for m in model["merges"]]
        self._rank = {pair: rank for rank, pair in enumerate(pairs)}
        self._parts = {left + right: (left, right) for left, right in pairs}
        self.longest = max(map(len, self.coded))
        self.fits = lru_cache(1 << 17)(self._fits)
        self.whole = lru_cache(None)(self._whole)

    def _edge(self, token: str, side: int) -> list[tuple[str, float]]:
        """The pieces that were once the token's left (0) or right (1) end, and the merge that took each."""
        edge, taken = [(token, inf)], inf
        while parts := self._parts.get(token):
            token, taken = parts[side], self._rank[parts]
            edge.append((token, taken))
        return edge

    def _fits(self, left: str, right: str, allowed: tuple[str, str] | None = None) -> bool:
        """Whether no merge across the border comes first; of equal merges the leftmost does."""
        ends = self._edge(right, 0)
        for a, a_taken in self._edge(left, 1):
            for b, b_taken in ends:
                rank = self._rank.get((a, b), inf)
                if rank < a_taken and rank <= b_taken and rank < inf and (a, b) != allowed:
                    return False
        return True

    def _whole(self, token: str) -> bool:
        """Whether the letters of ``token`` are encoded as this one token."""
        parts = self._parts.get(token)
        return parts is None or (all(map(self.whole, parts)) and self._fits(*parts, allowed=parts))


def encode_words(words: list[str], merges: Merges) -> dict[str, bytes]:
    """Token ids of each of ``words``, which are sorted and distinct, as little-endian 32-bit integers.

    In sorted order, the words are a trie walked depth first: each goes down from the last
    letter that it shares with the word before. Of the prefixes on the way down, those that
    an encoding needs keep their last token until the walk leaves them.
    """
    encoded, above = {}, ""
    path: list[str | None] = [""]
    for word in words:
        shared = _shared_letters(above, word)
        del path[shared + 1:]
        path += [None] * (len(word) - shared)
        token = _last_token(word, len(word), merges.suffix, path, merges)
        coded, at = merges.coded[token], len(word) + len(merges.suffix) - len(token)
        while at:
            coded = merges.coded[path[at]] + coded
            at -= len(path[at])
        encoded[word], above = coded, word
    return encoded


def _shared_letters(a: str, b: str) -> int:
    count = 0
    for x, y in zip(a, b):
        if x != y:
            break
        count += 1
    return count


def _last_token(word: str, end: int, suffix: str, path: list[str | None], merges: Merges) -> str:
    """The token that ends the encoding of the first ``end`` letters of ``word`` and ``suffix``.

    It is the one that can follow the encoding of the letters before it. Prefixes that this
    needs are settled first, the shortest ones at the bottom of the stack.
    """
    todo = [(end, suffix, max(0, end - merges.longest))]
    while True:
        end, suffix, start = todo.pop()
        for start in range(start, end):
            token = word[start:end] + suffix
            if token in merges.coded and merges.whole(token):
                before = path[start]
                if before is None:
                    todo += [(end, suffix, start), (start, "", max(0, start - merges.longest))]
                    break
                if not before or merges.fits(before, token):
                    if not todo:
                        return token
                    path[end] = token
                    break
        else:
            raise ValueError(f"the vocabulary has no token for {word[end - 1]!r}")


class TextCoder:
    """Encodes texts, each distinct piece between white space once, and decodes them."""

    def __init__(self, vocabulary: str):
        spec = json.loads(vocabulary)
        library = Tokenizer.from_str(vocabulary)
        self._normal, self._cut = library.normalizer, library.pre_tokenizer
        self._merges = Merges(spec["model"])
        self._special = {t["content"]: coded_id(t["id"]) for t in spec["added_tokens"]}
        self._split = re.compile("(" + "|".join(map(re.escape, self._special)) + ")" if self._special else "(?!)()")
        self._known: dict[bytes, bytes] = {}
        self._tokens = {i: t for t, i in spec["model"]["vocab"].items()} | {t["id"]: t["content"] for t in spec["added_tokens"]}

    def encode(self, texts: Iterable[str | None]) -> Iterator[bytes]:
        """The token ids of each text, a few texts at a time."""
        for part in batched(texts, TEXTS_AT_ONCE):
            chunks = [text.encode().split() if text else [] for text in part]
            self._learn(set(chain.from_iterable(chunks)).difference(self._known))
            for of_text in chunks:
                yield b"".join(map(self._known.__getitem__, of_text))
            if len(self._known) > REMEMBERED_CHUNKS:
                self._known = {}

    def decode(self, token_ids: bytes | None) -> str:
        return " ".join(map(self._tokens.__getitem__, memoryview(token_ids or b"").cast("I")))

    def _words(self, chunk: bytes) -> list[str | bytes]:
        """The words of a chunk, and the ids of special tokens."""
        out: list[str | bytes] = []
        for piece in self._split.split(chunk.decode()):
            if piece in self._special:
                out.append(self._special[piece])
            elif piece:
                out += [word for word, _ in self._cut.pre_tokenize_str(self._normal.normalize_str(piece))]
        return out

    def _learn(self, chunks: set[bytes]) -> None:
        cut = {chunk: self._words(chunk) for chunk in chunks}
        coded = encode_words(sorted({w for words in cut.values() for w in words if isinstance(w, str)}), self._merges)
        for chunk, words in cut.items():
            self._known[chunk] = b"".join([coded.get(w, w) for w in words])


def encode_texts(docs: DataFrame, vocabulary_path: str) -> DataFrame:
    """Add ``token_ids``, the ids of each text as little-endian 32-bit integers, ``n_tokens`` and ``decoded``.

    ``vocabulary_path`` is a ``tokenizers`` file of a byte-level BPE model that drops white
    space. It is read once, on the driver, and sent with the job. No start or end marks are
    added; their names within a text become their ids, as in the library. ``decoded`` is
    made from the ids alone: the tokens joined by spaces, word-end marks included, which is
    what the library gives for a file without a decoder. A NULL or empty text has no
    tokens. Columns of these names are replaced, others pass through.
    """
    with open(vocabulary_path, encoding="utf-8") as file:
        vocabulary = file.read()

    @F.pandas_udf("struct<token_ids:binary,decoded:string>")
    def encode(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        coder = TextCoder(vocabulary)
        for texts in batches:
            ids = list(coder.encode(texts))
            yield pd.DataFrame({"token_ids": ids, "decoded": [coder.decode(i) for i in ids]})

    coded = docs.withColumn("decoded", encode("text"))
    coded = coded.withColumns({name: F.col(f"decoded.{name}") for name in ("token_ids", "decoded")})
    return coded.withColumn("n_tokens", (F.octet_length("token_ids") / 4).cast("long"))
