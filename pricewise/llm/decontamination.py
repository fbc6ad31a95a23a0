"""Find benchmark items in training documents with a BM25 index of the items.

The items are indexed, and every passage of every document is a query. Scores are shares
of an item's own score, so one threshold serves long and short items. Upper bounds per
term and per block of items (block-max WAND) rule out almost all passages and items
before a score is summed. What passes is verified by word n-grams.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.sources.checkpoints import checkpoint_root

TOKEN = re.compile(r"\w+")
MATCH = "array<struct<item_id:long,score:double,question_overlap:double,answer_overlap:double>>"


def tokens(text: str | None) -> list[str]:
    return TOKEN.findall(text.lower()) if text else []


def ngrams(words: list[str], size: int) -> set[tuple[str, ...]]:
    """Distinct ``size``-word sequences; a shorter text is one sequence."""
    if len(words) <= size:
        return {tuple(words)} if words else set()
    return set(zip(*(words[i:] for i in range(size))))


def _grouped(keys: np.ndarray, size: int) -> np.ndarray:
    """Where each key's entries start, for entries ordered by key."""
    return np.searchsorted(keys, np.arange(size + 1))


def _entries(ptr: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Positions of all entries of ``keys``."""
    counts = ptr[keys + 1] - ptr[keys]
    return np.repeat(ptr[keys + 1] - np.cumsum(counts), counts) + np.arange(counts.sum())


@dataclass(frozen=True)
class BenchmarkCounts:
    """What the weights of terms rest on: all items with words, and the items that hold each term."""

    items: int
    mean_length: float
    longest: int
    holders: dict[str, int]


class ItemIndex:
    """Inverted index of benchmark items: term -> (item, impact), with maxima per block of items.

    An index of a part of the benchmark takes the ``counts`` of the whole.
    """

    def __init__(self, items: list[tuple[int, str]], threshold: float, ngram: int, overlap: float,
                 counts: BenchmarkCounts | None = None, block: int = 32, k1: float = 1.2, b: float = 0.75):
        self.threshold, self.ngram, self.overlap, self.block = threshold, ngram, overlap, block
        words = [tokens(text) for _, text in items]
        kept = sorted((i for i, w in enumerate(words) if w), key=lambda i: (len(words[i]), items[i][0]))
        words = [words[i] for i in kept]  # by length, so that the items of a block have like impacts
        self.ids = [items[i][0] for i in kept]
        self.parts = [self._question_and_answer(items[i][1]) for i in kept]
        self.terms = {t: n for n, t in enumerate(sorted({t for w in words for t in w}))}
        lengths = np.array([len(w) for w in words], dtype=float)
        if counts is None:
            holders = Counter(t for w in words for t in set(w))
            counts = BenchmarkCounts(len(words), float(lengths.mean()) if words else 1.0, int(lengths.max(initial=1)), holders)
        self.passage = 2 * counts.longest

        rows = [(self.terms[t], i, tf) for i, w in enumerate(words) for t, tf in Counter(w).items()]
        term, item, tf = np.array(sorted(rows), dtype=np.int64).reshape(-1, 3).T
        df = np.array([counts.holders[t] for t in self.terms], dtype=float)
        idf = np.log1p((counts.items - df + 0.5) / (df + 0.5))
        norm = k1 * (1 - b + b * lengths / counts.mean_length)
        impact = idf[term] * tf * (k1 + 1) / (tf + norm[item])
        impact /= np.bincount(item, impact, minlength=len(words))[item]
        self.item, self.impact, self.ptr = item, impact, _grouped(term, len(self.terms))

        first = np.flatnonzero((np.diff(term, prepend=-1) != 0) | (np.diff(item // block, prepend=-1) != 0))
        self.block_of = item[first] // block
        self.block_max = np.maximum.reduceat(impact, first) if len(first) else impact
        self.block_ptr = _grouped(term[first], len(self.terms))
        # The last entry stands for words that no item has.
        self.term_max = np.zeros(len(self.terms) + 1)
        np.maximum.at(self.term_max, term, impact)

    def _question_and_answer(self, text: str) -> tuple[set, set]:
        """N-grams of an item's last line, its answer, and of what stands before it."""
        question, _, answer = text.strip().rpartition("\n")
        return ngrams(tokens(question or answer), self.ngram), ngrams(tokens(answer if question else ""), self.ngram)

    def search(self, text: str | None) -> list[dict]:
        """Items found in ``text``, each with its best passage's score and overlaps."""
        words = tokens(text)
        if not words or not self.ids:
            return []
        unknown = len(self.terms)
        ids = np.fromiter((self.terms.get(w, unknown) for w in words), np.int64, len(words))
        bound = np.concatenate([[0.0], np.cumsum(self.term_max[ids])])
        starts = np.arange(0, max(1, len(words) - self.passage // 2), self.passage // 2)
        ends = np.minimum(starts + self.passage, len(words))
        found: dict[int, dict] = {}
        for start, end in zip(starts, ends):
            if bound[end] - bound[start] >= self.threshold:
                self._search_passage(words[start:end], ids[start:end], found)
        return list(found.values())

    def _search_passage(self, words: list[str], ids: np.ndarray, found: dict[int, dict]) -> None:
        query = np.unique(ids)
        query = query[query < len(self.terms)]
        if self.term_max[query].sum() < self.threshold:
            return
        at = _entries(self.block_ptr, query)
        bounds = np.bincount(self.block_of[at], self.block_max[at], minlength=len(self.ids) // self.block + 1)
        if bounds.max() < self.threshold:
            return
        at = _entries(self.ptr, query)
        at = at[bounds[self.item[at] // self.block] >= self.threshold]
        scores = np.bincount(self.item[at], self.impact[at], minlength=len(self.ids))
        hits = np.flatnonzero(scores >= self.threshold)
        passage = ngrams(words, self.ngram) if len(hits) else set()
        for i in hits:
            shares = [self._share(part, words, passage) for part in self.parts[i]]
            if min(shares) >= self.overlap and (i not in found or scores[i] > found[i]["score"]):
                found[i] = {"item_id": self.ids[i], "score": float(min(scores[i], 1.0)),
                            "question_overlap": shares[0], "answer_overlap": shares[1]}

    def _share(self, part: set[tuple[str, ...]], words: list[str], passage: set[tuple[str, ...]]) -> float:
        """Share of a part's n-grams in the passage; 1 for an empty part."""
        if len(part) == 1 and len(only := next(iter(part))) < self.ngram:
            return float(f" {' '.join(only)} " in f" {' '.join(words)} ")
        return len(part & passage) / len(part) if part else 1.0


def find_benchmark_items(
    docs: DataFrame, benchmark: DataFrame, threshold: float = 0.6, ngram: int = 5, overlap: float = 0.8,
    items_per_index: int = 20_000,
) -> DataFrame:
    """(doc_id, item_id, score, question_overlap, answer_overlap) for each item a document holds.

    ``benchmark`` has item_id and text; the last line is the answer, the rest the question.
    A passage of twice the longest item's length starts every item length, so an item
    always lies whole in one. An item is reported where a passage reaches ``threshold`` of
    its BM25 score and holds ``overlap`` of the n-grams of both question and answer.

    Each pass over the documents carries an index of about ``items_per_index`` items;
    larger benchmarks take several, one after the other, with the same term weights.
    Documents and items without words match nothing.
    Repeated documents give repeated rows; so do repeated items.
    """
    items = benchmark.where("text IS NOT NULL").select(F.col("item_id").cast("long"), "text")
    passes = max(1, -(-items.count() // items_per_index))
    items = items.withColumn("part", F.pmod(F.xxhash64("item_id", "text"), F.lit(passes)))
    if passes > 1:
        checkpoint_root(docs.sparkSession)

        @F.pandas_udf("array<string>")
        def words_of(texts: pd.Series) -> pd.Series:
            return texts.map(tokens)

        words = items.select("part", words_of("text").alias("words")).where("size(words) > 0")
        total = words.agg(F.count("*"), F.avg(F.size("words")), F.max(F.size("words"))).first()
        terms = words.select("part", F.explode(F.array_distinct("words")).alias("term"))
        holders = terms.groupBy("term").agg(F.count("*").alias("n"), F.collect_set("part").alias("parts")).checkpoint()

    def counts(part: int) -> BenchmarkCounts | None:
        """Counts over all items, for the terms of one part."""
        if passes == 1 or not total[0]:
            return None
        return BenchmarkCounts(*total, dict(holders.where(F.array_contains("parts", part)).select("term", "n").collect()))

    def search(part: int) -> DataFrame:
        mine = items.where(F.col("part") == part).select("item_id", "text")
        index = ItemIndex([tuple(row) for row in mine.collect()], threshold, ngram, overlap, counts(part))

        @F.pandas_udf(MATCH)
        def find(batches: Iterator[pd.Series]) -> Iterator[pd.Series]:
            for texts in batches:
                yield pd.Series([index.search(text) for text in texts], dtype=object)

        found = docs.select("doc_id", F.explode(find("text")).alias("match")).select("doc_id", "match.*")
        return found.checkpoint() if passes > 1 else found

    return reduce(DataFrame.unionByName, [search(part) for part in range(passes)])
