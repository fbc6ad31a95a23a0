"""Link near-duplicate texts by the Jaccard similarity of their word n-grams.

Texts are the rows of a sparse matrix with a column per n-gram; the overlap of two texts
is an entry of the matrix times its transpose. Only entries that can reach the threshold
are computed. Two rows of known sizes that reach it differ in at most d columns, so of
more than d blocks of columns at least one is the same in both. Rows meet where a whole
block agrees, which passages shared by unrelated texts do not bring about.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.components import connected_components
from pricewise.llm.hashing import SubstringHasher, mixed
from pricewise.llm.text import ASCII_LOWER
from pricewise.sources.checkpoints import checkpoint_root, shuffles_released

BROADCAST_ROWS = 1_000_000
SKETCH_BITS = 512
# Kept in a plain dictionary, which reaches executors without the package being installed.
_classes: dict[int, np.ndarray] = {}
_LOWER = bytes(range(256)).translate(bytes(ASCII_LOWER.get(i, i) for i in range(256)))


def shingles(text: str | None, size: int) -> np.ndarray:
    """Sorted hashes of the distinct ``size``-word shingles, A-Z lower-cased.

    A shorter text is one shingle; a text without words has none.
    """
    words = text.encode("utf-8", "surrogatepass").translate(_LOWER).split() if text else []
    if not words:
        return np.zeros(0, np.uint64)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    starts = np.concatenate([[0], ends[:-1]])
    last = ends[size - 1:] if len(words) >= size else ends[-1:]
    return np.unique(SubstringHasher(b" ".join(words) + b" ").hashes(starts[: len(last)], last))


def size_classes(percent: int, largest: int = 1 << 34) -> np.ndarray:
    """First size of each class; sizes that can link lie in the same class or neighbouring ones."""
    if percent not in _classes:
        bounds = [1]
        while bounds[-1] < largest:
            bounds.append((bounds[-1] * 100) // percent + 1)
        _classes[percent] = np.array(bounds)
    return _classes[percent]


def block_keys(grams: np.ndarray, percent: int) -> np.ndarray:
    """Hashes of the row's column blocks; two rows that link share at least one.

    A row is cut for its own size class and the next. Blocks without n-grams say little:
    with some spare blocks beyond those needed, rows with no more empty blocks than that
    agree in a filled one as well, and only the others give keys for empty blocks. Larger
    rows have more empty blocks, so the spare ones are a share of all.
    """
    bounds = size_classes(percent)
    own = int(np.searchsorted(bounds, len(grams), side="right")) - 1
    values = mixed(grams + np.uint64(1))
    keys = []
    for group in (own, own + 1):
        largest_sum = int(bounds[group] + bounds[group + 1]) - 2
        may_differ = largest_sum * (100 - percent) // (100 + percent)
        spare = 2 + may_differ // 10
        blocks = may_differ + 1 + spare
        block = (grams % np.uint64(blocks)).astype(np.int64)
        order = np.argsort(block, kind="stable")
        first = np.flatnonzero(np.diff(block[order], prepend=-1))
        filled = block[order][first]
        sums = np.add.reduceat(values[order], first)
        if blocks - len(filled) > spare:
            sums = np.concatenate([sums, np.zeros(blocks - len(filled), np.uint64)])
            filled = np.concatenate([filled, np.setdiff1d(np.arange(blocks), filled)])
        keys.append(mixed(sums ^ mixed(filled.astype(np.uint64) + np.uint64(group << 40))))
    return np.concatenate(keys)


def parities(grams: np.ndarray) -> np.ndarray:
    """Whether each of ``SKETCH_BITS`` groups of columns holds an odd number of n-grams, as 64-bit words.

    Sketches differ in no more bits than the rows differ in columns.
    """
    odd = np.bincount((grams >> np.uint64(40)).astype(np.int64) % SKETCH_BITS, minlength=SKETCH_BITS) % 2
    return np.packbits(odd.astype(np.uint8)).view(np.int64)


def may_link(left: str, right: str, percent: int) -> Column:
    """Whether the sizes and sketches of two rows, structs (n, bits), allow a link."""
    apart = " + ".join(f"bit_count({left}.bits[{i}] ^ {right}.bits[{i}])" for i in range(SKETCH_BITS // 64))
    return F.expr(
        f"100 * least({left}.n, {right}.n) >= {percent} * greatest({left}.n, {right}.n)"
        f" AND {100 + percent} * ({apart}) <= {100 - percent} * ({left}.n + {right}.n)"
    )


def _fingerprint(grams: np.ndarray) -> int:
    """One number for a set of n-grams; equal sets share it."""
    total = mixed(grams).sum(dtype=np.uint64) + np.uint64(len(grams))
    return int(mixed(np.array([total], np.uint64)).view(np.int64)[0])


def _text_key() -> Column:
    return F.xxhash64("doc_id", "text").alias("text_key")


def _rows(docs: DataFrame, size: int) -> DataFrame:
    """(doc_id, text_key, n_shingles, row, bits): ``row`` fingerprints the n-grams, NULL without any."""

    @F.pandas_udf("struct<n:long,row:long,bits:array<long>>")
    def describe(texts: pd.Series) -> pd.DataFrame:
        grams = [shingles(text, size) for text in texts]
        rows = pd.array([_fingerprint(g) if len(g) else None for g in grams], dtype="Int64")
        return pd.DataFrame({"n": [len(g) for g in grams], "row": rows, "bits": [parities(g) for g in grams]})

    return docs.select("doc_id", _text_key(), describe("text").alias("d")).select(
        "doc_id", "text_key", F.col("d.n").alias("n_shingles"), F.col("d.row").alias("row"), "d.bits"
    )


def _blocks(docs: DataFrame, size: int, percent: int) -> DataFrame:
    """(key, row) for every column block of every row; copies within a batch give them once."""

    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            seen: dict[int, np.ndarray] = {}
            for text in batch["text"]:
                grams = shingles(text, size)
                if len(grams) and (row := _fingerprint(grams)) not in seen:
                    seen[row] = block_keys(grams, percent)
            if seen:
                rows = np.fromiter(seen, np.int64, len(seen))
                yield pd.DataFrame({
                    "key": np.concatenate(list(seen.values())).view(np.int64),
                    "row": np.repeat(rows, [len(keys) for keys in seen.values()]),
                })

    return docs.select("text").mapInPandas(cut, "key long, row long")


def _linked(docs: DataFrame, rows: DataFrame, pairs: DataFrame, size: int, percent: int) -> DataFrame:
    """The ``pairs`` (a, b) of rows whose overlap reaches the threshold.

    Texts travel rather than their n-grams, which are larger and can't be compressed.
    """
    wanted = pairs.select(F.col("a").alias("row")).unionByName(pairs.select(F.col("b").alias("row"))).distinct()
    chosen = rows.join(wanted, "row").groupBy("row").agg(F.min("text_key").alias("text_key")).checkpoint()
    if chosen.count() <= BROADCAST_ROWS:
        chosen = F.broadcast(chosen)

    @F.pandas_udf("boolean")
    def links(left: pd.Series, right: pd.Series) -> pd.Series:
        out = []
        for a, b in zip(left, right):
            x, y = shingles(a, size), shingles(b, size)
            overlap = len(np.intersect1d(x, y, assume_unique=True))
            out.append(100 * overlap >= percent * (len(x) + len(y) - overlap))
        return pd.Series(out, dtype=bool)

    texts = docs.select(_text_key(), "text").join(chosen, "text_key").select("row", "text").dropDuplicates(["row"])
    left = texts.select(F.col("row").alias("a"), F.col("text").alias("left"))
    right = texts.select(F.col("row").alias("b"), F.col("text").alias("right"))
    return pairs.join(left, "a").join(right, "b").where(links("left", "right")).select("a", "b")


def link_near_duplicates(docs: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """(doc_id, n_shingles, component_id): groups of documents linked by similar texts.

    Two documents link when their shingle sets overlap in at least ``percent`` of their
    union; ``component_id`` is the smallest doc_id that links reach. Documents without
    words link with nothing. Rows of equal doc_id count as one document with several texts.

    Copies share a row of the matrix. Each row is first compared with one other: of the
    rows that agree with most others in one of its blocks, the one found in most of its
    blocks. That brings most groups of near copies together. Rows that share a block but
    are still apart are compared if their sizes and sketches allow a link, so none is lost.
    """
    checkpoint_root(docs.sparkSession)
    with shuffles_released(docs.sparkSession):
        return _linked_groups(docs, size, percent)


def _linked_groups(docs: DataFrame, size: int, percent: int) -> DataFrame:
    rows = _rows(docs, size).checkpoint()
    by_key = _blocks(docs, size, percent).selectExpr(
        "key", "row", "count(*) OVER (PARTITION BY key) AS members",
        "min(row) OVER (PARTITION BY key) < max(row) OVER (PARTITION BY key) AS several",
    )
    shared = by_key.where("several").select("key", "row", "members").distinct().checkpoint()
    central = shared.groupBy("row").agg(F.sum("members").alias("weight"))
    shared = shared.join(central, "row").selectExpr(
        "key", "row", "max(struct(weight, row)) OVER (PARTITION BY key).row AS first"
    ).checkpoint()

    sketches = rows.where("row IS NOT NULL").select("row", F.struct(F.col("n_shingles").alias("n"), "bits").alias("sketch"))
    sketches = sketches.dropDuplicates(["row"]).checkpoint()
    nearest = (
        shared.where("row != first").groupBy("row", "first").agg(F.count("*").alias("agreeing"))
        .groupBy(F.col("row").alias("b")).agg(F.max(F.struct("agreeing", "first")).alias("best"))
    )
    stars = (
        nearest.select(F.col("best.first").alias("a"), "b")
        .join(sketches.toDF("a", "left"), "a").join(sketches.toDF("b", "right"), "b")
        .where(may_link("left", "right", percent)).select("a", "b").checkpoint()
    )
    links = _linked(docs, rows, stars, size, percent).checkpoint()

    found = connected_components(links)
    placed = shared.join(found, shared["row"] == found["node"], "left").select(
        "key", "row", "first", F.coalesce("component", "row").alias("component")
    )
    firsts = placed.where("row = first").select("key", F.col("component").alias("main"))
    contested = placed.join(firsts, "key").where("component != main").select("key", "main").distinct()
    placed = placed.join(contested, "key").join(sketches, "row").checkpoint()
    apart = placed.where("component != main").select("key", "row", "component", F.col("sketch").alias("left"))
    others = placed.select("key", "main", F.col("row").alias("b"), F.col("component").alias("other"), F.col("sketch").alias("right"))
    met = apart.join(
        others.withColumnRenamed("key", "same"),
        F.expr("key = same AND component != other AND (other = main OR row < b)") & may_link("left", "right", percent),
    )
    rest = met.select(F.least("row", "b").alias("a"), F.greatest("row", "b").alias("b")).distinct().checkpoint()
    links = links.unionByName(_linked(docs, rows, rest, size, percent))

    found = connected_components(links)
    member = rows.join(found, rows["row"] == found["node"], "left").select(
        "doc_id", "n_shingles", F.coalesce("component", "row").alias("component")
    )
    smallest = member.groupBy(F.col("component").alias("id")).agg(F.min("doc_id").alias("smallest"))
    return member.join(smallest, F.col("component") == F.col("id"), "left").select(
        "doc_id", "n_shingles",
        F.when(F.col("component").isNull(), F.col("doc_id")).otherwise(F.col("smallest")).alias("component_id"),
    )
