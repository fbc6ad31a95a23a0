"""Remove every long passage that occurs more than once in a corpus.

A passage is a string of ``length`` bytes; each byte that a repeated passage covers goes.
Comparing all passages would mean sorting the suffixes of the whole corpus, so the text
is first cut into regions: runs of neighbouring passages whose smallest k-gram hash, the
anchor, is the same. Equal passages have equal anchors. Anchors that occur once are done
with after one count, and so are regions that recur as a whole. What is left, distinct
regions that share an anchor, is settled byte by byte: the Burrows-Wheeler orders of the
regions are merged by refining their interleave.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pricewise.llm.hashing import SubstringHasher
from pricewise.llm.text import keeps_columns
from pricewise.sources.checkpoints import checkpoint_root, shuffles_released

ANCHOR = 48
MERGE_BYTES = 4_000_000
MERGE_REGIONS = 50_000
BROADCAST_ROWS = 1_000_000


def _encoded(text: str | None) -> bytes:
    return text.encode("utf-8", "surrogatepass") if text else b""


def regions_of(data: bytes, length: int) -> tuple[np.ndarray, ...]:
    """(first, last, anchor, region, folded) for each run of passages with one anchor.

    ``first`` and ``last`` are passage starts, ``region`` hashes all bytes the run covers,
    and ``folded`` tells that the anchor recurs inside, so the run may repeat itself.
    """
    width = min(ANCHOR, length)
    hasher = SubstringHasher(data)
    grams = hasher.windows(width)
    smallest, span, wanted = grams, 1, length - width + 1
    while 2 * span <= wanted:
        smallest = np.minimum(smallest[:-span], smallest[span:])
        span *= 2
    if span < wanted:
        smallest = np.minimum(smallest[: len(grams) - wanted + 1], smallest[wanted - span:])
    first = np.flatnonzero(np.concatenate([[True], smallest[1:] != smallest[:-1]]))
    last = np.concatenate([first[1:], [len(smallest)]]) - 1
    anchor = smallest[first]
    folded = np.array([
        np.count_nonzero(grams[a:b] == x) > 1 for a, b, x in zip(first, last + wanted, anchor)
    ])
    return first, last, anchor, hasher.hashes(first, last + length), folded


def repeated_passages(regions: list[bytes], length: int) -> tuple[np.ndarray, np.ndarray]:
    """(region, start) of every passage that occurs twice or more in ``regions``.

    Merges the Burrows-Wheeler orders of the regions, read backwards, without sorting
    suffixes. The interleave begins as plain concatenation, one block. Each round moves
    every entry up to eight bytes to the left. Blocks whose entries agree on these bytes
    stay as they are; the others are put in order by them and split. A block of one entry
    has no equal and leaves. The blocks left when ``length`` bytes are read are the
    repeated passages.
    """
    sizes = np.array([len(r) for r in regions])
    offsets = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    data = np.frombuffer(b"".join(regions) + bytes(7), np.uint8)
    words = np.zeros(len(data) - 7, np.uint64)
    for i in range(8):
        words |= data[i:len(words) + i].astype(np.uint64) << np.uint64(8 * i)
    at = np.repeat(offsets - np.cumsum(counts) + counts, counts) + np.arange(counts.sum()) + length
    block = np.zeros(len(at), np.int64)
    for read in range(0, length, 8):
        step = min(8, length - read)
        at = at - step
        symbol = words[at] << np.uint64(64 - 8 * step)
        uneven = np.zeros(block[-1] + 1 if len(block) else 0, bool)
        uneven[block[1:][(symbol[1:] != symbol[:-1]) & (block[1:] == block[:-1])]] = True
        mixed = np.flatnonzero(uneven[block])
        order = mixed[np.lexsort((symbol[mixed], block[mixed]))]
        at[mixed], symbol[mixed] = at[order], symbol[order]
        new = np.ones(len(at) + 1, bool)
        new[1:-1] = (symbol[1:] != symbol[:-1]) | (block[1:] != block[:-1])
        shared = ~(new[:-1] & new[1:])
        at, block = at[shared], np.cumsum(new[:-1])[shared]
    region = np.searchsorted(offsets, at, side="right") - 1
    return region, at - offsets[region]


def joined_starts(region: np.ndarray, start: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(region, first, last) of the stretches of neighbouring ``start`` values in each region."""
    order = np.lexsort((start, region))
    region, start = region[order], start[order]
    new = np.ones(len(start) + 1, bool)
    new[1:-1] = (region[1:] != region[:-1]) | (start[1:] != start[:-1] + 1)
    return region[new[:-1]], start[new[:-1]], start[new[1:]]


def _runs(docs: DataFrame, length: int) -> DataFrame:
    def cut(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for part in range(0, len(batch), 500):
                rows = [
                    (doc, regions_of(data, length))
                    for doc, text in zip(batch["doc"][part:part + 500], batch["text"][part:part + 500])
                    if len(data := _encoded(text)) >= length
                ]
                if rows:
                    first, last, anchor, region, folded = map(np.concatenate, zip(*(r for _, r in rows)))
                    yield pd.DataFrame({
                        "doc": np.repeat([doc for doc, _ in rows], [len(r[0]) for _, r in rows]),
                        "first": first, "last": last, "anchor": anchor.view(np.int64),
                        "region": region.view(np.int64), "folded": folded,
                    })

    return docs.select("doc", "text").mapInPandas(
        cut, "doc long, first int, last int, anchor long, region long, folded boolean"
    )


def _merged(strings: DataFrame, length: int) -> DataFrame:
    """(doc, first, last) of runs of repeated passages among ``strings`` (anchor, doc, first, bytes).

    Regions of one anchor stand together in a partition and are merged in batches that
    never part an anchor.
    """

    def settle(rows: list[pd.DataFrame]) -> pd.DataFrame:
        batch = pd.concat(rows, ignore_index=True)
        region, first, last = joined_starts(*repeated_passages(batch["bytes"].tolist(), length))
        offset = batch["first"].to_numpy()[region]
        return pd.DataFrame({"doc": batch["doc"].to_numpy()[region], "first": offset + first, "last": offset + last})

    def merge(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for batch in batches:
            begins = np.flatnonzero(batch["anchor"].diff().fillna(1).to_numpy())
            for begin, end in zip(begins, [*begins[1:], len(batch)]):
                group = batch.iloc[begin:end]
                if size >= MERGE_BYTES and held[-1]["anchor"].iat[-1] != group["anchor"].iat[0]:
                    yield settle(held)
                    held, size = [], 0
                held.append(group)
                size += int(group["bytes"].map(len).sum())
        if held:
            yield settle(held)

    return strings.repartition("anchor").sortWithinPartitions("anchor").mapInPandas(
        merge, "doc long, first int, last int"
    )


def _counted(strings: DataFrame, length: int) -> DataFrame:
    """As ``_merged``, for anchors with too many regions for one task: counts passage hashes."""

    def hashes(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for doc, first, data in zip(batch["doc"], batch["first"], batch["bytes"]):
                found = SubstringHasher(data).windows(length)
                yield pd.DataFrame({"hash": found.view(np.int64), "doc": doc, "first": first + np.arange(len(found))})

    passages = strings.mapInPandas(hashes, "hash long, doc long, first int")
    repeated = passages.groupBy("hash").agg(F.count("*").alias("n")).where("n > 1").select("hash")
    return passages.join(repeated, "hash").select("doc", "first", F.col("first").alias("last"))


@keeps_columns("doc", "spans", "removal")
def remove_repeated_passages(docs: DataFrame, length: int = 200) -> DataFrame:
    """Add ``kept`` (binary), ``n_bytes``, ``n_removed`` and ``n_spans`` to every document.

    Texts count as UTF-8 bytes, NULL as empty. A byte goes if a string of ``length`` bytes
    that also starts anywhere else, in the same text or another, covers it; all copies go,
    judged on the input. ``n_spans`` counts maximal removed runs. ``kept`` may end inside a
    character where copies differ in its last byte. Repeated rows count as copies.
    Columns of these names are replaced, others pass through.
    """
    checkpoint_root(docs.sparkSession)
    with shuffles_released(docs.sparkSession):
        return _without_repeats(docs, length)


def _without_repeats(docs: DataFrame, length: int) -> DataFrame:
    keyed = docs.withColumn("doc", F.xxhash64("doc_id", "text"))
    runs = _runs(keyed, length).checkpoint()
    anchors = runs.groupBy("anchor").agg(F.count("*").alias("n"), F.max("folded").alias("folds"))
    shared = runs.join(anchors.where("n > 1 OR folds").select("anchor"), "anchor").checkpoint()

    regions = shared.groupBy("anchor", "region").agg(
        F.count("*").alias("copies"), F.max("folded").alias("folded"),
        F.min(F.struct("doc", "first", "last")).alias("at"),
    )
    whole = shared.join(regions.where("copies > 1").select("anchor", "region"), ["anchor", "region"])
    variants = regions.groupBy("anchor").agg(F.count("*").alias("variants"), F.max("folded").alias("folds"))
    unclear = regions.join(variants.where("variants > 1 OR folds"), "anchor").where("variants > 1 OR copies = 1")
    places = unclear.groupBy(F.col("at.doc").alias("doc")).agg(
        F.collect_list(F.struct("anchor", "variants", F.col("at.first").alias("first"), F.col("at.last").alias("last")))
        .alias("places")
    ).checkpoint()
    if places.count() <= BROADCAST_ROWS:
        places = F.broadcast(places)

    @F.pandas_udf("array<binary>")
    def cut(texts: pd.Series, wanted: pd.Series) -> pd.Series:
        return pd.Series([
            [data[p["first"]:p["last"] + length] for p in each]
            for data, each in zip(map(_encoded, texts), wanted)
        ], dtype=object)

    strings = (
        keyed.select("doc", "text").join(places, "doc").dropDuplicates(["doc"])
        .select("doc", F.explode(F.arrays_zip("places", cut("text", "places").alias("bytes"))).alias("s"))
        .select("doc", "s.places.anchor", "s.places.variants", "s.places.first", F.col("s.bytes").alias("bytes"))
        .checkpoint()
    )
    spans = (
        whole.select("doc", "first", "last")
        .unionByName(_merged(strings.where(F.col("variants") <= MERGE_REGIONS), length))
        .unionByName(_counted(strings.where(F.col("variants") > MERGE_REGIONS), length))
        .groupBy("doc").agg(F.collect_set(F.struct("first", "last")).alias("spans"))
    )

    @F.pandas_udf("struct<kept:binary,n_bytes:long,n_removed:long,n_spans:long>")
    def remove(texts: pd.Series, found: pd.Series) -> pd.DataFrame:
        rows = []
        for data, each in zip(map(_encoded, texts), found):
            if each is None or not len(each):
                rows.append((data, len(data), 0, 0))
                continue
            steps = np.zeros(len(data) + 1, np.int64)
            np.add.at(steps, [s["first"] for s in each], 1)
            np.add.at(steps, [s["last"] + length for s in each], -1)
            gone = np.cumsum(steps[:-1]) > 0
            kept = np.frombuffer(data, np.uint8)[~gone].tobytes()
            rows.append((kept, len(data), int(gone.sum()), int(np.count_nonzero(np.diff(gone, prepend=False) & gone))))
        return pd.DataFrame(rows, columns=["kept", "n_bytes", "n_removed", "n_spans"])

    added = ["kept", "n_bytes", "n_removed", "n_spans"]
    out = keyed.join(spans, "doc", "left").withColumn("removal", remove("text", "spans"))
    return out.select(*[c for c in docs.columns if c not in added], *[f"removal.{c}" for c in added])
