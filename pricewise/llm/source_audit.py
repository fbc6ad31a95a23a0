"""Compare the words that the sources of each language use.

A text is cut at white space into chunks, which repeat far more often than texts. Each
distinct chunk of the corpus is split into terms once; the terms are then joined back to
the counts of the chunk, so no text is tokenised twice.
"""

from __future__ import annotations

import re
import uuid
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from pricewise.llm.text import ASCII_LOWER
from pricewise.sources.checkpoints import checkpoint_root
from pricewise.sources.files import write_new_table

# Letters A-Z and a-z and everything beyond ASCII.
TERM = re.compile(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+")
# Stands for the documents of a chunk that too many have to list them.
MANY = -1
BLOCK_CELLS = 1_000_000


def count_chunks(docs: DataFrame, min_docs: int) -> DataFrame:
    """How often each chunk of the texts occurs, from (row, lang, source, text).

    Each Arrow batch gives a row per document for chunks that few of its documents have,
    and a row per source without ``doc`` for the others. ``docs`` is the number of
    documents that a row stands for.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if batch.num_rows:
                yield _count_batch(batch.sort_by([("lang", "ascending"), ("source", "ascending")]), min_docs)

    return docs.mapInArrow(count, "lang string, source string, chunk string, n long, docs long, doc long")


def _count_batch(batch: pa.RecordBatch, min_docs: int) -> pa.RecordBatch:
    """Chunk counts of texts that are sorted by language and source."""
    pieces = pc.ascii_split_whitespace(batch["text"])
    chunks = pieces.flatten().dictionary_encode()
    doc = np.repeat(np.arange(len(batch)), pc.list_value_length(pieces).to_numpy(zero_copy_only=False))
    places = np.sort(chunks.indices.to_numpy().astype(np.int64) * len(batch) + doc)
    first = _starts(places)
    code, doc = np.divmod(places[first], len(batch))
    times = np.diff(first, append=len(places))
    lang, source = (batch[c].dictionary_encode().indices.to_numpy()[doc].astype(np.int64) for c in ("lang", "source"))
    holders = np.diff(_starts(code, lang), append=len(code))
    rare = np.repeat(holders < min_docs, holders)
    at = _starts(code, lang, np.where(rare, doc, -1 - source))
    chosen = pa.array(doc[at])
    return pa.RecordBatch.from_pydict({
        "lang": batch["lang"].take(chosen),
        "source": batch["source"].take(chosen),
        "chunk": chunks.dictionary.take(pa.array(code[at])),
        "n": np.add.reduceat(times, at) if len(at) else times,
        "docs": np.diff(at, append=len(code)),
        "doc": pc.if_else(pa.array(rare[at]), batch["row"].take(chosen), pa.scalar(None, pa.int64())),
    })


def _starts(*keys: np.ndarray) -> np.ndarray:
    """Where a run of equal keys begins."""
    new = np.zeros(len(keys[0]), bool)
    new[:1] = True
    for key in keys:
        new[1:] |= key[1:] != key[:-1]
    return np.flatnonzero(new)


def split_chunks(chunks: DataFrame) -> DataFrame:
    """The rows of ``chunks``, sorted by chunk, with each of its terms instead of the chunk.

    Each distinct chunk is split once, or once per Arrow batch where its rows span several.
    Uses of a term that differ in nothing but their number are added up within a batch.
    """

    def split(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            chunk = batch["chunk"].dictionary_encode()
            terms = pa.array([_terms(c) for c in chunk.dictionary.to_pylist()], pa.list_(pa.string())).take(chunk.indices)
            rows = batch.take(pc.list_parent_indices(terms))
            uses = pa.table({"lang": rows["lang"], "term": terms.flatten(), **{c: rows[c] for c in ("source", "n", "doc")}})
            summed = uses.group_by(["lang", "term", "source", "doc"], use_threads=False).aggregate([("n", "sum")])
            yield from summed.rename_columns({"n_sum": "n"}).select(uses.column_names).to_batches()

    return chunks.mapInArrow(split, "lang string, term string, source string, n long, doc long")


def _terms(chunk: str) -> list[str]:
    return TERM.findall(chunk.translate(ASCII_LOWER))


def count_terms(chunks: DataFrame, min_docs: int) -> DataFrame:
    """(lang, term, source, total, n) of terms in at least ``min_docs`` documents of their language.

    The documents of a chunk differ from batch to batch, so their numbers add up. A term
    of a chunk in ``min_docs`` documents needs no closer look; only for terms of rarer
    chunks are the documents themselves told apart.
    """
    in_language = F.sum("docs").over(Window.partitionBy("chunk", "lang"))
    spread = chunks.repartition("chunk").withColumn("in_language", in_language)
    known = spread.withColumn("doc", F.when(F.col("in_language") < min_docs, F.col("doc")).otherwise(MANY))
    # All steps that follow work within a term, so one shuffle serves them.
    uses = split_chunks(known).repartition("lang", "term").groupBy("lang", "term", "source", "doc").agg(F.sum("n").alias("n"))
    of_term = Window.partitionBy("term", "lang")
    counted = uses.withColumns({
        "docs": F.sum(F.when(F.col("doc") == MANY, min_docs).otherwise(1)).over(of_term),
        "total": F.sum("n").over(of_term),
    })
    kept = counted.where(F.col("docs") >= min_docs)
    return kept.groupBy("lang", "term", "source", "total").agg(F.sum("n").alias("n"))


def shares(counts: np.ndarray, totals: np.ndarray, terms: int) -> np.ndarray:
    """1 + floor(10^9 * (count + 2) / (total + 2 * terms)), exact for totals up to 9 * 10^15.

    Long division, three digits at a time, keeps every step within 64 bits.
    """
    rest, whole = counts + 2, totals + 2 * terms
    share = np.zeros(np.broadcast_shapes(counts.shape, totals.shape), np.int64)
    for _ in range(3):
        digits, rest = np.divmod(rest * 1000, whole)
        share = share * 1000 + digits
    return share + 1


def divergence(p: np.ndarray, q: np.ndarray) -> np.ndarray:
    return (p - q) ** 2 // (p + q)


def compare_sources(kept: DataFrame, groups: pd.DataFrame, top: int) -> DataFrame:
    """Divergence of every pair of sources, and the most telling terms, block by block of terms.

    ``groups`` has lang, source and total for every source, and terms for its language.
    Each block adds a partial sum per pair and at most ``top`` terms per source.
    """
    languages = {lang: part.reset_index(drop=True) for lang, part in groups.groupby("lang")}

    def compare(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for lang, rows in batch.groupby("lang"):
                known = languages[lang]
                size = max(1, BLOCK_CELLS // len(known))
                for start in range(0, len(rows), size):
                    yield from _compare_block(lang, known, rows.iloc[start:start + size], top)

    return kept.mapInPandas(compare, "lang string, source string, part string, item string, value long")


def _compare_block(lang: str, known: pd.DataFrame, rows: pd.DataFrame, top: int) -> Iterator[pd.DataFrame]:
    names, totals, terms = known["source"].to_numpy(), known["total"].to_numpy(), int(known["terms"][0])
    place = pd.Series(np.arange(len(names)), names)
    counts = np.zeros((len(names), len(rows)), np.int64)
    column = np.repeat(np.arange(len(rows)), rows["counts"].map(len))
    counts[place[np.concatenate(rows["sources"].to_list())].to_numpy(), column] = np.concatenate(rows["counts"].to_list())
    p = shares(counts, totals[:, None], terms)
    q = shares(rows["total"].to_numpy(), np.array([totals.sum()]), terms)
    words = rows["term"].to_numpy()
    for i, source in enumerate(names):
        apart = divergence(p[i], p).sum(axis=1)
        others = np.arange(len(names)) != i
        yield pd.DataFrame({"lang": lang, "source": source, "part": "pair", "item": names[others], "value": apart[others]})
        typical = np.flatnonzero((counts[i] > 0) & (p[i] > q))
        value = divergence(p[i, typical], q[typical])
        if len(value) > top:
            least = np.partition(value, -top)[-top]
            typical, value = typical[value >= least], value[value >= least]
        yield pd.DataFrame({"lang": lang, "source": source, "part": "term", "item": words[typical], "value": value})


def audit_sources(docs: DataFrame, min_docs: int = 10, top: int = 10) -> DataFrame:
    """(lang, source, part, item, value, rank): how far sources of a language lie apart, and by which terms.

    Terms are runs of letters, A-Z lower-cased, in at least ``min_docs`` documents of the
    language. A term's share of a source is smoothed and held as an integer, so results
    are exact. Part ``pair`` ranks all other sources of the language by their divergence;
    part ``term`` gives the ``top`` terms that a source uses more than its language.
    Every row counts as a document; NULL text, lang and source are read as empty. A
    language without terms has pairs of value 0. An empty table gives no rows.

    One row per source passes through the driver; the result has one for each pair of them.
    """
    spark = docs.sparkSession
    folder = f"{checkpoint_root(spark)}/source_audit/{uuid.uuid4().hex}"
    texts = docs.select(*[F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in ("lang", "source", "text")])
    numbered = texts.withColumn("row", F.monotonically_increasing_id())
    uses = write_new_table(count_terms(count_chunks(numbered, min_docs), min_docs), f"{folder}/terms")
    totals = uses.groupBy("lang", "source").agg(F.sum("n").alias("total"))
    kept = uses.groupBy("lang", "term", "total").agg(F.collect_list(F.struct("source", "n")).alias("c")).select(
        "lang", "term", "total", F.col("c.source").alias("sources"), F.col("c.n").alias("counts")
    )
    sizes = uses.groupBy("lang").agg(F.count_distinct("term").alias("terms"))
    groups = texts.select("lang", "source").distinct().join(totals, ["lang", "source"], "left").join(sizes, "lang", "left")
    groups = groups.fillna(0, ["total", "terms"])
    known = groups.toPandas().sort_values(["lang", "source"])

    found = compare_sources(kept, known, top)
    bare = groups.where("terms = 0")
    equal = bare.join(bare.select("lang", F.col("source").alias("item")), "lang").where("source != item").select(
        "lang", "source", F.lit("pair").alias("part"), "item", F.lit(0).cast("long").alias("value")
    )
    values = found.unionByName(equal).groupBy("lang", "source", "part", "item").agg(F.sum("value").alias("value"))
    order = Window.partitionBy("lang", "source", "part").orderBy(F.desc("value"), "item")
    ranked = values.withColumn("rank", F.row_number().over(order))
    return ranked.where((F.col("part") == "pair") | (F.col("rank") <= top))
