"""Remove lines that many documents share, such as menus, notices and boilerplate."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import ascii_lower, keeps_columns, stripped


def _line_hash(line: Column, min_chars: int) -> Column:
    """128-bit hash of a line's key (stripped, A-Z lower-cased); NULL for keys under ``min_chars``."""
    key = ascii_lower(stripped(line))
    return F.when(F.length(key) >= min_chars, F.struct(F.xxhash64(key), F.xxhash64(F.lit(1), key)))


@keeps_columns("drop_id", "drop_hashes", "kept_lines")
def drop_common_lines(
    docs: DataFrame, min_docs: int = 10, min_chars: int = 1, copies_count: bool = True
) -> DataFrame:
    """Drop every line whose key occurs in at least ``min_docs`` documents, in all of them.

    Lines are exploded to one hash per distinct line and document, counted, and the
    hashes over the threshold are joined back to the documents that hold them; the
    remaining lines keep their order. Only hashes are counted and joined, and a line
    that sits in a large share of all documents is combined before the shuffle.

    ``text`` is replaced; ``n_lines`` (before dropping) and ``n_dropped`` are added,
    replacing columns of these names. A NULL or empty text is one empty line. Each row
    counts as a document, repeated rows included; without ``copies_count``, texts of the
    same lines count once, so that copies alone don't make their lines common. Other
    columns pass through.
    """
    lines = F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1)
    distinct_lines = F.array_distinct(F.transform(lines, lambda x: _line_hash(x, min_chars)))
    hashes = docs.select(F.col("doc_id").alias("id"), F.explode(distinct_lines).alias("h")).where("h IS NOT NULL")
    counted = hashes
    if not copies_count:
        texts = docs.select(distinct_lines.alias("lines")).distinct()
        counted = texts.select(F.explode("lines").alias("h")).where("h IS NOT NULL")
    common = counted.groupBy("h").agg(F.count("*").alias("docs")).where(F.col("docs") >= min_docs)
    drops = (
        hashes.join(common.select("h"), "h")
        .groupBy(F.col("id").alias("drop_id"))
        .agg(F.collect_set("h").alias("drop_hashes"))
    )
    kept = F.when(F.col("drop_hashes").isNull(), lines).otherwise(
        F.filter(lines, lambda x: ~F.coalesce(
            F.array_contains(F.col("drop_hashes"), _line_hash(x, min_chars)), F.lit(False)))
    )
    joined = docs.join(drops, docs["doc_id"].eqNullSafe(drops["drop_id"]), "left")
    return (
        joined.withColumns({"n_lines": F.size(lines).cast("long"), "kept_lines": kept})
        .withColumns({
            "n_dropped": F.col("n_lines") - F.size("kept_lines"),
            "text": F.array_join("kept_lines", "\n"),
        })
        .select(*[c for c in docs.columns if c not in ("n_lines", "n_dropped")], "n_lines", "n_dropped")
    )
