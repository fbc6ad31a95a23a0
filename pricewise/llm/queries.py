"""The corpus operators applied to whole tables of an input folder.

Each function takes a Spark session and the folder that holds ``documents.parquet``
(``pages.parquet`` for web pages) and returns one row per document, page or finding.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from pricewise.llm.decontamination import find_benchmark_items
from pricewise.llm.licences import find_licences
from pricewise.llm.line_dedup import drop_common_lines
from pricewise.llm.main_text import extract_main_text
from pricewise.llm.ngram_join import link_near_duplicates
from pricewise.llm.quality_model import fit_quality_model, score_quality
from pricewise.llm.quality_rules import apply_quality_rules
from pricewise.llm.secrets import find_secrets
from pricewise.llm.source_audit import audit_sources
from pricewise.llm.source_mixing import mix_sources, source_rates
from pricewise.llm.substring_dedup import remove_repeated_passages
from pricewise.llm.subwords import encode_texts
from pricewise.llm.text import read_text_table


def _span_list(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_scan(spark: SparkSession, root: str) -> DataFrame:
    """Credentials in every document: counts of the strong kinds, their digest, and all spans."""
    found = find_secrets(read_text_table(spark, root, "documents").select("doc_id", "text"))
    strong = F.filter("secrets", lambda s: s["kind"].isin("assign", "access", "hex"))

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("long")

    return found.select(
        "doc_id",
        count("assign").alias("n_assign"),
        count("access").alias("n_access"),
        count("hex").alias("n_hex"),
        F.sha2(_span_list(strong), 256).alias("base_sha256"),
        _span_list(F.col("secrets")).alias("spans"),
    )


def quality_rules(spark: SparkSession, root: str) -> DataFrame:
    """Text counts of every document and whether the quality rules keep it."""
    judged = apply_quality_rules(read_text_table(spark, root, "documents").select("doc_id", "text"))
    return judged.drop("text")


def licence_scan(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold known licence sentences, with the sentences and the licences they grant."""
    found = find_licences(read_text_table(spark, root, "documents").select("doc_id", "source", "text"))
    return found.drop("text").where(F.size("licence_sentences") > 0)


def main_text_of_pages(spark: SparkSession, root: str) -> DataFrame:
    """Main text of every web page."""
    return extract_main_text(read_text_table(spark, root, "pages")).select("page_id", "url", "text", "n_chars")


def common_line_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the lines that ten or more documents share, as counts and a digest."""
    kept = drop_common_lines(read_text_table(spark, root, "documents").select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))


def source_mixture(spark: SparkSession, root: str) -> DataFrame:
    """The documents repeated so that sources weigh the square root of their size, shuffled."""
    docs = read_text_table(spark, root, "documents")
    return mix_sources(docs, source_rates(docs))


def held_out(doc_id: Column) -> Column:
    """A fixed third of the documents, whose labels no model learns from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def quality_scores(spark: SparkSession, root: str) -> DataFrame:
    """Quality score of every document from a model that never saw the held-out labels."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    labels = read_text_table(spark, root, "labels")
    known = ~held_out(F.col("doc_id"))
    scored = score_quality(docs, fit_quality_model(docs.where(known), labels.where(known)))
    return scored.select(
        "doc_id",
        held_out(F.col("doc_id")).alias("held_out"),
        "score",
        (F.col("score") >= 0.5).cast("int").alias("predicted"),
    )


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """Group of near-duplicate texts each document belongs to, by shared four-word shingles."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    return link_near_duplicates(docs, size=4, percent=85)


def benchmark_leaks(spark: SparkSession, root: str) -> DataFrame:
    """Documents that hold the question and answer of a benchmark item."""
    docs = read_text_table(spark, root, "documents").select("doc_id", "text")
    return find_benchmark_items(docs, read_text_table(spark, root, "benchmark"))


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the 200-byte passages that occur twice or more, as counts and a digest."""
    cut = remove_repeated_passages(read_text_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far the sources of each language differ in their words, and by which words."""
    return audit_sources(read_text_table(spark, root, "documents").select("doc_id", "text", "lang", "source"))


def subword_encoding(spark: SparkSession, root: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Every document encoded with a byte-pair vocabulary and decoded again, as counts and digests."""
    vocabulary = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    encoded = encode_texts(read_text_table(spark, root, "documents").select("doc_id", "text"), vocabulary)
    return encoded.select(
        "doc_id", "n_tokens",
        F.sha2("token_ids", 256).alias("ids_sha256"),
        F.sha2(F.col("decoded").cast("binary"), 256).alias("decoded_sha256"),
    )
