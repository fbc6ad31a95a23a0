"""Reject low-quality documents by a cascade of rules, cheapest rejection first.

Everything is a column expression: one pass over the documents, no shuffle.
"""

from __future__ import annotations

import time

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from pricewise.llm.text import keeps_columns, let, pieces_of, stripped

SYMBOLS = "#*$%&|<>"


def _window_hashes(words: Column) -> Column:
    """Hash of every three-word window, by position."""
    return let(
        F.transform(words, lambda w: F.xxhash64(w)),
        lambda h: F.transform(
            F.slice(h, 1, F.greatest(F.size(h) - 2, F.lit(0))),
            lambda x, i: F.xxhash64(x, F.get(h, i + 1), F.get(h, i + 2)),
        ),
    )


def _repeated_starts(windows: Column) -> Column:
    """Positions of the windows that equal another one: neighbours once sorted by hash."""
    by_hash = F.sort_array(F.transform(windows, lambda h, i: F.struct(h.alias("h"), i.alias("i"))))
    return let(by_hash, lambda w: F.flatten(F.array_compact(F.zip_with(
        w, F.slice(w, 2, F.size(w)), lambda a, b: F.when(a["h"] == b["h"], F.array(a["i"], b["i"]))
    ))))


def repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found twice or more in the text."""
    return let(_window_hashes(words), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), F.lit(0)
    ).otherwise(F.size(F.array_distinct(F.flatten(
        F.transform(_repeated_starts(windows), lambda i: F.array(i, i + 1, i + 2))
    ))))).cast("long")


def with_text_counts(docs: DataFrame) -> DataFrame:
    """Add the counts the rules read; a NULL text counts as one without words.

    ``n_words``; ``word_chars``, code points in words; ``n_symbols``; ``n_dup_lines``,
    lines with a word that equal an earlier line; ``n_repeat_words``. Columns of these
    names are replaced. ``words`` holds the words themselves.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    filled = F.filter(F.split(text, "\n", -1), lambda x: F.length(stripped(x)) > 0)
    plain = text
    for symbol in SYMBOLS:
        plain = F.replace(plain, F.lit(symbol), F.lit(""))
    return docs.withColumn("pieces", pieces_of(text)).withColumns({
        "words": F.array_remove("pieces", ""),
        "word_chars": (F.length(text) - F.size("pieces") + 1).cast("long"),
    }).withColumns({
        "n_words": F.size("words").cast("long"),
        "n_symbols": (F.length(text) - F.length(plain)).cast("long"),
        "n_dup_lines": let(filled, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long"),
        "n_repeat_words": repeated_words(F.col("words")),
    }).drop("pieces")


def default_rules() -> dict[str, Column]:
    """Rejecting conditions over ``with_text_counts``; a document goes if any holds.

    The limits leave room for lists, names and numbers in ordinary prose of any
    language; they aim at texts that are mostly symbols, shouting or repetition.
    """
    n = F.col("n_words")
    words = F.col("words")
    lines = F.size(F.split(F.coalesce(F.col("text"), F.lit("")), "\n", -1))
    capitals = F.size(F.filter(words, lambda w: (w == F.upper(w)) & (w != F.lower(w))))
    stutters = F.size(F.filter(words, lambda w, i: F.coalesce(w == F.get(words, i - 1), F.lit(False))))
    return {
        "symbols": F.col("n_symbols") * 10 > n * 2,
        "word_length": (F.col("word_chars") < n * 2) | (F.col("word_chars") > n * 20),
        "capitals": capitals * 2 > n,
        "stutter": stutters * 10 > n * 3,
        "repeated_lines": F.col("n_dup_lines") * 10 > lines * 5,
    }


def ranked_rules(sample: DataFrame, rules: dict[str, Column]) -> list[str]:
    """Rule names by share of the sample rejected per second spent, best first.

    Every rule runs over the sample alone; the time of a rule that only counts rows
    is taken off as the job's fixed cost.
    """

    def run(condition: Column) -> tuple[int, float]:
        start = time.perf_counter()
        hits = sample.agg(F.count_if(condition)).first()[0]
        return hits, time.perf_counter() - start

    run(F.lit(False))
    _, fixed = run(F.lit(False))
    measured = {name: run(condition) for name, condition in rules.items()}
    return sorted(rules, key=lambda name: -measured[name][0] / max(measured[name][1] - fixed, 1e-3))


@keeps_columns("words", "pieces")
def apply_quality_rules(
    docs: DataFrame, rules: dict[str, Column] | None = None, sample_rows: int = 2000, seed: int = 7
) -> DataFrame:
    """Add the text counts, ``base_failed`` and ``kept`` to every document.

    ``base_failed`` marks texts under 50 words or with more than half of their words in
    repeated windows. The other rules are ordered on a sample of about
    ``sample_rows`` documents and tested in that order until one rejects, so a costly
    rule runs only on documents that the earlier ones let pass. The order changes the
    time taken, never ``kept``. An empty table gives an empty result.
    """
    rules = default_rules() if rules is None else rules
    counted = with_text_counts(docs)
    share = min(1.0, sample_rows / max(docs.count(), 1))
    sample = with_text_counts(docs.sample(share, seed)).persist()
    order = ranked_rules(sample, rules)
    sample.unpersist()
    base_failed = (F.col("n_words") < 50) | (F.col("n_repeat_words") * 100 > F.col("n_words") * 50)
    rejected = F.when(F.col("base_failed"), True)
    for name in order:
        rejected = rejected.when(rules[name], True)
    return (
        counted.withColumn("base_failed", base_failed)
        .withColumn("kept", ~rejected.otherwise(False))
        .drop("words")
    )
