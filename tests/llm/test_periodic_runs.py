"""Periodic runs against a direct search on made-up sequences and texts."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from pricewise.llm import periodic_runs as module
from pricewise.llm.periodic_runs import RunRule, collapse_runs, periodic_runs, strongest_run


def direct_search(items, min_length: int = 24, min_periods: int = 3) -> list[tuple]:
    found: dict[tuple, int] = {}
    for period in range(1, len(items) // min_periods + 1):
        start = 0
        while start + period < len(items):
            end = start
            while end + period < len(items) and items[end] == items[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(min_length, min_periods * period):
                found.setdefault((start, length), period)
            start = end + 1
    return sorted((start, length, period) for (start, length), period in found.items())


def looping(rng: random.Random, size: int) -> list[int]:
    """Loops within loops, cut anywhere, with noise between them."""
    out: list[int] = []
    letters = rng.choice([1, 2, 3, 6])
    while len(out) < size:
        unit = [rng.randrange(letters) for _ in range(rng.randint(1, 14))]
        if rng.random() < 0.3:
            unit = unit * rng.randint(2, 5) + [rng.randrange(letters)]
        copies = rng.randint(1, 9)
        out += (unit * copies)[:rng.randint(1, len(unit) * copies)]
        out += [rng.randrange(letters + 3) for _ in range(rng.randint(0, 6))]
    return out


def test_every_run_is_found():
    rng = random.Random(1)
    for _ in range(1500):
        items = looping(rng, rng.choice([5, 40, 90, 250]))
        limits = rng.choice([(24, 3), (24, 3), (3, 3), (7, 4)])
        assert [tuple(run) for run in periodic_runs(np.array(items), *limits).tolist()] == direct_search(items, *limits)


def test_texts_equal_direct_search(spark, monkeypatch):
    monkeypatch.setattr(module, "SEQUENCE_WORDS", 400)
    rng = random.Random(4)
    texts = [None, "", " \t\n", "word", "same " * 30, "same " * 5000, "a b c " * 7 + "a", "é\xa0x 　 " * 12]
    texts += [rng.choice([" ", "\n", "  \t"]).join(f"w{i}" for i in looping(rng, rng.choice([10, 60, 200]))) for _ in range(60)]
    rows = [(i, text, "old", "r") for i, text in enumerate(texts + texts[-9:])]
    docs = spark.createDataFrame(rows, "doc_id long, text string, runs string, batch string").repartition(3)
    found = collapse_runs(docs).withColumn("top", strongest_run(F.col("runs"))).collect()
    assert len(found) == len(rows)
    for row in found:
        words = module.WORD.findall(row.text or "")
        runs = direct_search(words)
        dropped = {i for start, length, period in runs for i in range(start + period, start + length)}
        assert (row.n_words, [tuple(r) for r in row.runs], row.batch) == (len(words), runs, "r")
        assert row.collapsed == " ".join(w for i, w in enumerate(words) if i not in dropped)
        top = max(runs, key=lambda r: (r[1] / r[2], -r[0], -r[2]), default=None)
        assert (row.top and tuple(row.top)) == top


def test_empty_table_and_wrong_limits(spark):
    assert collapse_runs(spark.createDataFrame([], "doc_id long, text string")).collect() == []
    with pytest.raises(ValueError):
        RunRule(min_periods=2)
