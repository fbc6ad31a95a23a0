"""Source divergence against plain Python on small, made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict
from itertools import groupby

from pricewise.llm.source_audit import audit_sources, count_chunks, count_terms

SCHEMA = "doc_id long, text string, lang string, source string, chunk string, row long, term string, n long"


def expected(rows, min_docs: int, top: int) -> list[tuple]:
    counts: dict = defaultdict(Counter)
    docs: dict = defaultdict(Counter)
    groups = sorted({(lang or "", source or "") for _, lang, source in rows})
    for text, lang, source in rows:
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lowered)
        counts[lang or "", source or ""].update(terms)
        docs[lang or ""].update(set(terms))
    out = []
    for lang, members in groupby(groups, lambda g: g[0]):
        kept = [t for t, n in docs[lang].items() if n >= min_docs]
        members = list(members)
        whole = sum((counts[g] for g in members), Counter())

        def shares(count):
            size = sum(count[t] for t in kept) + 2 * len(kept)
            return {t: 1 + 10**9 * (count[t] + 2) // size for t in kept}

        def apart(p, q):
            return (p - q) ** 2 // (p + q)

        p = {g: shares(counts[g]) for g in members}
        q = shares(whole)
        for g in members:
            pairs = [(h[1], sum(apart(p[g][t], p[h][t]) for t in kept)) for h in members if h != g]
            terms = [(t, apart(p[g][t], q[t])) for t in kept if counts[g][t] and p[g][t] > q[t]]
            for part, items, most in (("pair", pairs, None), ("term", terms, top)):
                items.sort(key=lambda x: (-x[1], x[0].encode()))
                out += [(*g, part, item, value, i + 1) for i, (item, value) in enumerate(items[:most])]
    return out


def audited(spark, rows, **options):
    docs = spark.createDataFrame([(i % 7, *r, "c", 1, "t", 2) for i, r in enumerate(rows)], SCHEMA)
    return sorted(tuple(r) for r in audit_sources(docs.repartition(5), **options).collect())


def test_equals_brute_force_with_odd_rows(spark):
    rng = random.Random(5)
    words = ["the", "The", "the,", "don't", "Ünï", "ünï", "a b", "x1y", "漢字", "ha-ha-HA", "42", "--", "\U0001f600b", "İ"]
    words += [f"w{c}" for c in "abcdefghijklmnop"] + [f"({c}!" for c in "abcdef"]
    rows = [(" ".join(rng.choices(words, k=rng.randint(0, 40))), rng.choice(["en", "de", None]), rng.choice(["s1", "s2", "s3", None]))
            for _ in range(150)]
    rows += [(None, "en", "s1"), ("", "fr", "only"), ("\n\t", "xx", "a"), ("rare", "xx", None), ("a b " * 3000, "en", "long")]
    rows += [("the same text", "en", "s1")] * 12
    assert audited(spark, rows, min_docs=10, top=5) == sorted(expected(rows, 10, 5))


def test_documents_with_rare_spellings_of_one_term_count_once(spark):
    """Three spellings, each in fewer than four documents, meet in some of them."""
    rows = [("a-x a.x", "en", "s"), ("a-x a,x", "en", "s"), ("a.x b", "en", "t"), ("(b) b!", "en", "t"), ("b", "en", "t")]
    assert audited(spark, rows, min_docs=3, top=5) == sorted(expected(rows, 3, 5))
    assert audited(spark, rows, min_docs=4, top=5) == sorted(expected(rows, 4, 5))


def test_empty_table(spark):
    assert audited(spark, []) == []


def test_terms_are_counted_in_one_shuffle_after_the_chunks(spark):
    rows = [(1, "en", "s", "a b a"), (2, "en", "t", "b c")]
    docs = spark.createDataFrame(rows, "row long, lang string, source string, text string")
    counted = count_terms(count_chunks(docs, 2), 2)
    assert [tuple(r) for r in counted.orderBy("source").collect()] == [("en", "b", "s", 2, 1), ("en", "b", "t", 2, 1)]
    plan = counted._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 2
