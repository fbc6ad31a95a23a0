"""Find credentials in texts, linking the parts of a login that stand together.

Strong patterns are reported wherever they occur. Weak ones (a user name, a short
password, a host) mean little alone, so they are reported only when complementary
parts occur in the same scope.
"""

from __future__ import annotations

import re
from bisect import bisect_left, bisect_right
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A
)
# A maximal run of the class, so asking for the length here equals dropping short runs later.
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")

# No letter or digit before the name, but prefixes such as DB_ may stand there.
_NAME = r"(?<![A-Za-z0-9])"
IDENTIFIER = re.compile(
    _NAME + r"""(?:user(?:_?name)?|login|account|client_?id|(?<!secret[_-])access[_-]?key(?:[_-]?id)?)"""
    r"""["']?\x20*[:=]\x20*["']?[\w.@+-]{3,}""",
    re.I | re.A,
)
SECRET = re.compile(
    _NAME + r"""(?:pass(?:word|wd|phrase)?|pwd|secret(?:(?:[_-]?access)?[_-]?key)?|private_?key|auth)"""
    r"""["']?\x20*[:=]\x20*["']?[^\s"']{6,}""",
    re.I | re.A,
)
ENDPOINT = re.compile(
    r"""\b(?:https?|ftp|ssh|jdbc:\w+|postgres(?:ql)?|mysql|mongodb|redis|amqp)://[^\s"'<>]+|"""
    + _NAME + r"""(?:host(?:name)?|endpoint|server)["']?\x20*[:=]\x20*["']?[\w.-]{4,}(?::\d+)?""",
    re.I | re.A,
)
SCOPE_END = re.compile(r"\n[\x20\t\r]*\n")

KINDS = ("assign", "access", "hex", "identifier", "secret", "endpoint")
Span = tuple[str, int, int]


def strong_spans(text: str) -> list[Span]:
    """Key-value secrets of 12 or more characters, access key ids and long hex runs."""
    found = [("assign", *m.span()) for m in ASSIGN.finditer(text) if len(m[2]) >= 12]
    found += [("access", *m.span()) for m in ACCESS.finditer(text)]
    found += [("hex", *m.span()) for m in HEX.finditer(text)]
    return found


def linked_spans(text: str, strong: list[Span]) -> list[Span]:
    """Weak identifiers, secrets and endpoints whose complement lies in the same scope.

    A scope is a stretch between blank lines. An identifier needs a secret, a secret needs
    an identifier, and an endpoint needs both; strong finds count as parts. Parts are
    gathered by scope, so no pairs are formed.
    """
    taken: list[list[int]] = []  # stretches that strong finds cover, in order
    for start, end in sorted((s, e) for _, s, e in strong):
        if taken and start < taken[-1][1]:
            taken[-1][1] = max(taken[-1][1], end)
        else:
            taken.append([start, end])

    def free(start: int, end: int) -> bool:
        at = bisect_left(taken, [end]) - 1
        return at < 0 or taken[at][1] <= start

    def weak(kind: str, pattern: re.Pattern) -> list[Span]:
        return [(kind, *m.span()) for m in pattern.finditer(text) if free(*m.span())]

    ids, keys = weak("identifier", IDENTIFIER), weak("secret", SECRET)
    ids_all = ids + [x for x in strong if x[0] == "access"]
    keys_all = keys + [x for x in strong if x[0] != "access"]
    if not ids_all or not keys_all:
        return []
    ends = [m.start() for m in SCOPE_END.finditer(text)]
    scopes: dict[int, tuple[list[Span], list[Span], list[Span]]] = {}
    for slot, spans in enumerate((ids_all, keys_all, weak("endpoint", ENDPOINT))):
        for span in spans:
            scopes.setdefault(bisect_right(ends, span[1]), ([], [], []))[slot].append(span)
    found: list[Span] = []
    for own_ids, own_keys, hosts in scopes.values():
        if own_ids and own_keys:
            found += [x for x in own_ids + own_keys + hosts if x[0] in ("identifier", "secret", "endpoint")]
    return found


def find_secrets(docs: DataFrame) -> DataFrame:
    """Add ``secrets``: array<struct<kind, start, end>> ordered by start, then kind.

    Positions are code points, ends exclusive. Kinds: assign, access and hex (reported
    always), identifier, secret and endpoint (reported when linked). A NULL or empty
    text has none. Other columns pass through; one of this name is replaced. Texts are
    scanned whole, each row alone, so no rows are shuffled.
    """

    @F.pandas_udf("array<struct<kind:string,start:int,end:int>>")
    def scan(texts: Iterator[pd.Series]) -> Iterator[pd.Series]:
        for batch in texts:
            out = []
            for text in batch:
                strong = strong_spans(text) if text else []
                spans = strong + (linked_spans(text, strong) if text else [])
                spans.sort(key=lambda x: (x[1], KINDS.index(x[0])))
                out.append([{"kind": k, "start": s, "end": e} for k, s, e in spans])
            yield pd.Series(out, dtype=object)

    return docs.withColumn("secrets", scan("text"))
