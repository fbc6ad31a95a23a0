"""Column helpers the text operators share: white space, words, letter case."""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import wraps
from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

SPACE = " \t\n\x0b\f\r"
WORD = re.compile(r"[^\x20\x09-\x0D]+")
ASCII_LOWER = str.maketrans(ascii_uppercase, ascii_lowercase)


def read_text_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Table ``name`` (a Parquet file or folder) under the input folder ``root``."""
    return spark.read.parquet(f"{root.rstrip('/')}/{name}.parquet")


def keeps_columns(*helpers: str) -> Callable:
    """Decorate an operator on documents that uses ``helpers`` as columns of its own.

    Input columns of these names pass through under another name and get theirs back.
    """

    def decorate(operator: Callable[..., DataFrame]) -> Callable[..., DataFrame]:
        @wraps(operator)
        def run(docs: DataFrame, *args, **kwargs) -> DataFrame:
            aside = {name: f"{name} of the input" for name in docs.columns if name.lower() in helpers}
            out = operator(docs.withColumnsRenamed(aside), *args, **kwargs)
            return out.withColumnsRenamed({new: old for old, new in aside.items()})

        return run

    return decorate


def stripped(text: Column) -> Column:
    """``text`` without white space at both ends."""
    return F.btrim(text, F.lit(SPACE))


def ascii_lower(text: Column) -> Column:
    """A-Z in lower case; other letters stay as they are in every locale."""
    return F.translate(text, ascii_uppercase, ascii_lowercase)


def pieces_of(text: Column) -> Column:
    """``text`` cut at every single white-space character, empty pieces included.

    The characters are made equal first: cutting at one fixed character is several times
    faster than at a pattern.
    """
    for other in SPACE[1:]:
        text = F.replace(text, F.lit(other), F.lit(" "))
    return F.split(text, " ", -1)


def words_of(text: Column) -> Column:
    """The runs of characters between white space; an empty array for blank text."""
    return F.array_remove(pieces_of(text), "")


def let(value: Column, body) -> Column:
    """``body(value)`` with ``value`` evaluated once per row, however often ``body`` reads it."""
    return F.transform(F.array(value), body)[0]
