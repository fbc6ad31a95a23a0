"""CSV files keep every value; odd texts are made up for the test."""

from __future__ import annotations

import datetime as dt
import math
import tempfile

import pytest

from pricewise.operators.audits import column_profile
from pricewise.sources.csv import read_csv, write_csv
from pricewise.sources.schemas import columns

SCHEMA = columns("name string, n bigint, x double, day date, at timestamp_ntz, yes boolean")
TEXTS = [
    None, "", " ", "  outer blanks\t", "a,b", 'say "hi"', '"', '""', "\\", "\\N", "\\\\N", "\\n", "line\nbreak", "\r\n", "\r",
    "\\\n", "\\\\\n\\r", "ends in \\", "null", "NULL", "ü漢\U0001f600 ", "#comment", "﻿mark", "'", "1,5;\n\n\"x\"",
]
NUMBERS = [None, 0.1, 1 / 3, 5e-324, 1.7976931348623157e308, -0.0, 123456789.123456789, 2.0**53 + 2, 1e22, float("inf"), -1e-7]


def rows():
    at = dt.datetime(2024, 2, 29, 23, 59, 59, 999999)
    return [
        (t, None if i % 4 == 0 else i - 2**62, NUMBERS[i % len(NUMBERS)], at.date() if i % 3 else None,
         at - dt.timedelta(microseconds=i) if i % 5 else None, (None, True, False)[i % 3])
        for i, t in enumerate(TEXTS)
    ]


@pytest.mark.parametrize("mark", [False, True])
def test_round_trip_keeps_every_value(spark, mark):
    path = tempfile.mkdtemp(prefix="pricewise-csv-") + "/t.csv"
    df = spark.createDataFrame(rows() + rows()[:7], SCHEMA).repartition(3)
    write_csv(df, path, byte_order_mark=mark)
    back = read_csv(spark, path, SCHEMA)
    assert back.schema == SCHEMA
    assert sorted(map(repr, back.collect())) == sorted(map(repr, df.collect()))
    assert [c for r in back.collect() if r.x == 0 for c in [math.copysign(1, r.x)]] == [-1.0] * back.where("x = 0").count()
    files = [bytes(r.content) for r in spark.read.format("binaryFile").load(f"{path}/*.csv").collect()]
    header = (b"\xef\xbb\xbf" if mark else b"") + ",".join(SCHEMA.fieldNames()).encode()
    assert all(f.startswith(header + b"\n") for f in files)
    assert sum(f.count(b"\n") - 1 for f in files) == df.count()


def test_value_of_a_wrong_type_stops_the_load(spark):
    path = tempfile.mkdtemp(prefix="pricewise-csv-") + "/t.csv"
    write_csv(spark.createDataFrame([("x",)], "n string"), path)
    with pytest.raises(Exception, match="MALFORMED|FAILFAST|FAILED_READ"):
        read_csv(spark, path, columns("n bigint")).collect()


def test_profile_counts_rows_nulls_values_and_characters(spark):
    df = spark.createDataFrame([("a", 1), ("A", 1), ("a", None), ("", 2), (None, 2), ("\U0001f600é", 2)], "t string, n long")
    found = [tuple(r) for r in column_profile("made", df).collect()]
    assert found == [("made", "t", 1, 6, 1, 4, 5), ("made", "n", 2, 6, 1, 2, None)]
    assert [tuple(r)[3:] for r in column_profile("made", df.limit(0)).collect()] == [(0, 0, 0, None)] * 2
