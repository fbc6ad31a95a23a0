"""CSV files that lose nothing.

NULL is written as ``\\N`` and so differs from empty text. Within text, a backslash is
doubled and line breaks are written as ``\\n`` and ``\\r``, so every record is one line and
large files can be read in pieces. Databases and spreadsheets' import tools know these marks.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

NULL = "\\N"
BYTE_ORDER_MARK = "﻿"
_DIALECT = {
    "header": True,
    "encoding": "UTF-8",
    "nullValue": NULL,
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
    "timestampNTZFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSS",
}


def _on_one_line(text: Column) -> Column:
    for plain, mark in (("\\", "\\\\"), ("\n", "\\n"), ("\r", "\\r")):
        text = F.replace(text, F.lit(plain), F.lit(mark))
    return text


def _as_it_was(text: Column) -> Column:
    """Undo ``_on_one_line``: marks lie between doubled backslashes, never across them."""
    pieces = F.split(text, r"\\\\", -1)
    for mark, plain in (("\\n", "\n"), ("\\r", "\r")):
        pieces = F.transform(pieces, lambda piece: F.replace(piece, F.lit(mark), F.lit(plain)))
    return F.when(F.contains(text, F.lit("\\")), F.array_join(pieces, "\\")).otherwise(text)


def _texts(schema: StructType) -> list[str]:
    return [f.name for f in schema if isinstance(f.dataType, StringType)]


def write_csv(df: DataFrame, path: str, byte_order_mark: bool = False) -> None:
    """Write ``df`` as CSV files with a header line each to the new folder ``path``."""
    df = df.withColumns({name: _on_one_line(F.col(name)) for name in _texts(df.schema)})
    if byte_order_mark:
        df = df.withColumnRenamed(df.columns[0], BYTE_ORDER_MARK + df.columns[0])
    df.write.options(**_DIALECT).csv(path)


def read_csv(spark: SparkSession, path: str, schema: StructType) -> DataFrame:
    """Read files of ``write_csv``; a value that doesn't fit its type stops the job."""
    df = spark.read.schema(schema).options(**_DIALECT, mode="FAILFAST").csv(path)
    return df.withColumns({name: _as_it_was(F.col(name)) for name in _texts(schema)})
