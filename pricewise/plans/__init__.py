"""Whole jobs over a folder of input tables: ``(spark, root) -> DataFrame``.

Each job reads the raw inputs under ``root`` with declared schemas, runs the
operators and, where the job owns a table, writes it under the session's
shared checkpoint folder before returning a reader of what it wrote.
"""
