"""Tables that change batch by batch, committed together with the batch they reflect.

A ``TableSet`` keeps a few related tables. A table with a key is cut into buckets by the
key's hash, and a batch writes only the buckets in which something changes. Its buckets are
either rewritten or, for a log, grow by the batch's rows; tables without a key grow by
appended parts. Everything goes to new folders, followed by one marker that names
every table's folders, the batch id and a free-form note (such as the last merged
timestamp). The latest marker is the current state, so a batch is applied all or nothing;
a re-delivered batch id at or below the committed one is skipped, which makes re-runs and
restarts exactly-once. Nothing is deleted.
"""

from __future__ import annotations

import json
from collections import Counter
from collections.abc import Callable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewise.plans.workspace import new_run_id
from pricewise.sources.files import write_new_table
from pricewise.sources.schemas import columns

_MARKER_SCHEMA = "run_id string, batch_id bigint, note string, paths string"
_STAGED = columns("batch int, bucket int")

# A bucket of a log with more parts than this is rewritten as one.
MAX_PARTS = 16


def _bucket_of(part: str) -> int:
    """Parts are named by their bucket, those added to a log by ``<bucket>.<run id>``."""
    return int(part.partition(".")[0])


class TableSet:
    """Tables of the given ``schemas``; those in ``keys`` are bucketed by that column.

    ``buckets`` is fixed for the life of the state: choose it so that a bucket of the
    largest table suits a few tasks. ``logs`` names the tables that grow by staged rows, each
    with the function that sums up its rows when a bucket has too many parts.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schemas: dict[str, StructType],
        keys: dict[str, str],
        buckets: int = 32,
        logs: dict[str, Callable[[DataFrame], DataFrame]] | None = None,
    ):
        self.spark = spark
        self.folder = folder
        self.schemas = schemas
        self.keys = keys
        self.buckets = buckets
        self.logs = logs or {}

    def _markers(self) -> str:
        return f"{self.folder}/_commits"

    def latest(self):
        """The newest commit (``batch_id``, ``note``, ``paths``) or None."""
        try:
            rows = self.spark.read.schema(_MARKER_SCHEMA).option("recursiveFileLookup", True).json(self._markers())
            return rows.orderBy(F.col("run_id").desc()).first()
        except AnalysisException:
            return None

    def committed_batch(self) -> int:
        row = self.latest()
        return -1 if row is None else int(row["batch_id"])

    def note(self) -> str | None:
        row = self.latest()
        return None if row is None else row["note"]

    def _paths(self) -> dict[str, dict[str, str]]:
        """Folder of every bucket, or appended part, of every table."""
        row = self.latest()
        return {} if row is None else json.loads(row["paths"])

    def _bucket(self, key: str) -> F.Column:
        return F.pmod(F.xxhash64(key), F.lit(self.buckets)).cast("int")

    def touched(self, name: str, changes: DataFrame) -> list[int]:
        """Buckets of table ``name`` that hold the keys of ``changes``."""
        found = changes.select(self._bucket(self.keys[name]).alias("bucket")).distinct().collect()
        return sorted(r["bucket"] for r in found)

    def read(self, name: str, buckets: list[int] | None = None) -> DataFrame:
        """The current table, or only the given ``buckets`` of it."""
        return self._open(name, self._paths().get(name, {}), buckets)

    def _open(self, name: str, parts: dict[str, str], buckets: list[int] | None) -> DataFrame:
        chosen = [path for part, path in parts.items() if buckets is None or _bucket_of(part) in buckets]
        if not chosen:
            # The limit shows the optimizer that there are no rows, so joins with them cost nothing.
            return self.spark.createDataFrame([], self.schemas[name]).limit(0)
        return self.spark.read.schema(self.schemas[name]).parquet(*chosen)

    def _write(self, name: str, df: DataFrame, by: list[str]) -> str:
        """Write ``df`` to a new folder of table ``name``, cut by the columns ``by`` and bucket."""
        path = f"{self.folder}/{name}/run={new_run_id()}"
        fields = [F.col(f.name).cast(f.dataType).alias(f.name) for f in self.schemas[name]]
        rows = df.select(*fields, *by).withColumn("bucket", self._bucket(self.keys[name]))
        rows.hint("rebalance", *by, "bucket").write.partitionBy(*by, "bucket").option("compression", "zstd").parquet(path)
        return path

    def stage(self, name: str, df: DataFrame) -> tuple[DataFrame, dict[int, dict[int, str]]]:
        """Write rows of the log ``name`` for coming commits, each row with the number of its ``batch``.

        Returns a reader of the rows and, by batch and bucket, the folders to commit.
        """
        path = self._write(name, df, ["batch"])
        parts: dict[int, dict[int, str]] = {}
        for r in self.spark.read.schema(_STAGED).parquet(path).distinct().collect():
            parts.setdefault(r["batch"], {})[r["bucket"]] = f"{path}/batch={r['batch']}/bucket={r['bucket']}"
        fields = StructType(self.schemas[name].fields + _STAGED.fields)
        return self.spark.read.schema(fields).parquet(path).drop("bucket"), parts

    def commit(
        self,
        batch_id: int,
        rewritten: dict[str, tuple[list[int], DataFrame]],
        note: str = "",
        appended: dict[str, DataFrame] | None = None,
        staged: dict[str, dict[int, str]] | None = None,
    ) -> None:
        """Commit ``batch_id``: all rows of the rewritten buckets of each table, appended parts, and
        the staged folders (by bucket) of each log."""
        paths, run_id = self._paths(), new_run_id()
        for name, folders in (staged or {}).items():
            parts = paths.setdefault(name, {})
            parts |= {f"{bucket}.{run_id}": path for bucket, path in folders.items()}
            crowded = [b for b, n in Counter(map(_bucket_of, parts)).items() if n > MAX_PARTS]
            if crowded:
                rewritten = rewritten | {name: (crowded, self.logs[name](self._open(name, parts, crowded)))}
        for name, (buckets, df) in rewritten.items():
            path = self._write(name, df, [])
            stored = self.spark.read.schema("bucket int").parquet(path).distinct().collect()
            kept = {part: old for part, old in paths.get(name, {}).items() if _bucket_of(part) not in buckets}
            paths[name] = kept | {str(r["bucket"]): f"{path}/bucket={r['bucket']}" for r in stored}
        for name, df in (appended or {}).items():
            path = f"{self.folder}/{name}/run={run_id}"
            write_new_table(df, path, self.schemas[name])
            parts = paths.setdefault(name, {})
            parts[str(len(parts))] = path
        marker = self.spark.createDataFrame([(run_id, int(batch_id), note, json.dumps(paths))], _MARKER_SCHEMA)
        marker.coalesce(1).write.json(f"{self._markers()}/{run_id}")

    def upsert(self, batch_id: int, name: str, changed: DataFrame, rows: DataFrame) -> None:
        """Commit ``batch_id``: replace the rows of the keys in ``changed`` by ``rows``, which may have fewer."""
        key = self.keys[name]
        buckets = self.touched(name, changed)
        others = self.read(name, buckets).join(changed.select(key).distinct(), key, "left_anti")
        self.commit(batch_id, {name: (buckets, others.unionByName(rows))})
