"""Where jobs write their tables, and resumable stages keyed by their inputs.

Tables go under ``<spark.checkpoint.dir>/pricewise/v<code>/<input key>/``: the shared
folder the cluster names for reliable checkpoints, so written stages survive
the loss of any executor. On a local master without that setting a fresh
temporary folder is configured for the session; on a cluster the setting is
required.

Writes are append-only. Each write of table ``name`` goes to a new folder
``<name>/run=<id>`` and is then committed by a one-row marker file under
``_commits/<name>/`` holding the folder and a fingerprint of the inputs (file
paths, sizes, modification times) and the rules. The folder is keyed by a
hash of the code that computes the tables, so a new version never reads
tables written by an old one. What streams and merges have built up must
outlive such changes and lies apart, keyed by the number of its format.
The current table is the
latest commit, so a reader never sees a half-written
table and nothing is ever deleted. A later run with the same fingerprint
reads the committed table instead of recomputing it, so a stopped job
restarts at its first unfinished stage; ``spark.pricewise.reuseStages=false``
turns that reuse off.
"""

from __future__ import annotations

import hashlib
import time
import uuid
from collections.abc import Callable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from pricewise.settings import DEFAULT_RULES, PricingRules
from pricewise.sources.checkpoints import checkpoint_root
from pricewise.sources.files import read_written, write_new_table
from pricewise.sources.tables import table_path

REUSE_CONF = "spark.pricewise.reuseStages"


# Raise by one when stored state can no longer be read by new code; streams then start over.
STATE_FORMAT = 2


def _sources(folder: Traversable) -> Iterator[Traversable]:
    for item in sorted(folder.iterdir(), key=lambda i: i.name):
        if item.is_dir():
            yield from _sources(item)
        elif item.name.endswith(".py"):
            yield item


def _code_version() -> str:
    """Hash of the code behind the tables: outputs of other code are never reused."""
    h = hashlib.sha1(resources.files("pricewise").joinpath("settings.py").read_bytes())
    for part in ("functions", "operators", "plans", "sources"):
        for source in _sources(resources.files("pricewise") / part):
            h.update(source.read_bytes())
    return h.hexdigest()[:12]


LIBRARY_VERSION = _code_version()
_COMMIT_SCHEMA = "run_id string, fingerprint string, path string"


def input_fingerprint(spark: SparkSession, root: str, tables: list[str]) -> str:
    """Hash of the input files' paths, sizes and modification times (file contents are not read).

    Each file's metadata is hashed on the executors and the hashes are summed
    exactly, so only one row comes back however many files the tables have.
    """
    paths = [table_path(root, t) for t in tables]
    files = spark.read.format("binaryFile").load(paths).select("path", "length", "modificationTime")
    row = files.agg(
        F.count(F.lit(1)).alias("files"),
        F.sum(F.xxhash64("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h1"),
        F.sum(F.hash("path", "length", "modificationTime").cast("decimal(38,0)")).alias("h2"),
    ).first()
    h = hashlib.sha1(LIBRARY_VERSION.encode())
    h.update(f"{row['files']}|{row['h1']}|{row['h2']}".encode())
    return h.hexdigest()


def new_run_id() -> str:
    return f"{int(time.time() * 1000):013d}-{uuid.uuid4().hex[:12]}"


class Workspace:
    """Output folder of the jobs over one input folder, with resumable stages."""

    def __init__(self, spark: SparkSession, root: str, tables: list[str], rules: PricingRules = DEFAULT_RULES):
        self.spark = spark
        self.root = root
        key = hashlib.sha1(root.rstrip("/").encode()).hexdigest()[:16]
        self.folder = f"{checkpoint_root(spark)}/pricewise/v{LIBRARY_VERSION}/{key}"
        self._state = f"{checkpoint_root(spark)}/pricewise/state{STATE_FORMAT}/{key}"
        self.reuse = spark.conf.get(REUSE_CONF, "true").lower() == "true"
        self._tables = tables
        self._rules = rules
        self._fingerprint: str | None = None

    @property
    def fingerprint(self) -> str:
        if self._fingerprint is None:
            base = input_fingerprint(self.spark, self.root, self._tables)
            self._fingerprint = hashlib.sha1(f"{base}|{self._rules!r}".encode()).hexdigest()
        return self._fingerprint

    def state_path(self, name: str) -> str:
        """A folder for state that streams and merges build up over many runs."""
        return f"{self._state}/{name}"

    def _commits(self, name: str) -> str:
        return f"{self.folder}/_commits/{name}"

    def latest_commit(self, name: str):
        """The newest commit row of table ``name``, or None."""
        try:
            rows = (
                self.spark.read.schema(_COMMIT_SCHEMA)
                .option("recursiveFileLookup", True)
                .json(self._commits(name))
            )
            return rows.orderBy(F.col("run_id").desc()).first()
        except AnalysisException:
            return None

    def current(self, name: str, schema: StructType) -> DataFrame:
        """Reader of the latest committed version of table ``name``."""
        commit = self.latest_commit(name)
        if commit is None:
            raise FileNotFoundError(f"table {name} has not been written under {self.folder}")
        return read_written(self.spark, commit["path"], schema)

    def is_done(self, name: str) -> bool:
        commit = self.latest_commit(name)
        return commit is not None and commit["fingerprint"] == self.fingerprint

    def write(self, name: str, df: DataFrame, schema: StructType | None = None) -> DataFrame:
        """Write ``df`` as a new version of table ``name``, commit it and return a reader."""
        path = self.new_path(name)
        out = write_new_table(df, path, schema)
        self.commit(name, path)
        return out

    def new_path(self, name: str) -> str:
        """A folder for a new version of ``name``, which counts once it is committed."""
        return f"{self.folder}/{name}/run={new_run_id()}"

    def commit(self, name: str, path: str) -> None:
        """Make what was written to ``path`` the current version of ``name``."""
        run_id = path.rpartition("run=")[2]
        fingerprint = self.fingerprint if self.reuse else ""
        self.spark.createDataFrame([(run_id, fingerprint, path)], _COMMIT_SCHEMA).coalesce(1).write.json(
            f"{self._commits(name)}/{run_id}"
        )

    def stage(self, name: str, build: Callable[[], DataFrame], schema: StructType) -> DataFrame:
        """Table ``name`` from an up-to-date commit if there is one, else built and committed."""
        if self.reuse and self.is_done(name):
            return self.current(name, schema)
        return self.write(name, build(), schema)
