"""Versioned tables on shared storage.

Parquet files cannot be updated in place, so every write makes a new folder,
and a commit publishes a small manifest that names the folders each table now
consists of: its latest full version and what was appended since.  Several
tables written by one job are published together, so a job that stops half-way
leaves no visible partial result.  Every attempt writes to folders of its own;
the next one starts from the last manifest and never meets what a stopped one
left.  A version being read is never overwritten.
"""

from __future__ import annotations

import uuid
from datetime import datetime

from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from payerflow.sources import schemas
from payerflow.sources.tables import Snapshot, table_path

_LOG_SCHEMA = T.StructType([
    T.StructField("position", T.LongType()),
    T.StructField("version", T.LongType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("mode", T.StringType()),
    T.StructField("path", T.StringType()),
    T.StructField("job", T.StringType()),
    T.StructField("committed_at", T.TimestampNTZType()),
])


class TableStore:
    """Tables kept as committed Parquet versions under ``root``."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self._log_path = f"{self.root}/_commits"
        self._cached: list | None = None

    def _log(self) -> list:
        """The current manifest, read once and refreshed after each publish."""
        if self._cached is None:
            latest = self._latest_manifest()
            self._cached = [] if latest is None else (
                self.spark.read.schema(_LOG_SCHEMA).parquet(latest).orderBy("position").collect())
        return self._cached

    def _latest_manifest(self) -> str | None:
        """The manifest with the highest version; unfinished ones do not count."""
        jvm = self.spark.sparkContext._jvm
        folder = jvm.org.apache.hadoop.fs.Path(self._log_path)
        files = folder.getFileSystem(self.spark.sparkContext._jsc.hadoopConfiguration())
        if not files.exists(folder):
            return None
        done = [str(f.getPath()) for f in files.listStatus(folder)
                if files.exists(jvm.org.apache.hadoop.fs.Path(f.getPath(), "_SUCCESS"))]
        return max(done, key=lambda path: path.rsplit("/", 1)[-1], default=None)

    def next_version(self) -> int:
        log = self._log()
        return (max(r.version for r in log) + 1) if log else 1

    def has(self, name: str) -> bool:
        return any(r.table_name == name for r in self._log())

    def jobs_done(self) -> set[str]:
        return {r.job for r in self._log() if r.job}

    def read(self, name: str, schema: T.StructType | None = None,
             base: DataFrame | None = None) -> DataFrame:
        """Current content of table ``name``.

        ``base`` is the table's content before its first committed version:
        appends committed without a full version are added to it.
        """
        entries = [r for r in self._log() if r.table_name == name]
        schema = schema or schemas.SOURCE_TABLES.get(name) or schemas.STATE_TABLES.get(name)
        if not entries:
            if base is not None:
                return base
            if schema is None:
                raise KeyError(f"table {name!r} has no committed version")
            return self.spark.createDataFrame([], schema)
        last_full = max((i for i, r in enumerate(entries) if r.mode == "replace"), default=-1)
        paths = [r.path for r in entries[max(last_full, 0):] if r.mode in ("replace", "append")]
        reader = self.spark.read
        if schema is not None:
            reader = reader.schema(schema)
        committed = reader.parquet(*paths)
        if last_full < 0 and base is not None:
            return base.unionByName(committed)
        return committed

    def begin(self, job: str, snapshot: Snapshot | None = None) -> "Pending":
        """Start a set of table writes that becomes visible only on publish.

        ``snapshot`` holds the tables' rows from before their first commit.
        The first rows added to such a table commit those as well, so that
        later runs go on from them whatever snapshot they bring along.
        """
        return Pending(self, job, self.next_version(), snapshot)

    def commit(self, job: str, replace: dict[str, DataFrame] | None = None,
               append: dict[str, DataFrame] | None = None) -> int:
        """Write new versions of several tables and commit them together."""
        pending = self.begin(job)
        for name, df in (replace or {}).items():
            pending.replace(name, df)
        for name, df in (append or {}).items():
            pending.append(name, df)
        return pending.publish()


class Pending:
    """Table versions written but not yet visible; ``publish`` makes them visible at once."""

    def __init__(self, store: TableStore, job: str, version: int, snapshot: Snapshot | None = None):
        self.store, self.job, self.version, self.snapshot = store, job, version, snapshot
        self.attempt = uuid.uuid4().hex
        self.entries: list[tuple] = []
        #: Per table written: its rows and any other measures asked for, taken while writing.
        self.counts: dict[str, dict] = {}

    def _write(self, name: str, mode: str, df: DataFrame, measures: dict[str, Column]) -> DataFrame:
        path = f"{self.store.root}/{name}/v{self.version:06d}-{mode}-{self.attempt}"
        seen = Observation()
        observed = df.observe(seen, F.count(F.lit(1)).alias("rows"), *[m.alias(n) for n, m in measures.items()])
        observed.write.mode("errorifexists").parquet(path)
        self.counts[name] = seen.get
        self.entries.append((self.version, name, mode, path, self.job))
        return self.store.spark.read.schema(df.schema).parquet(path)

    def replace(self, name: str, df: DataFrame, **measures: Column) -> DataFrame:
        """Write the next full version of ``name``; returns it as written."""
        return self._write(name, "replace", df, measures)

    def append(self, name: str, df: DataFrame, **measures: Column) -> DataFrame:
        """Write rows to add to ``name``; returns them as written.

        ``measures`` are aggregates of the rows that are taken on the way.
        """
        self._keep_base(name)
        return self._write(name, "append", df, measures)

    def also_as(self, other: str, name: str) -> None:
        """Let what this run has written to ``name`` be read under a second name."""
        self.entries += [(v, other, mode, path, job) for v, n, mode, path, job in self.entries if n == name]

    def _keep_base(self, name: str) -> None:
        """Commit the table's rows in the snapshot, if this is the first addition to them."""
        if (self.snapshot is None or name not in schemas.SOURCE_TABLES or self.store.has(name)
                or any(entry[1] == name for entry in self.entries)):
            return
        if self.snapshot.is_stored(name):
            # The snapshot's own files, not a copy.
            self.entries.append((self.version, name, "replace", table_path(self.snapshot.root, name), self.job))
        else:
            self._write(name, "replace", self.snapshot.table(name), {})

    def publish(self) -> int:
        stamp = datetime.now().replace(microsecond=0)
        # Another job may have committed since this one began.
        self.version = max(self.version, self.store.next_version())
        replaced = {name for _, name, mode, _, _ in self.entries if mode == "replace"}
        # Folders of replaced versions leave the manifest; the names of the
        # jobs that wrote them stay.
        rows = [(r.version, r.table_name, r.mode, r.path, r.job, r.committed_at)
                if r.table_name not in replaced else (r.version, "_marker", "marker", "", r.job, r.committed_at)
                for r in self.store._log()]
        rows += [(*e, stamp) for e in self.entries]
        rows.append((self.version, "_marker", "marker", "", self.job, stamp))
        rows = list({(r[4], r[3]) if r[2] == "marker" else (r[1], r[3]): r for r in rows}.values())
        (self.store.spark.createDataFrame([(i, *r) for i, r in enumerate(rows)], _LOG_SCHEMA).coalesce(1)
         .write.parquet(f"{self.store._log_path}/{self.version:012d}-{self.attempt}"))
        self.store._cached = None
        return self.version
