"""Table store: named Parquet tables with all-or-nothing replacement.

Every replacement writes each table into a fresh version folder
(``<root>/<namespace>/<table>/v=<version>``) and then adds one small folder
to the commit log (``<root>/_commits``) naming the new versions of all tables
written together. Each commit has a folder of its own, so jobs that write at
the same time cannot disturb each other. Readers resolve a table through the log, so

- a failed or stopped write leaves no trace: its folder is never committed;
- several tables are replaced together or not at all (one log append);
- a table can be rebuilt from its own current version, because the new
  version goes to another folder;
- nothing is ever deleted or overwritten.

Append-only tables (the run log) get one folder per append.
"""

from __future__ import annotations

import time
import uuid
from collections.abc import Mapping
from concurrent.futures import ThreadPoolExecutor

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.utils import AnalysisException

from martkit.session import warehouse_root

_COMMIT_SCHEMA = "table_name string, version string, committed_at timestamp_ntz, row_count bigint, mode string"
REPLACE, APPEND, DROP = "replace", "append", "drop"
# Tables written at the same time by one stage call.
MAX_CONCURRENT_WRITES = 8


class TableNotFound(LookupError):
    """Raised when a table has no committed version."""


def new_version() -> str:
    """A version id that sorts in commit order."""
    return f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"


class TableStore:
    """Versioned Parquet tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self.root = (root or warehouse_root(spark)).rstrip("/")
        self._log: list | None = None
        self._own: dict[str, list[str]] = {}

    def refresh(self) -> None:
        """Forget the cached commit log; the next lookup reads it again.

        A store reads the log once and keeps it, updating it with its own
        commits; a table it has written stays at that state for it. A
        long-lived reader calls this to see commits made elsewhere.
        """
        self._log = None
        self._own = {}

    def _log_rows(self) -> list:
        """The commit log as (table_name, version, mode, row_count) rows.

        Table metadata, one row per table and commit, so it is small and is
        read to the driver once per store.
        """
        if self._log is None:
            self._log = [
                (r["table_name"], r["version"], r["mode"] or REPLACE, r["row_count"])
                for r in self.commits().select("table_name", "version", "mode", "row_count").collect()
            ]
        return self._log

    # -- paths -------------------------------------------------------------
    def table_path(self, name: str) -> str:
        return f"{self.root}/{name.replace('.', '/')}"

    def version_path(self, name: str, version: str) -> str:
        return f"{self.table_path(name)}/v={version}"

    @property
    def commit_log_path(self) -> str:
        return f"{self.root}/_commits"

    # -- reading -----------------------------------------------------------
    def commits(self) -> DataFrame:
        """All committed table versions."""
        try:
            return self.spark.read.schema(_COMMIT_SCHEMA).option("recursiveFileLookup", True).parquet(self.commit_log_path)
        except AnalysisException:
            return self.spark.createDataFrame([], _COMMIT_SCHEMA)

    def current_versions(self, name: str) -> list[str]:
        """Version folders making up the table: its last replacement and
        every append committed after it (the log has one row per commit)."""
        if name in self._own:
            return self._own[name]
        rows = sorted((v, m) for t, v, m, _ in self._log_rows() if t == name)
        starts = [i for i, (_, m) in enumerate(rows) if m in (REPLACE, DROP)]
        base = max(starts, default=0)
        if rows and rows[base][1] == DROP:
            return [v for v, _ in rows[base + 1 :]]
        return [v for v, _ in rows[base:]]

    def current_version(self, name: str) -> str | None:
        versions = self.current_versions(name)
        return versions[-1] if versions else None

    def has(self, name: str) -> bool:
        return self.current_version(name) is not None

    def read(self, name: str) -> DataFrame:
        versions = self.current_versions(name)
        if not versions:
            raise TableNotFound(name)
        return self.spark.read.parquet(*[self.version_path(name, v) for v in versions])

    def row_count(self, name: str) -> int:
        """Row count of the current table, from the counts recorded at commit."""
        versions = set(self.current_versions(name))
        if not versions:
            raise TableNotFound(name)
        return int(sum(n for t, v, _, n in self._log_rows() if t == name and v in versions))

    # -- writing -----------------------------------------------------------
    def write_version(self, name: str, df: DataFrame) -> tuple[str, int]:
        """Write ``df`` as a new, not yet visible version; return (version, rows)."""
        version = new_version()
        obs = Observation(f"rows_{name.replace('.', '_')}_{version[-8:]}")
        observed = df.observe(obs, F.count(F.lit(1)).alias("rows"))
        observed.write.mode("errorifexists").parquet(self.version_path(name, version))
        return version, int(obs.get["rows"])

    def commit_versions(self, versions: Mapping[str, tuple[str, int]], mode: str = REPLACE) -> None:
        """Make written versions visible together with one log append.

        ``mode`` is ``replace`` (the version is the whole table) or
        ``append`` (the version adds rows to the current table).
        """
        now = time.strftime("%Y-%m-%d %H:%M:%S")
        rows = [(name, v, now, n, mode) for name, (v, n) in versions.items()]
        log = self.spark.createDataFrame(
            rows, "table_name string, version string, at string, row_count bigint, mode string"
        )
        log = log.select(
            "table_name",
            "version",
            F.to_timestamp_ntz(F.col("at")).alias("committed_at"),
            "row_count",
            "mode",
        )
        before = {name: self.current_versions(name) if mode == APPEND else [] for name in versions}
        log.coalesce(1).write.parquet(f"{self.commit_log_path}/{new_version()}")
        for name, (v, _) in versions.items():
            self._own[name] = before[name] + ([v] if mode != DROP else [])
        if self._log is not None:
            self._log.extend((name, v, mode, n) for name, (v, n) in versions.items())

    def stage(self, tables: Mapping[str, DataFrame]) -> "Staged":
        """Write tables as new versions that stay invisible until committed.

        The writes are submitted as concurrent Spark jobs, so a small table
        does not wait behind a large one and the cluster stays busy.
        """
        if len(tables) <= 1:
            return Staged(self, {name: self.write_version(name, df) for name, df in tables.items()})
        with ThreadPoolExecutor(max_workers=min(len(tables), MAX_CONCURRENT_WRITES)) as pool:
            futures = {name: pool.submit(self.write_version, name, df) for name, df in tables.items()}
            return Staged(self, {name: f.result() for name, f in futures.items()})

    def replace(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Replace several tables together; return their row counts.

        All tables are written first; only when every write succeeded is the
        set committed. A failure leaves every earlier version current.
        """
        return self.stage(tables).commit()

    def append_rows(self, tables: Mapping[str, DataFrame]) -> dict[str, int]:
        """Append rows to several versioned tables together, without rewriting them."""
        return self.stage(tables).commit(mode=APPEND)

    def reset(self, schemas: Mapping[str, str]) -> dict[str, int]:
        """Replace tables with empty ones of the given DDL schemas, together."""
        return self.replace({name: self.spark.createDataFrame([], ddl) for name, ddl in schemas.items()})

    def tables(self, namespace: str | None = None) -> list[str]:
        """Names of the tables that currently exist, optionally in one namespace."""
        names = sorted({t for t, _, _, _ in self._log_rows()})
        if namespace is not None:
            names = [n for n in names if n.startswith(namespace + ".")]
        return [n for n in names if self.has(n)]

    def drop(self, names: list[str]) -> None:
        """Drop tables together: one log append; their folders stay on storage."""
        self.commit_versions({name: (new_version(), 0) for name in names}, mode=DROP)

    def drop_namespace(self, namespace: str) -> list[str]:
        """Drop every table of a namespace (such as a mart) in one commit."""
        names = self.tables(namespace)
        if names:
            self.drop(names)
        return names

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to an append-only table (no versions)."""
        df.write.parquet(f"{self.table_path(name)}/{new_version()}")

    def read_appended(self, name: str, schema: str) -> DataFrame:
        try:
            return self.spark.read.schema(schema).option("recursiveFileLookup", True).parquet(self.table_path(name))
        except AnalysisException:
            return self.spark.createDataFrame([], schema)


class Staged:
    """Written but uncommitted table versions.

    The staged data can be read and validated at Parquet speed before it is
    made visible with :meth:`commit`. Dropping the object without committing
    leaves the store unchanged.
    """

    def __init__(self, store: TableStore, versions: dict[str, tuple[str, int]]):
        self.store = store
        self.versions = versions

    def read(self, name: str) -> DataFrame:
        version, _ = self.versions[name]
        return self.store.spark.read.parquet(self.store.version_path(name, version))

    def row_counts(self) -> dict[str, int]:
        return {name: n for name, (_, n) in self.versions.items()}

    def commit(self, mode: str = REPLACE) -> dict[str, int]:
        self.store.commit_versions(self.versions, mode)
        return self.row_counts()
