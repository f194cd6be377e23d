"""Layered table storage with atomic full refresh.

Each write of a table goes to a new, never reused folder
``<root>/<layer>/<table>/version-<version>``.  The write becomes visible only when
a commit record naming that folder is appended to ``<root>/_commits``.  A
commit is one Spark write job, so either all of its records appear or none
do; several tables committed together (the three gold objects) therefore
switch over together.  Readers always take a table's newest committed
version, so they never see an empty or half-written table, and a stopped
build can tell finished tables from unfinished ones by reading the log.

Folders of abandoned attempts are left in place; they are never read.
"""

from __future__ import annotations

import datetime as _dt
import threading
import uuid
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

LAYERS = ("bronze", "silver", "gold", "audit")
_COMMIT_LOCK = threading.Lock()
# When each warehouse folder was last committed to by this process.
_LAST_COMMIT: dict[str, _dt.datetime] = {}

COMMIT_SCHEMA = T.StructType([
    T.StructField("run_id", T.StringType()),
    T.StructField("layer", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("version", T.StringType()),
    T.StructField("row_count", T.LongType()),
    T.StructField("committed_at", T.TimestampNTZType()),
    T.StructField("mode", T.StringType()),
])


@dataclass(frozen=True)
class Commit:
    run_id: str
    layer: str
    table_name: str
    version: str
    row_count: int
    committed_at: _dt.datetime
    mode: str = "replace"


class ColumnMismatch(ValueError):
    """The columns of a load aren't those of the table that it fills."""


class Warehouse:
    """Bronze, silver and gold tables under one root folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    # -- paths -----------------------------------------------------------
    def table_path(self, layer: str, table: str, version: str) -> str:
        if layer not in LAYERS:
            raise ValueError(f"unknown layer {layer!r}")
        return f"{self.root}/{layer}/{table}/version-{version}"

    @property
    def commit_path(self) -> str:
        return f"{self.root}/_commits"

    # -- writing ---------------------------------------------------------
    def stage(self, df: DataFrame, layer: str, table: str, run_id: str) -> tuple[str, int]:
        """Write ``df`` to a fresh version folder; returns (version, rows).

        The folder name is unique per attempt, so a retried or restarted
        write never mixes with the files of an earlier attempt.
        """
        version = f"{run_id}-{uuid.uuid4().hex[:8]}"
        path = self.table_path(layer, table, version)
        df.write.mode("errorifexists").parquet(path)
        rows = self.spark.read.parquet(path).count()
        return version, rows

    def commit(self, run_id: str, entries: list[tuple], mode: str = "replace") -> list[Commit]:
        """Atomically publish staged versions: ``entries`` are
        (layer, table, version, row_count[, mode]).  ``replace`` makes a
        version the whole table; ``append`` adds its rows to the current
        ones.  ``mode`` applies to entries that do not name their own."""
        # Appends into one folder must not overlap: a finishing write job
        # clears the folder's temporary files, which another job may still use.
        with _COMMIT_LOCK:
            now = _dt.datetime.now(_dt.timezone.utc).replace(tzinfo=None)
            last = _LAST_COMMIT.get(self.root) or max((c.committed_at for c in self.commits()), default=None)
            if last is not None:  # a clock that was set back must not reorder commits
                now = max(now, last + _dt.timedelta(microseconds=1))
            commits = [Commit(run_id, e[0], e[1], e[2], e[3], now, e[4] if len(e) > 4 else mode)
                       for e in entries]
            (self.spark.createDataFrame([tuple(c.__dict__.values()) for c in commits], COMMIT_SCHEMA)
             .coalesce(1).write.mode("append").json(self.commit_path))
            _LAST_COMMIT[self.root] = now
        return commits

    def refresh(self, df: DataFrame, layer: str, table: str, run_id: str) -> Commit:
        """Replace a table's rows as a whole (full refresh)."""
        version, rows = self.stage(df, layer, table, run_id)
        return self.commit(run_id, [(layer, table, version, rows)])[0]

    def refresh_defined(self, df: DataFrame, layer: str, table: str, run_id: str) -> Commit:
        """``refresh`` for a table that ``define_layer`` created.  Columns that
        differ from it in name, order or type are a ``ColumnMismatch``."""
        def columns(schema: T.StructType) -> list[str]:
            return [f"{f.name} {f.dataType.simpleString()}" for f in schema]

        given, defined = columns(df.schema), columns(self.read(layer, table).schema)
        if given != defined:
            raise ColumnMismatch(f"{layer}.{table} has the columns {defined}, the load has {given}")
        return self.refresh(df, layer, table, run_id)

    # -- reading ---------------------------------------------------------
    def commits(self) -> list[Commit]:
        """All commit records, oldest first.  The log holds one small
        record per table version, never table data."""
        try:
            log = self.spark.read.schema(COMMIT_SCHEMA).json(self.commit_path)
            rows = log.collect()
        except AnalysisException as exc:
            if exc.getCondition() == "PATH_NOT_FOUND":  # no commit yet
                return []
            raise
        out = [Commit(**{**r.asDict(), "mode": r["mode"] or "replace"}) for r in rows]
        return sorted(out, key=lambda c: (c.committed_at, c.version))

    def current(self) -> dict[tuple[str, str], Commit]:
        latest: dict[tuple[str, str], Commit] = {}
        for c in self.commits():
            if c.mode == "replace":
                latest[(c.layer, c.table_name)] = c
        return latest

    def parts(self, layer: str, table: str) -> list[Commit]:
        """Commits making up a table now: its last full version and every
        append after it."""
        out: list[Commit] = []
        for c in self.commits():
            if (c.layer, c.table_name) != (layer, table):
                continue
            out = [c] if c.mode == "replace" else out + [c]
        return out

    def exists(self, layer: str, table: str) -> bool:
        return bool(self.parts(layer, table))

    def read(self, layer: str, table: str, schema: T.StructType | None = None) -> DataFrame:
        """The committed rows of a table.  With ``schema``, a table that was
        never written reads as empty."""
        parts = self.parts(layer, table)
        if not parts:
            if schema is not None:
                return self.spark.createDataFrame([], schema)
            raise LookupError(f"{layer}.{table} has no committed version under {self.root}")
        paths = [self.table_path(layer, table, c.version) for c in parts]
        reader = self.spark.read if schema is None else self.spark.read.schema(schema)
        return reader.parquet(*paths)

    def append(self, df: DataFrame, layer: str, table: str, run_id: str) -> Commit:
        version, rows = self.stage(df, layer, table, run_id)
        return self.commit(run_id, [(layer, table, version, rows)], mode="append")[0]

    def define_layer(self, layer: str, tables: dict[str, T.StructType], run_id: str) -> list[Commit]:
        """Create a layer's tables, typed and empty, replacing any earlier
        definition; all of them switch over in one commit."""
        staged = []
        for name, schema in tables.items():
            version, rows = self.stage(self.spark.createDataFrame([], schema), layer, name, run_id)
            staged.append((layer, name, version, rows))
        return self.commit(run_id, staged)

    def publish_views(self, layer: str, tables: list[str] | tuple[str, ...]) -> None:
        """Register each table's current version as temp view ``<layer>_<table>``."""
        for t in tables:
            self.read(layer, t).createOrReplaceTempView(f"{layer}_{t}")


    def publish_catalog_view(self, layer: str, table: str, name: str) -> None:
        """Create or replace the catalog view ``name`` over the table's current
        version.  Unlike a temp view, it outlives the session wherever the
        session's catalog does; a temp view of that name, which would hide it, goes."""
        paths = [self.table_path(layer, table, c.version).replace("`", "``") for c in self.parts(layer, table)]
        rows = " UNION ALL ".join(f"SELECT * FROM parquet.`{p}`" for p in paths)
        self.spark.catalog.dropTempView(name.split(".")[-1])
        self.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {rows}")


def new_run_id() -> str:
    stamp = _dt.datetime.now(_dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return f"{stamp}-{uuid.uuid4().hex[:6]}"


def commit_frame(spark: SparkSession, commits: list[Commit]) -> DataFrame:
    return spark.createDataFrame(
        [(c.layer, c.table_name, int(c.row_count)) for c in commits],
        "layer string, object_name string, row_count bigint")


def counts_frame(spark: SparkSession, commits: list[Commit], name_col: str) -> DataFrame:
    return (commit_frame(spark, commits)
            .select(F.col("object_name").alias(name_col), "row_count"))
