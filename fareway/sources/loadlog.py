"""The load log: an append-only audit table of table writes, one row per file action.

``entry_id, load_id, committed_at, table_name, operation, action, file_path, record_count, file_size``

A load is one commit: every row of a load shares ``load_id`` and ``committed_at``. A path is live in a table
when its latest row for that table, by ``load_id`` then ``entry_id``, has action ``add``. Table history,
time travel and maintenance are all queries over this log; data files are never rewritten to record history.

A ``LoadLog`` reads an optional existing log (earlier history) plus every commit appended under its folder.
Each append is one Parquet write, so a load is either wholly present or absent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway import config
from fareway.sources.files import exists


class LoadLog:
    """A load log stored as Parquet commit files in ``folder``, on top of optional earlier history.

    ``consolidate`` writes the whole log as one snapshot under ``<folder>_snapshots/upto=<load_id>``. Reads take
    the latest snapshot and the commits of later loads. Every writer commits to the same folder, so one that
    opened the log before a consolidation loses nothing. Nothing is deleted.

    Named history that can't be read is an error: a log that seems empty would make every table look empty.
    """

    def __init__(self, spark: SparkSession, folder: str, history: list[str] | None = None):
        self.spark = spark
        self.folder = folder.rstrip("/")
        self.history = list(history or [])
        self.snapshot = self._latest_snapshot()

    def _latest_snapshot(self) -> int | None:
        if not exists(self.spark, f"{self.folder}_snapshots"):
            return None
        found = self.spark.read.parquet(f"{self.folder}_snapshots").agg(F.max("upto")).first()[0]
        return None if found is None else int(found)

    def _read_paths(self, paths: list[str]) -> DataFrame | None:
        if not all(exists(self.spark, path) for path in paths):
            return None
        return self.spark.read.schema(config.ddl(config.LOG_COLUMNS)).parquet(*paths)

    def consolidate(self) -> int | None:
        """Writes every log row as one snapshot and returns the snapshot's last load."""
        rows = self.read()
        upto = rows.agg(F.max("load_id")).first()[0]
        if upto is None:
            return None
        rows.write.mode("overwrite").parquet(f"{self.folder}_snapshots/upto={upto}")
        self.snapshot = int(upto)
        return self.snapshot

    def read(self) -> DataFrame:
        """All log rows, earlier history first."""
        parts = []
        if self.snapshot is not None:
            parts.append(self._read_paths([f"{self.folder}_snapshots/upto={self.snapshot}"]))
        elif self.history:
            parts.append(self.spark.read.schema(config.ddl(config.LOG_COLUMNS)).parquet(*self.history))
        appended = self._read_paths([self.folder])
        if appended is not None:
            parts.append(appended if self.snapshot is None else appended.where(F.col("load_id") > self.snapshot))
        parts = [p for p in parts if p is not None]
        if not parts:
            return self.spark.createDataFrame([], config.ddl(config.LOG_COLUMNS))
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def next_ids(self) -> tuple[int, int]:
        """The next free load_id and entry_id; a single-row aggregate."""
        row = self.read().agg(F.max("load_id").alias("l"), F.max("entry_id").alias("e")).first()
        return (row["l"] or 0) + 1, (row["e"] if row["e"] is not None else -1) + 1

    def append(
        self,
        files: DataFrame,
        table_name: str,
        operation: str,
        committed_at: str | None = None,
        action: Column | str = "add",
    ) -> DataFrame:
        """Appends one load: one row per row of ``files`` (``file_path, record_count, file_size`` and an
        optional ``action`` column). Returns the committed rows, read back from storage."""
        return self.append_loads([(files, table_name, operation)], committed_at, action)

    def append_loads(
        self,
        loads: list[tuple[DataFrame, str, str]],
        committed_at: str | None = None,
        action: Column | str = "add",
    ) -> DataFrame:
        """Appends several loads in one commit, with consecutive load ids in list order.

        Each load is ``(files, table_name, operation)``. Writing them together makes a multi-table change, such
        as replacing every model of a build, visible all at once or not at all.
        """
        load_id, first_entry = self.next_ids()
        when = F.lit(committed_at).cast("timestamp_ntz") if committed_at else F.localtimestamp()
        parts = []
        for i, (files, table_name, operation) in enumerate(loads):
            act = F.col("action") if "action" in files.columns else F.lit(action)
            parts.append(
                files.select(
                    F.lit(i).alias("_part"),
                    F.lit(table_name).alias("table_name"),
                    F.lit(operation).alias("operation"),
                    act.alias("action"),
                    F.col("file_path").cast("string"),
                    F.col("record_count").cast("bigint"),
                    F.col("file_size").cast("bigint"),
                )
            )
        combined = parts[0]
        for p in parts[1:]:
            combined = combined.unionByName(p)
        # A load holds one row per data file, not per trip; numbering them in file order keeps entry ids
        # dense and the same on a retried task, and one write keeps the commit atomic.
        order = Window.orderBy("_part", "file_path", "action")
        rows = combined.select(
            (F.lit(first_entry - 1) + F.row_number().over(order)).cast("bigint").alias("entry_id"),
            (F.lit(load_id) + F.col("_part")).cast("bigint").alias("load_id"),
            when.alias("committed_at"),
            "table_name",
            "operation",
            "action",
            "file_path",
            "record_count",
            "file_size",
        )
        last = load_id + len(loads) - 1
        if combined.limit(1).count() == 0:
            # Nothing changed (a rerun of a compensating or registering job): no commit is written.
            return self.read().where(F.lit(False))
        rows.coalesce(1).write.mode("append").parquet(self.folder)
        return self.read().where(F.col("load_id").between(load_id, last))


def latest_rows(log: DataFrame) -> DataFrame:
    """Per (table_name, file_path): its latest log row, by load_id then entry_id, and whether it is live."""
    order = F.struct("load_id", "entry_id")
    latest = F.max_by(F.struct("action", "record_count", "file_size", "load_id", "committed_at"), order)
    return (
        log.groupBy("table_name", "file_path")
        .agg(latest.alias("r"))
        .select(
            "table_name",
            "file_path",
            F.col("r.action").alias("action"),
            F.col("r.record_count").alias("record_count"),
            F.col("r.file_size").alias("file_size"),
            F.col("r.load_id").alias("load_id"),
            (F.col("r.action") == "add").alias("live"),
        )
    )


def live_files(log: DataFrame, table_name: str | None = None) -> DataFrame:
    """Paths live now (or at the log's end), with the record_count and file_size of their latest row."""
    if table_name is not None:
        log = log.where(F.col("table_name") == table_name)
    return latest_rows(log).where("live").drop("live", "action")


def log_up_to(log: DataFrame, load_id: int | None = None, at: str | None = None) -> DataFrame:
    """Log rows of loads up to and including ``load_id``, or committed at or before ``at``."""
    if load_id is not None:
        log = log.where(F.col("load_id") <= F.lit(load_id))
    if at is not None:
        log = log.where(F.col("committed_at") <= F.lit(at).cast("timestamp_ntz"))
    return log
