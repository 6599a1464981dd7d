"""A warehouse for one run of the writing jobs: a load log on top of the existing history, and table folders.

The input folder holds the history so far (``load_log``), the landed-trip feed (``trip_records``) and the
storage listing; all writes go under a fresh folder of the shared root named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway import config
from fareway.session import fresh_dir
from fareway.sources.loadlog import LoadLog, live_files
from fareway.sources.raw_table import DeliveredRowStore, WarehouseStore, stored_path
from fareway.sources.tables import read_table, table_path, trip_records


class Workspace:
    """A warehouse folder with its load log (on top of earlier history) and the contents of landed files."""

    def __init__(self, spark: SparkSession, src_dir: str, root: str | None = None, with_history: bool = True,
                 store=None):
        self.spark = spark
        self.src_dir = src_dir
        self.root = (root or fresh_dir(spark, "warehouse")).rstrip("/")
        history = [table_path(src_dir, "load_log")] if with_history else []
        self.log = LoadLog(spark, f"{self.root}/_load_log", history)
        self._store = store
        #: Version folders that this run has made; only these may be cleaned up.
        self.made: list[str] = []

    @property
    def store(self):
        """Contents of landed files, and of files rewritten in this warehouse by any earlier run.

        Opened on first use, so jobs that never read trips need no trip feed.
        """
        if self._store is None:
            self._store = DeliveredRowStore(
                trip_records(self.spark, self.src_dir), read_table(self.spark, self.src_dir, "trip_records").schema
            )
        return WarehouseStore(self._store, self.root)

    def table_dir(self, table_name: str) -> str:
        return f"{self.root}/{table_name.replace('.', '/')}"

    def new_version_dir(self, table_name: str) -> str:
        """A fresh data folder for a full rewrite of a table; earlier versions stay for time travel."""
        folder = f"{self.table_dir(table_name)}/version={uuid.uuid4().hex[:12]}"
        self.made.append(folder)
        return folder

    def kept(self, df: DataFrame, label: str) -> DataFrame:
        """``df`` written to the run folder and read back, so that it is computed once and outlives lost executors."""
        folder = f"{self.root}/_runs/{label}-{uuid.uuid4().hex[:12]}"
        df.write.parquet(folder)
        return self.spark.read.schema(df.schema).parquet(folder)


def written_files(spark: SparkSession, folder: str, schema: str | StructType) -> DataFrame:
    """``file_path, record_count, file_size`` of every data file under ``folder``, from file metadata."""
    df = spark.read.schema(schema).parquet(folder)
    return df.groupBy(stored_path().alias("file_path")).agg(
        F.count("*").alias("record_count"), F.max("_metadata.file_size").alias("file_size")
    )


def stored_version(ws: Workspace, rows: DataFrame, table_name: str) -> DataFrame:
    """Writes rows to a fresh folder of a table and returns its files."""
    folder = ws.new_version_dir(table_name)
    rows.write.parquet(folder)
    return written_files(ws.spark, folder, rows.schema)


def replacement_rows(ws: Workspace, table_name: str, new_files: DataFrame) -> DataFrame:
    """File actions of a full rewrite: remove every live file of the table, add every new one."""
    old = live_files(ws.log.read(), table_name).select(
        "file_path", F.lit("remove").alias("action"), "record_count", "file_size"
    )
    new = new_files.select("file_path", F.lit("add").alias("action"), "record_count", "file_size")
    return old.unionByName(new)


def replace_table_files(ws: Workspace, table_name: str, new_files: DataFrame, committed_at: str | None,
                        operation: str = "overwrite") -> DataFrame:
    """Logs a full rewrite as one load: remove every live file of the table, add every new one."""
    return ws.log.append(replacement_rows(ws, table_name, new_files), table_name, operation, committed_at)


def inputs_name(table_name: str) -> str:
    """The log name under which the raw files behind a model are recorded."""
    return f"{table_name}.inputs"


def input_changes(log: DataFrame, raw_log: DataFrame, table_name: str) -> DataFrame:
    """Raw files behind a model that come and go: live in ``raw_log`` or in the record of the model, not in both."""
    now = live_files(raw_log, config.RAW_TABLE).select("file_path", "record_count", "file_size")
    then = live_files(log, inputs_name(table_name)).select("file_path", "record_count", "file_size")
    come = now.join(then, "file_path", "left_anti").withColumn("action", F.lit("add"))
    gone = then.join(now, "file_path", "left_anti").withColumn("action", F.lit("remove"))
    return come.unionByName(gone)
