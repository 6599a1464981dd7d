"""The raw trip table: landed files registered in place, read by column name.

Registration writes no data: the table is the set of paths live in the load log, and reading it reads those
files. Two stores of landed file contents are supported: ``ParquetFileStore`` reads the files themselves, and
``DeliveredRowStore`` takes a table of delivered rows tagged with ``source_file`` (as a landed feed is
often kept). Both return the 20 trip columns with ``source_file`` naming the file of each row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from fareway import config
from fareway.operators.joins import small_side
from fareway.sources.loadlog import live_files, log_up_to
from fareway.sources.tables import read_by_name


class DeliveredRowStore:
    """File contents held as rows tagged with the ``source_file`` they were delivered in."""

    def __init__(self, rows: DataFrame, schema: StructType | None = None):
        self.rows = rows
        self.schema = schema or rows.schema

    def schema_of(self, path: str) -> StructType:
        """The columns in which a file was delivered; all files of a feed share them."""
        return StructType([f for f in self.schema if f.name != "source_file"])

    def rows_of(self, paths: DataFrame) -> DataFrame:
        """Rows of the files listed in ``paths.file_path``; a path listed twice is read once."""
        wanted = small_side(paths.select(F.col("file_path").alias("source_file")).distinct())
        return self.rows.join(wanted, "source_file", "left_semi").select(*config.TRIP_COLUMN_NAMES)

    def row_counts(self, paths: DataFrame) -> DataFrame:
        """``file_path, actual_count`` for every listed path, 0 for a path with no rows."""
        wanted = small_side(paths.select("file_path").distinct())
        counts = (
            self.rows.join(wanted.withColumnRenamed("file_path", "source_file"), "source_file", "left_semi")
            .groupBy("source_file")
            .agg(F.count("*").alias("actual_count"))
            .withColumnRenamed("source_file", "file_path")
        )
        return wanted.join(counts, "file_path", "left").select(
            "file_path", F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint").alias("actual_count")
        )


class ParquetFileStore:
    """Landed Parquet files under ``root``; object paths in the log are relative to it."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def schema_of(self, path: str) -> StructType:
        """The columns that the file itself declares."""
        return self.spark.read.parquet(f"{self.root}/{path}").schema

    def rows_of(self, paths: DataFrame) -> DataFrame:
        # The file list is metadata the scan needs on the driver anyway; its size is the number of files.
        files = [r["file_path"] for r in paths.select("file_path").distinct().collect()]
        if not files:
            return self.spark.createDataFrame([], config.ddl(config.TRIP_COLUMNS))
        data_cols = [c for c in config.TRIP_COLUMNS if c[0] != "source_file"]
        df = read_by_name(self.spark, [f"{self.root}/{f}" for f in files], data_cols)
        root = self.root.removeprefix("file://").removeprefix("file:") + "/"
        full = F.expr("url_decode(_metadata.file_path)")
        start = F.locate(root, full) + len(root)
        return df.withColumn("source_file", F.substring(full, start, 1 << 20)).select(*config.TRIP_COLUMN_NAMES)

    def row_counts(self, paths: DataFrame) -> DataFrame:
        rows = self.rows_of(paths)
        counts = rows.groupBy(F.col("source_file").alias("file_path")).agg(F.count("*").alias("actual_count"))
        return paths.select("file_path").distinct().join(counts, "file_path", "left").select(
            "file_path", F.coalesce(F.col("actual_count"), F.lit(0)).cast("bigint").alias("actual_count")
        )


def stored_path() -> Column:
    """The path of each row's file as file systems take it; Spark's metadata has it URL-encoded."""
    return F.url_decode(F.replace(F.col("_metadata.file_path"), F.lit("+"), F.lit("%2B")))


class WarehouseStore:
    """Reads files under the warehouse folder ``root`` as Parquet, and all others from the store of landed files.

    Rewritten files keep every column, ``source_file`` included, so compaction leaves the rows unchanged. Which file lies
    where follows from its path in the log, so every process reads the same rows.
    """

    def __init__(self, landed, root: str):
        self.landed = landed
        self.inside = f"{root.split(':', 1)[-1].rstrip('/')}/".replace("//", "/")

    def schema_of(self, path: str) -> StructType:
        """The columns of a landed file."""
        return self.landed.schema_of(path)

    def _split(self, paths: DataFrame) -> tuple[DataFrame, DataFrame | None]:
        """The landed paths, and the rows of the rewritten files with their ``_file``."""
        inside = F.contains(F.col("file_path"), F.lit(self.inside))
        # The file list is metadata the scan needs on the driver anyway; its size is the number of rewritten files.
        files = [r["file_path"] for r in paths.where(inside).select("file_path").distinct().collect()]
        if not files:
            return paths, None
        rows = read_by_name(paths.sparkSession, files).withColumn("_file", stored_path())
        return paths.where(~inside), rows

    def rows_of(self, paths: DataFrame) -> DataFrame:
        landed, rewritten = self._split(paths)
        rows = self.landed.rows_of(landed)
        return rows if rewritten is None else rows.unionByName(rewritten.select(*config.TRIP_COLUMN_NAMES))

    def row_counts(self, paths: DataFrame) -> DataFrame:
        landed, rewritten = self._split(paths)
        counts = self.landed.row_counts(landed)
        if rewritten is None:
            return counts
        return counts.unionByName(rewritten.groupBy(F.col("_file").alias("file_path")).agg(F.count("*").alias("actual_count")))


def raw_table_scan(log: DataFrame, store, table_name: str = config.RAW_TABLE) -> DataFrame:
    """The raw table's current rows: rows of files currently registered; nothing is cleaned."""
    return store.rows_of(live_files(log, table_name))


def read_as_of(
    log: DataFrame, store, load_id: int | None = None, at: str | None = None, table_name: str = config.RAW_TABLE
) -> DataFrame:
    """The raw table's rows as they were after a load, or at a time; later loads never show."""
    return store.rows_of(live_files(log_up_to(log, load_id, at), table_name))


def read_increment(log: DataFrame, store, start: str, end: str, table_name: str = config.RAW_TABLE) -> DataFrame:
    """Rows of files live at ``end`` but not at ``start`` (loads committed in ``(start, end]``)."""
    at_end = live_files(log_up_to(log, at=end), table_name).select("file_path")
    at_start = live_files(log_up_to(log, at=start), table_name).select("file_path")
    return store.rows_of(at_end.join(at_start, "file_path", "left_anti"))
