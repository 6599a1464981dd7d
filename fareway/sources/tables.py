"""Reading the input tables of a source folder.

Every table is one Parquet dataset named ``<folder>/<name>.parquet``. Trip rows are read with the declared trip
schema, which binds file columns by name: a column a file lacks reads as NULL, and extra columns are ignored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from fareway import config


def table_path(src_dir: str, name: str) -> str:
    """The Parquet path of one table in a source folder."""
    return f"{src_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, src_dir: str, name: str) -> DataFrame:
    """One input table as stored."""
    return spark.read.parquet(table_path(src_dir, name))


def read_by_name(spark: SparkSession, paths: list[str] | str, columns=config.TRIP_COLUMNS) -> DataFrame:
    """Parquet files bound to a declared schema by column name; absent columns read as NULL."""
    if isinstance(paths, str):
        paths = [paths]
    return spark.read.schema(config.ddl(columns)).parquet(*paths)


def trip_records(spark: SparkSession, src_dir: str) -> DataFrame:
    """Delivered trip rows, one per meter record, each naming the landed file it came from."""
    return read_by_name(spark, table_path(src_dir, "trip_records"))


def load_log_table(spark: SparkSession, src_dir: str) -> DataFrame:
    """The load log of earlier table writes."""
    return read_by_name(spark, table_path(src_dir, "load_log"), config.LOG_COLUMNS)


def storage_objects(spark: SparkSession, src_dir: str) -> DataFrame:
    """The listing of stored objects in the landing and warehouse buckets."""
    return read_table(spark, src_dir, "storage_objects")


def ingest_requests(spark: SparkSession, src_dir: str) -> DataFrame:
    """Requests to ingest ranges of monthly periods."""
    return read_table(spark, src_dir, "ingest_requests")


def trip_corrections(spark: SparkSession, src_dir: str) -> DataFrame:
    """The correction feed for delivered trips."""
    return read_table(spark, src_dir, "trip_corrections")


def append_batches(spark: SparkSession, src_dir: str) -> DataFrame:
    """Batches of rows for the declared-schema table."""
    return read_table(spark, src_dir, "append_batches")


def taxi_zones(spark: SparkSession, src_dir: str) -> DataFrame:
    """The zone lookup."""
    return read_table(spark, src_dir, "taxi_zones")


def zone_snapshots(spark: SparkSession, src_dir: str) -> DataFrame:
    """The zone lookup as exported on several dates."""
    return read_table(spark, src_dir, "zone_snapshots")
