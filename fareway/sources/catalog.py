"""Reading a logged table's current files, and entering DataFrames as views for Spark SQL."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.sources.loadlog import live_files
from fareway.sources.raw_table import stored_path


def table_scan(spark: SparkSession, log: DataFrame, table_name: str, columns: list[tuple[str, str]],
               folder: str | None = None) -> DataFrame:
    """The table's current rows: its live data files read with the declared columns (by name).

    With the table's ``folder``, columns can also come from the names of the folders below it.
    """
    # The file list is metadata the scan needs on the driver anyway; its size is the number of live files.
    files = [r["file_path"] for r in live_files(log, table_name).select("file_path").collect()]
    if not files:
        return spark.createDataFrame([], config.ddl(columns))
    options = {"basePath": folder} if folder else {}
    return spark.read.schema(config.ddl(columns)).options(**options).parquet(*files).select(*[name for name, _ in columns])


def shared_path(column: str) -> Column:
    """The path by which the log knows a row's part of a file that several loads share: the file and a column's value."""
    return F.concat(stored_path(), F.lit(f"#{column}="), F.coalesce(F.col(column).cast("string"), F.lit("null")))


def shared_scan(spark: SparkSession, log: DataFrame, table_name: str, columns: list[tuple[str, str]], shared_by: str,
                folder: str) -> DataFrame:
    """The current rows of a table whose small loads share data files, each with its own values of ``shared_by``.

    Files that the log names as a whole are read too; ``shared_by`` then comes from the names of the folders below ``folder``.
    """
    mark = f"#{shared_by}="
    partly = F.contains("file_path", F.lit(mark))
    rows = table_scan(spark, log.where(~partly), table_name, columns, folder)
    live = live_files(log.where(partly), table_name).select(F.col("file_path").alias("_part"))
    files = [r["file"] for r in live.select(F.substring_index("_part", mark, 1).alias("file")).distinct().collect()]
    if not files:
        return rows
    parts = spark.read.schema(config.ddl(columns)).parquet(*files).withColumn("_part", shared_path(shared_by))
    return parts.join(live, "_part", "left_semi").select(*rows.columns).unionByName(rows)


def register_views(spark: SparkSession, tables: dict[str, DataFrame]) -> list[str]:
    """Exposes DataFrames to Spark SQL as temporary views; the views stay lazy."""
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return sorted(tables)
