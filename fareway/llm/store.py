"""Results kept between the steps of a job, and keys for rows whose ids can't be relied on."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fareway.operators.joins import small_side
from fareway.session import fresh_dir
from fareway.sources.files import delete_folder

#: Rows that a file can hold before numbers of one file could run into those of the next.
FILE_ROWS = 1 << 36

#: Up to this many rows are left to one task, however idle the others are.
TASK_ROWS = 20_000

# Folders that this process has written with stored(), in order.
_made: list[str] = []


def stored(df: DataFrame, label: str) -> DataFrame:
    """``df`` written as Parquet to a new folder under the shared root and read from there.

    Later steps read the files, so a lost executor costs no more than its own tasks, and values that depend on how rows
    were dealt to tasks stay as they are.
    """
    spark = df.sparkSession
    folder = fresh_dir(spark, label)
    _made.append(folder)
    df.write.parquet(folder)
    return spark.read.schema(df.schema).parquet(folder)


def settled(spark: SparkSession, build: Callable[[], DataFrame], label: str) -> DataFrame:
    """What ``build`` returns, stored; all that it stored on the way is deleted, as nothing needs it any more."""
    before = len(_made)
    result = stored(build(), label)
    for folder in _made[before:-1]:
        delete_folder(spark, folder)
    del _made[before:-1]
    return result


def numbered(docs: DataFrame) -> DataFrame:
    """Each row as ``row``, with a ``number`` of its own that stays the same however often it is read.

    The number follows from the row's place in its file. Rows that don't come straight from files are stored first.
    """
    try:
        docs.select(docs.metadataColumn("_metadata")["row_index"])
    except AnalysisException:
        docs = stored(docs, "rows")
    place = docs.metadataColumn("_metadata")
    rows = docs.select(F.struct(*docs.columns).alias("row"), place["file_path"].alias("file"), place["row_index"].alias("at"))
    files = docs.select(place["file_path"].alias("file")).distinct()
    files = files.select("file", (F.row_number().over(Window.orderBy("file")) - 1).alias("files_before"))
    number = F.col("files_before") * F.lit(FILE_ROWS) + F.col("at")
    return rows.join(small_side(files), "file").select(number.alias("number"), "row")


def spread(docs: DataFrame) -> DataFrame:
    """``docs``, dealt evenly to more tasks if one task would read far more than its share; else as it is.

    A row group of a file is read by one task. A table that was written as one large group would keep one core busy.
    """
    sizes = docs.groupBy(F.spark_partition_id().alias("part")).agg(F.count("*").alias("rows"))
    most, total = sizes.agg(F.max("rows"), F.sum("rows")).first()
    cores = docs.sparkSession.sparkContext.defaultParallelism
    if not total or most <= max(TASK_ROWS, 2 * total // cores):
        return docs
    # By a number and not in turn, which would sort all texts first.
    dealt = docs.withColumn("_at", F.monotonically_increasing_id())
    return dealt.repartition(max(4 * cores, total // TASK_ROWS), "_at").drop("_at")


@contextmanager
def batches_of(spark: SparkSession, rows: int) -> Iterator[None]:
    """Lets what runs inside hand at most ``rows`` rows to Python at once; the session's own setting comes back after it."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(setting)
    spark.conf.set(setting, str(rows))
    try:
        yield
    finally:
        spark.conf.set(setting, before)


def short_batches(spark: SparkSession, rows: int = 1000) -> None:
    """Lets the session hand texts to Python in batches of at most ``rows``, so that a task holds a few megabytes of them."""
    setting = "spark.sql.execution.arrow.maxRecordsPerBatch"
    if not 0 < int(spark.conf.get(setting)) <= rows:
        spark.conf.set(setting, str(rows))
