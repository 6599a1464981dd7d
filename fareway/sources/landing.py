"""The landing bucket: which stored objects are loadable trip files, which are pending, and landing new ones.

Object listings are DataFrames (``object_path, bucket, size_bytes, last_modified, etag``); file contents are
never read to classify them. Path identity is exact: case, blanks, spaces and parentheses all count.
"""

from __future__ import annotations

import os
import shutil
import urllib.request
import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import file_name, landing_key, landing_prefix, path_period, period_string, trip_file_name_period
from fareway.sources.loadlog import live_files

# landing/yellow_taxi/year=YYYY/month=MM/<file name>
_TRIP_PATH = r"^" + config.LANDING_ROOT + r"year=(\d{4})/month=(\d{2})/([^/]+)$"


def list_objects(spark: SparkSession, root: str, bucket: str) -> DataFrame:
    """Lists every file under ``root`` as storage objects (``object_path`` relative to ``root``).

    Uses the ``binaryFile`` source without selecting ``content``, so no file is read, only listed. Spark's
    listing skips names starting with ``_`` or ``.`` (markers and checksums), which are never trip files.
    """
    prefix = root.rstrip("/").removeprefix("file://").removeprefix("file:") + "/"
    files = spark.read.format("binaryFile").option("recursiveFileLookup", "true").load(root)
    full = F.regexp_replace(F.col("path"), "^file:(//)?", "")
    return files.select(
        F.substring(full, F.locate(prefix, full) + len(prefix), 1 << 20).alias("object_path"),
        F.lit(bucket).alias("bucket"),
        F.col("length").alias("size_bytes"),
        F.col("modificationTime").cast("timestamp_ntz").alias("last_modified"),
        F.lit(None).cast("string").alias("etag"),
    )


def storage_listing(objects: DataFrame, prefix: str, suffix: str) -> DataFrame:
    """Stored objects under ``prefix`` whose path ends with ``suffix`` (exact, case-sensitive)."""
    return objects.where(
        F.col("object_path").startswith(prefix) & F.col("object_path").endswith(suffix)
    ).select("object_path", "size_bytes", "last_modified")


def trip_files(objects: DataFrame, bucket: str = config.LANDING_BUCKET) -> DataFrame:
    """Landed trip files: objects under a month folder whose name ends in .parquet and does not start with a dot.

    Adds ``period`` (YYYY-MM from the folders).
    """
    name = F.regexp_extract("object_path", _TRIP_PATH, 3)
    return objects.where(
        (F.col("bucket") == bucket)
        & F.col("object_path").rlike(_TRIP_PATH)
        & name.endswith(".parquet")
        & ~name.startswith(".")
    ).withColumn(
        "period",
        F.concat_ws(
            "-",
            F.regexp_extract("object_path", _TRIP_PATH, 1),
            F.regexp_extract("object_path", _TRIP_PATH, 2),
        ),
    )


def registered_paths(log: DataFrame, table_name: str = config.RAW_TABLE) -> DataFrame:
    """Paths whose latest log action for the table is ``add``."""
    return live_files(log, table_name).select("file_path")


def pending_files(objects: DataFrame, log: DataFrame, table_name: str = config.RAW_TABLE) -> DataFrame:
    """Non-empty landed trip files not registered in the table; an empty log leaves every file pending."""
    return (
        trip_files(objects)
        .where(F.col("size_bytes") > 0)
        .join(
            registered_paths(log, table_name).withColumnRenamed("file_path", "object_path"),
            "object_path",
            "left_anti",
        )
        .select("object_path", "period", "size_bytes", "last_modified")
    )


def validate_landing(objects: DataFrame, bucket: str = config.LANDING_BUCKET) -> DataFrame:
    """Each landing object with the first reason it is not a loadable trip file, or ``ok``."""
    name = file_name("object_path")
    folder_period = path_period("object_path")
    name_period = trip_file_name_period(name)
    reason = (
        F.when(name.startswith("_") | name.startswith("."), "marker")
        .when(~name.endswith(".parquet"), "not_parquet")
        .when(F.col("size_bytes") == 0, "empty")
        .when(
            name_period.isNull() | folder_period.isNull() | (name_period != folder_period),
            "period_mismatch",
        )
        .otherwise("ok")
    )
    return objects.where(F.col("bucket") == bucket).select("object_path", reason.alias("reason"))


def _month_index(text: F.Column) -> F.Column:
    """``year * 12 + month - 1`` of a ``YYYY-MM`` or ``YYYY-M`` text, NULL when it is not a month."""
    pattern = r"^(\d{4})-(\d{1,2})$"
    year = F.regexp_extract(text, pattern, 1)
    month = F.regexp_extract(text, pattern, 2)
    ok = text.rlike(pattern) & (month.cast("int") >= 1) & (month.cast("int") <= 12)
    return F.when(ok, year.cast("bigint") * 12 + month.cast("bigint") - 1)


def period_keys(requests: DataFrame) -> DataFrame:
    """One row per request and month of its range, both ends included, with landing prefix and file key.

    Blanks are trimmed; a NULL end means the start month only; a reversed range or an unreadable start gives
    no rows. The month sequence of one request is bounded by the calendar, not by data volume.
    """
    start = _month_index(F.trim("start_period"))
    end = F.when(F.col("end_period").isNull(), start).otherwise(_month_index(F.trim("end_period")))
    months = F.when(
        start.isNotNull() & end.isNotNull() & (end >= start), F.sequence(start, end)
    ).otherwise(F.array().cast("array<bigint>"))
    exploded = requests.select("request_id", "table_name", F.explode(months).alias("m"))
    year = F.floor(F.col("m") / 12).cast("bigint")
    month = (F.col("m") % 12 + 1).cast("bigint")
    return exploded.select(
        "request_id",
        "table_name",
        year.alias("year"),
        month.alias("month"),
        period_string(year, month).alias("period"),
        landing_prefix(year, month).alias("landing_prefix"),
        landing_key(year, month).alias("file_key"),
    )


def land_plan(
    requests: DataFrame,
    objects: DataFrame,
    first_published: str = config.FIRST_PUBLISHED,
    last_published: str = config.LAST_PUBLISHED,
) -> DataFrame:
    """Per distinct (table, period) requested: present, fetch or missing, with the landed objects' count and bytes."""
    periods = period_keys(requests).select("table_name", "period", "file_key").dropDuplicates(["table_name", "period"])
    stats = trip_files(objects).groupBy("period").agg(
        F.count("*").alias("object_count"),
        F.sum("size_bytes").alias("landed_bytes"),
        F.count_if(F.col("size_bytes") > 0).alias("nonempty"),
    )
    j = periods.join(stats, "period", "left")
    status = (
        F.when(F.coalesce(F.col("nonempty"), F.lit(0)) > 0, "present")
        .when((F.col("period") > last_published) | (F.col("period") < first_published), "missing")
        .otherwise("fetch")
    )
    return j.select(
        "table_name",
        "period",
        status.alias("status"),
        F.coalesce(F.col("object_count"), F.lit(0)).cast("bigint").alias("object_count"),
        F.coalesce(F.col("landed_bytes"), F.lit(0)).cast("bigint").alias("landed_bytes"),
        "file_key",
    )


class FetchFailed(RuntimeError):
    """Raised when files of requested periods could not be fetched."""


def _copy_one(source: str, target: str) -> tuple[str, int]:
    """Copies ``source`` to ``target`` byte for byte via a temporary name, never overwriting an existing target."""
    if os.path.exists(target):
        return "present", os.path.getsize(target)
    os.makedirs(os.path.dirname(target), exist_ok=True)
    tmp = f"{target}.{uuid.uuid4().hex}.tmp"
    with urllib.request.urlopen(source) if "://" in source else open(source, "rb") as src, open(tmp, "wb") as dst:
        shutil.copyfileobj(src, dst, 1 << 20)
    try:
        # A hard link creates the target atomically and fails if another writer landed it first.
        os.link(tmp, target)
        status = "landed"
    except FileExistsError:
        status = "present"
    finally:
        os.remove(tmp)
    return status, os.path.getsize(target)


def land_files(plan: DataFrame, source_template: str, landing_dir: str) -> DataFrame:
    """Fetches every ``fetch`` period of a plan on the executors, one status row per period.

    ``source_template`` is formatted with ``year`` and ``month`` (for example
    ``file:///src/yellow_tripdata_{year}-{month:02d}.parquet`` or an HTTPS address); files land at
    ``landing_dir/<file_key>``. A failed fetch fails only its period.
    """
    landing_dir = landing_dir.rstrip("/")

    def copy(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            out = []
            for row in batch.itertuples(index=False):
                year, month = (int(x) for x in row.period.split("-"))
                source = source_template.format(year=year, month=month)
                if source.startswith("file://"):
                    source = source[len("file://"):]
                target = f"{landing_dir}/{row.file_key}"
                try:
                    status, size = _copy_one(source, target)
                    out.append((row.table_name, row.period, row.file_key, status, size, None))
                except Exception as exc:
                    out.append((row.table_name, row.period, row.file_key, "failed", None, str(exc)))
            yield pd.DataFrame(
                out, columns=["table_name", "period", "file_key", "status", "size_bytes", "error"]
            ).astype({"size_bytes": "Int64"})

    schema = "table_name string, period string, file_key string, status string, size_bytes bigint, error string"
    todo = plan.where(F.col("status") == "fetch").select("table_name", "period", "file_key")
    # One period per task: copies are I/O bound and independent. Spark does not merge a stated number of partitions.
    return todo.repartitionByRange(max(todo.count(), 1), "period").mapInPandas(copy, schema)
