"""Delivered trips with the correction feed applied, stored by month and kept up to date file by file.

The first run stores all delivered trips as corrected. Later runs look for the stored files that hold a row to change,
write only those anew together with the trips of newly delivered files, and swap them in by one commit. The load log also
records which delivered files the table holds and which trip keys corrections have found.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import year_month
from fareway.operators.joins import small_side
from fareway.operators.quality import TRIP_KEY
from fareway.plans.maintenance import latest_corrections, with_corrections
from fareway.plans.modeling import MONTH_COLUMN, write_by_month
from fareway.plans.stored_models import stored_rows
from fareway.plans.workspace import Workspace, inputs_name, replacement_rows, stored_version, written_files
from fareway.sources.catalog import table_scan
from fareway.sources.loadlog import live_files
from fareway.sources.raw_table import stored_path
from fareway.sources.tables import trip_corrections, trip_records

CORRECTED_TABLE = "raw.trips_corrected"
#: Trip keys of corrections that have found a trip, also of trips that were deleted by one.
FOUND_TABLE = f"{CORRECTED_TABLE}.found"
#: Corrections of the last feed that name no delivered trip.
UNMATCHED_TABLE = "reports.unmatched_corrections"
KEY_COLUMNS = [c for c in config.TRIP_COLUMNS if c[0] in TRIP_KEY]


def delivered_files(delivered: DataFrame) -> DataFrame:
    """``file_path, record_count, file_size`` of every file in a feed of delivered rows; its size is unknown."""
    return delivered.groupBy(F.coalesce("source_file", F.lit("")).alias("file_path")).agg(
        F.count("*").alias("record_count"), F.lit(None).cast("long").alias("file_size")
    )


def corrected_rows(stored: DataFrame, latest: DataFrame) -> DataFrame:
    """The trip keys that corrections find, with the ``file_path`` of each row and whether it ``changes``."""
    new_values = ~F.col("fare_amount").eqNullSafe(F.col("new_fare")) | ~F.col("tip_amount").eqNullSafe(F.col("new_tip"))
    changes = (F.col("op") == "D") | ((F.col("op") == "U") & new_values)
    return stored.join(latest, TRIP_KEY).select(*TRIP_KEY, "file_path", changes.alias("changes"))


def correct_trips(ws: Workspace, delivered: DataFrame, corrections: DataFrame, committed_at: str | None = None) -> None:
    """Brings the stored corrected trips in step with the delivered trips and a feed of corrections.

    Only files with a row to change are rewritten, and months without corrections aren't read. If a delivered file is
    gone or has another number of rows, or no trip is stored, the table is built anew. Earlier loads stay readable. The same feed again leaves
    every file of the table in place.
    """
    log = ws.log.read()
    latest = small_side(ws.kept(latest_corrections(corrections), "latest-corrections"))
    now = ws.kept(delivered_files(delivered), "delivered-files")
    then = live_files(log, inputs_name(CORRECTED_TABLE)).select(now.columns)
    same = ["file_path", "record_count"]
    come = now.join(then, same, "left_anti")
    before = live_files(log, CORRECTED_TABLE)
    anew = before.isEmpty() or not then.join(now, same, "left_anti").isEmpty()

    rows, searched = delivered, delivered.withColumn("file_path", F.lit(None).cast("string"))
    if not anew:
        fresh = small_side(come.select("file_path"))
        rows = rows.join(fresh, F.coalesce("source_file", F.lit("")) == fresh["file_path"], "left_semi")
        # One entry per calendar month.
        months = [r[0] for r in latest.select(year_month("tpep_pickup_datetime")).distinct().collect()]
        stored = stored_rows(ws, CORRECTED_TABLE, config.TRIP_COLUMNS, log).where(F.col(MONTH_COLUMN).isin(months))
        searched = stored.withColumn("file_path", stored_path()).drop(MONTH_COLUMN).unionByName(
            rows.withColumn("file_path", F.lit(None).cast("string"))
        )
    hits = ws.kept(corrected_rows(searched, latest), "corrected-rows")

    if not anew:
        touched = hits.where("changes AND file_path IS NOT NULL").select("file_path").distinct()
        before = ws.kept(before.join(touched, "file_path", "left_semi"), "touched-files")
        old = stored_rows(ws, CORRECTED_TABLE, config.TRIP_COLUMNS, log.join(before, "file_path", "left_semi"))
        rows = old.drop(MONTH_COLUMN).unionByName(rows)
    loads = []
    if anew or not before.isEmpty() or not come.isEmpty():
        folder = ws.new_version_dir(CORRECTED_TABLE)
        write_by_month(with_corrections(rows, latest), folder)
        after = written_files(ws.spark, folder, config.ddl([*config.TRIP_COLUMNS, (MONTH_COLUMN, "string")]))
        columns = ["file_path", "action", "record_count", "file_size"]
        swap = before.withColumn("action", F.lit("remove")).select(columns).unionByName(
            after.withColumn("action", F.lit("add")).select(columns)
        )
        inputs = replacement_rows(ws, inputs_name(CORRECTED_TABLE), now) if anew else come
        loads = [(swap, CORRECTED_TABLE, "merge"), (inputs, inputs_name(CORRECTED_TABLE), "merge")]

    known = table_scan(ws.spark, log.where(F.lit(not anew)), FOUND_TABLE, KEY_COLUMNS)
    found = hits.select(known.columns).distinct().join(known, TRIP_KEY, "left_anti")
    keys = stored_version(ws, found, FOUND_TABLE)
    unmatched = corrections.dropDuplicates(["correction_id"]).join(
        known.unionByName(hits.select(known.columns)), TRIP_KEY, "left_anti"
    )
    report = stored_version(ws, unmatched, UNMATCHED_TABLE)
    loads += [
        (replacement_rows(ws, FOUND_TABLE, keys) if anew else keys.withColumn("action", F.lit("add")), FOUND_TABLE, "merge"),
        (replacement_rows(ws, UNMATCHED_TABLE, report), UNMATCHED_TABLE, "overwrite"),
    ]
    ws.log.append_loads(loads, committed_at)


def merge_trips(spark: SparkSession, src_dir: str, root: str | None = None) -> DataFrame:
    """Applies the correction feed to every delivered trip and returns the stored trips.

    A lasting warehouse ``root`` keeps them, and later runs rewrite only the files that hold a row to change.
    """
    ws = Workspace(spark, src_dir, root, with_history=False)
    correct_trips(ws, trip_records(spark, src_dir), trip_corrections(spark, src_dir))
    return stored_rows(ws, CORRECTED_TABLE, config.TRIP_COLUMNS).drop(MONTH_COLUMN)
