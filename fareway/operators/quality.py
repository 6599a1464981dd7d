"""Data-quality checks. Each returns its violations as a DataFrame; a check passes when it finds none.

Checks that cover many columns compute every count in one aggregate, so a table is scanned once.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import ntz_literal
from fareway.operators.joins import small_side

TRIP_KEY = ["vendor_id", "tpep_pickup_datetime", "tpep_dropoff_datetime", "pu_location_id", "do_location_id"]


class CheckFailed(RuntimeError):
    """Raised when a run's data checks find violations."""


def null_counts(df: DataFrame, columns: list[str] | None = None) -> DataFrame:
    """``column_name, failures, passed``: NULL rows of every column (NaN and empty strings are not NULL)."""
    cols = columns or df.columns
    wide = df.agg(*[F.count_if(F.col(f"`{c}`").isNull()).cast("bigint").alias(c) for c in cols])
    long = wide.unpivot([], cols, "column_name", "failures")
    return long.withColumn("passed", F.col("failures") == 0)


def unique_violations(df: DataFrame, column: str) -> DataFrame:
    """``value, occurrences``: non-NULL values held by more than one row."""
    return (
        df.where(F.col(column).isNotNull())
        .groupBy(F.col(column).alias("value"))
        .agg(F.count("*").alias("occurrences"))
        .where(F.col("occurrences") > 1)
    )


def suite(staging: DataFrame, enriched: DataFrame, fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """The seven declared model tests: ``model, column_name, check_name, failures, passed``."""

    def not_null(df: DataFrame, model: str, cols: list[str]) -> DataFrame:
        return null_counts(df, cols).select(
            F.lit(model).alias("model"), "column_name", F.lit("not_null").alias("check_name"), "failures"
        )

    unique_dates = unique_violations(dim_date, "date_key").agg(F.count("*").cast("bigint").alias("failures"))
    parts = [
        not_null(staging, "stg_yellow_taxi_trips", ["tpep_pickup_datetime"]),
        not_null(enriched, "int_trips_enriched", ["tpep_pickup_datetime", "tip_pct", "fare_per_mile"]),
        not_null(fct, "fct_trips", ["tpep_pickup_datetime"]),
        not_null(dim_date, "dim_date", ["date_key"]),
        unique_dates.select(
            F.lit("dim_date").alias("model"),
            F.lit("date_key").alias("column_name"),
            F.lit("unique").alias("check_name"),
            "failures",
        ),
    ]
    out = reduce(DataFrame.unionByName, parts)
    return out.withColumn("passed", F.col("failures") == 0)


def relationships(trips: DataFrame, zones: DataFrame, corrections: DataFrame) -> DataFrame:
    """Non-NULL foreign keys with no parent: trip zones against the lookup, corrections against trips."""
    zone_keys = small_side(zones.select(F.col("location_id").alias("k")).distinct())

    # Trips collapse to one row per pair of zones before anything else, so both zone checks share a scan.
    columns = {"pickup_zone": "pu_location_id", "dropoff_zone": "do_location_id"}
    named = F.array(*[F.struct(F.lit(name).alias("relationship"), F.col(c).alias("k")) for name, c in columns.items()])
    pairs = trips.groupBy(*columns.values()).agg(F.count("*").alias("n"))
    zones_used = pairs.select("n", F.inline(named)).where(F.col("k").isNotNull())

    def orphans_of(name: str) -> Column:
        own = F.col("relationship") == name
        return F.struct(
            F.lit(name).alias("relationship"),
            F.coalesce(F.sum(F.when(own, F.col("n"))), F.lit(0)).alias("orphan_rows"),
            F.count_distinct(F.when(own, F.col("k"))).alias("orphan_keys"),
        )

    zone_orphans = zones_used.join(zone_keys, "k", "left_anti").agg(F.array(*map(orphans_of, columns)).alias("found"))
    zone_orphans = zone_orphans.select(F.inline("found"))

    key_ok = reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in TRIP_KEY])
    child = corrections.where(key_ok).select(*TRIP_KEY)
    # Trips are the large side and a trip key may repeat many times: keep only trips whose key a correction
    # names (a size-checked broadcast of the correction keys), collapse repeats map-side, then anti join.
    wanted = small_side(child.distinct())
    parents = trips.join(wanted, TRIP_KEY, "left_semi").select(*TRIP_KEY).distinct()
    orphans = child.join(parents, TRIP_KEY, "left_anti")
    corr = orphans.groupBy(*TRIP_KEY).agg(F.count("*").alias("n")).agg(
        F.lit("correction_trip").alias("relationship"),
        F.coalesce(F.sum("n"), F.lit(0)).alias("orphan_rows"),
        F.count("*").alias("orphan_keys"),
    )
    out = zone_orphans.unionByName(corr)
    return out.select(
        "relationship", F.col("orphan_rows").cast("bigint"), F.col("orphan_keys").cast("bigint")
    )


def expression_failures(df: DataFrame, table_name: str, rule: str) -> DataFrame:
    """Rows for which a SQL rule is false; a NULL rule is not a failure."""
    return df.agg(
        F.lit(table_name).alias("table_name"),
        F.lit(rule).alias("rule"),
        F.count_if(~F.expr(rule)).cast("bigint").alias("failures"),
    ).withColumn("passed", F.col("failures") == 0)


def contract_violations(
    spark: SparkSession, df: DataFrame, table_name: str, declared: list[tuple[str, str]], required: list[str]
) -> DataFrame:
    """``table_name, column_name, issue, violations`` for missing, extra and retyped columns and NULLs in
    required columns. Names match exactly, case included."""
    actual = {f.name: f.dataType.simpleString() for f in df.schema.fields}
    wanted = dict(declared)
    issues = []
    for name, kind in declared:
        if name not in actual:
            issues.append((table_name, name, "missing", 1))
        elif actual[name] != kind:
            issues.append((table_name, name, "type", 1))
    for name in actual:
        if name not in wanted:
            issues.append((table_name, name, "extra", 1))
    schema = "table_name string, column_name string, issue string, violations bigint"
    # One row per schema difference: this is table metadata, never table rows.
    schema_issues = spark.createDataFrame(issues, schema)
    present = [c for c in required if c in actual]
    if not present:
        return schema_issues
    nulls = (
        null_counts(df, present)
        .where(F.col("failures") > 0)
        .select(
            F.lit(table_name).alias("table_name"),
            "column_name",
            F.lit("nulls").alias("issue"),
            F.col("failures").alias("violations"),
        )
    )
    return schema_issues.unionByName(nulls)


def quarantine_reason() -> F.Column:
    """The first model rule a raw trip breaks, in model order; NULL when the trip is kept."""
    p, d = F.col("tpep_pickup_datetime"), F.col("tpep_dropoff_datetime")
    fare, dist, tip = F.col("fare_amount"), F.col("trip_distance"), F.col("tip_amount")

    def holds(c: F.Column) -> F.Column:
        return F.coalesce(c, F.lit(False))

    return (
        F.when(p.isNull() | d.isNull(), "null_timestamp")
        .when(F.year(p) != F.year(d), "crosses_year")
        .when(p > d, "inverted")
        .when(p < ntz_literal(config.STAGING_FLOOR), "before_2009")
        .when(~holds((fare > 0) & (fare <= config.MAX_FARE)), "bad_fare")
        .when(~holds((dist > 0) & (dist <= config.MAX_DISTANCE)), "bad_distance")
        .when(~holds(tip >= 0), "bad_tip")
        .when(p < ntz_literal(config.FACT_FLOOR), "before_2024")
    )


def freshness(log: DataFrame, store, clock: str, table_name: str = config.RAW_TABLE) -> DataFrame:
    """Per load adding files to the table: files, their rows, the newest pickup, and its age at load time and
    at ``clock``."""
    adds = log.where((F.col("table_name") == table_name) & (F.col("action") == "add"))
    files = adds.select("load_id", "file_path").distinct()
    loads = adds.groupBy("load_id").agg(F.min("committed_at").alias("committed_at"))
    rows = store.rows_of(files)
    per_file = rows.groupBy(F.col("source_file").alias("file_path")).agg(
        F.count("*").alias("n"), F.max("tpep_pickup_datetime").alias("mx")
    )
    per_load = (
        files.join(per_file, "file_path", "left")
        .groupBy("load_id")
        .agg(
            F.count("*").alias("file_count"),
            F.coalesce(F.sum("n"), F.lit(0)).cast("bigint").alias("row_count"),
            F.max("mx").alias("max_pickup"),
        )
    )

    def hours(later: F.Column, earlier: F.Column) -> F.Column:
        seconds = (
            F.datediff(later.cast("date"), earlier.cast("date")).cast("double") * 86400
            + (F.hour(later) - F.hour(earlier)) * 3600
            + (F.minute(later) - F.minute(earlier)) * 60
            + (F.second(later) - F.second(earlier))
        )
        micros = (
            F.date_format(later, "SSSSSS").cast("double") - F.date_format(earlier, "SSSSSS").cast("double")
        ) / 1e6
        return (seconds + micros) / 3600.0

    mx = F.col("max_pickup")
    return loads.join(per_load, "load_id").select(
        "load_id",
        "committed_at",
        F.col("file_count").cast("bigint"),
        "row_count",
        "max_pickup",
        hours(F.col("committed_at"), mx).alias("lag_hours"),
        hours(F.lit(clock).cast("timestamp_ntz"), mx).alias("age_hours"),
    )


FARE_PARTS = ["fare_amount", "extra", "mta_tax", "tip_amount", "tolls_amount", "improvement_surcharge",
              "congestion_surcharge", "airport_fee"]


def fare_component_audit(raw: DataFrame, tolerance: float = 0.015) -> DataFrame:
    """Per delivered file: rows checked, rows whose total_amount differs from the sum of its parts by more
    than ``tolerance`` (a cent plus slack for float rounding), and the largest difference.

    A NULL part counts as 0 (one feed leaves surcharges unset); rows without a total are not checked. A NaN
    part makes the difference NaN, which compares above every number and so counts as a mismatch.
    """
    parts = F.lit(0.0)
    for c in FARE_PARTS:
        parts = parts + F.coalesce(F.col(c), F.lit(0.0))
    diff = F.abs(F.col("total_amount") - parts)
    checked = raw.where(F.col("total_amount").isNotNull()).select("source_file", diff.alias("diff"))
    return checked.groupBy("source_file").agg(
        F.count("*").alias("rows_checked"),
        F.count_if(F.col("diff") > tolerance).alias("mismatched_rows"),
        F.max("diff").alias("max_abs_diff"),
    )
