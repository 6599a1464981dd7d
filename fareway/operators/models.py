"""The model chain: staging, outlier filter, enrichment, fact table and calendar dimension.

Each model is a pure ``DataFrame -> DataFrame`` function. Chained, they collapse into one narrow stage of
filters and projections that Catalyst pushes down to the Parquet scan; nothing here shuffles.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway import config
from fareway.functions import (
    calendar_date,
    day_name,
    is_weekend,
    minutes_crossed,
    ntz_literal,
    part,
    safe_ratio,
)

PICKUP = "tpep_pickup_datetime"
DROPOFF = "tpep_dropoff_datetime"


def staging_rule(floor: str = config.STAGING_FLOOR):
    """Plausible timestamps: both set, same calendar year, pickup not after dropoff, pickup at or after the floor."""
    p, d = F.col(PICKUP), F.col(DROPOFF)
    return (
        p.isNotNull()
        & d.isNotNull()
        & (F.year(p) == F.year(d))
        & (p <= d)
        & (p >= ntz_literal(floor))
    )


def outlier_rule(
    floor: str = config.FACT_FLOOR,
    max_fare: float = config.MAX_FARE,
    max_distance: float = config.MAX_DISTANCE,
):
    """Plausible values: 0 < fare <= max, 0 < distance <= max, tip >= 0, pickup at or after the floor.

    NaN compares above every number, so a NaN fare or distance fails its upper bound and a NaN tip passes.
    A NULL in any tested column makes the rule NULL, which drops the row.
    """
    fare, dist, tip = F.col("fare_amount"), F.col("trip_distance"), F.col("tip_amount")
    return (
        (fare > 0)
        & (fare <= max_fare)
        & (dist > 0)
        & (dist <= max_distance)
        & (tip >= 0)
        & (F.col(PICKUP) >= ntz_literal(floor))
    )


def stage_trips(raw: DataFrame, floor: str = config.STAGING_FLOOR) -> DataFrame:
    """Staging model: raw trips with plausible timestamps, every column unchanged, repeated rows kept."""
    return raw.where(staging_rule(floor))


def filter_outliers(staged: DataFrame, **bounds) -> DataFrame:
    """Staged trips with plausible fare, distance and tip, picked up from the fact floor on."""
    return staged.where(outlier_rule(**bounds))


def enrich_trips(filtered: DataFrame) -> DataFrame:
    """Adds trip_duration_minutes (minute boundaries crossed), tip_pct (tip / fare) and fare_per_mile."""
    return filtered.withColumns(
        {
            "trip_duration_minutes": minutes_crossed(PICKUP, DROPOFF),
            "tip_pct": safe_ratio("tip_amount", "fare_amount"),
            "fare_per_mile": safe_ratio("fare_amount", "trip_distance"),
        }
    )


def fact_columns(enriched: DataFrame) -> DataFrame:
    """Projects enriched trips to the twelve fact columns, adding pickup_date and pickup_hour."""
    return enriched.select(
        PICKUP,
        DROPOFF,
        calendar_date(PICKUP).alias("pickup_date"),
        part("hour", PICKUP).alias("pickup_hour"),
        "passenger_count",
        "trip_distance",
        "fare_amount",
        "tip_amount",
        "tip_pct",
        "trip_duration_minutes",
        "fare_per_mile",
        "payment_type",
    )


def cleaned_trips(raw: DataFrame) -> DataFrame:
    """Raw rows through staging, the outlier filter and enrichment: all raw columns plus the three measures."""
    return enrich_trips(filter_outliers(stage_trips(raw)))


def fct_trips(raw: DataFrame) -> DataFrame:
    """Fact table: one row per cleaned trip, twelve columns; no key and no deduplication."""
    return fact_columns(cleaned_trips(raw))


def date_spine(spark: SparkSession, start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """Every day from start to end, both included, as ``date_key``; generated in parallel from a range.

    A reversed range gives no rows.
    """
    ndays = (_dt.date.fromisoformat(end) - _dt.date.fromisoformat(start)).days
    return spark.range(0, max(ndays + 1, 0)).select(
        F.date_add(F.lit(start).cast("date"), F.col("id").cast("int")).alias("date_key")
    )


def dim_date(spark: SparkSession, start: str = config.CALENDAR_START, end: str = config.CALENDAR_END) -> DataFrame:
    """Calendar dimension: date_key, year, month, day, full day name and weekend flag."""
    return date_spine(spark, start, end).select(
        "date_key",
        part("year", "date_key").alias("year"),
        part("month", "date_key").alias("month"),
        part("day", "date_key").alias("day"),
        day_name("date_key").alias("day_name"),
        is_weekend("date_key").alias("is_weekend"),
    )


def dim_zones(zones: DataFrame) -> DataFrame:
    """Zone dimension: key, borough, trimmed zone name, service zone and an airport flag."""
    return zones.select(
        F.col("location_id").alias("zone_key"),
        "borough",
        F.regexp_replace("zone", r"^\s+|\s+$", "").alias("zone_name"),
        "service_zone",
        F.coalesce(F.col("service_zone") == "Airports", F.lit(False)).alias("is_airport"),
    )
