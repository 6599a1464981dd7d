"""Learning jobs over cleaned trips: what drives tipping, and next week's hourly demand per pickup zone."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fareway.functions import path_period
from fareway.operators import learning, models
from fareway.operators.joins import small_side
from fareway.sources.tables import taxi_zones, trip_records


def trips_with_zone(spark: SparkSession, src_dir: str) -> DataFrame:
    """Cleaned trips with ``pickup_zone``: the zone's number, and its name where the lookup has one."""
    zones = small_side(taxi_zones(spark, src_dir).select(F.col("location_id").alias("pu_location_id"), "zone"))
    trips = models.cleaned_trips(trip_records(spark, src_dir)).join(zones, "pu_location_id", "left")
    return trips.withColumn("pickup_zone", F.concat_ws(" ", F.col("pu_location_id").cast("string"), "zone"))


def last_delivered_month(spark: SparkSession, src_dir: str) -> dt.date:
    """First day of the latest month that a delivered file is for."""
    last = trip_records(spark, src_dir).agg(F.max(path_period("source_file")).alias("period")).first()["period"] or "1970-01"
    return dt.date.fromisoformat(f"{last}-01")


def tip_drivers(spark: SparkSession, src_dir: str) -> DataFrame:
    """How payment type and, within it, hour, weekday, distance, duration and pickup zone explain the tip ratio."""
    return learning.tip_drivers(trips_with_zone(spark, src_dir))


def tip_model_holdout(spark: SparkSession, src_dir: str) -> DataFrame:
    """Prediction error of the tip factors on the last delivered month, learned from the trips before it."""
    return learning.tip_model_holdout(trips_with_zone(spark, src_dir), last_delivered_month(spark, src_dir))


def demand_forecast(spark: SparkSession, src_dir: str) -> DataFrame:
    """Expected trips per pickup zone for each hour of the week after the last delivered month."""
    last = last_delivered_month(spark, src_dir)
    end = dt.date(last.year + last.month // 12, last.month % 12 + 1, 1)
    return learning.demand_forecast(models.cleaned_trips(trip_records(spark, src_dir)), end)
