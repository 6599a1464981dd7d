"""How many trips are under way at once, hour by hour.

Every trip adds one at its pickup and takes one away at its dropoff. Changes are summed per moment before anything is
ordered, and running sums start anew each hour from the number of trips carried into it, so no window covers more than
one hour of distinct moments.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

HOUR = 3_600_000_000  # microseconds


def trips_under_way(trips: DataFrame, dim_date: DataFrame) -> DataFrame:
    """Peak and average number of trips under way in every hour of the calendar's days.

    A trip is under way from its pickup, included, to its dropoff, excluded. Wall-clock times are taken as they are, with
    60 minutes in every hour. Hours without trips have 0 of both.
    """
    def moment(column: str) -> Column:
        """Wall-clock microseconds since 1970, whatever the session's time zone."""
        minutes = (F.unix_date(F.col(column).cast("date")) * 24 + F.hour(column)).cast("long") * 60 + F.minute(column)
        return minutes * 60_000_000 + (F.extract(F.lit("SECOND"), F.col(column)) * 1_000_000).cast("long")

    times = trips.select(moment("tpep_pickup_datetime").alias("a"), moment("tpep_dropoff_datetime").alias("b")).where("a < b")
    ends = F.explode(F.array(F.struct(F.col("a").alias("at"), F.lit(1).alias("step")), F.struct(F.col("b").alias("at"), F.lit(-1).alias("step"))))
    changes = times.select(ends.alias("e")).groupBy(F.col("e.at").alias("at")).agg(F.sum("e.step").alias("step"))
    changes = changes.withColumn("h", F.floor(F.col("at") / HOUR))

    # Trips carried into each hour: a running sum over one row per hour, bounded by the calendar.
    hours = dim_date.select("date_key", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    hours = hours.select("date_key", "hour", (F.unix_date("date_key") * 24 + F.col("hour")).cast("long").alias("h"))
    per_hour = changes.groupBy("h").agg(F.sum("step").alias("net")).join(hours, "h", "full")
    before = Window.orderBy("h").rowsBetween(Window.unboundedPreceding, -1)
    carried = per_hour.withColumn("carried", F.coalesce(F.sum("net").over(before), F.lit(0)))
    starts = carried.select("h", (F.col("h") * HOUR).alias("at"), F.col("carried").alias("step"))

    # From each moment to the next one of the hour, the number of trips stays the same.
    order = Window.partitionBy("h").orderBy("at")
    points = changes.select("h", "at", "step").unionByName(starts).groupBy("h", "at").agg(F.sum("step").alias("step"))
    levels = points.select(
        "h",
        F.sum("step").over(order).alias("busy"),
        (F.coalesce(F.lead("at").over(order), (F.col("h") + 1) * HOUR) - F.col("at")).alias("lasting"),
    )
    found = levels.groupBy("h").agg(F.max("busy").alias("peak"), (F.sum(F.col("busy") * F.col("lasting")) / HOUR).alias("mean"))
    return hours.join(found, "h", "left").select(
        "date_key",
        F.col("hour").cast("bigint").alias("hour"),
        F.coalesce("peak", F.lit(0)).cast("bigint").alias("peak_trips"),
        F.coalesce("mean", F.lit(0.0)).alias("avg_trips"),
    )
