"""What drives tipping, and next week's demand: both learned with aggregations, so they scale with the data.

``tip_drivers`` explains the tip ratio one factor at a time. Payment type is compared over all trips, every other factor
within a payment type, because cash tips are mostly not recorded and would colour the rest. ``tip_model_holdout`` adds the
same factors up to a prediction and tests it on a month that it has not seen.

``demand_forecast`` is a seasonal mean: the expected trips of a zone in an hour of next week is the average
count of that zone in the same hour of the week over all complete weeks of history, zero hours included.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import day_name
from fareway.session import fresh_dir

PICKUP = "tpep_pickup_datetime"
#: Trips without effect that every level counts besides its own, so that rare levels stay near the mean.
PRIOR_TRIPS = 100
#: Higher tip ratios count as this much in a level's effect; they come from tiny fares.
HIGHEST_RATIO = 1.0
HOLDOUT_COLUMNS = (
    "holdout_month string, payment_type bigint, train_trips bigint, test_trips bigint, baseline_rmse double, model_rmse double"
)


def factor_levels() -> dict[str, Column]:
    """Each factor besides payment type, with a trip's level of it."""
    miles, minutes = F.col("trip_distance"), F.col("trip_duration_minutes")
    return {
        "hour": F.hour(PICKUP).cast("string"),
        "weekday": day_name(F.col(PICKUP).cast("date")),
        "distance": F.when(miles < 1, "<1 mi").when(miles < 3, "1-3 mi").when(miles < 10, "3-10 mi").otherwise("10+ mi"),
        "duration": F.when(minutes < 5, "<5 min").when(minutes < 15, "5-15 min").when(minutes < 30, "15-30 min").otherwise("30+ min"),
        "pickup_zone": F.col("pickup_zone"),
    }


def with_tip_ratio(trips: DataFrame) -> DataFrame:
    """Trips whose tip ratio is a finite number."""
    return trips.where(F.abs("tip_pct") < float("inf"))


def tip_drivers(trips: DataFrame) -> DataFrame:
    """Per factor level: trips, mean tip percentage, its effect, and the factor's explained share of the variance.

    ``trips`` are cleaned trips with ``pickup_zone``. Effects are against the mean of the payment type, or of all trips for
    the factor ``payment_type``, whose rows have no ``payment_type`` of their own. Each trip becomes one pair per factor
    within the scan, and the partial aggregate collapses them before the shuffle.
    """
    nothing = F.lit(None).cast("bigint")
    pairs = [F.struct(F.lit("payment_type").alias("factor"), nothing.alias("payment_type"), F.col("payment_type").cast("string").alias("level"))]
    pairs += [F.struct(F.lit(name).alias("factor"), F.col("payment_type"), level.alias("level")) for name, level in factor_levels().items()]
    levels = (
        with_tip_ratio(trips)
        .select(F.col("tip_pct").alias("y"), F.explode(F.array(*pairs)).alias("p"))
        .groupBy("p.factor", "p.payment_type", "p.level")
        .agg(F.count("*").alias("trip_count"), F.avg("y").alias("mean"), (F.var_pop("y") * F.count("*")).alias("inside"))
    )
    factor = Window.partitionBy("factor", "payment_type")
    n = F.col("trip_count")
    levels = levels.withColumn("effect", F.col("mean") - F.sum(n * F.col("mean")).over(factor) / F.sum(n).over(factor))
    between = F.sum(n * F.col("effect") ** 2).over(factor)
    return levels.select(
        "factor",
        "payment_type",
        "level",
        "trip_count",
        (F.col("mean") * 100).alias("mean_tip_pct"),
        (F.col("effect") * 100).alias("effect_pct_points"),
        F.try_divide(between, between + F.sum("inside").over(factor)).alias("explained_share"),
    )


def _kept(df: DataFrame, label: str) -> DataFrame:
    """A small table written to the shared folder, so that later steps do not derive it again."""
    folder = fresh_dir(df.sparkSession, label)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)


def tip_model_holdout(trips: DataFrame, month: dt.date) -> DataFrame:
    """Errors of predicted tip ratios in the month that begins on ``month``, learned from earlier trips only.

    The baseline predicts the payment type's mean. The model adds an effect for the trip's level of every factor, each
    fitted on what the factors before it leave. Trips are first counted by all their levels, so the fit reads those
    counts and not the trips. Levels and payment types without earlier trips add nothing; without any there are no rows.
    """
    after = dt.date(month.year + month.month // 12, month.month % 12 + 1, 1)
    factors = factor_levels()
    rows = with_tip_ratio(trips).select(
        "payment_type", F.col("tip_pct").alias("y"), F.col(PICKUP).cast("date").alias("day"), *[v.alias(k) for k, v in factors.items()]
    )
    test = rows.where((F.col("day") >= F.lit(month)) & (F.col("day") < F.lit(after)))
    cells = rows.where(F.col("day") < F.lit(month)).groupBy("payment_type", *factors).agg(
        F.count("*").alias("n"), F.sum("y").alias("total"), F.sum(F.least("y", F.lit(HIGHEST_RATIO))).alias("left")
    )
    cells = _kept(cells, "tip-cells")
    overall = cells.agg((F.sum("total") / F.sum("n")).alias("mean")).first()["mean"]
    if overall is None:
        return trips.sparkSession.createDataFrame([], HOLDOUT_COLUMNS)

    means = _kept(
        cells.groupBy("payment_type").agg(
            F.sum("n").alias("train_trips"), (F.sum("total") / F.sum("n")).alias("mean"), (F.sum("left") / F.sum("n")).alias("usual")
        ),
        "tip-means",
    )
    cells = cells.join(means, "payment_type").withColumn("left", F.col("left") - F.col("n") * F.col("usual"))
    test = test.join(means, "payment_type", "left").withColumn("mean", F.coalesce("mean", F.lit(overall)))
    test = test.withColumn("predicted", F.col("mean"))
    for factor in factors:
        effect = (F.sum("left") / (F.sum("n") + PRIOR_TRIPS)).alias("effect")
        effects = _kept(cells.groupBy("payment_type", factor).agg(effect), "tip-effects")
        cells = cells.join(effects, ["payment_type", factor]).withColumn("left", F.col("left") - F.col("n") * F.col("effect")).drop("effect")
        test = test.join(effects, ["payment_type", factor], "left")
        test = test.withColumn("predicted", F.col("predicted") + F.coalesce("effect", F.lit(0.0))).drop("effect")
    return test.groupBy("payment_type").agg(
        F.coalesce(F.max("train_trips"), F.lit(0)).alias("train_trips"),
        F.count("*").alias("test_trips"),
        F.sqrt(F.avg((F.col("y") - F.col("mean")) ** 2)).alias("baseline_rmse"),
        F.sqrt(F.avg((F.col("y") - F.col("predicted")) ** 2)).alias("model_rmse"),
    ).select(F.lit(f"{month:%Y-%m}").alias("holdout_month"), "*")


def demand_forecast(fct: DataFrame, end: dt.date, zone_column: str = "pu_location_id") -> DataFrame:
    """Expected trips per zone for every hour of the week that begins on ``end``.

    ``end`` is the first day after the history: later pickups, such as early rows of the next delivery or wrong dates, are
    left out. All complete weeks before it count alike. With less than one complete week there is no forecast.
    """
    day = F.lit(end.isoformat()).cast("date")
    hourly = (
        fct.where(F.col(PICKUP).cast("date") < day)
        .groupBy(F.col(zone_column).alias("zone"), F.col(PICKUP).cast("date").alias("day"), F.hour(PICKUP).alias("hour"))
        .agg(F.count("*").alias("n"))
        .withColumn("week", F.floor((F.datediff(day, "day") - 1) / 7))
    )
    weeks = fct.where(F.col(PICKUP).cast("date") < day).agg(
        F.floor(F.datediff(day, F.min(F.col(PICKUP).cast("date"))) / 7).alias("weeks")
    ).first()["weeks"] or 0
    slot = [F.weekday("day").alias("weekday"), "hour"]
    by_slot = hourly.where(F.col("week") < weeks).groupBy("zone", *slot).agg((F.sum("n") / float(max(weeks, 1))).alias("expected_trips"))
    grid = (
        hourly.where(F.lit(weeks > 0)).select("zone").distinct()
        .select("zone", F.explode(F.sequence(F.lit(0), F.lit(6))).alias("ahead"))
        .select("zone", F.date_add(day, F.col("ahead")).alias("day"), F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
        .select("zone", "day", F.weekday("day").alias("weekday"), "hour")
    )
    return grid.join(by_slot, ["zone", "weekday", "hour"], "left").select(
        F.col("zone").alias(zone_column),
        (F.col("day").cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.col("hour"))).alias("forecast_hour"),
        F.coalesce(F.col("expected_trips"), F.lit(0.0)).alias("expected_trips"),
    )
