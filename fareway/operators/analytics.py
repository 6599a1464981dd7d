"""Reports over raw trips and the fact table.

All are hash aggregates: Spark combines rows map-side before the shuffle, so a hot key (one pickup zone holds
about a tenth of all trips) costs one partial row per task, not a skewed partition. Windows run only over
aggregated rows whose count is bounded by the calendar and the zone lookup, never over trip rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from fareway.functions import day_name, ntz_literal, part, path_period, year_month
from fareway.operators.joins import small_side

PICKUP = "tpep_pickup_datetime"


def _mean_pct(c: str = "tip_pct") -> Column:
    """Mean of a ratio as a percentage; a NaN ratio makes the mean NaN."""
    return F.avg(c) * 100


def hourly_kpis(fct: DataFrame) -> DataFrame:
    """Trips, fare revenue (2 places) and mean tip percentage (1 place) by pickup hour, ordered by hour."""
    return (
        fct.groupBy("pickup_hour")
        .agg(
            F.count("*").alias("trip_count"),
            F.round(F.sum("fare_amount"), 2).alias("total_revenue"),
            F.round(_mean_pct(), 1).alias("avg_tip_pct"),
        )
        .orderBy("pickup_hour")
    )


def range_profile(raw: DataFrame) -> DataFrame:
    """Minimum and maximum of fare, distance and tip; counts of non-positive fares and distances and of
    negative tips."""

    def count(cond: Column) -> Column:
        return F.sum(F.when(cond, 1).otherwise(0)).cast("bigint")

    fare, dist, tip = F.col("fare_amount"), F.col("trip_distance"), F.col("tip_amount")
    # NaN orders above every number: it never satisfies `<= 0` or `< 0`, and it wins `max`.
    return raw.agg(
        F.min(fare).alias("min_fare"),
        F.max(fare).alias("max_fare"),
        F.min(dist).alias("min_dist"),
        F.max(dist).alias("max_dist"),
        F.min(tip).alias("min_tip"),
        F.max(tip).alias("max_tip"),
        count(fare <= 0).alias("zero_or_neg_fare_count"),
        count(dist <= 0).alias("zero_dist_count"),
        count(tip < 0).alias("neg_tip_count"),
    )


def time_bounds(raw: DataFrame) -> DataFrame:
    """Earliest and latest pickup."""
    return raw.agg(F.min(PICKUP).alias("min_pickup"), F.max(PICKUP).alias("max_pickup"))


def count_before(raw: DataFrame, cutoff: str) -> DataFrame:
    """Rows picked up strictly before ``cutoff``."""
    return raw.agg(F.count_if(F.col(PICKUP) < ntz_literal(cutoff)).cast("bigint").alias("row_count"))


def inverted_intervals(trips: DataFrame, n: int = 20) -> DataFrame:
    """Up to ``n`` trips whose pickup is later than their dropoff."""
    return (
        trips.where(F.col(PICKUP) > F.col("tpep_dropoff_datetime"))
        .select(PICKUP, "tpep_dropoff_datetime")
        .limit(n)
    )


def named_metrics(fct: DataFrame, dimensions: dict[str, Column] | None = None) -> DataFrame:
    """Named metrics (trip_count, total_revenue, avg_trip_distance) over chosen dimensions.

    ``dimensions`` maps output names to expressions; the default is pickup month and payment type.
    """
    dims = dimensions or {"pickup_month": year_month(PICKUP), "payment_type": F.col("payment_type")}
    metrics = {
        "trip_count": F.count("*"),
        "total_revenue": F.sum("fare_amount"),
        "avg_trip_distance": F.avg("trip_distance"),
    }
    return fct.groupBy(*[e.alias(n) for n, e in dims.items()]).agg(*[e.alias(n) for n, e in metrics.items()])


def daily_kpis(fct: DataFrame, dim_date: DataFrame) -> DataFrame:
    """One row per calendar day: trips, fare revenue and mean tip percentage; zero trips on a day without any."""
    daily = fct.groupBy(F.col("pickup_date").alias("date_key")).agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_revenue"),
        _mean_pct().alias("avg_tip_pct"),
    )
    return dim_date.select("date_key", "day_name", "is_weekend").join(daily, "date_key", "left").select(
        "date_key",
        "day_name",
        "is_weekend",
        F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
        F.coalesce(F.col("total_revenue"), F.lit(0.0)).alias("total_revenue"),
        "avg_tip_pct",
    )


def weekday_hour_demand(fct: DataFrame) -> DataFrame:
    """Trips, revenue and mean tip percentage by day name and pickup hour."""
    return fct.groupBy(day_name("pickup_date").alias("day_name"), "pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_revenue"),
        _mean_pct().alias("avg_tip_pct"),
    )


def tip_by_payment_hour(fct: DataFrame) -> DataFrame:
    """Share of tipped trips, mean tip percentage and mean fare by payment type and pickup hour."""
    tip = F.col("tip_amount")
    tipped = F.when((tip > 0) & ~F.isnan(tip), 1.0).otherwise(0.0)
    return fct.groupBy("payment_type", "pickup_hour").agg(
        F.count("*").alias("trip_count"),
        F.avg(tipped).alias("tipped_share"),
        _mean_pct().alias("avg_tip_pct"),
        F.avg("fare_amount").alias("avg_fare"),
    )


def zone_hourly_demand(enriched: DataFrame) -> DataFrame:
    """Trips, revenue, mean tip percentage and mean duration by pickup zone and hour."""
    return enriched.groupBy("pu_location_id", part("hour", PICKUP).alias("pickup_hour")).agg(
        F.count("*").alias("trip_count"),
        F.sum("fare_amount").alias("total_revenue"),
        _mean_pct().alias("avg_tip_pct"),
        F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
    )


def top_routes(enriched: DataFrame, k: int = 10) -> DataFrame:
    """Per pickup month, the ``k`` busiest (pickup zone, dropoff zone) pairs with their mean fare."""
    pairs = enriched.groupBy(
        year_month(PICKUP).alias("pickup_month"), "pu_location_id", "do_location_id"
    ).agg(F.count("*").alias("trip_count"), F.avg("fare_amount").alias("avg_fare"))
    w = Window.partitionBy("pickup_month").orderBy(
        F.desc("trip_count"), F.asc("pu_location_id"), F.asc("do_location_id")
    )
    return (
        pairs.withColumn("route_rank", F.row_number().over(w).cast("bigint"))
        .where(F.col("route_rank") <= k)
        .select("pickup_month", "route_rank", "pu_location_id", "do_location_id", "trip_count", "avg_fare")
    )


def zone_revenue_rank(enriched: DataFrame) -> DataFrame:
    """Pickup zones ranked by fare revenue within each month, with their share of the month's revenue."""
    zones = enriched.groupBy(year_month(PICKUP).alias("pickup_month"), "pu_location_id").agg(
        F.sum("fare_amount").alias("total_revenue")
    )
    month = Window.partitionBy("pickup_month")
    ranked = Window.partitionBy("pickup_month").orderBy(F.desc("total_revenue"))
    return zones.select(
        "pickup_month",
        "pu_location_id",
        "total_revenue",
        (F.col("total_revenue") / F.sum("total_revenue").over(month)).alias("revenue_share"),
        F.rank().over(ranked).cast("bigint").alias("revenue_rank"),
    )


def rolling_7day_trips(fct: DataFrame, dim_date: DataFrame, days: int = 7) -> DataFrame:
    """Per calendar day: its trips and the trailing ``days``-day total of trips and revenue.

    Each day's totals are spread to the ``days`` dates whose window holds it, then summed per date: an
    equi-aggregation over daily rows, with no range join and no trip-level window.
    """
    daily = fct.groupBy("pickup_date").agg(F.count("*").alias("n"), F.sum("fare_amount").alias("rev"))
    spread = daily.select(
        "pickup_date", "n", "rev", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("offset")
    ).select(F.date_add("pickup_date", F.col("offset")).alias("date_key"), "n", "rev", "offset")
    totals = spread.groupBy("date_key").agg(
        F.sum(F.when(F.col("offset") == 0, F.col("n"))).alias("trip_count"),
        F.sum("n").alias("trips_7d"),
        F.sum("rev").alias("revenue_7d"),
    )
    return (
        dim_date.select("date_key")
        .join(totals, "date_key", "left")
        .select(
            "date_key",
            F.coalesce(F.col("trip_count"), F.lit(0)).cast("bigint").alias("trip_count"),
            F.coalesce(F.col("trips_7d"), F.lit(0)).cast("bigint").alias("trips_7d"),
            F.coalesce(F.col("revenue_7d"), F.lit(0.0)).alias("revenue_7d"),
        )
    )


def _previous_month(column: str) -> Column:
    """The value of ``column`` one calendar month before, over rows with a month number ``m``; NULL after a gap.

    The window has no partition: it runs over one row per month, not over trips.
    """
    by_month = Window.orderBy("m")
    return F.when(F.lag("m").over(by_month) == F.col("m") - 1, F.lag(column).over(by_month))


def monthly_trend(fct: DataFrame) -> DataFrame:
    """Monthly trips and revenue with the previous calendar month's trips and the growth against it."""
    idx = (F.year(PICKUP) * 12 + F.month(PICKUP) - 1).cast("bigint")
    monthly = fct.groupBy(idx.alias("m")).agg(
        F.count("*").alias("trip_count"), F.sum("fare_amount").alias("total_revenue")
    )
    year = F.floor(F.col("m") / 12)
    return monthly.withColumn("prev_trip_count", _previous_month("trip_count")).select(
        F.format_string("%04d-%02d", year, F.col("m") % 12 + 1).alias("pickup_month"),
        "trip_count",
        "total_revenue",
        "prev_trip_count",
        (F.col("trip_count") / F.col("prev_trip_count") - 1).alias("trip_growth"),
    )


def fare_quantiles_by_hour(fct: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate 50th, 90th and 99th fare percentiles per pickup hour (rank error about 1/accuracy)."""
    q = F.percentile_approx("fare_amount", [0.5, 0.9, 0.99], accuracy)
    return fct.groupBy("pickup_hour").agg(F.count("*").alias("trip_count"), q.alias("q")).select(
        "pickup_hour",
        "trip_count",
        F.col("q")[0].alias("fare_p50"),
        F.col("q")[1].alias("fare_p90"),
        F.col("q")[2].alias("fare_p99"),
    )


def distinct_routes_per_day(enriched: DataFrame) -> DataFrame:
    """Trips and distinct (pickup zone, dropoff zone) pairs per pickup date.

    The pair domain of a day is bounded by the zone lookup, so the distinct count is exact: a partial
    aggregate per (day, pair) followed by a count per day, with no sketch error.
    """
    pairs = enriched.groupBy(
        F.col(PICKUP).cast("date").alias("pickup_date"), "pu_location_id", "do_location_id"
    ).agg(F.count("*").alias("n"))
    return pairs.groupBy("pickup_date").agg(
        F.sum("n").cast("bigint").alias("trip_count"),
        F.count(F.when(F.col("pu_location_id").isNotNull() & F.col("do_location_id").isNotNull(), 1))
        .cast("bigint")
        .alias("distinct_routes"),
    )


def tip_histogram(fct: DataFrame, buckets: int = 10, width_denominator: int = 20) -> DataFrame:
    """Counts of tip ratio in 5-point buckets (k/20) per payment type; bucket 10 holds 0.5 and above."""
    r = F.col("tip_pct")
    # Held near the buckets, as an infinite ratio has no whole part.
    near = F.greatest(F.lit(-1.0), F.least(r * width_denominator, F.lit(buckets + 1.0)))
    guess = F.floor(near).cast("bigint")

    def edge(k: Column) -> Column:
        return k.cast("double") / float(width_denominator)

    # Correct the floor against the exact double edges k/20 on either side.
    k = (
        F.when(r >= edge(guess + 1), guess + 1)
        .when(r < edge(guess), guess - 1)
        .otherwise(guess)
    )
    bucket = F.least(F.greatest(k, F.lit(0).cast("bigint")), F.lit(buckets).cast("bigint"))
    counted = fct.where(r.isNotNull() & ~F.isnan(r))
    hist = counted.groupBy("payment_type", bucket.alias("bucket")).agg(F.count("*").alias("trip_count"))
    per_type = Window.partitionBy("payment_type")
    return hist.withColumn("share", F.col("trip_count") / F.sum("trip_count").over(per_type))


def out_of_month_rows(raw: DataFrame) -> DataFrame:
    """Rows whose pickup month differs from the month named by their file's folders: late or early rows."""
    rows = raw.where(F.col(PICKUP).isNotNull()).select(
        "source_file", path_period("source_file").alias("file_period"), year_month(PICKUP).alias("pickup_month")
    )
    return (
        rows.where(F.col("file_period") != F.col("pickup_month"))
        .groupBy("source_file", "file_period", "pickup_month")
        .agg(F.count("*").alias("row_count"))
        .select(
            "source_file",
            "file_period",
            "pickup_month",
            F.when(F.col("pickup_month") < F.col("file_period"), "late").otherwise("early").alias("direction"),
            "row_count",
        )
    )


#: Different rows that a task holds at once when whole rows are compared.
ROWS_PER_TASK = 250_000


def duplicate_trips(raw: DataFrame, columns: list[str]) -> DataFrame:
    """Distinct rows occurring two or more times, with their number of copies.

    Grouping treats NULL as equal to NULL and NaN as equal to NaN, as row copies should. As few rows have copies, tasks
    hold nearly all they read; so rows are dealt to more tasks as the input grows, and none are held before that.
    """
    tasks = max(int(raw.sparkSession.conf.get("spark.sql.shuffle.partitions")), raw.count() // ROWS_PER_TASK + 1)
    dealt = raw.select(*columns, F.xxhash64(*columns).alias("_code")).repartition(tasks, "_code")
    copies = dealt.groupBy("_code", *columns).agg(F.count("*").alias("copies"))
    return copies.where(F.col("copies") >= 2).drop("_code")


def payment_mix_trend(enriched: DataFrame) -> DataFrame:
    """Per pickup month: trips and the shares paid by card (1), cash (2) and anything else, with the change
    of the card share against the previous calendar month (NULL when that month has no trips)."""
    pay = F.col("payment_type")
    idx = (F.year(PICKUP) * 12 + F.month(PICKUP) - 1).cast("bigint")
    monthly = enriched.groupBy(idx.alias("m")).agg(
        F.count("*").alias("trip_count"),
        F.avg(F.when(pay == 1, 1.0).otherwise(0.0)).alias("card_share"),
        F.avg(F.when(pay == 2, 1.0).otherwise(0.0)).alias("cash_share"),
    )
    return monthly.withColumn("prev_card_share", _previous_month("card_share")).select(
        F.format_string("%04d-%02d", F.floor(F.col("m") / 12), F.col("m") % 12 + 1).alias("pickup_month"),
        "trip_count",
        "card_share",
        "cash_share",
        (1.0 - F.col("card_share") - F.col("cash_share")).alias("other_share"),
        (F.col("card_share") - F.col("prev_card_share")).alias("card_share_change"),
    )


def correction_impact(delivered: DataFrame, corrected: DataFrame) -> DataFrame:
    """Trips, fare revenue and tips of each pickup month in the facts as delivered and as corrected.

    Both sides are tagged and summed in one aggregate, so a month that only one of them has is kept. NaN tips are left out.
    """
    tip = F.col("tip_amount")
    tips = F.when(~F.isnan(tip), tip)
    sides = {"delivered": delivered, "corrected": corrected}
    tagged = [
        facts.select(year_month(PICKUP).alias("pickup_month"), "fare_amount", tips.alias("tips"), F.lit(side).alias("side"))
        for side, facts in sides.items()
    ]
    totals = []
    for name, value in (("trips", F.lit(1)), ("revenue", F.col("fare_amount")), ("tips", F.col("tips"))):
        none = F.lit(0) if name == "trips" else F.lit(0.0)
        totals += [F.coalesce(F.sum(F.when(F.col("side") == side, value)), none).alias(f"{name}_{side}") for side in sides]
    return tagged[0].unionByName(tagged[1]).groupBy("pickup_month").agg(*totals)


def borough_flows(enriched: DataFrame, zones: DataFrame) -> DataFrame:
    """Per pickup month, trips, fare revenue and mean duration from each pickup borough to each dropoff
    borough. Zone ids missing from the lookup, and zones without a borough, give a NULL borough."""
    z = small_side(zones.select("location_id", "borough"))
    pu = z.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("dropoff_borough"))
    return (
        enriched.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .groupBy(year_month(PICKUP).alias("pickup_month"), "pickup_borough", "dropoff_borough")
        .agg(
            F.count("*").alias("trip_count"),
            F.sum("fare_amount").alias("total_revenue"),
            F.avg("trip_duration_minutes").alias("avg_duration_minutes"),
        )
    )


def zone_pair_durations(enriched: DataFrame, zones: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate median and 90th percentile trip duration per pickup borough, dropoff borough and hour."""
    z = small_side(zones.select("location_id", "borough"))
    pu = z.select(F.col("location_id").alias("pu_location_id"), F.col("borough").alias("pickup_borough"))
    do = z.select(F.col("location_id").alias("do_location_id"), F.col("borough").alias("dropoff_borough"))
    q = F.percentile_approx("trip_duration_minutes", [0.5, 0.9], accuracy)
    return (
        enriched.join(pu, "pu_location_id", "left")
        .join(do, "do_location_id", "left")
        .groupBy("pickup_borough", "dropoff_borough", part("hour", PICKUP).alias("pickup_hour"))
        .agg(F.count("*").alias("trip_count"), q.alias("q"))
        .select(
            "pickup_borough",
            "dropoff_borough",
            "pickup_hour",
            "trip_count",
            F.col("q")[0].alias("duration_p50"),
            F.col("q")[1].alias("duration_p90"),
        )
    )
