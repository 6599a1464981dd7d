"""Drift between deliveries and the held-out error of the tip factors, against brute force in pandas."""

import datetime as dt

import numpy as np
import pandas as pd
import pytest

from fareway.operators import learning
from fareway.plans import learning as learning_jobs


def largest_gap(own, past):
    own, past = np.sort(own), np.sort(past)
    points = np.concatenate([own, past])
    shares = [np.searchsorted(x, points, side="right") / len(x) for x in (own, past)]
    return np.abs(shares[0] - shares[1]).max()


def test_tip_model_is_tested_on_unseen_trips(spark, sf01):
    month = learning_jobs.last_delivered_month(spark, sf01)
    got = learning_jobs.tip_model_holdout(spark, sf01).toPandas().set_index("payment_type")
    trips = learning.with_tip_ratio(learning_jobs.trips_with_zone(spark, sf01))
    rows = trips.select("payment_type", "tip_pct", "tpep_pickup_datetime").toPandas()
    start = pd.Timestamp(month)
    train = rows[rows["tpep_pickup_datetime"] < start]
    test = rows[(rows["tpep_pickup_datetime"] >= start) & (rows["tpep_pickup_datetime"] < start + pd.DateOffset(months=1))]
    assert set(got.index) == set(test["payment_type"]) and set(got["holdout_month"]) == {f"{month:%Y-%m}"}
    for kind, own in test.groupby("payment_type"):
        known = train[train["payment_type"] == kind]["tip_pct"]
        mean = known.mean() if len(known) else train["tip_pct"].mean()
        assert (got.loc[kind, "train_trips"], got.loc[kind, "test_trips"]) == (len(known), len(own))
        assert got.loc[kind, "baseline_rmse"] == pytest.approx(np.sqrt(((own["tip_pct"] - mean) ** 2).mean()))
    errors = [np.sqrt((got["test_trips"] * got[c] ** 2).sum() / len(test)) for c in ("model_rmse", "baseline_rmse")]
    assert errors[0] <= 1.02 * errors[1]
    assert learning.tip_model_holdout(trips, dt.date(2001, 1, 1)).collect() == []


def test_tip_model_learns_a_factor(spark):
    # Made-up trips: the tip depends on the hour alone; in March a zone and a payment type appear for the first time.
    rows = []
    for month in (1, 2, 3):
        for k in range(1000):
            zone, kind = ("new", 1) if month == 3 and k == 0 else ("old", 2 if month == 3 and k == 1 else 1)
            rows.append((dt.datetime(2024, month, 1 + k % 28, k % 2), 2.0, 10, zone, kind, 0.1 + 0.2 * (k % 2)))
    schema = "tpep_pickup_datetime timestamp_ntz, trip_distance double, trip_duration_minutes long, pickup_zone string, payment_type long, tip_pct double"
    got = {r.payment_type: r for r in learning.tip_model_holdout(spark.createDataFrame(rows, schema), dt.date(2024, 3, 1)).collect()}
    assert (got[1].train_trips, got[1].test_trips, got[2].train_trips, got[2].test_trips) == (2000, 999, 0, 1)
    assert got[1].baseline_rmse == pytest.approx(0.1, rel=0.01) and got[1].model_rmse < 0.02
    assert got[2].model_rmse == got[2].baseline_rmse
