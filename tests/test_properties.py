"""Properties of the scalar math against plain Python on generated values."""

import datetime as dt

from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql import functions as F

from fareway.functions import minutes_crossed
from fareway.operators import analytics

moments = st.datetimes(min_value=dt.datetime(2008, 12, 25), max_value=dt.datetime(2026, 1, 5))


def floor_minute(t: dt.datetime) -> dt.datetime:
    return t.replace(second=0, microsecond=0)


@settings(max_examples=25, deadline=None)
@given(pairs=st.lists(st.tuples(moments, moments), min_size=1, max_size=40))
def test_minutes_crossed_matches_python(spark, pairs):
    df = spark.createDataFrame(pairs, "a timestamp_ntz, b timestamp_ntz")
    got = [r[0] for r in df.select(minutes_crossed("a", "b")).collect()]
    want = [int((floor_minute(b) - floor_minute(a)).total_seconds() // 60) for a, b in pairs]
    assert got == want


ratios = st.one_of(
    st.integers(min_value=0, max_value=12).map(lambda k: k / 20),
    st.floats(min_value=0, max_value=2, allow_nan=False, allow_infinity=False),
)


@settings(max_examples=25, deadline=None)
@given(values=st.lists(ratios, min_size=1, max_size=40))
def test_tip_buckets_match_python(spark, values):
    df = spark.createDataFrame([(1, v) for v in values], "payment_type bigint, tip_pct double")
    got = {r["bucket"]: r["trip_count"] for r in analytics.tip_histogram(df).collect()}
    want = {}
    for v in values:
        k = max(k for k in range(11) if v >= k / 20)
        want[k] = want.get(k, 0) + 1
    assert got == want
    shares = analytics.tip_histogram(df).agg(F.sum("share")).first()[0]
    assert abs(shares - 1.0) < 1e-9
