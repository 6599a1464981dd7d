import math
import os
import tempfile

import pytest

from fareway.session import build_session

TABLES = [
    "trip_records",
    "load_log",
    "storage_objects",
    "ingest_requests",
    "trip_corrections",
    "append_batches",
    "taxi_zones",
    "zone_snapshots",
]


def data_dir(scale: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="fareway-tests-")
    session = build_session(
        "local[4]",
        shuffle_partitions=4,
        **{"spark.checkpoint.dir": os.path.join(scratch, "checkpoints")},
    )
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf01():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def duck_sf01():
    import duckdb

    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(data_dir("sf0.01"), f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, 6)
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), str(x)) for x in row)


def same_rows(actual, expected, rel=1e-9, abs_tol=1e-6, last_place=None):
    """Compares two row lists as multisets, with tolerance on floats."""
    a = sorted([tuple(_norm(x) for x in r) for r in actual], key=_key)
    e = sorted([tuple(_norm(x) for x in r) for r in expected], key=_key)
    assert len(a) == len(e), f"{len(a)} rows against {len(e)}"
    for ra, re_ in zip(a, e):
        assert len(ra) == len(re_)
        for x, y in zip(ra, re_):
            if isinstance(x, float) and isinstance(y, float):
                tol = max(abs_tol, rel * max(abs(x), abs(y)))
                if last_place is not None:
                    tol = max(tol, 10 ** (-last_place) * 1.0001)
                assert abs(x - y) <= tol, f"{ra} != {re_}"
            else:
                assert x == y, f"{ra} != {re_}"


def duck_rows(con, sql):
    return [tuple(r) for r in con.execute(sql).fetchall()]
