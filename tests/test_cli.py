"""The command-line runner finds jobs by module and function name and writes their result."""

import pytest

from fareway.__main__ import main, resolve
from fareway.plans import reports


def test_resolve_finds_plans_and_streams():
    assert resolve("reports.hourly_kpis") is reports.hourly_kpis
    assert resolve("jobs.stream_hourly_kpis").__name__ == "stream_hourly_kpis"
    with pytest.raises(SystemExit):
        resolve("reports.nothing_here")


def test_main_writes_the_result(spark, sf01, tmp_path):
    out = str(tmp_path / "hourly")
    main(["reports.hourly_kpis", sf01, "--out", out])
    assert spark.read.parquet(out).count() == 24


def test_a_failed_check_fails_the_run(spark, monkeypatch, tmp_path):
    for passed in (True, False):
        monkeypatch.setattr(reports, "hourly_kpis", lambda spark, _: spark.createDataFrame([(passed,)], "passed boolean"))
        run = ["reports.hourly_kpis", "", "--out", str(tmp_path / str(passed))]
        if passed:
            main(run)
        else:
            with pytest.raises(SystemExit, match="did not pass"):
                main(run)
        assert spark.read.parquet(run[-1]).count() == 1
