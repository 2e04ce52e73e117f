"""PSI from stored sketches, against PSI from the values themselves."""

import pytest
from pyspark.sql import functions as F

from seriesops.operators import drift
from seriesops.plans import drift as jobs


def test_psi_of_sketches_is_close_to_exact(spark):
    """Invented values: a large series that shifts, one with few different values, a constant one, one without current values."""
    day = F.timestamp_seconds(F.lit(1_700_000_000) + F.col("id") * 300)
    wave = F.randn(3) + F.when(F.col("id") >= 30_000, 0.3).otherwise(0.0)
    rows = spark.range(60_000).select("id", day.alias("bar_ts"), F.explode(F.map_from_arrays(
        F.array(*map(F.lit, "abcd")), F.array(wave, F.floor(wave * 2).cast("double"), F.lit(5.0), F.when(F.col("id") < 30_000, wave)))).alias("symbol", "x"))
    rows = rows.withColumn("current", F.month("bar_ts") % 2 == 1).checkpoint()
    sketches = drift.month_sketches(rows, ["symbol"])
    now = F.month("month") % 2 == 1
    got = {r.symbol: r for r in drift.psi_of_sketches(sketches.where(~now), sketches.where(now), ["symbol"]).collect()}
    want = {r.symbol: r for r in drift.psi_table(rows.where("not current"), rows.where("current"), ["symbol"]).collect()}
    assert sketches.count() > 20 and set(got) == set(want) >= {"a", "b", "c"}
    for symbol, r in want.items():
        assert got[symbol].psi == pytest.approx(r.psi, abs=0.01)
        assert (got[symbol].n_baseline, got[symbol].n_current) == (r.n_baseline, r.n_current)


def test_periods_are_compared_without_bars(spark, sf001, tmp_path):
    folder = str(tmp_path / "sketches")
    got = {(r.symbol, r.feature): r for r in jobs.feature_drift_from_sketches(spark, sf001, folder).collect()}
    want = {(r.symbol, r.feature): r for r in jobs.feature_drift(spark, sf001, jobs.BASELINE, jobs.CURRENT).collect()}
    assert set(got) == set(want) and want
    assert all((got[k].n_baseline, got[k].n_current) == (r.n_baseline, r.n_current) for k, r in want.items())
    same = jobs.compare_periods(spark, folder, jobs.CURRENT, jobs.CURRENT).collect()
    assert same and all(r.psi == 0 and r.status == "ok" for r in same)
