"""Drift jobs against SQL stating their expected results."""

import pytest

from seriesops.plans import drift
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("quantile_edges", drift.quantile_edges, drift.QUANTILE_EDGES_SQL),
    ("bucket_shares", drift.bucket_shares, drift.BUCKET_SHARES_SQL),
    ("psi", drift.psi, drift.PSI_SQL),
    ("drift_report", drift.drift_report, drift.DRIFT_REPORT_SQL),
    ("detect_drift", drift.detect_drift, drift.DETECT_DRIFT_SQL),
    ("drift_monitor", drift.drift_monitor, drift.DRIFT_MONITOR_SQL),
    ("feature_drift_by_series", drift.feature_drift_by_series, drift.FEATURE_DRIFT_BY_SERIES_SQL),
    ("drift_by_month", drift.drift_by_month, drift.DRIFT_BY_MONTH_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)
