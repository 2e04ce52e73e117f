"""Price jobs against SQL stating their expected results, on the shared tables and the copy with odd rows."""

import pytest

from seriesops.plans import prices
from tests.conftest import data_dir
from tests.oracle import assert_same, duck

CASES = [
    ("land_bars", prices.land_bars, prices.LAND_BARS_SQL),
    ("bar_quarantine", prices.bar_quarantine, prices.BAR_QUARANTINE_SQL),
    ("clean_series", prices.clean_series, prices.CLEAN_SERIES_SQL),
    ("price_scan", prices.price_scan, prices.PRICE_SCAN_SQL),
    ("order_series", prices.order_series, prices.ORDER_SERIES_SQL),
    ("minmax_scale", prices.minmax_scale, prices.MINMAX_SCALE_SQL),
    ("inverse_scale", prices.inverse_scale, prices.INVERSE_SCALE_SQL),
    ("rolling_sequences", prices.rolling_sequences, prices.ROLLING_SEQUENCES_SQL),
    ("prepare_sequence_tables", prices.prepare_sequence_tables, prices.PREPARE_SEQUENCE_TABLES_SQL),
    ("chronological_split", prices.chronological_split, prices.CHRONOLOGICAL_SPLIT_SQL),
    ("validation_split", prices.validation_split, prices.VALIDATION_SPLIT_SQL),
    ("rejected_series", prices.rejected_series, prices.REJECTED_SERIES_SQL),
    ("refit_scaler", prices.refit_scaler, prices.REFIT_SCALER_SQL),
    ("simple_returns", prices.simple_returns, prices.SIMPLE_RETURNS_SQL),
    ("running_drawdown", prices.running_drawdown, prices.RUNNING_DRAWDOWN_SQL),
    ("volatility", prices.volatility, prices.VOLATILITY_SQL),
    ("max_drawdown", prices.max_drawdown, prices.MAX_DRAWDOWN_SQL),
    ("risk_report", prices.risk_report, prices.RISK_REPORT_SQL),
    ("vendor_quality", prices.vendor_quality, prices.VENDOR_QUALITY_SQL),
    ("daily_from_minutes", prices.daily_from_minutes, prices.DAILY_FROM_MINUTES_SQL),
    ("missing_trading_days", prices.missing_trading_days, prices.MISSING_TRADING_DAYS_SQL),
]


@pytest.mark.parametrize("sf", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,job,sql", CASES, ids=[c[0] for c in CASES])
def test_job_matches_sql(spark, sf, name, job, sql):
    folder = data_dir(sf)
    assert_same(job(spark, folder), duck(folder), sql)
