"""Drift jobs over landed bars: edges, shares, PSI per series and feature, monthly history, reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.functions.timecols import in_period, utc_month, utc_ts
from seriesops.operators import drift
from seriesops.operators.ordering import with_previous
from seriesops.plans.prices import CLEAN_BARS_CTE, clean_bars, daily_bars
from seriesops.session import run_dir
from seriesops.sources import versioned

BASELINE = ("2023-01-01", "2024-01-01")
CURRENT = ("2024-01-01", "2025-01-01")
ROLLING_BASELINE = ("2023-10-01", "2024-10-01")
LATEST_QUARTER = ("2024-10-01", "2025-01-01")
SERIES_FEATURES = ["close", "volume", "ret"]


def _closes(spark: SparkSession, data_dir: str, period: tuple[str, str]) -> DataFrame:
    return daily_bars(spark, data_dir).where(in_period("bar_ts", *period)).select("symbol", F.col("close").alias("x"))


def quantile_edges(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    return drift.quantile_edges(_closes(spark, data_dir, BASELINE), ["symbol"], "x", approx=approx)


def quantile_edges_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return quantile_edges(spark, data_dir, approx=True)


def bucket_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    return drift.bucket_shares(_closes(spark, data_dir, BASELINE), _closes(spark, data_dir, CURRENT), ["symbol"], "x")


def psi(spark: SparkSession, data_dir: str, approx: bool = False) -> DataFrame:
    table = drift.psi_table(_closes(spark, data_dir, BASELINE), _closes(spark, data_dir, CURRENT), ["symbol"], "x",
                            approx=approx)
    return table.select("symbol", "psi")


def psi_approx(spark: SparkSession, data_dir: str) -> DataFrame:
    return psi(spark, data_dir, approx=True).withColumn("status", drift.drift_status(F.col("psi")))


def detect_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    bars = daily_bars(spark, data_dir)
    features = ["open", "close", "adj_close", "volume"]
    table = drift.detect_drift(
        bars.where(in_period("bar_ts", *BASELINE)), bars.where(in_period("bar_ts", *CURRENT)), features
    )
    return table.select("feature", "psi", "status")


def drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per symbol: its 2023 and 2024 daily closes as two lists, then the one-line verdict."""
    bars = daily_bars(spark, data_dir)
    lists = (
        bars.where(in_period("bar_ts", BASELINE[0], CURRENT[1]))
        .groupBy("symbol")
        .agg(
            F.collect_list(F.when(F.col("bar_ts") < utc_ts(BASELINE[1]), F.col("close"))).alias("baseline_values"),
            F.collect_list(F.when(F.col("bar_ts") >= utc_ts(CURRENT[0]), F.col("close"))).alias("current_values"),
        )
        .where((F.size("baseline_values") > 0) & (F.size("current_values") > 0))
    )
    return drift.drift_report(lists, ["symbol"])


def drift_by_month(spark: SparkSession, data_dir: str, symbol: str = "ZNX-USD", interval: str = "1m",
                   baseline: tuple[str, str] = ("2005-01-01", "2006-01-01")) -> DataFrame:
    bars = clean_bars(spark, data_dir).where((F.col("symbol") == symbol) & (F.col("bar_interval") == interval))
    base = bars.where(in_period("bar_ts", *baseline)).select(F.col("close").alias("x"))
    cur = bars.where(F.col("bar_ts") >= utc_ts(baseline[1])).select(utc_month("bar_ts").alias("month"),
                                                                    F.col("close").alias("x"))
    table = drift.psi_table(base, cur, [], "x", by=["month"])
    return table.select("month", "n_current", "psi", drift.drift_status(F.col("psi")).alias("status"))


def series_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars as (symbol, bar_ts, feature, x) for close, volume and return on the previous close."""
    bars = daily_bars(spark, data_dir).select("symbol", "bar_interval", "bar_ts", "close", "volume")
    with_prev = with_previous(bars, ["symbol", "bar_interval"], "bar_ts", "close", "_prev")
    wide = with_prev.withColumn("ret", (F.col("close") - F.col("_prev")) / F.col("_prev"))
    return drift.long_features(wide, ["symbol", "bar_ts"], SERIES_FEATURES)


def feature_drift(spark: SparkSession, data_dir: str, baseline: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    values = series_features(spark, data_dir)
    return drift.monitored(values.where(in_period("bar_ts", *baseline)), values.where(in_period("bar_ts", *current)), ["symbol", "feature"])


def store_sketches(spark: SparkSession, data_dir: str, sketch_dir: str) -> versioned.Version:
    """Replace the table ``month_sketches``: each series' features by month, small enough to compare any two periods at once."""
    sketches = drift.month_sketches(series_features(spark, data_dir), ["symbol", "feature"])
    return versioned.commit(spark, sketch_dir, replace={"month_sketches": sketches})


def compare_periods(spark: SparkSession, sketch_dir: str, baseline: tuple[str, str], current: tuple[str, str]) -> DataFrame:
    """PSI and status between two periods of whole months per series and feature, from stored sketches alone."""
    stored = versioned.read(spark, sketch_dir, "month_sketches")
    months = lambda period: stored.where((F.col("month") >= F.lit(period[0]).cast("date")) & (F.col("month") < F.lit(period[1]).cast("date")))
    found = drift.psi_of_sketches(months(baseline), months(current), ["symbol", "feature"])
    return found.withColumn("status", drift.drift_status(F.col("psi")))


def feature_drift_from_sketches(spark: SparkSession, data_dir: str, sketch_dir: str | None = None) -> DataFrame:
    """The comparison of ``drift_monitor`` by sketches, which are kept under ``sketch_dir`` for further periods."""
    sketch_dir = sketch_dir or run_dir(spark, "month_sketches")
    store_sketches(spark, data_dir, sketch_dir)
    return compare_periods(spark, sketch_dir, BASELINE, CURRENT)


def drift_monitor(spark: SparkSession, data_dir: str, history_dir: str | None = None, run_ts: str = CURRENT[1]) -> DataFrame:
    """Compare both periods, add the result with its run time to the table ``drift_history``, and return it.

    ``history_dir`` keeps the history; a fresh folder is taken if not given. A run that is repeated counts once in the trend.
    """
    history_dir = history_dir or run_dir(spark, "drift_history")
    found = feature_drift(spark, data_dir, BASELINE, CURRENT).withColumn("run_ts", utc_ts(run_ts))
    written = versioned.commit(spark, history_dir, append={"drift_history": found})
    return spark.read.parquet(f"{history_dir}/{written.tables['drift_history'][-1]}").drop("run_ts")


def backfill_drift_history(values: DataFrame, runs: DataFrame, history_dir: str) -> versioned.Version:
    """Add past monitoring runs to the history, all in one pass over the values of ``series_features``.

    ``runs`` has the columns run_ts, baseline_start, baseline_end, current_start and current_end; periods are half-open.
    """
    in_run = lambda side: values.join(F.broadcast(runs), (F.col("bar_ts") >= F.col(f"{side}_start")) & (F.col("bar_ts") < F.col(f"{side}_end")))
    found = drift.monitored(in_run("baseline"), in_run("current"), ["symbol", "feature", "run_ts"])
    return versioned.commit(values.sparkSession, history_dir, append={"drift_history": found})


def drift_history_trend(spark: SparkSession, history_dir: str) -> DataFrame:
    """PSI of each stored run per series and feature, and the run where its status first turned critical."""
    return drift.history_trend(versioned.read(spark, history_dir, "drift_history"), ["symbol", "feature"])


def feature_drift_by_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_drift(spark, data_dir, ROLLING_BASELINE, LATEST_QUARTER)


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views under their names.
# ``psi_sql`` spells out the PSI steps once; each constant below plugs in its baseline and
# current values.

_PROBS = "[0.0, 0.1, 0.2, 0.3, 0.4, 0.5, 0.6, 0.7, 0.8, 0.9, 1.0]::DOUBLE[]"


def psi_sql(values: str, base: str, cur: str, keys: list[str], by: list[str], select: str, more: str = "") -> str:
    k = ", ".join(keys)
    kb = ", ".join(keys + by)
    in_range = "x >= edges[1] AND x <= edges[-1]"
    bucket = "least(len(list_filter(edges, lambda e: e <= x)), len(edges) - 1) - 1"
    return f"""WITH{CLEAN_BARS_CTE}{"," + more if more else ""},
vals AS ({values}),
base AS ({base}),
cur AS ({cur}),
edges AS (SELECT {k}, list_sort(list_distinct(quantile_cont(x, {_PROBS}))) AS edges FROM base GROUP BY {k}),
bt AS (SELECT {k}, count(*) AS n_baseline, count(*) FILTER (WHERE {in_range}) AS nb_in
       FROM base JOIN edges USING ({k}) GROUP BY {k}),
ct AS (SELECT {kb}, any_value(edges) AS edges, count(*) AS n_current, count(*) FILTER (WHERE {in_range}) AS nc_in
       FROM cur JOIN edges USING ({k}) GROUP BY {kb}),
bb AS (SELECT {k}, {bucket} AS bucket, count(*) AS n FROM base JOIN edges USING ({k})
       WHERE len(edges) >= 2 AND {in_range} GROUP BY ALL),
cb AS (SELECT {kb}, {bucket} AS bucket, count(*) AS n FROM cur JOIN edges USING ({k})
       WHERE len(edges) >= 2 AND {in_range} GROUP BY ALL),
bins AS (SELECT {k}, unnest(range(0, len(edges) - 1)) AS bucket FROM edges WHERE len(edges) >= 2),
bs AS (SELECT {k}, bucket, coalesce(bb.n, 0) AS n, greatest(coalesce(bb.n, 0) / greatest(bt.nb_in, 1), 1e-6) AS b
       FROM bins JOIN bt USING ({k}) LEFT JOIN bb USING ({k}, bucket)),
cs AS (SELECT {kb}, bucket, coalesce(cb.n, 0) AS n, greatest(coalesce(cb.n, 0) / greatest(ct.nc_in, 1), 1e-6) AS c
       FROM ct JOIN bins USING ({k}) LEFT JOIN cb USING ({kb}, bucket)),
terms AS (SELECT {kb}, sum((c - b) * ln(c / b)) AS psi FROM cs JOIN bs USING ({k}, bucket) GROUP BY ALL),
res AS (SELECT {kb}, CASE WHEN len(ct.edges) < 2 THEN 0.0 ELSE terms.psi END AS psi,
               bt.n_baseline, ct.n_current, ct.n_current - ct.nc_in AS n_out_of_range
        FROM ct JOIN bt USING ({k}) LEFT JOIN terms USING ({kb})),
st AS (SELECT *, CASE WHEN psi >= 0.2 THEN 'critical' WHEN psi >= 0.1 THEN 'warning' ELSE 'ok' END AS status FROM res)
{select}
"""


def _period(start: str, end: str) -> str:
    return f"bar_ts >= TIMESTAMPTZ '{start} 00:00:00+00' AND bar_ts < TIMESTAMPTZ '{end} 00:00:00+00'"


_DAILY_CLOSES = "SELECT symbol, bar_ts, close AS x FROM clean WHERE bar_interval = '1d'"
_CLOSE_BASE = f"SELECT symbol, x FROM vals WHERE {_period(*BASELINE)}"
_CLOSE_CUR = f"SELECT symbol, x FROM vals WHERE {_period(*CURRENT)}"

QUANTILE_EDGES_SQL = psi_sql(_DAILY_CLOSES, _CLOSE_BASE, _CLOSE_CUR, ["symbol"], [],
                              "SELECT symbol, edges FROM edges")

BUCKET_SHARES_SQL = psi_sql(
    _DAILY_CLOSES, _CLOSE_BASE, _CLOSE_CUR, ["symbol"], [],
    "SELECT symbol, 'baseline' AS side, bucket::INT AS bucket, n, b AS share FROM bs "
    "UNION ALL SELECT symbol, 'current', bucket::INT, coalesce(cb.n, 0), "
    "greatest(coalesce(cb.n, 0) / greatest(coalesce(ct.nc_in, 0), 1), 1e-6) "
    "FROM bins LEFT JOIN ct USING (symbol) LEFT JOIN cb USING (symbol, bucket)",
)

PSI_SQL = psi_sql(_DAILY_CLOSES, _CLOSE_BASE, _CLOSE_CUR, ["symbol"], [], "SELECT symbol, psi FROM st")

DRIFT_REPORT_SQL = psi_sql(
    _DAILY_CLOSES, _CLOSE_BASE, _CLOSE_CUR, ["symbol"], [],
    "SELECT symbol, psi, status, printf('Feature=Close; PSI=%.4f; status=%s.', psi, status) AS line FROM st",
)

_POOLED = (
    "SELECT 'open' AS feature, bar_ts, open AS x FROM clean WHERE bar_interval = '1d' "
    "UNION ALL SELECT 'close', bar_ts, close FROM clean WHERE bar_interval = '1d' "
    "UNION ALL SELECT 'adj_close', bar_ts, adj_close FROM clean WHERE bar_interval = '1d' "
    "UNION ALL SELECT 'volume', bar_ts, volume::DOUBLE FROM clean WHERE bar_interval = '1d'"
)
DETECT_DRIFT_SQL = psi_sql(
    _POOLED,
    f"SELECT feature, x FROM vals WHERE x IS NOT NULL AND NOT isnan(x) AND {_period(*BASELINE)}",
    f"SELECT feature, x FROM vals WHERE x IS NOT NULL AND NOT isnan(x) AND {_period(*CURRENT)}",
    ["feature"], [], "SELECT feature, psi, status FROM st",
)

_SERIES_VALUES = """
SELECT symbol, bar_ts, f.feature, f.x FROM (
  SELECT symbol, bar_ts, close, volume,
         (close - lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts)) / lag(close) OVER (PARTITION BY symbol ORDER BY bar_ts) AS ret
  FROM clean WHERE bar_interval = '1d'
) t, LATERAL (VALUES ('close', close), ('volume', volume::DOUBLE), ('ret', ret)) f(feature, x)
WHERE f.x IS NOT NULL AND NOT isnan(f.x)
"""
_FEATURE_SELECT = "SELECT symbol, feature, psi, status, n_baseline, n_current, n_out_of_range FROM st"

DRIFT_MONITOR_SQL = psi_sql(
    _SERIES_VALUES,
    f"SELECT symbol, feature, x FROM vals WHERE {_period(*BASELINE)}",
    f"SELECT symbol, feature, x FROM vals WHERE {_period(*CURRENT)}",
    ["symbol", "feature"], [], _FEATURE_SELECT,
)

FEATURE_DRIFT_BY_SERIES_SQL = psi_sql(
    _SERIES_VALUES,
    f"SELECT symbol, feature, x FROM vals WHERE {_period(*ROLLING_BASELINE)}",
    f"SELECT symbol, feature, x FROM vals WHERE {_period(*LATEST_QUARTER)}",
    ["symbol", "feature"], [], _FEATURE_SELECT,
)

DRIFT_BY_MONTH_SQL = psi_sql(
    "SELECT 0 AS k, bar_ts, close AS x FROM clean WHERE symbol = 'ZNX-USD' AND bar_interval = '1m'",
    f"SELECT k, x FROM vals WHERE {_period('2005-01-01', '2006-01-01')}",
    "SELECT k, date_trunc('month', bar_ts AT TIME ZONE 'UTC')::DATE AS month, x FROM vals "
    "WHERE bar_ts >= TIMESTAMPTZ '2006-01-01 00:00:00+00'",
    ["k"], ["month"], "SELECT month, n_current, psi, status FROM st",
)
