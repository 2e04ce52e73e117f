"""Jobs over price bars: landing, cleaning, ordering, scaling, windows, splits and risk figures."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesops.functions.timecols import in_period, utc_month
from seriesops.operators import risk, series
from seriesops.plans.tables import path
from seriesops.session import run_dir
from seriesops.sources import bars as bars_src
from seriesops.sources import sequences, versioned

KEYS = bars_src.SERIES_KEY
WINDOW = series.DEFAULT_WINDOW
RATIO = series.DEFAULT_TRAIN_RATIO


def raw_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_src.read_bars(spark, path(data_dir, "bars"))


def clean_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    """The landed bar table (valid, current rows)."""
    return bars_src.land_bars(raw_bars(spark, data_dir))


def daily_bars(spark: SparkSession, data_dir: str) -> DataFrame:
    return clean_bars(spark, data_dir).where(F.col("bar_interval") == "1d")


def land_bars(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the clean bar table and the quarantine under ``out_dir``, a fresh folder if not given, and return the clean bars."""
    out_dir = out_dir or run_dir(spark, "land_bars")
    written = bars_src.write_landing(raw_bars(spark, data_dir), out_dir)
    return versioned.read_version(spark, out_dir, written, "bars_clean")


def bar_quarantine(spark: SparkSession, data_dir: str) -> DataFrame:
    return bars_src.bar_quarantine(raw_bars(spark, data_dir))


def price_scan(spark: SparkSession, data_dir: str, start: str = "2018-01-01", end: str = "2024-07-20") -> DataFrame:
    """Bars of the hot pair and of every BRL-listed symbol in [start, end)."""
    listings = bars_src.read_listings(spark, path(data_dir, "listings"))
    wanted = listings.where(F.col("currency") == "BRL").select("symbol").unionByName(
        spark.range(1).select(F.lit("ZNX-USD").alias("symbol"))
    )
    return bars_src.price_scan(raw_bars(spark, data_dir), wanted, start, end)


def clean_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.clean_series(raw_bars(spark, data_dir), "close").select(
        "bar_id", "symbol", "bar_interval", "bar_ts", "close"
    )


def order_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.order_series(clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close"), KEYS, "bar_ts").select(
        *KEYS, "bar_ts", "pos", "close"
    )


def minmax_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.minmax_scale(clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close"), KEYS).select(
        *KEYS, "bar_ts", "close", "scaled", "data_min", "data_max"
    )


def inverse_scale(spark: SparkSession, data_dir: str) -> DataFrame:
    scaled = minmax_scale(spark, data_dir)
    return series.inverse_scale(scaled, KEYS, "scaled", "restored").select(*KEYS, "bar_ts", "restored")


def _scaled_positions(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")
    return series.minmax_scale(series.order_series(clean, KEYS, "bar_ts"), KEYS)


def rolling_sequences(spark: SparkSession, data_dir: str, length: int = WINDOW) -> DataFrame:
    windows = series.rolling_sequences(_scaled_positions(spark, data_dir), KEYS, "pos", "scaled", length)
    return windows.select(*KEYS, "pos", "sequence", F.col("scaled").alias("target"))


def sequence_rows(spark: SparkSession, data_dir: str, length: int = WINDOW, ratio: float = RATIO) -> DataFrame:
    """Scaled windows of all series with their side of the split."""
    seqs, _ = series.prepare_sequences(clean_bars(spark, data_dir), KEYS, length=length, ratio=ratio)
    return seqs


def prepare_sequence_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write train, test, scaler and rejected-series tables under ``out_dir``, a fresh folder if not given, and return the windows.

    All inputs are landed once, so the four tables agree even if bars arrive meanwhile.
    """
    out_dir = out_dir or run_dir(spark, "sequence_tables")
    landed = versioned.commit(spark, out_dir, replace={"bars_clean": clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")})
    clean = versioned.read_version(spark, out_dir, landed, "bars_clean")
    seqs, scaler = series.prepare_sequences(clean, KEYS, length=WINDOW, ratio=RATIO)
    written = sequences.write_sequence_tables(seqs, scaler, series.rejected_series(clean, KEYS, WINDOW, RATIO), out_dir, as_json=False)
    sides = [versioned.read_version(spark, out_dir, written, name).select(*seqs.columns) for name in ("train_set", "test_set")]
    return sides[0].unionByName(sides[1])


def chronological_split(spark: SparkSession, data_dir: str) -> DataFrame:
    return sequence_rows(spark, data_dir).select(*KEYS, "pos", "dataset")


def validation_split(spark: SparkSession, data_dir: str, length: int = WINDOW, ratio: float = RATIO) -> DataFrame:
    clean = clean_bars(spark, data_dir)
    seqs = sequence_rows(spark, data_dir, length, ratio).where(F.col("dataset") == "train")
    sizes = series.split_sizes(series.series_counts(clean, KEYS), length, ratio)
    return series.validation_split(seqs, KEYS, sizes, length).select(*KEYS, "pos", "role")


def rejected_series(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.rejected_series(clean_bars(spark, data_dir), KEYS, WINDOW, RATIO)


def refit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    return series.refit_scaler(sequence_rows(spark, data_dir), KEYS)


def sequence_table_json(spark: SparkSession, data_dir: str) -> DataFrame:
    seqs = series.sequence_to_json(sequence_rows(spark, data_dir))
    return seqs.select(*KEYS, "pos", "dataset", "sequence_json", "target", "target_unscaled")


def simple_returns(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")
    return risk.simple_returns(clean, KEYS).select(*KEYS, "bar_ts", "ret")


def running_drawdown(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")
    return risk.running_drawdown(clean, KEYS).select(*KEYS, "bar_ts", "peak", "drawdown")


def volatility(spark: SparkSession, data_dir: str) -> DataFrame:
    clean = clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")
    return risk.volatility_by_year(risk.simple_returns(clean, KEYS), KEYS).select(
        *KEYS, F.col("year").cast("int").alias("year"), "n_returns", "volatility"
    )


def max_drawdown(spark: SparkSession, data_dir: str, start: str = "2020-01-01", end: str = "2025-01-01") -> DataFrame:
    clean = clean_bars(spark, data_dir).where(in_period("bar_ts", start, end)).select(*KEYS, "bar_ts", "close")
    return risk.max_drawdown(clean, KEYS)


def risk_report(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Write the risk report under ``out_dir``, a fresh folder if not given, in place of the previous one, and return it."""
    out_dir = out_dir or run_dir(spark, "risk_report")
    clean = clean_bars(spark, data_dir).select(*KEYS, "bar_ts", "close")
    return versioned.read_version(spark, out_dir, versioned.commit(spark, out_dir, replace={"risk_report": risk.risk_report(clean, KEYS)}), "risk_report")


def vendor_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Delivery quality per vendor and UTC month of landing, so that feeds can be compared and chased.

    n_rows counts raw rows; n_invalid the rows quarantined; n_copies the exact re-deliveries (rows
    beyond the first of a bar_id); n_superseded the valid records that lost to a later restatement
    of the same bar; lateness is hours from bar start to landing, over distinct records.
    """
    raw = raw_bars(spark, data_dir).withColumn("month", utc_month("ingested_at"))
    records = raw.dropDuplicates(["bar_id"])
    valid = bars_src.valid_bars(records)
    newest_first = Window.partitionBy(*bars_src.BAR_KEY).orderBy(F.col("ingested_at").desc(), F.col("bar_id").desc())
    superseded = valid.withColumn("_rank", F.row_number().over(newest_first)).where(F.col("_rank") > 1)
    lateness = (F.unix_micros("ingested_at") - F.unix_micros("bar_ts")) / F.lit(3_600_000_000)
    per_rows = raw.groupBy("vendor", "month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.sum(F.when(bars_src.bar_reject_reason().isNotNull(), 1).otherwise(0)).cast("long").alias("n_invalid"),
    )
    per_records = records.groupBy("vendor", "month").agg(
        F.count(F.lit(1)).alias("n_records"),
        F.avg(lateness).alias("avg_lateness_hours"),
        F.max(lateness).alias("max_lateness_hours"),
    )
    per_superseded = superseded.groupBy("vendor", "month").agg(F.count(F.lit(1)).alias("n_superseded"))
    return (
        per_rows.join(per_records, ["vendor", "month"], "left")
        .join(per_superseded, ["vendor", "month"], "left")
        .select(
            "vendor", "month", "n_rows", "n_invalid", (F.col("n_rows") - F.col("n_records")).alias("n_copies"),
            F.coalesce("n_superseded", F.lit(0)).alias("n_superseded"), "avg_lateness_hours", "max_lateness_hours",
        )
    )


def daily_from_minutes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Daily bars of everything delivered by the minute, so that such pairs can join the daily jobs."""
    minutes = clean_bars(spark, data_dir).where(F.col("bar_interval") == "1m")
    return bars_src.roll_up_daily(minutes)


def missing_trading_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Gaps in listed symbols' daily bars, which windows would silently close over."""
    daily = raw_bars(spark, data_dir).where(F.col("bar_interval") == "1d")
    return bars_src.missing_days(daily, bars_src.read_listings(spark, path(data_dir, "listings")))


# Expected-result SQL (DuckDB dialect) over the raw tables registered as views under their names.
# Each one states what the job of the same name returns; tests compare the two.

CLEAN_BARS_CTE = """
valid AS (
  SELECT * FROM bars
  WHERE symbol IS NOT NULL AND bar_interval IS NOT NULL AND bar_ts IS NOT NULL
    AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
clean AS (
  SELECT symbol, bar_interval, bar_ts, bar_id, open, high, low, close, adj_close, volume, vendor, ingested_at
  FROM (SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, bar_ts
                                     ORDER BY ingested_at DESC, bar_id DESC) AS rn FROM valid)
  WHERE rn = 1
)"""

LAND_BARS_SQL = "WITH" + CLEAN_BARS_CTE + " SELECT * FROM clean"

BAR_QUARANTINE_SQL = """
SELECT bar_id, symbol, bar_interval, bar_ts, vendor,
  CASE WHEN symbol IS NULL OR bar_interval IS NULL OR bar_ts IS NULL THEN 'missing_key'
       WHEN close IS NULL THEN 'missing_close'
       WHEN isnan(close) THEN 'nan_close'
       WHEN close <= 0 THEN 'nonpositive_close' END AS reason
FROM bars
WHERE symbol IS NULL OR bar_interval IS NULL OR bar_ts IS NULL OR close IS NULL OR isnan(close) OR close <= 0
"""

CLEAN_SERIES_SQL = """
SELECT bar_id, symbol, bar_interval, bar_ts, close FROM bars WHERE close IS NOT NULL AND NOT isnan(close)
"""

PRICE_SCAN_SQL = """
SELECT * FROM bars
WHERE (symbol = 'ZNX-USD' OR symbol IN (SELECT symbol FROM listings WHERE currency = 'BRL'))
  AND bar_ts >= TIMESTAMPTZ '2018-01-01 00:00:00+00' AND bar_ts < TIMESTAMPTZ '2024-07-20 00:00:00+00'
"""

ORDER_SERIES_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, bar_interval, bar_ts,
       (row_number() OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts) - 1)::BIGINT AS pos, close
FROM clean
"""

SCALED_CTE = CLEAN_BARS_CTE + """,
scaler AS (SELECT symbol, bar_interval, min(close) AS data_min, max(close) AS data_max FROM clean GROUP BY ALL),
scaled AS (
  SELECT c.symbol, c.bar_interval, c.bar_ts, c.close,
         CASE WHEN s.data_max = s.data_min THEN 0.0 ELSE (c.close - s.data_min) / (s.data_max - s.data_min) END AS scaled,
         s.data_min, s.data_max,
         (row_number() OVER (PARTITION BY c.symbol, c.bar_interval ORDER BY c.bar_ts) - 1)::BIGINT AS pos
  FROM clean c JOIN scaler s USING (symbol, bar_interval)
)"""

MINMAX_SCALE_SQL = "WITH" + SCALED_CTE + """
SELECT symbol, bar_interval, bar_ts, close, scaled, data_min, data_max FROM scaled
"""

INVERSE_SCALE_SQL = "WITH" + SCALED_CTE + """
SELECT symbol, bar_interval, bar_ts, scaled * (data_max - data_min) + data_min AS restored FROM scaled
"""

WINDOWS_CTE = SCALED_CTE + """,
windows AS (
  SELECT symbol, bar_interval, pos, bar_ts AS ts, close AS target_unscaled, scaled AS target,
         list(scaled) OVER (PARTITION BY symbol, bar_interval ORDER BY pos
                            ROWS BETWEEN 60 PRECEDING AND 1 PRECEDING) AS sequence
  FROM scaled
),
sizes AS (
  SELECT symbol, bar_interval, count(*) AS n, count(*) - 60 AS m,
         floor((count(*) - 60) * 0.8::DOUBLE)::BIGINT AS n_train
  FROM clean GROUP BY ALL
),
seqs AS (
  SELECT w.symbol, w.bar_interval, w.pos, w.ts,
         CASE WHEN w.pos - 60 < s.n_train THEN 'train' ELSE 'test' END AS dataset,
         w.sequence, w.target, w.target_unscaled, s.n_train
  FROM windows w JOIN sizes s USING (symbol, bar_interval)
  WHERE w.pos >= 60 AND s.n > 60 AND s.n_train > 0 AND s.n_train < s.m
)"""

ROLLING_SEQUENCES_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, pos, sequence, target FROM windows WHERE pos >= 60
"""

PREPARE_SEQUENCE_TABLES_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, pos, ts, dataset, sequence, target, target_unscaled FROM seqs
"""

CHRONOLOGICAL_SPLIT_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, pos, dataset FROM seqs
"""

VALIDATION_SPLIT_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, pos,
       CASE WHEN pos - 60 < floor(n_train * 0.9::DOUBLE) THEN 'fit' ELSE 'validation' END AS role
FROM seqs WHERE dataset = 'train'
"""

REJECTED_SERIES_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, n,
       CASE WHEN n <= 60 THEN 'too_short' ELSE 'empty_split' END AS reason
FROM sizes WHERE n <= 60 OR n_train = 0 OR n_train = m
"""

REFIT_SCALER_SQL = "WITH" + WINDOWS_CTE + """
SELECT symbol, bar_interval, min(target_unscaled) AS data_min, max(target_unscaled) AS data_max FROM seqs GROUP BY ALL
"""

RETURNS_CTE = CLEAN_BARS_CTE + """,
rets AS (
  SELECT symbol, bar_interval, bar_ts, close,
         lag(close) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts) AS prev,
         max(close) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM clean
)"""

SIMPLE_RETURNS_SQL = "WITH" + RETURNS_CTE + """
SELECT symbol, bar_interval, bar_ts, (close - prev) / prev AS ret FROM rets WHERE prev IS NOT NULL
"""

RUNNING_DRAWDOWN_SQL = "WITH" + RETURNS_CTE + """
SELECT symbol, bar_interval, bar_ts, peak, (close - peak) / peak AS drawdown FROM rets
"""

VOLATILITY_SQL = "WITH" + RETURNS_CTE + """
SELECT symbol, bar_interval, year(bar_ts AT TIME ZONE 'UTC')::INT AS year, count(*) AS n_returns,
       stddev_pop((close - prev) / prev) AS volatility
FROM rets WHERE prev IS NOT NULL GROUP BY ALL
"""

MAX_DRAWDOWN_SQL = "WITH" + CLEAN_BARS_CTE + """,
ranged AS (
  SELECT symbol, bar_interval, close,
         max(close) OVER (PARTITION BY symbol, bar_interval ORDER BY bar_ts
                          ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS peak
  FROM clean
  WHERE bar_ts >= TIMESTAMPTZ '2020-01-01 00:00:00+00' AND bar_ts < TIMESTAMPTZ '2025-01-01 00:00:00+00'
)
SELECT symbol, bar_interval, abs(min((close - peak) / peak)) AS max_drawdown FROM ranged GROUP BY ALL
"""

RISK_REPORT_SQL = "WITH" + RETURNS_CTE + """
SELECT symbol, bar_interval, count(*) AS n_prices, min(bar_ts) AS first_ts, max(bar_ts) AS last_ts,
       stddev_pop((close - prev) / prev) AS volatility, abs(min((close - peak) / peak)) AS max_drawdown
FROM rets GROUP BY ALL
"""

VENDOR_QUALITY_SQL = """
WITH raw AS (SELECT *, date_trunc('month', ingested_at AT TIME ZONE 'UTC')::DATE AS month FROM bars),
rec AS (SELECT DISTINCT ON (bar_id) * FROM raw ORDER BY bar_id),
valid AS (
  SELECT * FROM rec WHERE symbol IS NOT NULL AND bar_interval IS NOT NULL AND bar_ts IS NOT NULL
    AND close IS NOT NULL AND NOT isnan(close) AND close > 0
),
sup AS (
  SELECT vendor, month, count(*) AS n_superseded FROM (
    SELECT *, row_number() OVER (PARTITION BY symbol, bar_interval, bar_ts ORDER BY ingested_at DESC, bar_id DESC) AS rk
    FROM valid) WHERE rk > 1 GROUP BY ALL
),
r AS (
  SELECT vendor, month, count(*) AS n_rows,
         count(*) FILTER (WHERE symbol IS NULL OR bar_interval IS NULL OR bar_ts IS NULL OR close IS NULL
                                OR isnan(close) OR close <= 0) AS n_invalid
  FROM raw GROUP BY ALL
),
c AS (
  SELECT vendor, month, count(*) AS n_records,
         avg((epoch_us(ingested_at) - epoch_us(bar_ts)) / 3600000000.0) AS avg_lateness_hours,
         max((epoch_us(ingested_at) - epoch_us(bar_ts)) / 3600000000.0) AS max_lateness_hours
  FROM rec GROUP BY ALL
)
SELECT r.vendor, r.month, r.n_rows, r.n_invalid, r.n_rows - c.n_records AS n_copies,
       coalesce(sup.n_superseded, 0) AS n_superseded, c.avg_lateness_hours, c.max_lateness_hours
FROM r LEFT JOIN c USING (vendor, month) LEFT JOIN sup USING (vendor, month)
"""

DAILY_FROM_MINUTES_SQL = "WITH" + CLEAN_BARS_CTE + """
SELECT symbol, (bar_ts AT TIME ZONE 'UTC')::DATE AS trade_date,
       arg_min(open, bar_ts) FILTER (WHERE open IS NOT NULL AND NOT isnan(open)) AS open,
       max(high) FILTER (WHERE NOT isnan(high)) AS high, min(low) FILTER (WHERE NOT isnan(low)) AS low,
       arg_max(close, bar_ts) AS close, sum(volume)::BIGINT AS volume, count(*) AS n_minutes
FROM clean WHERE bar_interval = '1m' GROUP BY ALL
"""

MISSING_TRADING_DAYS_SQL = """
WITH daily AS (
  SELECT b.symbol, exchange, listed_on, delisted_on, (bar_ts AT TIME ZONE 'UTC')::DATE AS day,
         coalesce(close > 0 AND NOT isnan(close), false) AS valid
  FROM bars b JOIN listings l ON b.symbol = l.symbol WHERE bar_interval = '1d' AND bar_ts IS NOT NULL
),
expected AS (
  SELECT s.symbol, c.day, (SELECT bool_or(valid) FROM daily d WHERE d.symbol = s.symbol AND d.day = c.day) AS valid
  FROM (SELECT DISTINCT symbol, exchange, listed_on, delisted_on FROM daily) s
  JOIN (SELECT DISTINCT exchange, day FROM daily) c ON s.exchange = c.exchange
  WHERE c.day >= listed_on AND (delisted_on IS NULL OR c.day < delisted_on)
),
gaps AS (SELECT *, count(*) FILTER (WHERE valid) OVER (PARTITION BY symbol ORDER BY day) AS gap FROM expected)
SELECT symbol, min(day) AS first_day, max(day) AS last_day, count(*) AS n_days, count(valid) AS n_rejected
FROM gaps WHERE NOT coalesce(valid, false) GROUP BY symbol, gap
"""
