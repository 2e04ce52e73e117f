"""Risk figures of price series: simple returns, running drawdown, volatility and maximum drawdown."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesops.functions.timecols import utc_year
from seriesops.operators.ordering import with_previous, with_running_max


def simple_returns(df: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "close",
                   out: str = "ret", keep_first: bool = False) -> DataFrame:
    """``(x_i - x_(i-1)) / x_(i-1)`` per series in time order.

    A zero previous value gives null (``try_divide``) rather than infinity. Each series' first
    row has no return and is dropped unless ``keep_first``.
    """
    prev = with_previous(df, keys, ts, value, "_prev")
    ret = F.try_divide(F.col(value) - F.col("_prev"), F.col("_prev"))
    out_df = prev.withColumn(out, ret)
    if not keep_first:
        out_df = out_df.where(F.col("_prev").isNotNull())
    return out_df.drop("_prev")


def running_drawdown(df: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "close") -> DataFrame:
    """Running peak and ``(x - peak) / peak`` for every row (null where the peak is 0)."""
    peaked = with_running_max(df, keys, ts, value, "peak")
    return peaked.withColumn("drawdown", F.try_divide(F.col(value) - F.col("peak"), F.col("peak")))


def volatility_by_year(returns: DataFrame, keys: Sequence[str], ts: str = "bar_ts", ret: str = "ret") -> DataFrame:
    """Population standard deviation of returns per series and UTC calendar year, with the count."""
    return (
        returns.groupBy(*keys, utc_year(ts).alias("year"))
        .agg(F.count(ret).alias("n_returns"), F.stddev_pop(ret).alias("volatility"))
        .where(F.col("n_returns") >= 1)
    )


def max_drawdown(df: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "close") -> DataFrame:
    """``abs(min(drawdown))`` per series; 0 for a series that only rises."""
    dd = running_drawdown(df, keys, ts, value)
    return dd.groupBy(*keys).agg(F.abs(F.min("drawdown")).alias("max_drawdown"))


def risk_report(df: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "close") -> DataFrame:
    """Per series over its whole history: n_prices, first_ts, last_ts, volatility and max_drawdown.

    Volatility is null with fewer than two prices, and also when a return is undefined (zero
    price), so that the aggregate never silently skips a bad return.
    """
    keys = list(keys)
    both = with_running_max(with_previous(df, keys, ts, value, "_prev"), keys, ts, value, "_peak")
    ret = F.try_divide(F.col(value) - F.col("_prev"), F.col("_prev"))
    dd = F.try_divide(F.col(value) - F.col("_peak"), F.col("_peak"))
    bad_ret = F.sum(F.when(F.col("_prev").isNotNull() & ret.isNull(), 1).otherwise(0))
    return (
        both.groupBy(*keys)
        .agg(
            F.count(F.lit(1)).alias("n_prices"),
            F.min(ts).alias("first_ts"),
            F.max(ts).alias("last_ts"),
            F.stddev_pop(ret).alias("_vol"),
            bad_ret.alias("_bad"),
            F.abs(F.min(dd)).alias("max_drawdown"),
        )
        .withColumn("volatility", F.when(F.col("_bad") > 0, F.lit(None).cast("double")).otherwise(F.col("_vol")))
        .select(*keys, "n_prices", "first_ts", "last_ts", "volatility", "max_drawdown")
    )
