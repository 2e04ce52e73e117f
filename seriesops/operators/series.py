"""Series preparation: target lookup, cleaning, ordering, min-max scaling, sliding windows and splits.

A series is identified by ``keys`` (for bars: symbol and bar_interval) and ordered by a
timestamp. All functions are lazy DataFrame transforms; per-series statistics (counts, minimum,
maximum) are small aggregates joined back, and order-dependent steps go through
``seriesops.operators.ordering`` so that no series is processed by a single task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesops.operators.ordering import with_lookback, with_position

DEFAULT_WINDOW = 60
DEFAULT_TRAIN_RATIO = 0.8
DEFAULT_VALIDATION_SPLIT = 0.1


def resolve_target_column(columns: Sequence[str], target: str = "Close") -> str:
    """The column holding ``target``: the exact name, else the only column starting with
    ``<target>_`` ignoring case. Zero or several candidates raise ``ValueError``."""
    if target in columns:
        return target
    prefix = f"{target}_".lower()
    matches = [c for c in columns if c.lower().startswith(prefix)]
    if len(matches) != 1:
        found = ", ".join(matches) if matches else "none"
        raise ValueError(f"target {target!r} must match one column exactly or by prefix; found {found}")
    return matches[0]


def select_target(df: DataFrame, target: str = "Close", date_col: str = "Date",
                  out: str = "close", date_out: str = "trade_date") -> DataFrame:
    """Keep the date (if present) and the resolved target column renamed to ``out``."""
    name = resolve_target_column(df.columns, target)
    cols = [F.col(f"`{date_col}`").alias(date_out)] if date_col in df.columns else []
    return df.select(*cols, F.col(f"`{name}`").alias(out))


def numeric(col: str) -> Column:
    """The column as a double; text that does not parse becomes null instead of failing."""
    return F.col(col).try_cast("double")


def usable(col: Column) -> Column:
    """Not null and not NaN (NaN is not NULL in Spark and must be tested apart)."""
    return col.isNotNull() & ~F.isnan(col)


def clean_series(df: DataFrame, value: str = "close") -> DataFrame:
    """Coerce ``value`` to double and drop rows where it is missing, NaN or not numeric.

    No de-duplication and no gap filling: every surviving input row stays.
    """
    return df.withColumn(value, numeric(value)).where(usable(F.col(value)))


def order_series(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
                 out: str = "pos") -> DataFrame:
    """Number each series' rows 0..n-1 in time order (null times last)."""
    return with_position(df, keys, ts, tiebreak, out)


def fit_minmax(df: DataFrame, keys: Sequence[str], value: str = "close") -> DataFrame:
    """The scaler table: one row per series with ``data_min`` and ``data_max``."""
    return df.groupBy(*keys).agg(F.min(value).alias("data_min"), F.max(value).alias("data_max"))


def scale_expr(x: Column, lo: Column, hi: Column) -> Column:
    """``(x - lo) / (hi - lo)``, or 0 for a constant series."""
    return F.when(hi == lo, F.lit(0.0)).otherwise((x - lo) / (hi - lo))


def unscale_expr(s: Column, lo: Column, hi: Column) -> Column:
    """Inverse of ``scale_expr``: ``s * (hi - lo) + lo``; a constant series maps back to ``lo``."""
    return s * (hi - lo) + lo


def minmax_scale(df: DataFrame, keys: Sequence[str], value: str = "close", out: str = "scaled",
                 scaler: DataFrame | None = None) -> DataFrame:
    """Scale each series to [0, 1] by its own min and max, or by a given scaler table.

    Returns the rows with ``out``, ``data_min`` and ``data_max``. The scaler is one row per
    series, so the join broadcasts while it is small and shuffles on the series key beyond that.
    """
    keys = list(keys)
    fitted = scaler if scaler is not None else fit_minmax(df, keys, value)
    return df.join(fitted.select(*keys, "data_min", "data_max"), keys, "inner").withColumn(
        out, scale_expr(F.col(value), F.col("data_min"), F.col("data_max"))
    )


def inverse_scale(df: DataFrame, keys: Sequence[str], scaled: str, out: str,
                  scaler: DataFrame | None = None) -> DataFrame:
    """Map scaled values back to the price scale with each series' saved scaler.

    With ``scaler=None`` the frame must already carry ``data_min`` and ``data_max``.
    """
    if scaler is not None:
        df = df.join(scaler.select(*keys, "data_min", "data_max"), list(keys), "left")
    restored = F.when(F.col("data_min").isNull() | F.col("data_max").isNull(), F.col(scaled)).otherwise(
        unscale_expr(F.col(scaled), F.col("data_min"), F.col("data_max"))
    )
    return df.withColumn(out, restored)


def rolling_sequences(df: DataFrame, keys: Sequence[str], pos: str = "pos", value: str = "scaled",
                      length: int = DEFAULT_WINDOW, out: str = "sequence") -> DataFrame:
    """One row per position ``i >= length``: ``out`` holds the values at i-length .. i-1.

    A series with n rows gives n - length rows. The input keeps its other columns, so the row's
    own value is the label.
    """
    return with_lookback(df, keys, pos, value, length, out)


def series_counts(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"))


def split_sizes(counts: DataFrame, length: int, ratio: float) -> DataFrame:
    """Per series: m windows and the number of train windows ``floor(m * ratio)`` (ratio as a double)."""
    m = F.greatest(F.col("n") - F.lit(length), F.lit(0))
    return counts.withColumn("m", m).withColumn("n_train", F.floor(F.col("m") * F.lit(float(ratio))).cast("long"))


def reject_reason(length: int) -> Column:
    """Why a series yields no sequence rows: too short for one window, or an empty side of the split."""
    return (
        F.when(F.col("n") <= F.lit(length), "too_short")
        .when((F.col("n_train") == 0) | (F.col("n_train") == F.col("m")), "empty_split")
    )


def chronological_split(windows: DataFrame, keys: Sequence[str], sizes: DataFrame, length: int,
                        pos: str = "pos", out: str = "dataset") -> DataFrame:
    """Label windows 'train' or 'test': window index ``pos - length`` below ``n_train`` is train.

    Series whose train or test side would be empty are removed (they are reported by
    ``rejected_series``).
    """
    keys = list(keys)
    ok = sizes.where(reject_reason(length).isNull()).select(*keys, "n_train")
    return (
        windows.join(ok, keys, "inner")
        .withColumn(out, F.when(F.col(pos) - F.lit(length) < F.col("n_train"), "train").otherwise("test"))
        .drop("n_train")
    )


def validation_split(train: DataFrame, keys: Sequence[str], sizes: DataFrame, length: int,
                     fraction: float = DEFAULT_VALIDATION_SPLIT, pos: str = "pos", out: str = "role") -> DataFrame:
    """Of t train windows per series, the first ``floor((1 - fraction) * t)`` are 'fit', the rest 'validation'."""
    keys = list(keys)
    keep = F.floor(F.col("n_train") * F.lit(1.0 - float(fraction))).cast("long")
    return (
        train.join(sizes.select(*keys, keep.alias("_n_fit")), keys, "inner")
        .withColumn(out, F.when(F.col(pos) - F.lit(length) < F.col("_n_fit"), "fit").otherwise("validation"))
        .drop("_n_fit")
    )


def rejected_series(clean: DataFrame, keys: Sequence[str], length: int = DEFAULT_WINDOW,
                    ratio: float = DEFAULT_TRAIN_RATIO) -> DataFrame:
    """Series the sequence preparation cannot use, with n and the reason."""
    sizes = split_sizes(series_counts(clean, keys), length, ratio)
    return sizes.withColumn("reason", reject_reason(length)).where(F.col("reason").isNotNull()).select(
        *keys, "n", "reason"
    )


def prepare_sequences(clean: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "close",
                      length: int = DEFAULT_WINDOW, ratio: float = DEFAULT_TRAIN_RATIO,
                      scaler: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """Scaled sliding windows per series, split chronologically.

    Returns ``(sequences, scaler)``. ``sequences`` has keys, pos, ts, dataset, sequence (the
    previous ``length`` scaled values), target (scaled value at pos) and target_unscaled. By
    default the scaler is fitted on each whole series, so test prices take part in the scale;
    pass a scaler fitted on train rows only to keep them out.
    """
    keys = list(keys)
    fitted = scaler if scaler is not None else fit_minmax(clean, keys, value)
    positioned = order_series(clean.select(*keys, ts, value), keys, ts)
    scaled = minmax_scale(positioned, keys, value, "target", fitted)
    windows = rolling_sequences(scaled, keys, "pos", "target", length)
    sizes = split_sizes(series_counts(clean, keys), length, ratio)
    seqs = chronological_split(windows, keys, sizes, length).select(
        *keys, "pos", F.col(ts).alias("ts"), "dataset", "sequence", "target", F.col(value).alias("target_unscaled")
    )
    return seqs, fitted


def refit_scaler(sequences: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Scaler refitted from the unscaled labels of train and test rows together (nulls ignored).

    This is the fallback for tables stored without a scaler; it omits the first window's prices.
    """
    return (
        sequences.where(F.col("target_unscaled").isNotNull())
        .groupBy(*keys)
        .agg(F.min("target_unscaled").alias("data_min"), F.max("target_unscaled").alias("data_max"))
    )


def sequence_to_json(df: DataFrame, col: str = "sequence", out: str = "sequence_json") -> DataFrame:
    """The window as JSON array text, the stored table format."""
    return df.withColumn(out, F.to_json(F.col(col)))
