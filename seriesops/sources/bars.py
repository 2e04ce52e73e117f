"""Price bars: read vendor files with a declared schema, validate, quarantine, resolve and land.

Landing keeps one current bar per (symbol, bar_interval, bar_ts): the valid row with the latest
``ingested_at``, ties broken by the largest ``bar_id``. Resolution is a hash aggregate with
``max_by``, so re-deliveries collapse map-side before the shuffle and no series key is sorted
as a whole; a hot symbol spreads over many bar timestamps.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesops.functions.timecols import utc_date, utc_ts
from seriesops.sources import versioned

BAR_KEY = ["symbol", "bar_interval", "bar_ts"]
SERIES_KEY = ["symbol", "bar_interval"]

BARS_SCHEMA = T.StructType(
    [
        T.StructField("bar_id", T.LongType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("bar_interval", T.StringType()),
        T.StructField("bar_ts", T.TimestampType()),
        T.StructField("open", T.DoubleType()),
        T.StructField("high", T.DoubleType()),
        T.StructField("low", T.DoubleType()),
        T.StructField("close", T.DoubleType()),
        T.StructField("adj_close", T.DoubleType()),
        T.StructField("volume", T.LongType()),
        T.StructField("vendor", T.StringType()),
        T.StructField("ingested_at", T.TimestampType()),
    ]
)
BAR_COLUMNS = [f.name for f in BARS_SCHEMA.fields]

LISTINGS_SCHEMA = T.StructType(
    [
        T.StructField("symbol", T.StringType()),
        T.StructField("company_name", T.StringType()),
        T.StructField("exchange", T.StringType()),
        T.StructField("currency", T.StringType()),
        T.StructField("sector", T.StringType()),
        T.StructField("listed_on", T.DateType()),
        T.StructField("delisted_on", T.DateType()),
    ]
)


class SchemaMismatch(ValueError):
    """Raised when files do not carry the declared columns and types."""


def check_schema(found: T.StructType, declared: T.StructType, what: str) -> None:
    """Fail unless every declared column is present with the declared type."""
    have = {f.name: f.dataType for f in found.fields}
    problems = []
    for field in declared.fields:
        if field.name not in have:
            problems.append(f"missing {field.name}")
        elif have[field.name] != field.dataType:
            problems.append(f"{field.name} is {have[field.name].simpleString()}, not {field.dataType.simpleString()}")
    if problems:
        raise SchemaMismatch(f"{what}: " + "; ".join(problems))


def read_declared(spark: SparkSession, path: str | list[str], schema: T.StructType, what: str) -> DataFrame:
    """Read Parquet files with a declared schema after checking the files' own schema against it.

    The check reads only file footers. Reading with the declared schema keeps the plan's
    ``ReadSchema`` fixed, so column pruning and filter pushdown work as usual.
    """
    paths = [path] if isinstance(path, str) else list(path)
    check_schema(spark.read.parquet(*paths).schema, schema, what)
    return spark.read.schema(schema).parquet(*paths)


def read_bars(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Raw bars with the declared bar schema; fails on a schema mismatch."""
    return read_declared(spark, path, BARS_SCHEMA, "bars")


def read_listings(spark: SparkSession, path: str) -> DataFrame:
    return read_declared(spark, path, LISTINGS_SCHEMA, "listings")


def price_scan(bars: DataFrame, symbols: Column | Iterable[str] | DataFrame, start, end) -> DataFrame:
    """Rows of the chosen symbols with ``start <= bar_ts < end``, unchanged.

    ``symbols`` may be a list of exact symbol names or a one-column DataFrame of them (for
    example from a listings filter); a DataFrame becomes a left-semi join, which Spark
    broadcasts when the symbol list is small and shuffles otherwise.
    """
    in_range = bars.where((F.col("bar_ts") >= utc_ts(start)) & (F.col("bar_ts") < utc_ts(end)))
    if isinstance(symbols, DataFrame):
        wanted = symbols.select(F.col(symbols.columns[0]).alias("symbol")).distinct()
        return in_range.join(wanted, "symbol", "left_semi").select(*bars.columns)
    if isinstance(symbols, Column):
        return in_range.where(symbols)
    return in_range.where(F.col("symbol").isin(list(symbols)))


def bar_reject_reason(close: str = "close") -> Column:
    """Why a raw bar is invalid, first rule that applies, or null for a valid bar."""
    c = F.col(close)
    return (
        F.when(F.col("symbol").isNull() | F.col("bar_interval").isNull() | F.col("bar_ts").isNull(), "missing_key")
        .when(c.isNull(), "missing_close")
        .when(F.isnan(c), "nan_close")
        .when(c <= 0, "nonpositive_close")
    )


def bar_quarantine(bars: DataFrame) -> DataFrame:
    """Every invalid raw row, repeats included, with its reason."""
    return (
        bars.withColumn("reason", bar_reject_reason())
        .where(F.col("reason").isNotNull())
        .select("bar_id", "symbol", "bar_interval", "bar_ts", "vendor", "reason")
    )


def valid_bars(bars: DataFrame) -> DataFrame:
    return bars.where(bar_reject_reason().isNull())


def resolve_current(bars: DataFrame, key: list[str] = BAR_KEY) -> DataFrame:
    """One row per key: the row with the latest ``ingested_at``, ties broken by the largest ``bar_id``.

    Exact repeats collapse by construction. ``max_by`` is an ordinary aggregate, so partial
    aggregation runs before the shuffle on ``key``.
    """
    others = [c for c in bars.columns if c not in key]
    best = F.max_by(F.struct(*[F.col(c) for c in others]), F.struct("ingested_at", "bar_id")).alias("_best")
    return bars.groupBy(*key).agg(best).select(*key, *[F.col("_best." + c).alias(c) for c in others])


def land_bars(bars: DataFrame) -> DataFrame:
    """The clean bar table: valid rows only, one current row per (symbol, bar_interval, bar_ts)."""
    landed = resolve_current(valid_bars(bars))
    return landed.select(*BAR_KEY, *[c for c in BAR_COLUMNS if c not in BAR_KEY])


def roll_up_daily(bars: DataFrame) -> DataFrame:
    """One bar per symbol and UTC ``trade_date`` from clean bars within the day, with ``n_minutes``, their number.

    Null and NaN values are skipped; a column without any other value that day is null. Days without bars give no row.
    """
    known = lambda c: F.when(~F.isnan(c), F.col(c))
    at = lambda c: F.when(known(c).isNotNull(), F.col("bar_ts"))
    return bars.groupBy("symbol", utc_date("bar_ts").alias("trade_date")).agg(
        F.min_by("open", at("open")).alias("open"), F.max(known("high")).alias("high"), F.min(known("low")).alias("low"),
        F.max_by("close", "bar_ts").alias("close"), F.sum("volume").alias("volume"), F.count(F.lit(1)).alias("n_minutes"),
    )


def missing_days(daily: DataFrame, listings: DataFrame) -> DataFrame:
    """Gaps in the daily bars of listed symbols: first_day, last_day, n_days, and n_rejected days whose bars were all invalid.

    ``daily`` holds raw rows. A symbol is expected to trade on every day, from its listing to its delisting, on which any
    symbol of its exchange has a row. A gap is a run of expected days without a valid bar. Symbols without rows or without
    a listing give none. Only the days of an exchange and the missing days of a symbol are ever numbered in one task.
    """
    days = daily.groupBy("symbol", utc_date("bar_ts").alias("day")).agg(F.max(bar_reject_reason().isNull()).alias("valid")).where(
        F.col("symbol").isNotNull() & F.col("day").isNotNull())
    listed = days.join(listings.select("symbol", "exchange", "listed_on", "delisted_on"), "symbol")
    calendar = listed.select("exchange", "day").distinct().withColumn("number", F.row_number().over(Window.partitionBy("exchange").orderBy("day")))
    spans = listed.select("symbol", "exchange", "listed_on", "delisted_on").distinct()
    expected = spans.join(calendar, "exchange").where((F.col("day") >= F.col("listed_on")) & (F.col("delisted_on").isNull() | (F.col("day") < F.col("delisted_on"))))
    missing = expected.join(days, ["symbol", "day"], "left").where(~F.coalesce("valid", F.lit(False)))
    # Within a gap, the day's number on the exchange and among the symbol's missing days grow alike.
    run = F.col("number") - F.row_number().over(Window.partitionBy("symbol").orderBy("number"))
    return missing.withColumn("run", run).groupBy("symbol", "run").agg(
        F.min("day").alias("first_day"), F.max("day").alias("last_day"), F.count(F.lit(1)).alias("n_days"), F.count("valid").alias("n_rejected"),
    ).drop("run")


def land_increment(current: DataFrame | None, new_raw: DataFrame) -> DataFrame:
    """Fold newly arrived raw bars into an existing clean table.

    Resolution is a maximum over (ingested_at, bar_id), which is associative and idempotent:
    landing old-clean plus new input equals landing all input so far, and folding the same input
    twice changes nothing.
    """
    fresh = valid_bars(new_raw).select(*BAR_COLUMNS)
    if current is not None:
        fresh = fresh.unionByName(current.select(*BAR_COLUMNS))
    return land_bars(fresh)


def write_landing(bars: DataFrame, root: str) -> versioned.Version:
    """Replace the tables ``bars_clean`` and ``bars_quarantine`` under ``root``, both at once."""
    return versioned.commit(bars.sparkSession, root, replace={"bars_clean": land_bars(bars), "bars_quarantine": bar_quarantine(bars)})


def land_new_files(spark: SparkSession, root: str, new_files: list[str], step: tuple[str, int] | None = None) -> versioned.Version:
    """Fold new raw files into the clean table under ``root`` and add their invalid rows to the quarantine, both at once.

    With ``step``, the job's name and a number that grows with every delivery, a repeated call changes nothing.
    """
    new_raw, base = read_bars(spark, new_files), versioned.version(spark, root)
    current = versioned.read_version(spark, root, base, "bars_clean") if "bars_clean" in base.tables else None
    return versioned.commit(
        spark, root, replace={"bars_clean": land_increment(current, new_raw)}, append={"bars_quarantine": bar_quarantine(new_raw)}, step=step, base=base
    )
