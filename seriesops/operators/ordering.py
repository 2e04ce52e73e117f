"""Order-dependent work on series of any length without putting a whole series in one task.

A window partitioned only by the series key sends each series to a single task; one hot series
(a 24/7 minute pair can hold a large share of all rows) would then run alone. These helpers split
each series into blocks, solve the problem inside each block with a bounded window, and stitch
blocks together through small per-block tables:

* ``with_position``: row numbers 0..n-1 by time, from per-block counts and prefix offsets.
* ``with_lookback``: for each row, the previous ``L`` rows' values (sliding windows), by copying
  the last ``L`` rows of each position block into the next block.
* ``with_running_max``: running maximum, from a per-block maximum and a prefix maximum.
* ``with_previous``: the previous row's value, from per-block last values.

Per-block tables have one row per (series, block) and are tiny next to the data.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BLOCK_SECONDS = 30 * 86_400
DEFAULT_BLOCK_ROWS = 8_192


def _time_block(ts: str, block_seconds: int) -> Column:
    return F.floor(F.unix_micros(F.col(ts)) / F.lit(block_seconds * 1_000_000)).cast("long")


def _order_cols(ts: str, tiebreak: Sequence[str]) -> list[Column]:
    return [F.col(ts).asc_nulls_last(), *[F.col(c).asc_nulls_last() for c in tiebreak]]


def with_position(df: DataFrame, keys: Sequence[str], ts: str, tiebreak: Sequence[str] = (),
                  out: str = "pos", block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``out``: 0-based position of each row within its series, ordered by ``ts`` then ``tiebreak``.

    Rows with a null ``ts`` sort last. Equal to ``row_number() - 1`` over the series window, but
    each window task sees only one time block of one series.
    """
    keys = list(keys)
    blk = "_pos_blk"
    tagged = df.withColumn(blk, _time_block(ts, block_seconds))
    counts = tagged.groupBy(*keys, blk).agg(F.count(F.lit(1)).alias("_blk_n"))
    offsets = counts.withColumn(
        "_blk_off",
        F.coalesce(
            F.sum("_blk_n").over(
                Window.partitionBy(*keys).orderBy(F.col(blk).asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ),
    ).drop("_blk_n")
    in_block = Window.partitionBy(*keys, blk).orderBy(*_order_cols(ts, tiebreak))
    return (
        tagged.join(offsets, [*keys, blk], "left")
        .withColumn(out, (F.col("_blk_off") + F.row_number().over(in_block) - 1).cast("long"))
        .drop(blk, "_blk_off")
    )


def with_lookback(df: DataFrame, keys: Sequence[str], pos: str, value: str, length: int,
                  out: str = "sequence", block_rows: int = DEFAULT_BLOCK_ROWS, partial: bool = False) -> DataFrame:
    """Add ``out``: the ``length`` values at positions pos-length .. pos-1, in order.

    Rows with ``pos < length`` get no row (with ``partial``, they keep their shorter window).
    Positions must be 0..n-1 without gaps (as from
    ``with_position``). Each block of ``block_rows`` positions also receives a copy of the last
    ``length`` rows of the block before it, so every window is complete inside one block.
    """
    if length < 1:
        raise ValueError("window length must be at least 1")
    keys = list(keys)
    size = max(block_rows, length)
    home = F.floor(F.col(pos) / size).cast("long")
    copies = F.when(F.col(pos) % size >= size - length, F.array(home, home + 1)).otherwise(F.array(home))
    w = Window.partitionBy(*keys, "_lb_part").orderBy(pos).rowsBetween(-length, -1)
    return (
        df.withColumn("_lb_home", home)
        .withColumn("_lb_part", F.explode(copies))
        # Rows may come partitioned by series alone, which would leave a long series in one task.
        .repartition(*keys, "_lb_part")
        .withColumn(out, F.collect_list(F.col(value)).over(w))
        .where((F.col("_lb_part") == F.col("_lb_home")) & (F.lit(partial) | (F.col(pos) >= length)))
        .drop("_lb_home", "_lb_part")
    )


def with_running_max(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                     tiebreak: Sequence[str] = (), block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``out``: maximum of ``value`` from the start of the series up to and including this row."""
    keys = list(keys)
    blk = "_rm_blk"
    tagged = df.withColumn(blk, _time_block(ts, block_seconds))
    prior = (
        tagged.groupBy(*keys, blk).agg(F.max(value).alias("_blk_max"))
        .withColumn(
            "_prior_max",
            F.max("_blk_max").over(
                Window.partitionBy(*keys).orderBy(F.col(blk).asc_nulls_last())
                .rowsBetween(Window.unboundedPreceding, -1)
            ),
        )
        .drop("_blk_max")
    )
    in_block = (
        Window.partitionBy(*keys, blk).orderBy(*_order_cols(ts, tiebreak))
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    running = F.max(value).over(in_block)
    return (
        tagged.join(prior, [*keys, blk], "left")
        .withColumn(out, F.when(F.col("_prior_max").isNull(), running).otherwise(F.greatest(running, F.col("_prior_max"))))
        .drop(blk, "_prior_max")
    )


def with_previous(df: DataFrame, keys: Sequence[str], ts: str, value: str, out: str,
                  tiebreak: Sequence[str] = (), block_seconds: int = DEFAULT_BLOCK_SECONDS) -> DataFrame:
    """Add ``out``: ``value`` of the previous row of the series in time order (null for the first row)."""
    keys = list(keys)
    blk = "_pv_blk"
    tagged = df.withColumn(blk, _time_block(ts, block_seconds))
    order_key = F.struct(*[F.col(c) for c in [ts, *tiebreak]])
    last_of_prior = (
        tagged.groupBy(*keys, blk).agg(F.max_by(F.col(value), order_key).alias("_blk_last"))
        .withColumn(
            "_prior_last",
            F.lag("_blk_last").over(Window.partitionBy(*keys).orderBy(F.col(blk).asc_nulls_last())),
        )
        .drop("_blk_last")
    )
    in_block = Window.partitionBy(*keys, blk).orderBy(*_order_cols(ts, tiebreak))
    first_in_block = F.row_number().over(in_block) == 1
    return (
        tagged.join(last_of_prior, [*keys, blk], "left")
        .withColumn(out, F.when(first_in_block, F.col("_prior_last")).otherwise(F.lag(value).over(in_block)))
        .drop(blk, "_prior_last")
    )
