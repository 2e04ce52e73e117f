"""Blocked order-dependent helpers equal plain whole-series windows, whatever the block size."""

import datetime as dt
import random

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from seriesops.operators.ordering import with_lookback, with_position, with_previous, with_running_max


@pytest.fixture(scope="module")
def frame(spark):
    rnd = random.Random(3)
    rows = []
    for key, n in (("hot", 700), ("small", 5), ("one", 1)):
        stamps = rnd.sample(range(10_000), n)
        for s in stamps:
            rows.append((key, dt.datetime(2024, 1, 1) + dt.timedelta(hours=s), rnd.uniform(1, 100)))
    return spark.createDataFrame(rows, "k string, ts timestamp, x double").repartition(5)


@pytest.mark.parametrize("block_seconds", [3600, 86_400 * 7, 86_400 * 3650])
def test_position_and_running_max_and_previous(frame, block_seconds):
    w = Window.partitionBy("k").orderBy("ts")
    plain = frame.select(
        "k", "ts", (F.row_number().over(w) - 1).alias("p0"),
        F.max("x").over(w.rowsBetween(Window.unboundedPreceding, 0)).alias("m0"), F.lag("x").over(w).alias("l0"),
    )
    blocked = with_previous(with_running_max(with_position(frame, ["k"], "ts", block_seconds=block_seconds),
                                             ["k"], "ts", "x", "m1", block_seconds=block_seconds),
                            ["k"], "ts", "x", "l1", block_seconds=block_seconds)
    joined = plain.join(blocked, ["k", "ts"]).collect()
    assert len(joined) == 706
    assert all(r.p0 == r.pos and r.m0 == r.m1 and r.l0 == r.l1 for r in joined)


@pytest.mark.parametrize("block_rows", [1, 7, 64, 100_000])
def test_lookback_windows(frame, block_rows):
    positioned = with_position(frame, ["k"], "ts")
    w = Window.partitionBy("k").orderBy("pos").rowsBetween(-5, -1)
    plain = positioned.select("k", "pos", F.collect_list("x").over(w).alias("s0")).where("pos >= 5")
    blocked = with_lookback(positioned, ["k"], "pos", "x", 5, block_rows=block_rows)
    joined = plain.join(blocked, ["k", "pos"], "full_outer").collect()
    assert len(joined) == 695 and all(r.s0 == r.sequence for r in joined)
