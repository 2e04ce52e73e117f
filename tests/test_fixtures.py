"""Small hand-built inputs with hand-derived answers for series, drift, risk, retrieval and answers."""

import datetime as dt
import math

import pytest
from pyspark.sql import functions as F

from seriesops.functions.text import numbers
from seriesops.operators import drift, ordering, risk, series
from seriesops.plans import prices
from seriesops.sources import sequences
from tests.conftest import data_dir

KEYS = ["k"]


def day(i):
    return dt.datetime(2024, 1, 1) + dt.timedelta(days=i)


def values_frame(spark, vals, key="a"):
    return spark.createDataFrame([(key, day(i), float(v)) for i, v in enumerate(vals)], "k string, ts timestamp, x double")


# ---------------------------------------------------------------- series preparation


def test_unsorted_prices_are_ordered_and_scaled(spark):
    df = spark.createDataFrame(
        [("a", day(7), "6.5"), ("a", day(1), None), ("a", day(3), "4"), ("a", day(9), "closed"), ("a", day(4), "NaN"),
         ("a", day(2), "14"), ("a", day(8), "9")],
        "k string, ts timestamp, x string",
    )
    clean = series.clean_series(df, "x")
    ordered = series.order_series(clean, KEYS, "ts")
    scaled = series.minmax_scale(ordered, KEYS, "x").orderBy("pos").collect()
    assert [r.x for r in scaled] == [14.0, 4.0, 6.5, 9.0]
    assert [r.pos for r in scaled] == [0, 1, 2, 3]
    assert [r.scaled for r in scaled] == [1.0, 0.0, 0.25, 0.5]


def test_constant_series_scales_to_zero_and_restores(spark):
    df = values_frame(spark, [5, 5, 5])
    scaled = series.minmax_scale(df, KEYS, "x")
    restored = series.inverse_scale(scaled, KEYS, "scaled", "back").collect()
    assert all(r.scaled == 0.0 and r.back == 5.0 for r in restored)


def _windows(spark, vals, length, ratio):
    df = series.order_series(values_frame(spark, vals), KEYS, "ts")
    seqs, _ = series.prepare_sequences(df.drop("pos").withColumnRenamed("ts", "bar_ts").withColumnRenamed("x", "close"),
                                       KEYS, length=length, ratio=ratio)
    return seqs.orderBy("pos").collect()


def test_windows_and_labels(spark):
    df = series.order_series(values_frame(spark, [7, 1, 8, 2, 9]), KEYS, "ts")
    rows = series.rolling_sequences(df, KEYS, "pos", "x", 2).orderBy("pos").collect()
    assert [r.sequence for r in rows] == [[7, 1], [1, 8], [8, 2]]
    assert [r.x for r in rows] == [8, 2, 9]


def test_split_counts_follow_double_ratio(spark):
    rows = _windows(spark, [7, 1, 8, 2, 9, 3], 2, 0.5)
    assert [r.dataset for r in rows] == ["train", "train", "test", "test"]
    rows = _windows(spark, list(range(1, 94)), 3, 0.7)
    assert sum(r.dataset == "train" for r in rows) == 62
    assert sum(r.dataset == "test" for r in rows) == 28
    assert max(r.pos for r in rows if r.dataset == "train") < min(r.pos for r in rows if r.dataset == "test")


def test_rejected_series_reasons(spark):
    short = values_frame(spark, [1, 2, 3], "short")
    empty = values_frame(spark, [0.1, 0.2, 0.3, 0.4], "empty")
    rej = series.rejected_series(short.unionByName(empty).withColumnRenamed("x", "close"), KEYS, 3, 1.0)
    assert {(r.k, r.reason) for r in rej.collect()} == {("short", "too_short"), ("empty", "empty_split")}
    rej2 = series.rejected_series(empty.withColumnRenamed("x", "close"), KEYS, 2, 1.0)
    assert [r.reason for r in rej2.collect()] == ["empty_split"]


def test_target_lookup():
    assert series.resolve_target_column(["Date", "Close_DIS"], "Close") == "Close_DIS"
    assert series.resolve_target_column(["Close", "Close_DIS"], "Close") == "Close"
    with pytest.raises(ValueError):
        series.resolve_target_column(["Date", "Close_DIS", "Close_ABC"], "Close")
    with pytest.raises(ValueError):
        series.resolve_target_column(["Date", "close"], "Close")


def test_select_target_fails_with_two_candidates(spark):
    df = spark.createDataFrame([(dt.date(2024, 1, 2), 1.0, 2.0)], "Date date, Close_AAAAA double, Close_BBBBB double")
    with pytest.raises(ValueError):
        series.select_target(df, "Close")
    one = series.select_target(df.drop("Close_BBBBB"), "Close").collect()
    assert one[0].close == 1.0 and one[0].trade_date == dt.date(2024, 1, 2)


def test_refit_scaler_omits_first_window(spark):
    rows = _windows(spark, [0, 10, 20, 30], 1, 0.5)
    frame = spark.createDataFrame([(r.k, r.target_unscaled) for r in rows], "k string, target_unscaled double")
    refit = series.refit_scaler(frame, KEYS).collect()[0]
    assert (refit.data_min, refit.data_max) == (10.0, 30.0)
    assert 1 / 3 * (30 - 0) + 0 == pytest.approx(10.0)
    assert 1 / 3 * (refit.data_max - refit.data_min) + refit.data_min == pytest.approx(16.666667, abs=1e-6)


# ---------------------------------------------------------------- drift


def _psi(spark, base, cur, buckets=10):
    b = spark.createDataFrame([("s", float(v)) for v in base], "k string, x double")
    c = spark.createDataFrame([("s", float(v)) for v in cur], "k string, x double")
    return drift.psi_table(b, c, KEYS, "x", buckets=buckets).collect()[0]


def test_psi_of_identical_data_is_zero(spark):
    assert _psi(spark, range(10, 20), range(10, 20)).psi == 0.0


def test_psi_of_shifted_data_is_critical(spark):
    row = _psi(spark, range(10, 20), range(30, 40))
    assert row.psi == pytest.approx(11.512810, abs=1e-6)
    assert row.n_out_of_range == 10


def test_psi_two_buckets(spark):
    assert _psi(spark, [1, 2, 3, 4], [1, 1, 2, 4], buckets=2).psi == pytest.approx(0.274653, abs=1e-6)


def test_psi_ignores_outliers_and_constant_baseline(spark):
    assert _psi(spark, range(10, 20), list(range(10, 20)) + [1000]).psi == pytest.approx(0.0, abs=1e-12)
    assert _psi(spark, [5, 5, 5], [9, 9]).psi == 0.0


def test_edges_keep_distinct_quantiles_and_nan_is_dropped(spark):
    b = spark.createDataFrame([("s", float(v)) for v in [1, 1, 1, 2]] + [("s", float("nan")), ("s", None)],
                              "k string, x double")
    edges = drift.quantile_edges(b, KEYS, "x").collect()[0].edges
    assert edges == sorted(set(edges)) and edges[0] == 1.0 and edges[-1] == 2.0


def test_edges_from_cells_and_in_group_agree(spark):
    clean = prices.clean_bars(spark, data_dir("odd"))
    vals = clean.select("symbol", "bar_interval", F.col("close").alias("x"))
    cells = {(r.symbol, r.bar_interval): r.edges for r in
              drift.quantile_edges(vals, ["symbol", "bar_interval"], "x", method="cells").collect()}
    grouped = {(r.symbol, r.bar_interval): r.edges for r in
               drift.quantile_edges(vals, ["symbol", "bar_interval"], "x", method="in_group").collect()}
    assert cells.keys() == grouped.keys()
    for key, edges in cells.items():
        assert edges == pytest.approx(grouped[key], rel=1e-12)
    single = drift.quantile_edges(vals.drop("symbol", "bar_interval"), [], "x", method="cells").collect()[0].edges
    assert single == pytest.approx(drift.quantile_edges(vals.drop("symbol", "bar_interval"), [], "x",
                                                        method="in_group").collect()[0].edges, rel=1e-12)


def test_detect_drift_fails_on_a_feature_without_values(spark):
    base = spark.createDataFrame([(1.0, None), (2.0, None)], "a double, b double")
    cur = spark.createDataFrame([(1.0, 1.0), (2.0, 2.0)], "a double, b double")
    with pytest.raises(Exception):
        drift.detect_drift(base, cur, ["a", "b"]).collect()
    ok = drift.detect_drift(base, cur, ["a"]).collect()
    assert [(r.feature, r.status) for r in ok] == [("a", "ok")]


def test_drift_report_line(spark):
    lists = spark.createDataFrame([("s", [float(v) for v in range(10, 20)], [float(v) for v in range(30, 40)])],
                                  "k string, baseline_values array<double>, current_values array<double>")
    row = drift.drift_report(lists, KEYS).collect()[0]
    assert row.line == "Feature=Close; PSI=11.5128; status=critical."


# ---------------------------------------------------------------- risk and numbers


def test_returns_volatility_and_drawdown(spark):
    df = values_frame(spark, [10, 11, 9, 12]).withColumnRenamed("ts", "bar_ts").withColumnRenamed("x", "close")
    rets = [r.ret for r in risk.simple_returns(df, KEYS).orderBy("bar_ts").collect()]
    assert rets == pytest.approx([0.1, -0.181818, 0.333333], abs=1e-6)
    report = risk.risk_report(df, KEYS).collect()[0]
    assert report.volatility == pytest.approx(0.210620, abs=1e-6)
    assert report.max_drawdown == pytest.approx(0.181818, abs=1e-6)
    assert report.n_prices == 4


def test_rising_series_has_zero_drawdown_and_one_price_no_volatility(spark):
    df = values_frame(spark, [1, 2, 3]).withColumnRenamed("ts", "bar_ts").withColumnRenamed("x", "close")
    assert risk.risk_report(df, KEYS).collect()[0].max_drawdown == 0.0
    one = values_frame(spark, [5]).withColumnRenamed("ts", "bar_ts").withColumnRenamed("x", "close")
    assert risk.risk_report(one, KEYS).collect()[0].volatility is None


@pytest.mark.parametrize(
    "text,expected",
    [
        ("[10, 11, 9]", [10.0, 11.0, 9.0]),
        ("10,5 (11); -3 1e2", [10.5, 11.0, -3.0, 100.0]),
        ("10,11,12", []),
        ("12? 5% 1d 7", [7.0]),
        ("1_000 +2 .5 3. inf -Infinity", [1000.0, 2.0, 0.5, 3.0, math.inf, -math.inf]),
        ("\x1c4\x1f5　6", [4.0, 5.0, 6.0]),
    ],
)
def test_numbers_in_text(spark, text, expected):
    df = spark.createDataFrame([(text,)], "t string")
    assert df.select(numbers(F.col("t")).alias("n")).collect()[0].n == expected


# ---------------------------------------------------------------- retrieval


# ---------------------------------------------------------------- screening and answers


# ---------------------------------------------------------------- metrics and stored tables


def test_read_sequence_tables_accepts_text_and_arrays(spark):
    # Row 5 holds deliberately cut JSON text, made up for the test.
    train = spark.createDataFrame([
        ("s", "1d", 3, "train", "[0.1, 1e-05, 0.3]", 0.4, 4.0),
        ("s", "1d", 4, "train", "[0.1,1.0E-5,0.3]", 0.5, 5.0),
        ("s", "1d", 5, "train", "[0.1, 0.2", 0.6, 6.0),
        ("s", "1d", 6, "train", "[0.1, 0.2]", 0.7, 7.0),
    ], "symbol string, bar_interval string, pos long, dataset string, sequence string, target double, target_unscaled double")
    test = spark.createDataFrame([("s", "1d", 7, "test", [0.2, 0.3, 0.4], 0.8)],
                                 "symbol string, bar_interval string, pos long, dataset string, sequence array<double>, target double")
    rows = {r.pos: r for r in sequences.read_sequence_tables(train, test, 3).collect()}
    assert rows[3].sequence == rows[4].sequence == [0.1, 1e-05, 0.3]
    assert (rows[5].valid, rows[5].reason) == (False, "unreadable")
    assert (rows[6].valid, rows[6].reason) == (False, "wrong_length")
    assert rows[7].valid and all(r.target_unscaled is None for r in rows.values())


def test_sequence_changes(spark):
    schema = "symbol string, bar_interval string, pos long, dataset string, sequence array<double>, target double, target_unscaled double, ts timestamp"
    before = spark.createDataFrame([("s", "1d", 1, "train", [1.0], 0.5, None, day(1)),
                                    ("s", "1d", 2, "test", [2.0], 0.6, 6.0, day(2)),
                                    ("s", "1d", 3, "test", [3.0], 0.7, 7.0, day(3))], schema)
    after = spark.createDataFrame([("s", "1d", 1, "train", [1.0], 0.5, None, day(1)),
                                   ("s", "1d", 2, "train", [2.0], 0.6, 6.0, day(2)),
                                   ("s", "1d", 4, "test", [4.0], 0.8, 8.0, day(4))], schema)
    got = sorted((r.pos, r.change_type, r.dataset) for r in sequences.sequence_changes(before, after).collect())
    assert got == [(2, "update_after", "train"), (2, "update_before", "test"), (3, "delete", "test"), (4, "insert", "test")]


def test_signed_nan_is_a_number(spark):
    row = spark.createDataFrame([("-nan +NaN -2",)], "t string").select(numbers(F.col("t")).alias("n")).first()
    assert [str(x) for x in row.n] == ["nan", "nan", "-2.0"]


def test_text_after_a_request_and_letters_after_a_number_are_bad(spark):
    from seriesops.plans.models import parse_body

    bodies = ['{"sequences": [[1, "2.5", NaN]]}', '{"sequences": [[1]]} x', '{"sequences": [["1d"]]}', '{"sequences": [[1]]}, {}', '{"sequences": []}']
    df = spark.createDataFrame(list(enumerate(bodies)), "i int, body string")
    assert [r.bad for r in df.select("i", parse_body()[0].alias("bad")).orderBy("i").collect()] == [False, True, True, True, False]


def test_a_series_without_current_values_keeps_its_empty_buckets(spark):
    base = values_frame(spark, range(20))
    rows = drift.bucket_shares(base, base.where("false"), KEYS).where("side = 'current'").collect()
    assert len(rows) == 10 and all(r.n == 0 for r in rows)


def test_a_long_series_is_split_when_rows_come_partitioned_by_series(spark):
    df = spark.range(4000).selectExpr("'a' as k", "id as pos", "cast(id as double) as x").repartition(8, "k")
    out = ordering.with_lookback(df, KEYS, "pos", "x", 5, block_rows=100)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        sizes = [r["count"] for r in out.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")
    assert sum(sizes) == 3995 and len(sizes) >= 6


def test_drift_history_names_the_first_critical_run(spark):
    rows = [("a", 1, 0.0, "ok"), ("a", 2, 0.5, "critical"), ("a", 3, 0.9, "critical"), ("a", 3, 0.9, "critical"), ("b", 1, 0.1, "warning")]
    history = spark.createDataFrame(rows, "symbol string, run_ts int, psi double, status string")
    got = sorted(map(tuple, drift.history_trend(history, ["symbol"]).select("symbol", "run_ts", "first_critical").collect()))
    assert got == [("a", 1, 2), ("a", 2, 2), ("a", 3, 2), ("b", 1, None)]


def test_edges_stay_exact_if_the_sketch_is_far_off(spark, monkeypatch):
    """Made-up values in long runs of equal ones, with bounds that miss most quantiles."""
    rows = [(i % 2, float((i * i) % 997 if i % 5 else 3)) for i in range(20_000)]
    values = spark.createDataFrame(rows, "s int, x double").repartition(6)
    want = {r.s: r.edges for r in drift.quantile_edges(values, ["s"], method="in_group").collect()}
    for size, margin in ((drift.SKETCH_SIZE, drift.SKETCH_MARGIN), (8, 0.0)):
        monkeypatch.setattr(drift, "SKETCH_SIZE", size)
        monkeypatch.setattr(drift, "SKETCH_MARGIN", margin)
        got = {r.s: r.edges for r in drift.quantile_edges(values, ["s"], method="cells").collect()}
        assert got.keys() == want.keys() and all(got[s] == pytest.approx(want[s], rel=1e-12) for s in want)
