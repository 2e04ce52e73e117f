"""Distribution drift by the Population Stability Index (PSI), for many series and features at once.

Steps, all keyed by the caller's series columns:

1. ``quantile_edges``: ``buckets + 1`` evenly spaced quantiles of the baseline values, linearly
   interpolated at position ``p * (n - 1)``, made distinct and sorted. ``percentile`` is exact and
   keeps a value-to-count map per group, so it is bounded by the number of distinct baseline
   values of one series (a baseline year of minute bars is at most ~527k values);
   ``approx=True`` uses the bounded-memory ``percentile_approx`` sketch instead.
2. ``bucket_shares``: counts in ``[e_b, e_(b+1))`` (last bucket closed), out-of-range values
   dropped, share ``max(count / max(in-range total, 1), 1e-6)``. Counting is a grouped
   aggregate after a join with the edges table, which has one small row per series.
3. ``psi_table``: ``sum((cur - base) * ln(cur / base))`` per series, 0.0 with fewer than two edges.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from seriesops.functions.timecols import utc_month
from seriesops.session import ensure_checkpoint_dir

DEFAULT_BUCKETS = 10
WARNING_THRESHOLD = 0.1
CRITICAL_THRESHOLD = 0.2
MIN_SHARE = 1e-6
APPROX_ACCURACY = 10_000
IN_GROUP_LIMIT = 1_000_000
#: Size of the sketch that narrows down exact quantiles, and how far from one its bounds are taken, as a share of the values.
SKETCH_SIZE, SKETCH_MARGIN = 1024, 0.005
#: Size of stored sketches, whose ranks are off by less than 0.001 almost always.
STORED_SKETCH_SIZE, SKETCH_POINTS = 4096, 2000


def _usable(x: Column) -> Column:
    return x.isNotNull() & ~F.isnan(x)


def _attach(df: DataFrame, other: DataFrame, keys: list[str], how: str = "inner") -> DataFrame:
    """Join per-series values onto rows by the series keys. With no keys there is one series and
    ``other`` has one row: its columns become scalar subqueries, so no join is planned at all."""
    if keys:
        return df.join(other, keys, how)
    cols = [c for c in other.columns]
    out = df
    for c in cols:
        out = out.withColumn(c, other.select(c).scalar())
    return out.where(F.col(cols[0]).isNotNull()) if how == "inner" else out


def value_cells(values: DataFrame, keys: list[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per series: ``n`` and ``bounds``, values between which one of the wanted quantiles very likely lies.

    The bounds come from a sketch of bounded size. They are stored, because a sketch made again may differ.
    """
    ensure_checkpoint_dir(values.sparkSession)
    around = sorted({min(1.0, max(0.0, p + side)) for p in probs for side in (-SKETCH_MARGIN, SKETCH_MARGIN)})
    sketched = values.groupBy(*keys).agg(F.count(F.lit(1)).alias("n"), F.kll_sketch_agg_double(value, F.lit(SKETCH_SIZE)).alias("sketch")).where("n > 0")
    bounds = F.kll_sketch_get_quantile_double("sketch", F.array(*map(F.lit, around)))
    return sketched.select(*keys, "n", F.array_distinct(bounds).alias("bounds")).checkpoint()


def exact_quantiles(values: DataFrame, keys: Sequence[str], value: str, probs: Sequence[float]) -> DataFrame:
    """Per series: ``i`` and ``q``, number and value of each probability's quantile.

    It is interpolated linearly between the order statistics around position p * (n - 1). Values are counted between the
    bounds of ``value_cells``. The counts tell in which of these cells a wanted order statistic lies, whatever the sketch's
    error, and only the values of such cells are put in order, each cell by itself.
    """
    keys = list(keys)
    x = values.where(_usable(F.col(value))).select(*keys, F.col(value).cast("double").alias("x"))
    series = value_cells(x, keys, "x", probs)
    celled = _attach(x, series.select(*keys, "bounds"), keys).select(*keys, "x", F.size(F.filter("bounds", lambda b: b <= F.col("x"))).alias("cell"))
    earlier = Window.partitionBy(*keys).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = celled.groupBy(*keys, "cell").agg(F.count(F.lit(1)).alias("c")).withColumn("first", F.coalesce(F.sum("c").over(earlier), F.lit(0)))
    cells = cells.groupBy(*keys).agg(F.collect_list(F.struct("first", "c", "cell")).alias("cells"))

    places = F.array(*[F.struct(F.lit(i).alias("i"), F.lit(float(p)).alias("p")) for i, p in enumerate(probs)])
    wanted = series.select(*keys, "n", F.explode(places).alias("w")).select(*keys, "n", "w.i", (F.col("w.p") * (F.col("n") - 1)).alias("at"))
    sides = F.array(F.floor("at"), F.least(F.floor("at") + 1, F.col("n") - 1))
    wanted = wanted.select(*keys, "i", (F.col("at") - F.floor("at")).alias("part"), F.posexplode(sides).alias("side", "rank"))
    own = F.filter("cells", lambda c: (c["first"] <= F.col("rank")) & (F.col("rank") < c["first"] + c["c"]))
    wanted = _attach(wanted, cells, keys).withColumn("own", F.get(own, F.lit(0))).select(*keys, "i", "part", "side", "own.cell", (F.col("rank") - F.col("own.first")).alias("rank"))

    few = celled.join(wanted.select(*keys, "cell").distinct(), [*keys, "cell"], "left_semi").groupBy(*keys, "cell", "x").agg(F.count(F.lit(1)).alias("c"))
    upto = few.withColumn("upto", F.sum("c").over(Window.partitionBy(*keys, "cell").orderBy("x").rowsBetween(Window.unboundedPreceding, 0)))
    found = upto.join(wanted, [*keys, "cell"]).where("rank < upto and rank >= upto - c")
    ends = found.groupBy(*keys, "i").agg(F.max("part").alias("part"), *[F.max(F.when(F.col("side") == k, F.col("x"))).alias(f"x{k}") for k in (0, 1)])
    return ends.select(*keys, "i", F.when(F.col("part") == 0, F.col("x0")).otherwise(F.col("x0") + (F.col("x1") - F.col("x0")) * F.col("part")).alias("q"))


def largest_group(values: DataFrame, keys: Sequence[str], value: str) -> int:
    """Number of usable values in the largest series (one small aggregate)."""
    counts = values.where(_usable(F.col(value))).groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    return int(counts.agg(F.max("_n").alias("m")).first()["m"] or 0)


def quantile_edges(values: DataFrame, keys: Sequence[str], value: str = "x", buckets: int = DEFAULT_BUCKETS,
                   approx: bool = False, accuracy: int = APPROX_ACCURACY, method: str = "auto",
                   in_group_limit: int = IN_GROUP_LIMIT) -> DataFrame:
    """Per series: ``edges``, the distinct sorted quantiles at probabilities k / buckets.

    NaN and null values are dropped first. Groups without values give no row. ``method``:
    'cells' (exact, orders only the values near the wanted ranks, any series size), 'in_group' (exact with
    ``percentile``, which holds one series' distinct values in one task), or 'auto': 'in_group'
    after checking that the largest series has at most ``in_group_limit`` values, 'cells'
    beyond it. ``approx=True`` uses the ``percentile_approx`` sketch instead.
    """
    if buckets < 2:
        raise ValueError("buckets must be at least 2")
    probs = [k / buckets for k in range(buckets + 1)]
    x = F.col(value)
    if method == "auto" and not approx:
        method = "in_group" if largest_group(values, keys, value) <= in_group_limit else "cells"
    if approx or method == "in_group":
        q = F.percentile_approx(x, probs, accuracy) if approx else F.percentile(x, probs)
        return (
            values.where(_usable(x))
            .groupBy(*keys)
            .agg(F.array_sort(F.array_distinct(q.cast("array<double>"))).alias("edges"))
        )
    qs = exact_quantiles(values, keys, value, probs)
    return qs.groupBy(*keys).agg(F.array_sort(F.array_distinct(F.collect_list("q"))).alias("edges"))


def _bin(x: Column, edges: Column) -> Column:
    """Bucket index of an in-range value: the last edge closes the last bucket."""
    k = F.size(edges) - 1
    return F.least(F.size(F.filter(edges, lambda e: e <= x)), k) - 1


def _in_range(x: Column, edges: Column) -> Column:
    return (x >= F.element_at(edges, 1)) & (x <= F.element_at(edges, -1))


def _side_counts(values: DataFrame, edges: DataFrame, keys: list[str], groups: list[str], value: str) -> tuple[DataFrame, DataFrame]:
    """In-range counts per (group, bucket) and per-group totals (all values, in range, out of range)."""
    x, e = F.col(value), F.col("edges")
    joined = _attach(values.where(_usable(x)), edges, keys)
    totals = joined.groupBy(*groups).agg(
        F.count(F.lit(1)).alias("n_values"),
        F.sum(F.when(_in_range(x, e), 1).otherwise(0)).cast("long").alias("n_in_range"),
        F.first("edges").alias("edges"),
    )
    counts = (
        joined.where((F.size(e) >= 2) & _in_range(x, e))
        .groupBy(*groups, _bin(x, e).alias("bucket"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return counts, totals


def _shares(counts: DataFrame, totals: DataFrame, groups: list[str]) -> DataFrame:
    """Every bucket of every group with values, empty buckets included, and its share."""
    buckets = totals.where(F.size("edges") >= 2).select(
        *groups, "n_in_range", F.explode(F.sequence(F.lit(0), F.size("edges") - 2)).alias("bucket")
    )
    n = F.coalesce(F.col("n"), F.lit(0)).cast("long")
    share = F.greatest(n / F.greatest(F.col("n_in_range"), F.lit(1)), F.lit(MIN_SHARE))
    return buckets.join(counts, [*groups, "bucket"], "left").select(*groups, "bucket", n.alias("n"), share.alias("share"))


def bucket_shares(baseline: DataFrame, current: DataFrame, keys: Sequence[str], value: str = "x",
                  edges: DataFrame | None = None, buckets: int = DEFAULT_BUCKETS, approx: bool = False) -> DataFrame:
    """Rows (keys, side, bucket, n, share) for side 'baseline' and 'current'.

    Series whose baseline has fewer than two distinct edges give no rows.
    """
    keys = list(keys)
    if edges is None:
        edges = quantile_edges(baseline, keys, value, buckets, approx)
    parts = []
    for side, frame in (("baseline", baseline), ("current", current)):
        counts, totals = _side_counts(frame, edges, keys, keys, value)
        # A series that has no values on this side still has its buckets, all of them empty.
        totals = edges.join(totals.drop("edges"), keys, "left")
        parts.append(_shares(counts, totals, keys).withColumn("side", F.lit(side)))
    return parts[0].unionByName(parts[1]).select(*keys, "side", F.col("bucket").cast("int"), "n", "share")


def psi_table(baseline: DataFrame, current: DataFrame, keys: Sequence[str], value: str = "x",
              by: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS, approx: bool = False,
              edges: DataFrame | None = None) -> DataFrame:
    """PSI of current against baseline values per series.

    ``keys`` identify a series on both sides; ``by`` are extra grouping columns of the current
    side only (for example a month), each compared with the same baseline. One row per current
    group whose series has baseline values, with ``psi``, ``n_baseline``, ``n_current`` and
    ``n_out_of_range`` (current values outside the outer baseline edges).
    """
    keys, by = list(keys), list(by)
    if edges is None:
        edges = quantile_edges(baseline, keys, value, buckets, approx)
    b_counts, b_totals = _side_counts(baseline, edges, keys, keys, value)
    c_counts, c_totals = _side_counts(current, edges, keys, [*keys, *by], value)
    base = _shares(b_counts, b_totals, keys).select(*keys, "bucket", F.col("share").alias("b"))
    cur = _shares(c_counts, c_totals, [*keys, *by]).select(*keys, *by, "bucket", F.col("share").alias("c"))
    terms = cur.join(base, [*keys, "bucket"], "inner").groupBy(*keys, *by).agg(
        F.sum((F.col("c") - F.col("b")) * F.ln(F.col("c") / F.col("b"))).alias("_psi")
    )
    with_base = _attach(c_totals, b_totals.select(*keys, F.col("n_values").alias("n_baseline")), keys)
    return (
        with_base.join(terms, [*keys, *by], "left")
        .select(
            *keys, *by,
            F.when(F.size("edges") < 2, F.lit(0.0)).otherwise(F.col("_psi")).alias("psi"),
            "n_baseline",
            F.col("n_values").alias("n_current"),
            (F.col("n_values") - F.col("n_in_range")).alias("n_out_of_range"),
        )
    )


def month_sketches(values: DataFrame, keys: Sequence[str], ts: str = "bar_ts", value: str = "x") -> DataFrame:
    """One mergeable sketch of the usable values per series and UTC calendar ``month``, for ``psi_of_sketches``."""
    kept = values.where(_usable(F.col(value)))
    return kept.groupBy(*keys, utc_month(ts).alias("month")).agg(F.kll_sketch_agg_double(value, F.lit(STORED_SKETCH_SIZE)).alias("sketch"))


def psi_of_sketches(baseline: DataFrame, current: DataFrame, keys: Sequence[str], buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """(keys, psi, n_baseline, n_current) of series with sketches on both sides, however many months each side has.

    As ``psi_table``, but edges are values of the baseline, not points between two of them, and each side is counted by
    ``SKETCH_POINTS`` evenly spaced quantiles. Shares may be off by about 0.001; a bucket with a smaller one may count as empty.
    """
    def merged(side: DataFrame, name: str) -> DataFrame:
        points = F.array(*[F.lit((i + 0.5) / SKETCH_POINTS) for i in range(SKETCH_POINTS)])
        whole = side.groupBy(*keys).agg(F.kll_merge_agg_double("sketch", F.lit(STORED_SKETCH_SIZE)).alias("sketch"))
        return whole.select(*keys, F.col("sketch").alias(f"{name}_sketch"), F.kll_sketch_get_n_double("sketch").alias(f"n_{name}"),
                            F.kll_sketch_get_quantile_double("sketch", points).alias(name))

    probs = F.array(*[F.lit(k / buckets) for k in range(buckets + 1)])
    both = merged(baseline, "baseline").join(merged(current, "current"), list(keys)).withColumn(
        "edges", F.array_sort(F.array_distinct(F.kll_sketch_get_quantile_double("baseline_sketch", probs))))
    k = F.size("edges") - 1
    numbers = F.when(k > 0, F.sequence(F.lit(0), k - 1)).otherwise(F.array().cast("array<int>"))

    def share(side: str, bucket: Column) -> Column:
        own = F.filter(side, lambda x: _in_range(x, F.col("edges")))
        part = F.filter(own, lambda x: _bin(x, F.col("edges")) == bucket)
        return F.greatest(F.size(part) / F.greatest(F.size(own), F.lit(1)), F.lit(MIN_SHARE))

    shares = F.transform(numbers, lambda i: F.struct(share("baseline", i).alias("b"), share("current", i).alias("c")))
    psi = F.aggregate("shares", F.lit(0.0), lambda total, s: total + (s["c"] - s["b"]) * F.ln(s["c"] / s["b"]))
    return both.withColumn("shares", shares).select(*keys, psi.alias("psi"), "n_baseline", "n_current")


def drift_status(psi: Column, warning: float = WARNING_THRESHOLD, critical: float = CRITICAL_THRESHOLD) -> Column:
    """'critical' at or above ``critical``, 'warning' at or above ``warning``, else 'ok'."""
    return F.when(psi >= critical, "critical").when(psi >= warning, "warning").otherwise("ok")


def monitored(baseline: DataFrame, current: DataFrame, keys: Sequence[str], value: str = "x") -> DataFrame:
    """PSI, status and counts of every group with values on both sides."""
    return psi_table(baseline, current, keys, value).select(
        *keys, "psi", drift_status(F.col("psi")).alias("status"), "n_baseline", "n_current", "n_out_of_range"
    )


def history_trend(history: DataFrame, keys: Sequence[str]) -> DataFrame:
    """(keys, run_ts, psi, status, first_critical) of all stored runs, each counted once.

    ``first_critical`` is the earliest run whose status was critical, on all rows of its group, or null.
    """
    runs = history.select(*keys, "run_ts", "psi", "status").dropDuplicates([*keys, "run_ts"])
    first = F.min(F.when(F.col("status") == "critical", F.col("run_ts"))).over(Window.partitionBy(*keys))
    return runs.withColumn("first_critical", first)


def long_features(df: DataFrame, keys: Sequence[str], features: Sequence[str], value: str = "x",
                  feature: str = "feature") -> DataFrame:
    """Unpivot feature columns into (keys, feature, value) rows, dropping null and NaN values."""
    cols = [F.struct(F.lit(f).alias(feature), F.col(f).cast("double").alias(value)) for f in features]
    exploded = df.select(*keys, F.explode(F.array(*cols)).alias("_fv"))
    return exploded.select(*keys, f"_fv.{feature}", f"_fv.{value}").where(_usable(F.col(value)))


def require_values(df: DataFrame, features: Sequence[str], feature: str, value: str, side: str) -> DataFrame:
    """Fail the job at run time if a listed feature has no usable value; rows pass through otherwise.

    The check adds one row per feature whose value is ``raise_error`` when the feature is
    missing and null otherwise; the null rows are dropped by the usual missing-value filter.
    """
    spark = df.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(f) for f in features])).alias(feature))
    seen = df.where(_usable(F.col(value))).groupBy(feature).agg(F.count(F.lit(1)).alias("_n"))
    message = F.concat(F.lit(f"no {side} values for feature "), F.col(feature))
    check = wanted.join(seen, feature, "left").select(
        F.col(feature),
        F.when(F.coalesce(F.col("_n"), F.lit(0)) == 0, F.raise_error(message)).cast("double").alias(value),
    )
    others = [c for c in df.columns if c not in (feature, value)]
    check = check.select(*[F.lit(None).cast(df.schema[c].dataType).alias(c) for c in others], feature, value)
    return df.unionByName(check)


def detect_drift(baseline: DataFrame, current: DataFrame, features: Sequence[str], keys: Sequence[str] = (),
                 buckets: int = DEFAULT_BUCKETS, warning: float = WARNING_THRESHOLD,
                 critical: float = CRITICAL_THRESHOLD, strict: bool = True) -> DataFrame:
    """PSI and status per (keys, feature) for wide baseline and current frames.

    With ``strict`` a feature with no usable value on either side fails the job.
    """
    keys = list(keys)
    b = long_features(baseline, keys, features)
    c = long_features(current, keys, features)
    if strict:
        b = require_values(b, features, "feature", "x", "baseline")
        c = require_values(c, features, "feature", "x", "current")
    table = psi_table(b, c, [*keys, "feature"], "x", buckets=buckets)
    return table.withColumn("status", drift_status(F.col("psi"), warning, critical))


def drift_line(feature: Column, psi: Column, status: Column) -> Column:
    """'Feature=<name>; PSI=<psi to 4 decimals>; status=<status>.'; halves round to even first."""
    return F.format_string("Feature=%s; PSI=%.4f; status=%s.", feature, F.bround(psi, 4), status)


def drift_report(lists: DataFrame, keys: Sequence[str], baseline: str = "baseline_values",
                 current: str = "current_values", feature: str = "Close", buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """PSI, status and a one-line verdict for rows carrying two value lists.

    The lists are exploded into rows, so the PSI itself runs as the keyed aggregate above.
    """
    keys = list(keys)
    b = lists.select(*keys, F.explode(baseline).alias("x"))
    c = lists.select(*keys, F.explode(current).alias("x"))
    table = psi_table(b, c, keys, "x", buckets=buckets)
    status = drift_status(F.col("psi"))
    return table.select(*keys, "psi", status.alias("status")).withColumn(
        "line", drift_line(F.lit(feature), F.col("psi"), F.col("status"))
    )
