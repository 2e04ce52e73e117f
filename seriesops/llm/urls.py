"""URL filter: host and path rules first, then a ratio of two character language models for all other URLs.

One model is counted over accepted URLs, one over rejected ones. Each predicts a byte from the bytes before it, up
to ``ORDER`` of them, and leans on a longer context the more often that context was seen. A URL is allowed if the
accepted model's log-likelihood a byte exceeds the rejected model's by a threshold calibrated on URLs that were
kept out of the counts.

Counts are exact and stay in Spark tables, which grow with the different contexts of the URLs. What a byte adds to a
score depends on it and the ``ORDER`` bytes before it alone, so it is worked out once for each such run of bytes.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.words import column_bytes
from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir, ship_package

#: (verdict, host, path): a rule holds for its host, all subdomains, and paths that begin with its own.
RULES = [("block", "net", "/"), ("allow", "example.net", "/en/"), ("block", "example.com", "/de/"), ("allow", "org", "/fr/")]
ORDER = 5
#: Runs of bytes are numbers with this base: a digit is a byte + 1, or 0 before the text.
BASE = 257
#: Shares into which the URLs with the same run are dealt, as a common host's runs stand in very many.
SHARES = 16
#: Sightings of a context after which it weighs as much as all shorter ones together.
LEAN = 2.0
_UPPER, _LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host in lower case and path of a URL; both are empty if it is null or has no ``://``."""
    at = F.instr(url, "://")
    rest = F.when(at > 0, url.substr(at + 3, F.length(url))).otherwise("")
    host = F.translate(F.regexp_extract(rest, "^([^/?#]*)", 1), _UPPER, _LOWER)
    return F.coalesce(host, F.lit("")), F.coalesce(F.regexp_extract(rest, "^[^/?#]*([^?#]*)", 1), F.lit(""))


def matching_rule(host: Column, path: Column, rules: Sequence[tuple[str, str, str]] = RULES) -> Column:
    """The longest rule that fits, as a struct of ``rule`` and ``verdict``, or null."""
    found = F.lit(None).cast("struct<rule: string, verdict: string>")
    for verdict, own_host, own_path in sorted(rules, key=lambda r: len(r[1] + r[2])):
        fits = ((host == own_host) | host.endswith("." + own_host)) & path.startswith(own_path)
        found = F.when(fits, F.struct(F.lit(own_host + own_path).alias("rule"), F.lit(verdict).alias("verdict"))).otherwise(found)
    return found


def _runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """For every byte of a text the run that ends with it, with the text's other columns."""
    for batch in batches:
        data, offsets = column_bytes(batch.column("text"))
        size = np.diff(offsets)
        place = np.arange(len(data)) - np.repeat(offsets[:-1], size)
        run = data.astype(np.int64) + 1
        for back in range(1, ORDER + 1):
            before = np.zeros(len(data), np.int64)
            before[back:] = data[:-back].astype(np.int64) + 1
            run += np.where(place >= back, before, 0) * BASE**back
        row = pa.array(np.repeat(np.arange(batch.num_rows), size))
        yield pa.RecordBatch.from_arrays([batch.column("key").take(row), pa.array(run), batch.column("yes").take(row), batch.column("no").take(row)], ["key", "run", "yes", "no"])


def score_urls(texts: DataFrame) -> DataFrame:
    """``texts`` with ``score``: log-likelihood a byte under the accepted model minus that under the rejected one.

    Columns ``yes`` and ``no`` say how often each ``text``, which must not repeat, counts as accepted and rejected.
    """
    ship_package(texts.sparkSession)
    keyed = texts.withColumn("key", F.xxhash64("text"))
    runs = keyed.select("key", "text", "yes", "no").mapInArrow(_runs, "key long, run long, yes long, no long")
    counts = runs.groupBy("run").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no"))
    tails = F.array(*[F.struct(F.lit(n).alias("order"), (F.col("run") % BASE ** (n + 1)).alias("tail")) for n in range(ORDER + 1)])
    by_order = counts.select("run", "yes", "no", F.explode(tails).alias("t")).select("run", "yes", "no", "t.order", "t.tail")
    followed = by_order.groupBy("order", "tail").agg(F.sum("yes").alias("yes"), F.sum("no").alias("no")).withColumn("context", F.expr(f"tail div {BASE}"))
    contexts = followed.groupBy("order", "context").agg(F.sum("yes").alias("all_yes"), F.sum("no").alias("all_no"))
    known = followed.join(contexts, ["order", "context"]).select("order", "tail", "yes", "no", "all_yes", "all_no")
    orders = by_order.select("run", "order", "tail").join(known, ["order", "tail"]).groupBy("run").agg(F.array_sort(F.collect_list(F.struct("order", "yes", "no", "all_yes", "all_no"))).alias("orders"))
    chance = lambda own, seen: F.aggregate("orders", F.lit(1 / 256), lambda c, x: (x[own] + LEAN * c) / (x[seen] + LEAN))
    gains = orders.select("run", (F.log(chance("yes", "all_yes")) - F.log(chance("no", "all_no"))).alias("gain"))
    shares = gains.select("run", "gain", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))).alias("share"))
    dealt = runs.select("key", "run", F.pmod("key", F.lit(SHARES)).cast("int").alias("share"))
    sums = dealt.join(shares, ["run", "share"]).groupBy("key").agg(F.avg("gain").alias("score"))
    return keyed.join(sums, "key").select(*texts.columns, "score")


def best_threshold(judged: DataFrame) -> float:
    """The score at which the shares of wrongly judged accepted and rejected URLs add up to the least; 0 without both kinds."""
    # Scores in steps of a hundredth within -10 to 10: some two thousand rows at most.
    step = F.round(F.greatest(F.lit(-10.0), F.least(F.lit(10.0), F.col("score"))), 2)
    steps = judged.groupBy(step.alias("score")).agg(F.sum("yes").cast("double").alias("yes"), F.sum("no").cast("double").alias("no")).orderBy("score").toPandas()
    if not len(steps) or not steps["yes"].sum() or not steps["no"].sum():
        return 0.0
    missed = np.cumsum(np.append(0, steps["yes"])) / steps["yes"].sum() + 1 - np.cumsum(np.append(0, steps["no"])) / steps["no"].sum()
    edges = np.concatenate([[steps["score"].iloc[0] - 0.01], steps["score"], [steps["score"].iloc[-1] + 0.01]])
    best = np.flatnonzero(missed == missed.min())
    best = best[len(best) // 2]  # the middle of the cuts that judge equally well
    return float((edges[best] + edges[best + 1]) / 2)


def filter_urls(pages: DataFrame, id_col: str = "page_id", url_col: str = "url", rules: Sequence[tuple[str, str, str]] = RULES) -> DataFrame:
    """``id``, ``host``, ``path``, ``rule`` (null if none fits), ``verdict`` and ``score`` of every URL.

    The rules' own verdicts are what the models learn from. A URL that is null or has neither host nor path is
    allowed unless a rule says otherwise. Repeated rows each get a row.
    """
    ensure_checkpoint_dir(pages.sparkSession)
    host, path = host_and_path(F.col(url_col))
    parts = pages.select(F.col(id_col).cast("long").alias("id"), host.alias("host"), path.alias("path"))
    parts = parts.withColumn("found", matching_rule(F.col("host"), F.col("path"), rules)).withColumn("text", F.concat("host", "path"))
    ruled = F.col("found.verdict")
    texts = parts.where("text != ''").groupBy("text").agg(F.count_if(ruled == "allow").alias("allowed"), F.count_if(ruled == "block").alias("blocked"))
    # Every fifth URL by its hash is left out of the counts and calibrates the threshold.
    held_out = F.pmod(F.crc32("text"), F.lit(5)) == 0
    count = lambda name: F.when(held_out, 0).otherwise(F.col(name)).cast("long")
    scores = score_urls(texts.select("text", "allowed", "blocked", count("allowed").alias("yes"), count("blocked").alias("no"))).checkpoint()
    threshold = best_threshold(scores.where(held_out).select("score", F.col("allowed").alias("yes"), F.col("blocked").alias("no")))
    scored = parts.join(scores.select("text", "score"), "text", "left").withColumn("score", F.coalesce("score", F.lit(0.0)))
    judged = F.when((F.col("text") == "") | (F.col("score") >= threshold), "allow").otherwise("block")
    return scored.select("id", "host", "path", F.col("found.rule").alias("rule"), F.coalesce(ruled, judged).alias("verdict"), "score")


def page_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which crawled pages to keep, by their URLs alone."""
    found = filter_urls(table(spark, data_dir, "pages"))
    return found.select(F.col("id").alias("page_id"), "host", "path", "rule", "verdict", "score")
