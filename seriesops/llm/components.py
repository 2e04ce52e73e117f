"""Connected components of links between rows, found by Spark joins alone."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesops.session import ensure_checkpoint_dir


def _nearest(pairs: DataFrame) -> DataFrame:
    """(u, v, m) where m is the smallest of u and all its v."""
    least = pairs.groupBy("u").agg(F.min("v").alias("m")).select(F.col("u").alias("k"), F.least("u", "m").alias("m"))
    return pairs.join(least, F.col("u") == F.col("k")).drop("k")


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest id reachable from each id that has a link.

    ``links`` has two long columns ``a`` and ``b``; direction, repeated links and links of an id with
    itself do not matter. Returns ``id`` and ``component_id``, one row per linked id.

    Links are rewired in turn towards the smallest neighbour of each id's larger and smaller
    neighbours until every id points at its component's smallest id. That takes a number of steps
    that grows with the logarithm of a component's size. Every step is checkpointed in the shared
    folder, and a popular id's links may be split over many tasks.
    """
    ensure_checkpoint_dir(links.sparkSession)
    ordered = lambda a, b: (F.greatest(a, b).alias("u"), F.least(a, b).alias("v"))
    edges = links.where("a != b").select(*ordered("a", "b")).distinct().checkpoint()
    state = None
    while True:
        both = edges.unionAll(edges.select(F.col("v").alias("u"), F.col("u").alias("v")))
        large = _nearest(both).where("v > u").select(F.col("v").alias("u"), F.col("m").alias("v")).distinct()
        to_least = [F.struct(F.col(c).alias("u"), F.col("m").alias("v")) for c in ("u", "v")]
        small = _nearest(large).select(F.explode(F.array(*to_least)).alias("e")).select("e.*")
        edges = small.where("u != v").distinct().checkpoint()
        new = tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)"))).first())
        if new == state:
            return edges.select(F.col("u").alias("id"), F.col("v").alias("component_id"))
        state = new
