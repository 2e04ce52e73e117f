"""Embedding near-dedup: link vectors of one label whose cosine reaches a threshold, through a pivot index.

Each vector is described by its nearest pivots in order, its permutation. Near vectors have much the same one. Every
vector is filed under its first pivots, and two vectors that meet in such a list and share enough pivots are
candidates; the exact cosine decides.

Vectors with equal direction and label form one class that is searched for once, so thousands of copies cost as
much as one. Long lists are cut into blocks, and each pair of blocks is a task of its own.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.components import connected_components
from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir, ship_package

COSINE = 0.98
#: Pivots for each square root of the number of vectors, and at most, so that lists grow slower than the table.
PIVOTS, MOST_PIVOTS = 4, 4096
#: Pivots that describe a vector, lists it is filed under, and pivots that candidates share at least.
NEAREST, FILED, SHARED = 12, 6, 4
#: Cosine from which a pivot is too close to another.
APART = 0.8
#: Vectors in a block of a list.
BLOCK = 1_000
_CELLS = 64


def _matrix(column: pa.ListArray) -> np.ndarray:
    """Vectors of one length as rows."""
    flat = column.flatten().to_numpy(zero_copy_only=False).astype(np.float64)
    return flat.reshape(len(column), -1)


def describe(vectors: np.ndarray, pivots: np.ndarray) -> np.ndarray:
    """Numbers of the nearest pivots of each row, nearest first. Any points do as pivots: lengths are made to fit."""
    fit = np.zeros((len(pivots), vectors.shape[1]))
    width = min(vectors.shape[1], pivots.shape[1])
    fit[:, :width] = pivots[:, :width]
    near = vectors @ fit.T
    best = np.argpartition(-near, min(NEAREST, len(pivots)) - 1, axis=1)[:, :NEAREST]
    return np.take_along_axis(best, np.argsort(-np.take_along_axis(near, best, 1), axis=1, kind="stable"), 1).astype(np.int32)


def linked(table: pa.Table, cosine: float) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Of one pair of blocks of a list: ids with a link, vectors each is linked with, and an id of its group.

    Two vectors that share several lists are counted in the one with the smallest pivot.
    """
    ids, count, side = (table.column(c).to_numpy() for c in ("id", "n", "side"))
    vectors, near = _matrix(table.column("embedding").combine_chunks()), _matrix(table.column("nearest").combine_chunks()).astype(np.int64)
    here = table.column("pivot")[0].as_py()
    unit = vectors / np.sqrt((vectors**2).sum(1))[:, None]
    cells = np.zeros((len(ids), _CELLS), np.float32)
    np.add.at(cells, (np.arange(len(ids))[:, None], near % _CELLS), 1)
    filed = np.sort(near[:, :FILED], axis=1)
    links, group = np.zeros(len(ids), np.int64), np.arange(len(ids))
    lone = table.column("i")[0].as_py() == table.column("j")[0].as_py()
    left, right = (np.arange(len(ids)),) * 2 if lone else (np.flatnonzero(side == 0), np.flatnonzero(side == 1))

    def top(x: int) -> int:
        while group[x] != x:
            group[x] = x = group[group[x]]
        return x

    for at in range(0, len(left), 256):
        own = left[at : at + 256]
        # Cells count shared pivots, or more where two pivots have one cell.
        close = (cells[own] @ cells[right].T >= min(SHARED, near.shape[1])) & (unit[own] @ unit[right].T >= cosine)
        a, b = np.nonzero(close)
        a, b = own[a], right[b]
        if lone:
            a, b = a[a < b], b[a < b]
        shared = (filed[a][:, :, None] == filed[b][:, None, :]).any(2)
        first = np.where(shared, filed[a], np.iinfo(np.int64).max).min(1, initial=np.iinfo(np.int64).max) == here
        a, b = a[first], b[first]
        np.add.at(links, a, count[b])
        np.add.at(links, b, count[a])
        for x, y in zip(a.tolist(), b.tolist()):
            x, y = top(x), top(y)
            group[max(x, y)] = min(x, y)
    some = np.flatnonzero(links)
    return ids[some], links[some], ids[[top(x) for x in some.tolist()]] if len(some) else ids[some]


def near_vectors(vectors: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label", cosine: float = COSINE) -> DataFrame:
    """``id``, ``n_links`` and ``component_id`` of every vector.

    ``n_links`` counts the other vectors of the same label with a cosine of ``cosine`` or more; ``component_id`` is the
    smallest id that links reach, the vector's own included. Vectors without a label, and those that are null, zero
    or hold a null or a number that is not finite, have no links. Ids must be unique. Pivots are the first vectors
    by a hash of their id; every vector is indexed.
    """
    spark = vectors.sparkSession
    ensure_checkpoint_dir(spark)
    ship_package(spark)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("embedding"), F.col(label_col).alias("label"))
    finite = F.forall("embedding", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("embedding", lambda x: x != 0)
    usable = rows.where(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))
    classes = usable.groupBy("label", "embedding").agg(F.min("id").alias("id"), F.count("*").alias("n")).checkpoint()
    wanted = min(MOST_PIVOTS, int(PIVOTS * classes.count() ** 0.5) + NEAREST)
    chosen = [r["embedding"] for r in classes.orderBy(F.xxhash64("id"), "id").limit(wanted).select("embedding").collect()]
    if not chosen:
        return rows.select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    pivots = np.zeros((0, max(map(len, chosen))))
    for one in chosen:
        unit = np.pad(np.array(one) / np.dot(one, one) ** 0.5, (0, pivots.shape[1] - len(one)))
        if (pivots @ unit < APART).all():  # pivots close together would share out a group of near copies by chance
            pivots = np.vstack([pivots, unit])

    def index(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sizes = np.diff(batch.column("embedding").offsets.to_numpy())
            for size in np.unique(sizes):
                own = batch.filter(pa.array(sizes == size))
                near = describe(_matrix(own.column("embedding")), pivots)
                lists = pa.ListArray.from_arrays(pa.array(np.arange(0, near.size + 1, near.shape[1], dtype=np.int32)), pa.array(near.ravel()))
                yield pa.RecordBatch.from_arrays([*own.columns, lists], [*own.schema.names, "nearest"])

    label_type = dict(classes.dtypes)["label"]
    indexed = classes.mapInArrow(index, f"label {label_type}, embedding array<double>, id long, n long, nearest array<int>").checkpoint()
    filed = indexed.withColumn("pivot", F.explode(F.slice("nearest", 1, FILED))).withColumn("width", F.size("embedding"))
    lists = ["label", "width", "pivot"]
    blocks = filed.groupBy(*lists).agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    cut = filed.join(blocks, lists).withColumn("block", F.pmod(F.xxhash64("id"), F.col("blocks")).cast("int"))
    pairs = cut.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        *lists, "id", "n", "embedding", "nearest",
        F.least("block", "other").alias("i"), F.greatest("block", "other").alias("j"), (F.col("block") > F.col("other")).cast("int").alias("side"),
    )

    def compare(rows: pa.Table) -> pa.Table:
        return pa.table(dict(zip(("id", "links", "near"), linked(rows, cosine))))

    found = pairs.groupBy(*lists, "i", "j").applyInArrow(compare, "id long, links long, near long").checkpoint()
    degrees = found.groupBy("id").agg(F.sum("links").alias("links"))
    groups = connected_components(found.select(F.col("id").alias("a"), F.col("near").alias("b")))
    known = classes.join(degrees, "id", "left").join(groups, "id", "left").select(
        "label", "embedding", (F.coalesce("links", F.lit(0)) + F.col("n") - 1).alias("n_links"), F.coalesce("component_id", "id").alias("component_id")
    )
    linked_rows = usable.join(known, ["label", "embedding"]).select("id", "n_links", "component_id")
    others = rows.where(~(F.col("label").isNotNull() & F.coalesce(finite, F.lit(False)))).select("id", F.lit(0).cast("long").alias("n_links"), F.col("id").alias("component_id"))
    return linked_rows.unionAll(others)


def embedding_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which embeddings are near copies of others of their label, and the one of each group to keep."""
    found = near_vectors(table(spark, data_dir, "embeddings"))
    return found.select(F.col("id").alias("vec_id"), "n_links", "component_id", (F.col("id") == F.col("component_id")).alias("kept"))
