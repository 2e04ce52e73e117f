"""Stored sequence tables: write all of them at once with an audit column, read them back strictly, compare versions."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesops.session import run_dir
from seriesops.sources import versioned

SEQUENCE_KEY = ["symbol", "bar_interval", "pos"]
COMPARED = ["dataset", "sequence", "target", "target_unscaled", "ts"]
BLOCK_ROWS = 8_192


def write_sequence_tables(seqs: DataFrame, scaler: DataFrame, rejected: DataFrame, root: str, as_json: bool = True) -> versioned.Version:
    """Replace the tables ``train_set``, ``test_set``, ``scaler`` and ``rejected`` under ``root``, all at once.

    Rows get the write time as ``update_timestamp_utc``. With ``as_json`` windows are stored as JSON array text. Each write is
    a version of its own, and ``versioned.read`` returns any of them for a later comparison.
    """
    spark, root = seqs.sparkSession, root.rstrip("/")
    base = versioned.version(spark, root)
    stamped = seqs.withColumn("update_timestamp_utc", F.current_timestamp())
    if as_json:
        stamped = stamped.withColumn("sequence", F.to_json("sequence"))
    parts = versioned.write_parts(stamped, root, F.col("dataset"))
    written = {f"{name}_set": [parts[name]] for name in ("train", "test") if name in parts}
    empty = {f"{name}_set": stamped.limit(0) for name in ("train", "test") if name not in parts}
    return versioned.commit(spark, root, replace={"scaler": scaler, "rejected": rejected, **empty}, folders=written, base=base)


def parsed_sequence(df: DataFrame, col: str = "sequence") -> Column:
    """The window as array<double>, from JSON text (any number spelling) or a native array; unreadable is null."""
    dtype = df.schema[col].dataType
    if isinstance(dtype, T.StringType):
        return F.from_json(F.col(col), "array<double>", {"mode": "PERMISSIVE"})
    return F.col(col).cast("array<double>")


def read_sequence_tables(train: DataFrame, test: DataFrame, length: int) -> DataFrame:
    """Both tables as one frame with the window parsed, ``valid`` and ``reason``.

    reason is 'unreadable' when the window cannot be parsed (or holds a null), 'wrong_length'
    when it is not ``length`` long. ``target_unscaled`` is kept only if both tables have it.
    """
    both = "target_unscaled" in train.columns and "target_unscaled" in test.columns
    frames = []
    for df in (train, test):
        seq = parsed_sequence(df)
        unscaled = F.col("target_unscaled").cast("double") if both else F.lit(None).cast("double")
        frames.append(df.select(
            "symbol", "bar_interval", F.col("pos").cast("long"), "dataset", seq.alias("sequence"),
            F.col("target").cast("double"), unscaled.alias("target_unscaled"),
        ))
    rows = frames[0].unionByName(frames[1])
    unreadable = F.col("sequence").isNull() | F.exists("sequence", lambda v: v.isNull())
    reason = F.when(unreadable, "unreadable").when(F.size("sequence") != length, "wrong_length")
    return rows.withColumn("reason", reason).withColumn("valid", F.col("reason").isNull()).select(
        "symbol", "bar_interval", "pos", "dataset", "sequence", "target", "target_unscaled", "valid", "reason"
    )


def _exact_parts(c: Column, dtype: T.DataType) -> list[Column]:
    """Columns whose common hash tells values apart that differ only in where their nulls are."""
    if isinstance(dtype, T.ArrayType):
        simple = not isinstance(dtype.elementType, (T.ArrayType, T.StructType))
        nulls = F.transform(c, lambda v: v.isNull()) if simple else F.transform(c, lambda v: F.xxhash64(*_exact_parts(v, dtype.elementType)))
        return [c.isNull(), nulls, *([c] if simple else [])]
    if isinstance(dtype, T.StructType):
        return [c.isNull(), *[part for f in dtype.fields for part in _exact_parts(c[f.name], f.dataType)]]
    return [c.isNull(), c]


def changed_blocks(before: DataFrame, after: DataFrame, keys: Sequence[str], compared: Sequence[str], block: Sequence[Column]) -> DataFrame:
    """The blocks ``_b0``, ``_b1``, ... whose rows are not the same in both tables, from one digest per block and table.

    Digests are formed where the rows are read, so only one small row per block and task is shuffled.
    """
    names, sides = [f"_b{i}" for i in range(len(block))], []
    for df in (before, after):
        row = F.xxhash64(*[part for c in [*keys, *compared] for part in _exact_parts(F.col(c), df.schema[c].dataType)])
        digest = F.count(F.lit(1)).alias("n"), F.bit_xor(row).alias("x"), F.sum(F.shiftright(row, 32)).alias("s")
        sides.append(df.groupBy(*[b.alias(n) for b, n in zip(block, names)]).agg(F.struct(*digest).alias("digest")))
    both = sides[0].unionByName(sides[1]).groupBy(*names).agg(
        F.count(F.lit(1)).alias("sides"), F.min("digest").alias("low"), F.max("digest").alias("high"))
    return both.where("sides = 1 or low != high").select(*names)


def sequence_changes(before: DataFrame, after: DataFrame, keys: Sequence[str] = SEQUENCE_KEY, compared: Sequence[str] = COMPARED,
                     image: Sequence[str] = ("dataset", "target", "target_unscaled", "ts"), block: Sequence[Column] | None = None) -> DataFrame:
    """Row-level changes between two stored snapshots, in which ``keys`` name one row each.

    'insert' (after image), 'delete' (before image), and 'update_before' / 'update_after' for keys
    whose compared columns differ; nulls, also in keys, equal nulls. Unchanged keys give no row.

    Rows are compared only in blocks that have changed. ``block`` names a row's block by its keys alone: by default all keys
    but the last, and the last one, a position, in steps of ``BLOCK_ROWS``. The list of changed blocks is written first, so
    Spark knows its size when it plans the join: a short one is sent to all tasks, and rows of other blocks are never shuffled.
    """
    keys, spark = list(keys), before.sparkSession
    block = list(block or [*[F.col(k) for k in keys[:-1]], F.floor(F.col(keys[-1]) / BLOCK_ROWS)])
    folder = run_dir(spark, "changed_blocks")
    changed_blocks(before, after, keys, compared, block).write.parquet(folder)
    blocks = spark.read.parquet(folder)
    in_changed = reduce(and_, [b.eqNullSafe(F.col(f"_b{i}")) for i, b in enumerate(block)])

    def side(df: DataFrame, prefix: str) -> DataFrame:
        rows = df.select(*keys, *compared).join(blocks, in_changed, "left_semi")
        return rows.select(*[F.col(c).alias(prefix + c) for c in [*keys, *compared]], F.lit(True).alias("_in_" + prefix))

    same_key = reduce(and_, [F.col("b_" + k).eqNullSafe(F.col("a_" + k)) for k in keys])
    j = side(before, "b_").join(side(after, "a_"), same_key, "full_outer")
    same = reduce(and_, [F.col("b_" + c).eqNullSafe(F.col("a_" + c)) for c in compared])

    def img(prefix: str, kind: str) -> Column:
        return F.struct(*[F.col(prefix + k).alias(k) for k in keys], F.lit(kind).alias("change_type"),
                        *[F.col(prefix + c).alias(c) for c in image])

    changes = (
        F.when(F.col("_in_b_").isNull(), F.array(img("a_", "insert")))
        .when(F.col("_in_a_").isNull(), F.array(img("b_", "delete")))
        .when(~same, F.array(img("b_", "update_before"), img("a_", "update_after")))
    )
    return j.select(F.inline(changes))
