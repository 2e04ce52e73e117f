"""Wide vendor frames: nested per-symbol fields flattened to columns, and back into keyed long rows.

Everything here is driven by the schema (metadata), never by collecting data.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesops.session import ship_package

#: Columns that are turned into rows at once; bounds the rows that a task holds.
COLUMNS_AT_ONCE = 1000


def flat_name(parts: Sequence[str]) -> str:
    """Join the non-empty parts of a multi-level name with '_' and strip outer '_'."""
    return "_".join(p for p in parts if p).strip("_")


def _leaves(dtype: T.DataType, path: list[str]):
    if isinstance(dtype, T.StructType):
        for field in dtype.fields:
            yield from _leaves(field.dataType, [*path, field.name])
    else:
        yield path, dtype


def _flat_arrays(array: pa.Array) -> Iterator[pa.Array]:
    """The leaves of a column in the order of ``_leaves``; a null struct gives null leaves."""
    if pa.types.is_struct(array.type):
        for child in array.flatten():
            yield from _flat_arrays(child)
    else:
        yield array


def flatten_columns(df: DataFrame) -> DataFrame:
    """One column per leaf field, named by ``flat_name`` of its path (``Close.ABCDE`` -> ``Close_ABCDE``).

    Frames can have many thousands of fields, so they are taken apart as Arrow columns, without an expression for each field.
    """
    ship_package(df.sparkSession)
    leaves = [(flat_name(path), dtype) for field in df.schema.fields for path, dtype in _leaves(field.dataType, [field.name])]
    names = [name for name, _ in leaves]

    def flatten(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays(list(_flat_arrays(batch.column(0))), names=names)

    return df.select(F.struct("*").alias("row")).mapInArrow(flatten, T.StructType([T.StructField(name, dtype) for name, dtype in leaves]))


def long_rows(flat: DataFrame, id_cols: Sequence[str], fields: Sequence[str], value: str = "value",
              field_col: str = "field", key_col: str = "symbol") -> DataFrame:
    """Unpivot flat ``<field>_<key>`` columns into rows (ids, field, key, value as double), dropping nulls."""
    ship_package(flat.sparkSession)
    ids = [flat.columns.index(c) for c in id_cols]
    pairs = [(at, f, name[len(f) + 1:]) for at, name in enumerate(flat.columns) for f in fields if name.startswith(f + "_") and len(name) > len(f) + 1]
    if not pairs:
        raise ValueError("no column matches the given fields")
    names = [*id_cols, field_col, key_col, value]

    def unpivot(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            columns = batch.column(0).flatten()
            for start in range(0, len(pairs), COLUMNS_AT_ONCE):
                part = pairs[start:start + COLUMNS_AT_ONCE]
                values = pa.concat_arrays([columns[at].cast(pa.float64(), safe=False) for at, _, _ in part])
                kept = np.flatnonzero(values.is_valid().to_numpy(zero_copy_only=False))
                column, row = pa.array(kept // max(batch.num_rows, 1)), pa.array(kept % max(batch.num_rows, 1))
                labels = [pa.array([pair[k] for pair in part]).take(column) for k in (1, 2)]
                yield pa.RecordBatch.from_arrays([*[columns[i].take(row) for i in ids], *labels, values.take(pa.array(kept))], names=names)

    schema = T.StructType([*[flat.schema.fields[i] for i in ids], T.StructField(field_col, T.StringType()),
                           T.StructField(key_col, T.StringType()), T.StructField(value, T.DoubleType())])
    return flat.select(F.struct("*").alias("row")).mapInArrow(unpivot, schema)
