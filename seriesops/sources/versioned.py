"""Tables that change together: data goes to fresh folders, and one small file written last makes it count.

A commit writes its tables where no reader looks, then puts a numbered version file in place by a single rename. The
file says which folders hold each table now, so readers see all of a commit or nothing of it, also after a stop halfway.
Earlier versions stay readable, and nothing is ever overwritten or deleted.
"""

from __future__ import annotations

import json
import uuid
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession


@dataclass
class Version:
    """What the tables under one root hold after a commit."""

    number: int = 0
    tables: dict[str, list[str]] = field(default_factory=dict)  #: folders of each table, below the root
    done: dict[str, int] = field(default_factory=dict)  #: last step that each job has committed


class CommitConflict(RuntimeError):
    """Another job has committed to the same root in the meantime."""


def _files(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    folder = jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), jvm.org.apache.hadoop.fs.Path


def _version_path(root: str, number: int) -> str:
    return f"{root}/versions/{number:010d}.json"


def version(spark: SparkSession, root: str, number: int | None = None) -> Version:
    """The given version, or the current one; version 0 without tables if nothing has been committed."""
    if number is None:
        fs, path = _files(spark, root)
        folder = path(f"{root}/versions")
        names = [f.getPath().getName() for f in fs.listStatus(folder)] if fs.exists(folder) else []
        number = max((int(n[:-5]) for n in names if n.endswith(".json") and n[:-5].isdigit()), default=0)
        if not number:
            return Version()
    return Version(**json.loads(spark.read.text(_version_path(root, number), wholetext=True).first()[0]))


def write_parts(rows: DataFrame, root: str, by: Column) -> dict[str, str]:
    """Write rows in one pass to a folder for each value of ``by`` and return the folders, which count once committed.

    Values must be few, not null, and plain enough for a file name.
    """
    spark, fresh = rows.sparkSession, f"data/{uuid.uuid4().hex}"
    rows.withColumn("part", by).write.partitionBy("part").parquet(f"{root}/{fresh}")
    fs, path = _files(spark, root)
    names = [f.getPath().getName() for f in fs.listStatus(path(f"{root}/{fresh}"))]
    return {n.removeprefix("part="): f"{fresh}/{n}" for n in names if n.startswith("part=")}


def read(spark: SparkSession, root: str, name: str, number: int | None = None) -> DataFrame:
    """A table as of the given version, or as it is now."""
    return read_version(spark, root, version(spark, root, number), name)


def read_version(spark: SparkSession, root: str, at: Version, name: str) -> DataFrame:
    if name not in at.tables:
        raise LookupError(f"version {at.number} of {root} has no table {name}")
    return spark.read.parquet(*[f"{root}/{folder}" for folder in at.tables[name]])


def commit(
    spark: SparkSession,
    root: str,
    replace: dict[str, DataFrame] | None = None,
    append: dict[str, DataFrame] | None = None,
    folders: dict[str, list[str]] | None = None,
    step: tuple[str, int] | None = None,
    base: Version | None = None,
) -> Version:
    """Replace some tables and add rows to others, all at once; other tables stay as they are.

    ``folders`` sets tables to folders that hold their rows already, such as those of ``write_parts``.

    ``step`` names a job and the number of its step: one that has been committed already is not written again, so
    repeating a job after a stop is safe. ``base`` is the version that the new rows were made from, the current one if
    not given. A commit by another job since then raises ``CommitConflict``, and nothing changes.
    """
    root = root.rstrip("/")
    base = base or version(spark, root)
    if step and base.done.get(step[0], -1) >= step[1]:
        return base
    tables, fresh = base.tables | (folders or {}), f"data/{uuid.uuid4().hex}"
    for name, rows in (replace or {}).items():
        rows.write.parquet(f"{root}/{fresh}/{name}")
        tables[name] = [f"{fresh}/{name}"]
    for name, rows in (append or {}).items():
        rows.write.parquet(f"{root}/{fresh}/{name}")
        tables[name] = [*tables.get(name, []), f"{fresh}/{name}"]
    new = Version(base.number + 1, tables, base.done | dict([step] if step else []))
    _publish(spark, root, new, f"{root}/{fresh}/version.json")
    return new


def _publish(spark: SparkSession, root: str, new: Version, draft: str) -> None:
    fs, path = _files(spark, root)
    out = fs.create(path(draft))
    out.write(json.dumps(asdict(new)).encode())
    out.close()
    target = path(_version_path(root, new.number))
    fs.mkdirs(target.getParent())
    if fs.exists(target) or not fs.rename(path(draft), target):
        raise CommitConflict(f"version {new.number} of {root} exists already")
