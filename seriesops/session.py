"""Session helpers: a local session for development and the shared folder for checkpoints and tables."""

from __future__ import annotations

import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "seriesops",
                  checkpoint_dir: str | None = None) -> SparkSession:
    """A local session with the settings the library is tested with (UTC, AQE on, UI off).

    ``checkpoint_dir`` names the shared folder (``spark.checkpoint.dir``) for a session that
    has none yet; a cluster names its own.
    """
    builder = SparkSession.builder
    if checkpoint_dir:
        builder = builder.config(CHECKPOINT_CONF, checkpoint_dir)
    return (
        builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.ui.enabled", "false")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )


def shared_dir(spark: SparkSession) -> str:
    """The cluster's shared folder for checkpoints and written tables, from ``spark.checkpoint.dir``.

    The setting is read from the session and never invented here: a job that must cut lineage or
    write tables fails early when the cluster names no shared folder.
    """
    value = spark.conf.get(CHECKPOINT_CONF, None)
    if not value:
        value = spark.sparkContext.getCheckpointDir()
    if not value:
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; name a shared folder for checkpoints and tables")
    return value.rstrip("/")


def run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder under the shared folder for one run of a job; never reused, never removed."""
    return f"{shared_dir(spark)}/seriesops/{job}/{uuid.uuid4().hex}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Point the SparkContext's checkpoint directory at the shared folder if it is not set yet."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd-checkpoints")


def ship_package(spark: SparkSession) -> None:
    """Make this package's Arrow functions runnable by Python workers that cannot import it.

    An installed package needs nothing. Otherwise its functions are pickled by value (cloudpickle),
    so tasks carry the code they run; values broadcast to them are plain tuples and arrays.
    """
    import os

    from pyspark import cloudpickle

    import seriesops

    root = os.path.dirname(os.path.abspath(seriesops.__file__))
    if "site-packages" in root or "dist-packages" in root:
        return
    cloudpickle.register_pickle_by_value(seriesops)
