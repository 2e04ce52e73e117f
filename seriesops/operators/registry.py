"""Model registry as append-only tables: versions, alias events, run tags and deploy checks.

The alias log is small (a few events per model), while requests that resolve an alias can be
many and skewed toward one model. Alias lookups are an equi-join on the model name against validity
intervals, which Spark broadcasts while they are small; beyond that, adaptive execution splits the
requests of a hot model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from seriesops.operators.lstm import N_ARRAYS

LATEST = "latest-model"
CHAMPION = "champion"

MODEL_VERSIONS_SCHEMA = T.StructType(
    [
        T.StructField("model_version_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("symbol", T.StringType()),
        T.StructField("seq_len", T.IntegerType()),
        T.StructField("units", T.IntegerType()),
        T.StructField("weights", T.ArrayType(T.ArrayType(T.FloatType()))),
        T.StructField("data_min", T.DoubleType()),
        T.StructField("data_max", T.DoubleType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("run_id", T.StringType()),
        T.StructField("tags", T.ArrayType(T.StructType([T.StructField("key", T.StringType()),
                                                        T.StructField("value", T.StringType())]))),
    ]
)

MODEL_ALIASES_SCHEMA = T.StructType(
    [
        T.StructField("alias_event_id", T.LongType()),
        T.StructField("model_name", T.StringType()),
        T.StructField("alias", T.StringType()),
        T.StructField("version", T.IntegerType()),
        T.StructField("set_at", T.TimestampType()),
    ]
)


def loadable(weights: Column) -> Column:
    """Weights are present and hold the 8 arrays the network needs."""
    return weights.isNotNull() & (F.size(weights) == N_ARRAYS)


def alias_intervals(aliases: DataFrame) -> DataFrame:
    """Each alias event with the interval it was in force: [valid_from, valid_to).

    Events of one (model_name, alias) are ordered by set_at, then alias_event_id; valid_to is
    the next event's set_at (null for the last). Events sharing an instant get an empty interval
    except the last of them.
    """
    w = Window.partitionBy("model_name", "alias").orderBy("set_at", "alias_event_id")
    return aliases.select(
        "alias_event_id", "model_name", "alias", "version",
        F.col("set_at").alias("valid_from"), F.lead("set_at").over(w).alias("valid_to"),
    )


def current_alias(aliases: DataFrame, alias: str = LATEST) -> DataFrame:
    """Per model_name: the alias event now in force (latest set_at, then largest id) and its version."""
    order = F.struct("set_at", "alias_event_id")
    return aliases.where(F.col("alias") == alias).groupBy("model_name").agg(
        F.max_by("version", order).alias("version"), F.max_by("alias_event_id", order).alias("alias_event_id")
    )


def deploy_check(versions: DataFrame, aliases: DataFrame, alias: str = LATEST) -> DataFrame:
    """Per model_name in either table: the aliased version and whether it can serve.

    status: 'ok' (row exists and weights load), 'no_alias' (no event or alias removed),
    'missing_version' (no such version), 'unloadable' (weights missing or malformed).
    """
    names = versions.select("model_name").unionByName(aliases.select("model_name")).distinct()
    current = current_alias(aliases, alias).select("model_name", "version")
    rows = versions.select("model_name", "version", "seq_len", "units", loadable(F.col("weights")).alias("_ok"),
                           F.lit(True).alias("_exists"))
    joined = names.join(current, "model_name", "left").join(rows, ["model_name", "version"], "left")
    status = (
        F.when(F.col("version").isNull(), "no_alias")
        .when(F.col("_exists").isNull(), "missing_version")
        .when(F.col("_ok"), "ok")
        .otherwise("unloadable")
    )
    return joined.select("model_name", "version", status.alias("status"), "seq_len", "units")


def require_ok(check: DataFrame, required: Sequence[str]) -> DataFrame:
    """The deploy check, failing the job when a required model name is not 'ok' (or absent)."""
    if not required:
        return check
    spark = check.sparkSession
    wanted = spark.range(1).select(F.explode(F.array(*[F.lit(n) for n in required])).alias("model_name"))
    bad = wanted.join(check.select("model_name", "status"), "model_name", "left").where(
        F.coalesce(F.col("status"), F.lit("absent")) != "ok"
    )
    message = F.concat(F.lit("model cannot serve: "), F.col("model_name"), F.lit(" "),
                       F.coalesce(F.col("status"), F.lit("absent")))
    guard = bad.select(
        "model_name", F.lit(None).cast("int").alias("version"), F.raise_error(message).cast("string").alias("status"),
        F.lit(None).cast("int").alias("seq_len"), F.lit(None).cast("int").alias("units"),
    )
    return check.unionByName(guard).where(F.col("status").isNotNull())


def serving_models(versions: DataFrame, aliases: DataFrame, alias: str = LATEST) -> DataFrame:
    """The model_versions rows that each model name's alias points at now, when they can serve."""
    ok = deploy_check(versions, aliases, alias).where(F.col("status") == "ok").select("model_name", "version")
    return versions.join(ok, ["model_name", "version"], "inner")


def tag_values(versions: DataFrame) -> DataFrame:
    """Current tag values per model version: a repeated key keeps its last value."""
    exploded = versions.select("model_version_id", "model_name", "version", F.posexplode("tags").alias("pos", "tag"))
    return exploded.groupBy("model_version_id", "model_name", "version", F.col("tag.key").alias("tag_key")).agg(
        F.max_by(F.col("tag.value"), F.col("pos")).alias("tag_value")
    )


REQUIRED_TAGS = ("model_name", "model_version", "model_type", "training_data_version", "metrics", "owner", "risk_level",
                 "fairness_checked", "git_sha")


def governance_audit(versions: DataFrame, aliases: DataFrame, required: Sequence[str] = REQUIRED_TAGS) -> DataFrame:
    """Per model version: the required tags it lacks (absent, null or blank), its risk level, and the aliases that
    name it now. Both lists are sorted."""
    filled = F.coalesce(F.col("tag_value"), F.lit("")).rlike(r"[^\s\p{Z}]")
    tags = tag_values(versions).groupBy("model_version_id").agg(
        F.collect_set(F.when(filled, F.col("tag_key"))).alias("_has"),
        F.max(F.when(F.col("tag_key") == "risk_level", F.col("tag_value"))).alias("risk_level"))
    now = aliases.groupBy("model_name", "alias").agg(F.max_by("version", F.struct("set_at", "alias_event_id")).alias("version"))
    serving = now.groupBy("model_name", "version").agg(F.array_sort(F.collect_set("alias")).alias("_aliases"))
    none = F.array().cast("array<string>")
    wanted = F.array(*[F.lit(t) for t in sorted(required)])
    return versions.select("model_version_id", "model_name", "version").join(tags, "model_version_id", "left").join(
        serving, ["model_name", "version"], "left").select(
        "model_version_id", "model_name", "version", "risk_level",
        F.array_except(wanted, F.coalesce("_has", none)).alias("missing_tags"), F.coalesce("_aliases", none).alias("aliases"))


def rollbacks(versions: DataFrame, aliases: DataFrame, alias: str = LATEST) -> DataFrame:
    """Per model name with an event of ``alias``: the version it names now, and the last other version it named for
    some time that can still serve (null if there is none)."""
    spans = alias_intervals(aliases).where(F.col("alias") == alias)
    current = current_alias(aliases, alias).select("model_name", F.col("version").alias("current_version"))
    can_serve = versions.where(loadable(F.col("weights"))).select("model_name", "version")
    earlier = spans.where(F.col("valid_to") > F.col("valid_from")).join(can_serve, ["model_name", "version"]).join(
        current, "model_name").where(~F.col("version").eqNullSafe(F.col("current_version")))
    back = earlier.groupBy("model_name").agg(
        F.max_by("version", F.struct("valid_from", "alias_event_id")).alias("rollback_version"))
    return current.join(back, "model_name", "left").select("model_name", "current_version", "rollback_version")


def version_as_of(events: DataFrame, intervals: DataFrame, time_col: str, alias: str = LATEST) -> DataFrame:
    """For each event row (with ``model_name`` and ``time_col``), the version the alias named at that
    instant: the interval with valid_from <= time < valid_to. Adds ``model_version`` (null if none)."""
    spans = intervals.where(F.col("alias") == alias).select(
        F.col("model_name").alias("_m"), F.col("valid_from").alias("_from"), F.col("valid_to").alias("_to"),
        F.col("version").alias("model_version"), F.col("alias_event_id").alias("_aid"),
    )
    cond = (
        (F.col("model_name") == F.col("_m"))
        & (F.col("_from") <= F.col(time_col))
        & (F.col("_to").isNull() | (F.col(time_col) < F.col("_to")))
    )
    return events.join(spans, cond, "left").drop("_m", "_from", "_to", "_aid")
