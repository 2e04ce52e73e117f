"""Model jobs: registry views, request scoring, backtests, forecasts, training and registration."""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from seriesops.functions.text import NUMBER_PATTERN
from seriesops.operators import forecast, lstm, registry, series, training
from seriesops.operators.ordering import with_lookback, with_position, with_previous
from seriesops.plans import prices
from seriesops.plans.tables import path, table
from seriesops.session import run_dir
from seriesops.sources.bars import read_declared

TEST_RATIO = 0.8
SPLIT_LEN = "split_len"


def versions(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, path(data_dir, "model_versions"), registry.MODEL_VERSIONS_SCHEMA, "model_versions")


def aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_declared(spark, path(data_dir, "model_aliases"), registry.MODEL_ALIASES_SCHEMA, "model_aliases")


def resolve_model_alias(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.alias_intervals(aliases(spark, data_dir))


def deploy_check_latest(spark: SparkSession, data_dir: str, required: tuple[str, ...] = ()) -> DataFrame:
    check = registry.deploy_check(versions(spark, data_dir), aliases(spark, data_dir))
    return registry.require_ok(check, required)


def run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.tag_values(versions(spark, data_dir))


# ---------------------------------------------------------------- requests

REQUEST_BODY_SCHEMA = "struct<sequences:array<array<string>>>"


def parse_body(body: str = "body"):
    """(bad, windows): whether a request body is malformed, and its windows as arrays of doubles.

    Items may be JSON numbers (NaN and Infinity included) or numeric strings; anything else,
    unreadable JSON, text after the JSON object or a missing ``sequences`` list makes the body bad.
    """
    # Read as the only item of a list, so that nothing can follow it unseen.
    listed = F.from_json(F.concat(F.lit("["), F.col(body), F.lit("]")), f"array<{REQUEST_BODY_SCHEMA}>",
                         {"allowNonNumericNumbers": "true", "mode": "PERMISSIVE"})
    parsed = F.when(F.size(listed) == 1, F.get(listed, F.lit(0)))
    seqs = parsed["sequences"]
    number = lambda v: F.when(F.trim(v).rlike(NUMBER_PATTERN), v.try_cast("double"))
    windows = F.transform(seqs, lambda w: F.transform(w, lambda v: number(F.translate(v, '"', ""))))
    bad = (
        F.col(body).isNull() | parsed.isNull() | seqs.isNull()
        | F.exists(seqs, lambda w: w.isNull() | F.exists(w, lambda v: v.isNull()))
        | F.exists(windows, lambda w: F.exists(w, lambda v: v.isNull()))
    )
    return F.coalesce(bad, F.lit(True)), windows


def request_windows(requests: DataFrame, model_versions: DataFrame, model_aliases: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The windows of readable requests beside the version that serves them, and an error row for every other request.

    That is the version the latest-model alias named when the request arrived. Errors, first that applies: 'bad_body',
    'empty', 'no_model'. Windows are of any length.
    """
    reqs = requests.dropDuplicates(["request_id"]).select("request_id", "received_at", "model_name", "body")
    bad, windows = parse_body("body")
    parsed = reqs.select("request_id", "received_at", "model_name", bad.alias("_bad"), windows.alias("_windows"))
    resolved = registry.version_as_of(parsed, registry.alias_intervals(model_aliases), "received_at")
    usable = model_versions.where(registry.loadable(F.col("weights"))).select(
        "model_name", F.col("version").alias("model_version"), "model_version_id", "seq_len"
    )
    joined = resolved.join(usable, ["model_name", "model_version"], "left")
    error = (
        F.when(F.col("_bad"), "bad_body")
        .when(F.size("_windows") == 0, "empty")
        .when(F.col("model_version_id").isNull(), "no_model")
    )
    staged = joined.withColumn("_error", error)
    failed = staged.where(F.col("_error").isNotNull()).select(
        "request_id", F.lit(None).cast("int").alias("seq_index"), "model_name", "model_version",
        F.lit(None).cast("double").alias("prediction"), F.col("_error").alias("error"),
    )
    windows_df = staged.where(F.col("_error").isNull()).select(
        "request_id", "model_name", "model_version", "model_version_id", "seq_len",
        F.posexplode("_windows").alias("seq_index", "sequence"),
    )
    return windows_df, failed


def score_requests(requests: DataFrame, model_versions: DataFrame, model_aliases: DataFrame) -> DataFrame:
    """One row per window of each request (or one error row), scored by the version the
    latest-model alias named when the request arrived.

    Errors are those of ``request_windows``, then per window 'wrong_length'.
    """
    windows_df, failed = request_windows(requests, model_versions, model_aliases)
    models = model_versions.where(registry.loadable(F.col("weights")))
    scored = forecast.predict_windows(windows_df, models, "model_version_id", "sequence")
    good = scored.select(
        "request_id", F.col("seq_index").cast("int"), "model_name", "model_version",
        F.when(F.size("sequence") == F.col("seq_len"), F.col("prediction")).alias("prediction"),
        F.when(F.size("sequence") != F.col("seq_len"), F.lit("wrong_length")).alias("error"),
    )
    return good.unionByName(failed)


def requests(spark: SparkSession, data_dir: str) -> DataFrame:
    return spark.read.parquet(path(data_dir, "predict_requests"))


def stream_predict_batch(spark: SparkSession, data_dir: str) -> DataFrame:
    """The request-scoring job over the whole request table, as its stream produces it."""
    return score_requests(requests(spark, data_dir), versions(spark, data_dir), aliases(spark, data_dir))


def predict_sequences(spark: SparkSession, data_dir: str) -> DataFrame:
    scored = stream_predict_batch(spark, data_dir)
    return scored.where(F.col("error").isNull()).select("request_id", "seq_index", "prediction")


# ---------------------------------------------------------------- model series


def symbol_closes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clean closes of each symbol's daily bars, or of its minute bars if it has no daily ones."""
    clean = prices.clean_bars(spark, data_dir).select("symbol", "bar_interval", "bar_ts", "close")
    chosen = clean.groupBy("symbol").agg(F.when(F.max(F.col("bar_interval") == "1d"), "1d").otherwise("1m").alias("bar_interval"))
    return clean.join(chosen, ["symbol", "bar_interval"])


def model_series(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Clean closes of each model's series: its symbol's daily bars, or minute bars if it has none.

    One row per (model_version_id, bar) with the model's scaler and window length.
    """
    meta = models.select("model_version_id", "model_name", "version", "symbol", "seq_len", "data_min", "data_max",
                         *[c for c in models.columns if c == SPLIT_LEN])
    return symbol_closes(spark, data_dir).join(meta, "symbol")


def model_windows(spark: SparkSession, data_dir: str, models: DataFrame, max_len: int) -> DataFrame:
    """Windows of each model's own length over its series, scaled with its own scaler, split 80/20.

    Models that are to share one split name the window length it is counted for in a column ``split_len``.
    """
    rows = model_series(spark, data_dir, models)
    split_len = SPLIT_LEN if SPLIT_LEN in models.columns else "seq_len"
    positioned = with_position(rows, ["model_version_id"], "bar_ts")
    scaled = positioned.withColumn("scaled", series.scale_expr(F.col("close"), F.col("data_min"), F.col("data_max")))
    looked = with_lookback(scaled, ["model_version_id"], "pos", "scaled", max_len, "_seq", partial=True)
    windows = looked.where(F.col("pos") >= F.col("seq_len")).withColumn(
        "sequence", F.slice("_seq", F.size("_seq") - F.col("seq_len") + 1, F.col("seq_len"))
    )
    sizes = rows.groupBy("model_version_id", F.col(split_len).alias("_len")).agg(F.count(F.lit(1)).alias("n")).select(
        "model_version_id", (F.col("n") - F.col("_len")).alias("m"),
        F.floor((F.col("n") - F.col("_len")) * F.lit(TEST_RATIO)).cast("long").alias("n_train"),
    )
    ok = sizes.where((F.col("m") > 0) & (F.col("n_train") > 0) & (F.col("n_train") < F.col("m")))
    return windows.join(ok, "model_version_id", "inner").withColumn(
        "dataset", F.when(F.col("pos") - F.col(split_len) < F.col("n_train"), "train").otherwise("test")
    )


def _max_seq_len(models: DataFrame) -> int:
    value = models.agg(F.max("seq_len").alias("m")).first()["m"]
    return int(value or 1)


def backtest(spark: SparkSession, data_dir: str, models: DataFrame) -> DataFrame:
    """Test-window metrics on the price scale for every given model version."""
    windows = model_windows(spark, data_dir, models, _max_seq_len(models)).where(F.col("dataset") == "test")
    scored = forecast.predict_windows(
        windows.select("model_version_id", "sequence", "close", "data_min", "data_max"), models,
        "model_version_id", "sequence",
    )
    restored = scored.withColumn("prediction", series.unscale_expr(F.col("prediction"), F.col("data_min"),
                                                                   F.col("data_max")))
    return forecast.regression_metrics(restored, ["model_version_id"], "close", "prediction")


def score_latest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    models = registry.serving_models(versions(spark, data_dir), aliases(spark, data_dir))
    metrics = backtest(spark, data_dir, models)
    return metrics.join(models.select("model_version_id", "model_name", "version"), "model_version_id").select(
        "model_name", "version", "n", "mae", "rmse", "mape", "r2"
    )


def backtest_all_versions(spark: SparkSession, data_dir: str) -> DataFrame:
    models = versions(spark, data_dir).where(registry.loadable(F.col("weights")))
    metrics = backtest(spark, data_dir, models).join(
        models.select("model_version_id", "model_name", "version"), "model_version_id"
    )
    w = Window.partitionBy("model_name").orderBy(F.col("rmse").asc(), F.col("version").desc())
    return metrics.select("model_version_id", "model_name", "version", "n", "rmse", "mae",
                          F.row_number().over(w).cast("int").alias("rank_rmse"))


def recursive_forecast(spark: SparkSession, data_dir: str, steps: int = 5) -> DataFrame:
    models = registry.serving_models(versions(spark, data_dir), aliases(spark, data_dir))
    rows = model_series(spark, data_dir, models)
    # Rows beyond the longest window are dropped in each task before the shuffle, because that bound is a plain number.
    longest = models.agg(F.max("seq_len")).first()[0] or 0
    newest_first = Window.partitionBy("model_version_id").orderBy(F.col("bar_ts").desc())
    tail = rows.withColumn("back", F.row_number().over(newest_first)).where((F.col("back") <= longest) & (F.col("back") <= F.col("seq_len")))
    last = tail.groupBy("model_version_id", "seq_len", "data_min", "data_max").agg(
        F.array_sort(F.collect_list(F.struct("bar_ts", "close"))).alias("_tail")
    ).where(F.size("_tail") == F.col("seq_len"))
    windows = last.select(
        "model_version_id",
        forecast.scale_window(F.transform("_tail", lambda s: s["close"]), F.col("data_min"), F.col("data_max"))
        .alias("sequence"),
    )
    rolled = forecast.recursive_forecast(windows, models, "model_version_id", steps)
    meta = models.select("model_version_id", "model_name", "symbol", "version", "data_min", "data_max")
    return rolled.join(meta, "model_version_id").select(
        "model_name", "symbol", "version", "step",
        series.unscale_expr(F.col("prediction"), F.col("data_min"), F.col("data_max")).alias("forecast"),
    )


# ---------------------------------------------------------------- baselines and metrics


def naive_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test windows of the sequence tables with the previous close as the forecast."""
    seqs = prices.sequence_rows(spark, data_dir).where(F.col("dataset") == "test")
    clean = prices.clean_bars(spark, data_dir).select("symbol", "bar_interval", "bar_ts", "close")
    prev = with_previous(clean, prices.KEYS, "bar_ts", "close", "prev_close")
    return seqs.join(prev.select("symbol", "bar_interval", F.col("bar_ts").alias("ts"), "prev_close"),
                     ["symbol", "bar_interval", "ts"], "inner").select(
        "symbol", "bar_interval", F.col("target_unscaled").alias("y"), F.col("prev_close").alias("prediction")
    )


def naive_forecast_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.regression_metrics(naive_pairs(spark, data_dir), prices.KEYS, "y", "prediction")


def regression_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return forecast.regression_metrics(naive_pairs(spark, data_dir), prices.KEYS, "y", "prediction")


# ---------------------------------------------------------------- training

GOVERNANCE = {"owner": "forecasting", "risk_level": "low", "fairness_checked": "no", "git_sha": "unknown"}


def series_closes(spark: SparkSession, data_dir: str, length: int = prices.WINDOW) -> DataFrame:
    """Every series as model input: positions, closes, their own scaler and the part each bar's window plays."""
    clean = prices.clean_bars(spark, data_dir).select("symbol", "bar_interval", "bar_ts", "close")
    return training_closes(clean.withColumn("seq_len", F.lit(length)), prices.KEYS)


def training_closes(rows: DataFrame, keys: list[str]) -> DataFrame:
    """Number and scale each series' closes and name the role of the window that ends before each:
    'fit', 'validation', 'test', or 'history' where no full window does.

    Windows are not stored: a window is the ``seq_len`` closes before its row. Series without fit,
    validation and test windows are left out.
    """
    train = F.floor((F.col("_n") - F.col("seq_len")) * F.lit(TEST_RATIO))
    fit = F.floor(train * F.lit(1.0 - series.DEFAULT_VALIDATION_SPLIT))
    sizes = rows.groupBy(*keys, "seq_len").agg(F.count(F.lit(1)).alias("_n")).select(
        *keys, (F.col("seq_len") + fit).alias("_fit"), (F.col("seq_len") + train).alias("_train"), "_n", F.col("seq_len").alias("_len"))
    usable = sizes.where((F.col("_len") < F.col("_fit")) & (F.col("_fit") < F.col("_train")) & (F.col("_train") < F.col("_n")))
    role = (F.when(F.col("pos") < F.col("seq_len"), "history").when(F.col("pos") < F.col("_fit"), "fit")
            .when(F.col("pos") < F.col("_train"), "validation").otherwise("test"))
    scaled = series.minmax_scale(with_position(rows, keys, "bar_ts"), keys)
    return scaled.join(usable, keys).withColumn("role", role).drop("_fit", "_train", "_n", "_len")


def fit_series(spark: SparkSession, closes: DataFrame, keys: list[str], cfg: lstm.FitConfig, folder: str) -> DataFrame:
    """Train one model per series; the executors write the models, which are read back from ``folder``."""
    training.train_models(closes, keys, cfg).write.parquet(folder)
    return spark.read.parquet(folder)


def train_lstm(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig()) -> DataFrame:
    """One forecaster per series: window counts, epochs run, the epoch kept and its validation loss."""
    models = fit_series(spark, series_closes(spark, data_dir), prices.KEYS, cfg, run_dir(spark, "train_lstm"))
    return models.withColumn("best_val_loss", F.get("val_loss", F.col("best_epoch") - 1)).drop("weights", "loss", "val_loss")


def training_history(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig()) -> DataFrame:
    models = fit_series(spark, series_closes(spark, data_dir), prices.KEYS, cfg, run_dir(spark, "training_history"))
    return training.epochs_of(models, prices.KEYS)


def pooled_lstm_training(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig(), log_dir: str | None = None) -> DataFrame:
    """One shared model over all series: losses per epoch and the epoch kept. Name the ``log_dir`` of a stopped run to go on with it."""
    closes = series_closes(spark, data_dir)
    windows = with_lookback(closes, prices.KEYS, "pos", "scaled", prices.WINDOW).withColumnRenamed("scaled", "target")
    _, history = training.train_shared_model(windows.where(F.col("role").isin("fit", "validation")), cfg, log_dir=log_dir)
    return spark.createDataFrame(history, "epoch int, loss double, val_loss double, kept boolean")


# ---------------------------------------------------------------- registry


def copy_registry(spark: SparkSession, data_dir: str) -> str:
    """A fresh folder with the registry tables of ``data_dir``, for runs that must leave those as they are."""
    folder = run_dir(spark, "registry")
    versions(spark, data_dir).write.parquet(path(folder, "model_versions"))
    aliases(spark, data_dir).write.parquet(path(folder, "model_aliases"))
    return folder


def training_windows(spark: SparkSession, registry_dir: str, run_id: str) -> DataFrame:
    """The exact windows that trained and tested a run's models, rebuilt from the snapshot its rows name."""
    runs = table(spark, registry_dir, "runs").where(F.col("run_id") == run_id).select("data_version").distinct()
    return snapshot_windows(table(spark, registry_dir, "training_closes").join(F.broadcast(runs), "data_version"))


def snapshot_windows(closes: DataFrame) -> DataFrame:
    looked = with_lookback(closes, ["model_name"], "pos", "scaled", _max_seq_len(closes), "_seq", partial=True)
    return looked.where(F.col("role") != "history").withColumn(
        "sequence", F.slice("_seq", F.size("_seq") - F.col("seq_len") + 1, F.col("seq_len"))).drop("_seq")


def train_and_register(spark: SparkSession, rows: DataFrame, registry_dir: str, cfg: lstm.FitConfig,
                       governance: dict[str, str]) -> tuple[str, DataFrame]:
    """Train the next version of each model and put it in service; returns the run id and test metrics per model.

    ``rows`` has model_name, symbol, seq_len, bar_ts and close. In ``registry_dir`` the run appends to:
    training_closes (the snapshot it trained on), model_versions, model_aliases and runs. Earlier rows stay
    as they are. A version takes effect with its alias event, which is written after it.
    """
    run_id, key = uuid.uuid4().hex, ["model_name"]
    training_closes(rows, key).withColumn("data_version", F.lit(run_id)).write.mode("append").partitionBy(
        "data_version").parquet(path(registry_dir, "training_closes"))
    closes = table(spark, registry_dir, "training_closes").where(F.col("data_version") == run_id)
    fitted = fit_series(spark, closes, key, cfg, run_dir(spark, "fitted"))

    scalers = closes.groupBy("model_name").agg(*[F.first(c).alias(c) for c in ("symbol", "data_min", "data_max")])
    last = versions(spark, registry_dir).groupBy("model_name").agg(F.max("version").alias("_last"))
    version = (F.coalesce("_last", F.lit(0)) + 1).cast("int")
    val_loss = F.to_json(F.struct(F.get("val_loss", F.col("best_epoch") - 1).alias("val_loss")))
    tags = {"model_name": F.col("model_name"), "model_version": F.col("version").cast("string"), "model_type": F.lit("regression"),
            "training_data_version": F.lit(run_id), "metrics": val_loss, **{k: F.lit(v) for k, v in governance.items()}}
    new = fitted.join(scalers, "model_name").join(last, "model_name", "left").withColumn("version", version).select(
        "*", F.xxhash64("model_name", "version").alias("model_version_id"), F.current_timestamp().alias("registered_at"),
        F.lit(run_id).alias("run_id"),
        F.array(*[F.struct(F.lit(k).alias("key"), v.alias("value")) for k, v in tags.items()]).alias("tags"))
    new.select(*registry.MODEL_VERSIONS_SCHEMA.names).write.mode("append").parquet(path(registry_dir, "model_versions"))
    versions(spark, registry_dir).where(F.col("run_id") == run_id).select(
        F.col("model_version_id").alias("alias_event_id"), "model_name", F.lit(registry.LATEST).alias("alias"), "version",
        F.current_timestamp().alias("set_at")).write.mode("append").parquet(path(registry_dir, "model_aliases"))

    served = registry.serving_models(versions(spark, registry_dir), aliases(spark, registry_dir)).where(F.col("run_id") == run_id)
    test = snapshot_windows(closes).where(F.col("role") == "test").join(
        served.select("model_name", "model_version_id"), "model_name")
    scored = forecast.predict_windows(
        test.select("model_version_id", "sequence", "close", "data_min", "data_max"), served, "model_version_id")
    restored = scored.withColumn("prediction", series.unscale_expr(F.col("prediction"), F.col("data_min"), F.col("data_max")))
    metrics = forecast.regression_metrics(restored, ["model_version_id"], "close", "prediction")
    measured = ("mae", "rmse", "mape", "r2")
    params = {"units": cfg.units, "max_epochs": cfg.epochs, "batch_size": cfg.batch_size, "dropout": cfg.dropout,
              "patience": cfg.patience, "learning_rate": cfg.lr, "seed": cfg.seed}
    served.join(metrics, "model_version_id").join(fitted.drop("weights", "units", "seq_len", "loss", "val_loss"), "model_name").select(
        "run_id", F.lit(run_id).alias("data_version"), "model_version_id", "model_name", "symbol", "version", "seq_len",
        (F.col("n_fit") + F.col("n_val")).alias("n_train"), "n_test", "epochs", "best_epoch",
        F.create_map(*[F.lit(str(x)) for kv in params.items() for x in kv]).alias("params"),
        F.create_map(*[x for m in measured for x in (F.lit(m), F.col(m))]).alias("metrics"), "tags",
        F.current_timestamp().alias("logged_at"),
    ).write.mode("append").parquet(path(registry_dir, "runs"))
    return run_id, table(spark, registry_dir, "runs").where(F.col("run_id") == run_id).select(
        "model_name", "symbol", "version", "seq_len", "n_train", "n_test", "epochs", "best_epoch",
        *[F.col("metrics")[m].alias(m) for m in measured])


def train_register_model(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig(),
                         registry_dir: str | None = None, governance: dict[str, str] = GOVERNANCE) -> DataFrame:
    """Train and register one model per series, named after its symbol and interval."""
    name = F.concat_ws("_", F.lower("symbol"), "bar_interval", F.lit("lstm"))
    rows = prices.clean_bars(spark, data_dir).select(
        name.alias("model_name"), "symbol", F.lit(prices.WINDOW).alias("seq_len"), "bar_ts", "close")
    return train_and_register(spark, rows, registry_dir or copy_registry(spark, data_dir), cfg, governance)[1]


def registered_closes(spark: SparkSession, data_dir: str, registry_dir: str) -> DataFrame:
    """Current closes for every model name in the registry, by its highest version's symbol and window length."""
    newest = versions(spark, registry_dir).groupBy("model_name").agg(
        F.max_by(F.struct("symbol", "seq_len"), "version").alias("_v")).select("model_name", "_v.*")
    return symbol_closes(spark, data_dir).join(newest, "symbol").select("model_name", "symbol", "seq_len", "bar_ts", "close")


def retrain_registered_models(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig(),
                              registry_dir: str | None = None, governance: dict[str, str] = GOVERNANCE) -> DataFrame:
    """Give every registered model a next version trained on current bars, and score it through its alias."""
    registry_dir = registry_dir or copy_registry(spark, data_dir)
    return train_and_register(spark, registered_closes(spark, data_dir, registry_dir), registry_dir, cfg, governance)[1]


def run_dataset(spark: SparkSession, data_dir: str, cfg: lstm.FitConfig = lstm.FitConfig(),
                registry_dir: str | None = None) -> DataFrame:
    """Retrain the registered models, then reload the very windows that this run's log names."""
    registry_dir = registry_dir or copy_registry(spark, data_dir)
    run_id, _ = train_and_register(spark, registered_closes(spark, data_dir, registry_dir), registry_dir, cfg, GOVERNANCE)
    return training_windows(spark, registry_dir, run_id)


def model_governance_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    return registry.governance_audit(versions(spark, data_dir), aliases(spark, data_dir))


def rollback_latest_model(spark: SparkSession, data_dir: str, registry_dir: str | None = None) -> DataFrame:
    """Point every latest-model alias back at the version it served before, by appending alias events."""
    registry_dir = registry_dir or copy_registry(spark, data_dir)
    folder = run_dir(spark, "rollback")
    registry.rollbacks(versions(spark, registry_dir), aliases(spark, registry_dir)).write.parquet(folder)
    planned = spark.read.parquet(folder)
    planned.where(F.col("rollback_version").isNotNull()).select(
        F.xxhash64("model_name", F.current_timestamp()).alias("alias_event_id"), "model_name",
        F.lit(registry.LATEST).alias("alias"), F.col("rollback_version").alias("version"), F.current_timestamp().alias("set_at"),
    ).write.mode("append").parquet(path(registry_dir, "model_aliases"))
    return planned
