"""Sources and sinks: landing reruns, stored sequence tables, strict JSON lines, declared schemas."""

import json
import os
import tempfile

import pytest
from pyspark.sql import functions as F

from seriesops.operators import series
from seriesops.plans import prices
from seriesops.sources import bars as bars_src
from seriesops.sources import documents, sequences, versioned
from tests.conftest import data_dir
from tests.oracle import rows_of_spark


def test_landing_rerun_and_incremental_fold(spark):
    raw = prices.raw_bars(spark, data_dir("odd"))
    out = tempfile.mkdtemp(prefix="land-")
    table = lambda root, name="bars_clean": rows_of_spark(versioned.read(spark, root, name))
    bars_src.write_landing(raw, out)
    first, refused = table(out), table(out, "bars_quarantine")
    bars_src.write_landing(raw, out)
    assert table(out) == first == rows_of_spark(prices.land_bars(spark, data_dir("odd"), tempfile.mkdtemp(prefix="land-")))
    new = tempfile.mkdtemp(prefix="land-new-")
    for step in (0, 1):
        raw.where(F.col("bar_id") % 2 == step).write.parquet(os.path.join(new, "incoming", str(step)))
        for _ in range(2):  # a repeated delivery changes nothing
            bars_src.land_new_files(spark, new, [os.path.join(new, "incoming", str(step))], ("deliveries", step))
    assert table(new) == first and table(new, "bars_quarantine") == refused


def _sequence_tables(spark, out, shift=0.0):
    clean = prices.clean_bars(spark, data_dir("odd")).withColumn("close", F.col("close") + shift)
    seqs, scaler = series.prepare_sequences(clean, prices.KEYS, length=5, ratio=0.8)
    sequences.write_sequence_tables(seqs, scaler, series.rejected_series(clean, prices.KEYS, 5, 0.8), out)
    return seqs


def test_readers_see_all_new_tables_or_none(spark, monkeypatch):
    out = tempfile.mkdtemp(prefix="seq-")
    names = ["train_set", "test_set", "scaler", "rejected"]
    tables = lambda number=None: [rows_of_spark(versioned.read(spark, out, name, number)) for name in names]
    _sequence_tables(spark, out)
    before = tables()
    # Made up for the test: the job is killed after its data is written, at each of the two last moments.
    for target, name in ((versioned, "_publish"), (json, "dumps")):
        with monkeypatch.context() as patch, pytest.raises(KeyboardInterrupt):
            patch.setattr(target, name, lambda *a, **k: (_ for _ in ()).throw(KeyboardInterrupt()))
            _sequence_tables(spark, out, 1.0)
        assert tables() == before
    _sequence_tables(spark, out, 1.0)
    after = tables()
    assert all(a != b for a, b in zip(after[:3], before[:3])) and tables(1) == before


def test_commits_that_cross_do_not_hide_each_other(spark):
    out = tempfile.mkdtemp(prefix="commits-")
    one = lambda n: spark.range(n)
    base = versioned.commit(spark, out, replace={"a": one(2)})
    versioned.commit(spark, out, append={"a": one(3)}, replace={"b": one(1)})
    with pytest.raises(versioned.CommitConflict):
        versioned.commit(spark, out, replace={"a": one(9)}, base=base)
    assert versioned.read(spark, out, "a").count() == 5 and versioned.read(spark, out, "a", 1).count() == 2
    with pytest.raises(LookupError):
        versioned.read(spark, out, "c")


def test_declared_schema_mismatch_fails(spark):
    folder = tempfile.mkdtemp(prefix="bad-bars-")
    spark.range(3).withColumnRenamed("id", "bar_id").write.parquet(os.path.join(folder, "t"))
    with pytest.raises(bars_src.SchemaMismatch):
        bars_src.read_bars(spark, os.path.join(folder, "t"))


def test_sequence_tables_round_trip(spark):
    out = tempfile.mkdtemp(prefix="seq-")
    seqs = _sequence_tables(spark, out)
    train, test = versioned.read(spark, out, "train_set"), versioned.read(spark, out, "test_set")
    assert dict(train.dtypes)["sequence"] == "string" and "update_timestamp_utc" in train.columns
    back = sequences.read_sequence_tables(train, test, 5)
    assert back.where(~F.col("valid")).count() == 0
    assert rows_of_spark(back.select("symbol", "bar_interval", "pos", "dataset", "sequence", "target")) == \
        rows_of_spark(seqs.select("symbol", "bar_interval", "pos", "dataset", "sequence", "target"))
    assert sequences.sequence_changes(seqs, seqs).count() == 0


def test_only_changed_blocks_are_compared(spark):
    rows = spark.range(60).select(
        F.when(F.col("id") % 3 > 0, F.concat(F.lit("s"), F.col("id") % 3)).alias("symbol"), F.lit("1d").alias("bar_interval"),
        F.floor(F.col("id") / 3).alias("pos"), F.lit("train").alias("dataset"), F.array(F.lit(None), F.lit(1.0)).alias("sequence"),
        F.lit(0.5).alias("target"), F.lit(None).cast("double").alias("target_unscaled"), F.lit(None).cast("timestamp").alias("ts"))
    here = lambda symbol, pos: F.col("symbol").eqNullSafe(F.lit(symbol)) & (F.col("pos") == pos)
    # A null that moves within a window, a value that moves to the next column, a row that goes.
    after = rows.withColumn("sequence", F.when(here("s1", 3), F.array(F.lit(1.0), F.lit(None))).otherwise(F.col("sequence")))
    after = after.withColumns({"target": F.when(here(None, 12), F.lit(None)).otherwise(F.col("target")),
                               "target_unscaled": F.when(here(None, 12), F.lit(0.5))}).where(~here("s2", 19))
    block = [F.col("symbol"), F.floor(F.col("pos") / 5)]
    found = sequences.changed_blocks(rows, after, sequences.SEQUENCE_KEY, sequences.COMPARED, block).collect()
    assert {tuple(r) for r in found} == {("s1", 0), (None, 2), ("s2", 3)} and len(found) == 3
    changes = sequences.sequence_changes(rows, after, block=block)
    assert sorted((str(r.symbol), r.pos, r.change_type) for r in changes.collect()) == [
        ("None", 12, "update_after"), ("None", 12, "update_before"), ("s1", 3, "update_after"), ("s1", 3, "update_before"), ("s2", 19, "delete")]


def test_golden_jsonl_is_strict(spark):
    folder = tempfile.mkdtemp(prefix="golden-")
    good = os.path.join(folder, "good.jsonl")
    with open(good, "w", encoding="utf-8") as fh:
        fh.write('{"item_id": 1, "question": "Qual o drift?", "expected_keywords": ["drift", "PSI"]}\n')
        fh.write('{"item_id": 2, "question": "Sem palavras", "expected_keywords": []}\n')
    rows = documents.with_keyword_count(documents.read_golden_jsonl(spark, good)).orderBy("item_id").collect()
    assert [r.n_keywords for r in rows] == [2, 0]
    # A deliberately malformed second line, made up for the test.
    bad = os.path.join(folder, "bad.jsonl")
    with open(bad, "w", encoding="utf-8") as fh:
        fh.write('{"item_id": 1, "question": "ok", "expected_keywords": ["a"]}\n')
        fh.write('{"item_id": "x", "question": 5, "expected_keywords": "nope"}\n')
    with pytest.raises(Exception):
        documents.read_golden_jsonl(spark, bad).collect()
