"""Registry rules, request scoring and training on small built tables."""

import datetime as dt
import json
import math

import numpy as np
import pytest

from seriesops.operators import lstm, registry
from seriesops.plans import models
from seriesops.plans.models import score_requests

VERSION_COLS = ("model_version_id bigint, model_name string, version int, symbol string, seq_len int, units int, "
                "weights array<array<float>>, data_min double, data_max double, registered_at timestamp, "
                "run_id string, tags array<struct<key:string,value:string>>")
ALIAS_COLS = "alias_event_id bigint, model_name string, alias string, version int, set_at timestamp"


def t(h):
    return dt.datetime(2024, 10, 1) + dt.timedelta(hours=h)


def brute_predict(arrays, units, window):
    """The network computed step by step with plain Python lists."""
    def sig(z):
        return 1 / (1 + math.exp(-z))

    def layer(xs, w, r, b, d):
        h, c, out = [0.0] * units, [0.0] * units, []
        for x in xs:
            z = [b[j] + sum(x[i] * w[i * 4 * units + j] for i in range(d)) + sum(h[i] * r[i * 4 * units + j] for i in range(units))
                 for j in range(4 * units)]
            i_g = [sig(z[j]) for j in range(units)]
            f_g = [sig(z[units + j]) for j in range(units)]
            g_g = [math.tanh(z[2 * units + j]) for j in range(units)]
            o_g = [sig(z[3 * units + j]) for j in range(units)]
            c = [f_g[j] * c[j] + i_g[j] * g_g[j] for j in range(units)]
            h = [o_g[j] * math.tanh(c[j]) for j in range(units)]
            out.append(h)
        return out

    h1 = layer([[v] for v in window], arrays[0], arrays[1], arrays[2], 1)
    h2 = layer(h1, arrays[3], arrays[4], arrays[5], units)
    return sum(h2[-1][j] * arrays[6][j] for j in range(units)) + arrays[7][0]


def _models(spark, units=3, seq_len=4):
    rng = np.random.default_rng(5)
    good = [list(map(float, a)) for a in lstm.flatten(lstm.init_weights(units, rng))]
    rows = [
        (1, "m", 1, "AAAAA", seq_len, units, good, 0.0, 10.0, t(0), "r1", [("risk_level", "low"), ("owner", "x"), ("risk_level", "high")]),
        (2, "m", 2, "AAAAA", seq_len, units, None, 0.0, 10.0, t(1), "r2", []),
        (3, "n", 1, "BBBBB", seq_len, units, good, 0.0, 10.0, t(0), "r3", []),
    ]
    versions = spark.createDataFrame(rows, VERSION_COLS)
    aliases = spark.createDataFrame([
        (1, "m", "latest-model", 1, t(0)), (2, "m", "latest-model", 2, t(5)),
        (3, "n", "latest-model", 1, t(0)), (4, "n", "latest-model", None, t(5)), (5, "n", "latest-model", 1, t(5)),
        (6, "ghost", "latest-model", 3, t(0)),
    ], ALIAS_COLS)
    return versions, aliases, good


def test_alias_intervals_and_deploy_check(spark):
    versions, aliases, _ = _models(spark)
    spans = {r.alias_event_id: r for r in registry.alias_intervals(aliases).collect()}
    assert spans[1].valid_to == t(5) and spans[2].valid_to is None
    assert spans[4].valid_from == spans[4].valid_to == t(5)
    check = {r.model_name: r for r in registry.deploy_check(versions, aliases).collect()}
    assert check["m"].status == "unloadable" and check["m"].version == 2
    assert check["n"].status == "ok" and check["n"].seq_len == 4
    assert check["ghost"].status == "missing_version"
    with pytest.raises(Exception):
        registry.require_ok(registry.deploy_check(versions, aliases), ["m"]).collect()
    assert registry.require_ok(registry.deploy_check(versions, aliases), ["n"]).count() == 3


def test_run_log_last_tag_wins(spark):
    versions, _, _ = _models(spark)
    tags = {(r.model_version_id, r.tag_key): r.tag_value for r in registry.tag_values(versions).collect()}
    assert tags[(1, "risk_level")] == "high" and tags[(1, "owner")] == "x"


def test_request_errors_and_versions_as_of_arrival(spark):
    versions, aliases, good = _models(spark)
    ok = json.dumps({"sequences": [[0.1, 0.5, 0.2, 0.9], ["0.1", "0.5", "0.2", "0.9"], [1, 2]]})
    # Malformed bodies below are made up for the test.
    reqs = spark.createDataFrame([
        (1, t(1), "c", "m", ok), (1, t(1), "c", "m", ok),
        (2, t(6), "c", "m", ok),
        (3, t(1), "c", "m", '{"sequences": [[0.1, 0.2'),
        (4, t(1), "c", "m", '{"sequences": []}'),
        (5, t(1), "c", "M", ok),
        (6, t(1), "c", "m", '{"seqs": [[1]]}'),
        (7, t(1), "c", "m", '{"sequences": [[NaN, 1, 2, 3]]}'),
        (8, t(1), "c", "m", None),
        (9, t(6), "c", "n", ok),
    ], "request_id bigint, received_at timestamp, client_id string, model_name string, body string")
    out = score_requests(reqs, versions, aliases).collect()
    by = {}
    for r in out:
        by.setdefault(r.request_id, []).append(r)
    assert len(by[1]) == 3 and [r.error for r in sorted(by[1], key=lambda r: r.seq_index)] == [None, None, "wrong_length"]
    first = sorted(by[1], key=lambda r: r.seq_index)
    assert first[0].prediction == pytest.approx(brute_predict(good, 3, [0.1, 0.5, 0.2, 0.9]), abs=1e-5)
    assert first[0].prediction == first[1].prediction and first[0].model_version == 1
    assert [r.error for r in by[2]] == ["no_model"] and by[2][0].model_version == 2
    assert [r.error for r in by[3]] == ["bad_body"] and [r.error for r in by[6]] == ["bad_body"]
    assert [r.error for r in by[8]] == ["bad_body"]
    assert [r.error for r in by[4]] == ["empty"]
    assert [r.error for r in by[5]] == ["no_model"] and by[5][0].model_version is None
    assert by[7][0].error is None and math.isnan(by[7][0].prediction)
    assert by[9][0].model_version == 1 and by[9][0].error is None


SMALL = lstm.FitConfig(units=4, epochs=30, batch_size=16, dropout=0.0, patience=2, lr=0.02, seed=1)


def _closes(spark, names=("a", "b"), n=120, length=6):
    rows = [(k, "S" + k, length, t(i), float(50 + 20 * np.sin(i / 5.0 + (k == "b")))) for k in names for i in range(n)]
    return spark.createDataFrame(rows, "model_name string, symbol string, seq_len int, bar_ts timestamp, close double")


def test_training_twice_gives_next_versions_and_keeps_snapshots(spark, tmp_path):
    versions, aliases, _ = _models(spark)
    folder = str(tmp_path)
    versions.write.parquet(f"{folder}/model_versions.parquet")
    aliases.write.parquet(f"{folder}/model_aliases.parquet")
    before = {r.model_version_id: r for r in models.versions(spark, folder).collect()}
    rows = _closes(spark, names=("m", "new"))
    first, result = models.train_and_register(spark, rows, folder, SMALL, models.GOVERNANCE)
    assert {r.model_name: r.version for r in result.collect()} == {"m": 3, "new": 1}
    windows = models.training_windows(spark, folder, first).orderBy("model_name", "pos").collect()
    assert len(windows) == 2 * 114 and windows[0].sequence[1:] == windows[1].sequence[:-1]
    second, result = models.train_and_register(spark, rows.where("bar_ts < '2024-10-05'"), folder, SMALL, models.GOVERNANCE)
    assert {r.model_name: r.version for r in result.collect()} == {"m": 4, "new": 2}
    assert models.training_windows(spark, folder, first).orderBy("model_name", "pos").collect() == windows
    after = {r.model_version_id: r for r in models.versions(spark, folder).collect()}
    assert len(after) == len(before) + 4 and all(after[k] == r for k, r in before.items())
    audit = {(r.model_name, r.version): r for r in models.model_governance_audit(spark, folder).collect()}
    assert audit["m", 4].missing_tags == [] and audit["m", 4].aliases == ["latest-model"] and audit["m", 3].aliases == []
    assert "owner" in audit["n", 1].missing_tags
    # The metrics are those of the stored weights over the test windows.
    row = result.where("model_name = 'm'").first()
    stored = next(r for r in after.values() if (r.model_name, r.version) == ("m", 4))
    test = [w for w in models.training_windows(spark, folder, second).collect() if w.model_name == "m" and w.role == "test"]
    errors = [brute_predict(stored.weights, 4, w.sequence) * (stored.data_max - stored.data_min) + stored.data_min - w.close
              for w in test]
    assert row.n_test == len(test) and row.mae == pytest.approx(np.mean(np.abs(errors)), rel=1e-4)
    back = {r.model_name: r for r in models.rollback_latest_model(spark, folder, folder).collect()}
    assert (back["m"].current_version, back["m"].rollback_version) == (4, 3) and back["ghost"].rollback_version is None
    check = {r.model_name: r for r in models.deploy_check_latest(spark, folder).collect()}
    assert check["m"].version == 3 and check["m"].status == "ok"
