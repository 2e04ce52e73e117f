"""Periodic runs of small texts against a search over all periods."""

import hashlib
import random

import numpy as np

from seriesops.llm import repetitions


def runs_by_trial(words, length, times):
    found = []
    for p in range(1, len(words) // times + 1):
        i = 0
        while i + p < len(words):
            start = i
            while i + p < len(words) and words[i] == words[i + p]:
                i += 1
            own = words[start : i + p]
            if i > start and len(own) >= max(length, times * p) and not any(own[q:] == own[:-q] for q in range(1, p)):
                found.append((start, len(own), p))
            i += i == start
    return sorted(found, key=lambda x: (x[0], x[2]))


def test_runs_of_few_words_equal_trial_of_all_periods():
    rng = random.Random(3)
    for _ in range(2000):
        words = [rng.randrange(rng.randint(1, 3)) for _ in range(rng.randint(1, 30))]
        words = words[:9] + words[: rng.randint(1, 6)] * rng.randint(0, 6) + words[9:]
        codes = np.unique(words, return_inverse=True)[1]
        assert repetitions.periodic_runs(codes, 4, 3) == runs_by_trial(words, 4, 3)


def test_documents_lose_their_repetitions(spark):
    """Made-up looping texts, beside blank, null, repeated and very long ones."""
    rng = random.Random(4)
    body = lambda n: [f"w{rng.randrange(40)}" for _ in range(n)]
    texts = {i: body(rng.randint(0, 30)) + body(rng.randint(1, 9)) * rng.randint(1, 12) + body(rng.randint(0, 30)) for i in range(60)}
    texts |= {60: [], 61: body(5) * 4000, 62: body(30) * 2, 63: body(40) + ["x"] * 24, 64: ["x"] * 23, 65: body(900) * 3}
    rows = [(i, "\t ".join(t), "extra", [1]) for i, t in texts.items()] + [(70, None, None, None), (71, " \n", None, None), (61, "\t ".join(texts[61]), None, None)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, id string, runs array<int>").repartition(3)
    got = repetitions.find_repetitions(docs).collect()
    assert len(got) == len(rows)
    for r in got:
        words = texts.get(r["id"], [])
        want = runs_by_trial(words, 24, 3) if len(words) < 3000 else [(0, len(words), 5)]
        assert [tuple(x) for x in r["runs"]] == want and r["n_words"] == len(words)
        gone = {i for start, length, period in want for i in range(start + period, start + length)}
        assert r["text"] == " ".join(w for i, w in enumerate(words) if i not in gone)
    assert sum(len(r["runs"]) for r in got) > 20


def test_report_names_the_strongest_run(spark):
    a, b = [f"a{i}" for i in range(8)], [f"b{i}" for i in range(10)]
    text = " ".join(a * 3 + ["x"] + b * 4 + ["y"] + ["b0", "b1"] * 20)
    docs = spark.createDataFrame([(1, text), (2, "nothing twice"), (3, None)], "doc_id long, text string")
    got = {r["doc_id"]: r for r in repetitions.repetition_report(docs).collect()}
    digest = lambda x: hashlib.sha256(x.encode()).hexdigest()
    assert tuple(got[1])[:6] == (1, 3, 66, 40, 2, 20_000)
    assert got[1]["runs_sha256"] == digest("0,24,8\n25,40,10\n66,40,2\n")
    assert got[1]["collapsed_sha256"] == digest(" ".join(a + ["x"] + b + ["y", "b0", "b1"]))
    assert tuple(got[2])[1:] == (0, None, None, None, None, digest(""), digest("nothing twice"))
    assert tuple(got[3])[1:] == (0, None, None, None, None, digest(""), digest(""))
    assert repetitions.repetition_report(docs.where("false")).count() == 0
