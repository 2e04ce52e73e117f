"""Corpus operators on small made-up texts, against brute force, exact round trips and known answers."""

import os
import random
import re

import numpy as np
import pytest

from seriesops.llm import bpe, decontaminate, embeddings, licences, lines, quality, simhash, substrings, toxicity, urls
from seriesops.llm.words import SPACED, split_words

DOCS = "doc_id long, text string, id string, n string"


@pytest.fixture(scope="module")
def texts():
    """Invented texts: copies, shared passages, blank, null, long and repeating ones."""
    rng = random.Random(5)
    word = lambda: "".join(rng.choices(["ka", "lo", "mi", "ru", "te", "é"], k=rng.randint(1, 4)))
    body = lambda n: " ".join(word() + rng.choice(["", "", ".\n"]) for _ in range(n))
    shared = body(40)
    rows = [body(rng.randint(1, 120)) for _ in range(30)]
    rows += [f"{body(20)} {shared} {body(9)}" for _ in range(5)] + [rows[3], rows[3], "", " \n ", None, "ha " * 300, "x" * 70_000, body(9000), "a\nb\nc\nd", "q\na\nb\nc\nz"]
    return dict(enumerate(rows))


@pytest.fixture(scope="module")
def docs(spark, texts):
    return spark.createDataFrame([(i, t, "other", None) for i, t in texts.items()], DOCS)


def words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def test_repeated_passages_go_from_later_documents(docs, texts):
    seen, want = {}, {}
    for i, t in texts.items():
        w = words(t)
        for k in range(len(w) - 12):
            seen.setdefault(tuple(w[k : k + 13]), i)
    for i, t in texts.items():
        w = words(t)
        gone = {j for k in range(len(w) - 12) if seen[tuple(w[k : k + 13])] < i for j in range(k, k + 13)}
        want[i] = (len(w), len(gone), " ".join(x for k, x in enumerate(w) if k not in gone))
    got = {r[0]: tuple(r)[1:] for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == want and sum(x[1] for x in got.values()) > 150


def test_windows_of_a_very_common_pair_go_to_many_buckets(spark):
    """Invented texts in which every third pair of words is the same; every fifth text repeats a passage of an earlier one."""
    rng = random.Random(3)
    body = lambda n: " ".join(f"of the w{rng.randrange(3000)}" for _ in range(n))
    rows = [body(40) for _ in range(300)]
    rows = [f"{t} {rows[i - 3][:200]}" if i % 5 == 4 else t for i, t in enumerate(rows)]
    docs = spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")
    data = np.frombuffer("\n".join(rows).encode(), np.uint8)
    block = split_words(data, np.concatenate([[0], np.flatnonzero(data == 10), [len(data)]]), SPACED)

    def largest(common):
        _, windows, least = substrings.packed_runs(block, block.hashes(), 13, common)
        return max(np.bincount((least % np.uint64(64)).astype(int), windows)) / windows.sum()

    assert largest(substrings.common_runs(docs, "text", 13, 64)) < 0.05
    seen, want = {}, {}
    for i, t in enumerate(rows):
        w = t.split()
        starts = [k for k in range(len(w) - 12) if seen.setdefault(tuple(w[k : k + 13]), i) < i]
        want[i] = len({j for k in starts for j in range(k, k + 13)})
    got = {r["id"]: r["n_removed"] for r in substrings.remove_repeated_passages(docs).collect()}
    assert got == want and sum(map(bool, want.values())) >= 60


def test_repeated_runs_of_lines_go(docs, texts):
    got = {r["doc_id"]: r for r in lines.remove_repeated_lines(docs).collect()}
    last = max(texts)
    assert got[last]["text"] == "q\nz" and got[last - 1]["text"] == "a\nb\nc\nd"
    assert len(got) == len(texts) and got[37]["text"] == "" and got[39]["text"] is None and got[0]["id"] == "other"


def test_deleted_lines_equal_brute_force(spark):
    """Invented texts of few different lines, one of which is most common; extra columns have awkward names."""
    rng = random.Random(8)
    pool = ["", " ", *[f"{c} {c}" for c in "abcdefgh"], *[" ".join(f"{c}{i}" for i in range(n)) for c, n in zip("pqrst", (20, 30, 49, 50, 80))]]
    texts = ["\n".join(rng.choices(pool, [9, 2, 20, *[2] * (len(pool) - 3)], k=rng.randint(1, 12))) for _ in range(120)]
    n_words, seen, gone = (lambda x: len(x.split())), {}, {}
    for i, text in enumerate(texts):
        own = text.split("\n")
        for at in range(len(own)):
            for size in (1, 2, 3):
                run = own[at : at + size]
                counts = {1: n_words(run[0]) >= 50, 2: all(map(n_words, run)) and sum(map(n_words, run)) >= 50, 3: any(map(n_words, run))}[size]
                if len(run) == size and counts and seen.setdefault(tuple(run), (i, at)) != (i, at):
                    gone.setdefault(i, set()).update(range(at, at + size))
    want = ["\n".join(x for k, x in enumerate(t.split("\n")) if k not in gone.get(i, ())) for i, t in enumerate(texts)]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)], "doc_id long, text string, marks string, id long")
    got = lines.remove_repeated_lines(docs)
    assert got.columns == docs.columns and [r["text"] for r in got.orderBy("doc_id").collect()] == want and len(gone) > 40


def test_two_repeated_lines_go_if_they_are_long_together(spark):
    """Invented lines of 30 to 49 words, none of which is long enough alone."""
    line = lambda name, n: " ".join(f"{name}{i}" for i in range(n))
    a, b, c = line("a", 30), line("b", 49), line("c", 19)
    rows = [(1, f"{a}\n{b}\nx\n{a}x\n{c}\n{b}\n"), (2, f"y\n{a}\n{b}\nz"), (3, f"{a}x\n{c}\nz"), (4, f"{b}\n\nz"), (5, f"{b}\n{a}")]
    got = {r["doc_id"]: r["text"] for r in lines.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert got == dict(rows) | {2: "y\nz"}


def test_near_duplicates_equal_brute_force(docs, texts):
    got = {r[0]: r for r in simhash.near_duplicates(docs).collect()}
    prints = {i: simhash.fingerprint((t or "").encode()) for i, t in texts.items()}
    assert all(got[i]["fingerprint"] % 2**64 == p for i, p in prints.items())
    group = {i: i for i in texts}
    for _ in texts:
        for a in texts:
            group[a] = min(group[b] for b in texts if (prints[a] ^ prints[b]).bit_count() <= 4)
    assert {i: r["component_id"] for i, r in got.items()} == group


def test_near_pairs_at_every_distance(spark):
    rng = np.random.default_rng(3)
    base = rng.integers(-(2**63), 2**63, 40)
    values = [int(b) for b in base] + [int(np.int64(b) ^ np.int64(sum(1 << int(k) for k in rng.choice(63, d, False)))) for d, b in zip([1, 2, 3, 4, 5, 6] * 6, base)]
    found = simhash.near_pairs(spark.createDataFrame(list(enumerate(values)), "id long, fingerprint long")).distinct().collect()
    want = {(i, j) for i in range(len(values)) for j in range(i) if ((values[i] ^ values[j]) % 2**64).bit_count() <= 4}
    assert {(max(r), min(r)) for r in map(tuple, found)} == want and len(want) >= 24


def test_tokens_equal_the_tokenizers_library(docs, texts):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    known = Tokenizer.from_file(path)
    odd = ["It's DON'T 12½ <|endoftext|>x", "日本語 É\u0301 ΑΣ", "a" * 500, "<|other|> !!??"]
    rows = docs.select("doc_id", "text").unionAll(docs.sparkSession.createDataFrame([(1000 + i, t) for i, t in enumerate(odd)], "doc_id long, text string"))
    for r in bpe.encode_texts(rows, path).collect():
        want = known.encode((texts | {1000 + i: t for i, t in enumerate(odd)})[r["id"]] or "", add_special_tokens=False).ids
        assert np.frombuffer(r["ids"], "<u4").tolist() == want
        assert r["n_tokens"] == len(want) and r["decoded"] == known.decode(want, skip_special_tokens=False)


def test_whole_licence_texts_are_covered(spark):
    """Whole notices, also with other names, a changed word, long texts around them and twice in one text; extra columns and repeated rows."""
    rng = random.Random(2)
    noise = lambda n: " ".join(rng.choices(["copy", "of", "the", "software", "is", "in", "any", "blue"], k=n))
    whole = licences.TEMPLATES[-6:]
    rows = [(label, 1, f"{noise(30)}\nCopyright 2020 Jo\n{text} {noise(9)}") for label, text in whole]
    rows += [(label, 1, text.replace(" any ", " some ").replace(",", " ,")) for label, text in whole]
    rows += [("mit", 2, f"{whole[0][1]} {noise(60_000)} {whole[0][1]}"), rows[0], ("", 0, noise(500)), ("", 0, "")]
    docs = spark.createDataFrame([(i, *r, "x") for i, r in enumerate(rows)], "doc_id long, label string, copies int, text string, spans string")
    for r, (label, copies, text) in zip(licences.licence_spans(docs).orderBy("id").collect(), rows):
        found = [s for s in r["spans"] if s["covered"] > 0.8 and s["end"] - s["start"] > 60]
        assert [s["label"] for s in found] == [label] * copies and r["n_words"] == len(re.findall("[0-9A-Za-z]+", text))


def test_licence_phrases_and_quoted_notices(spark):
    rows = ["The MIT-License and mit license; Apache\nLicense", "redistribution and use in source and binary forms, with or without modification, are permitted", "a general public", None]
    got = [tuple(r["spans"]) for r in licences.licence_spans(spark.createDataFrame(list(enumerate(rows)), "doc_id long, text string")).orderBy("id").collect()]
    assert sorted((s["label"], s["start"]) for s in got[0]) == [("apache", 6), ("mit", 1), ("mit", 4)]
    assert [(s["label"], s["phrase"]) for s in got[1]] == [("bsd", False)] and not got[2] and not got[3]


def test_url_parts_rules_and_odd_urls(spark):
    rows = [(1, "http://A.Example.NET/en/1?x"), (2, "https://b.net/"), (3, "https://b.net"), (4, None), (5, "no scheme"), (6, "x://example.com/de/#a"), (7, "http://sub.org/fr/a"), (8, "http://notnet/en/")]
    got = {r["id"]: r for r in urls.filter_urls(spark.createDataFrame(rows, "page_id long, url string")).collect()}
    assert [got[i]["rule"] for i in range(1, 9)] == ["example.net/en/", "net/", None, None, None, "example.com/de/", "org/fr/", None]
    assert (got[1]["host"], got[1]["path"], got[2]["verdict"], got[4]["host"], got[4]["verdict"]) == ("a.example.net", "/en/1", "block", "", "allow")


def test_url_scores_are_exact_for_many_contexts(spark):
    """Invented URLs with more different contexts than a table of fixed size would keep apart."""
    rng = random.Random(2)
    rows = [("".join(rng.choices("abcdefghijklmnopqrstuvwxyz0123456789/", k=30)), i % 3 % 2, i % 3 // 2) for i in range(10_000)]
    seen = {}
    parts = lambda t: ((k, [("\0" * 5 + t)[k + 5 - n : k + 5] for n in range(6)], t[k]) for k in range(len(t)))
    for t, yes, no in rows:
        for _, contexts, byte in parts(t):
            for n, c in enumerate(contexts):
                for key in ((n, c), (n, c, byte)):
                    old = seen.get(key, (0, 0))
                    seen[key] = (old[0] + no, old[1] + yes)
    got = {r["text"]: r["score"] for r in urls.score_urls(spark.createDataFrame(rows, "text string, yes long, no long")).collect()}
    for t, _, _ in rows[:300]:
        total = 0.0
        for _, contexts, byte in parts(t):
            chance = [1 / 256, 1 / 256]
            for n, c in enumerate(contexts):
                chance = [(seen[n, c, byte][m] + 2 * chance[m]) / (seen[n, c][m] + 2) for m in (0, 1)]
            total += np.log(chance[1] / chance[0])
        assert got[t] == pytest.approx(total / len(t), abs=1e-9)


def test_vectors_link_like_brute_force(spark):
    rng = np.random.default_rng(1)
    base = rng.standard_normal((20, 16))
    rows = [(i, (base[i % 20] + rng.standard_normal(16) * 0.03 * (i % 3)).tolist(), i % 2) for i in range(300)]
    rows += [(300, None, 1), (301, [0.0] * 16, 1), (302, [float("nan")] * 16, 1), (303, rows[0][1], None), (304, [], 0)]
    got = {r["id"]: r for r in embeddings.near_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).collect()}
    x = np.array([r[1] for r in rows[:300]])
    x /= np.sqrt((x**2).sum(1))[:, None]
    near = (x @ x.T >= 0.98) & (np.arange(300)[:, None] % 2 == np.arange(300) % 2)
    want = near.sum(1) - 1
    assert sum(got[i]["n_links"] for i in range(300)) >= 0.9 * want.sum() and all(got[i]["n_links"] <= want[i] for i in range(300))
    assert all(got[i]["n_links"] == 0 and got[i]["component_id"] == i for i in range(300, 305))


def test_leaked_and_altered_items_are_found(spark, texts):
    items = [texts[i] for i in (0, 5, 8)] + ["what does the tall heron eat in winter near the frozen lake it eats small fish", None, ""]
    item = items[3].split()
    altered = " ".join(item[:4] + ["grey"] + item[5:])
    rows = [(1, f"{texts[9]} {items[1]} {texts[11]}"), (2, f"so {altered} indeed"), (3, texts[12]), (4, None), (5, " ".join(item[:7]))]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame(list(enumerate(items)), "item_id long, text string"))
    assert {(r["id"], r["item_id"]) for r in found.collect()} == {(1, 1), (2, 3)}


def test_very_short_items_delete_nothing(spark):
    """Made-up items of one and two words beside a real question with its answer."""
    long = "which river runs past the old mill the answer is the grey river"
    docs = spark.createDataFrame([(1, "the mill stands by the river"), (2, f"so {long} indeed"), (3, None)], "doc_id long, text string")
    found = decontaminate.benchmark_leaks(docs, spark.createDataFrame([(1, "the"), (2, "the river"), (3, long)], "item_id long, text string"))
    assert [(r["id"], r["item_id"]) for r in found.collect()] == [(2, 3)]


def test_verbatim_items_of_a_large_benchmark_are_found(spark):
    """Made-up texts of words as unequally common as in a language; each holds one of 2,000 items word for word."""
    rng = np.random.default_rng(11)
    body = lambda n: " ".join(f"w{x}" for x in np.minimum(rng.zipf(1.3, n), 5000))
    items = [(i, body(int(rng.integers(15, 60)))) for i in range(2000)]
    rows = [(i, f"{body(int(rng.integers(20, 90)))} {item} {body(40)}") for i, item in items]
    found = decontaminate.benchmark_leaks(spark.createDataFrame(rows, "doc_id long, text string").repartition(8), spark.createDataFrame(items, "item_id long, text string"))
    assert {i for i, _ in items} <= {r["id"] for r in found.collect() if r["id"] == r["item_id"]}


@pytest.mark.parametrize("score, name, least", [(quality.score_quality, "quality", 0.95), (toxicity.score_toxicity, "toxic", 0.9)])
def test_held_out_accuracy(spark, score, name, least):
    docs, labels = (spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", f"{t}.parquet")) for t in ("documents", "labels"))
    found = score(docs, labels).where("held_out").join(labels.withColumnRenamed("doc_id", "id"), "id")
    rows = found.select("predicted", name).collect()
    assert len(rows) > 500 and sum(r[0] == r[1] for r in rows) / len(rows) >= least


def test_empty_tables_give_empty_results(spark, docs):
    none = docs.where("false")
    labels = spark.createDataFrame([], "doc_id long, quality int, toxic int")
    path = os.path.join(os.environ["TOKENIZER_DIR"], bpe.TOKENIZER_FILE)
    found = [substrings.remove_repeated_passages(none), lines.remove_repeated_lines(none), simhash.near_duplicates(none), bpe.encode_texts(none, path), licences.licence_spans(none),
             quality.score_quality(none, labels), toxicity.score_toxicity(none, labels), decontaminate.benchmark_leaks(none, spark.createDataFrame([(1, "a b c")], "item_id long, text string")),
             urls.filter_urls(spark.createDataFrame([], "page_id long, url string")), embeddings.near_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>, label int"))]
    assert [x.count() for x in found] == [0] * len(found)
