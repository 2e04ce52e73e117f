"""Spelling variants of small texts against a comparison of all pairs of words."""

import random
import re
from collections import Counter

import pytest

from seriesops.llm import spellings


def near(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def variants(texts):
    small = lambda text: re.sub("[A-Z]", lambda c: c[0].lower(), text)
    counts = Counter(w for t in texts for w in re.findall("[a-zÀ-ÿ]+", small(t or "")))
    counts = {w: n for w, n in counts.items() if n >= 3 and len(w) >= 5}
    beside = {w: [x for x in counts if near(w, x)] for w in counts}
    best = {w: min(x, key=lambda o: (-counts[o], o), default=None) for w, x in beside.items()}
    form = {w: b if b and counts[b] >= 2 * counts[w] else None for w, b in best.items()}

    def root(w):
        return root(form[w]) if form[w] else w

    return {w: (form[w], root(w), n, len(beside[w]), form[w] and counts[form[w]]) for w, n in counts.items()}


@pytest.fixture(scope="module")
def texts():
    """Invented words with a letter too many, too few or changed, in capitals and with accents, and odd texts."""
    rng = random.Random(6)
    words = ["".join(rng.choices("abcdeé", k=rng.randint(4, 9))) for _ in range(60)]
    for word in list(words):
        for _ in range(4):
            k, c = rng.randrange(len(word)), rng.choice("abÿ")
            word = rng.choice([word[:k] + word[k + 1 :], word[:k] + c + word[k:], word[:k] + c + word[k + 1 :]])
            words.append(word)
    weights = [1 / (1 + i % 60) for i in range(len(words))]
    rows = [rng.choice([" ", "-", "1", "\n"]).join(w.upper() if rng.random() < 0.1 else w for w in rng.choices(words, weights, k=80)) for _ in range(60)]
    return rows + [rows[0], rows[0], None, "", " \n", "y" * 9_000, "y" * 9_001 + " " + "y" * 9_000, ("y" * 9_000 + " ") * 3, ("y" * 9_001 + " ") * 7]


@pytest.mark.parametrize("block", [spellings.BLOCK, 40])
def test_variants_equal_comparison_of_all_pairs(spark, texts, monkeypatch, block):
    monkeypatch.setattr(spellings.neighbours, "__defaults__", (block,))
    docs = spark.createDataFrame([(i, t, "word", 5) for i, t in enumerate(texts)], "doc_id long, text string, word string, n long").repartition(4)
    got = {r["word"]: tuple(r)[1:] for r in spellings.spelling_variants(docs).collect()}
    want = variants(texts)
    assert got == want and sum(x[0] is not None for x in want.values()) > 30 and any(x[0] != x[1] for x in want.values() if x[0])


def test_no_texts_have_no_words(spark):
    assert spellings.spelling_variants(spark.createDataFrame([], "doc_id long, text string")).count() == 0
