"""Spelling variant grouping: words that differ in one letter, and the commoner form of each.

Letters of a word are counted, and products of blocks of such counts (Gram matrices) give the squared distance of every
pair of words in them. One letter more, less or changed moves the counts by at most two. Pairs within that distance are
then compared letter by letter.

Two words one letter apart share their first or their second half, so only words of neighbouring lengths that share a
half meet in a block. Halves that many words share are cut into blocks, and each pair of blocks is compared by itself.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from seriesops.session import ensure_checkpoint_dir, ship_package

#: Letters of a word and times that it occurs, at least.
LETTERS, TIMES = 5, 3
#: How many times as common another spelling must be to count as a word's form.
COMMONER = 2
#: Letters in a block of words.
BLOCK = 8_192
_CAPITALS, _SMALL = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def word_counts(docs: DataFrame, text_col: str = "text", letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """``word`` and ``n`` of all words of Western European letters in the texts that are long and common enough.

    Only A to Z are put in lower case.
    """
    long_runs = F.regexp_extract_all(text_col, F.lit(rf"[A-Za-zÀ-ÿ]{{{letters},}}"), F.lit(0))
    spelt = docs.select(F.explode(long_runs).alias("word")).groupBy("word").agg(F.count("*").alias("n"))
    return spelt.groupBy(F.translate("word", _CAPITALS, _SMALL).alias("word")).agg(F.sum("n").alias("n")).where(F.col("n") >= times)


def one_letter_apart(words: list[str], may_pair: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Pairs a < b of words (of letters up to U+00FF) that one inserted, deleted or changed letter turns into each other,
    of those that the square matrix ``may_pair`` allows."""
    n, lengths = len(words), np.fromiter(map(len, words), np.int64, len(words))
    width = int(lengths.max())
    left, right = (np.frombuffer("".join(pad(w, width, "\0") for w in words).encode("latin-1"), np.uint8).reshape(n, width) for pad in (str.ljust, str.rjust))
    counts = np.bincount((np.arange(n)[:, None] * 256 + left).ravel(), minlength=256 * n).reshape(n, 256)[:, 1:]
    counts = counts[:, counts.any(0)].astype(np.float32 if width < 4_000 else np.float64)  # products stay exact
    square = (counts**2).sum(1)
    a, b = np.nonzero(np.triu((square[:, None] + square - 2 * (counts @ counts.T) <= 2) & may_pair, 1))
    differ = left[a] != left[b]
    changed = (lengths[a] == lengths[b]) & (differ.sum(1) == 1)
    around = differ.argmax(1) + (right[a] != right[b])[:, ::-1].argmax(1)  # letters that agree on both sides
    moved = (np.abs(lengths[a] - lengths[b]) == 1) & (around >= np.minimum(lengths[a], lengths[b]))
    return a[changed | moved], b[changed | moved]


def near_words(rows: pa.Table) -> pa.Table:
    """For each word of some blocks with a near word in its block: how many it has, and the commonest."""
    words, n = rows.column("word").to_pylist(), rows.column("n").to_numpy()
    least, tail, unit, side = (rows.column(c).to_numpy(zero_copy_only=False) for c in ("least", "tail", "unit", "side"))
    longer = np.fromiter(map(len, words), np.int64, len(words)) > least
    # Two words of the longer length meet among words of that length.
    a, b = one_letter_apart(words, (unit[:, None] == unit) & (side[:, None] + side == 0) & ~(longer[:, None] & longer))
    # Words that share both halves count where they share the first.
    half = int(least[0]) // 2
    new = np.array([not tail[i] or words[i][:half] != words[j][:half] for i, j in zip(a.tolist(), b.tolist())], bool)
    a, b = np.concatenate([a[new], b[new]]), np.concatenate([b[new], a[new]])
    order = np.array(sorted(range(len(words)), key=lambda i: (-n[i], words[i])))
    best = np.full(len(words), len(words))
    np.minimum.at(best, a, np.argsort(order)[b])
    some = np.unique(a)
    found = order[best[some]]
    return pa.table({"word": rows.column("word").take(some), "near": np.bincount(a, minlength=len(words))[some], "other": rows.column("word").take(found), "other_n": n[found]})


def neighbours(counts: DataFrame, block: int = BLOCK) -> DataFrame:
    """``word``, ``n_near`` and ``best`` (negative ``n`` and ``other``, its commonest near word) of all words that have one.

    ``counts`` holds each word once, with its ``n``.
    """
    ship_package(counts.sparkSession)
    size, half = F.length("word"), F.floor(F.col("least") / 2).cast("int")
    filed = counts.withColumn("least", F.explode(F.array(size - 1, size))).withColumn("tail", F.explode(F.array(F.lit(False), F.lit(True))))
    keys = ["least", "tail", "half"]
    filed = filed.withColumn("half", F.when(F.col("tail"), F.right("word", F.col("least") - half)).otherwise(F.left("word", half)))
    groups = filed.groupBy(*keys).agg(F.count("*").alias("words"), F.sum(size).alias("letters")).where("words > 1")
    groups = groups.withColumn("blocks", F.least("words", F.ceil(F.col("letters") / block)).cast("int"))
    tasks = groups.groupBy("least").agg(F.ceil(F.sum(F.col("letters") * F.col("blocks")) / block).alias("tasks"))
    cut = filed.join(groups, keys).withColumn("own", F.pmod(F.xxhash64("word"), F.col("blocks")).cast("int"))
    cut = cut.withColumn("met", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).withColumn("unit", F.xxhash64(*keys, F.least("own", "met"), F.greatest("own", "met")))
    # One row for each length of a word: a corpus of n letters has at most the square root of 2 n different ones.
    dealt = cut.join(F.broadcast(tasks), "least").select("word", "n", "least", "tail", "unit", F.signum(F.col("own") - F.col("met")).cast("int").alias("side"), F.pmod("unit", "tasks").alias("task"))
    # Few bytes, much arithmetic: without a number of partitions, small shuffles end in a few tasks.
    dealt = dealt.repartition(int(counts.sparkSession.conf.get("spark.sql.shuffle.partitions")), "least", "task")
    found = dealt.groupBy("least", "task").applyInArrow(near_words, "word string, near long, other string, other_n long")
    return found.groupBy("word").agg(F.sum("near").alias("n_near"), F.min(F.struct((-F.col("other_n")).alias("n"), "other")).alias("best"))


def spelling_variants(docs: DataFrame, text_col: str = "text", letters: int = LETTERS, times: int = TIMES) -> DataFrame:
    """``word``, ``form``, ``root``, ``n``, ``n_near`` and ``form_n`` of every word of the texts that is long and common enough.

    Words are near if one inserted, deleted or changed letter turns one into the other; ``n_near`` counts them. A word's
    ``form`` is its commonest near word (of equally common ones the first by its letters), if that is at least
    ``COMMONER`` times as common, and null if not. ``root`` is where forms of forms end, the word itself if it has none.
    Null and empty texts have no words, repeated rows count each time, and other columns are ignored.
    """
    spark = docs.sparkSession
    ensure_checkpoint_dir(spark)
    counts = word_counts(docs, text_col, letters, times).checkpoint()
    formed = F.when(-F.col("best.n") >= COMMONER * F.col("n"), F.col("best.other"))
    words = counts.join(neighbours(counts), "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"), formed.alias("form"), F.when(formed.isNotNull(), -F.col("best.n")).alias("form_n")
    ).checkpoint()
    # Each step doubles how far a word sees along its forms, which at least double in number: a few steps reach all ends.
    ways = words.where("form is not null").select("word", F.col("form").alias("root"))
    while True:
        further = ways.select(F.col("word").alias("root"), F.col("root").alias("next"))
        ways = ways.join(further, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")).checkpoint()
        if ways.where("moved").isEmpty():
            break
    return words.join(ways, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
