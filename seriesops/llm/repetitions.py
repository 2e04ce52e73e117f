"""Periodic run detection: stretches of a text in which the same few words come again and again.

The first phase of a suffix sorter by groups yields the longest Lyndon word from each place, directly and under both
orders of the words. Every run has such a word as its root, which is extended to both sides for as long as words agree
with those one period on.

A run makes some passage come twice within reach. Only stretches that such passages cover are sorted; most texts have none.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from seriesops.llm.words import SPACED, TextBlock, mixed, run_hashes, text_blocks
from seriesops.session import ship_package

#: Words of a run at least, and times that its period comes at least.
LENGTH, TIMES = 24, 3


def lyndon_lengths(codes: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place; codes are 0 to some number without gaps.

    Places start in one group for each code. From the highest group down, the places of a group are taken out, and the
    word of each is added to the nearest place before it that is still in. Places of one group that grew by the same
    number of words form a new group just above their old one.
    """
    n, k = len(codes), max(codes) + 1
    size, group = [1] * n, list(codes)
    before, after = [*range(-1, n - 1), -1], [*range(1, n + 1), -1]  # the last slot is for both ends
    members: list[list[int]] = [[] for _ in range(k)]
    for i, code in enumerate(codes):
        members[code].append(i)
    below, above = list(range(-1, k - 1)), list(range(1, k + 1))
    now = k - 1
    while now >= 0:
        grown: dict[int, int] = {}
        length = 0
        for i in members[now]:
            if group[i] == now:
                length, at, to = size[i], before[i], after[i]
                after[at], before[to] = to, at
                grown[at] = grown.get(at, 0) + 1
        grown.pop(-1, None)
        moved: dict[tuple[int, int], list[int]] = {}
        for i, times in grown.items():
            size[i] += times * length
            moved.setdefault((times, group[i]), []).append(i)
        for times, old in sorted(moved, reverse=True):  # more words stand higher
            new = len(members)
            members.append(moved[times, old])
            below.append(old)
            above.append(above[old])
            below[above[old]] = above[old] = new
            for i in members[new]:
                group[i] = new
        now = below[now]
    return size


def _agreeing(a: np.ndarray, b: np.ndarray) -> int:
    """How many values agree from the start."""
    at, step, most = 0, 16, min(len(a), len(b))
    while at < most:
        differ = a[at : min(at + step, most)] != b[at : min(at + step, most)]
        if differ.any():
            return at + int(differ.argmax())
        at, step = at + step, 2 * step
    return most


def periodic_runs(codes: np.ndarray, length: int = LENGTH, times: int = TIMES) -> list[tuple[int, int, int]]:
    """(start, length, period) of every longest stretch whose smallest period comes ``times`` (three or more)."""
    found, n = set(), len(codes)
    for order in (codes, codes.max(initial=0) - codes) if n else ():
        size = np.array(lyndon_lengths(order.tolist()))
        at = np.flatnonzero(np.arange(n) + 2 * size <= n)
        at = at[(codes[at] == codes[at + size[at]]) & (codes[at + size[at] - 1] == codes[at + 2 * size[at] - 1])]
        reached: dict[int, int] = {}
        for i, p in zip(at.tolist(), size[at].tolist()):
            if i + 2 * p <= reached.get(p, 0) or not np.array_equal(codes[i : i + p], codes[i + p : i + 2 * p]):
                continue
            start = i - _agreeing(codes[:i][::-1], codes[: i + p][::-1])
            reached[p] = end = i + p + _agreeing(codes[i:], codes[i + p :])
            if end - start >= max(length, times * p):
                found.add((start, end - start, p))
    return sorted(found, key=lambda x: (x[0], x[2]))


def _stretches(words: np.ndarray, part: np.ndarray, span: int) -> np.ndarray:
    """A number for each word that a passage of ``span`` words covers which its part has twice, the same throughout a
    stretch of such words; -1 for others. ``part`` numbers the part of each word in the same way."""
    out = np.full(len(words), -1)
    at = np.arange(max(0, len(words) - span + 1))
    at = at[(part[at] >= 0) & (part[at] == part[at + span - 1])]
    passages = run_hashes(words, at, at + span) ^ mixed(part[at].astype(np.uint64))
    order = np.sort(passages)
    twice = order[1:][order[1:] == order[:-1]]
    if len(twice):
        at = at[twice[np.minimum(np.searchsorted(twice, passages), len(twice) - 1)] == passages]
        edges = np.bincount(at, minlength=len(words) + 1) - np.bincount(at + span, minlength=len(words) + 1)
        inside = np.cumsum(edges[:-1]) > 0
        new = inside & np.append(True, ~inside[:-1] | (part[1:] != part[:-1]))
        out[inside] = np.cumsum(new)[inside]
    return out


def block_runs(block: TextBlock, length: int = LENGTH, times: int = TIMES) -> dict[int, list[tuple[int, int, int]]]:
    """The runs of each text of a block that has any, by its row."""
    words, row = block.hashes(), block.rows()
    # Words agree with those a period on for length - period words, and for (times - 1) periods.
    span = -(-length * (times - 1) // times)
    part = _stretches(words, _stretches(words, row, span), span)
    inside = np.flatnonzero(part >= 0)
    edges = np.flatnonzero(np.append(True, np.diff(part[inside]) != 0)).tolist() + [len(inside)] if len(inside) else []
    found: dict[int, list[tuple[int, int, int]]] = {}
    for a, b in zip(edges, edges[1:]):
        first = int(inside[a])
        codes = np.unique(words[first : first + b - a], return_inverse=True)[1]
        own = [(first - int(block.first[row[first]]) + start, size, period) for start, size, period in periodic_runs(codes, length, times)]
        if own:
            found.setdefault(int(row[first]), []).extend(own)
    return found


def without_repetitions(words: list[bytes], runs: list[tuple[int, int, int]]) -> list[bytes]:
    """The words that no run holds after its first period."""
    edges = np.zeros(len(words) + 1, np.int64)
    for start, length, period in runs:
        edges[start + period] += 1
        edges[start + length] -= 1
    return list(compress(words, (np.cumsum(edges[:-1]) == 0).tolist()))


def find_repetitions(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = LENGTH, times: int = TIMES) -> DataFrame:
    """``id``, ``n_words``, ``runs`` and ``text`` of every document.

    ``runs`` are all longest stretches of ``length`` words or more whose smallest period comes ``times`` (three or more) at least, as
    (start, length, period) in words from 0, sorted by start and period. ``text`` holds the words that stand in no run
    after its first period, joined by one space. Words stand between white space. Null, empty and blank texts have
    no words and no runs; every row gives a row, repeated ids too, and other columns are ignored. A text is searched in
    one task, in time that grows with its length.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch, "text", SPACED):
                found = block_runs(block, length, times)
                data, offsets = block.data.tobytes(), block.offsets.tolist()
                texts = [data[a:b].split() for a, b in zip(offsets, offsets[1:])]
                for i, own in found.items():
                    texts[i] = without_repetitions(texts[i], own)
                flat = np.array([x for i in sorted(found) for x in found[i]], np.int64).reshape(-1, 3)
                counts = np.zeros(rows.num_rows + 1, np.int32)
                for i, own in found.items():
                    counts[i + 1] = len(own)
                runs = pa.StructArray.from_arrays([pa.array(x) for x in flat.T.copy()], ["start", "length", "period"])
                yield pa.RecordBatch.from_arrays(
                    [
                        rows.column(0),
                        pa.array(np.diff(block.first)),
                        pa.ListArray.from_arrays(pa.array(np.cumsum(counts, dtype=np.int32)), runs),
                        pa.array([b" ".join(t) for t in texts], pa.binary()).cast(pa.string()),
                    ],
                    ["id", "n_words", "runs", "text"],
                )

    rows = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    return rows.mapInArrow(run, "id long, n_words long, runs array<struct<start: long, length: long, period: long>>, text string")


def strongest_run(runs: Column) -> Column:
    """The run whose period comes most often, compared exactly; of equal ones the first. Null if there is none."""
    more = lambda best, x: best.isNull() | (x["length"] * best["period"] > best["length"] * x["period"])
    return F.aggregate(runs, F.get(runs, F.lit(0)), lambda best, x: F.when(more(best, x), x).otherwise(best))


def repetition_report(docs: DataFrame) -> DataFrame:
    """Per document the number of its runs, the strongest one, and digests of all runs and of the text without
    repetitions, to find texts that loop and to compare clean-ups cheaply."""
    found = find_repetitions(docs).withColumn("best", strongest_run(F.col("runs")))
    lines = F.transform("runs", lambda x: F.concat_ws(",", x["start"], x["length"], x["period"]))
    return found.select(
        F.col("id").alias("doc_id"),
        F.size("runs").cast("long").alias("n_runs"),
        "best.start",
        "best.length",
        "best.period",
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(lines, lambda x: F.concat(x, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )
