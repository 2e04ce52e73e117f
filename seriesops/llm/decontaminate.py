"""Benchmark decontamination: find documents that hold a benchmark item, word for word or paraphrased.

Documents are read as overlapping passages, weighed by TF-IDF over the terms of the benchmark. A randomised singular
value decomposition of all passages gives a latent space in which terms that occur together are close. A passage
whose cosine with an item is high there is a candidate, and so is any place where an item's first words stand in a
row: among many other words a short item has a low cosine even if it is there word for word. A candidate counts if the longest common subsequence of words covers
enough of the item and the item's last words, its answer, are among them.

Each document is read where it lies: what tasks send on are sums with a row for each term, and the leaks found.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.words import ALPHANUMERIC, TextBlock, lower_latin, run_hashes, split_words, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ship_package

#: A passage is two neighbouring steps of this many words, so passages overlap by half.
STEP = 32
RANK, EXTRA = 256, 16
#: Share of documents from which a term counts as common, and terms of each item that stay even if common.
COMMON, KEPT_TERMS = 0.01, 8
COSINE, COVERED, ANSWER_WORDS, ANSWERED = 0.6, 0.7, 5, 0.6
#: Passages of items that one pass over the documents looks for. Many more than ``RANK`` blur each other in the latent
#: space, and even items that are there word for word are missed.
ASKED = 3 * RANK // 2
#: First words of an item that make a candidate of any place that has them in a row.
LEAD = 8
#: Words that an item needs. Fewer stand in ordinary texts by chance: a one-word item would be in every text with that word.
LEAST_WORDS = 8


def common_words(item: list[int], text: list[int]) -> int:
    """Length of the longest common subsequence; the bits of one number hold a row of the usual table."""
    places: dict[int, int] = {}
    for i, word in enumerate(item):
        places[word] = places.get(word, 0) | 1 << i
    row = full = (1 << len(item)) - 1
    for word in text:
        if match := row & places.get(word, 0):
            row = (row + match | row - match) & full
    return len(item) - row.bit_count()


class Passages:
    """A block's tokens that are benchmark terms, with the step of each, and sums over passages."""

    def __init__(self, block: TextBlock, terms: np.ndarray):
        words = block.hashes()
        at = np.minimum(np.searchsorted(terms, words), len(terms) - 1)
        self.words, token = words, np.flatnonzero(terms[at] == words)
        self.term = at[token]
        steps = -(-np.diff(block.first) // STEP) + 1  # an empty one at the end keeps documents apart
        self.first = np.append(0, np.cumsum(steps))
        self.row = np.searchsorted(block.first, token, side="right") - 1
        self.step = self.first[self.row] + (token - block.first[self.row]) // STEP

    def only(self, weights: np.ndarray) -> None:
        own = weights[self.term] > 0
        self.term, self.row, self.step = self.term[own], self.row[own], self.step[own]

    def vectors(self, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Numbers of all passages with a term (by their first step), and the sums of their terms' rows."""
        if not len(self.step):
            return self.step, np.zeros((0, table.shape[1]))
        new = np.flatnonzero(np.append(True, np.diff(self.step) != 0))
        step, sums = self.step[new], np.add.reduceat(table[self.term], new)
        passage = np.unique(np.concatenate([step, step[step > 0] - 1]))
        out = np.zeros((len(passage), table.shape[1]), table.dtype)
        out[np.searchsorted(passage, step)] += sums
        before = np.searchsorted(passage, step[step > 0] - 1)
        out[before] += sums[step > 0]
        return passage, out


def _sums(docs: DataFrame, width: int, run: Callable[[TextBlock], tuple[np.ndarray, np.ndarray]], n_terms: int) -> np.ndarray:
    """Sum over all documents of what ``run`` gives: terms, and a row of ``width`` numbers for each."""

    def task(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((n_terms, width))
        for batch in batches:
            for _, block in text_blocks(batch, "text", ALPHANUMERIC, lower=lower_latin):
                term, rows = run(block)
                total[term] += rows
        own = np.flatnonzero(total.any(1))
        yield pa.RecordBatch.from_arrays([pa.array(own), pa.array([r.tobytes() for r in total[own]], pa.binary())], ["term", "row"])

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for term, row in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                total[term] = total.get(term, 0) + np.frombuffer(row)
        yield pa.RecordBatch.from_arrays([pa.array(list(total), pa.int64()), pa.array([r.tobytes() for r in total.values()], pa.binary())], ["term", "row"])

    out = np.zeros((n_terms, width))
    partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    summed = docs.mapInArrow(task, "term long, row binary").repartition(partitions, "term").mapInArrow(add, "term long, row binary")
    for term, row in summed.collect():  # one row for each benchmark term
        out[term] = np.frombuffer(row)
    return out


def _document_counts(block: TextBlock, terms: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """In how many of a block's documents each term occurs. The last term counts the documents."""
    found = Passages(block, terms)
    both = np.unique(found.row * len(terms) + found.term)
    return np.arange(len(terms) + 1), np.append(np.bincount(both % len(terms), minlength=len(terms)), len(block.first) - 1)[:, None]


def _sketched(block: TextBlock, terms: np.ndarray, weights: np.ndarray, sketch: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Rows of A'(AS) for the block's passages A and the sketch S."""
    found = Passages(block, terms)
    found.only(weights)
    if not len(found.term):
        return np.zeros(0, np.int64), np.zeros((0, sketch.shape[1]))
    passage, values = found.vectors((weights[:, None] * sketch).astype(np.float32))
    here, before = np.searchsorted(passage, found.step), np.searchsorted(passage, found.step - 1)
    # A term counts in the passage that begins with its step and in the one before.
    order = np.argsort(found.term, kind="stable")
    new = np.flatnonzero(np.append(True, np.diff(found.term[order]) != 0))
    rows = values[here[order]] + np.where((found.step[order] > 0)[:, None], values[before[order]], 0)
    term = found.term[order][new]
    return term, weights[term, None] * np.add.reduceat(rows, new)


def latent_space(sums: np.ndarray, sketch: np.ndarray, rank: int) -> np.ndarray:
    """The leading right singular vectors of A from A'(AS), by the one-pass Nystroem formula."""
    shift = 1e-9 * np.linalg.norm(sums) + 1e-12
    moved = sums + shift * sketch
    values, vectors = np.linalg.eigh((sketch.T @ moved + moved.T @ sketch) / 2)
    own = values > 1e-10 * values.max()
    left, _, _ = np.linalg.svd(moved @ (vectors[:, own] / np.sqrt(values[own])), full_matrices=False)
    return left[:, :rank]


def _words(items: list[tuple[int, str]]) -> TextBlock:
    texts = [np.frombuffer(t.encode(), np.uint8) for _, t in items]
    return split_words(lower_latin(np.concatenate(texts)), np.append(0, np.cumsum([len(t) for t in texts])), ALPHANUMERIC)


def passes(items: list[tuple[int, str]]) -> list[list[tuple[int, str]]]:
    """The items in groups of about ``ASKED`` passages."""
    if not items:
        return []
    group = np.cumsum(-(-np.diff(_words(items).first) // STEP)) // (ASKED + 1)
    edges = [0, *(np.flatnonzero(np.diff(group)) + 1).tolist(), len(items)]
    return [items[a:b] for a, b in zip(edges, edges[1:])]


def _leads(own: TextBlock) -> dict[int, tuple[np.ndarray, np.ndarray]]:
    """For each number of first words, the sorted hashes of these runs and their items."""
    words, width = own.hashes(), np.minimum(LEAD, np.diff(own.first))
    found = {}
    for n in np.unique(width).tolist():
        item = np.flatnonzero(width == n)
        runs = run_hashes(words, own.first[item], own.first[item] + n)
        order = np.argsort(runs, kind="stable")
        found[n] = runs[order], item[order]
    return found


def _led(block: TextBlock, words: np.ndarray, leads: dict[int, tuple[np.ndarray, np.ndarray]]) -> Iterator[tuple[int, int, int]]:
    """Row, word within it and item of every place where an item's first words stand."""
    for n, (runs, items) in leads.items():
        start = np.arange(max(0, len(words) - n + 1))
        here = run_hashes(words, start, start + n)
        at = np.searchsorted(runs, here)
        for word in np.flatnonzero(runs[np.minimum(at, len(runs) - 1)] == here).tolist():
            row = int(np.searchsorted(block.first, word, side="right")) - 1
            if word + n <= block.first[row + 1]:
                for item in items[at[word] : np.searchsorted(runs, here[word], side="right")].tolist():
                    yield row, word - int(block.first[row]), item


def _leaks(docs: DataFrame, items: list[tuple[int, str]]) -> DataFrame:
    own = _words(items)
    item_words = [own.hashes()[a:b].tolist() for a, b in zip(own.first, own.first[1:])]
    terms = np.unique(own.hashes())
    counts = _sums(docs, 1, lambda b: _document_counts(b, terms), len(terms) + 1)[:, 0]
    seen, n_docs = counts[:-1], counts[-1]
    weights = np.log((n_docs + 2) / (seen + 1))
    rare = seen <= max(20, COMMON * n_docs)
    term = np.searchsorted(terms, own.hashes())
    for a, b in zip(own.first, own.first[1:]):
        mine = np.unique(term[a:b])
        rare[mine[np.argsort(seen[mine], kind="stable")][:KEPT_TERMS]] = True
    weights = np.where(rare, weights, 0.0)

    queries = Passages(own, terms)
    queries.only(weights)
    sketch = np.random.default_rng(7).standard_normal((len(terms), min(RANK + EXTRA, len(terms))))
    sums = _sums(docs, sketch.shape[1], lambda b: _sketched(b, terms, weights, sketch), len(terms))
    # The items count as passages too, with as much weight in all as the documents have.
    at, rows = _sketched(own, terms, weights, sketch)
    sums[at] += rows * max(1.0, np.linalg.norm(sums) / max(np.linalg.norm(rows), 1e-12))
    space = (weights[:, None] * latent_space(sums, sketch, RANK)).astype(np.float32)
    passage, query = queries.vectors(space)
    asked = np.searchsorted(queries.first, passage, side="right") - 1
    query /= np.maximum(np.linalg.norm(query, axis=1, keepdims=True), 1e-12)
    ids, leads = [i for i, _ in items], _leads(own)

    def covered_share(block: TextBlock, words: np.ndarray, row: int, start: int, item: list[int]) -> float | None:
        """Share of the item's words around the passage from word ``start``, if it is a leak."""
        first, start = int(block.first[row]), max(0, start - len(item))
        region = words[first + start : min(first + start + 2 * (STEP + len(item)), int(block.first[row + 1]))].tolist()
        there = set(region)
        if sum(w in there for w in item) < COVERED * len(item):
            return None  # a subsequence can't be longer
        covered = common_words(item, region) / len(item)
        answer = item[-ANSWER_WORDS:]
        return covered if covered >= COVERED and common_words(answer, region) >= ANSWERED * len(answer) else None

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            out = []
            for rows, block in text_blocks(batch, "text", ALPHANUMERIC, lower=lower_latin):
                found = Passages(block, terms)
                found.only(weights)
                at, values = found.vectors(space)
                values /= np.maximum(np.linalg.norm(values, axis=1, keepdims=True), 1e-12)
                for begin in range(0, len(at), 4096):
                    near = values[begin : begin + 4096] @ query.T
                    for p, q in zip(*(x.tolist() for x in np.nonzero(near >= COSINE))):
                        row = int(np.searchsorted(found.first, at[begin + p], side="right")) - 1
                        covered = covered_share(block, found.words, row, int(at[begin + p] - found.first[row]) * STEP, item_words[asked[q]])
                        if covered is not None:
                            out.append((rows.column(0)[row].as_py(), ids[asked[q]], float(near[p, q]), covered))
                for row, word, item in _led(block, found.words, leads):
                    covered = covered_share(block, found.words, row, word, item_words[item])
                    if covered is not None:
                        step = found.first[row] + word // STEP
                        near = values[(at >= step - 1) & (at <= step + 1)] @ query[asked == item].T
                        out.append((rows.column(0)[row].as_py(), ids[item], float(near.max(initial=0)), covered))
            yield pa.RecordBatch.from_arrays([pa.array(x, t) for x, t in zip(zip(*out) if out else [[]] * 4, (pa.int64(), pa.int64(), pa.float64(), pa.float64()))], ["id", "item_id", "cosine", "covered"])

    return docs.mapInArrow(search, "id long, item_id long, cosine double, covered double")


def benchmark_leaks(docs: DataFrame, benchmark: DataFrame, id_col: str = "doc_id", text_col: str = "text", item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """``id``, ``item_id``, ``cosine`` and ``covered`` (share of the item's words) of every leak, once for each pair.

    Null and empty texts hold nothing. Items of fewer than ``LEAST_WORDS`` words are not searched for, as they stand in
    ordinary texts by chance; join short questions with their answers. The benchmark is read by the driver,
    as benchmarks are written by hand, and searched for in as many passes as its length takes.
    """
    spark = docs.sparkSession
    ship_package(spark)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    asked = benchmark.select(F.col(item_col).cast("long").alias("item"), F.col(item_text_col).alias("text")).where(F.col("text").rlike("[0-9A-Za-z\\x{80}-\\x{10FFFF}]"))
    items = [tuple(r) for r in asked.distinct().orderBy("item", "text").collect()]
    if items:
        items = [x for x, n in zip(items, np.diff(_words(items).first).tolist()) if n >= LEAST_WORDS]
    found = spark.createDataFrame([], "id long, item_id long, cosine double, covered double")
    for group in passes(items):
        found = found.unionAll(_leaks(texts, group))
    return found.groupBy("id", "item_id").agg(F.max("cosine").alias("cosine"), F.max("covered").alias("covered"))


def corpus_leaks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Documents that would give benchmark items away, with the items."""
    found = benchmark_leaks(table(spark, data_dir, "documents"), table(spark, data_dir, "benchmark"))
    return found.select(F.col("id").alias("doc_id"), "item_id", "cosine", "covered")


def drop_leaks(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that hold no benchmark item."""
    leaks = benchmark_leaks(docs, table(spark, data_dir, "benchmark")).select(F.col("id").alias("doc_id")).distinct()
    return docs.join(leaks, "doc_id", "left_anti")
