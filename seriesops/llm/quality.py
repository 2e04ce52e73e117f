"""Quality classifier: a sparse ensemble of readable rules over text statistics.

Small decision trees are grown over statistics of labelled texts. Each path from a root to a node is a conjunction
of comparisons, a candidate rule. A logistic model with a lasso penalty weighs the rules and drops most of them.
What is left is compiled into one Spark column over the statistics.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.labelled import held_out, training_texts
from seriesops.llm.words import SPACED, TextBlock, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ship_package

TREES, DEPTH, CUTS = 40, 3, 24
PENALTY = 2e-3
THRESHOLD = 0.3

_CLASSES = {
    "upper": bytes(range(65, 91)),
    "digit": b"0123456789",
    "stop": b".,;:?'\"()-",
    "shout": b"!",
    "bar": b"|<>{}[]\\/",
    "sign": b"#$%&*+=@^_`~",
    "line": b"\n",
}
STATISTICS = ["log_words", "word_length", "longest_word", "distinct", "words_a_line", *(f"{c}_share" for c in _CLASSES)]


def statistics(block: TextBlock) -> np.ndarray:
    """One row of ``STATISTICS`` for each text; texts without words have zeros."""
    n_words, n_bytes = np.diff(block.first), np.diff(block.offsets)
    some = np.maximum(n_words, 1)
    size = (block.ends - block.starts).astype(np.float64)
    total = np.append(0.0, np.cumsum(size))
    longest = np.zeros(len(n_words))
    full = np.flatnonzero(n_words)
    if len(full):
        longest[full] = np.maximum.reduceat(size, block.first[full])
    rows = block.rows()
    order = np.lexsort((block.hashes(), rows))
    pairs = np.stack([rows[order].astype(np.uint64), block.hashes()[order]])
    new = np.ones(len(rows), bool)
    new[1:] = (pairs[:, 1:] != pairs[:, :-1]).any(0)
    distinct = np.bincount(rows[order][new], minlength=len(n_words))
    counts = {}
    for name, members in _CLASSES.items():
        inside = np.zeros(256, np.int64)
        inside[np.frombuffer(members, np.uint8)] = 1
        sums = np.append(0, np.cumsum(inside[block.data]))
        counts[name] = sums[block.offsets[1:]] - sums[block.offsets[:-1]]
    found = [np.log1p(n_words), (total[block.first[1:]] - total[block.first[:-1]]) / some, longest, distinct / some, n_words / (counts["line"] + 1)]
    return np.stack([*found, *(c / np.maximum(n_bytes, 1) for c in counts.values())], axis=1)


def with_statistics(texts: DataFrame) -> DataFrame:
    """The rows of a DataFrame with a column ``text``, which its statistics replace."""
    ship_package(texts.sparkSession)
    others = [c for c in texts.columns if c != "text"]
    kinds = dict(texts.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch, "text", SPACED):
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), *map(pa.array, statistics(block).T)], [*others, *STATISTICS])

    return texts.mapInArrow(run, ", ".join([f"`{c}` {kinds[c]}" for c in others] + [f"{c} double" for c in STATISTICS]))


@dataclass(frozen=True)
class Rule:
    """A conjunction of (statistic, whether it is above, bound)."""

    parts: tuple[tuple[int, bool, float], ...]

    def holds(self, x: np.ndarray) -> np.ndarray:
        return np.logical_and.reduce([(x[:, i] > bound) == above for i, above, bound in self.parts])

    def column(self) -> Column:
        out = F.lit(True)
        for i, above, bound in self.parts:
            out = out & (F.col(STATISTICS[i]) > bound if above else F.col(STATISTICS[i]) <= bound)
        return out


def _grow(x: np.ndarray, y: np.ndarray, w: np.ndarray, parts: tuple, depth: int, rng: np.random.Generator) -> Iterator[Rule]:
    """Paths of one tree that splits by Gini impurity on a random half of the statistics at each node."""
    if parts:
        yield Rule(parts)
    if depth == 0 or len(y) < 20 or y.min() == y.max():
        return
    best = (np.inf, 0, 0.0)
    for i in rng.permutation(x.shape[1])[: (x.shape[1] + 1) // 2].tolist():
        for bound in np.unique(np.quantile(x[:, i], np.linspace(0.02, 0.98, CUTS))).tolist():
            above = x[:, i] > bound
            impurity = 0.0
            for side in (above, ~above):
                weight = w[side].sum()
                if weight:
                    share = (w[side] * y[side]).sum() / weight
                    impurity += weight * share * (1 - share)
            if above.any() and not above.all() and impurity < best[0]:
                best = (impurity, i, bound)
    if best[0] < np.inf:
        _, i, bound = best
        for above in (True, False):
            own = (x[:, i] > bound) == above
            yield from _grow(x[own], y[own], w[own], (*parts, (i, above, bound)), depth - 1, rng)


def _lasso(x: np.ndarray, y: np.ndarray, penalty: float, steps: int = 400) -> tuple[np.ndarray, float]:
    """Weights and intercept of a logistic model with an L1 penalty, by accelerated proximal gradient steps."""
    x = np.column_stack([x, np.ones(len(x))])
    rate = 4 * len(x) / np.linalg.norm(x, 2) ** 2
    w = ahead = np.zeros(x.shape[1])
    moment = 1.0
    for _ in range(steps):
        slope = x.T @ (1 / (1 + np.exp(-np.clip(x @ ahead, -30, 30))) - y) / len(x)
        new = ahead - rate * slope
        new[:-1] = np.sign(new[:-1]) * np.maximum(np.abs(new[:-1]) - rate * penalty, 0)
        after = (1 + np.sqrt(1 + 4 * moment**2)) / 2
        ahead, w, moment = new + (moment - 1) / after * (new - w), new, after
    return w[:-1], float(w[-1])


@dataclass
class RuleEnsemble:
    rules: list[tuple[Rule, float]]
    intercept: float

    def score(self) -> Column:
        """Probability of good quality as a column over the statistics."""
        total = F.lit(self.intercept)
        for rule, weight in self.rules:
            total = total + F.when(rule.column(), F.lit(weight)).otherwise(0.0)
        return 1 / (1 + F.exp(-total))


def fit_rules(x: np.ndarray, y: np.ndarray, penalty: float = PENALTY, seed: int = 7) -> RuleEnsemble:
    """Fit on the statistics of labelled texts. With labels of one kind only, every text scores alike."""
    if not len(y) or y.min() == y.max():
        return RuleEnsemble([], 0.0 if not len(y) else 4.0 * (2 * float(y[0]) - 1))
    rng = np.random.default_rng(seed)
    even = np.where(y == 1, 0.5 / y.sum(), 0.5 / (1 - y).sum())
    rules: dict[Rule, None] = {}
    for _ in range(TREES):
        own = rng.permutation(len(y))[: max(200, min(len(y) // 2, 4000))]
        rules.update(dict.fromkeys(_grow(x[own], y[own], even[own], (), DEPTH, rng)))
    found = list(rules)
    weights, intercept = _lasso(np.stack([r.holds(x) for r in found], 1).astype(float), y, penalty)
    return RuleEnsemble([(r, float(w)) for r, w in zip(found, weights) if abs(w) > 1e-6], intercept)


def score_quality(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "quality") -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1) and ``predicted`` of every whole text.

    Rules are fitted on a bounded sample of labelled texts outside the held-out fold and see nothing but the text.
    Null and empty texts are scored by the same rules over zeros; every row gives a row.
    """
    train = with_statistics(training_texts(docs, labels, label_col, id_col, text_col)).toPandas()
    train = train.sort_values(list(train.columns))  # the same rules whatever order tasks finish in
    model = fit_rules(train[STATISTICS].to_numpy(float), (train["label"].to_numpy(int) == 1).astype(float))
    scored = with_statistics(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))).select("id", model.score().alias("score"))
    return scored.select("id", held_out("id").alias("held_out"), "score", (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Quality score of every document, to drop markup debris, shouting and tables before training."""
    found = score_quality(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), "held_out", "score", "predicted")
