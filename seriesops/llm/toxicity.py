"""Toxicity classifier: a support vector machine over a string kernel that sees through altered insults.

Two words are alike if they share runs of letters in the same order, gaps allowed: the kernel counts common
subsequences of three letters and discounts each letter skipped. So ``id-iot``, ``i d i o t`` and ``idxiot`` stay
close to ``idiot``, and so do inflected forms. The kernel to a set of landmark words gives each word its Nystroem
features; the machine is linear in them. As the kernel is a sum over letter triples, the trained machine folds into
one weight for each triple, whatever the number of landmarks.

A sentence is as toxic as its most toxic word, and a text as its most toxic sentence.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.labelled import held_out, training_texts
from seriesops.llm.words import SPACED, TextBlock, run_hashes, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir, ship_package

#: Letters from the first to the last of a triple at most, and what each skipped letter leaves of its weight.
SPAN, DECAY = 6, 0.6
#: Words that the machine learns from at most, for either class, and landmarks.
EXAMPLES, LANDMARKS = 6_000, 300
ROUNDS = 3
THRESHOLD = 0.5

_SIZE = 32
#: Letters a-z are 1 to 26; letters beyond ASCII share the codes from 27; all else is 0 and is skipped.
_LETTER = np.array([b - 96 if 97 <= b <= 122 else b - 64 if 65 <= b <= 90 else 27 + (b & 31) % 5 if 128 <= b < 192 else 0 for b in range(256)], np.int64)
_STEPS = [(a, b, DECAY ** (b - 2)) for b in range(2, SPAN) for a in range(1, b)]


def letters(block: TextBlock) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Letter codes of a block, where each unit of text begins in them (and the last ends), and each unit's row.

    A unit is a word, or several words of one character each that follow each other.
    """
    single = block.ends - block.starts == 1
    joined = np.zeros(len(single), bool)
    joined[1:] = single[1:] & single[:-1]
    joined[block.first[:-1][block.first[:-1] < len(single)]] = False
    first = np.flatnonzero(~joined)
    codes = _LETTER[block.data]
    before = np.append(0, np.cumsum(codes > 0))
    begin = np.append(before[block.starts[first]], before[-1])
    return codes[codes > 0], begin, np.searchsorted(block.first, first, side="right") - 1


def triples(codes: np.ndarray, begin: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, float]]:
    """For each way to skip letters: triple numbers, the unit of each, and their weight."""
    unit = np.repeat(np.arange(len(begin) - 1), np.diff(begin))
    for a, b, weight in _STEPS:
        n = max(0, len(codes) - b)
        whole = np.flatnonzero(unit[:n] == unit[b:])
        yield (codes[whole] * _SIZE + codes[whole + a]) * _SIZE + codes[whole + b], unit[whole], weight


def unit_scores(codes: np.ndarray, begin: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """The machine's value for each unit: its triples' weights, scaled to a unit of length one."""
    total, norm = np.zeros(len(begin) - 1), np.full(len(begin) - 1, 1e-9)
    for triple, unit, weight in triples(codes, begin):
        total += weight * np.bincount(unit, weights[triple], len(total))
        norm += weight**2 * np.bincount(unit, minlength=len(total))
    return np.where(norm > 1e-6, total / np.sqrt(norm), 0.0)


def _matrix(words: list[str]) -> np.ndarray:
    """One scaled row of triple counts for each word."""
    raw = [_LETTER[np.frombuffer(w.encode(), np.uint8)] for w in words]
    raw = [c[c > 0] for c in raw]
    out = np.zeros((len(words), _SIZE**3), np.float32)
    norm = np.full(len(words), 1e-9)
    for triple, unit, weight in triples(np.concatenate(raw), np.append(0, np.cumsum([len(c) for c in raw]))):
        np.add.at(out, (unit, triple), weight)
        norm += weight**2 * np.bincount(unit, minlength=len(words))
    return out / np.sqrt(norm)[:, None].astype(np.float32)


def fit_machine(toxic: dict[str, int], clean: dict[str, int]) -> tuple[np.ndarray, float]:
    """Weights of letter triples and the intercept, from example words of both classes with their numbers of texts.

    The commonest words of either class are the landmarks.
    """
    few = [sorted(words, key=lambda w: (-words[w], w))[: LANDMARKS // 2] for words in (toxic, clean)]
    marks = _matrix([*few[0], *few[1]])
    values, vectors = np.linalg.eigh((marks @ marks.T).astype(np.float64))
    own = values > 1e-4 * values.max()
    root = vectors[:, own] / np.sqrt(values[own])
    words = [*toxic, *clean]
    x = np.concatenate([(_matrix(words[at : at + 500]) @ marks.T) @ root for at in range(0, len(words), 500)])
    x, y = np.column_stack([x, np.ones(len(x))]), np.repeat([1.0, -1.0], [len(toxic), len(clean)])
    share = np.concatenate([np.array(list(n.values())) / (2 * sum(n.values())) for n in (toxic, clean)])
    ridge, w, ahead, moment = 1e-3, np.zeros(x.shape[1]), np.zeros(x.shape[1]), 1.0
    rate = 1 / (2 * np.linalg.norm(x * np.sqrt(share)[:, None], 2) ** 2 + ridge)
    for _ in range(500):  # squared hinge loss by accelerated gradient steps
        short = np.maximum(0, 1 - y * (x @ ahead))
        new = ahead + rate * (2 * x.T @ (share * y * short) - ridge * ahead)
        after = (1 + np.sqrt(1 + 4 * moment**2)) / 2
        ahead, w, moment = new + (moment - 1) / after * (new - w), new, after
    return marks.T.astype(np.float64) @ (root @ w[:-1]), float(w[-1])


def _strongest(texts: DataFrame, weights: np.ndarray) -> DataFrame:
    """``value`` and ``word`` of the highest-scored unit of each text; other columns stay."""
    ship_package(texts.sparkSession)
    others, kinds = [c for c in texts.columns if c != "text"], dict(texts.dtypes)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for rows, block in text_blocks(batch, "text", SPACED):
                codes, begin, row = letters(block)
                value, word = np.full(rows.num_rows, -10.0), [""] * rows.num_rows
                if len(row):
                    # Each different unit is scored once.
                    _, first, inverse = np.unique(run_hashes(codes.astype(np.uint64), begin[:-1], begin[1:]), return_index=True, return_inverse=True)
                    size = np.diff(begin)[first]
                    ends = np.append(0, np.cumsum(size))
                    at = np.repeat(begin[first] - ends[:-1], size) + np.arange(ends[-1])
                    scores = unit_scores(codes[at], ends, weights)[inverse]
                    order = np.lexsort((scores, row))
                    best = order[np.flatnonzero(np.append(np.diff(row[order]) != 0, True))]
                    value[row[best]] = scores[best]
                    for r, i in zip(row[best].tolist(), best.tolist()):
                        word[r] = "".join(chr(c + 96) if c < 27 else "àáâãä"[c - 27] for c in codes[begin[i] : begin[i + 1]].tolist())
                yield pa.RecordBatch.from_arrays([*(rows.column(c) for c in others), pa.array(value), pa.array(word)], [*others, "value", "word"])

    return texts.mapInArrow(run, ", ".join([f"`{c}` {kinds[c]}" for c in others] + ["value double", "word string"]))


def _first_weights(texts: DataFrame) -> np.ndarray:
    """How much oftener each triple of neighbouring letters stands in toxic texts than in clean ones, as log odds."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        seen = np.zeros((2, _SIZE**3 + 1), np.int64)  # the last cell counts texts
        for batch in batches:
            for rows, block in text_blocks(batch, "text", SPACED):
                label = (rows.column("label").to_numpy() == 1).astype(np.int64)
                seen[:, -1] += np.bincount(label, minlength=2)
                codes, begin, row = letters(block)
                triple, unit, _ = next(triples(codes, begin))
                both = np.unique(row[unit] * _SIZE**3 + triple)
                np.add.at(seen, (label[both // _SIZE**3], both % _SIZE**3), 1)
        cell = np.flatnonzero(seen)
        yield pa.RecordBatch.from_arrays([pa.array(cell), pa.array(seen.ravel()[cell])], ["cell", "n"])

    sums = np.zeros(2 * (_SIZE**3 + 1))
    found = texts.mapInArrow(count, "cell long, n long").groupBy("cell").agg(F.sum("n").alias("n")).toPandas()
    sums[found["cell"].to_numpy(np.int64)] = found["n"].to_numpy(float)
    clean, toxic = sums.reshape(2, -1)
    return np.maximum(0, np.log((toxic[:-1] + 1) / (toxic[-1] + 2)) - np.log((clean[:-1] + 1) / (clean[-1] + 2)))


def _curve(value: np.ndarray, toxic: np.ndarray) -> tuple[float, float]:
    """Slope and intercept of the logistic curve from a text's value to its probability."""
    x = np.column_stack([value, np.ones(len(value))])
    sign, at = 2 * toxic - 1, np.zeros(2)
    loss = lambda w: np.logaddexp(0, -sign * (x @ w)).sum() + 5e-3 * (w @ w)
    for _ in range(60):  # Newton's method, halving steps that overshoot
        chance = 1 / (1 + np.exp(-np.clip(x @ at, -30, 30)))
        bend = (x * (chance * (1 - chance))[:, None]).T @ x + 1e-2 * np.eye(2)
        step = np.linalg.solve(bend, x.T @ (toxic - chance) - 1e-2 * at)
        while loss(at + step) > loss(at) and np.abs(step).max() > 1e-9:
            step = step / 2
        at = at + step
    return float(at[0]), float(at[1])


def fit_toxicity(texts: DataFrame) -> tuple[np.ndarray, float, float]:
    """Weights of letter triples, and slope and intercept from a text's value to its log odds.

    ``texts`` has columns ``text`` and ``label`` (1 is toxic), few enough that one word of each fits the driver.
    Labels belong to texts, not to words. So in each round every text names its strongest word under the machine so
    far; those of toxic texts are the toxic examples, and those of clean texts join the clean ones.
    """
    ensure_checkpoint_dir(texts.sparkSession)
    ship_package(texts.sparkSession)
    texts = texts.checkpoint()
    weights, clean = _first_weights(texts), {}
    for _ in range(ROUNDS):
        found = _strongest(texts, weights).toPandas()
        found = found[found["word"].str.len() >= 3].groupby(["label", "word"], as_index=False).agg(n=("value", "size"), value=("value", "max"))
        found = found.sort_values(["n", "value", "word"], ascending=False)
        toxic, new = ({w: int(n) for w, n in found.loc[own, ["word", "n"]].to_numpy()[:EXAMPLES]} for own in (found["label"] == 1, found["label"] != 1))
        clean |= new
        if not toxic or not clean:
            return np.zeros(_SIZE**3), 1.0, 5.0 if toxic else -5.0
        weights, _ = fit_machine(toxic, clean)
    found = _strongest(texts, weights).toPandas()
    return (weights, *_curve(found["value"].to_numpy(float), (found["label"].to_numpy() == 1).astype(float)))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic") -> DataFrame:
    """``id``, ``held_out``, ``score`` (0 to 1), ``predicted`` and ``word``, the strongest word, of every whole text.

    The machine is fitted on a bounded sample of labelled texts outside the held-out fold and sees nothing but the
    text. Null and empty texts score as texts without any suspicious word. Every row gives a row.
    """
    weights, slope, intercept = fit_toxicity(training_texts(docs, labels, label_col, id_col, text_col))
    found = _strongest(docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), weights)
    score = 1 / (1 + F.exp(-(F.col("value") * slope + intercept)))
    return found.select("id", held_out("id").alias("held_out"), score.alias("score"), (score >= THRESHOLD).cast("int").alias("predicted"), "word")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Toxicity score of every document, with the word that decided it."""
    found = score_toxicity(table(spark, data_dir, "documents"), table(spark, data_dir, "labels"))
    return found.select(F.col("id").alias("doc_id"), "held_out", "score", "predicted", "word")


def drop_toxic(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that are not judged toxic."""
    toxic = score_toxicity(docs, table(spark, data_dir, "labels")).where("predicted = 1").select(F.col("id").alias("doc_id"))
    return docs.join(toxic, "doc_id", "left_anti")
