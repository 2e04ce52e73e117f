"""Substring dedup: remove words of passages that an earlier document has too, word for word.

A window is a run of ``WINDOW`` consecutive words of one document. Neighbouring windows mostly share their
minimiser, the smallest hashed run of ``MINIMISER`` words within them. Such windows travel together as one packed
string (a super-k-mer) to the bucket of their minimiser, so a word is sent about three times instead of
``WINDOW`` times and equal windows always meet. There, sorting puts equal windows side by side.

Word pairs that are common rank behind rarer ones, so that a window's minimiser is one of its rarest pairs and
no bucket fills with the windows of a popular one. A sample of the texts tells which pairs are common. It decides
where windows meet, never which are found.

Only distinct strings of a task travel with their words, with the smallest document that holds them. What a
bucket finds is joined back to the places by the string's hash, a join whose popular keys Spark can split.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import compress

import numpy as np
import pyarrow as pa
import zstandard
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.words import SPACED, TextBlock, mixed, run_hashes, split_words, text_blocks
from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir, ship_package

WINDOW = 13
MINIMISER = 2
#: Windows in one packed string at most: their flags fit a long.
PACKED = 60
#: Text whose strings are packed together: more of it compresses better.
PACKED_BYTES = 24 << 20
#: Documents per bucket that are read to find common runs of ``MINIMISER`` words.
SAMPLED = 4
#: Common runs' hashes in order, and how common each is: 1 if its windows may fill an average bucket, 2 if they may fill two, 3 for four, ...
Common = tuple[np.ndarray, np.ndarray]
NONE_COMMON: Common = (np.zeros(0, np.uint64), np.zeros(0, np.uint64))
_NEVER = np.iinfo(np.int64).max


def _sliding_least(values: np.ndarray, width: int) -> np.ndarray:
    size = 1
    while 2 * size <= width:
        values, size = np.minimum(values[:-size], values[size:]), 2 * size
    return np.minimum(values[: len(values) - (width - size)], values[width - size :])


def _grams(words: np.ndarray, k: int) -> np.ndarray:
    """Hash of each run of k words."""
    n = len(words) - k + 1
    return mixed(sum(words[i : i + n] * np.uint64(2 * i + 3) for i in range(k)))


def _ranked(grams: np.ndarray, common: Common) -> np.ndarray:
    """Hashes that put common runs last: how common a run is takes the upper six bits."""
    ranks = grams >> np.uint64(6)
    known, degree = common
    if len(known):
        at = np.minimum(np.searchsorted(known, grams), len(known) - 1)
        ranks |= np.where(known[at] == grams, degree[at], np.uint64(0)) << np.uint64(58)
    return ranks


def common_runs(docs: DataFrame, text_col: str, window: int, buckets: int) -> Common:
    """The runs of ``MINIMISER`` words whose windows alone may fill an average bucket; there are fewer than ``window`` per bucket."""
    k = min(MINIMISER, window)
    ensure_checkpoint_dir(docs.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for _, block in text_blocks(batch, "text", SPACED):
                words = block.hashes()
                if len(words) >= k:
                    runs, n = np.unique(_grams(words, k), return_counts=True)
                    yield pa.RecordBatch.from_arrays([pa.array(runs.view(np.int64)), pa.array(n)], ["run", "n"])

    share = min(1.0, SAMPLED * buckets / max(1, docs.count()))
    texts = docs.select(F.col(text_col).alias("text")).sample(share, seed=1)
    counts = texts.mapInArrow(count, "run long, n long").groupBy("run").agg(F.sum("n").alias("n")).checkpoint()
    # A run lies in up to window - k + 1 windows, and can be the minimiser of them all.
    average = (counts.agg(F.sum("n")).first()[0] or 0) / buckets / (window - k + 1)
    found = counts.where(F.col("n") > max(1.0, average)).toPandas()
    runs = found["run"].to_numpy(np.int64).view(np.uint64)
    degree = np.minimum(63, 1 + np.log2(found["n"].to_numpy(np.float64) / max(1.0, average))).astype(np.uint64)
    order = np.argsort(runs)
    return runs[order], degree[order]


def packed_runs(block: TextBlock, words: np.ndarray, window: int, common: Common = NONE_COMMON) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """First window (as a word's index) of each packed string, its number of windows and its minimiser."""
    none = np.zeros(0, np.int64)
    if len(words) < window:
        return none, none, none.astype(np.uint64)
    k = min(MINIMISER, window)
    least = _sliding_least(_ranked(_grams(words, k), common), window - k + 1)
    last = np.repeat(block.first[1:], np.diff(block.first))[: len(least)]
    valid = np.flatnonzero(np.arange(len(least)) + window <= last)
    if not len(valid):
        return none, none, none.astype(np.uint64)
    least = least[valid]
    new = np.ones(len(valid), bool)
    new[1:] = (least[1:] != least[:-1]) | (valid[1:] != valid[:-1] + 1)
    at = np.flatnonzero(new)
    length = np.diff(np.append(at, len(valid)))
    # A text that repeats itself has the same minimiser again and again: cut such runs into pieces.
    pieces = -(-length // PACKED)
    done = PACKED * (np.arange(pieces.sum()) - np.repeat(np.cumsum(pieces) - pieces, pieces))
    at, length = np.repeat(at, pieces) + done, np.minimum(PACKED, np.repeat(length, pieces) - done)
    return valid[at], length, least[at]


def _runs(batches: Iterator[pa.RecordBatch], window: int, buckets: int, common: Common) -> Iterator[tuple]:
    """Of each block of texts: block, then first word, windows, bucket, hash and document of its packed strings."""
    for batch in batches:
        for rows, block in text_blocks(batch, "text", SPACED):
            words = block.hashes()
            start, length, least = packed_runs(block, words, window, common)
            if len(start):
                ids = rows.column(0).to_numpy(zero_copy_only=False)[np.searchsorted(block.first, start, side="right") - 1]
                whole = run_hashes(words, start, start + length + window - 1).view(np.int64)
                yield block, start, length, (least % np.uint64(buckets)).astype(np.int32), whole, ids


def _first_word(block: TextBlock, start: np.ndarray) -> np.ndarray:
    """Word indexes counted from the start of their own document."""
    return start - block.first[np.searchsorted(block.first, start, side="right") - 1]


def _send(batches: Iterator[pa.RecordBatch], window: int, buckets: int, common: Common) -> Iterator[pa.RecordBatch]:
    """For each bucket the distinct strings of each block, with the smallest document of each and whether it has others."""
    space = bytes(32 if b in b"\t\n\x0b\x0c\r" else b for b in range(256))
    press = zstandard.ZstdCompressor(level=6)
    held: list[tuple] = []
    size = 0

    def flush() -> pa.RecordBatch:
        bucket, ids, several = (np.concatenate(x) for x in list(zip(*held))[:3])
        strings = [x for one in held for x in one[3]]
        order = np.argsort(bucket, kind="stable")
        edges = np.flatnonzero(np.append(True, np.diff(bucket[order]) != 0)).tolist() + [len(order)]
        packed = []
        for a, b in zip(edges, edges[1:]):
            own = order[a:b]
            packed.append(press.compress(b"".join([np.int64(b - a).tobytes(), np.diff(ids[own], prepend=0).tobytes(), several[own].tobytes(), b"\n".join([strings[i] for i in own.tolist()])])))
        held.clear()
        return pa.RecordBatch.from_arrays([pa.array(bucket[order][edges[:-1]]), pa.array(packed, pa.binary())], ["bucket", "packed"])

    for block, start, length, bucket, whole, ids in _runs(batches, window, buckets, common):
        order = np.lexsort((ids, whole))
        first = np.flatnonzero(np.append(True, np.diff(whole[order]) != 0))
        several = (ids[order][first] != ids[order][np.append(first[1:], len(order)) - 1]).astype(np.uint8)
        own = order[first]
        by = np.argsort(own)
        own, several = own[by], several[by]
        text = block.data.tobytes().translate(space)
        strings = [text[a:b] for a, b in zip(block.starts[start[own]].tolist(), block.ends[start[own] + length[own] + window - 2].tolist())]
        held.append((bucket[own], ids[own], several, strings))
        size += len(text)
        if size >= PACKED_BYTES:
            yield flush()
            size = 0
    if held:
        yield flush()


def _places(batches: Iterator[pa.RecordBatch], window: int, buckets: int, common: Common) -> Iterator[pa.RecordBatch]:
    for block, start, _, bucket, whole, ids in _runs(batches, window, buckets, common):
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (bucket, whole, ids, _first_word(block, start).astype(np.int32))], ["bucket", "string", "id", "start"])


def repeated_windows(packed: list[bytes], window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hash of each distinct string with a window in two documents, its number of windows, and for every window the
    smallest document that has it (a huge number if no other has)."""
    found = []
    for one in packed:
        raw = zstandard.ZstdDecompressor().decompress(one)
        n = int(np.frombuffer(raw, np.int64, 1)[0])
        data = np.frombuffer(raw, np.uint8, offset=8 + 9 * n)
        block = split_words(data, np.concatenate([[0], np.flatnonzero(data == 10), [len(data)]]), SPACED)
        words, count = block.hashes(), np.diff(block.first)
        whole = run_hashes(words, block.first[:-1], block.first[1:]).view(np.int64)
        windows = count - window + 1
        at = np.repeat(block.first[:-1] - np.cumsum(windows) + windows, windows) + np.arange(windows.sum())
        found.append((whole, np.cumsum(np.frombuffer(raw, np.int64, n, 8)), np.frombuffer(raw, np.uint8, n, 8 + 8 * n), windows, run_hashes(words, at, at + window)))
    whole, ids, several, windows, hashes = map(np.concatenate, zip(*found))
    begin = np.cumsum(windows) - windows
    order = np.argsort(hashes, kind="stable")
    edge = np.flatnonzero(np.append(True, np.diff(hashes[order]) != 0))
    owner = np.repeat(ids, windows)[order]
    least = np.minimum.reduceat(owner, edge)
    shared = (np.maximum.reduceat(owner, edge) > least) | (np.maximum.reduceat(np.repeat(several, windows)[order], edge) > 0)
    earliest = np.empty(len(hashes), np.int64)
    earliest[order] = np.repeat(np.where(shared, least, _NEVER), np.diff(np.append(edge, len(order))))
    _, one = np.unique(whole, return_index=True)
    one = one[np.minimum.reduceat(earliest, begin)[one] < _NEVER]
    at = np.repeat(begin[one] - np.cumsum(windows[one]) + windows[one], windows[one]) + np.arange(windows[one].sum())
    return whole[one], windows[one], earliest[at]


def _count(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    """Take buckets one after another (they come sorted) and return their repeated strings."""

    def result(bucket: int, packed: list[bytes]) -> pa.RecordBatch:
        whole, windows, earliest = repeated_windows(packed, window)
        lists = pa.ListArray.from_arrays(pa.array(np.concatenate([[0], np.cumsum(windows)]).astype(np.int32)), pa.array(earliest))
        return pa.RecordBatch.from_arrays([pa.array(np.full(len(whole), bucket, np.int32)), pa.array(whole), lists], ["bucket", "string", "earliest"])

    now, packed = None, []
    for batch in batches:
        for bucket, one in zip(batch.column(0).to_pylist(), batch.column(1)):
            if bucket != now and packed:
                yield result(now, packed)
                packed = []
            now = bucket
            packed.append(one.as_py())
    if packed:
        yield result(now, packed)


def repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Where windows stand that a document with a smaller id has too.

    Returns one row for each document that has any: ``id`` and ``places``, an array of (start, windows), where bit
    i of the long ``windows`` says that the window from word start + i is repeated.
    """
    spark = docs.sparkSession
    ship_package(spark)
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    buckets = 4 * partitions
    common = common_runs(docs, text_col, window, buckets)
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).where("id is not null and text is not null")
    sent = texts.mapInArrow(lambda x: _send(x, window, buckets, common), "bucket int, packed binary")
    repeated = sent.repartition(partitions, "bucket").sortWithinPartitions("bucket").mapInArrow(lambda x: _count(x, window), "bucket int, string long, earliest array<long>")
    places = texts.mapInArrow(lambda x: _places(x, window, buckets, common), "bucket int, string long, id long, start int")
    flags = F.expr("aggregate(transform(earliest, (x, i) -> if(x < id, shiftleft(1L, i), 0L)), 0L, (a, b) -> a | b)")
    return (
        places.join(repeated, ["bucket", "string"])
        .select("id", "start", flags.alias("windows"))
        .where("windows != 0")
        .groupBy("id")
        .agg(F.collect_list(F.struct("start", "windows")).alias("places"))
    )


def without_windows(text: bytes, start: np.ndarray, windows: np.ndarray, window: int) -> tuple[int, int, bytes]:
    """Number of words, number of words that the given windows cover, and the other words joined by a space."""
    words = text.split()
    if not len(start):
        return len(words), 0, b" ".join(words)
    place, bit = np.nonzero(np.unpackbits(windows.astype(np.int64).view(np.uint8).reshape(-1, 8), axis=1, bitorder="little"))
    edges = np.zeros(len(words) + 1, np.int64)
    np.add.at(edges, start[place] + bit, 1)
    np.add.at(edges, start[place] + bit + window, -1)
    kept = np.cumsum(edges[:-1]) == 0
    return len(words), int(len(words) - kept.sum()), b" ".join(compress(words, kept.tolist()))


def _press(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Texts packed for the way to their repeated windows, the only time that whole texts are shuffled."""
    press = zstandard.ZstdCompressor(level=6)
    for batch in batches:
        texts = [press.compress(x.as_buffer()) if x.is_valid else None for x in batch.column(1)]
        yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(texts, pa.binary())], ["id", "text"])


def _remove(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        places = batch.column(2)
        ends = places.offsets.to_numpy() - places.offsets[0].as_py()
        start, windows = (x.to_numpy(zero_copy_only=False) for x in places.flatten().flatten())
        for at in range(0, batch.num_rows, 500):
            rows = range(at, min(at + 500, batch.num_rows))
            texts = [zstandard.ZstdDecompressor().decompress(x.as_py()) if x.is_valid else b"" for x in batch.column(1).slice(at, len(rows))]
            found = [without_windows(t, start[ends[i] : ends[i + 1]], windows[ends[i] : ends[i + 1]], window) for t, i in zip(texts, rows)]
            n_words, n_removed, kept = zip(*found)
            yield pa.RecordBatch.from_arrays([batch.column(0).slice(at, len(rows)), pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64()), pa.array(kept, pa.binary()).cast(pa.string())], ["id", "n_words", "n_removed", "text"])


def remove_repeated_passages(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", window: int = WINDOW) -> DataFrame:
    """Every document without the words that an earlier document has in the same run of ``window`` words.

    Words stand between white space. Earlier means a smaller id; windows are judged on the input, not on what is
    left of it. Returns ``id``, ``n_words``, ``n_removed`` and ``text``, the kept words joined by one space.
    Null and empty texts have no words; a row without an id is returned unchanged and counts for no other. Rows
    that repeat an id must repeat its text and get the same result. An empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    found = repeated_passages(docs, id_col, text_col, window).withColumnRenamed("id", "found_id")
    texts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(_press, "id long, text binary")
    joined = texts.join(found, F.col("id") == F.col("found_id"), "left")
    none = F.expr("cast(array() as array<struct<start: int, windows: bigint>>)")
    return joined.select("id", "text", F.coalesce("places", none).alias("places")).mapInArrow(
        lambda x: _remove(x, window), "id long, n_words long, n_removed long, text string"
    )


def corpus_without_repeats(spark: SparkSession, data_dir: str) -> DataFrame:
    """Digest of every document after repeated passages have been removed, to audit or compare runs cheaply."""
    kept = remove_repeated_passages(table(spark, data_dir, "documents"))
    return kept.select(F.col("id").alias("doc_id"), "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256"))
