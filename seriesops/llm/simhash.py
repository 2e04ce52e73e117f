"""SimHash near-duplicates: documents whose 64-bit fingerprints differ in few bits, found exactly.

A fingerprint's bits are the majority bits of the 64-bit hashes of the document's word shingles.
Fingerprints are searched with a vantage-point tree that lives in Spark's shuffle: the bits are cut into
parts, and of two fingerprints within ``max_bits`` at least one part differs by ``max_bits // parts`` bits at
most. For each part the tree splits fingerprints by their Hamming distance to one vantage point per level, so
that a path of distances names a shard. By the triangle inequality a near fingerprint's distances differ by no
more than the bits that differ, so a fingerprint visits only the shards around its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import product

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.llm.components import connected_components
from seriesops.llm.words import LOWER, mixed
from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir, ship_package

SHINGLE_WORDS = 4
MAX_BITS = 4
PARTS = 3


def fingerprint(text: bytes, shingle_words: int = SHINGLE_WORDS) -> int:
    """The fingerprint of one text, with A-Z in lower case already; no words give zero."""
    import xxhash

    words = text.split()
    if not words:
        return 0
    if len(words) <= shingle_words:
        return xxhash.xxh64_intdigest(b" ".join(words), 42)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1)
    line, starts = b" ".join(words), np.concatenate([[0], ends[:-shingle_words]])
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter((digest(line[a:b], 42) for a, b in zip(starts.tolist(), (ends[shingle_words - 1 :] - 1).tolist())), np.uint64, len(starts))
    ones = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 1 << 16):
        ones += np.unpackbits(hashes[at : at + (1 << 16)].view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view(np.uint64)[0])


def fingerprints(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """``id`` and ``fingerprint`` (long, the 64 bits as a signed number) of every whole text."""
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lower = LOWER.tobytes()
        for batch in batches:
            found = np.fromiter((fingerprint((x.as_buffer().to_pybytes() if x.is_valid else b"").translate(lower), shingle_words) for x in batch.column(1)), np.uint64, batch.num_rows)
            yield pa.RecordBatch.from_arrays([batch.column(0), pa.array(found.view(np.int64))], ["id", "fingerprint"])

    return docs.select(F.col(id_col).cast("long"), text_col).mapInArrow(run, "id long, fingerprint long")


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def _vantage_point(part: int, level: int, mask: int) -> Column:
    """A fixed pattern of bits for one level of one part's tree."""
    return F.lit(_signed(int(mixed(np.array([64 * part + level + 1], np.uint64))[0]) & mask))


def near_pairs(distinct: DataFrame, max_bits: int = MAX_BITS, parts: int = PARTS) -> DataFrame:
    """Links ``a``, ``b`` between the ids of all distinct fingerprints that differ in ``max_bits`` bits or fewer.

    ``distinct`` has a long ``id`` for every value of ``fingerprint``. The tree gets a further level for every
    22-fold number of fingerprints; its depth changes the work, never the pairs. A pair that is near in several
    parts may be returned for each of them.
    """
    levels = max(2, round(np.log2(max(2, distinct.count())) / 4.5))
    homes = []
    for p in range(parts):
        low, high = 64 * p // parts, 64 * (p + 1) // parts
        mask = (1 << high) - (1 << low)
        own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
        path = F.array(*[F.bit_count(own.bitwiseXOR(_vantage_point(p, level, mask))) for level in range(levels)])
        homes.append(F.struct(F.lit(p).alias("part"), path.alias("path")))
    # Two parts that differ in r bits have distances to a vantage point that differ by r, r - 2, ... or -r. Of two
    # shards next to each other, one visits the other: the steps whose first change is upwards.
    steps = sorted({s for r in range(max_bits // parts + 1) for s in product(range(-r, r + 1, 2), repeat=levels)})
    steps = [s for s in steps if next((x for x in s if x), 1) > 0]
    placed = distinct.select("id", "fingerprint", F.explode(F.array(*homes)).alias("home"))
    owners = placed.select(F.col("id").alias("b"), F.col("fingerprint").alias("fb"), F.xxhash64("home.part", "home.path").alias("shard"))
    moved = F.zip_with("home.path", "step", lambda x, y: x + y)
    visitors = placed.withColumn("step", F.explode(F.array(*[F.array(*map(F.lit, s)) for s in steps]))).select(
        F.col("id").alias("a"), F.col("fingerprint").alias("fa"), F.xxhash64("home.part", moved).alias("shard"), F.forall("step", lambda x: x == 0).alias("at_home")
    )
    near = F.bit_count(F.col("fa").bitwiseXOR(F.col("fb"))) <= max_bits
    return visitors.join(owners, (visitors["shard"] == owners["shard"]) & near & (~F.col("at_home") | (F.col("a") < F.col("b")))).select("a", "b")


def near_duplicates(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", shingle_words: int = SHINGLE_WORDS, max_bits: int = MAX_BITS
) -> DataFrame:
    """``id``, ``fingerprint`` (long) and ``component_id`` of every document, none compared twice for its copies.

    ``component_id`` is the smallest id that links of ``max_bits`` differing bits or fewer reach, the document's
    own included. A null text counts as empty; all texts without words share the fingerprint zero and are linked
    like any others. Equal ids give a row for each document. An empty table gives an empty result.
    """
    ensure_checkpoint_dir(docs.sparkSession)
    found = fingerprints(docs, id_col, text_col, shingle_words).checkpoint()
    distinct = found.groupBy("fingerprint").agg(F.min("id").alias("id")).checkpoint()
    groups = connected_components(near_pairs(distinct, max_bits))
    roots = distinct.join(groups, "id", "left").select(F.col("fingerprint"), F.coalesce("component_id", "id").alias("component_id"))
    return found.join(roots, "fingerprint").select("id", "fingerprint", "component_id")


def corpus_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of each other: fingerprint and group of every document."""
    found = near_duplicates(table(spark, data_dir, "documents"))
    return found.select(F.col("id").alias("doc_id"), F.lpad(F.lower(F.hex("fingerprint")), 16, "0").alias("fingerprint"), "component_id")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents that have the smallest id of their near-duplicate group."""
    kept = near_duplicates(docs).where("id = component_id").select(F.col("id").alias("doc_id"))
    return docs.join(kept.distinct(), "doc_id", "left_semi")
