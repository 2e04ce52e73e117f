"""Line dedup by winnowing: delete runs of lines that already stand in an earlier place, with built-in functions alone.

Lines are compared by their hashes. Every run of neighbouring lines that is long enough to count is a window, and its
smallest line hash is its fingerprint. Only the lines that are the smallest of some window are kept, so two places with
an equal run are sure to share one. Fingerprints that stand in one place only are left out. Around the others the match
is extended both ways: the windows that a fingerprint leads are compared by a hash of all their lines. Of equal windows
the first by document and line stays. Lines that a later one covers go, so a longer passage goes as a chain of windows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from seriesops.plans.tables import table
from seriesops.session import ensure_checkpoint_dir

#: Lines in a run that counts as repeated, and words in a line or in two neighbouring ones that count by themselves.
RUN, LONG_LINE = 3, 50
#: Keys with more than this part of all rows are common. There can be no more of them than this number.
COMMON_KEYS = 10_000


def _led_windows(near: dict[int, Column], run: int, long_line: int) -> Column:
    """(start, size, content) of the counting runs, long pairs and long lines around line ``near[0]`` of which it is the first smallest."""

    def led(first: int, size: int, counts: Column) -> Column:
        own = [near[first + i] for i in range(size)]
        hashes = F.array(*[x["hash"] for x in own])
        whole = own[0].isNotNull() & own[-1].isNotNull() & near[0].isNotNull()
        smallest = F.array_position(hashes, F.array_min(hashes)) == 1 - first
        return F.when(whole & counts & smallest, F.struct((F.col("at") + first).alias("start"), F.lit(size).alias("size"), F.xxhash64(hashes).alias("content")))

    words = {i: x["words"] for i, x in near.items()}
    runs = [led(i, run, F.greatest(F.lit(0), *[words[i + k] for k in range(run)]) > 0) for i in range(1 - run, 1)]
    # A blank line doesn't make a pair with a long one, which counts by itself.
    pairs = [led(i, 2, (words[i] > 0) & (words[i + 1] > 0) & (words[i] + words[i + 1] >= long_line)) for i in (-1, 0)]
    return F.array_compact(F.array(*runs, *pairs, led(0, 1, words[0] >= long_line)))


def _beside(rows: DataFrame, found: DataFrame, key: str) -> DataFrame:
    """``rows`` joined with ``found``, which has one row per ``key`` and the number ``n`` of its rows.

    Common keys are few by definition. They are sent to all tasks, so that no task gets all rows of one.
    """
    least = rows.count() / COMMON_KEYS
    common = F.broadcast(found.where(F.col("n") > least))
    return rows.join(common, key).unionByName(rows.join(common.select(key), key, "left_anti").join(found.where(F.col("n") <= least), key))


def repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, long_line: int = LONG_LINE) -> DataFrame:
    """``id`` and ``lines``, the sorted numbers (from 0) of the lines to delete, of every document that has any."""
    ensure_checkpoint_dir(docs.sparkSession)
    lines = docs.where(F.col(id_col).isNotNull() & F.col(text_col).isNotNull()).select(F.col(id_col).alias("id"), F.split(text_col, "\n").alias("lines"))
    counted = lines.select("id", F.transform("lines", lambda x: F.struct(F.xxhash64(x).alias("hash"), F.regexp_count(x, F.lit(r"\S+")).alias("words"))).alias("lines"))
    # Each line side by side with its neighbours, so that the work grows with the lines and not with their square.
    reach = max(run, 2) - 1
    none = F.lit(None).cast(counted.schema["lines"].dataType.elementType)
    moved = {i: F.slice("lines", i + 1, F.size("lines")) if i >= 0 else F.concat(F.array_repeat(none, -i), "lines") for i in range(-reach, reach + 1)}
    beside = counted.select("id", *[x.alias(f"line{i + reach}") for i, x in moved.items()])
    placed = beside.select("id", F.posexplode(F.arrays_zip(*beside.columns[1:])).alias("at", "near"))
    led = _led_windows({i: F.col("near")[f"line{i + reach}"] for i in moved}, run, long_line)
    minima = placed.select("id", "at", F.col("near")[f"line{reach}"]["hash"].alias("fingerprint"), led.alias("windows")).where(F.size("windows") > 0).checkpoint()
    shared = minima.groupBy("fingerprint").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    windows = _beside(minima, shared, "fingerprint").select("id", F.explode("windows").alias("w")).select("id", "w.start", F.struct("w.size", "w.content").alias("window")).checkpoint()
    first = windows.groupBy("window").agg(F.min(F.struct("id", "start")).alias("first"), F.count(F.lit(1)).alias("n")).where("n > 1")
    later = _beside(windows, first, "window").where(F.struct("id", "start") > F.col("first"))
    covered = later.select("id", F.explode(F.sequence("start", F.col("start") + F.col("window.size") - 1)).alias("line"))
    return covered.groupBy("id").agg(F.array_sort(F.collect_set("line")).alias("lines"))


def remove_repeated_lines(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", run: int = RUN, long_line: int = LONG_LINE) -> DataFrame:
    """All rows and columns of ``docs``, with lines deleted from the text that repeat an earlier run of lines.

    A run repeats if ``run`` lines or more, or one or two lines of ``long_line`` words or more, are equal to lines that
    start earlier: in a document with a smaller id, or further up in the same one. Runs of blank lines do not
    count. A document may end up empty but keeps its row. Null texts and rows without an id stay as they are. Rows
    that repeat an id must repeat its text. Other columns may have any names.
    """
    found = repeated_lines(docs, id_col, text_col, run, long_line)
    # One sign for each line up to the last deleted one: 1 for a deleted line.
    gap = lambda x, i: F.concat(F.repeat(F.lit("0"), x - F.when(i > 0, F.get("lines", i - 1)).otherwise(-1) - 1), F.lit("1"))
    marks = found.select("id", F.array_join(F.transform("lines", gap), "").cast("binary").alias("marks"))
    text = F.col("doc")[text_col]
    kept = F.array_join(F.filter(F.split(text, "\n"), lambda x, i: F.substring("marks", i + 1, F.lit(1)) != F.lit("1").cast("binary")), "\n")
    joined = docs.select(F.struct("*").alias("doc")).join(marks, F.col("doc")[id_col] == F.col("id"), "left")
    new = F.when(F.col("id").isNull(), text).otherwise(kept)
    return joined.select(*[(new if c == text_col else F.col("doc")[c]).alias(c) for c in docs.columns])


def corpus_without_repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Every document without boilerplate and passages that an earlier document has in the same lines."""
    docs = table(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_lines(docs)


def drop_repeated_lines(spark: SparkSession, docs: DataFrame, data_dir: str) -> DataFrame:
    """The documents with repeated lines deleted and ``n_chars``, their lengths, brought up to date."""
    return remove_repeated_lines(docs).withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
