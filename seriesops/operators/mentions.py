"""Names in free texts: which entries of a list, such as ticker symbols, a text mentions.

A name with letters or digits can only stand where its first run of them is a whole run of the text. Texts and names
therefore meet in a join on such runs, and no text is compared with every name.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

WORD, OTHER = r"[\p{L}\p{Nd}]+", r"[^\p{L}\p{Nd}]+"


def mentioned_names(texts: DataFrame, names: DataFrame, text_id: str, text: str, name: str) -> DataFrame:
    """(text_id, name) of every name that a text holds in exact case, with no letter or digit next to it, each once.

    A place inside that of a longer name does not count. Names without letters and digits are never found.
    Texts with a null id or text mention nothing; ids must be unique.
    """
    # Runs of letters and digits, and what stands between them, with their places in the text.
    runs = texts.select(F.col(text_id).alias("id"), F.col(text).alias("text"), F.posexplode(F.regexp_extract_all(text, F.lit(f"{WORD}|{OTHER}"), F.lit(0))).alias("i", "run"))
    before = Window.partitionBy("id").orderBy("i").rowsBetween(Window.unboundedPreceding, -1)
    runs = runs.withColumn("at", F.coalesce(F.sum(F.length("run")).over(before), F.lit(0))).where(F.col("run").rlike(WORD))

    listed = names.select(F.col(name).alias("name")).distinct().withColumn("run", F.regexp_extract("name", WORD, 0)).where("run != ''")
    listed = listed.withColumns({"ahead": F.instr("name", F.col("run")) - 1, "size": F.length("name")})
    start = F.col("at") - F.col("ahead")
    near = lambda at: F.when(at >= 0, F.substring("text", at + 1, F.lit(1))).otherwise("")
    places = runs.join(listed, "run").withColumn("start", start).where(
        (F.col("start") >= 0) & (F.substring("text", F.col("start") + 1, F.col("size")) == F.col("name"))
        & ~near(F.col("start") - 1).rlike(WORD) & ~near(F.col("start") + F.col("size")).rlike(WORD))
    places = places.select("id", "name", "start", (F.col("start") + F.col("size")).alias("end"))

    # A place lies inside a longer one if one that starts earlier ends no sooner, or one that starts with it ends later.
    earlier = Window.partitionBy("id").orderBy("start").rangeBetween(Window.unboundedPreceding, -1)
    together = Window.partitionBy("id", "start")
    inside = (F.coalesce(F.max("end").over(earlier), F.lit(0)) >= F.col("end")) | (F.max("end").over(together) > F.col("end"))
    return places.withColumn("inside", inside).where(~F.col("inside")).select(F.col("id").alias(text_id), F.col("name").alias(name)).distinct()
