"""Passages of benchmark items in documents, found by the exact similarity of item-sized windows.

The best window can always be moved until it ends with a shingle that the item has too, so windows as long as the
item are laid to end at each such shingle. A document that holds too few of an item's shingles
for any window to be similar is left out first; this bound loses nothing. Each window is then compared with
the item that placed it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.session import stage

SHINGLE_WORDS = 5
#: Item shingles up to this number are sent to all tasks; more are joined by a shuffle.
MAX_BROADCAST_SHINGLES = 1_000_000


def words_of(text: Column) -> Column:
    """Runs of letters and digits in lower case; case, punctuation and line breaks make no difference."""
    return F.regexp_extract_all(F.lower(text), F.lit(r"[\p{L}\p{N}]+"), F.lit(0))


def shingles(rows: DataFrame, *keys: str) -> DataFrame:
    """One row per position in the column ``words`` of ``rows``: the keys, ``at`` (from 0) and ``shingle``, a hash of five words."""
    n = F.size("words")
    shifted = F.arrays_zip(*[F.slice("words", i + 1, F.greatest(n - SHINGLE_WORDS + 1, F.lit(0))).alias(f"w{i}") for i in range(SHINGLE_WORDS)])
    names = [f"w{i}" for i in range(SHINGLE_WORDS)]
    spread = rows.select(*keys, F.posexplode(shifted).alias("at", "w"))
    return spread.select(*keys, "at", F.xxhash64(*[F.col("w")[name] for name in names]).alias("shingle"))


def similar_windows(documents: DataFrame, benchmark: DataFrame, similarity: float) -> DataFrame:
    """(doc_id, text_key, item_id, similarity) of each window that is similar to an item; ``text_key`` is a hash of the text."""
    items = stage(benchmark.select("item_id", words_of(F.col("text")).alias("words")).where(
        F.size("words") >= SHINGLE_WORDS).distinct().withColumn("item", F.monotonically_increasing_id()).withColumn("size", F.size("words")), "items")
    item_shingles = stage(shingles(items, "item", "size"), "item-shingles")
    anchors = item_shingles.select("shingle", "item", "size").distinct()
    if anchors.count() <= MAX_BROADCAST_SHINGLES:
        anchors = F.broadcast(anchors)

    keyed = documents.select("doc_id", F.xxhash64("text").alias("text_key"), "text")
    texts = keyed.select("doc_id", "text_key", words_of(F.col("text")).alias("words"))
    start = F.greatest(F.col("at") + SHINGLE_WORDS - F.col("size"), F.lit(0))
    # A similar window shares at least this part of the item's shingles, each at a place of its own.
    enough = F.col("shared") >= similarity * (F.col("size") - (SHINGLE_WORDS - 1)) - 1e-9
    places = stage(shingles(texts, "doc_id", "text_key").join(anchors, "shingle").groupBy("doc_id", "text_key", "item", "size").agg(
        F.count("*").alias("shared"), F.collect_set(start).alias("starts")).where(enough), "places")
    lists = places.groupBy("doc_id", "text_key").agg(F.collect_list(F.struct("item", "size", "starts")).alias("places")).toDF("d", "k", "places")
    found = keyed.join(lists, keyed["doc_id"].eqNullSafe(lists["d"]) & (keyed["text_key"] == lists["k"])).dropDuplicates(["doc_id", "text_key"])
    cut = found.select("doc_id", "text_key", words_of(F.col("text")).alias("all"), F.explode("places").alias("p")).select(
        "doc_id", "text_key", "all", "p.item", "p.size", F.explode("p.starts").alias("start"))
    windows = stage(cut.select("doc_id", "text_key", "item", F.slice("all", F.col("start") + 1, F.col("size")).alias("words")).distinct().withColumn(
        "window", F.monotonically_increasing_id()), "windows")

    weigh = lambda rows, key: rows.groupBy(*{key, "item"}, "shingle").agg(F.count("*").alias(f"{key}_n"))
    common = weigh(shingles(windows, "window", "item"), "window").join(weigh(item_shingles, "item"), ["item", "shingle"]).groupBy(
        "window", "item").agg(F.sum(F.least("window_n", "item_n")).alias("common"))
    total = lambda rows: F.size(rows) - (SHINGLE_WORDS - 1)
    judged = common.join(windows.select("window", "doc_id", "text_key", total("words").alias("a")), "window").join(
        items.select("item", "item_id", total("words").alias("b")), "item")
    share = F.col("common") / (F.col("a") + F.col("b") - F.col("common"))
    short = [rows.select(*names, words_of(F.col("text")).alias("words")).where(F.size("words").between(1, SHINGLE_WORDS - 1)) for rows, names in (
        (keyed, ("doc_id", "text_key")), (benchmark, ("item_id",)))]
    whole = short[0].join(short[1], "words").select("doc_id", "text_key", "item_id", F.lit(1.0).alias("similarity"))
    return judged.select("doc_id", "text_key", "item_id", share.alias("similarity")).where(F.col("similarity") >= similarity).union(whole)


def find_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """(doc_id, item_id, similarity): documents with a window that is similar to a benchmark item.

    The similarity is that of the best window: common over all shingles of five words, each counted as
    often as it occurs. Null texts hold nothing. An item of fewer than five words is too short to tell a leak inside a
    longer text; only documents with just these words hold it. Rows repeated in either table give one result.
    """
    return similar_windows(documents, benchmark, similarity).groupBy("doc_id", "item_id").agg(F.max("similarity").alias("similarity"))


def drop_leaks(documents: DataFrame, benchmark: DataFrame, similarity: float = 0.8) -> DataFrame:
    """The documents that hold no benchmark item, with all columns. Ids may be null or repeated: the text counts too."""
    leaks = similar_windows(documents, benchmark, similarity).select("doc_id", "text_key").distinct()
    same = documents["doc_id"].eqNullSafe(leaks["doc_id"]) & (F.xxhash64(documents["text"]) == leaks["text_key"])
    return documents.join(leaks, same, "left_anti")


def find_leaks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Items of the ``benchmark`` table in the ``documents`` table."""
    return find_leaks(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
