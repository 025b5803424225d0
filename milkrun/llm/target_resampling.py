"""Draw the documents that look most like a target collection, by importance resampling.

Every document gets a weight: how much more often its words and word pairs occur in the target than in the
documents, on average. Gumbel noise from a hash of the id turns the highest weights into a random draw without replacement.

All documents are weighed with one small array of gains, one per feature bucket. The k-th best score is then found
by a distributed quickselect: each turn takes random pivot keys and counts exactly how many rows stand before each,
which narrows the range to the k-th key. Only the winners are sorted.
"""

from __future__ import annotations

import hashlib
import math
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.session import stage

BUCKETS = 10_000
#: Pivot keys of one turn of the selection.
PIVOTS = 24
#: Bytes of a long text whose words are held at once.
PART_BYTES = 4_000_000

#: Letters A-Z in lower case; all other ASCII characters but digits and a-z separate words.
_FOLD = bytes(byte + 32 if 65 <= byte <= 90 else byte if byte >= 128 or 48 <= byte <= 57 or 97 <= byte <= 122 else 32 for byte in range(256))


def buckets_of(text: bytes) -> Iterator[np.ndarray]:
    """The buckets of all words and pairs of neighbouring words of a UTF-8 text, in parts of bounded size."""
    before: int | None = None
    at = 0
    while at < len(text):
        end = at + PART_BYTES
        part = text[at:end].translate(_FOLD)
        while end < len(text) and part[-1] != 32:  # end at a word's end
            part += text[end:end + 1000].translate(_FOLD)
            cut = part.find(b" ", end - at)
            end = at + (len(part) if cut < 0 else cut + 1)
            part = part[:end - at]
        at = end
        words = part.split()
        if words:
            single = list(map(crc32, words))
            first = [] if before is None else [crc32(b" " + words[0], before)]
            pairs = [crc32(b" " + word, start) for word, start in zip(words[1:], single)]
            before = single[-1]
            yield np.array(single + first + pairs, np.int64) % BUCKETS


def _bytes(text: pa.Scalar) -> bytes:
    return text.as_buffer().to_pybytes() if text.is_valid else b""


def feature_counts(texts: DataFrame) -> np.ndarray:
    """How many features of all texts fall into each bucket."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(BUCKETS, np.int64)
        for batch in batches:
            for text in batch.column(0):
                for found in buckets_of(_bytes(text)):
                    total += np.bincount(found, minlength=BUCKETS)
        yield pa.RecordBatch.from_arrays([pa.array(np.flatnonzero(total)), pa.array(total[total > 0])], ["bucket", "n"])

    rows = texts.select("text").mapInArrow(count, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect()
    total = np.zeros(BUCKETS, np.int64)
    for bucket, n in rows:
        total[bucket] = n
    return total


def bucket_gains(source: np.ndarray, target: np.ndarray) -> np.ndarray:
    """A thousand times the logarithm of how much likelier a bucket is in the target, one added to each count."""
    of_source, of_target = float(source.sum()) + BUCKETS, float(target.sum()) + BUCKETS
    return np.array([math.floor(1000 * math.log((t + 1.0) * of_source / ((s + 1.0) * of_target)))
                     for s, t in zip(source.tolist(), target.tolist())], np.int64)


def gumbel_noise(doc_id: int | None, seed: int) -> int:
    """Noise from a hash of seed and id, in thousandths; a null id is hashed as an empty text."""
    h = int(hashlib.sha256(f"{seed}:{'' if doc_id is None else doc_id}".encode()).hexdigest()[:8], 16)
    return math.floor(-1000 * math.log(-math.log((h + 0.5) / 4294967296)))


def scored(documents: DataFrame, gains: np.ndarray, seed: int) -> DataFrame:
    """(doc_id, n_words, n_features, weight, score) of every document."""
    names = ("doc_id", "n_words", "n_features", "weight", "score")

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for doc_id, text in zip(batch.column(0).to_pylist(), batch.column(1)):
                n = total = 0
                for found in buckets_of(_bytes(text)):
                    n += len(found)
                    total += int(gains[found].sum())
                weight = total // n if n else 0
                rows.append((doc_id, (n + 1) // 2, n, weight, weight + gumbel_noise(doc_id, seed)))
            yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*rows)] if rows else [pa.array([], pa.int64())] * 5, names)

    return documents.select(F.col("doc_id").cast("long"), "text").mapInArrow(run, ", ".join(f"{name} long" for name in names))


def kth_key(rows: DataFrame, key: list[str], k: int) -> tuple:
    """The k-th smallest key (from 1) of a table whose keys are unique integers, without sorting it."""
    place = F.struct(*key)
    at = lambda values: F.struct(*[F.lit(v).cast("long").alias(name) for name, v in zip(key, values)])
    low = high = None
    below, turn = 0, 0  # rows up to and with ``low``
    while True:
        within = F.lit(True) if low is None else place > at(low)
        within = within if high is None else within & (place < at(high))
        turn += 1
        pivots = sorted(tuple(r) for r in rows.where(within).orderBy(F.xxhash64(*key, F.lit(turn))).select(*key).limit(PIVOTS).collect())
        before = rows.where(within).agg(*[F.count_if(place < at(pivot)) for pivot in pivots]).first()
        start = below
        for pivot, n in zip(pivots, before):
            if start + n + 1 == k:
                return pivot
            if start + n + 1 > k:
                high = pivot
                break
            low, below = pivot, start + n + 1


def ranked(rows: DataFrame, key: list[str]) -> DataFrame:
    """The rows with their ``rank`` from 1 by ``key``. They are sorted in ranges, and each range adds the sizes of those before it."""
    placed = stage(rows.orderBy(*key).withColumn("place", F.monotonically_increasing_id()), "winners")
    part = F.shiftright("place", 33)
    sizes = sorted(tuple(r) for r in placed.groupBy(part).count().collect())  # one row per task that sorted
    starts = np.cumsum([0] + [n for _, n in sizes]).tolist()
    offsets = rows.sparkSession.createDataFrame([(p, s) for (p, _), s in zip(sizes, starts)], "part long, start long")
    first = F.col("place") - F.shiftleft(F.col("part"), 33) + F.col("start") + 1
    return placed.withColumn("part", part).join(F.broadcast(offsets), "part").withColumn("rank", first).drop("part", "start", "place")


def resample(documents: DataFrame, target: DataFrame, percent: int = 25, min_words: int = 20, seed: int = 7) -> DataFrame:
    """One row per document: doc_id, n_features, weight, score and its rank in the draw, null if not drawn.

    ``percent`` of the documents with at least ``min_words`` words are drawn: those with the highest scores, ties to
    the smaller doc_id. Null and empty texts have no features and weight 0. A null doc_id comes after all others;
    repeated rows are drawn one by one. Columns besides doc_id and text are ignored. From an empty table nothing is drawn.
    """
    gains = bucket_gains(feature_counts(documents), feature_counts(target))
    last = F.lit(2**63 - 1)
    key = ["worst", "tie", "row"]
    rows = stage(scored(documents, gains, seed).select(
        "*", (-F.col("score")).alias("worst"), F.coalesce("doc_id", last).alias("tie"), F.monotonically_increasing_id().alias("row")), "scores")
    long_enough: Column = F.col("n_words") >= min_words
    k = percent * rows.where(long_enough).count() // 100
    result = ["doc_id", "n_features", "weight", "score"]
    if not k:
        return rows.select(*result, F.lit(None).cast("long").alias("rank"))
    worst = kth_key(rows.where(long_enough), key, k)
    drawn = long_enough & (F.struct(*key) <= F.struct(*[F.lit(v).cast("long").alias(name) for name, v in zip(key, worst)]))
    return ranked(rows.where(drawn), key).select(*result, "rank").union(rows.where(~drawn).select(*result, F.lit(None).cast("long")))


def resample_job(spark: SparkSession, folder: str) -> DataFrame:
    """Draw a quarter of the ``documents`` table towards the ``benchmark`` texts."""
    return resample(spark.read.parquet(f"{folder}/documents.parquet"), spark.read.parquet(f"{folder}/benchmark.parquet"))
