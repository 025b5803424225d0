"""The draw towards a target against a plain version that holds everything in memory."""

import hashlib
import math
import random
import re
import zlib
from collections import Counter

import pytest

from milkrun.llm import target_resampling as R

WORD = re.compile(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+")


def features(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return words, [zlib.crc32(f.encode()) % 10000 for f in words + [f"{a} {b}" for a, b in zip(words, words[1:])]]


def plain(documents, target, percent=25, min_words=20):
    s, t = (Counter(b for text in texts for b in features(text)[1]) for texts in ([x for _, x in documents], target))
    S, T = sum(s.values()), sum(t.values())
    gain = lambda b: math.floor(1000 * math.log((t[b] + 1) * (S + 10000) / ((s[b] + 1) * (T + 10000))))
    rows = []
    for doc_id, text in documents:
        words, buckets = features(text)
        weight = sum(map(gain, buckets)) // len(buckets) if buckets else 0
        h = int(hashlib.sha256(f"7:{doc_id}".encode()).hexdigest()[:8], 16)
        rows.append((doc_id, len(buckets), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), len(words)))
    order = sorted((r for r in rows if r[4] >= min_words), key=lambda r: (-r[3], r[0]))
    rank = {r[0]: i + 1 for i, r in enumerate(order[:percent * len(order) // 100])}
    return sorted(r[:4] + (rank.get(r[0]),) for r in rows)


def made_texts(n):
    """Made-up texts of random words, some odd."""
    pick = random.Random(5)
    words = ["Milk", "butter", "maçã", "x1", "the", "of", "ÄPFEL", "route-7", "9", "don't", "日本", " wide"]
    texts = [" ".join(pick.choices(words, k=pick.randint(0, 60))) for _ in range(n)]
    return texts + [None, "", " \n\t", "A" * 50_000, "one\x00two THREE"]


def test_equals_plain_version(spark, monkeypatch):
    documents = list(enumerate(made_texts(400)))
    target = ["milk butter the route of milk " * 5, "of the apple", None]
    frame = spark.createDataFrame(documents, "doc_id long, text string").repartition(5)
    wanted = plain(documents, target)
    monkeypatch.setattr(R, "PIVOTS", 3)
    got = R.resample(frame, spark.createDataFrame([(t,) for t in target], "text string"))
    assert sorted(map(tuple, got.collect()), key=lambda r: r[0]) == wanted
    assert sum(r[4] is not None for r in wanted) > 50


@pytest.mark.parametrize("size", [1, 7, 40])
def test_parts_of_long_texts_give_the_same_features(monkeypatch, size):
    text = " ".join(t or "" for t in made_texts(30))[:5000].encode()
    whole = Counter(b for part in R.buckets_of(text) for b in part.tolist())
    monkeypatch.setattr(R, "PART_BYTES", size)
    assert Counter(b for part in R.buckets_of(text) for b in part.tolist()) == whole


def test_odd_rows(spark):
    target = spark.createDataFrame([("milk",)], "text string")
    schema = "score string, doc_id long, text string, rank int"  # two columns with names of the result
    assert R.resample(spark.createDataFrame([], schema), target).collect() == []
    same = [("a", 3, "milk " * 30, 1)] * 8 + [("b", None, "milk " * 30, 2)] * 4
    got = R.resample(spark.createDataFrame(same, schema), target, percent=50)
    assert got.count() == 12
    assert sorted(r["rank"] for r in got.where("rank is not null").collect()) == [1, 2, 3, 4, 5, 6]
