import random
import re
from collections import Counter

from milkrun.llm.benchmark_leaks import drop_leaks, find_leaks


def weigh(words):
    return Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))


def best_window(text, item):
    words, own = ([w.lower() for w in re.findall(r"[^\W_]+", t or "")] for t in (text, item))
    want, best = weigh(own), 0
    for i in range(max(1, len(words) - len(own) + 1)):
        have = weigh(words[i:i + len(own)])
        best = max(best, (have & want).total() / max(1, (have | want).total()))
    return best


def test_equals_a_search_of_every_window(spark):
    rng = random.Random(4)
    vocabulary = [f"w{i}" for i in range(300)] + ["the", "of", "é", "漢字"] * 20
    prose = lambda n: rng.choices(vocabulary, k=n)
    items = [prose(rng.randint(25, 70)) for _ in range(12)]
    texts = [" ".join(prose(rng.randint(0, 200))) for _ in range(30)]
    for item in items:
        for edits in (0, 0, 1, 2):
            copy = item[:]
            for _ in range(edits):
                copy[rng.choice([0, 1, -1, -2, rng.randrange(len(copy))])] = "edited"
            texts.append(" ".join(prose(rng.randint(0, 80))) + " " + ", ".join(copy).upper() + ".\n" + " ".join(prose(rng.randint(0, 80))))
    texts += ["", None, "a b c", " ".join(items[0])]
    rows = [(i, t, 1) for i, t in enumerate(texts)] + [(len(texts) - 1, texts[-1], 1), (None, texts[-1], 2)]
    documents = spark.createDataFrame(rows, "doc_id long, text string, size int")
    benchmark = spark.createDataFrame([(i, " ".join(t), 1) for i, t in enumerate(items)] + [(0, " ".join(items[0]), 2), (90, None, 1), (91, "a b c", 1), (92, "b", 1)],
                                      "item_id long, text string, size int")
    got = {(r.doc_id, r.item_id): r.similarity for r in find_leaks(documents, benchmark).collect()}
    want = {(i, k): s for i, t in enumerate(texts) for k, item in enumerate(items) if (s := best_window(t, " ".join(item))) >= 0.8}
    want |= {(None, 0): 1.0, (texts.index("a b c"), 91): 1.0}
    assert got.keys() == want.keys()
    assert all(abs(got[k] - want[k]) < 1e-9 for k in got)
    kept = drop_leaks(documents, benchmark)
    assert kept.columns == documents.columns
    assert sorted(r.doc_id for r in kept.collect() if r.doc_id is not None) == sorted(set(range(len(texts))) - {i for i, _ in want})
    assert find_leaks(documents.limit(0), benchmark).count() == 0 == find_leaks(documents, benchmark.limit(0)).count()


def test_finds_copies_with_a_replaced_run_of_words(spark):
    """The replaced run is as long as a similarity of 0.8 allows, of other words or of one word repeated."""
    rng = random.Random(8)
    items = [[f"w{rng.randrange(10**6)}" for _ in range(n)] for n in (15, 24, 38, 50, 100, 200) for _ in range(5)]
    texts = []
    for item in items:
        gone = (len(item) - 4) // 9
        texts += [" ".join(item[:-gone] + [f"x{rng.randrange(10**6)}" for _ in range(gone)]), " ".join(item[:-gone] + ["blank"] * gone)]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(i, " ".join(t)) for i, t in enumerate(items)], "item_id long, text string")
    assert {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()} == {(i, i // 2) for i in range(len(texts))}


def test_drops_leaks_with_null_or_repeated_ids(spark):
    item = "one two three four five six seven eight nine ten"
    documents = spark.createDataFrame([(None, item), (None, "clean text"), (1, item), (1, "also clean"), (2, None)], "doc_id long, text string")
    kept = drop_leaks(documents, spark.createDataFrame([(0, item)], "item_id long, text string"))
    assert {(r.doc_id, r.text) for r in kept.collect()} == {(None, "clean text"), (1, "also clean"), (2, None)}


def test_equals_a_search_of_every_window_with_words_put_in_and_left_out(spark):
    rng = random.Random(6)
    item = [f"w{i}" for i in range(100)]
    texts = [" ".join(item[3:50] + ["new"] * 6 + item[50:97])]
    for _ in range(80):
        copy = item[rng.randint(0, 9):len(item) - rng.randint(0, 9)]
        for _ in range(rng.randint(0, 3)):
            at = rng.randrange(len(copy))
            copy[at:at + rng.choice([0, 0, 1, 4])] = [f"x{rng.randrange(99)}"] * rng.choice([0, 1, 5])
        texts.append(" ".join(["before"] * rng.randint(0, 20) + copy + ["behind"] * rng.randint(0, 20)))
    found = find_leaks(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), spark.createDataFrame([(0, " ".join(item))], "item_id long, text string"))
    want = {i: s for i, t in enumerate(texts) if (s := best_window(t, " ".join(item))) >= 0.8}
    assert {r.doc_id: round(r.similarity, 9) for r in found.collect()} == {i: round(s, 9) for i, s in want.items()}
    assert 0 in want and 10 < len(want) < len(texts)
