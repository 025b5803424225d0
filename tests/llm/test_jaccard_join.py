import random

import pytest

from milkrun.llm.components import connected_components
from milkrun.llm.jaccard_join import keep_one_of_each, similar_documents


def shingles(text, size):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").encode().split()
    return {tuple(words[i:i + size]) for i in range(max(1, len(words) - size + 1))} if words else set()


def brute_force(rows, size, percent):
    sets = [shingles(t, size) for _, t in rows]
    label = list(range(len(rows)))
    for i in range(len(rows)):
        for j in range(i):
            if sets[i] and sets[j] and 100 * len(sets[i] & sets[j]) >= percent * len(sets[i] | sets[j]):
                old, new = label[i], label[j]
                label = [new if x == old else x for x in label]
    return sorted((d, len(s), min(rows[k][0] for k in range(len(rows)) if label[k] == label[i]))
                  for i, ((d, _), s) in enumerate(zip(rows, sets)))


def made_up_rows():
    rng = random.Random(11)
    words = [f"w{i}" for i in range(400)]
    passage = " ".join(rng.choices(words, k=60))
    texts = []
    for _ in range(12):
        base = rng.choices(words, k=rng.randint(30, 150))
        texts += [" ".join(base)] * rng.randint(1, 3)
        for _ in range(rng.randint(0, 14)):
            near = base[:]
            for _ in range(rng.randint(1, 3)):
                near[rng.randrange(len(near))] = rng.choice(words)
            texts.append(" ".join(near))
        texts.append(passage + " " + " ".join(rng.choices(words, k=40)))
    texts += ["", None, " \n", "One two", "one TWO", "one two three four", "é É", "É É", "a " * 500, "a " * 900]
    rng.shuffle(texts)
    return list(enumerate(texts))


def test_components_of_chains_and_stars(spark):
    edges = [(i, i + 1) for i in range(40)] + [(100, i) for i in range(101, 130)] + [(7, 7), (200, 201), (201, 200)]
    got = dict(map(tuple, connected_components(spark.createDataFrame(edges, "a long, b long")).collect()))
    assert got == {**{i: 0 for i in range(41)}, **{i: 100 for i in range(100, 130)}, 200: 200, 201: 200}


@pytest.mark.parametrize(("size", "percent"), [(4, 85), (5, 80)])
def test_equals_brute_force(spark, size, percent):
    rows = made_up_rows()
    df = spark.createDataFrame([(*r, "clash") for r in rows], "doc_id long, text string, set_id string").repartition(3)
    assert sorted(map(tuple, similar_documents(df, size, percent).collect())) == brute_force(rows, size, percent)


def test_one_of_each_stays(spark):
    rows = [(1, "a b c d e f"), (2, "a b c d e f"), (2, "a b c d e f"), (3, None), (None, "x y z x y z"), (4, "x y z x y z"), (5, "other")]
    df = spark.createDataFrame([(*r, i) for i, r in enumerate(rows)], "doc_id long, text string, row int")
    kept = keep_one_of_each(df)
    assert kept.columns == df.columns
    assert sorted(r.text or "" for r in kept.collect()) == ["", "a b c d e f", "other", "x y z x y z"]
    assert keep_one_of_each(df.limit(0)).count() == 0 == similar_documents(df.limit(0)).count()
