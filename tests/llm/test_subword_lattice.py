import math
import random
import zlib
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from milkrun.llm import subword_lattice as sl
from milkrun.llm.tokenizer_files import tokenizer_file

MODEL = tokenizer_file("piece_bpe_32k.model")


def every_way(text, weight):
    """All segmentations, one by one."""
    return 1.0 if not text else sum(weight[text[:i]] * every_way(text[i:], weight) for i in range(1, len(text) + 1) if text[:i] in weight)


def test_lattice_equals_all_segmentations():
    weight = {b" ": .1, b"a": .2, b"b": .1, b"ab": .15, b" a": .2, b"ba": .05, b" ab": .1, b"bab": .1}
    lattice = sl.Lattice(list(weight), np.log(list(weight.values())))
    words = [b"ab", b"ba", b"abab", b"b", b"babab", b"aaa"]
    want = [every_way(b" " + w, weight) for w in words]
    assert np.exp(lattice.log_probability(words)) == pytest.approx(want)
    uses = lattice.expected_uses(words, np.array([1, 2, 3, 1, 1, 1]))
    assert uses @ [len(p) for p in weight] == pytest.approx(sum(t * (len(w) + 1) for w, t in zip(words, [1, 2, 3, 1, 1, 1])))


@pytest.mark.parametrize("frequent", [3, 100_000])
def test_scores(spark, monkeypatch, frequent):
    monkeypatch.setattr(sl, "FREQUENT_WORDS", frequent)
    rng = random.Random(2)
    words = "the river walks over old stones and der Fluss geht é漢".split()
    texts = [" ".join(rng.choices(words, [9, 8, 7, 5, 5, 4, 4, 2, 2, 2, 1], k=rng.randint(1, 60))) for _ in range(60)]
    texts += ["", None, "qzxkvjqx wqzzkvxj jjqwx", "x" * 3000]
    rows = [(i if i else None, t, "clash") for i, t in enumerate(texts)] + [(5, texts[5], "again")]
    df = spark.createDataFrame(rows, "doc_id long, text string, score string")
    held = lambda i: i is not None and zlib.crc32(str(i).encode()) % 7 == 2
    got = sl.lattice_scores(df, F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2, MODEL).collect()
    assert len(got) == len(rows)
    tokens = lambda t: (t or "").lower().split() + [None]
    counts = Counter(w for i, t, _ in rows if not held(i) for w in tokens(t))
    n, v = sum(counts.values()), len(counts)
    for r in got:
        own = tokens(texts[r.doc_id or 0])
        assert (r.held_out, r.n_tokens, r.n_known, r.train_tokens) == (held(r.doc_id), len(own), sum(counts[w] > 0 for w in own), n)
        assert r.base_score == pytest.approx(sum(math.log10((counts[w] + 1) / (n + v + 1)) for w in own))
    each = {r.doc_id: r.score / len((texts[r.doc_id or 0] or "") + ".") for r in got}
    assert each[62] < min(each[i] for i in range(1, 60))  # letters in no order are less likely than words
    assert sl.lattice_scores(df.limit(0), F.lit(False), MODEL).count() == 0
