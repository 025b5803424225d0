import random
import re

import numpy as np
import pytest

from milkrun.llm import text_quality as tq

WORD = re.compile("[^ \t-\r]+")


def brute_force(text: str) -> tuple:
    words = WORD.findall(text)
    windows = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
    repeated = {j for i, w in enumerate(windows) if windows.count(w) > 1 for j in range(i, i + 5)}
    lines, seen, dup = text.split("\n"), set(), 0
    for line in lines:
        if WORD.search(line):
            dup += line in seen
            seen.add(line)
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), dup, len(repeated)


def test_js_distance():
    assert tq.js_distance(np.array([1, 1]), np.array([5, 5])) == 0
    assert tq.js_distance(np.array([1, 0]), np.array([0, 9])) == pytest.approx(1)
    assert tq.js_distance(np.array([0, 0]), np.array([1, 2])) == 0


def test_counts_and_verdicts(spark):
    rng = random.Random(3)
    prose = [" ".join(rng.choices("the of and to river stone under bridge walks slowly again".split(), k=120)) + "." for _ in range(40)]
    odd = ["", None, "a b c d e a b c d e", "line\nline\n \n \nline", "é\xa0x \x85漢 🙂 <b>|#", "x " * 300, "\x0b".join("abcdefghijkl")]
    shouting = [" ".join("ZZ!!%" + str(i) for i in range(200))]
    texts = prose + odd + shouting
    rows = [(i, t, None if i % 7 == 0 else "en", False) for i, t in enumerate(texts)] + [(0, prose[0], None, True)]
    df = spark.createDataFrame(rows, "doc_id long, text string, lang string, kept boolean")
    got = tq.quality_report(df).collect()
    assert len(got) == len(rows)
    for r in got:
        want = brute_force(texts[r.doc_id] or "")
        assert tuple(r)[1:6] == want, texts[r.doc_id]
        assert r.base_failed == (want[0] < 10 or 100 * want[4] > 20 * want[0])
    verdict = {r.doc_id: r.kept for r in got}
    assert not verdict[len(texts) - 1]
    assert sum(verdict[r.doc_id] for r in got if r.doc_id < 40 and not r.base_failed) >= 38
    kept = tq.keep_good(df)
    assert kept.columns == df.columns and kept.count() == sum(r.kept for r in got)
    assert tq.quality_report(df.limit(0)).count() == 0


def test_rare_languages_are_compared_too(spark):
    """A text of mere marks, made up for the test, fails in its language however much text another language has."""
    rng = random.Random(6)
    prose = lambda words: " ".join(rng.choices(words.split(), k=200))
    rows = [(i, prose("el río bajo la piedra y puente camina lento otra vez"), "es") for i in range(12)]
    rows += [(12, " ".join(f"ZZ!!%{i}" for i in range(200)), "es"), (13, prose("the of and to river stone") * 15_000, "en")]
    report = {r.doc_id: r for r in tq.quality_report(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()}
    assert not report[12].base_failed and not report[12].kept
    assert all(report[i].class_distance is not None and report[i].word_distance is not None for i in range(13))


def test_joined_references_give_the_same_report(spark, monkeypatch):
    """References stand beside the documents where there are too many languages to send. The texts are made up."""
    texts = [("the cat and the dog ran to the river " * 12 + str(i), "en") for i in range(8)] + [("<|> ## 99 " * 60, "en"), (None, None), ("x y " * 60, None), ("", "de")]
    df = spark.createDataFrame([(i, t, lang) for i, (t, lang) in enumerate(texts)], "doc_id long, text string, lang string")
    sent = sorted(map(tuple, tq.quality_report(df).collect()))
    monkeypatch.setattr(tq, "MAX_SENT_LANGUAGES", 0)
    assert sorted(map(tuple, tq.quality_report(df).collect())) == sent
