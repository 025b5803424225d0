import hashlib
import re

from pyspark.sql import functions as F

from milkrun.llm import personal_data as pd
from milkrun.llm.spans import find

RULES = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+", "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def passes(kind, s):
    digits = [int(c) for c in s if c.isdigit()]
    if kind == "ip":
        return all(int(p) <= 255 for p in s.split("."))
    if kind == "card":
        luhn = sum(d if i % 2 == 0 else 2 * d - 9 * (d > 4) for i, d in enumerate(reversed(digits)))
        return 12 <= len(digits) <= 19 and luhn % 10 == 0
    return kind == "email" or 9 <= len(digits) <= 15


def by_hand(text):
    found = [(m.start(), i, f"{k}:{m.start()}:{m.end()}") for i, (k, p) in enumerate(RULES.items())
             for m in re.finditer(p, text or "") if passes(k, m[0])]
    return ",".join(x[2] for x in sorted(found))


# Every address and number here is made up for the test.
TEXTS = [
    "mail a.b+c@mail.example.com, or x@y.z_d@e.f g@h", "🙂é 1.2.3.4 and 001.02.255.0000256 and 1.2.3.4.5.6.7.8 300.1.1.1",
    "card 4785380592391139, 4785 3805 9239 1139 4785-3805-9239-1138 12 34", "+1 (743) 555-3824 or +49 30 1234567- and +12 3",
    "", None, "9" * 30000, "1 " * 20000, "a" * 30000, "+" * 500 + "1" * 14, "12345678901234567890 0000000000000",
    "call +1 (743) 555-3824 4785380592391139 a@b.co 10.0.0.1",
]


def test_rules_equal_a_plain_search(spark):
    df = spark.createDataFrame([(i, t, "x") for i, t in enumerate([*TEXTS, TEXTS[0]])], "doc_id long, text string, spans string")
    got = pd.personal_data_report(df).collect()
    assert len(got) == len(TEXTS) + 1
    for r in got:
        want = by_hand([*TEXTS, TEXTS[0]][r.doc_id])
        assert r.base_sha256 == hashlib.sha256(want.encode()).hexdigest(), (r.doc_id, want, r.spans)
        assert [r.n_email, r.n_ip, r.n_card, r.n_phone] == [want.count(k + ":") for k in RULES]
        assert set(filter(None, want.split(","))) <= set(r.spans.split(","))
    assert pd.personal_data_report(df.limit(0)).count() == 0


def test_trees_add_what_looks_like_confirmed_data(spark):
    """Cards with one wrong digit look like cards; order numbers of another length do not."""
    cards = ["4785 3805 9239 1139", "4111 1111 1111 1111", "5500 0000 0000 0004", "4012 8888 8888 1881"]
    texts = [f"Note {i} has card {cards[i % 4]} here." for i in range(300)] + [f"Note {i} has order {i:03}-55-77-{i:05}-1 here." for i in range(300)]
    texts.append("Note x has card 4785 3805 9239 1138 here.")
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = {r.doc_id: r.spans for r in pd.personal_data_report(df).collect()}
    assert rows[600] == "likely:16:35"
    assert all("likely" not in rows[i] for i in range(600))
    clean = {r.doc_id: r.text for r in pd.redact(df).collect()}
    assert clean[600] == "Note x has card <likely> here." and clean[0] == "Note 0 has card <card> here." and clean[300] == texts[300]


def test_trees_find_common_looser_spellings(spark):
    """Numbers without plus sign or country code and spelled-out addresses are as common here as strict ones. All are made up."""
    number = lambda i: f"(743) 555-{1000 + i}"
    forms = [lambda i: f"Call +1 {number(i)} now.", lambda i: f"Call {number(i)} now.", lambda i: f"Call 1 {number(i)} now.",
             lambda i: "Write to kim@example.com now.", lambda i: "Write to kim (at) example.com now.",
             lambda i: f"Order {i:03}-55-77-{i:05}-1 came.", lambda i: f"Made 2019-01-{10 + i % 20} 12 and more.", lambda i: "Meet kim (at) home now."]
    texts = [f"{form(i)} Note {i}" for form in forms for i in range(60)]
    clean = {r.doc_id: r.text for r in pd.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    for i in range(60):
        assert clean[60 + i] == clean[120 + i] == f"Call <likely> now. Note {i}"
        assert clean[240 + i] == f"Write to <likely> now. Note {i}"
        assert all("<likely>" not in clean[60 * k + i] for k in (0, 3, 5, 6, 7))


def test_positions(spark):
    row = spark.range(1).select(find(F.lit("🙂ab ab\n"), "ab").alias("s")).first().s
    assert [tuple(x) for x in row] == [(1, 3, "ab"), (4, 6, "ab")]


def test_order_numbers_stay(spark):
    """Plain numbers are only taken for phone numbers behind a word that says so. All numbers are made up."""
    phone = lambda i: f"74355{51000 + i}"
    forms = [lambda i: f"Call +1{phone(i)} now.", lambda i: f"Reach +1{phone(i)} now.", lambda i: f"Order 20260{10000 + i} came.",
             lambda i: f"Order 1{phone(i)} came.", lambda i: f"Call {phone(i)} now."]
    texts = [f"{form(i)} Note {i}" for form in forms for i in range(60)]
    clean = {r.doc_id: r.text for r in pd.redact(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")).collect()}
    assert all(clean[i] == texts[i] for i in range(120, 240))
    assert all(clean[i] == f"Call <likely> now. Note {i - 240}" for i in range(240, 300))


def test_many_matches_and_long_runs_of_digits(spark):
    text = "5" * 1_000_000 + " " + "1.2.3.4 " * 3000
    row = pd.personal_data_report(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    addresses = ",".join(f"ip:{at}:{at + 7}" for at in range(1_000_001, len(text), 8))
    assert row.n_ip == 3000 and row.base_sha256 == hashlib.sha256(addresses.encode()).hexdigest()
