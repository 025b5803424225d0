from datetime import date

from milkrun.llm.url_lists import judge_captures


def test_entries_count_only_while_active(spark):
    d = lambda n: date(2020, 1, n)
    entries = [("spam", "bad.example", d(5), True), ("spam", "bad.example", d(10), False), ("spam", "bad.example", d(20), True),
               ("spam", "bad.example", d(20), True), ("odd", "good.example/one?x=1", d(1), True), ("odd", "bad.example", d(7), True),
               ("odd", "bad.example", d(7), False), (None, "x", d(1), True), ("spam", None, None, None), ("spam", "example", d(1), True)]
    cases = [("https://bad.example/a", d(4), []), ("https://bad.example/a", d(5), ["spam"]), ("http://A.b.BAD.example:80/#f", d(9), ["spam"]),
             ("https://bad.example", d(10), []), ("https://bad.example", d(25), ["spam"]), ("https://notbad.example", d(25), []),
             ("https://u@Good.example/one?x=1#top", d(2), ["odd"]), ("https://good.example/One?x=1", d(2), []), (None, d(6), []),
             ("https://bad.example", None, []), ("", d(6), []), ("https://" + "a." * 5000 + "bad.example/", d(6), []), ("https://bad.example/a", d(5), ["spam"])]
    captures = spark.createDataFrame([(i, u, f, "clash") for i, (u, f, _) in enumerate(cases)], "page_id long, url string, fetched date, list string")
    lists = spark.createDataFrame(entries, "list string, entry string, day date, listed boolean")
    got = {r.page_id: (r.lists, r.kept) for r in judge_captures(captures, lists).collect()}
    assert got == {i: (want, not want) for i, (_, _, want) in enumerate(cases)}
    assert judge_captures(captures.limit(0), lists).count() == 0
    assert all(r.kept for r in judge_captures(captures, lists.limit(0)).collect())
