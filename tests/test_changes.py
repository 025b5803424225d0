"""Table-change operators against direct row-by-row versions (rows made up for the tests)."""

import datetime as dt
import random

from pyspark.sql import functions as F

from milkrun.operators import changes as M

D = dt.date


def test_first_and_last_per_key(spark):
    df = spark.createDataFrame([("a", 1, "x"), ("a", 2, "y"), ("b", 5, "z"), ("a", 0, "w")], "k string, o int, v string")
    assert sorted(tuple(r) for r in M.first_per_key(df, ["k"], ["o"]).collect()) == [("a", 0, "w"), ("b", 5, "z")]
    assert sorted(tuple(r) for r in M.last_per_key(df, ["k"], ["o"]).collect()) == [("a", 2, "y"), ("b", 5, "z")]


def test_insert_if_absent_and_upsert(spark):
    table = spark.createDataFrame([("a", "old")], "k string, v string")
    batch = spark.createDataFrame([("a", "new", 1), ("b", "b1", 2), ("b", "b2", 3)], "k string, v string, o int")
    ins = {r["k"]: r["v"] for r in M.insert_if_absent(table, batch, ["k"], ["o"]).collect()}
    assert ins == {"a": "old", "b": "b1"}
    up = {r["k"]: r["v"] for r in M.upsert(table, batch, ["k"], ["o"]).collect()}
    assert up == {"a": "new", "b": "b2"}
    assert [tuple(r) for r in M.duplicate_new_keys(batch, table, ["k"]).collect()] == [("b", 2)]


def test_delete_where_keeps_null_predicate_rows(spark):
    df = spark.createDataFrame([(1,), (None,), (3,)], "x int")
    assert sorted((r["x"] is None, r["x"]) for r in M.delete_where(df, F.col("x") > 2).collect()) == [
        (False, 1), (True, None)]


def test_replace_date_ranges_equals_sequential(spark):
    rnd = random.Random(3)
    stored = [(D(2018, 1, 1) + dt.timedelta(days=rnd.randrange(60)), f"s{i}") for i in range(40)]
    batches = []
    for b in range(4):
        lo = rnd.randrange(50)
        batches += [(b, D(2018, 1, 1) + dt.timedelta(days=lo + rnd.randrange(10)), f"b{b}-{j}") for j in range(5)]
    state = list(stored)
    for b in range(4):
        rows = [(d, v) for bb, d, v in batches if bb == b]
        lo, hi = min(d for d, _ in rows), max(d for d, _ in rows)
        state = [(d, v) for d, v in state if not lo <= d <= hi] + rows
    table = spark.createDataFrame(stored, "base_date date, v string")
    batch_df = spark.createDataFrame(batches, "b int, base_date date, v string")
    got = sorted((r["base_date"], r["v"]) for r in M.replace_date_ranges(table, batch_df, ["b"]).collect())
    assert got == sorted(state)
    single = M.replace_date_range(table, batch_df.where("b = 0").drop("b"))
    assert single.count() == len([1 for d, _ in stored if not (
        min(d for bb, d, _ in batches if bb == 0) <= d <= max(d for bb, d, _ in batches if bb == 0))]) + 5


def test_assign_ids_in_batch_then_row_order(spark):
    df = spark.createDataFrame([(2, 1), (1, 2), (1, 1), (2, 2), (2, 3)], "b int, row_idx int")
    got = sorted((r["b"], r["row_idx"], r["delivery_id"]) for r in M.assign_ids(df, 100, ["b"]).collect())
    assert got == [(1, 1, 100), (1, 2, 101), (2, 1, 102), (2, 2, 103), (2, 3, 104)]


def test_resolve_names_ties_and_unknown(spark):
    dim = spark.createDataFrame([(1, "Norte"), (7, "NORTE"), (3, "Sul")], "platform_id long, platform_name string")
    rows = spark.createDataFrame([("norte",), ("SUL",), ("Leste",)], "name string")
    low = {r["name"]: r["platform_id"] for r in M.resolve_names(rows, dim, "name", "lower").collect()}
    up = {r["name"]: r["platform_id"] for r in M.resolve_names(rows, dim, "name", "upper").collect()}
    assert low == {"norte": 1, "SUL": 3, "Leste": None} and up == {"norte": 7, "SUL": 3, "Leste": None}
    assert [r["name"] for r in M.unresolved_names(rows, dim, "name", "upper").collect()] == ["Leste"]
    probes = spark.createDataFrame([(3,), (9,)], "platform_id long")
    assert [r["platform_id"] for r in M.lookup_by_key(dim, probes, ["platform_id"]).collect()] == [3]
