"""Property tests: operators equal their row-by-row definitions; results do not depend on partitioning."""

import datetime as dt

from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from milkrun.operators import changes as M
from milkrun.plans import scorecard
from milkrun.sources.warehouse import Warehouse
from tests.compare import assert_same_rows, rows_of_spark

DAY0 = dt.date(2018, 1, 1)
days = st.integers(min_value=0, max_value=40).map(lambda d: DAY0 + dt.timedelta(days=d))
SETTINGS = settings(max_examples=12, deadline=None, suppress_health_check=list(HealthCheck))


@SETTINGS
@given(stored=st.lists(days, max_size=12),
       batches=st.lists(st.lists(days, min_size=0, max_size=5), min_size=1, max_size=4))
def test_range_replacement_matches_sequential(spark, stored, batches):
    state = [(d, f"s{i}") for i, d in enumerate(stored)]
    rows = []
    for b, ds in enumerate(batches):
        mine = [(d, f"b{b}-{j}") for j, d in enumerate(ds)]
        rows += [(b, d, v) for d, v in mine]
        if mine:
            lo, hi = min(mine)[0], max(mine)[0]
            state = [(d, v) for d, v in state if not lo <= d <= hi]
        state += mine
    table = spark.createDataFrame([(d, v) for d, v in [(d, f"s{i}") for i, d in enumerate(stored)]],
                                  "base_date date, v string")
    batch_df = spark.createDataFrame(rows, "b int, base_date date, v string")
    got = sorted((r["base_date"], r["v"]) for r in M.replace_date_ranges(table, batch_df, ["b"]).collect())
    assert got == sorted(state)


@SETTINGS
@given(stored=st.dictionaries(st.sampled_from("abcde"), st.integers(0, 9), max_size=4),
       batch=st.lists(st.tuples(st.sampled_from("abcdef"), st.integers(0, 9)), max_size=8))
def test_upsert_and_insert_match_sequential(spark, stored, batch):
    ups, ins = dict(stored), dict(stored)
    for k, v in batch:
        ups[k] = v
        ins.setdefault(k, v)
    table = spark.createDataFrame(sorted(stored.items()), "k string, v int")
    b = spark.createDataFrame([(k, v, i) for i, (k, v) in enumerate(batch)], "k string, v int, o int")
    assert {r["k"]: r["v"] for r in M.upsert(table, b, ["k"], ["o"]).collect()} == ups
    assert {r["k"]: r["v"] for r in M.insert_if_absent(table, b, ["k"], ["o"]).collect()} == ins


def test_scorecard_independent_of_partitioning(spark, sf001):
    w = Warehouse(spark, sf001)
    base = rows_of_spark(scorecard.annual_scorecard(w.platform_target, w.global_target, w.delivery, w.routing))
    for n in (1, 13):
        again = scorecard.annual_scorecard(w.platform_target.repartition(n), w.global_target,
                                           w.delivery.repartition(n, "platform_id"), w.routing.repartition(n))
        assert_same_rows(rows_of_spark(again), base)
