"""Hand-worked findings of the cell checks and of the comparison of two delivery states (all rows made up)."""

import datetime as dt
import re
from decimal import Decimal

import pytest

from milkrun.plans.deliveries import delivery_multiset_diff
from milkrun.plans.peer_groups import kpi_clusters
from milkrun.plans.scorecard import KPIS
from milkrun.schemas import TABLES


def test_delivery_states_differ_by_counts_of_equal_rows(spark):
    def state(*sites):
        return spark.createDataFrame([(i, dt.date(2018, 1, 1), 1, "0", site, *[Decimal(1)] * 5) for i, site in enumerate(sites)], TABLES["delivery"])

    before = state("a", "a", "b", None, "c")
    found = delivery_multiset_diff(before, state("b", "a", None, "d")).collect()
    assert {(r["delivery_site"], r["a_rows"], r["b_rows"]) for r in found} == {("a", 2, 1), ("c", 1, 0), ("d", 0, 1)}
    assert delivery_multiset_diff(before, before).count() == 0


def test_clusters_that_do_not_settle_are_an_error(spark):
    points = spark.createDataFrame([(2018, i, *[float(i)] * len(KPIS)) for i in range(8)], ["year", "platform_id", *KPIS])
    with pytest.raises(RuntimeError):
        kpi_clusters(points, k=2, max_iter=1)
    assert kpi_clusters(points, k=2).select("cluster").distinct().count() == 2
