"""Exact quartiles and the outliers they give, against plain versions (figures made up for the tests)."""

import datetime as dt
import math
import random
from decimal import Decimal

from milkrun.operators import quantiles
from milkrun.operators.quantiles import exact_quantiles
from milkrun.plans.deliveries import delivery_kpi_outliers
from milkrun.schemas import TABLES
from milkrun.session import stage


def ranked(values, p, q):
    values = sorted(values)
    return values[math.ceil(len(values) * p / q) - 1]


def test_quantiles_of_uneven_groups(spark):
    pick = random.Random(1)
    groups = {"most": [pick.choice([1.5, 2.0, pick.random()]) for _ in range(3000)], "one": [4.0], "two": [2.0, 1.0], "same": [7.0] * 50,
              "five": [5.0, 1.0, 3.0, 2.0, 4.0]}
    rows = [(g, v) for g, values in groups.items() for v in values] + [("none", None), ("one", None)]
    pick.shuffle(rows)
    frame = spark.createDataFrame(rows, "g string, v double").repartition(7)
    fractions = {"low": (1, 4), "mid": (1, 2), "high": (3, 4), "top": (1, 1)}
    got = {r["g"]: tuple(r[name] for name in fractions) for r in exact_quantiles(frame, ["g"], "v", fractions).collect()}
    assert got == {g: tuple(ranked(values, *f) for f in fractions.values()) for g, values in groups.items()}


def test_quantiles_of_signs_zeros_and_infinities(spark):
    values = [-math.inf, -1e300, -2.0, -1.99, -1e-310, 0.0, 5e-324, 1e-9, 0.5, 0.5001, 3.0, 1e300, math.inf]
    fractions = {f"v{i}": (i + 1, len(values)) for i in range(len(values))}
    frame = spark.createDataFrame([("a", v) for v in reversed(values)], "g string, v double")
    assert list(exact_quantiles(frame, ["g"], "v", fractions).first())[1:] == values


def test_only_values_near_the_sought_ranks_are_sorted(spark, monkeypatch):
    sorted_rows = []

    def watched(frame, purpose):
        staged = stage(frame, purpose)
        if purpose == "sorted-values":
            sorted_rows.append(staged.count())
        return staged

    monkeypatch.setattr(quantiles, "stage", watched)
    frame = spark.range(1, 20_001).selectExpr("id % 2 as g", "cast(id as double) as v")
    got = exact_quantiles(frame, ["g"], "v", {"q1": (1, 4), "q3": (3, 4)}).orderBy("g").collect()
    assert [tuple(r) for r in got] == [(0, 5000.0, 15000.0), (1, 4999.0, 14999.0)]
    assert sorted_rows[0] < 2000


def test_outliers(spark):
    one = lambda i, cost, volume, km, vehicles: (i, dt.date(2018, 1 + i % 12, 1), 1, "0", "", Decimal(cost), Decimal(volume), Decimal(volume), Decimal(km), Decimal(vehicles))
    rows = [one(i, 100 + i, 1000, 10, 1) for i in range(1, 9)] + [one(9, 900, 1000, 0, 1), one(10, 100, 1000, 10, 0)]
    # cost per litre: 0.1 to 0.108 and one of 0.9; all other KPIs are equal or have no divisor.
    found = delivery_kpi_outliers(spark.createDataFrame(rows, TABLES["delivery"])).collect()
    assert [(r["delivery_id"], r["kpi"], r["value"]) for r in found] == [(9, "cost_per_litre", 0.9)]
    q1, q3 = 0.102, 0.107
    assert math.isclose(found[0]["low"], q1 - 1.5 * (q3 - q1)) and math.isclose(found[0]["high"], q3 + 1.5 * (q3 - q1))
