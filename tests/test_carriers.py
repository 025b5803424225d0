"""Merging carriers and their shares, and the cost bridge, on hand-worked rows made up for the tests."""

import datetime as dt
from decimal import Decimal

import pytest

from milkrun.plans.carriers import carrier_cost_benchmark, carrier_delivery_share, merge_carriers, replaced_carriers
from milkrun.plans.scorecard import cost_per_litre_bridge
from milkrun.schemas import TABLES
from milkrun.session import scratch_folder
from tests.workbook_builder import empty_state

LINKS = "delivery_id long, carrier_id long"


def delivery(i, date, platform, cost, volume, km=1):
    return (i, date, platform, "0", "", Decimal(cost), Decimal(volume), Decimal(volume), Decimal(km), Decimal(1))


def test_merge_in_one_commit(spark):
    folder = scratch_folder(spark, "plain")
    tables = empty_state(spark) | {
        "carrier": spark.createDataFrame([(5, "Trans  Norte "), (2, "trans norte"), (9, "TRANS\tNORTE"), (3, " "), (4, ""), (7, "Ávila"), (8, "Avila")], TABLES["carrier"]),
        "carrier_alias": spark.createDataFrame([("a", 5), ("b", 2), ("c", 9), ("d", 77), ("e", 4)], TABLES["carrier_alias"]),
        "delivery_carrier": spark.createDataFrame([(1, 9), (2, 9), (3, None), (4, 77), (5, 7), (6, 2)], LINKS)}
    for name, table in tables.items():
        table.write.parquet(f"{folder}/{name}.parquet")
    target = scratch_folder(spark, "merged")
    w = merge_carriers(spark, folder, target)
    rows = lambda df: sorted(map(tuple, df.collect()), key=str)
    merged = {name: rows(w.table(name)) for name in ("carrier", "carrier_alias", "delivery_carrier")}
    assert merged == {
        "carrier": [(2, "trans norte"), (3, " "), (4, ""), (7, "Ávila"), (8, "Avila")],
        "carrier_alias": [("a", 2), ("b", 2), ("c", 2), ("d", 77), ("e", 4)],
        "delivery_carrier": [(1, 2), (2, 2), (3, None), (4, 77), (5, 7), (6, 2)]}
    assert rows(replaced_carriers(spark, target)) == [(5, 2, 1), (9, 2, 1)]
    assert w.delivery.count() == 0 and w.platform.count() == 0  # read from where they were
    again = merge_carriers(spark, target)
    assert again.version == 2 and {name: rows(again.table(name)) for name in merged} == merged
    assert replaced_carriers(spark, target).count() == 2


def test_shares_add_up(spark):
    day = dt.date(2018, 1, 1)
    deliveries = spark.createDataFrame([delivery(i, day, 1, 1, v) for i, v in enumerate([10, 20, 30, 40])], TABLES["delivery"])
    links = spark.createDataFrame([(0, 1), (1, 1), (2, None), (9, 1)], LINKS)
    carriers = spark.createDataFrame([(1, "A "), (2, "B")], TABLES["carrier"])
    got = {tuple(r) for r in carrier_delivery_share(deliveries, links, carriers).collect()}
    assert got == {(1, "A ", 2, Decimal(30), 0.5, 0.3), (None, None, 2, Decimal(70), 0.5, 0.7)}
    assert carrier_delivery_share(deliveries.limit(0), links, carriers).collect() == []


def test_cost_benchmark_shares_out_each_platform(spark):
    day = dt.date(2018, 1, 1)
    rows = [delivery(1, day, 1, 90, 10), delivery(2, day, 1, 30, 30), delivery(3, day, 2, 5, 0), delivery(4, day, 2, 7, 0),
            delivery(5, day, 1, 0, 0), delivery(6, dt.date(2019, 1, 1), 1, 8, 2)]
    links = spark.createDataFrame([(1, 1), (2, 2), (3, 1), (5, 3), (6, 1)], LINKS)
    got = {(r["year"], r["carrier_id"]): tuple(r)[2:] for r in carrier_cost_benchmark(spark.createDataFrame(rows, TABLES["delivery"]), links).collect()}
    # Platform 1 cost 120 for 40 litres; platform 2 delivered nothing, so its carriers are expected to cost what they did.
    assert got == {(2018, 1): (2, 10, 95, 35.0, pytest.approx(95 / 35)), (2018, 2): (1, 30, 30, 90.0, pytest.approx(1 / 3)),
                   (2018, None): (1, 0, 7, 7.0, 1.0), (2018, 3): (1, 0, 0, 0.0, None), (2019, 1): (1, 2, 8, 8.0, 1.0)}


def test_bridge_adds_up_to_the_change(spark):
    rows = [delivery(1, dt.date(2017, 5, 1), 1, 100, 1000), delivery(2, dt.date(2017, 5, 1), 2, 300, 1000), delivery(3, dt.date(2018, 5, 1), 1, 450, 3000),
            delivery(4, dt.date(2018, 5, 1), 3, 400, 1000), delivery(5, dt.date(2020, 5, 1), 1, 1, 1)]
    got = {(r["year"], r["platform_id"]): tuple(r)[2:] for r in cost_per_litre_bridge(spark.createDataFrame(rows, TABLES["delivery"])).collect()}
    # 2017: 0.1 and 0.3 at half each, 0.2 overall. 2018: 0.15 at three quarters and 0.4 at one quarter, 0.2125 overall.
    assert got == {
        (2018, 1): (0.15, 0.1, pytest.approx(0.75 * 0.05), pytest.approx(0.25 * -0.1)), (2018, 2): (None, 0.3, 0, pytest.approx(-0.5 * 0.1)),
        (2018, 3): (0.4, None, pytest.approx(0.25 * 0.2), 0)}
    assert sum(r[2] + r[3] for r in got.values()) == pytest.approx(0.2125 - 0.2)
