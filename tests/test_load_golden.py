"""A hand-worked six-sheet workbook through the full load, then reloads and broken variants.

All names and figures are made up for the test.
"""

import datetime as dt
from decimal import Decimal

import pytest

from milkrun.plans.load import WorkbookLoad
from milkrun.plans.scorecard import annual_scorecard
from tests.workbook_builder import cells, cells_frame, empty_state

D = dt.date
JAN, FEB, MAR, APR = D(2018, 1, 1), D(2018, 2, 1), D(2018, 3, 1), D(2018, 4, 1)
HEADER9 = ["h"] * 9


def golden_sheets():
    return {
        "Plataforma": [["id", "alias", "name"], [1, "NTE", "Norte"], [1, "nte", "Norte Novo"],
                       [2, "SP", "São Paulo"], [3, "SP", "Sul"], [4, "LST", "Leste"]],
        "Transportadora": [["id", "alias", "name"], [10, "TA", "Trans A"], [10, "T.A.", "Trans A"],
                           [20, "TB", "Trans B"]],
        "Roteirização": [[None, JAN, FEB], ["% CUMPRIMENTO"], ["Norte", 0.9, None], [None],
                         ["são paulo", 0.8, "0.6"], ["Sul", 0.5, 0.5], ["% Aderência"],
                         ["SÃO PAULO", 0, None], ["norte", 0.7, 0.9], ["Norte", 0.1, 0.1], ["Sul", 0.4, 0.4]],
        "Meta Geral": [["d", "c", "a"], [JAN, 0.90, 0.80], [FEB, 0.96, 0.90]],
        "Metas Plataforma": [HEADER9,
                             [JAN, "Norte", 0.10, 1000, 10, 100, 2, 100, 500],
                             [FEB, "NORTE", 0.20, 1000, 10, 200, 2, None, 700],
                             [MAR, "Norte", 0.90, 1000, 10, 900, 2, 900, 900],
                             [JAN, "São Paulo", 0.30, 500, 10, 150, 1, 55, 400],
                             [FEB, "Sul", 0.40, 600, 10, 240, 2, 60, 300]],
        "Indicadores": [HEADER9,
                        [JAN, 123, "A", "norte", 100, 1000, 40, 10, 1],
                        [JAN, 123, "A", "norte", 100, 1000, 40, 10, 1],
                        [FEB, None, None, "NORTE", 600, 1999.5, 70, 30, 3],
                        [MAR, "P9", "B", "São Paulo", 50, 500, 20, None, None],
                        [APR, "P10", "C", "Leste", 10, 100, 5, 5, 1]],
    }


def collect(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


@pytest.fixture(scope="module")
def golden(spark):
    state = empty_state(spark)
    result = WorkbookLoad(spark, state, cells_frame(spark, cells("wb1.xlsx", 1, golden_sheets()))).run()
    return result


def test_dimensions(golden):
    t = golden.tables
    assert collect(t["platform"], "platform_id", "platform_name") == [
        (1, "Norte"), (2, "São Paulo"), (3, "Sul"), (4, "Leste")]
    assert collect(t["platform_alias"], "alias", "platform_id") == [("LST", 4), ("NTE", 1), ("SP", 2), ("nte", 1)]
    assert collect(t["carrier"], "carrier_id", "carrier_name") == [(10, "Trans A"), (20, "Trans B")]
    assert collect(t["carrier_alias"], "alias", "carrier_id") == [("T.A.", 10), ("TA", 10), ("TB", 20)]


def test_routing_crosstab(golden):
    got = collect(golden.tables["routing"], "base_date", "platform_id", "compliance", "adherence")
    assert got == [
        (JAN, 1, Decimal("0.900"), Decimal("0.700")), (JAN, 2, Decimal("0.800"), Decimal("0.000")),
        (FEB, 1, Decimal("0.000"), Decimal("0.900")), (FEB, 2, Decimal("0.600"), Decimal("0.000")),
    ]


def test_targets(golden):
    assert len(golden.tables["global_target"].collect()) == 2
    pt = collect(golden.tables["platform_target"], "base_date", "platform_id", "volume_per_km")
    assert pt == [(JAN, 1, Decimal("100.0000")), (JAN, 2, Decimal("55.0000")), (FEB, 1, Decimal("0.0000")),
                  (FEB, 3, Decimal("60.0000")), (MAR, 1, Decimal("900.0000"))]


def test_deliveries(golden):
    got = collect(golden.tables["delivery"], "delivery_id", "base_date", "platform_id", "payment_code",
                  "delivery_site", "volume")
    assert got == [
        (1, JAN, 1, "123.0", "A", Decimal("1000")), (2, JAN, 1, "123.0", "A", Decimal("1000")),
        (3, FEB, 1, "0", "", Decimal("2000")), (4, MAR, 2, "P9", "B", Decimal("500")),
        (5, APR, 4, "P10", "C", Decimal("100")),
    ]
    assert golden.next_delivery_id == 6


def test_audit_counts(golden):
    counts = {r["step"]: (r["inserted"], r["updated"], r["deleted"]) for r in golden.audit.collect()}
    assert counts["platforms"] == (8, 0, 0)
    assert counts["carriers"] == (5, 0, 0)
    assert counts["routing"] == (4, 0, 0)
    assert counts["deliveries"] == (5, 0, 0)


def test_golden_scorecard(golden):
    t = golden.tables
    card = annual_scorecard(t["platform_target"], t["global_target"], t["delivery"], t["routing"])
    rows = {r["platform_id"]: r for r in card.collect()}
    assert sorted(rows) == [1, 2, 3]
    one = rows[1]
    assert one["target_volume_per_vehicle"] == pytest.approx(600)
    assert one["volume_per_vehicle"] == pytest.approx(30)
    assert one["target_density"] == pytest.approx(50)
    assert one["density"] == pytest.approx(80)
    assert one["target_cost_per_litre"] == pytest.approx(0.15)
    assert one["cost_per_litre"] == pytest.approx(0.2)
    assert one["target_compliance"] == pytest.approx(0.93)
    assert one["compliance"] == pytest.approx(0.9)
    assert one["adherence"] == pytest.approx(0.8)
    two = rows[2]
    assert (two["volume_per_vehicle"], two["density"], two["cost_per_litre"]) == (0, 0, 0)
    assert two["compliance"] == pytest.approx(0.7) and two["adherence"] is None
    three = rows[3]
    assert three["volume_per_vehicle"] is None and three["compliance"] is None


def test_same_workbook_again_changes_only_ids(spark):
    rows = cells("wb1.xlsx", 1, golden_sheets()) + cells("wb1-again.xlsx", 2, golden_sheets())
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    ids = sorted(r["delivery_id"] for r in result.tables["delivery"].collect())
    assert ids == [6, 7, 8, 9, 10]
    counts = {(r["source"], r["step"]): (r["inserted"], r["updated"], r["deleted"]) for r in result.audit.collect()}
    assert counts[("wb1-again.xlsx", "routing")] == (0, 4, 0)
    assert counts[("wb1-again.xlsx", "deliveries")] == (5, 0, 5)
    assert counts[("wb1-again.xlsx", "platforms")] == (0, 0, 0)


def test_range_replace_removes_all_platforms_in_range(spark):
    second = {k: v for k, v in golden_sheets().items()}
    second["Indicadores"] = [HEADER9, [JAN, "X", "S", "Norte", 1, 1, 1, 1, 1], [MAR, "Y", "S", "Norte", 1, 1, 1, 1, 1]]
    rows = cells("wb1.xlsx", 1, golden_sheets()) + cells("wb2.xlsx", 2, second)
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    ids = sorted(r["delivery_id"] for r in result.tables["delivery"].collect())
    assert ids == [5, 6, 7]


@pytest.mark.parametrize("name", ["NTE", "Sao Paulo", "Norte "])
def test_unresolvable_platform_rejects_workbook(spark, name):
    bad = {k: v for k, v in golden_sheets().items()}
    bad["Indicadores"] = [HEADER9, [JAN, "X", "S", name, 1, 1, 1, 1, 1]]
    rows = cells("wb1.xlsx", 1, golden_sheets()) + cells("bad.xlsx", 2, bad)
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    v = {r["source"]: r for r in result.validation.collect()}
    assert v["wb1.xlsx"]["accepted"] and not v["bad.xlsx"]["accepted"]
    assert (v["bad.xlsx"]["sheet"], v["bad.xlsx"]["reason"]) == ("Indicadores", "unknown_platform")
    assert len(result.tables["delivery"].collect()) == 5


def test_new_target_date_twice_rejects(spark):
    bad = {k: v for k, v in golden_sheets().items()}
    bad["Meta Geral"] = [["d", "c", "a"], [MAR, 0.9, 0.8], [MAR, 0.9, 0.8], [JAN, None, None]]
    rows = cells("wb1.xlsx", 1, golden_sheets()) + cells("bad.xlsx", 2, bad)
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    v = {r["source"]: r for r in result.validation.collect()}
    assert (v["bad.xlsx"]["sheet"], v["bad.xlsx"]["reason"]) == ("Meta Geral", "duplicate_key")


def test_platform_added_by_earlier_workbook_resolves(spark):
    later = {k: v for k, v in golden_sheets().items()}
    later["Plataforma"] = [["id", "alias", "name"], [0, "ZR", "Zero"]]
    later["Indicadores"] = [HEADER9, [D(2018, 5, 1), "X", "S", "ZERO", 1, 1, 1, 1, 1]]
    third = {k: v for k, v in golden_sheets().items()}
    third["Plataforma"] = [["id", "alias", "name"]]
    third["Indicadores"] = [HEADER9, [D(2018, 6, 1), "X", "S", "zero", 1, 1, 1, 1, 1]]
    rows = (cells("wb1.xlsx", 1, golden_sheets()) + cells("wb2.xlsx", 2, later)
            + cells("wb3.xlsx", 3, third))
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    assert all(r["accepted"] for r in result.validation.collect())
    got = {r["base_date"]: r["platform_id"] for r in result.tables["delivery"].collect()}
    assert got[D(2018, 5, 1)] == 0 and got[D(2018, 6, 1)] == 0


def test_rejected_platform_workbook_hides_its_platform(spark):
    broken = {k: v for k, v in golden_sheets().items()}
    broken["Plataforma"] = [["id", "alias", "name"], [9, "NV", "Nova"]]
    broken["Indicadores"] = [HEADER9, [D(2018, 5, 1), "X", "S", "Nova", 1, 1, 1, 1, 1], [None] * 9,
                             [D(2018, 5, 2), "X", "S", "Nova", 1, 1, 1, 1, 1]]
    after = {k: v for k, v in golden_sheets().items()}
    after["Plataforma"] = [["id", "alias", "name"]]
    after["Indicadores"] = [HEADER9, [D(2018, 6, 1), "X", "S", "NOVA", 1, 1, 1, 1, 1]]
    rows = cells("wb1.xlsx", 1, golden_sheets()) + cells("b.xlsx", 2, broken) + cells("c.xlsx", 3, after)
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    v = {r["source"]: r for r in result.validation.collect()}
    assert v["b.xlsx"]["reason"] == "blank_row" and v["b.xlsx"]["row_idx"] == 2
    assert v["c.xlsx"]["reason"] == "unknown_platform"


def test_blank_header_date_fails_without_row(spark):
    bad = {k: v for k, v in golden_sheets().items()}
    bad["Roteirização"] = [[None, JAN, None], ["% Cumprimento"], ["Norte", 0.9, 0.9], [None], ["% Aderência"],
                           ["Norte", 0.5, 0.5]]
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, cells("bad.xlsx", 1, bad))).run()
    v = result.validation.first()
    assert (v["accepted"], v["sheet"], v["row_idx"], v["reason"]) == (False, "Roteirização", None, "bad_date")


def test_missing_marker_and_partner(spark):
    no_marker = {k: v for k, v in golden_sheets().items()}
    no_marker["Roteirização"] = [[None, JAN], ["Norte", 0.9]]
    no_partner = {k: v for k, v in golden_sheets().items()}
    no_partner["Roteirização"] = [[None, JAN], ["% Cumprimento"], ["Norte", 0.9], [None], ["% Aderência"],
                                  ["Sul", 0.5]]
    rows = cells("m.xlsx", 1, no_marker) + cells("p.xlsx", 2, no_partner)
    result = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows)).run()
    v = {r["source"]: (r["sheet"], r["row_idx"], r["reason"]) for r in result.validation.collect()}
    assert v["m.xlsx"] == ("Roteirização", None, "missing_marker")
    assert v["p.xlsx"] == ("Roteirização", 2, "missing_partner")
