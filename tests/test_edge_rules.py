"""Hand-worked cases at the edges of the rules. All names and figures are made up for the tests."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from milkrun.functions.cells import cell_text
from milkrun.plans import quality
from milkrun.plans.deliveries import payment_code_kind
from milkrun.plans.load import WorkbookLoad
from milkrun.plans.scorecard import annual_scorecard
from milkrun.schemas import TABLES
from milkrun.sources.warehouse import Warehouse, commit_state
from tests.workbook_builder import cells, cells_frame, empty_state

JAN, FEB = dt.date(2018, 1, 1), dt.date(2018, 2, 1)


def table(spark, name, rows):
    frame = spark.createDataFrame(rows, [f.name for f in TABLES[name].fields])
    return frame.select([F.col(f.name).cast(f.dataType) for f in TABLES[name].fields])


def delivery(spark, rows):
    return table(spark, "delivery", [(i, day, p, "0", "s", cost, volume, 1, km, 1) for i, (day, p, cost, volume, km) in enumerate(rows, 1)])


def test_platform_without_targets_cannot_fail_the_scorecard(spark):
    targets = table(spark, "platform_target", [(JAN, 1, 1, 1, 1, 1, 1, 1, 1)])
    everywhere = table(spark, "global_target", [(JAN, 0.5, 0.5)])
    card = lambda rows: annual_scorecard(targets, everywhere, delivery(spark, rows), empty_state(spark)["routing"]).collect()
    good = [(JAN, 1, 10, 100, 5)]
    assert card(good) == card([*good, (JAN, 2, 10, 0, 5)]) and len(card(good)) == 1
    with pytest.raises(Exception):
        card([(JAN, 1, 10, 0, 5)])


def load_routing(spark, grid):
    state = empty_state(spark) | {"platform": spark.createDataFrame([(1, "Norte")], TABLES["platform"])}
    return WorkbookLoad(spark, state, cells_frame(spark, cells("a.xlsx", 1, {"Roteirização": grid})), steps=("routing",)).run()


def test_later_column_of_a_day_wins(spark):
    result = load_routing(spark, [[None, JAN, JAN], ["% Cumprimento"], ["Norte", 0.1, 0.2], [None], ["% Aderência"], ["Norte", 0.3, 0.4]])
    assert [(float(r.compliance), float(r.adherence)) for r in result.tables["routing"].collect()] == [(0.2, 0.4)]
    assert [(r.inserted, r.updated) for r in result.audit.where("inserted + updated > 0").collect()] == [(1, 1)]


def test_labels_are_checked_without_date_columns(spark):
    grid = lambda name: [[None], ["% Cumprimento"], [name], [None], ["% Aderência"], [name]]
    accepted = lambda name: [r.accepted for r in load_routing(spark, grid(name)).validation.collect()]
    assert accepted("Nowhere") == [False] and accepted("Norte") == [True]
    assert load_routing(spark, grid("Norte")).tables["routing"].count() == 0


def test_quality_checks_read_every_month_of_a_managed_warehouse(spark, tmp_path):
    root = str(tmp_path)
    first = delivery(spark, [(JAN, 7, 1, 1, 1), (FEB, 7, 1, 1, 1)])
    commit_state(spark, root, empty_state(spark) | {"delivery": first}, 3)
    commit_state(spark, root, Warehouse(spark, root).tables(), 3, touched_months=[FEB])
    found = quality.orphan_foreign_keys_job(spark, root).where("child_table = 'delivery'").collect()
    assert len(found) == 1 and 2 in found[0].asDict().values()


def test_long_numbers_and_codes(spark):
    frame = spark.createDataFrame([(None, 1e16, "12.0\n"), (None, 123.0, "12.0")], "t string, n double, c string")
    assert [tuple(r) for r in frame.select(cell_text(F.col("t"), F.col("n")), payment_code_kind("c")).collect()] == [
        ("10000000000000000.0", "text"), ("123.0", "numeric")]


def judged(spark, state, rows):
    load = WorkbookLoad(spark, state, cells_frame(spark, rows), steps=("platforms", "platform_targets"))
    return {r.source: r.accepted for r in load.validation(*load.accepted_set()).collect()}


def test_workbook_is_judged_without_platforms_of_rejected_ones(spark):
    state = empty_state(spark) | {
        "platform": spark.createDataFrame([(5, "Xis")], TABLES["platform"]), "platform_target": table(spark, "platform_target", [(JAN, 5, *[1] * 7)])}
    book = lambda n, platform, name, cost: cells(f"{n}.xlsx", n, {
        "Plataforma": [["id", "alias", "name"], [platform, "X", "Xis"]], "Metas Plataforma": [["h"] * 9, [JAN, name, cost, *[1] * 6]]})
    # The first adds a lower id for the stored name, but names an unknown platform. The second repeats a stored target, so its value is not checked.
    rows = book(1, 1, "Nowhere", 1) + book(2, 5, "Xis", 123456)
    assert judged(spark, state, rows) == {"1.xlsx": False, "2.xlsx": True}


def test_chain_of_rejections_settles(spark):
    """Each workbook names the platform that the one before it adds; the first is rejected, so all are."""
    book = lambda n: cells(f"{n}.xlsx", n, {
        "Plataforma": [["id", "alias", "name"], [n, f"a{n}", f"P{n}"]], "Metas Plataforma": [["h"] * 9, [JAN, f"P{n - 1}", *[1] * 7]]})
    assert judged(spark, empty_state(spark), book(1) + book(2) + book(3)) == {f"{n}.xlsx": False for n in (1, 2, 3)}


def test_cells_are_kept_in_order_of_their_sheet(spark):
    rows = [c for n in range(40) for c in cells(f"{n}.xlsx", n, {sheet: [["h"], [n]] for sheet in ("Plataforma", "Indicadores", "Meta Geral")})]
    load = WorkbookLoad(spark, empty_state(spark), cells_frame(spark, rows), steps=("platforms",))
    files = {}
    for r in load.cells.select("sheet", F.input_file_name().alias("file")).collect():
        files.setdefault(r["file"], []).append(r["sheet"])
    assert sum(map(len, files.values())) == 240 and all(sheets == sorted(sheets) for sheets in files.values())
