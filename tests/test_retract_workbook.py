"""Taking back a workbook leaves the tables that a load without it gives. All names and figures are made up for the test."""

from decimal import Decimal

from milkrun.plans.load_jobs import (
    RETRACTED, WORKBOOKS, delivery_lineage, load_cells, retract_workbook, workbook_with_most_deliveries,
)
from milkrun.schemas import TABLES
from milkrun.session import scratch_folder
from milkrun.sources.warehouse import Warehouse, read_history
from tests.test_load_golden import APR, D, HEADER9, JAN, MAR, golden_sheets
from tests.workbook_builder import cells, cells_frame, empty_state


def sheets(platforms, targets, *deliveries):
    return golden_sheets() | {"Plataforma": [["id", "alias", "name"], *platforms], "Metas Plataforma": [HEADER9, *targets],
                              "Indicadores": [HEADER9, *deliveries]}


def row(date, platform):
    return [date, "x", "S", platform, 1, 1, 1, 1, 1]


def test_retract(spark):
    target_row = [JAN, "Norte", 0.1, 1, 1, 1, 1, 1, 1]
    first = cells("a.xlsx", 1, golden_sheets())
    # Adds two platforms: one that the third workbook needs, and a second "Norte", which has no target yet.
    wrong = cells("b.xlsx", 2, sheets([[9, "X", "Nova"], [0, "N0", "norte"]], [], row(JAN, "Nova")))
    needs_it = cells("c.xlsx", 3, sheets([], [], row(MAR, "Nova")))
    # Two targets for one platform and month are an error while they are new, and ignored once that target is stored.
    suffers = cells("d.xlsx", 4, sheets([], [target_row, target_row], row(APR, "Leste")))
    stored = [(i, date, 1, "0", "", *[Decimal(1)] * 5) for i, date in ((0, D(2017, 12, 1)), (1, JAN))]
    folder, target = scratch_folder(spark, "stored"), scratch_folder(spark, "retracted")
    for name, table in (empty_state(spark) | {"delivery": spark.createDataFrame(stored, TABLES["delivery"])}).items():
        table.write.parquet(f"{folder}/{name}.parquet")
    everything = cells_frame(spark, first + wrong + needs_it + suffers)
    load_cells(spark, everything, folder, target)
    accepted = lambda: {(r["source"], r["version"]): r["accepted"] for r in read_history(spark, target, WORKBOOKS).collect()}
    assert accepted() == {("a.xlsx", 1): True, ("b.xlsx", 1): True, ("c.xlsx", 1): True, ("d.xlsx", 1): False}
    ids = lambda: sorted(r[0] for r in Warehouse(spark, target).delivery.select("delivery_id").collect())
    assert ids() == [0, 4, 6, 7, 8]
    assert workbook_with_most_deliveries(Warehouse(spark, target)) == ("a.xlsx", 1)

    retract_workbook(spark, everything, folder, target, "b.xlsx", 2)
    assert ids() == [0, 2, 3, 4, 5, 9]
    assert {k: v for k, v in accepted().items() if k[1] == 2} == {("b.xlsx", 2): False, ("c.xlsx", 2): False, ("d.xlsx", 2): True}
    assert read_history(spark, target, WORKBOOKS).where(f"reason = '{RETRACTED}'").count() == 1
    lineage = delivery_lineage(Warehouse(spark, target).delivery, read_history(spark, target, WORKBOOKS))
    assert {r["delivery_id"]: r["source"] for r in lineage.collect()} == {0: None, 9: "d.xlsx"} | dict.fromkeys((2, 3, 4, 5), "a.xlsx")

    without = load_cells(spark, cells_frame(spark, first + needs_it + suffers), folder, scratch_folder(spark, "without"))
    rows = lambda root, name: sorted(map(tuple, Warehouse(spark, root).table(name).drop("delivery_id").collect()), key=str)
    for name in TABLES:
        assert rows(target, name) == rows(without, name), name
