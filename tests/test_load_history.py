"""A warehouse that grows by several runs keeps one history; every delivery leads back to its sheet row.

All names and figures are made up for the tests.
"""

import datetime as dt
import random
from decimal import Decimal

import pytest
from pyspark.sql import functions as F

from milkrun.plans.load import covering_workbooks, removed_deliveries, restated_months
from milkrun.plans.load_jobs import WORKBOOKS, delivery_lineage, delivery_restatements, load_cells
from milkrun.session import scratch_folder
from milkrun.sources.warehouse import HISTORY, Warehouse, append_rows, read_history
from tests.test_load_golden import HEADER9, JAN, golden_sheets
from tests.workbook_builder import cells, cells_frame, empty_state


def sheets(*deliveries):
    return golden_sheets() | {"Indicadores": [HEADER9, *deliveries]}


def row(date, code):
    return [date, code, "S", "Norte", 1, 1, 1, 1, 1]


@pytest.fixture(scope="module")
def grown(spark):
    """Two runs: the second finds a rejected workbook of the first again, and a new one that replaces January."""
    stored = scratch_folder(spark, "stored")
    for name, table in empty_state(spark).items():
        table.write.parquet(f"{stored}/{name}.parquet")
    target = scratch_folder(spark, "grown")
    first = cells("a.xlsx", 1, golden_sheets()) + cells("b.xlsx", 2, sheets([None] * 9, row(JAN, "X")))
    load_cells(spark, cells_frame(spark, first), stored, target)
    files = {f for f in spark.read.parquet(f"{target}/{HISTORY}/{WORKBOOKS}").inputFiles()}
    second = first + cells("c.xlsx", 3, sheets(row(JAN, "new"), row(JAN, "new")))
    load_cells(spark, cells_frame(spark, second), stored, target)
    return target, files


def test_history_has_one_row_per_workbook_and_run(spark, grown):
    got = {tuple(r) for r in read_history(spark, grown[0], WORKBOOKS).select(
        "source", "version", "accepted", "inserted", "deleted", "first_delivery_id").collect()}
    assert got == {("a.xlsx", 1, True, 5, 0, 1), ("b.xlsx", 1, False, 0, 0, None), ("c.xlsx", 2, True, 2, 2, 6)}


def test_earlier_files_stay_and_unfinished_runs_do_not_count(spark, grown):
    target, files = grown
    path = f"{target}/{HISTORY}/{WORKBOOKS}"
    assert files < set(spark.read.parquet(path).inputFiles())
    stopped = spark.read.parquet(path).limit(1).withColumn("snapshot", F.lit("states/never-committed"))
    assert append_rows(stopped, path) == 1 and append_rows(stopped.limit(0), path) == 0
    assert read_history(spark, target, WORKBOOKS).count() == 3


def test_lineage(spark, grown):
    found = delivery_lineage(Warehouse(spark, grown[0]).delivery, read_history(spark, grown[0], WORKBOOKS))
    assert sorted(map(tuple, found.collect())) == [
        (3, "a.xlsx", 1, 3), (4, "a.xlsx", 1, 4), (5, "a.xlsx", 1, 5), (6, "c.xlsx", 3, 1), (7, "c.xlsx", 3, 2)]


def test_lineage_over_many_id_blocks(spark, monkeypatch):
    monkeypatch.setattr("milkrun.plans.load_jobs.ID_BLOCK", 4)
    outcomes = spark.createDataFrame([("a", 1, True, 6, 10), ("b", 2, False, 0, None), ("c", 3, True, 9, 16)],
                                     "source string, batch_seq long, accepted boolean, inserted long, first_delivery_id long")
    found = {r["delivery_id"]: (r["source"], r["row_idx"]) for r in delivery_lineage(spark.range(8, 27).toDF("delivery_id"), outcomes).collect()}
    assert found == {i: ("a", i - 9) if 10 <= i < 16 else ("c", i - 15) if 16 <= i < 25 else (None, None) for i in range(8, 27)}


def test_removed_deliveries_equal_a_run_per_workbook(spark):
    day = lambda n: dt.date(2018, 1, 1) + dt.timedelta(days=n)
    books = [(4, "a", {1: 2, 5: 3}), (4, "b", {3: 1}), (6, "a", {2: 4, 9: 1}), (7, "c", {30: 1}), (9, "d", {0: 1, 9: 2})]
    state = {n: 10 + n for n in range(12)}
    wanted = {}
    stored = spark.createDataFrame([(day(n),) for n, rows in state.items() for _ in range(rows)], "base_date date")
    for seq, source, rows in books:
        wanted[seq, source] = sum(state.pop(n, 0) for n in range(min(rows), max(rows) + 1))
        state |= rows
    days = spark.createDataFrame([(seq, source, day(n), c) for seq, source, rows in books for n, c in rows.items()],
                                 "batch_seq long, source string, base_date date, rows long")
    got = {(r["batch_seq"], r["source"]): r["deleted"] for r in removed_deliveries(covering_workbooks(days), days, stored).collect()}
    assert got == {book: n for book, n in wanted.items() if n}


def test_restated_months_equal_a_run_per_workbook(spark):
    """Random workbooks over three months, applied one by one in plain Python."""
    rng = random.Random(5)
    day = lambda n: dt.date(2018, 1, 1) + dt.timedelta(days=n)
    figures = lambda: (rng.randint(1, 3), rng.randint(0, 2), rng.randint(0, 2))
    state = {(p, n): figures() for p in (1, 2) for n in range(0, 90, 7)}
    kinds = "platform_id long, base_date date, deliveries long, volume decimal(22,0), cost decimal(22,2)"
    row = lambda key, f: (key[0], day(key[1]), f[0], Decimal(f[1]), Decimal(f[2]))
    stored = spark.createDataFrame([row(k, f) for k, f in state.items()], kinds)

    def months():
        sums = {}
        for (p, n), f in state.items():
            sums[p, day(n).replace(day=1)] = tuple(map(sum, zip(f, sums.get((p, day(n).replace(day=1)), (0, 0, 0)))))
        return sums

    own, wanted = [], {}
    for seq in range(12):
        start = rng.randrange(80)
        rows = {(rng.choice([1, 2, 3]), start + rng.randrange(25)): figures() for _ in range(rng.randint(1, 5))}
        if seq == 11:  # the workbook before it once more: nothing changes
            rows = last
        last, before, covered = rows, months(), [n for _, n in rows]
        state = {k: f for k, f in state.items() if not min(covered) <= k[1] <= max(covered)} | rows
        after, own = months(), own + [(seq, "w", *row(k, f)) for k, f in rows.items()]
        for key in before.keys() | after.keys():
            old, new = before.get(key, (0, 0, 0)), after.get(key, (0, 0, 0))
            if old != new:
                wanted[(seq, *key)] = tuple(x for pair in zip(old, new) for x in pair)
    own = spark.createDataFrame(own, f"batch_seq long, source string, {kinds}")
    got = {tuple(r)[1:4]: tuple(r)[4:] for r in restated_months(covering_workbooks(own), own, stored).collect()}
    assert got == wanted and not any(seq == 11 for seq, *_ in wanted)


def test_restatements_are_kept_on_request(spark, grown):
    assert delivery_restatements(spark, grown[0]).collect() == []
    target = scratch_folder(spark, "restated")
    later = cells("c.xlsx", 3, golden_sheets() | {"Indicadores": [HEADER9, row(JAN, "new")]})
    load_cells(spark, cells_frame(spark, later), grown[0], target, keep_restatements=True)
    (found,) = delivery_restatements(spark, target).where(F.col("month") == JAN).collect()
    assert (found["source"], found["old_deliveries"], found["new_deliveries"], found["new_volume"]) == ("c.xlsx", 2, 1, 1)
