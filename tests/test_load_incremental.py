"""Loading all workbooks in one run equals loading them one run at a time, ids included."""

from pyspark.sql import functions as F

from milkrun.plans.load_jobs import cells_path_of, load_cells, read_cells
from milkrun.schemas import TABLE_NAMES
from milkrun.session import scratch_folder
from milkrun.sources.warehouse import Warehouse


def _same(a, b):
    return a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_one_run_equals_run_per_workbook(spark, sf001):
    cells = read_cells(spark, cells_path_of(sf001))
    together = scratch_folder(spark, "together")
    load_cells(spark, cells, sf001, together)
    one_by_one = scratch_folder(spark, "one-by-one")
    order = [tuple(r) for r in cells.select("batch_seq", "source").distinct().orderBy("batch_seq", "source").collect()]
    for batch_seq, source in order:
        load_cells(spark, cells.where((F.col("batch_seq") == batch_seq) & (F.col("source") == source)),
                   sf001, one_by_one)
    a, b = Warehouse(spark, together), Warehouse(spark, one_by_one)
    for t in TABLE_NAMES:
        assert _same(a.table(t), b.table(t)), t
    assert a.next_delivery_id == b.next_delivery_id
    again = load_cells(spark, cells, sf001, one_by_one)
    assert Warehouse(spark, again).version == b.version


def test_commits_rewrite_only_touched_months(spark, sf001):
    cells = read_cells(spark, cells_path_of(sf001))
    order = [tuple(r) for r in cells.select("batch_seq", "source").distinct().orderBy("batch_seq", "source").collect()]
    target = scratch_folder(spark, "months")
    first_bs, first_src = order[0]
    load_cells(spark, cells.where((F.col("batch_seq") == first_bs) & (F.col("source") == first_src)), sf001, target)
    before = {r["month"]: r["path"] for r in Warehouse(spark, target).month_manifest().collect()}
    load_cells(spark, cells, sf001, target)
    after_wh = Warehouse(spark, target)
    after = {r["month"]: r["path"] for r in after_wh.month_manifest().collect()}
    touched = {m for m in after if after[m] != before.get(m)} | (set(before) - set(after))
    untouched = set(before) & set(after) - touched
    assert untouched, "a later load should leave some months in place"
    assert all(after[m] == before[m] for m in untouched)
    months = {r["m"] for r in after_wh.delivery.select(F.trunc("base_date", "month").alias("m")).distinct().collect()}
    assert months == set(after)
