"""Streaming queries end equal to their batch counterparts once the input is read, also after a restart."""

from milkrun.plans import deliveries, load_jobs, scorecard
from milkrun.session import scratch_folder
from milkrun.sources.warehouse import Warehouse
from milkrun.streaming import jobs as S
from tests.compare import assert_same_rows, rows_of_spark
from tests.test_load_golden import golden_sheets
from tests.workbook_builder import cells, cells_frame, empty_state


def test_daily_totals_stream_equals_batch(spark, sf001):
    got = rows_of_spark(S.stream_daily_platform_totals_job(spark, sf001))
    want = rows_of_spark(deliveries.daily_platform_totals_job(spark, sf001).select(
        "base_date", "platform_id", "deliveries", "volume", "km", "cost"))
    assert_same_rows(got, want)


def test_restart_neither_loses_nor_double_counts(spark, sf001, tmp_path):
    src = tmp_path / "deliveries"
    src.mkdir()
    rows = Warehouse(spark, sf001).delivery
    first, second = rows.randomSplit([0.5, 0.5], seed=7)
    first.write.parquet(str(src / "part1"))
    out = str(tmp_path / "out")
    glob = str(src) + "/*/*.parquet"
    S.stream_daily_platform_totals(spark, glob, out)
    second.write.parquet(str(src / "part2"))
    got = rows_of_spark(S.stream_daily_platform_totals(spark, glob, out))
    want = rows_of_spark(deliveries.daily_platform_totals(rows).select(
        "base_date", "platform_id", "deliveries", "volume", "km", "cost"))
    assert_same_rows(got, want)


def test_scorecard_stream_equals_batch(spark, sf001):
    assert_same_rows(rows_of_spark(S.stream_annual_scorecard_job(spark, sf001)),
                     rows_of_spark(scorecard.annual_scorecard_job(spark, sf001)))


def test_workbook_load_stream_equals_batch(spark, sf001):
    assert_same_rows(rows_of_spark(S.stream_workbook_load_job(spark, sf001)),
                     rows_of_spark(load_jobs.load_workbooks_job(spark, sf001)))


def test_workbook_load_with_scattered_and_late_cells(spark, sf001, tmp_path):
    cells = load_jobs.read_cells(spark, load_jobs.cells_path_of(sf001))
    held_back = cells.where("sheet = 'Indicadores' and row_idx = 1 and col_idx = 2").limit(1).cache()
    assert held_back.count() == 1
    rest = cells.subtract(held_back).cache()
    source, target = str(tmp_path / "arriving"), scratch_folder(spark, "stream-scattered")
    for i, part in enumerate(rest.randomSplit([0.4, 0.3, 0.3], seed=5)):
        part.coalesce(1).write.parquet(f"{source}/part{i}")
    load = lambda: S.stream_workbook_load(spark, f"{source}/*/*.parquet", sf001, target, files_per_batch=1)
    got = rows_of_spark(load())
    batch = scratch_folder(spark, "batch")
    load_jobs.load_cells(spark, rest, sf001, batch)
    assert_same_rows(got, rows_of_spark(Warehouse(spark, batch).delivery))
    assert S.late_cells(spark, target).count() == 0
    held_back.write.parquet(f"{source}/part9")
    assert_same_rows(rows_of_spark(load()), got)
    assert S.late_cells(spark, target).collect() == held_back.collect()


def test_workbook_that_is_still_arriving_waits(spark):
    """The second workbook arrives in two runs; the mark keeps its first half from being loaded. All content is made up."""
    stored, source, target = (scratch_folder(spark, name) for name in ("stored", "arriving", "stream-marked"))
    for name, table in empty_state(spark).items():
        table.write.parquet(f"{stored}/{name}.parquet")
    second = cells("b.xlsx", 2, golden_sheets())
    load = lambda upto: sorted(r["delivery_id"] for r in S.stream_workbook_load(spark, f"{source}/*/*.parquet", stored, target, complete_upto=upto).collect())
    cells_frame(spark, cells("a.xlsx", 1, golden_sheets()) + second[:60]).write.parquet(f"{source}/first")
    assert load(0) == []
    assert load(1) == [1, 2, 3, 4, 5]
    cells_frame(spark, second[60:]).write.parquet(f"{source}/second")
    assert load(2) == [6, 7, 8, 9, 10]
