"""Workbook previews on the hand-made golden workbook (all content made up for the tests)."""

import datetime as dt
from decimal import Decimal

from pyspark.sql import functions as F

from milkrun.operators.sheets import sheet_rows
from milkrun.schemas import TABLES
from tests.test_load_golden import  golden_sheets
from tests.workbook_builder import cells, cells_frame


def golden(spark, extra=()):
    return cells_frame(spark, cells("wb1.xlsx", 1, golden_sheets()) + list(extra))


def platforms(spark):
    return spark.createDataFrame([(1, "Norte"), (2, "São Paulo"), (3, "Sul"), (4, "Leste")], TABLES["platform"])


def test_sheet_rows_restores_blank_rows(spark):
    rows = {r["row_idx"]: r["cells"] for r in sheet_rows(golden(spark), "Roteirização", 3).collect()}
    assert sorted(rows) == list(range(1, 11))
    assert all(c["text_value"] is None and c["num_value"] is None for c in rows[3])
    assert rows[4][2]["text_value"] == "0.6"


def test_sheet_positions_cover_every_row_once_across_blocks(spark):
    from milkrun.operators.sheets import ROW_BLOCK, sheet_positions

    sizes = [0, 1, 2, 3, ROW_BLOCK, ROW_BLOCK + 1, ROW_BLOCK + 2, 2 * ROW_BLOCK + 5]
    extent = spark.createDataFrame(
        [(f"wb{i}.xlsx", i, n, i % 2 == 0) for i, n in enumerate(sizes)] + [("wb_null.xlsx", 99, None, False)],
        "source string, batch_seq long, n_rows int, date1904 boolean")
    got = sheet_positions(extent).groupBy("source").agg(
        F.count("row_idx").alias("rows"), F.countDistinct("row_idx").alias("distinct"),
        F.min("row_idx").alias("lo"), F.max("row_idx").alias("hi"))
    found = {r["source"]: (r["rows"], r["distinct"], r["lo"], r["hi"]) for r in got.collect()}
    for i, n in enumerate(sizes):
        want = (n - 1, n - 1, 1, n - 1) if n >= 2 else None
        assert found.get(f"wb{i}.xlsx") == want, (n, found.get(f"wb{i}.xlsx"))
    assert "wb_null.xlsx" not in found
    assert dict(sheet_positions(extent).dtypes)["row_idx"] == "int"
