"""Laying sparse workbook cells out as sheet rows and cross-tab blocks.

Cells arrive one row per non-empty cell. A workbook is a distinct
``(source, batch_seq)``; identical cell rows (the same workbook listed twice)
count once. Row order matters to the loaders, so positions stay columns.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.functions.cells import cell_text, is_blank
from milkrun.schemas import CELLS, MARKER_ADHERENCE, MARKER_COMPLIANCE, SHEET_ROUTING

WB = ["source", "batch_seq"]


def workbook_order() -> Column:
    """Load order of workbooks: ascending batch_seq, ties by source."""
    return F.struct(F.col("batch_seq"), F.col("source"))


def distinct_cells(cells: DataFrame, by: list[str] | None = None) -> DataFrame:
    """The declared cell columns with identical rows counted once.

    With ``by``, rows that are equal in these columns come to one task, sorted, so that
    grouping by them needs no other shuffle or sort. It is meant for columns that few rows share.
    """
    cells = cells.select([F.col(f.name).cast(f.dataType) for f in CELLS.fields])
    if not by:
        return cells.distinct()
    identical = Window.partitionBy(*by, *[c for c in cells.columns if c not in by]).orderBy(*by)  # any order will do
    return cells.repartition(*by).withColumn("copy", F.row_number().over(identical)).where("copy = 1").drop("copy")


def workbooks(cells: DataFrame) -> DataFrame:
    return cells.select(*WB).distinct()


def sheet_extent(cells: DataFrame, sheet: str) -> DataFrame:
    """One row per workbook having ``sheet``: its extent and date epoch."""
    return cells.where(F.col("sheet") == sheet).groupBy(*WB).agg(
        F.max("n_rows").alias("n_rows"), F.max("n_cols").alias("n_cols"), F.max("date1904").alias("date1904"))


def _index_range(lo: Column, hi_exclusive: Column) -> Column:
    """[lo, hi) as an int array; empty when hi <= lo."""
    return F.when(hi_exclusive > lo, F.sequence(lo, hi_exclusive - 1)).otherwise(F.array().cast("array<int>"))


def sheet_grid(cells: DataFrame, sheet: str, width: int) -> DataFrame:
    """Rows 1..n_rows-1 of ``sheet`` in every workbook, blank rows included.

    Columns: source, batch_seq, row_idx, date1904, t0, n0, ..., t{width-1}, n{width-1}
    (text and number of each of the first ``width`` columns; both NULL when blank).
    """
    s = cells.where((F.col("sheet") == sheet) & (F.col("row_idx") >= 1) & (F.col("col_idx") < width)
                    & (F.col("col_idx") >= 0))
    aggs = []
    for i in range(width):
        aggs.append(F.max(F.when(F.col("col_idx") == i, F.col("text_value"))).alias(f"t{i}"))
        aggs.append(F.max(F.when(F.col("col_idx") == i, F.col("num_value"))).alias(f"n{i}"))
    pivot = s.groupBy(*WB, "row_idx").agg(*aggs)
    return sheet_positions(sheet_extent(cells, sheet)).join(pivot, [*WB, "row_idx"], "left")


# Rows of one sheet are generated in blocks of this many positions.
ROW_BLOCK = 65536


def sheet_positions(extent: DataFrame) -> DataFrame:
    """Row positions 1..n_rows-1 of every sheet in ``extent``: source, batch_seq, date1904, row_idx.

    Positions are made in blocks of ``ROW_BLOCK``: the blocks are spread over
    tasks by hash before each is expanded, so a very long sheet is neither
    generated by one task nor held as one long array.
    """
    n_blocks = F.floor((F.col("n_rows") + (ROW_BLOCK - 2)) / ROW_BLOCK).cast("int")
    blocks = extent.select(*WB, "date1904", "n_rows", F.explode(_index_range(F.lit(0), n_blocks)).alias("block"))
    start = F.col("block") * ROW_BLOCK + 1
    end = F.when(F.col("n_rows") - start < ROW_BLOCK, F.col("n_rows")).otherwise(start + ROW_BLOCK)
    return blocks.repartition(*WB, "block").select(
        *WB, "date1904", F.explode(_index_range(start, end)).alias("row_idx"))


def blank_row(width: int) -> Column:
    cond = F.lit(True)
    for i in range(width):
        cond = cond & is_blank(F.col(f"t{i}"), F.col(f"n{i}"))
    return cond


def sheet_rows(cells: DataFrame, sheet: str = "Indicadores", width: int = 9) -> DataFrame:
    """Positional rows of one flat sheet: ``cells`` holds ``width`` (text_value, num_value) entries."""
    grid = sheet_grid(distinct_cells(cells), sheet, width)
    entries = F.array(*[
        F.struct(F.col(f"t{i}").alias("text_value"), F.col(f"n{i}").alias("num_value")) for i in range(width)
    ])
    return grid.select(*WB, F.col("row_idx").cast("int"), entries.alias("cells"))


# ---- the routing cross-tab ----------------------------------------------------------------------

def routing_layout(cells: DataFrame, spacer_rows: int = 1) -> dict[str, DataFrame]:
    """Markers, block-1 labels with their partners, header dates and value cells of each cross-tab.

    Block 1 holds the rows after c (compliance) up to the ``spacer_rows`` above a, block 2 rows a..end (adherence),
    where c and a are the first rows (after the header) whose column-0 text is a
    marker, ignoring case. A block-1 label's partner is the first block-2 row
    with the same label ignoring case.
    """
    rc = cells.where(F.col("sheet") == SHEET_ROUTING)
    extent = sheet_extent(cells, SHEET_ROUTING)
    col0 = rc.where((F.col("col_idx") == 0) & (F.col("row_idx") >= 1)).select(
        *WB, "row_idx", cell_text(F.col("text_value"), F.col("num_value")).alias("label"))
    lower_text = F.lower(F.col("label"))
    markers = col0.groupBy(*WB).agg(
        F.min(F.when(lower_text == MARKER_COMPLIANCE.lower(), F.col("row_idx"))).alias("c_row"),
        F.min(F.when(lower_text == MARKER_ADHERENCE.lower(), F.col("row_idx"))).alias("a_row"),
    )
    sheets = extent.join(markers, WB, "left")
    placed = col0.join(sheets.where(F.col("c_row").isNotNull() & F.col("a_row").isNotNull()), WB)
    block1 = placed.where(
        (F.col("row_idx") >= F.col("c_row") + 1) & (F.col("row_idx") < F.col("a_row") - spacer_rows)
        & F.col("label").isNotNull() & (F.col("label") != ""))
    block2 = placed.where(F.col("row_idx") >= F.col("a_row")).groupBy(
        *WB, F.lower("label").alias("key")).agg(F.min("row_idx").alias("partner_row"))
    labels = block1.withColumn("key", F.lower("label")).join(block2, [*WB, "key"], "left").select(
        *WB, "row_idx", "label", "partner_row", "n_cols", "date1904")
    header = rc.where((F.col("row_idx") == 0) & (F.col("col_idx") >= 1)).select(
        *WB, "col_idx", F.col("text_value").alias("h_text"), F.col("num_value").alias("h_num"))
    values = rc.where(F.col("col_idx") >= 1).select(
        *WB, "row_idx", "col_idx", F.col("text_value").alias("v_text"), F.col("num_value").alias("v_num"))
    return {"sheets": sheets, "labels": labels, "header": header, "values": values}


def routing_grid(cells: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Cross-tab cells per block-1 label and date column, with the partner's cell beside it.

    Returns (sheets, grid). ``grid`` has one row per label row and column
    1..n_cols-1: source, batch_seq, row_idx, col_idx, label, partner_row,
    h_text/h_num (header cell), c_text/c_num (label row) and a_text/a_num
    (partner row); the value cells are NULL when blank. A label of a sheet without
    date columns has one row whose col_idx is NULL, so that its name is still checked.
    """
    lay = routing_layout(cells)
    per_col = lay["labels"].select(
        "*", F.explode_outer(_index_range(F.lit(1), F.col("n_cols"))).alias("col_idx"))
    v = lay["values"]
    comp = v.select(*WB, "row_idx", "col_idx", F.col("v_text").alias("c_text"), F.col("v_num").alias("c_num"))
    adh = v.select(*WB, F.col("row_idx").alias("partner_row"), "col_idx",
                   F.col("v_text").alias("a_text"), F.col("v_num").alias("a_num"))
    grid = (
        per_col.join(lay["header"], [*WB, "col_idx"], "left")
        .join(comp, [*WB, "row_idx", "col_idx"], "left")
        .join(adh, [*WB, "partner_row", "col_idx"], "left")
    )
    return lay["sheets"], grid
