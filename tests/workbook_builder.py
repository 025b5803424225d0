"""Build cell rows for small hand-made workbooks (all values made up for the tests)."""

from __future__ import annotations

import datetime as dt

from milkrun.schemas import CELLS, TABLES

EPOCH = {False: dt.date(1899, 12, 30), True: dt.date(1904, 1, 1)}


def serial(d: dt.date, date1904: bool = False) -> float:
    return float((d - EPOCH[date1904]).days)


def cells(source: str, batch_seq: int, sheets: dict[str, list[list]], date1904: bool = False) -> list[tuple]:
    """One tuple per non-empty cell; dates become serial numbers, str text cells, numbers numeric cells."""
    out = []
    for sheet, grid in sheets.items():
        n_rows = len(grid)
        n_cols = max((len(r) for r in grid), default=0)
        for r, row in enumerate(grid):
            for c, v in enumerate(row):
                if v is None:
                    continue
                if isinstance(v, dt.date):
                    text, num = None, serial(v, date1904)
                elif isinstance(v, str):
                    text, num = v, None
                else:
                    text, num = None, float(v)
                out.append((source, batch_seq, sheet, r, c, text, num, date1904, n_rows, n_cols))
    return out


def cells_frame(spark, rows):
    return spark.createDataFrame(rows, CELLS)


def empty_state(spark):
    return {name: spark.createDataFrame([], schema) for name, schema in TABLES.items()}
