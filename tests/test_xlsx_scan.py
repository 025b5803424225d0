"""Workbook scan: exact round trip of hand-made cells through .xlsx files (all content made up)."""

import datetime as dt
import zipfile

from milkrun.sources.xlsx import UNREADABLE, column_index, decode_workbook, scan_workbooks, sort_out_damaged
from tests.workbook_builder import cells as build_cells
from tests.workbook_files import column_name, write_xlsx


def test_column_names_round_trip():
    for i in (0, 1, 25, 26, 27, 51, 52, 701, 702, 16383):
        assert column_index(column_name(i)) == i


def _sheets_of(rows):
    out = {}
    for source, batch, sheet, r, c, t, v, d1904, n_rows, n_cols in rows:
        out.setdefault(sheet, (sheet, n_rows, n_cols, []))[3].append((r, c, t, v))
    return list(out.values())


def test_round_trip(spark, tmp_path):
    first = build_cells("a", 1, {
        "Plataforma": [["id", "alias", "name"], [1, "NTE", "Norte"], [None], [2, "São Paulo ", "x<&>\"y"]],
        "Indicadores": [["h"] * 9, [dt.date(2018, 1, 1), 123, "", "norte", 0.1, 1999.5, 40, 10, 1], [None] * 9],
    })
    second = build_cells("b", 2, {"Meta Geral": [["d", "c", "a"], [dt.date(2018, 1, 1), 0.9, "0,5"]]}, date1904=True)
    folder = tmp_path / "books"
    folder.mkdir()
    write_xlsx(str(folder / "001-a.xlsx"), _sheets_of(first), shared_text=True)
    write_xlsx(str(folder / "002-b.xlsx"), _sheets_of(second), date1904=True, shared_text=False)
    got = scan_workbooks(spark, str(folder)).collect()
    norm = sorted((r["batch_seq"], r["sheet"], r["row_idx"], r["col_idx"], r["text_value"], r["num_value"],
                   r["date1904"], r["n_rows"], r["n_cols"]) for r in got)
    want = sorted((b, s, r, c, t, v, d, nr, nc) for _, b, s, r, c, t, v, d, nr, nc in first + second)
    assert norm == want
    assert {r["source"].rsplit("/", 1)[1] for r in got} == {"001-a.xlsx", "002-b.xlsx"}


def test_damaged_files_are_reported_and_others_load(spark, tmp_path):
    """One file is no archive, one is cut off inside a sheet (both damaged on purpose for the test)."""
    good = [("Meta Geral", 2, 2, [(0, 0, "d", None), (1, 1, None, 0.5)])]
    write_xlsx(str(tmp_path / "1-good.xlsx"), good)
    (tmp_path / "2-noise.xlsx").write_bytes(b"not a workbook")
    with zipfile.ZipFile(tmp_path / "1-good.xlsx") as whole, zipfile.ZipFile(tmp_path / "3-cut.xlsx", "w") as cut:
        for name in whole.namelist():
            data = whole.read(name)
            cut.writestr(name, data[:-40] if "worksheets" in name else data)
    got = sorted((r["batch_seq"], r["sheet"], r["row_idx"], r["col_idx"]) for r in scan_workbooks(spark, str(tmp_path)).collect())
    assert got == [(1, "Meta Geral", 0, 0), (1, "Meta Geral", 1, 1), (2, UNREADABLE, 0, 0), (3, UNREADABLE, 0, 0)]


def test_cells_without_references_follow_each_other(tmp_path):
    write_xlsx(str(tmp_path / "a.xlsx"), [("s", 1, 1, [(0, 0, None, 1.0)])])
    rows = '<row><c><v>1</v></c><c r="D1"><v>2</v></c><c><v>3</v></c></row><row r="5"><c/><c t="b"><v>1</v></c></row><row><c><v>4</v></c></row>'
    with zipfile.ZipFile(tmp_path / "a.xlsx") as whole, zipfile.ZipFile(tmp_path / "b.xlsx", "w") as bare:
        for name in whole.namelist():
            data = whole.read(name).decode()
            if "worksheets" in name:
                data = data[:data.index("<row")] + rows + data[data.index("</sheetData>"):]
            bare.writestr(name, data)
    cells = list(decode_workbook((tmp_path / "b.xlsx").read_bytes()))
    assert [(r, c, v) for _, r, c, _, v, *_ in cells] == [(0, 0, 1.0), (0, 3, 2.0), (0, 4, 3.0), (4, 1, 1.0), (5, 0, 4.0)]
    assert {x[-2:] for x in cells} == {(6, 5)}


def test_every_file_has_an_outcome(spark, tmp_path):
    """A sound file, one without any cell and one cut in half (made up for the test)."""
    sheets = [("A", 2, 2, [(0, 0, "x", None), (0, 1, "y", None), (1, 1, None, 0.5)]), ("B", 1, 1, [(0, 0, None, 2.0)]), ("C", 1, 1, [])]
    write_xlsx(str(tmp_path / "1-full.xlsx"), sheets)
    write_xlsx(str(tmp_path / "2-blank.xlsx"), [("A", 1, 1, [])])
    data = (tmp_path / "1-full.xlsx").read_bytes()
    (tmp_path / "3-half.xlsx").write_bytes(data[:len(data) // 2])
    cells, outcomes = sort_out_damaged(spark, str(tmp_path))
    got = {r["source"].rsplit("/", 1)[1]: tuple(r)[1:] for r in outcomes.collect()}
    reason = got["3-half.xlsx"][1]
    assert reason.startswith("BadZipFile")
    assert got == {"1-full.xlsx": (False, None, 2, 2, 2), "2-blank.xlsx": (False, None, 0, 0, 0), "3-half.xlsx": (True, reason, None, None, None)}
    assert cells.count() == 4 and cells.where("source like '%half%'").isEmpty()


def test_cells_are_counted_without_sorting_them(spark, tmp_path, capsys):
    write_xlsx(str(tmp_path / "a.xlsx"), [("A", 1, 1, [(0, 0, "x", None)])])
    _, outcomes = sort_out_damaged(spark, str(tmp_path))
    outcomes.explain()
    plan = capsys.readouterr().out
    assert "HashAggregate" in plan and "SortAggregate" not in plan
