"""Scanning a folder of .xlsx workbooks into the cell table, on the executors.

Files are read with Spark's ``binaryFile`` source and decoded per file inside
``mapInPandas`` with the standard library's zip and XML readers: shared and
inline strings, cached formula values, sheet relationships, the sheet
dimension (its extent, blank rows included) and the workbook's 1904 date flag.
Booleans become 0 or 1 and error cells become text, so number checks reject
them. A file is one task's work; a folder is spread over all executors. Sheets
are read twice, row by row: once for their extent and for damage, once for cells.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterator
from itertools import islice
from xml.etree import ElementTree as ET

import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.schemas import CELLS
from milkrun.session import stage

MAIN_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
REL_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
PKG_REL_NS = "http://schemas.openxmlformats.org/package/2006/relationships"
#: Sheet name under which a damaged file is reported; no real sheet may have brackets in its name.
UNREADABLE = "[unreadable]"
#: Cells handed to Spark at a time.
BLOCK_CELLS = 50_000
_CELL_REF = re.compile(r"^([A-Z]+)([0-9]+)$")

DECODED = ("source string, sheet string, row_idx int, col_idx int, text_value string, num_value double, "
           "date1904 boolean, n_rows int, n_cols int")


def _q(tag: str) -> str:
    return f"{{{MAIN_NS}}}{tag}"


def column_index(letters: str) -> int:
    """0-based column of a column name: A -> 0, Z -> 25, AA -> 26."""
    n = 0
    for ch in letters:
        n = n * 26 + (ord(ch) - 64)
    return n - 1


def _split_ref(ref: str) -> tuple[int, int]:
    m = _CELL_REF.match(ref.upper())
    if not m:
        raise ValueError(f"bad cell reference {ref!r}")
    return int(m.group(2)) - 1, column_index(m.group(1))


def _text_of(node: ET.Element) -> str:
    """Text of a string item: plain <t> or the concatenated runs of rich text."""
    return "".join(t.text or "" for t in node.iter(_q("t")))


def _number_or_text(cell: ET.Element, shared: list[str]) -> tuple[str | None, float | None]:
    """The value of a cell as text or as a number; an empty cell has neither."""
    kind, value = cell.get("t", "n"), cell.findtext(_q("v"))
    if kind == "inlineStr":
        node = cell.find(_q("is"))
        return (None if node is None else _text_of(node)), None
    if not value:
        return None, None
    if kind == "s":
        return shared[int(value)], None
    if kind in ("str", "e"):
        return value, None
    if kind == "b":
        return None, float(value.strip() in ("1", "true"))
    return None, float(value)


class Workbook:
    """One .xlsx file, read row by row: a sheet is never held as a whole."""

    def __init__(self, data: bytes):
        self._zip = zipfile.ZipFile(io.BytesIO(data))
        names = set(self._zip.namelist())
        book = ET.fromstring(self._zip.read("xl/workbook.xml"))
        properties = book.find(_q("workbookPr"))
        self.date1904 = properties is not None and properties.get("date1904", "0").lower() in ("1", "true")
        targets = {}
        if "xl/_rels/workbook.xml.rels" in names:
            for rel in ET.fromstring(self._zip.read("xl/_rels/workbook.xml.rels")):
                target = rel.get("Target", "")
                targets[rel.get("Id")] = target.lstrip("/") if target.startswith("/") else f"xl/{target}"
        self._shared: list[str] = []
        if "xl/sharedStrings.xml" in names:
            self._shared = [_text_of(si) for si in self._elements("xl/sharedStrings.xml", "si")]
        listed = book.find(_q("sheets"))
        self.sheets = [(sheet.get("name"), targets.get(sheet.get(f"{{{REL_NS}}}id"), f"xl/worksheets/sheet{i}.xml"))
                       for i, sheet in enumerate([] if listed is None else listed, start=1)]

    def _elements(self, part: str, *tags: str) -> Iterator[ET.Element]:
        """The elements of these tags in a part, each dropped from memory after its use."""
        wanted, parents = {_q(t) for t in tags}, []
        with self._zip.open(part) as stream:
            for event, element in ET.iterparse(stream, ("start", "end")):
                if event == "start":
                    parents.append(element)
                    continue
                parents.pop()
                if element.tag in wanted:
                    yield element
                    if parents:
                        parents[-1].clear()

    def cells(self, part: str) -> Iterator[tuple[int, int, str | None, float | None]]:
        """(row, column, text, number) of each filled cell, then the sheet's declared last cell without a value.

        A row or cell without a reference follows the one before it.
        """
        row, last = -1, None
        for element in self._elements(part, "row", "dimension"):
            if element.tag == _q("dimension"):
                last = element.get("ref")
                continue
            row, column = int(element.get("r", row + 2)) - 1, -1
            for cell in element.iterfind(_q("c")):
                at, column = _split_ref(cell.get("r")) if cell.get("r") else (row, column + 1)
                text, number = _number_or_text(cell, self._shared)
                if text is not None or number is not None:
                    yield at, column, text, number
        if last:
            yield *_split_ref(last.split(":")[-1]), None, None

    def extent(self, part: str) -> tuple[int, int]:
        """Rows and columns up to the last filled or declared cell. Reads the whole sheet, so it also finds damage."""
        n_rows = n_cols = 0
        for row, column, _, _ in self.cells(part):
            n_rows, n_cols = max(n_rows, row + 1), max(n_cols, column + 1)
        return n_rows, n_cols


def decode_workbook(data: bytes) -> Iterator[tuple]:
    """(sheet, row_idx, col_idx, text_value, num_value, date1904, n_rows, n_cols) of each filled cell of a file.

    A damaged file gives a single cell on a sheet named ``UNREADABLE`` with the error as its text.
    """
    try:
        book = Workbook(data)
        extents = [book.extent(part) for _, part in book.sheets]
    except (zipfile.BadZipFile, zlib.error, ET.ParseError, EOFError, KeyError, IndexError, ValueError, NotImplementedError, RuntimeError) as error:
        yield UNREADABLE, 0, 0, f"{type(error).__name__}: {error}", None, False, 1, 1
        return
    for (name, part), extent in zip(book.sheets, extents):
        for row, column, text, number in book.cells(part):
            if text is not None or number is not None:
                yield name, row, column, text, number, book.date1904, *extent


def _decode_batches(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    columns = ["sheet", "row_idx", "col_idx", "text_value", "num_value", "date1904", "n_rows", "n_cols"]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            cells = decode_workbook(bytes(content))
            while block := list(islice(cells, BLOCK_CELLS)):
                frame = pd.DataFrame(block, columns=columns)
                frame.insert(0, "source", path)
                yield frame


def workbook_files(spark: SparkSession, path: str) -> DataFrame:
    """Every .xlsx file under ``path``. Contents are only read where they are selected."""
    return (spark.read.format("binaryFile").option("pathGlobFilter", "*.xlsx")
            .option("recursiveFileLookup", "true").load(path))


def scan_workbooks(spark: SparkSession, path: str, batch_order: DataFrame | None = None) -> DataFrame:
    """One row per non-empty cell of every .xlsx file under ``path``.

    ``batch_order`` maps ``source`` (the file path) to ``batch_seq``; by default
    files load in path order. Numbering runs over the list of files, one row
    per file, never over cells. A damaged file does not stop the scan: it gives one
    cell on the sheet ``UNREADABLE``, so a load rejects that workbook and reports it.
    """
    files = workbook_files(spark, path)
    cells = files.select("path", "content").mapInPandas(_decode_batches, DECODED)
    if batch_order is None:
        batch_order = files.select(F.col("path").alias("source")).withColumn(
            "batch_seq", F.row_number().over(Window.orderBy("source")).cast("long"))
    return cells.join(batch_order, "source").select([F.col(f.name).cast(f.dataType) for f in CELLS.fields])


def sort_out_damaged(spark: SparkSession, path: str, batch_order: DataFrame | None = None) -> tuple[DataFrame, DataFrame]:
    """(cells, outcomes): the cells of all sound files under ``path``, and one row for every file.

    An outcome has source, damaged, reason (null for sound files), sheets with a filled cell, text_cells and
    numeric_cells. The counts are 0 for a sound file without cells and null for a damaged one. Files are read once:
    the cells are written as a table, and both results come from it.
    """
    scanned = stage(scan_workbooks(spark, path, batch_order), "scanned-cells")
    damage = F.col("sheet") == UNREADABLE
    # Reasons are read apart from the counts: the largest of several texts can only be found by sorting all cells.
    reasons = scanned.where(damage).select("source", F.col("text_value").alias("reason")).distinct()
    found = scanned.groupBy("source", "sheet").agg(
        F.count("text_value").alias("texts"), F.count(F.when(F.col("text_value").isNull(), F.col("num_value"))).alias("numbers"),
    ).groupBy("source").agg(F.count("*").alias("sheets"), F.sum("texts").alias("text_cells"), F.sum("numbers").alias("numeric_cells"))
    sound = F.col("reason").isNull()
    outcomes = workbook_files(spark, path).select(F.col("path").alias("source")).join(found, "source", "left").join(reasons, "source", "left").select(
        "source", (~sound).alias("damaged"), "reason",
        *[F.when(sound, F.coalesce(c, F.lit(0))).alias(c) for c in ("sheets", "text_cells", "numeric_cells")])
    return scanned.where(~damage), outcomes
