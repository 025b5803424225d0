"""Loading workbooks into the warehouse.

Workbooks (distinct ``(source, batch_seq)``) are applied in ascending
batch_seq, ties by source. Each runs six steps on the state the previous left:
platforms and carriers (insert-if-absent, with aliases), routing (upsert of a
cross-tab), global and platform targets (insert-if-absent), and deliveries
(replace the sheet's whole date range). A workbook failing any check changes
nothing and is rejected; later workbooks still load.

Nothing here loops over workbooks. Checks that do not depend on earlier
workbooks are computed once for all of them. The rest depend on the set of
earlier *accepted* workbooks only through which platforms exist and which
target keys were already added. So the accepted set is found as a fixpoint:
start from every workbook that passes its own checks, judge all of them on
that set, and repeat with the set found until it stays the same. Every
round is a few joins over small per-workbook tables; the fact-sized delivery
rows take part only through their distinct platform names. The final state
is then one plan: first-wins and last-wins picks by load order, an anti-join
for the upsert, and a per-day "last covering workbook" table for the range
replacement.
"""

from __future__ import annotations

from dataclasses import dataclass
from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.functions import cells as C
from milkrun.operators.changes import first_per_key, new_keys, upsert
from milkrun.operators.sheets import (
    WB, blank_row, distinct_cells, routing_grid, sheet_extent, sheet_grid, workbook_order, workbooks,
)
from milkrun.schemas import (
    LOAD_STEPS, MAX_TEXT, SHEET_CARRIERS, SHEET_DELIVERIES, SHEET_GLOBAL_TARGETS, SHEET_PLATFORM_TARGETS,
    SHEET_PLATFORMS, SHEET_ROUTING, SHEETS, TABLES, column_type,
)
from milkrun.session import checkpoint_root, stage, stage_all

FAILURE_COLUMNS = ["source", "batch_seq", "sheet", "row_idx", "reason"]
MISSING_SHEET = "missing_sheet"
MISSING_MARKER = "missing_marker"
MISSING_PARTNER = "missing_partner"
BAD_DATE = "bad_date"
UNKNOWN_PLATFORM = "unknown_platform"
DUPLICATE_KEY = "duplicate_key"
TOO_LONG = "too_long"
BLANK_ROW = "blank_row"

PT_MEASURES = [  # Metas Plataforma columns 2..8
    ("cost_per_litre", 2), ("volume", 3), ("km", 4), ("cost", 5),
    ("vehicles", 6), ("volume_per_km", 7), ("volume_per_vehicle", 8),
]
DELIVERY_MEASURES = [("cost", 4), ("volume", 5), ("daily_volume", 6), ("km", 7), ("vehicles", 8)]


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def _failures(df: DataFrame, sheet: str, row: Column, reason: Column) -> DataFrame:
    return df.select(*WB, F.lit(sheet).alias("sheet"), row.cast("int").alias("row_idx"), reason.alias("reason"))


def _missing_sheet(all_wbs: DataFrame, cells: DataFrame, sheet: str) -> DataFrame:
    present = cells.where(F.col("sheet") == sheet).select(*WB).distinct()
    return _failures(all_wbs.join(present, WB, "left_anti"), sheet, F.lit(None), F.lit(MISSING_SHEET))


def _earlier(a_batch: Column, a_source: Column, b_batch: Column, b_source: Column) -> Column:
    """Workbook a is applied before workbook b."""
    return F.struct(a_batch, a_source) < F.struct(b_batch, b_source)


def _first_problem(*problems: Column) -> Column:
    return F.coalesce(*problems)


# ---- sheet typing (independent of the warehouse state) --------------------------------------------

def typed_dimension_rows(cells: DataFrame, sheet: str) -> DataFrame:
    """Plataforma / Transportadora rows: id, alias, name and the first problem of the row."""
    g = sheet_grid(cells, sheet, 3)
    t0, n0 = F.col("t0"), F.col("n0")
    alias = F.coalesce(C.cell_text(F.col("t1"), F.col("n1")), F.lit(""))
    name = F.coalesce(C.cell_text(F.col("t2"), F.col("n2")), F.lit(""))
    ident = C.row_id(t0, n0)
    problem = (
        F.when(blank_row(3), F.lit(BLANK_ROW))
        .when(C.is_blank(t0, n0), F.lit(C.BLANK_VALUE))
        .when(n0.isNull() & ~t0.rlike(C.NUMERIC_TEXT), F.lit(C.BAD_NUMBER))
        .when(ident.isNull(), F.lit(C.OVERFLOW))
        .when((F.length(alias) > MAX_TEXT) | (F.length(name) > MAX_TEXT), F.lit(TOO_LONG))
    )
    return g.select(*WB, "row_idx", ident.alias("id"), alias.alias("alias"), name.alias("name"),
                    problem.alias("problem"))

def typed_routing_rows(grid: DataFrame) -> DataFrame:
    """Cross-tab writes per label and date column: date, both measures and the first problem."""
    dtype = column_type("routing", "compliance")
    header_date = C.serial_to_date(F.col("h_num"), F.col("date1904"))
    c_text, c_num, a_text, a_num = F.col("c_text"), F.col("c_num"), F.col("a_text"), F.col("a_num")
    has_partner = F.col("partner_row").isNotNull()
    problem = (
        F.when(~has_partner, F.lit(MISSING_PARTNER))
        .when(header_date.isNull() & F.col("col_idx").isNotNull(), F.lit(BAD_DATE))
        .otherwise(_first_problem(
            C.number_problem(c_text, c_num, dtype, blank_allowed=True),
            C.number_problem(a_text, a_num, dtype, blank_allowed=True)))
    )
    return grid.select(
        *WB, "row_idx", "col_idx", "label", F.lower("label").alias("lkey"), "partner_row",
        header_date.alias("base_date"),
        C.measure(c_text, c_num, dtype).alias("compliance"),
        C.measure(a_text, a_num, dtype).alias("adherence"),
        problem.alias("problem"),
    )

def typed_global_rows(cells: DataFrame) -> DataFrame:
    """Meta Geral rows: date (NULL if invalid), measures and the problem a new row would have."""
    g = sheet_grid(cells, SHEET_GLOBAL_TARGETS, 3)
    dtype = column_type("global_target", "compliance")
    parsed = g.select(
        *WB, "row_idx", C.serial_to_date(F.col("n0"), F.col("date1904")).alias("base_date"),
        blank_row(3).alias("blank"),
        *C.parsed_number_columns(1, dtype), *C.parsed_number_columns(2, dtype))
    return parsed.select(
        *WB, "row_idx", "base_date", "blank",
        C.parsed_measure(1, dtype, blank_as_zero=False).alias("compliance"),
        C.parsed_measure(2, dtype, blank_as_zero=False).alias("adherence"),
        _first_problem(C.parsed_problem(1, False), C.parsed_problem(2, False)).alias("value_problem"),
    )


def typed_platform_target_rows(cells: DataFrame) -> DataFrame:
    """Metas Plataforma rows: date, name, measures (blank 0) and the problem a new row would have."""
    g = sheet_grid(cells, SHEET_PLATFORM_TARGETS, 9)
    name = F.coalesce(C.cell_text(F.col("t1"), F.col("n1")), F.lit(""))
    types = {i: column_type("platform_target", col) for col, i in PT_MEASURES}
    parsed = g.select(
        *WB, "row_idx", C.serial_to_date(F.col("n0"), F.col("date1904")).alias("base_date"),
        blank_row(9).alias("blank"), name.alias("name"),
        *[c for i, dtype in types.items() for c in C.parsed_number_columns(i, dtype)])
    return parsed.select(
        *WB, "row_idx", "base_date", "blank", "name", F.lower("name").alias("lkey"),
        *[C.parsed_measure(i, types[i]).alias(col) for col, i in PT_MEASURES],
        _first_problem(*[C.parsed_problem(i, True) for _, i in PT_MEASURES]).alias("value_problem"),
    )


def typed_delivery_rows(cells: DataFrame) -> DataFrame:
    """Indicadores rows: typed delivery values and the first problem of the row."""
    g = sheet_grid(cells, SHEET_DELIVERIES, 9)
    types = {i: column_type("delivery", col) for col, i in DELIVERY_MEASURES}
    parsed = g.select(
        *WB, "row_idx",
        C.serial_to_date(F.col("n0"), F.col("date1904")).alias("base_date"),
        blank_row(9).alias("blank"),
        C.payment_code(F.col("t1"), F.col("n1")).alias("payment_code"),
        F.coalesce(C.cell_text(F.col("t2"), F.col("n2")), F.lit("")).alias("delivery_site"),
        C.cell_text(F.col("t3"), F.col("n3")).alias("name"),
        *[c for i, dtype in types.items() for c in C.parsed_number_columns(i, dtype)])
    problem = (
        F.when(F.col("blank"), F.lit(BLANK_ROW))
        .when(F.col("base_date").isNull(), F.lit(BAD_DATE))
        .otherwise(_first_problem(*[C.parsed_problem(i, True) for _, i in DELIVERY_MEASURES],
                                  F.when(F.length("delivery_site") > MAX_TEXT, F.lit(TOO_LONG))))
    )
    return parsed.select(
        *WB, "row_idx", "base_date", "payment_code", "delivery_site", "name", F.upper(F.coalesce("name", F.lit(""))).alias("ukey"),
        *[C.parsed_measure(i, types[i]).alias(col) for col, i in DELIVERY_MEASURES],
        problem.alias("problem"),
    )


@dataclass
class LoadResult:
    """Outcome of a load: next tables, per-workbook status and counts."""

    tables: dict[str, DataFrame]
    accepted: DataFrame
    validation: DataFrame
    audit: DataFrame
    next_delivery_id: int
    touched_months: DataFrame | None = None
    #: The id of each accepted workbook's first delivery; its sheet rows follow one by one.
    delivery_ids: DataFrame | None = None
    #: How each accepted workbook changed the monthly delivery figures; computed only when read.
    restated: DataFrame | None = None


def delivery_days(rows: DataFrame) -> DataFrame:
    """The days of each workbook's delivery rows, with their number."""
    return rows.where("base_date is not null").groupBy(*WB, "base_date").agg(F.count("*").alias("rows"))


def covering_workbooks(days: DataFrame) -> DataFrame:
    """Every day inside a workbook's first..last delivery date: (batch_seq, source, base_date, first, next).

    ``first`` marks the first workbook in load order that covers the day, ``next`` is the workbook that covers it
    after this one, null for the last. ``days`` has the dates of each workbook's deliveries.
    """
    ranges = days.groupBy(*WB).agg(F.min("base_date").alias("lo"), F.max("base_date").alias("hi"))
    by_day = Window.partitionBy("base_date").orderBy("batch_seq", "source")
    return ranges.select(*WB, F.explode(F.sequence("lo", "hi")).alias("base_date")).select(
        *WB, "base_date", (F.row_number().over(by_day) == 1).alias("first"), F.lead(workbook_order()).over(by_day).alias("next"))


def removed_deliveries(cover: DataFrame, days: DataFrame, stored: DataFrame) -> DataFrame:
    """(batch_seq, source, deleted): the rows each workbook deletes, those of its range that are there when it loads.

    Stored rows go with the first workbook that covers their day, a workbook's own rows (``days``, with their number) with the next one.
    """
    old = stored.groupBy("base_date").agg(F.count("*").alias("rows")).join(cover.where("first"), "base_date").select("rows", workbook_order().alias("by"))
    new = days.join(cover.where("next is not null"), [*WB, "base_date"]).select("rows", F.col("next").alias("by"))
    return old.unionByName(new).groupBy("by").agg(F.sum("rows").alias("deleted")).select("by.batch_seq", "by.source", "deleted")


FIGURES = {"deliveries": "bigint", "volume": "decimal(22,0)", "cost": "decimal(22,2)"}


def daily_figures(deliveries: DataFrame, *by: str) -> DataFrame:
    """Rows, volume and cost of deliveries per platform and day."""
    return deliveries.groupBy(*by, "platform_id", "base_date").agg(
        F.count("*").alias("deliveries"), *[F.coalesce(F.sum(c), F.lit(0)).cast(FIGURES[c]).alias(c) for c in ("volume", "cost")])


def in_month_range(deliveries: DataFrame, first: date | None, last: date | None) -> DataFrame:
    """Deliveries of the months from ``first`` to ``last``, as a plain date range that reaches the scan."""
    if first is None:
        return deliveries.limit(0)
    return deliveries.where((F.col("base_date") >= F.trunc(F.lit(first), "month")) & (F.col("base_date") <= F.last_day(F.lit(last))))


def restated_months(cover: DataFrame, own: DataFrame, stored: DataFrame) -> DataFrame:
    """How each workbook changed the monthly figures per platform: one row where any of them differs, old values beside new.

    A day's figures come with the workbook that brings them (``own``) and go with the next one that covers the day.
    Figures before a workbook are the running sum of these changes over the ``stored`` ones.
    """
    def change(days: DataFrame, by: Column, sign: int) -> DataFrame:
        return days.select(by.alias("by"), "platform_id", F.trunc("base_date", "month").alias("month"),
                           *[(sign * F.col(c)).cast(t).alias(c) for c, t in FIGURES.items()])

    changes = _union([
        change(stored, F.lit(None).cast("struct<batch_seq:bigint,source:string>"), 1),
        change(stored.join(cover.where("first"), "base_date"), workbook_order(), -1),
        change(own, workbook_order(), 1),
        change(own.join(cover.where("next is not null"), [*WB, "base_date"]), F.col("next"), -1),
    ]).groupBy("by", "platform_id", "month").agg(*[F.sum(c).cast(t).alias(c) for c, t in FIGURES.items()])
    # The stored figures have no workbook and so come first.
    so_far = Window.partitionBy("platform_id", "month").orderBy("by").rowsBetween(Window.unboundedPreceding, 0)
    new = {c: F.sum(c).over(so_far).cast(t) for c, t in FIGURES.items()}
    return changes.select("*", *[v.alias(f"new_{c}") for c, v in new.items()]).where("by is not null").where(
        " or ".join(f"{c} <> 0" for c in FIGURES)).select(
        "by.source", "by.batch_seq", "platform_id", "month",
        *[x for c, t in FIGURES.items() for x in ((F.col(f"new_{c}") - F.col(c)).cast(t).alias(f"old_{c}"), F.col(f"new_{c}"))])


# Largest span of replaced days (about 270 years, a few MB as a hash table) whose day table is broadcast.
MAX_BROADCAST_DAYS = 100_000

class WorkbookLoad:
    """One load of many workbooks onto a stored state, with the given steps."""

    def __init__(self, spark: SparkSession, state: dict[str, DataFrame], cells: DataFrame,
                 steps: tuple[str, ...] = LOAD_STEPS, next_delivery_id: int | None = None,
                 platforms_from_sheets: bool | None = None, given_ids: DataFrame | None = None):
        """``given_ids`` (source, batch_seq, first_delivery_id) has workbooks whose deliveries keep the ids of an earlier load."""
        unknown = set(steps) - set(LOAD_STEPS)
        if unknown:
            raise ValueError(f"unknown load steps: {sorted(unknown)}")
        self.spark = spark
        self.state = state
        self.steps = tuple(s for s in LOAD_STEPS if s in steps)
        self.platforms_from_sheets = ("platforms" in self.steps) if platforms_from_sheets is None \
            else platforms_from_sheets
        self._next_delivery_id = next_delivery_id
        self._given_ids = given_ids
        checkpoint_root(spark)
        # Each step reads one sheet; in files ordered by sheet, its scan skips the pages of the others.
        self.cells = stage(distinct_cells(cells).sortWithinPartitions("sheet"), "cells")
        self._prepare()

    # ---- state-independent typing and checks ---------------------------------------------------

    def _prepare(self) -> None:
        cells = self.cells
        typed: dict[str, DataFrame] = {"workbooks": workbooks(cells)}
        for step, sheet in (("platforms", SHEET_PLATFORMS), ("carriers", SHEET_CARRIERS)):
            if step in self.steps or (step == "platforms" and self.platforms_from_sheets):
                typed[step] = typed_dimension_rows(cells, sheet)
        if "routing" in self.steps:
            sheets, grid = routing_grid(cells)
            typed["routing"] = typed_routing_rows(grid)
            typed["routing_sheets"] = sheets.select(*WB, "c_row", "a_row")
        if "global_targets" in self.steps:
            typed["global_targets"] = typed_global_rows(cells)
        if "platform_targets" in self.steps:
            typed["platform_targets"] = typed_platform_target_rows(cells)
        if "deliveries" in self.steps:
            typed["deliveries"] = typed_delivery_rows(cells)
            typed["delivery_extent"] = sheet_extent(cells, SHEET_DELIVERIES)
        typed["sheets_present"] = cells.select(*WB, "sheet").distinct()
        t = stage_all(typed, "typed")
        wbs = t["workbooks"]
        self.all_wbs = wbs
        present = t["sheets_present"]

        def missing(sheet: str) -> DataFrame:
            have = present.where(F.col("sheet") == sheet).select(*WB)
            return _failures(wbs.join(have, WB, "left_anti"), sheet, F.lit(None), F.lit(MISSING_SHEET))

        indep: list[DataFrame] = []
        name_keys: list[DataFrame] = []
        self.dim_rows = {k: t[k] for k in ("platforms", "carriers") if k in t}
        for step, sheet in (("platforms", SHEET_PLATFORMS), ("carriers", SHEET_CARRIERS)):
            if step in self.steps:
                rows = t[step]
                indep.append(missing(sheet))
                indep.append(_failures(rows.where(F.col("problem").isNotNull()), sheet,
                                       F.col("row_idx"), F.col("problem")))
        if "routing" in self.steps:
            rt = self.routing_rows = t["routing"]
            indep.append(missing(SHEET_ROUTING))
            indep.append(_failures(t["routing_sheets"].where(F.col("c_row").isNull() | F.col("a_row").isNull()),
                                   SHEET_ROUTING, F.lit(None), F.lit(MISSING_MARKER)))
            header = (F.col("problem") == BAD_DATE)
            indep.append(_failures(rt.where(F.col("problem").isNotNull()), SHEET_ROUTING,
                                   F.when(~header, F.col("row_idx")), F.col("problem")))
            name_keys.append(rt.select(*WB, F.lit(SHEET_ROUTING).alias("sheet"), "row_idx",
                                       F.lit("lower").alias("fold"), F.col("lkey").alias("key")))
        if "global_targets" in self.steps:
            gt = self.global_rows = t["global_targets"]
            indep.append(missing(SHEET_GLOBAL_TARGETS))
            indep.append(_failures(gt.where(F.col("base_date").isNull()), SHEET_GLOBAL_TARGETS, F.col("row_idx"),
                                   F.when(F.col("blank"), F.lit(BLANK_ROW)).otherwise(F.lit(BAD_DATE))))
        if "platform_targets" in self.steps:
            pt = self.pt_rows = t["platform_targets"]
            indep.append(missing(SHEET_PLATFORM_TARGETS))
            indep.append(_failures(pt.where(F.col("base_date").isNull()), SHEET_PLATFORM_TARGETS, F.col("row_idx"),
                                   F.when(F.col("blank"), F.lit(BLANK_ROW)).otherwise(F.lit(BAD_DATE))))
            name_keys.append(pt.select(*WB, F.lit(SHEET_PLATFORM_TARGETS).alias("sheet"), "row_idx",
                                       F.lit("lower").alias("fold"), F.col("lkey").alias("key")))
        if "deliveries" in self.steps:
            dv = self.delivery_rows = t["deliveries"]
            self.delivery_extent = t["delivery_extent"]
            indep.append(missing(SHEET_DELIVERIES))
            indep.append(_failures(dv.where(F.col("problem").isNotNull()), SHEET_DELIVERIES,
                                   F.col("row_idx"), F.col("problem")))
            name_keys.append(dv.where(F.col("problem").isNull()).select(
                *WB, F.lit(SHEET_DELIVERIES).alias("sheet"), "row_idx",
                F.lit("upper").alias("fold"), F.col("ukey").alias("key")))
        second: dict[str, DataFrame] = {}
        if indep:
            second["failures"] = _union(indep)
        if name_keys:
            second["names"] = _union(name_keys).groupBy(*WB, "sheet", "fold", "key").agg(
                F.min("row_idx").alias("row_idx"))
        if "deliveries" in self.steps:
            second["delivery_days"] = delivery_days(self.delivery_rows)
        s2 = stage_all(second, "checks")
        self.delivery_days = s2.get("delivery_days")
        self.indep_failures = s2.get("failures")
        self.name_keys = s2.get("names")

    # ---- state-dependent checks for a candidate accepted set ------------------------------------

    def platform_catalog(self, accepted: DataFrame) -> DataFrame:
        """Platforms by visibility: stored, added by an accepted workbook, or a workbook's own new rows.

        Columns: platform_id, platform_name, kind ('stored' | 'added' | 'own'), v_batch, v_source.
        'added' rows are visible to workbooks after (v_batch, v_source); 'own'
        rows only to that workbook itself.
        """
        stored = self.state["platform"].select(
            "platform_id", "platform_name", F.lit("stored").alias("kind"),
            F.lit(None).cast("long").alias("v_batch"), F.lit(None).cast("string").alias("v_source"))
        if not self.platforms_from_sheets:
            return stored
        rows = self.dim_rows["platforms"].where(F.col("problem").isNull())
        stored_ids = self.state["platform"].select(F.col("platform_id").alias("id")).distinct()
        first_in_wb = (
            rows.join(stored_ids, "id", "left_anti")
            .groupBy(*WB, "id").agg(F.min_by("name", "row_idx").alias("name"))
        )
        added = (
            first_in_wb.join(accepted, WB, "left_semi")
            .groupBy("id").agg(F.min_by(F.struct("name", "batch_seq", "source"), workbook_order()).alias("a"))
            .select("id", F.col("a.name").alias("a_name"), F.col("a.batch_seq").alias("a_batch"),
                    F.col("a.source").alias("a_source"))
        )
        own = (
            first_in_wb.join(added, "id", "left")
            .where(F.col("a_batch").isNull()
                   | ~_earlier(F.col("a_batch"), F.col("a_source"), F.col("batch_seq"), F.col("source")))
            .select(F.col("id").alias("platform_id"), F.col("name").alias("platform_name"),
                    F.lit("own").alias("kind"), F.col("batch_seq").alias("v_batch"),
                    F.col("source").alias("v_source"))
        )
        added_rows = added.select(
            F.col("id").alias("platform_id"), F.col("a_name").alias("platform_name"),
            F.lit("added").alias("kind"), F.col("a_batch").alias("v_batch"), F.col("a_source").alias("v_source"))
        return stored.unionByName(added_rows).unionByName(own)

    def resolve_names(self, accepted: DataFrame) -> DataFrame:
        """(source, batch_seq, fold, key) -> platform_id for every name a workbook uses.

        Lower-case matching picks the lowest visible id, upper-case the highest.
        Unresolvable names have no row.
        """
        folded = self.platform_catalog(accepted).select(
            "platform_id", "kind", "v_batch", "v_source",
            F.inline(F.array(
                F.struct(F.lit("lower").alias("fold"), F.lower("platform_name").alias("key")),
                F.struct(F.lit("upper").alias("fold"), F.upper("platform_name").alias("key")),
            )))
        names = self.name_keys.select(*WB, "fold", "key").distinct()
        earlier = (F.col("kind") == "stored") | _earlier(F.col("v_batch"), F.col("v_source"), F.col("batch_seq"), F.col("source"))
        shared = names.join(folded.where("kind <> 'own'"), ["fold", "key"]).where(earlier)
        own = folded.where("kind = 'own'").select(
            F.col("v_batch").alias("batch_seq"), F.col("v_source").alias("source"), "fold", "key", "platform_id")
        found = shared.select(*WB, "fold", "key", "platform_id").unionByName(names.join(own, [*WB, "fold", "key"]))
        return found.groupBy(*WB, "fold", "key").agg(
            F.when(F.first("fold") == "lower", F.min("platform_id")).otherwise(F.max("platform_id")).alias("platform_id"))

    def _new_global_rows(self, accepted: DataFrame) -> DataFrame:
        rows = self.global_rows.where(F.col("base_date").isNotNull())
        first = rows.join(accepted, WB, "left_semi").groupBy("base_date").agg(
            F.min(workbook_order()).alias("first_wb"))
        stored = self.state["global_target"].select("base_date").distinct().withColumn("stored", F.lit(True))
        j = rows.join(first, "base_date", "left").join(stored, "base_date", "left")
        is_new = F.col("stored").isNull() & (F.col("first_wb").isNull() | (F.col("first_wb") >= workbook_order()))
        return j.withColumn("is_new", is_new).withColumn(
            "is_first", F.col("stored").isNull() & (F.col("first_wb") == workbook_order()))

    def _new_platform_target_rows(self, accepted: DataFrame, resolved: DataFrame) -> DataFrame:
        names = resolved.where(F.col("fold") == "lower").select(*WB, F.col("key").alias("lkey"), "platform_id")
        rows = self.pt_rows.where(F.col("base_date").isNotNull()).join(names, [*WB, "lkey"], "inner")
        keys = ["base_date", "platform_id"]
        first = rows.join(accepted, WB, "left_semi").groupBy(*keys).agg(F.min(workbook_order()).alias("first_wb"))
        stored = self.state["platform_target"].select(*keys).distinct().withColumn("stored", F.lit(True))
        j = rows.join(first, keys, "left").join(stored, keys, "left")
        is_new = F.col("stored").isNull() & (F.col("first_wb").isNull() | (F.col("first_wb") >= workbook_order()))
        return j.withColumn("is_new", is_new).withColumn(
            "is_first", F.col("stored").isNull() & (F.col("first_wb") == workbook_order()))

    @staticmethod
    def _new_row_failures(rows: DataFrame, keys: list[str], sheet: str) -> DataFrame:
        new = rows.where(F.col("is_new"))
        dup = new.groupBy(*WB, *keys).agg(F.count(F.lit(1)).alias("n"), F.max("row_idx").alias("row_idx")).where(
            F.col("n") > 1)
        return _failures(dup, sheet, F.col("row_idx"), F.lit(DUPLICATE_KEY)).unionByName(
            _failures(new.where(F.col("value_problem").isNotNull()), sheet, F.col("row_idx"),
                      F.col("value_problem")))

    def dependent_failures(self, accepted: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        """(resolved names, failures) of all workbooks if ``accepted`` are the ones that load."""
        frames = []
        resolved = None
        if self.name_keys is not None:
            resolved = stage(self.resolve_names(accepted), "resolved-names")
            unresolved = self.name_keys.join(resolved, [*WB, "fold", "key"], "left_anti")
            frames.append(unresolved.select(*WB, "sheet", F.col("row_idx").cast("int"),
                                            F.lit(UNKNOWN_PLATFORM).alias("reason")))
        if "global_targets" in self.steps:
            frames.append(self._new_row_failures(self._new_global_rows(accepted), ["base_date"],
                                                 SHEET_GLOBAL_TARGETS))
        if "platform_targets" in self.steps:
            frames.append(self._new_row_failures(self._new_platform_target_rows(accepted, resolved),
                                                 ["base_date", "platform_id"], SHEET_PLATFORM_TARGETS))
        return resolved, stage(_union(frames), "failures") if frames else None

    # ---- the accepted set ------------------------------------------------------------------------

    def accepted_set(self) -> tuple[DataFrame, DataFrame]:
        """(accepted workbooks, all failures judged on the accepted set); ``resolved_names`` keeps the names resolved on it.

        Each round judges every self-consistent workbook on the set of the round before. A workbook depends
        only on earlier ones, so each round settles at least one more and the set repeats in the end.
        """
        candidates = self.all_wbs
        if self.indep_failures is not None:
            candidates = candidates.join(self.indep_failures.select(*WB), WB, "left_anti")
        accepted = candidates = stage(candidates, "accepted")
        while True:
            self.resolved_names, dependent = self.dependent_failures(accepted)
            if dependent is None:
                break
            judged = stage(candidates.join(dependent.select(*WB), WB, "left_anti"), "accepted")
            both = accepted.withColumn("side", F.lit(1)).unionByName(judged.withColumn("side", F.lit(-1)))
            if both.groupBy(*WB).agg(F.sum("side").alias("side")).where("side <> 0").isEmpty():
                break
            accepted = judged
        failures = [f for f in (self.indep_failures, dependent) if f is not None]
        all_failures = _union(failures) if failures else self.spark.createDataFrame(
            [], "source string, batch_seq long, sheet string, row_idx int, reason string")
        return accepted, all_failures

    def validation(self, accepted: DataFrame, failures: DataFrame) -> DataFrame:
        """One row per workbook: accepted, else the first failing sheet in loader order, a row and a reason."""
        order = F.create_map(*[x for i, s in enumerate(SHEETS) for x in (F.lit(s), F.lit(i))])
        first = failures.groupBy(*WB).agg(F.min(F.struct(
            order[F.col("sheet")].alias("o"), F.coalesce(F.col("row_idx"), F.lit(-1)).alias("r"),
            F.col("reason").alias("f_reason"), F.col("sheet").alias("f_sheet"), F.col("row_idx").alias("f_row"),
        )).alias("f")).select(*WB, F.col("f.f_sheet").alias("f_sheet"), F.col("f.f_row").alias("f_row"),
                              F.col("f.f_reason").alias("f_reason"))
        ok = accepted.select(*WB, F.lit(True).alias("ok"))
        return self.all_wbs.join(ok, WB, "left").join(first, WB, "left").select(
            *WB,
            F.col("ok").isNotNull().alias("accepted"),
            F.when(F.col("ok").isNull(), F.col("f_sheet")).alias("sheet"),
            F.when(F.col("ok").isNull(), F.col("f_row")).cast("int").alias("row_idx"),
            F.when(F.col("ok").isNull(), F.col("f_reason")).alias("reason"),
        )

    # ---- next state ------------------------------------------------------------------------------

    def _dimension_next(self, step: str, table: str, alias_table: str, id_col: str, name_col: str,
                        accepted: DataFrame) -> tuple[DataFrame, DataFrame, DataFrame]:
        rows = self.dim_rows[step].where(F.col("problem").isNull()).join(accepted, WB, "left_semi")
        stored, stored_alias = self.state[table], self.state[alias_table]
        order = ["batch_seq", "source", "row_idx"]
        rows = rows.select(F.col("id").alias(id_col), F.col("name").alias(name_col), "alias", *order)
        new_ent = first_per_key(new_keys(rows.drop("alias"), stored, [id_col]), [id_col], order)
        new_alias = first_per_key(new_keys(rows.drop(name_col), stored_alias, ["alias"]), ["alias"], order)
        ent_next = stored.unionByName(new_ent.select(stored.columns))
        alias_next = stored_alias.unionByName(new_alias.select(stored_alias.columns))
        counts = _union([new_ent.select(*WB), new_alias.select(*WB)]).groupBy(*WB).agg(
            F.count(F.lit(1)).alias("inserted"))
        return ent_next, alias_next, counts

    def _routing_next(self, accepted: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame]:
        names = resolved.where(F.col("fold") == "lower").select(*WB, F.col("key").alias("lkey"), "platform_id")
        writes = self.routing_rows.where("col_idx is not null").join(accepted, WB, "left_semi").join(names, [*WB, "lkey"]).select(
            "base_date", "platform_id", "compliance", "adherence", "batch_seq", "source", "row_idx", "col_idx")
        keys = ["base_date", "platform_id"]
        order_cols = ["batch_seq", "source", "row_idx", "col_idx"]
        stored = self.state["routing"]
        nxt = upsert(stored, writes, keys, order_cols)
        # A write inserts when it is the first write of a key that was not stored; later writes update.
        order = F.struct(*order_cols)
        stored_keys = stored.select(*keys).distinct().withColumn("stored", F.lit(True))
        firsts = writes.groupBy(*keys).agg(F.min(order).alias("first"))
        audit = (
            writes.join(firsts, keys).join(stored_keys, keys, "left")
            .withColumn("ins", F.col("stored").isNull() & (order == F.col("first")))
            .groupBy(*WB).agg(F.count(F.when(F.col("ins"), 1)).alias("inserted"),
                              F.count(F.when(~F.col("ins"), 1)).alias("updated"))
        )
        return nxt, audit

    def _base_delivery_id(self) -> int:
        if self._next_delivery_id is not None:
            return int(self._next_delivery_id)
        top = self.state["delivery"].agg(F.max("delivery_id")).first()[0]
        return 1 if top is None else int(top) + 1

    def _delivery_next(self, accepted: DataFrame, resolved: DataFrame) -> tuple[DataFrame, DataFrame, int]:
        base = self._base_delivery_id()
        # Data rows per accepted workbook and their id offsets in load order. The running
        # sum is a window over the list of workbooks (one row each), not over the fact.
        sizes = self.delivery_extent.join(accepted, WB, "left_semi").select(
            *WB, F.greatest(F.col("n_rows") - 1, F.lit(0)).cast("long").alias("n"))
        w = Window.orderBy("batch_seq", "source").rowsBetween(Window.unboundedPreceding, -1)
        given = F.lit(None).cast("long")
        if self._given_ids is not None:
            sizes, given = sizes.join(self._given_ids.withColumnRenamed("first_delivery_id", "given"), WB, "left"), F.col("given")
        fresh = F.when(given.isNull(), F.col("n")).otherwise(0)
        first_id = F.coalesce(given, F.lit(base) + F.coalesce(F.sum(fresh).over(w), F.lit(0)))
        offsets = stage(sizes.select(*WB, "n", fresh.alias("fresh"), first_id.alias("first_delivery_id")))
        total = offsets.agg(F.sum("fresh")).first()[0] or 0
        names = resolved.where(F.col("fold") == "upper").select(*WB, F.col("key").alias("ukey"), "platform_id")
        new_rows = (
            self.delivery_rows.join(offsets, WB)
            .join(names, [*WB, "ukey"])
            .withColumn("delivery_id", F.col("first_delivery_id") + F.col("row_idx") - 1)
        )
        days = self.delivery_days.join(accepted, WB, "left_semi")
        cover = stage(covering_workbooks(days), "covered-days")
        lo, hi = cover.agg(F.min("base_date"), F.max("base_date")).first()
        last_cover = cover.where("next is null").select("base_date", workbook_order().alias("last_wb"))
        # last_cover holds one row per covered day; when that span is known to be small it is
        # broadcast, so neither the stored fact nor the new rows are shuffled to apply it.
        if lo is not None and (hi - lo).days < MAX_BROADCAST_DAYS:
            last_cover = F.broadcast(last_cover)
        cols = [f.name for f in TABLES["delivery"].fields]
        stored = self.state["delivery"]
        stored_keep = stored.join(last_cover.select("base_date"), "base_date", "left_anti").select(cols)
        new_keep = new_rows.join(last_cover, "base_date").where(F.col("last_wb") == workbook_order()).select(cols)
        nxt = stored_keep.unionByName(new_keep)
        self.touched_months = cover.select(F.trunc("base_date", "month").alias("month")).distinct()
        in_range = stored.limit(0) if lo is None else stored.where(F.col("base_date").between(F.lit(lo), F.lit(hi)))
        removals = removed_deliveries(cover, days, in_range)
        self.restated = restated_months(cover, daily_figures(new_rows, *WB), daily_figures(in_month_range(stored, lo, hi)))
        self.delivery_ids = offsets.select(*WB, "first_delivery_id")
        audit = offsets.select(*WB, F.col("n").alias("inserted")).join(removals, WB, "left").select(
            *WB, "inserted", F.coalesce("deleted", F.lit(0)).alias("deleted"))
        return nxt, audit, base + int(total)

    def run(self) -> LoadResult:
        accepted, failures = self.accepted_set()
        resolved = self.resolved_names
        tables = dict(self.state)
        audits = []

        def audit_rows(df: DataFrame, step: str) -> DataFrame:
            cols = {c: F.col(c) if c in df.columns else F.lit(0) for c in ("inserted", "updated", "deleted")}
            return accepted.join(df, WB, "left").select(
                *WB, F.lit(step).alias("step"),
                *[F.coalesce(v, F.lit(0)).cast("long").alias(k) for k, v in cols.items()])

        if "platforms" in self.steps:
            tables["platform"], tables["platform_alias"], counts = self._dimension_next(
                "platforms", "platform", "platform_alias", "platform_id", "platform_name", accepted)
            audits.append(audit_rows(counts, "platforms"))
        if "carriers" in self.steps:
            tables["carrier"], tables["carrier_alias"], counts = self._dimension_next(
                "carriers", "carrier", "carrier_alias", "carrier_id", "carrier_name", accepted)
            audits.append(audit_rows(counts, "carriers"))
        if "routing" in self.steps:
            tables["routing"], counts = self._routing_next(accepted, resolved)
            audits.append(audit_rows(counts, "routing"))
        if "global_targets" in self.steps:
            new = self._new_global_rows(accepted).where(F.col("is_first")).join(accepted, WB, "left_semi")
            tables["global_target"] = self.state["global_target"].unionByName(
                new.select("base_date", "compliance", "adherence"))
            audits.append(audit_rows(new.groupBy(*WB).agg(F.count(F.lit(1)).alias("inserted")), "global_targets"))
        if "platform_targets" in self.steps:
            new = self._new_platform_target_rows(accepted, resolved).where(F.col("is_first")).join(
                accepted, WB, "left_semi")
            cols = [f.name for f in TABLES["platform_target"].fields]
            tables["platform_target"] = self.state["platform_target"].unionByName(new.select(cols))
            audits.append(audit_rows(new.groupBy(*WB).agg(F.count(F.lit(1)).alias("inserted")),
                                     "platform_targets"))
        next_id = self._next_delivery_id
        if "deliveries" in self.steps:
            tables["delivery"], counts, next_id = self._delivery_next(accepted, resolved)
            audits.append(audit_rows(counts, "deliveries"))
        if next_id is None:
            next_id = self._base_delivery_id()
        audit = _union(audits) if audits else None
        validation = stage(self.validation(accepted, failures), "validation")
        touched = getattr(self, "touched_months", None) if "deliveries" in self.steps else None
        return LoadResult(tables=tables, accepted=accepted, validation=validation,
                          audit=audit, next_delivery_id=next_id,
                          touched_months=None if touched is None else stage(touched, "touched"),
                          delivery_ids=self.delivery_ids if "deliveries" in self.steps else None,
                          restated=self.restated if "deliveries" in self.steps else None)
