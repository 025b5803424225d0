"""Load jobs: run a workbook load against a warehouse folder and commit the next state.

``load_workbooks(spark, cells_path, warehouse_path, target_path)`` is the one
entry point. It reads the current state (the target's latest committed
snapshot, else the plain tables under ``warehouse_path``), skips workbooks a
previous run already processed, validates and applies the rest in one plan,
and commits all eight tables together with what happened to each workbook. These
records are appended to two history tables: one row per workbook tried, and
the audit counts per workbook and step. A run stopped at any point leaves the
previous snapshot current, and a rerun resumes exactly where the last
committed run ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.operators.sheets import WB, distinct_cells, workbooks
from milkrun.plans.deliveries import delivery_multiset_diff
from milkrun.plans.load import FIGURES, LoadResult, WorkbookLoad, covering_workbooks, delivery_days, typed_delivery_rows
from milkrun.plans.scorecard import annual_scorecard
from milkrun.schemas import CELLS, TABLE_NAMES
from milkrun.session import scratch_folder, stage, stage_all
from milkrun.sources.warehouse import Warehouse, commit_state, current_state, read_history

#: History tables: every workbook tried, with its outcome, and the rows each load step changed for it.
WORKBOOKS = "workbooks"
AUDIT = "audit"
#: Reason of a workbook that was taken back after its load.
RETRACTED = "retracted"
#: Optional history table: how each workbook changed the monthly delivery figures.
RESTATED = "restated_months"
RESTATED_COLUMNS = "source string, batch_seq long, platform_id long, month date, " + ", ".join(
    f"{side}_{name} {kind}" for name, kind in FIGURES.items() for side in ("old", "new"))


def read_cells(spark: SparkSession, path: str) -> DataFrame:
    """Workbook cells with their declared schema."""
    return spark.read.schema(CELLS).parquet(path)


def cells_path_of(root: str) -> str:
    return f"{root}/sheet_cells.parquet"


def _current(spark: SparkSession, warehouse_path: str, target_path: str) -> Warehouse:
    if current_state(spark, target_path) is not None:
        return Warehouse(spark, target_path)
    return Warehouse(spark, warehouse_path)


def load_workbooks(spark: SparkSession, cells_path: str, warehouse_path: str,
                   target_path: str | None = None, keep_restatements: bool = False) -> str:
    """Load every not-yet-processed workbook and commit the next state; returns the target folder."""
    return load_cells(spark, read_cells(spark, cells_path), warehouse_path, target_path, keep_restatements)


def load_cells(spark: SparkSession, cells: DataFrame, warehouse_path: str, target_path: str | None = None,
               keep_restatements: bool = False) -> str:
    """Load the workbooks of a cell frame that the target has not processed yet, and commit.

    With ``keep_restatements``, the history also gets the monthly delivery figures that each workbook changed.
    """
    target = target_path or warehouse_path
    state = _current(spark, warehouse_path, target)
    tried = read_history(spark, target, WORKBOOKS)
    if tried is not None:
        cells = cells.join(tried.select(*WB), WB, "left_anti")
    if cells.isEmpty():
        return target
    result = WorkbookLoad(spark, state.tables(), cells, next_delivery_id=state.next_delivery_id).run()
    touched = None
    if result.touched_months is not None:
        # Months whose rows a load can change; bounded by the calendar.
        touched = [r["month"] for r in result.touched_months.collect()]
    result.audit = stage(result.audit, "audit")
    history = {WORKBOOKS: stage(workbook_outcomes(result), "outcomes"), AUDIT: result.audit}
    if keep_restatements:
        history[RESTATED] = stage(result.restated, "restated")
    commit_state(spark, target, result.tables, result.next_delivery_id, touched_months=touched, history=history)
    return target


def workbook_outcomes(result: LoadResult) -> DataFrame:
    """One row per workbook tried: its validation, the deliveries it added and removed, and the id of its first delivery."""
    counts = result.audit.where("step = 'deliveries'").select(*WB, "inserted", "deleted")
    found = result.validation.join(counts, WB, "left")
    if result.delivery_ids is not None:
        found = found.join(result.delivery_ids, WB, "left")
    else:
        found = found.withColumn("first_delivery_id", F.lit(None).cast("long"))
    return found.fillna(0, ["inserted", "deleted"])


def run_load(spark: SparkSession, root: str, steps: tuple[str, ...] | None = None,
             platforms_from_sheets: bool | None = None) -> LoadResult:
    """An uncommitted load of ``root``'s sheet_cells onto ``root``'s tables."""
    state = Warehouse(spark, root)
    cells = read_cells(spark, cells_path_of(root))
    kwargs = {} if steps is None else {"steps": steps}
    return WorkbookLoad(spark, state.tables(), cells, next_delivery_id=state.next_delivery_id,
                        platforms_from_sheets=platforms_from_sheets, **kwargs).run()


def load_into_scratch(spark: SparkSession, root: str) -> Warehouse:
    """Full load of ``root`` committed into a new managed warehouse under the checkpoint folder."""
    target = scratch_folder(spark, "warehouse")
    load_workbooks(spark, cells_path_of(root), root, target)
    return Warehouse(spark, target)


# ---- single-step loads ----------------------------------------------------------------------------

def _written(result: LoadResult, *tables: str) -> dict[str, DataFrame]:
    """The named next tables, written together so that a dimension and its aliases belong to one load."""
    return stage_all({name: result.tables[name] for name in tables}, "next")


def load_platforms_job(spark: SparkSession, root: str) -> DataFrame:
    """Platforms after the Plataforma sheets: new ids added first-wins, stored rows unchanged."""
    return _written(run_load(spark, root, ("platforms",)), "platform", "platform_alias")["platform"]


def load_platform_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(run_load(spark, root, ("platforms",)), "platform", "platform_alias")["platform_alias"]


def load_carriers_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(run_load(spark, root, ("carriers",)), "carrier", "carrier_alias")["carrier"]


def load_carrier_aliases_job(spark: SparkSession, root: str) -> DataFrame:
    return _written(run_load(spark, root, ("carriers",)), "carrier", "carrier_alias")["carrier_alias"]


def load_routing_job(spark: SparkSession, root: str) -> DataFrame:
    """Routing after upserting every cross-tab, names resolved against stored platforms."""
    return run_load(spark, root, ("routing",)).tables["routing"]


def load_global_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, ("global_targets",)).tables["global_target"]


def load_platform_targets_job(spark: SparkSession, root: str) -> DataFrame:
    return run_load(spark, root, ("platform_targets",)).tables["platform_target"]


def load_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    """Deliveries after replacing each sheet's date range; written partitioned by month."""
    result = run_load(spark, root, ("deliveries",))
    target = scratch_folder(spark, "deliveries")
    tables = Warehouse(spark, root).tables()
    tables["delivery"] = result.tables["delivery"]
    commit_state(spark, target, tables, result.next_delivery_id,
                 history={WORKBOOKS: workbook_outcomes(result)})
    return Warehouse(spark, target).delivery


# ---- full loads -----------------------------------------------------------------------------------

def load_workbooks_job(spark: SparkSession, root: str) -> DataFrame:
    """The delivery table after loading every workbook of ``root`` (state committed to a new folder)."""
    return load_into_scratch(spark, root).delivery


def workbook_validation_job(spark: SparkSession, root: str) -> DataFrame:
    """Whether the full load accepts each workbook and, if not, where it first fails."""
    return read_history(spark, load_into_scratch(spark, root).root, WORKBOOKS).select(*WB, "accepted", "sheet", "row_idx", "reason")


def load_audit_counts_job(spark: SparkSession, root: str) -> DataFrame:
    """Rows inserted, updated and deleted by the full load, per accepted workbook and step."""
    return read_history(spark, load_into_scratch(spark, root).root, AUDIT).drop("version")


def load_history_job(spark: SparkSession, root: str) -> DataFrame:
    """The history of two runs over a folder that has grown: the first finds half of the workbooks, the second all of them."""
    cells = read_cells(spark, cells_path_of(root))
    place = F.row_number().over(Window.orderBy("batch_seq", "source"))  # over the list of workbooks
    listed = stage(workbooks(cells).withColumn("place", place), "workbooks")
    early = listed.where(F.col("place") <= listed.count() // 2)
    target = scratch_folder(spark, "warehouse")
    load_cells(spark, cells.join(early, WB, "left_semi"), root, target)
    first = current_state(spark, target)
    load_cells(spark, cells, root, target)
    run = F.when(F.lit(first is not None) & (F.col("version") == 1), 1).otherwise(2)
    return read_history(spark, target, WORKBOOKS).select(*WB, run.alias("run"), "accepted", "inserted", "deleted")


#: Delivery ids that meet in one key when deliveries are matched with the id ranges of workbooks.
ID_BLOCK = 65_536


def delivery_lineage(delivery: DataFrame, outcomes: DataFrame) -> DataFrame:
    """(delivery_id, source, batch_seq, row_idx): the sheet row each delivery came from, null if no workbook brought it.

    A workbook's rows have consecutive ids, so its place in ``outcomes`` is a range. Ranges are cut at multiples
    of ``ID_BLOCK`` and joined by block, so each delivery meets only the few ranges of its own block.
    """
    last = F.col("first_delivery_id") + F.col("inserted") - 1
    block = lambda at: F.floor(at / ID_BLOCK).cast("long")
    ranges = outcomes.where("accepted and inserted > 0").select(
        *WB, "first_delivery_id", last.alias("last_delivery_id"), F.explode(F.sequence(block(F.col("first_delivery_id")), block(last))).alias("block"))
    held = delivery.select("delivery_id", block(F.col("delivery_id")).alias("block")).alias("d")
    within = (F.col("d.block") == F.col("r.block")) & F.col("delivery_id").between(F.col("first_delivery_id"), F.col("last_delivery_id"))
    return held.join(ranges.alias("r"), within, "left").select(
        "delivery_id", *WB, (F.col("delivery_id") - F.col("first_delivery_id") + 1).cast("int").alias("row_idx"))


def delivery_lineage_job(spark: SparkSession, root: str) -> DataFrame:
    """Where every delivery left by the full load came from."""
    w = load_into_scratch(spark, root)
    return delivery_lineage(w.delivery, read_history(spark, w.root, WORKBOOKS))


def delivery_restatements(spark: SparkSession, root: str) -> DataFrame:
    """The kept restatements of a warehouse: per workbook, platform and month, the delivery figures before and after it."""
    found = read_history(spark, root, RESTATED)
    return spark.createDataFrame([], RESTATED_COLUMNS) if found is None else found.drop("version")


def delivery_restatements_job(spark: SparkSession, root: str) -> DataFrame:
    """How each workbook of a full load changed the monthly delivery figures."""
    target = scratch_folder(spark, "warehouse")
    return delivery_restatements(spark, load_workbooks(spark, cells_path_of(root), root, target, keep_restatements=True))


def retract_workbook(spark: SparkSession, cells: DataFrame, warehouse_path: str, target_path: str,
                     source: str, batch_seq: int) -> str:
    """Take back one workbook: the target's next state is as if it had never been loaded.

    The target must be the result of loading ``cells`` onto the tables under ``warehouse_path``. The other workbooks are
    applied to those tables again, so what the workbook replaced comes back and workbooks that needed it are rejected.
    Deliveries keep their ids; workbooks accepted only now get new ones. Only months that an accepted workbook covers
    are written again. The history gets a row for each workbook that is no longer accepted, or only now.
    """
    before = Warehouse(spark, target_path)
    tried = stage(read_history(spark, target_path, WORKBOOKS), "tried")
    latest = tried.groupBy(*WB).agg(F.max_by("accepted", "version").alias("was_accepted"))
    given = tried.where("accepted").groupBy(*WB).agg(F.max_by("first_delivery_id", "version").alias("first_delivery_id"))
    retracted = (F.col("source") == source) & (F.col("batch_seq") == batch_seq)
    load = WorkbookLoad(spark, Warehouse(spark, warehouse_path).tables(), cells.where(~retracted),
                        next_delivery_id=before.next_delivery_id, given_ids=given)
    result = load.run()
    days = load.delivery_days.unionByName(delivery_days(typed_delivery_rows(distinct_cells(cells.where(retracted)))))
    covering = covering_workbooks(days.join(given.select(*WB).union(result.accepted.select(*WB)), WB, "left_semi"))
    months = [r["month"] for r in covering.select(F.trunc("base_date", "month").alias("month")).distinct().collect()]
    gone = spark.createDataFrame([(source, batch_seq, False, RETRACTED)], "source string, batch_seq long, accepted boolean, reason string")
    outcomes = workbook_outcomes(result).unionByName(gone, allowMissingColumns=True).fillna(0, ["inserted", "deleted"])
    changed = stage(outcomes.join(latest, WB).where("accepted <> was_accepted").drop("was_accepted"), "outcomes")
    commit_state(spark, target_path, result.tables, result.next_delivery_id, touched_months=months, history={WORKBOOKS: changed})
    return target_path


def workbook_with_most_deliveries(warehouse: Warehouse) -> tuple[str, int] | None:
    """(source, batch_seq) of the accepted workbook that most stored deliveries come from, the earliest of equals."""
    outcomes = read_history(warehouse.spark, warehouse.root, WORKBOOKS)
    if outcomes is None:
        return None
    rows = delivery_lineage(warehouse.delivery, outcomes).groupBy(*WB).agg(F.count("*").alias("rows"))
    first = outcomes.where("accepted").join(rows, WB, "left").orderBy(F.coalesce("rows", F.lit(0)).desc(), "batch_seq", "source").first()
    return None if first is None else (first["source"], first["batch_seq"])


def retract_workbook_job(spark: SparkSession, root: str) -> DataFrame:
    """The deliveries after a full load from which the workbook with most deliveries was taken back."""
    loaded = load_into_scratch(spark, root)
    workbook = workbook_with_most_deliveries(loaded)
    if workbook is None:
        return loaded.delivery
    return Warehouse(spark, retract_workbook(spark, read_cells(spark, cells_path_of(root)), root, loaded.root, *workbook)).delivery


def workbooks_to_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    """Load all workbooks, then the annual scorecard on the new state, written beside it."""
    w = load_into_scratch(spark, root)
    card = annual_scorecard(w.platform_target, w.global_target, w.delivery, w.routing)
    path = f"{w.root}/{current_state(spark, w.root)['folder']}/annual_scorecard"
    card.write.mode("errorifexists").parquet(path)
    return spark.read.parquet(path)


def routing_changes(stored: DataFrame, loaded: DataFrame) -> DataFrame:
    """Routing keys whose values the load changes or adds, old values beside new."""
    keys = ["base_date", "platform_id"]
    old = stored.select(*keys, F.col("compliance").alias("old_compliance"),
                        F.col("adherence").alias("old_adherence"))
    new = loaded.select(*keys, F.col("compliance").alias("new_compliance"),
                        F.col("adherence").alias("new_adherence"))
    j = old.join(new, keys, "full_outer")
    changed = (
        F.col("old_compliance").isNull() | F.col("new_compliance").isNull()
        | (F.col("old_compliance") != F.col("new_compliance")) | (F.col("old_adherence") != F.col("new_adherence"))
    )
    zeroed = (
        ((F.col("old_compliance") != 0) & (F.col("new_compliance") == 0))
        | ((F.col("old_adherence") != 0) & (F.col("new_adherence") == 0))
    )
    return j.where(changed).select(*keys, "old_compliance", "old_adherence", "new_compliance", "new_adherence",
                                   F.coalesce(zeroed, F.lit(False)).alias("zeroed"))


def routing_changes_job(spark: SparkSession, root: str) -> DataFrame:
    w = load_into_scratch(spark, root)
    return routing_changes(Warehouse(spark, root).routing, w.routing)


def reload_diff_job(spark: SparkSession, root: str) -> DataFrame:
    """Stored deliveries against the deliveries a full load leaves, as multisets without ids."""
    w = load_into_scratch(spark, root)
    return delivery_multiset_diff(Warehouse(spark, root).delivery, w.delivery)


def resume_load(spark: SparkSession, cells_path: str, warehouse_path: str, target_path: str) -> DataFrame:
    """Finish a load that stopped partway; returns the final delivery table."""
    load_workbooks(spark, cells_path, warehouse_path, target_path)
    return Warehouse(spark, target_path).delivery


def state_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Warehouse(spark, root)
    return {t: w.table(t) for t in TABLE_NAMES}
