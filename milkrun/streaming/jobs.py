"""Structured Streaming versions of the daily totals, the scorecard, name checks and the workbook load.

Every query reads its input with ``readStream`` and keeps its state in the
stream's checkpoint folder. Results leave through ``foreachBatch`` as one
Parquet folder per micro-batch, written in overwrite mode, so a batch that is
re-run after a failure replaces its own output instead of adding to it, and a
restart from the checkpoint neither loses nor double-counts rows. Readers
take, for every key, the row of the latest batch. No watermark is set:
aggregation state is kept for every key so that late rows of any date still
update their day or year.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from milkrun.functions.kpi import delivery_kpis, mean_of, nonzero, year_of
from milkrun.operators.sheets import WB
from milkrun.plans.load_jobs import WORKBOOKS, load_cells
from milkrun.plans.scorecard import SCORECARD_COLUMNS, annual_targets
from milkrun.plans.workbooks import unresolved_platform_names
from milkrun.schemas import CELLS, TABLES
from milkrun.session import scratch_folder
from milkrun.sources.warehouse import Warehouse, current_state, read_history


#: Most files that one micro-batch reads, so that a backlog of small files is not one batch each.
FILES_PER_BATCH = 1000


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts: a single local file becomes an exact one-file glob."""
    if path.endswith(".parquet") and os.path.isfile(path):
        return path[:-1] + "[t]"
    return path


def read_stream(spark: SparkSession, path: str, table: str | None = None, files_per_batch: int = FILES_PER_BATCH) -> DataFrame:
    schema = CELLS if table is None else TABLES[table]
    return (spark.readStream.schema(schema).option("maxFilesPerTrigger", files_per_batch)
            .parquet(stream_source_path(path)))


def _run(stream: DataFrame, out_root: str, name: str, handler, mode: str = "update") -> None:
    query = (
        stream.writeStream.outputMode(mode).foreachBatch(handler)
        .option("checkpointLocation", f"{out_root}/_checkpoints/{name}")
        .trigger(availableNow=True).start()
    )
    query.awaitTermination()


def _batch_writer(folder: str):
    def write(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(f"{folder}/batch={batch_id}")
    return write


def latest_per_key(spark: SparkSession, folder: str, keys: list[str]) -> DataFrame:
    """For every key, the row written by the latest micro-batch."""
    rows = spark.read.parquet(folder)
    latest = rows.groupBy(*keys).agg(F.max("batch").alias("batch"))
    return rows.join(latest, [*keys, "batch"]).drop("batch")


# ---- daily totals -------------------------------------------------------------------------------

def stream_daily_platform_totals(spark: SparkSession, delivery_path: str, out_root: str) -> DataFrame:
    """Daily totals per platform maintained from the delivery table read as a stream."""
    totals = read_stream(spark, delivery_path, "delivery").groupBy("base_date", "platform_id").agg(
        F.count(F.lit(1)).alias("deliveries"), F.sum("volume").alias("volume"),
        F.sum("km").alias("km"), F.sum("cost").alias("cost"))
    _run(totals, out_root, "daily_totals", _batch_writer(f"{out_root}/daily_totals"))
    return latest_per_key(spark, f"{out_root}/daily_totals", ["base_date", "platform_id"])


def stream_daily_platform_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_daily_platform_totals(spark, f"{root}/delivery.parquet", scratch_folder(spark, "stream-daily"))


# ---- annual scorecard ---------------------------------------------------------------------------

def stream_annual_scorecard(spark: SparkSession, delivery_path: str, routing_path: str,
                            platform_target: DataFrame, global_target: DataFrame, out_root: str,
                            on_zero_volume: str = "fail") -> DataFrame:
    """The annual scorecard over delivery and routing streams; targets are read whole.

    The streams keep exact yearly sums per platform (delivery measures; routing
    sums and counts of measured values), and the scorecard divides them at read
    time with the same guards as the batch query.
    """
    year_key = [year_of("base_date").alias("year"), F.col("platform_id")]
    dsum = read_stream(spark, delivery_path, "delivery").groupBy(*year_key).agg(
        F.sum("cost").alias("total_cost"), F.sum("volume").alias("total_volume"),
        F.sum("daily_volume").alias("total_daily_volume"), F.sum("km").alias("total_km"),
        F.sum("vehicles").alias("total_vehicles"))
    rsum = read_stream(spark, routing_path, "routing").groupBy(*year_key).agg(
        F.sum(nonzero("compliance")).alias("c_sum"), F.count(nonzero("compliance")).alias("c_n"),
        F.sum(nonzero("adherence")).alias("a_sum"), F.count(nonzero("adherence")).alias("a_n"))
    _run(dsum, out_root, "delivery_sums", _batch_writer(f"{out_root}/delivery_sums"))
    _run(rsum, out_root, "routing_sums", _batch_writer(f"{out_root}/routing_sums"))
    keys = ["year", "platform_id"]
    targets = annual_targets(platform_target, global_target)
    d = latest_per_key(spark, f"{out_root}/delivery_sums", keys).join(targets.select(*keys), keys, "left_semi")
    d = d.select(*keys, *delivery_kpis(F.col("total_daily_volume"), F.col("total_vehicles"), F.col("total_volume"),
                                       F.col("total_km"), F.col("total_cost"), on_zero_volume))
    r = latest_per_key(spark, f"{out_root}/routing_sums", keys).select(
        *keys, mean_of(F.col("c_sum"), F.col("c_n")).alias("compliance"),
        mean_of(F.col("a_sum"), F.col("a_n")).alias("adherence"))
    return targets.join(d, keys, "left").join(r, keys, "left").select(*keys, *SCORECARD_COLUMNS)


def stream_annual_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return stream_annual_scorecard(spark, f"{root}/delivery.parquet", f"{root}/routing.parquet",
                                   w.platform_target, w.global_target, scratch_folder(spark, "stream-scorecard"))


# ---- stored cells -------------------------------------------------------------------------------

def _store_cells(batch: DataFrame, folder: str) -> None:
    # Rebalancing groups the cells by number but lets adaptive execution split a large one over several tasks.
    batch.distinct().hint("rebalance", "batch_seq").write.mode("overwrite").partitionBy("batch_seq").parquet(folder)


def _stored_cells(spark: SparkSession, store: str) -> DataFrame:
    """All stored cells with the number of the micro-batch that brought them."""
    return spark.read.schema(StructType([*CELLS.fields, StructField("batch", LongType())])).parquet(store)


def _cells_of(cells: DataFrame, wanted: DataFrame) -> DataFrame:
    """The cells of some workbooks; only the folders from their first to their last batch_seq are read."""
    low, high = wanted.agg(F.min("batch_seq"), F.max("batch_seq")).first()
    return cells.where(F.col("batch_seq").between(low, high)).join(wanted, WB, "left_semi").select(CELLS.fieldNames())


# ---- name checks on arriving cells --------------------------------------------------------------

def stream_unresolved_names(spark: SparkSession, cells_path: str, platform: DataFrame, out_root: str) -> DataFrame:
    """Unresolvable platform names, re-checked for every workbook as its cells arrive.

    Each micro-batch stores its distinct cells, then recomputes the check for
    the workbooks it touched from all of their stored cells, so a workbook's
    latest result always covers every cell seen so far.
    """
    def handle(batch: DataFrame, batch_id: int) -> None:
        _store_cells(batch, f"{out_root}/cells/batch={batch_id}")
        cells = _stored_cells(spark, f"{out_root}/cells")
        touched = cells.where(F.col("batch") == batch_id).select(*WB).distinct()
        seen = _cells_of(cells, touched)
        unresolved_platform_names(seen, platform).write.mode("overwrite").parquet(
            f"{out_root}/names/batch={batch_id}")
        touched.write.mode("overwrite").parquet(f"{out_root}/touched/batch={batch_id}")

    _run(read_stream(spark, cells_path), out_root, "names", handle, mode="append")
    last = spark.read.parquet(f"{out_root}/touched").groupBy(*WB).agg(F.max("batch").alias("batch"))
    return spark.read.parquet(f"{out_root}/names").join(last, [*WB, "batch"]).drop("batch")


def stream_unresolved_names_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_unresolved_names(spark, f"{root}/sheet_cells.parquet", Warehouse(spark, root).platform,
                                   scratch_folder(spark, "stream-names"))


# ---- continuous workbook load -------------------------------------------------------------------

def stream_workbook_load(spark: SparkSession, cells_path: str, warehouse_path: str, target_path: str,
                         files_per_batch: int = FILES_PER_BATCH, complete_upto: int | None = None) -> DataFrame:
    """Store the cells that have arrived, then apply their workbooks; returns the final delivery table.

    ``complete_upto`` is the last batch number of which all cells have arrived. Workbooks after it are stored and wait for
    a later run, so none is applied by half. Without it, everything that has arrived counts as complete.

    A workbook's cells may be spread over files in any order, so nothing is applied before the available
    input is read. Workbooks are then loaded in batch order into ``target_path``, whose record of processed
    workbooks makes a restarted stream skip them. Cells that arrive in a later run than their workbook
    change nothing and are listed by ``late_cells``.
    """
    store = f"{target_path}/_incoming"
    _run(read_stream(spark, cells_path, files_per_batch=files_per_batch), target_path, "workbooks",
         lambda batch, batch_id: _store_cells(batch, f"{store}/batch={batch_id}"), mode="append")
    cells = _stored_cells(spark, store)
    waiting = cells.select(*WB).distinct()
    if complete_upto is not None:
        waiting = waiting.where(F.col("batch_seq") <= complete_upto)
    applied = read_history(spark, target_path, WORKBOOKS)
    if applied is not None:
        waiting = waiting.join(applied.select(*WB), WB, "left_anti")
    last = cells.agg(F.max("batch")).first()[0]
    if last is not None and not waiting.isEmpty():
        # Noted before the load: a workbook whose load was stopped is noted again with what has come since.
        taken = f"{target_path}/_taken/upto={last}"
        waiting.write.mode("overwrite").parquet(taken)
        load_cells(spark, _cells_of(cells, spark.read.parquet(taken)), warehouse_path, target_path)
    return Warehouse(spark, target_path if current_state(spark, target_path) else warehouse_path).delivery


def late_cells(spark: SparkSession, target_path: str) -> DataFrame:
    """Cells that came after their workbook was applied by ``stream_workbook_load``, without repeats of applied cells."""
    taken = spark.read.parquet(f"{target_path}/_taken").groupBy(*WB).agg(F.max("upto").alias("upto"))
    cells = _stored_cells(spark, f"{target_path}/_incoming").join(taken, WB)
    part = lambda condition: cells.where(condition).select(CELLS.fieldNames())
    return part("batch > upto").subtract(part("batch <= upto"))


def stream_workbook_load_job(spark: SparkSession, root: str) -> DataFrame:
    return stream_workbook_load(spark, f"{root}/sheet_cells.parquet", root, scratch_folder(spark, "stream-load"))
