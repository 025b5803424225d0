"""Carriers: merging those stored under several ids, their shares of the deliveries, and their cost against the average."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.functions.kpi import as_double
from milkrun.operators.changes import repoint
from milkrun.plans.dimensions import normalised_name
from milkrun.session import scratch_folder, stage
from milkrun.sources.warehouse import Warehouse, commit_state, read_history

#: History table of the ids that merges have replaced.
MERGED = "merged_carriers"


def merged_ids(carrier: DataFrame) -> DataFrame:
    """(old_id, new_id) for carriers whose normalised name a lower id has too. Empty names never match."""
    named = carrier.select("carrier_id", normalised_name("carrier_name").alias("name")).where("name <> ''")
    first = named.groupBy("name").agg(F.min("carrier_id").alias("new_id"))
    return named.join(first, "name").where("carrier_id <> new_id").select(F.col("carrier_id").alias("old_id"), "new_id")


def merge_carriers(spark: SparkSession, warehouse_path: str, target_path: str | None = None) -> Warehouse:
    """Give every company one carrier id, in ``carrier`` and in all tables that refer to it, as one commit.

    The lowest id stays with its name as stored. Aliases and deliveries of the other ids move to it; none is lost.
    The replaced ids are appended to the history table ``merged_carriers``. A second run changes nothing.
    """
    w = Warehouse(spark, warehouse_path)
    moved = stage(merged_ids(w.carrier), "merged-carriers")
    children = {name: repoint(w.table(name), moved, "carrier_id") for name in ("carrier_alias", "delivery_carrier")}
    kept = w.carrier.join(moved.select(F.col("old_id").alias("carrier_id")), "carrier_id", "left_anti")
    target = target_path or warehouse_path
    commit_state(spark, target, {"carrier": kept, **children}, w.next_delivery_id, base=w, history={MERGED: moved})
    return Warehouse(spark, target)


def merge_carriers_job(spark: SparkSession, root: str) -> DataFrame:
    """The carrier of every delivery after merging carriers, committed to a new folder."""
    return merge_carriers(spark, root, scratch_folder(spark, "merged")).table("delivery_carrier")


def replaced_carriers(spark: SparkSession, root: str) -> DataFrame | None:
    """(old_id, new_id, version) of every id that merges have replaced; None before the first."""
    return read_history(spark, root, MERGED)


def carrier_delivery_share(delivery: DataFrame, delivery_carrier: DataFrame, carrier: DataFrame) -> DataFrame:
    """Deliveries and volume per carrier, and their shares of all deliveries. Deliveries without a carrier form one group."""
    sums = delivery.join(delivery_carrier, "delivery_id", "left").groupBy("carrier_id").agg(
        F.count("*").alias("deliveries"), F.sum("volume").cast("decimal(22,0)").alias("volume"))
    sums = stage(sums, "carrier-sums")
    deliveries, volume = sums.agg(F.sum("deliveries"), F.sum("volume")).first()
    share = lambda part, total: as_double(part) / F.lit(float(total)) if total else F.lit(None).cast("double")
    return sums.join(carrier, "carrier_id", "left").select(
        "carrier_id", "carrier_name", "deliveries", "volume", share("deliveries", deliveries).alias("delivery_share"),
        share("volume", volume).alias("volume_share"))


def carrier_delivery_share_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return carrier_delivery_share(w.delivery, w.table("delivery_carrier"), w.carrier)


def carrier_cost_benchmark(delivery: DataFrame, delivery_carrier: DataFrame) -> DataFrame:
    """Each carrier's yearly cost beside what its volumes cost on average at the platforms it served.

    The cost of a year and platform is shared out among its carriers by volume, or by their own cost where no volume
    was delivered. ``cost_index`` above 1 means dearer than average. Deliveries without a carrier form one group.
    """
    sums = delivery.join(delivery_carrier, "delivery_id", "left").groupBy(F.year("base_date").alias("year"), "platform_id", "carrier_id").agg(
        F.count("*").alias("deliveries"), F.sum("volume").alias("volume"), F.sum("cost").alias("cost"))
    at_platform = Window.partitionBy("year", "platform_id")  # over one row per carrier
    volume, cost = F.sum("volume").over(at_platform), F.sum("cost").over(at_platform)
    share = F.when(volume == 0, as_double("cost")).otherwise(as_double(cost) * as_double("volume") / as_double(volume))
    total = sums.withColumn("share", share).groupBy("year", "carrier_id").agg(
        F.sum("deliveries").alias("deliveries"), F.sum("volume").cast("decimal(22,0)").alias("volume"),
        F.sum("cost").cast("decimal(22,2)").alias("cost"), F.sum("share").alias("expected_cost"))
    return total.withColumn("cost_index", F.when(F.col("expected_cost") != 0, as_double("cost") / F.col("expected_cost")))


def carrier_cost_benchmark_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return carrier_cost_benchmark(w.delivery, w.table("delivery_carrier"))
