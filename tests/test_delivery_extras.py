"""Approximate answers against exact ones, export round trip, scans and duplicate workbooks."""

import math

from pyspark.sql import functions as F

from milkrun.plans import deliveries
from milkrun.plans.load_jobs import cells_path_of, read_cells
from milkrun.sources.warehouse import Warehouse


def test_approx_distinct_within_five_percent(spark, sf01):
    d = Warehouse(spark, sf01).delivery
    exact = {(r["year"], r["platform_id"]): r["n"] for r in d.groupBy(
        F.year("base_date").alias("year"), "platform_id").agg(F.countDistinct("delivery_site").alias("n")).collect()}
    for r in deliveries.approx_distinct_sites(d).collect():
        assert abs(r["sites_estimate"] - exact[(r["year"], r["platform_id"])]) <= 0.05 * exact[(r["year"], r["platform_id"])]


def test_approx_quantiles_within_one_percentile(spark, sf01):
    d = Warehouse(spark, sf01).delivery
    ratios = {}
    for r in d.where("volume > 0").select(F.year("base_date").alias("y"), "platform_id",
                                          (F.col("cost").cast("double") / F.col("volume").cast("double")).alias("r")).collect():
        ratios.setdefault((r["y"], r["platform_id"]), []).append(r["r"])
    for row in deliveries.approx_cost_per_litre_quantiles(d).collect():
        xs = sorted(ratios[(row["year"], row["platform_id"])])
        assert row["rows"] == len(xs)

        def exact(q):
            return xs[min(len(xs) - 1, max(0, math.ceil(q * len(xs)) - 1))]

        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            assert exact(max(q - 0.01, 0)) <= row[col] <= exact(min(q + 0.01, 1.0))


def test_export_round_trip(spark, sf001, tmp_path):
    d = Warehouse(spark, sf001).delivery
    stats = deliveries.export_deliveries_by_month(d, str(tmp_path / "export")).collect()
    back = deliveries.read_exported_deliveries(spark, str(tmp_path / "export")).select(d.columns)
    assert back.exceptAll(d).count() == 0 and d.exceptAll(back).count() == 0
    assert sum(r["rows"] for r in stats) == d.count()
    smaller = d.where(F.month("base_date") != 3)
    deliveries.export_deliveries_by_month(smaller, str(tmp_path / "export")).collect()
    again = deliveries.read_exported_deliveries(spark, str(tmp_path / "export"))
    assert again.where(F.month("base_date") == 3).count() == 0
    assert again.count() == smaller.count()



def test_export_splits_a_hot_month_over_several_writers(spark, sf001, tmp_path):
    # Nine of every ten rows are moved into one month, read over several input partitions.
    d = Warehouse(spark, sf001).delivery
    hot = d.repartition(6).withColumn(
        "base_date", F.when(F.col("delivery_id") % 10 != 0, F.lit("2020-01-15").cast("date")).otherwise(
            F.col("base_date")))
    previous = spark.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes")
    spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "16k")
    try:
        stats = {r["month"]: r["rows"] for r in deliveries.export_deliveries_by_month(
            hot, str(tmp_path / "export")).collect()}
    finally:
        spark.conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", previous)
    want = {r["month"]: r["n"] for r in hot.groupBy(F.trunc("base_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n")).collect()}
    assert stats == want
    files = list((tmp_path / "export" / "snapshots").glob("*/month=2020-01-01/*.parquet"))
    assert len(files) > 1
    back = deliveries.read_exported_deliveries(spark, str(tmp_path / "export")).select(d.columns)
    assert back.exceptAll(hot).count() == 0 and hot.exceptAll(back).count() == 0

def test_scan_range_with_platforms(spark, sf001):
    d = Warehouse(spark, sf001).delivery
    got = deliveries.scan_delivery_range(d, "2018-01-01", "2018-12-31", [1, 2]).collect()
    assert got and all(r["platform_id"] in (1, 2) and r["base_date"].year == 2018 for r in got)
    assert deliveries.scan_delivery_range(d, "2018-02-01", "2018-01-01").count() == 0
