"""Peer groups of year-platform scorecard rows and a monthly volume forecast."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.functions.kpi import month_start
from milkrun.plans.scorecard import KPIS, annual_scorecard_job
from milkrun.session import stage
from milkrun.sources.warehouse import Warehouse


def _nearest(centres: list[list[float]]) -> tuple[Column, Column]:
    """Index of the nearest centre (lowest index on ties) and the squared distance to it."""
    dists = [
        reduce(lambda a, b: a + b, [(F.col(k) - F.lit(c[i])) ** 2 for i, k in enumerate(KPIS)])
        for c in centres
    ]
    best_idx, best = F.lit(0), dists[0]
    for j in range(1, len(dists)):
        closer = dists[j] < best
        best_idx = F.when(closer, F.lit(j)).otherwise(best_idx)
        best = F.when(closer, dists[j]).otherwise(best)
    return best_idx, best


def kpi_clusters(scorecard: DataFrame, k: int = 4, max_iter: int = 10_000) -> DataFrame:
    """k-means (Lloyd) on standardised actual KPIs of scorecard rows with all five actuals.

    Each KPI is standardised by its mean and population standard deviation (0 when
    that deviation is 0). The initial centres are the first k points in
    (year, platform_id) order; ties go to the lowest centre index; an empty
    cluster keeps its centre; iteration stops when no assignment changes, and
    raises an error if that takes more than ``max_iter`` rounds. Every round is one
    aggregation over the points; only the k centres reach the driver.
    """
    kept = scorecard.where(reduce(lambda a, b: a & b, [F.col(c).isNotNull() for c in KPIS])).select(
        "year", "platform_id", *KPIS)
    kept = stage(kept, "kpi-points")
    stats = kept.agg(*[F.avg(c).alias(f"m_{c}") for c in KPIS],
                     *[F.stddev_pop(c).alias(f"s_{c}") for c in KPIS]).first()
    z = kept.select("year", "platform_id", *[
        (F.lit(0.0) if not stats[f"s_{c}"] else (F.col(c) - F.lit(stats[f"m_{c}"])) / F.lit(stats[f"s_{c}"])).alias(c)
        for c in KPIS])
    z = stage(z, "kpi-standardised")
    first = z.orderBy("year", "platform_id").limit(k).collect()
    if not first:
        return z.select("year", "platform_id", F.lit(0).alias("cluster"), F.lit(0.0).alias("distance"))
    centres = [[float(r[c]) for c in KPIS] for r in first]
    previous = None
    for _ in range(max_iter):
        idx, _ = _nearest(centres)
        changed = F.lit(1) if previous is None else (idx != _nearest(previous)[0]).cast("int")
        rows = z.groupBy(idx.alias("cluster")).agg(
            *[F.avg(c).alias(c) for c in KPIS], F.sum(changed).alias("changed")).collect()
        if previous is not None and sum(r["changed"] for r in rows) == 0:
            break
        means = {r["cluster"]: [float(r[c]) for c in KPIS] for r in rows}
        previous, centres = centres, [means.get(j, centres[j]) for j in range(len(centres))]
    else:
        raise RuntimeError(f"the clusters did not settle in {max_iter} rounds")
    idx, sq = _nearest(centres)
    return z.select("year", "platform_id", idx.cast("int").alias("cluster"), F.sqrt(sq).alias("distance"))


def platform_kpi_clusters_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_clusters(annual_scorecard_job(spark, root))


def monthly_volume_forecast(delivery: DataFrame, platform_target: DataFrame, horizon: int = 3) -> DataFrame:
    """Next months' delivered volume per platform from a least-squares trend over its monthly history.

    The monthly series is fitted per platform with the closed-form line through
    the sums n, Σx, Σy, Σxy and Σx² (x = month number), so the fit is one
    aggregation with no per-platform collection. Months 1..horizon after the
    platform's last month with deliveries get the trend value (never below 0),
    beside the platform target's volume for that month where one exists.
    """
    monthly = delivery.groupBy("platform_id", month_start("base_date").alias("month")).agg(
        F.sum("volume").cast("double").alias("y")).withColumn(
        "x", (F.year("month") * 12 + F.month("month") - 1).cast("double"))
    fit = monthly.groupBy("platform_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("x").alias("sx"), F.sum("y").alias("sy"),
        F.sum(F.col("x") * F.col("y")).alias("sxy"), F.sum(F.col("x") * F.col("x")).alias("sxx"),
        F.max("x").alias("last_x"), F.avg("y").alias("mean_y"),
    )
    den = F.col("n") * F.col("sxx") - F.col("sx") * F.col("sx")
    slope = F.when(den != 0, (F.col("n") * F.col("sxy") - F.col("sx") * F.col("sy")) / den).otherwise(F.lit(0.0))
    fit = fit.withColumn("slope", slope).withColumn(
        "intercept", (F.col("sy") - F.col("slope") * F.col("sx")) / F.col("n"))
    ahead = fit.select("platform_id", "n", "slope", "intercept", "last_x",
                       F.explode(F.sequence(F.lit(1), F.lit(horizon))).alias("step"))
    x = F.col("last_x") + F.col("step")
    out = ahead.select(
        "platform_id",
        F.make_date((x / 12).cast("int"), (x % 12 + 1).cast("int"), F.lit(1)).alias("month"),
        F.col("step").cast("int").alias("months_ahead"),
        F.greatest(F.lit(0.0), F.col("intercept") + F.col("slope") * x).alias("forecast_volume"),
        F.col("slope").alias("trend_per_month"),
        F.col("n").cast("int").alias("history_months"),
    )
    targets = platform_target.groupBy("platform_id", month_start("base_date").alias("month")).agg(
        F.sum("volume").alias("target_volume"))
    return out.join(targets, ["platform_id", "month"], "left")


def monthly_volume_forecast_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return monthly_volume_forecast(w.delivery, w.platform_target)
