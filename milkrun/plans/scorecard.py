"""The KPI scorecard: yearly (or monthly) targets per platform beside the actuals.

Each fact is aggregated once per (period, platform) with map-side partial
aggregation, so a platform holding a large share of the deliveries never
lands whole in one task; the small aggregates are then joined. Targets are
unweighted means over platform targets that have a global target on the
same day; actuals are ratios of exact decimal sums.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.functions.kpi import (
    as_double, delivery_kpis, mean_of, month_start, nonzero, year_of,
)
from milkrun.sources.warehouse import Warehouse

KPIS = ("volume_per_vehicle", "density", "cost_per_litre", "compliance", "adherence")
SCORECARD_COLUMNS = [
    "target_volume_per_vehicle", "volume_per_vehicle", "target_density", "density",
    "target_cost_per_litre", "cost_per_litre", "target_compliance", "compliance",
    "target_adherence", "adherence",
]


def _period(period: str) -> tuple[str, Column]:
    if period == "year":
        return "year", year_of("base_date")
    if period == "month":
        return "month", month_start("base_date")
    raise ValueError(f"period must be 'year' or 'month', not {period!r}")


def joined_targets(platform_target: DataFrame, global_target: DataFrame) -> DataFrame:
    """Platform targets with the global target of the exact same day (inner join).

    global_target holds at most one row per calendar day, so the broadcast side
    is bounded by the calendar, not by the data volume.
    """
    g = global_target.select(
        "base_date",
        F.col("compliance").alias("global_compliance"),
        F.col("adherence").alias("global_adherence"),
    )
    return platform_target.join(F.broadcast(g), "base_date", "inner")


def period_targets(platform_target: DataFrame, global_target: DataFrame, period: str = "year") -> DataFrame:
    name, key = _period(period)
    j = joined_targets(platform_target, global_target)

    def mean(c: str) -> Column:
        return mean_of(F.sum(c), F.count(c))

    return j.groupBy(key.alias(name), F.col("platform_id")).agg(
        F.count(F.lit(1)).alias("joined_rows"),
        mean("volume_per_vehicle").alias("target_volume_per_vehicle"),
        mean("volume_per_km").alias("target_density"),
        mean("cost_per_litre").alias("target_cost_per_litre"),
        mean("global_compliance").alias("target_compliance"),
        mean("global_adherence").alias("target_adherence"),
    )


def annual_targets(platform_target: DataFrame, global_target: DataFrame) -> DataFrame:
    """Per year and platform, mean targets over platform targets joined to a global target."""
    return period_targets(platform_target, global_target, "year")


def delivery_sums(delivery: DataFrame, keys: list[Column]) -> DataFrame:
    return delivery.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("cost").alias("total_cost"),
        F.sum("volume").alias("total_volume"),
        F.sum("daily_volume").alias("total_daily_volume"),
        F.sum("km").alias("total_km"),
        F.sum("vehicles").alias("total_vehicles"),
    )


def with_delivery_kpis(sums: DataFrame, on_zero_volume: str = "fail") -> DataFrame:
    return sums.select(
        "*",
        *delivery_kpis(F.col("total_daily_volume"), F.col("total_vehicles"), F.col("total_volume"),
                       F.col("total_km"), F.col("total_cost"), on_zero_volume),
    )


def period_delivery_actuals(delivery: DataFrame, period: str = "year", on_zero_volume: str = "fail") -> DataFrame:
    name, key = _period(period)
    sums = delivery_sums(delivery, [key.alias(name), F.col("platform_id")])
    return with_delivery_kpis(sums, on_zero_volume)


def annual_delivery_actuals(delivery: DataFrame, on_zero_volume: str = "fail") -> DataFrame:
    """Per year and platform with deliveries: exact totals and the three delivery KPIs."""
    return period_delivery_actuals(delivery, "year", on_zero_volume)


def cost_per_litre_bridge(delivery: DataFrame) -> DataFrame:
    """Each year's change in overall cost per litre, split by platform into a rate and a mix part.

    The overall cost is the platforms' cost per litre weighted by their shares of the volume. ``rate_effect`` is what a
    dearer or cheaper platform changed at its new share, ``mix_effect`` what its change of share did at the old cost.
    Over a year's platforms both add up to the change. A platform new this year counts at last year's overall cost.
    Years whose year before has no deliveries have no rows; without volume in either year both effects are null.
    """
    actuals = annual_delivery_actuals(delivery).select("year", "platform_id", "total_volume", F.col("cost_per_litre").alias("c"))
    volumes = actuals.groupBy("year").agg(F.sum("total_volume").alias("volume"))
    shares = actuals.join(volumes, "year").withColumn("s", F.when(F.col("volume") != 0, as_double("total_volume") / as_double("volume")))
    overall = shares.groupBy("year").agg(F.sum(F.col("s") * F.col("c")).alias("overall"))
    years = overall.select("year").join(overall.select(F.col("year") + 1, "overall").toDF("year", "overall"), "year").join(volumes, "year")
    this_year = shares.select("year", "platform_id", "s", "c")
    last_year = shares.select(F.col("year") + 1, "platform_id", "s", "c").toDF("year", "platform_id", "s0", "c0")
    both = this_year.join(last_year, ["year", "platform_id"], "full_outer").join(years, "year")
    share, share_before = (F.coalesce(F.when(F.col(cost).isNull(), 0.0), share) for share, cost in (("s", "c"), ("s0", "c0")))
    before = F.coalesce("c0", "overall")
    known = F.col("overall").isNotNull() & (F.col("volume") != 0)
    return both.select(
        "year", "platform_id", F.col("c").alias("cost_per_litre"), F.col("c0").alias("previous"),
        F.when(known, F.coalesce(share * (F.col("c") - before), F.lit(0.0))).alias("rate_effect"),
        F.when(known, (share - share_before) * (before - F.col("overall"))).alias("mix_effect"))


def period_routing_actuals(routing: DataFrame, period: str = "year") -> DataFrame:
    name, key = _period(period)
    return routing.groupBy(key.alias(name), F.col("platform_id")).agg(
        F.count(F.lit(1)).alias("rows"),
        mean_of(F.sum(nonzero("compliance")), F.count(nonzero("compliance"))).alias("compliance"),
        mean_of(F.sum(nonzero("adherence")), F.count(nonzero("adherence"))).alias("adherence"),
        F.count(F.when(F.col("compliance") == 0, 1)).alias("zero_compliance"),
        F.count(F.when(F.col("adherence") == 0, 1)).alias("zero_adherence"),
    )


def annual_routing_actuals(routing: DataFrame) -> DataFrame:
    """Per year and platform: means of the measured (non-zero) routing values and counts of the others."""
    return period_routing_actuals(routing, "year")


def period_scorecard(platform_target: DataFrame, global_target: DataFrame, delivery: DataFrame,
                     routing: DataFrame, period: str = "year", on_zero_volume: str = "fail") -> DataFrame:
    name, key = _period(period)
    keys = [name, "platform_id"]
    targets = period_targets(platform_target, global_target, period)
    # Only rows with targets reach the KPIs, so a platform without targets cannot make them fail.
    sums = delivery_sums(delivery, [key.alias(name), F.col("platform_id")]).join(targets.select(*keys), keys, "left_semi")
    actual = with_delivery_kpis(sums, on_zero_volume).select(*keys, "volume_per_vehicle", "density", "cost_per_litre")
    routed = period_routing_actuals(routing, period).select(*keys, "compliance", "adherence")
    return (
        targets.join(actual, keys, "left")
        .join(routed, keys, "left")
        .select(*keys, *SCORECARD_COLUMNS)
    )


def annual_scorecard(platform_target: DataFrame, global_target: DataFrame, delivery: DataFrame,
                     routing: DataFrame, on_zero_volume: str = "fail") -> DataFrame:
    """Per year and platform with targets: five KPI targets beside their actual values.

    Deliveries and routing rows of years or platforms without targets do not appear.
    ``on_zero_volume`` chooses between failing (default) and NULL when total km is
    non-zero while total volume is zero.
    """
    return period_scorecard(platform_target, global_target, delivery, routing, "year", on_zero_volume)


def monthly_scorecard(platform_target: DataFrame, global_target: DataFrame, delivery: DataFrame,
                      routing: DataFrame, on_zero_volume: str = "fail") -> DataFrame:
    """The scorecard per calendar month (first day) and platform."""
    return period_scorecard(platform_target, global_target, delivery, routing, "month", on_zero_volume)


def _long_kpis(scorecard: DataFrame) -> DataFrame:
    """One row per scorecard row and KPI: (year, platform_id, kpi, actual, target)."""
    entries = [
        F.struct(F.lit(k).alias("kpi"), F.col(k).alias("actual"), F.col(f"target_{k}").alias("target"))
        for k in KPIS
    ]
    return scorecard.select("year", "platform_id", F.inline(F.array(*entries)))


def scorecard_year_over_year(scorecard: DataFrame) -> DataFrame:
    """Each actual KPI beside the previous year's, per platform; platforms need both years."""
    cur = _long_kpis(scorecard)
    prev = _long_kpis(scorecard).select(
        (F.col("year") + 1).alias("year"), "platform_id", "kpi",
        F.col("actual").alias("previous"), F.col("target").alias("previous_target"),
    )
    return cur.join(prev, ["year", "platform_id", "kpi"], "inner").select(
        "year", "platform_id", "kpi",
        F.col("actual").alias("value"), "previous",
        (F.col("actual") - F.col("previous")).alias("change"),
        "target", "previous_target",
    )


def target_gap_ranking(scorecard: DataFrame, top: int = 5) -> DataFrame:
    """Per year and KPI, the platforms farthest ahead of target (lower cost is better)."""
    long = _long_kpis(scorecard).withColumn(
        "gap",
        F.when(F.col("kpi") == "cost_per_litre", F.col("target") - F.col("actual"))
        .otherwise(F.col("actual") - F.col("target")),
    ).where(F.col("gap").isNotNull())
    # One window partition per (year, kpi) holds one row per platform: bounded by the dimension.
    w = Window.partitionBy("year", "kpi").orderBy(F.col("gap").desc(), F.col("platform_id").asc())
    return (
        long.withColumn("rank", F.row_number().over(w))
        .where(F.col("rank") <= top)
        .select("year", "kpi", F.col("rank").cast("int"), "platform_id", "actual", "target", "gap")
    )


def year_to_date_scorecard(delivery: DataFrame, on_zero_volume: str = "fail") -> DataFrame:
    """Delivery KPIs per platform accumulated from January to each month with deliveries."""
    monthly = delivery_sums(delivery, [
        year_of("base_date").alias("year"), F.month("base_date").cast("int").alias("month"), F.col("platform_id"),
    ])
    # Windows run over the monthly aggregate: at most twelve rows per platform and year.
    w = Window.partitionBy("platform_id", "year").orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    ytd = monthly.select(
        "year", "month", "platform_id",
        *[F.sum(c).over(w).alias(c) for c in
          ("total_cost", "total_volume", "total_daily_volume", "total_km", "total_vehicles")],
    )
    return with_delivery_kpis(ytd, on_zero_volume).select(
        "year", "month", "platform_id", F.col("total_volume").alias("ytd_volume"),
        "volume_per_vehicle", "density", "cost_per_litre",
    )


def monthly_volume_cost_vs_target(platform_target: DataFrame, delivery: DataFrame) -> DataFrame:
    """Each platform target beside the delivery totals of its platform and calendar month."""
    actual = delivery.groupBy(month_start("base_date").alias("month"), "platform_id").agg(
        F.sum("volume").alias("actual_volume"),
        F.sum("km").alias("actual_km"),
        F.sum("cost").alias("actual_cost"),
        F.sum("vehicles").alias("actual_vehicles"),
    )
    return (
        platform_target.withColumn("month", month_start("base_date"))
        .join(actual, ["month", "platform_id"], "left")
        .select(
            "base_date", "platform_id",
            F.col("volume").alias("target_volume"), "actual_volume",
            F.col("km").alias("target_km"), "actual_km",
            F.col("cost").alias("target_cost"), "actual_cost",
            F.col("vehicles").alias("target_vehicles"), "actual_vehicles",
        )
    )


def untargeted_deliveries(delivery: DataFrame, platform_target: DataFrame, global_target: DataFrame) -> DataFrame:
    """Delivery totals of (year, platform) pairs that the scorecard leaves out for lack of targets."""
    targeted = joined_targets(platform_target, global_target).select(
        year_of("base_date").alias("year"), "platform_id").distinct()
    totals = delivery.groupBy(year_of("base_date").alias("year"), "platform_id").agg(
        F.count(F.lit(1)).alias("rows"), F.sum("volume").alias("volume"), F.sum("cost").alias("cost"))
    return totals.join(targeted, ["year", "platform_id"], "left_anti")


def targets_without_global(platform_target: DataFrame, global_target: DataFrame) -> DataFrame:
    """Platform-target dates with no global target, which the scorecard drops."""
    dates = global_target.select("base_date").distinct()
    return (
        platform_target.join(F.broadcast(dates), "base_date", "left_anti")
        .groupBy("base_date").agg(F.count(F.lit(1)).alias("platforms"))
    )


def routing_coverage_gaps(delivery: DataFrame, routing: DataFrame) -> DataFrame:
    """Platform-months with deliveries but no routing row ('missing') or only unmeasured rows ('zero')."""
    delivered = delivery.groupBy(month_start("base_date").alias("month"), "platform_id").agg(
        F.count(F.lit(1)).alias("deliveries"))
    routed = routing.groupBy(month_start("base_date").alias("month"), "platform_id").agg(
        F.count(F.lit(1)).alias("routing_rows"),
        F.count(F.when((F.col("compliance") == 0) & (F.col("adherence") == 0), 1)).alias("unmeasured"),
    )
    gap = (
        F.when(F.col("routing_rows").isNull(), F.lit("missing"))
        .when(F.col("unmeasured") == F.col("routing_rows"), F.lit("zero"))
    )
    return (
        delivered.join(routed, ["month", "platform_id"], "left")
        .select("month", "platform_id", gap.alias("gap"), "deliveries")
        .where(F.col("gap").isNotNull())
    )


def kpi_guard_hits(delivery: DataFrame) -> DataFrame:
    """(year, platform) pairs whose delivery KPIs hit a zero-divisor guard."""
    sums = delivery_sums(delivery, [year_of("base_date").alias("year"), F.col("platform_id")])
    guards = F.array(
        F.when(F.col("total_vehicles") == 0, F.lit("vehicles")),
        F.when(F.col("total_km") == 0, F.lit("km")),
        F.when((F.col("total_km") != 0) & (F.col("total_volume") == 0), F.lit("volume")),
    )
    return sums.select(
        "year", "platform_id", F.explode(F.filter(guards, lambda g: g.isNotNull())).alias("guard"),
        "deliveries", F.col("total_cost").alias("cost"),
    )


def target_attainment_streaks(platform_target: DataFrame, delivery: DataFrame) -> DataFrame:
    """Per platform and target month: delivered volume against the volume target and the run of misses.

    ``attainment`` is actual over target volume (NULL for a zero target);
    ``below_streak`` counts the consecutive calendar months up to this one in
    which the platform delivered less than its target (0 when it did not), so
    sustained misses stand out from a single bad month. Windows run over one
    row per platform and month.
    """
    targets = platform_target.groupBy("platform_id", month_start("base_date").alias("month")).agg(
        F.sum("volume").alias("target_volume"))
    actual = delivery.groupBy("platform_id", month_start("base_date").alias("month")).agg(
        F.sum("volume").alias("actual_volume"))
    rows = targets.join(actual, ["platform_id", "month"], "left").select(
        "platform_id", "month", "target_volume",
        F.coalesce("actual_volume", F.lit(0).cast("decimal(22,0)")).alias("actual_volume"),
        (F.year("month") * 12 + F.month("month")).alias("month_no"),
    ).withColumn("below", F.col("actual_volume") < F.col("target_volume"))
    by_month = Window.partitionBy("platform_id", "below").orderBy("month_no")
    island = Window.partitionBy("platform_id", "below", "run").orderBy("month_no")
    return (
        rows.withColumn("run", F.col("month_no") - F.row_number().over(by_month))
        .withColumn("streak", F.row_number().over(island))
        .select(
            "platform_id", "month", "target_volume", "actual_volume",
            F.when(F.col("target_volume") != 0,
                   F.col("actual_volume").cast("double") / F.col("target_volume").cast("double")).alias("attainment"),
            "below",
            F.when(F.col("below"), F.col("streak")).otherwise(F.lit(0)).cast("int").alias("below_streak"),
        )
    )


# ---- jobs over a warehouse folder -------------------------------------------------------------

def annual_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return annual_scorecard(w.platform_target, w.global_target, w.delivery, w.routing)


def annual_targets_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return annual_targets(w.platform_target, w.global_target)


def annual_delivery_actuals_job(spark: SparkSession, root: str) -> DataFrame:
    return annual_delivery_actuals(Warehouse(spark, root).delivery)


def annual_routing_actuals_job(spark: SparkSession, root: str) -> DataFrame:
    return annual_routing_actuals(Warehouse(spark, root).routing)


def monthly_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return monthly_scorecard(w.platform_target, w.global_target, w.delivery, w.routing)


def scorecard_year_over_year_job(spark: SparkSession, root: str) -> DataFrame:
    return scorecard_year_over_year(annual_scorecard_job(spark, root))


def target_gap_ranking_job(spark: SparkSession, root: str) -> DataFrame:
    return target_gap_ranking(annual_scorecard_job(spark, root))


def year_to_date_scorecard_job(spark: SparkSession, root: str) -> DataFrame:
    return year_to_date_scorecard(Warehouse(spark, root).delivery)


def monthly_volume_cost_vs_target_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return monthly_volume_cost_vs_target(w.platform_target, w.delivery)


def untargeted_deliveries_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return untargeted_deliveries(w.delivery, w.platform_target, w.global_target)


def targets_without_global_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return targets_without_global(w.platform_target, w.global_target)


def routing_coverage_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return routing_coverage_gaps(w.delivery, w.routing)


def kpi_guard_hits_job(spark: SparkSession, root: str) -> DataFrame:
    return kpi_guard_hits(Warehouse(spark, root).delivery)


def target_attainment_streaks_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return target_attainment_streaks(w.platform_target, w.delivery)


def cost_per_litre_bridge_job(spark: SparkSession, root: str) -> DataFrame:
    return cost_per_litre_bridge(Warehouse(spark, root).delivery)
