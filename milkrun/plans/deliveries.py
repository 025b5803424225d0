"""Analytics over the delivery fact.

Every query aggregates the fact first (partial aggregation happens before the
shuffle, so a platform or site holding a third of the rows costs one small
partial row per task), and windows only ever run over those aggregates.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from milkrun.functions.kpi import as_double, guarded_ratio, month_start, year_of
from milkrun.operators.quantiles import exact_quantiles
from milkrun.session import scratch_folder, stage
from milkrun.sources.warehouse import Warehouse

DELIVERY_VALUE_COLUMNS = [
    "base_date", "platform_id", "payment_code", "delivery_site",
    "cost", "volume", "daily_volume", "km", "vehicles",
]


def daily_platform_totals(delivery: DataFrame) -> DataFrame:
    """Per day and platform: row count, exact sums and the number of distinct sites."""
    return delivery.groupBy("base_date", "platform_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("volume").alias("volume"),
        F.sum("daily_volume").alias("daily_volume"),
        F.sum("km").alias("km"),
        F.sum("cost").alias("cost"),
        F.sum("vehicles").alias("vehicles"),
        F.countDistinct("delivery_site").alias("distinct_sites"),
    )


def delivery_site_totals(delivery: DataFrame) -> DataFrame:
    """Per year, platform and exact site text: rows, volume, cost and active days."""
    return delivery.groupBy(year_of("base_date").alias("year"), "platform_id", "delivery_site").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("volume").alias("volume"),
        F.sum("cost").alias("cost"),
        F.countDistinct("base_date").alias("days"),
    )


def top_sites_by_volume(delivery: DataFrame, top: int = 5) -> DataFrame:
    """Per year and platform, the sites with the largest delivered volume and their share.

    The ``row_number() <= top`` filter lets Spark keep only the top rows of each
    group inside every task before the shuffle (a partial window group limit),
    so a platform with very many sites never sends all of them to one task.
    """
    sites = delivery.groupBy(year_of("base_date").alias("year"), "platform_id", "delivery_site").agg(
        F.sum("volume").alias("volume"))
    w = Window.partitionBy("year", "platform_id").orderBy(F.col("volume").desc(), F.col("delivery_site").asc())
    ranked = sites.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= top)
    # Totals come from the site aggregate, so the fact is scanned and shuffled once.
    totals = sites.groupBy("year", "platform_id").agg(F.sum("volume").alias("total"))
    return ranked.join(totals, ["year", "platform_id"]).select(
        "year", "platform_id", F.col("rank").cast("int"), "delivery_site", "volume",
        F.when(F.col("total") != 0, F.col("volume").cast("double") / F.col("total").cast("double")).alias("share"),
    )


def platform_share_of_volume(delivery: DataFrame) -> DataFrame:
    """Each platform's share of the year's delivered volume and cost."""
    per = delivery.groupBy(year_of("base_date").alias("year"), "platform_id").agg(
        F.sum("volume").alias("volume"), F.sum("cost").alias("cost"))
    # The window runs over one aggregate row per platform and year.
    w = Window.partitionBy("year")
    tv, tc = F.sum("volume").over(w), F.sum("cost").over(w)
    return per.select(
        "year", "platform_id", "volume", "cost",
        F.when(tv != 0, F.col("volume").cast("double") / tv.cast("double")).alias("volume_share"),
        F.when(tc != 0, F.col("cost").cast("double") / tc.cast("double")).alias("cost_share"),
    )


def rolling_three_month_density(delivery: DataFrame) -> DataFrame:
    """Density and volume per vehicle over each month with deliveries and the two calendar months before it."""
    monthly = delivery.groupBy(month_start("base_date").alias("month"), "platform_id").agg(
        F.sum("volume").alias("volume"), F.sum("km").alias("km"),
        F.sum("daily_volume").alias("daily_volume"), F.sum("vehicles").alias("vehicles"),
    ).withColumn("month_no", F.year("month") * 12 + F.month("month"))
    w = Window.partitionBy("platform_id").orderBy("month_no").rangeBetween(-2, 0)
    volume, km = F.sum("volume").over(w), F.sum("km").over(w)
    daily, vehicles = F.sum("daily_volume").over(w), F.sum("vehicles").over(w)
    return monthly.select(
        "month", "platform_id",
        F.count(F.lit(1)).over(w).cast("int").alias("months_with_data"),
        guarded_ratio(volume, km, km).alias("density"),
        guarded_ratio(daily, vehicles, vehicles).alias("volume_per_vehicle"),
    )


def approx_distinct_sites(delivery: DataFrame, relative_sd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct sites per year and platform, with the exact row count.

    A 1% relative standard deviation keeps every estimate well inside 5% of the
    exact count while the sketch stays a few kilobytes per group.
    """
    return delivery.groupBy(year_of("base_date").alias("year"), "platform_id").agg(
        F.count(F.lit(1)).alias("deliveries"),
        F.approx_count_distinct("delivery_site", rsd=relative_sd).cast("double").alias("sites_estimate"),
    )


def approx_cost_per_litre_quantiles(delivery: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Approximate p50, p90 and p99 of per-delivery cost per litre (volume > 0 only).

    ``percentile_approx`` keeps a mergeable quantile sketch per group with rank
    error at most 1/accuracy, far inside the one-percentile tolerance.
    """
    r = (F.col("cost").cast("double") / F.col("volume").cast("double")).alias("r")
    q = F.percentile_approx(F.col("r"), [0.5, 0.9, 0.99], accuracy)
    return (
        delivery.where(F.col("volume") > 0)
        .select(year_of("base_date").alias("year"), "platform_id", r)
        .groupBy("year", "platform_id")
        .agg(F.count(F.lit(1)).alias("rows"), q.alias("q"))
        .select("year", "platform_id", "rows",
                F.col("q")[0].alias("p50"), F.col("q")[1].alias("p90"), F.col("q")[2].alias("p99"))
    )


def payment_code_kind(code: str = "payment_code"):
    c = F.col(code)
    return (
        F.when(c == "0", F.lit("default"))
        .when(c.rlike(r"^[0-9]+\.0\z"), F.lit("numeric"))
        .when(F.length(c) > 200, F.lit("long"))
        .otherwise(F.lit("text"))
    )


def payment_code_profile(delivery: DataFrame) -> DataFrame:
    """Stored payment codes per year, platform and kind (default, numeric, long, text)."""
    return delivery.groupBy(
        year_of("base_date").alias("year"), "platform_id", payment_code_kind().alias("kind"),
    ).agg(F.count(F.lit(1)).alias("rows"), F.countDistinct("payment_code").alias("codes"))


def delivery_day_gaps(delivery: DataFrame) -> DataFrame:
    """Runs of days without deliveries inside each platform's first-to-last delivery period."""
    days = delivery.select("platform_id", "base_date").distinct()
    # One window partition per platform holds its distinct delivery days: bounded by the calendar.
    w = Window.partitionBy("platform_id").orderBy("base_date")
    prev = F.lag("base_date").over(w)
    return (
        days.select("platform_id", "base_date", prev.alias("prev"))
        .where(F.datediff("base_date", "prev") > 1)
        .select(
            "platform_id",
            F.date_add("prev", 1).alias("gap_start"),
            F.date_sub("base_date", 1).alias("gap_end"),
            (F.datediff("base_date", "prev") - 1).cast("int").alias("days"),
        )
    )


def site_activity(delivery: DataFrame) -> DataFrame:
    """Each site's period, active days, rows, volume and the sorted platforms serving it."""
    return delivery.groupBy("delivery_site").agg(
        F.min("base_date").alias("first_date"),
        F.max("base_date").alias("last_date"),
        F.countDistinct("base_date").alias("active_days"),
        F.count(F.lit(1)).alias("deliveries"),
        F.sum("volume").alias("volume"),
        F.sort_array(F.collect_set("platform_id")).alias("platforms"),
    )


def scan_delivery_range(delivery: DataFrame, from_date: dt.date | str = "2018-03-01",
                        to_date: dt.date | str = "2018-03-31",
                        platform_ids: Iterable[int] | None = None) -> DataFrame:
    """Stored deliveries dated in [from_date, to_date], optionally for some platforms.

    Plain comparisons on ``base_date`` reach the Parquet scan as pushed filters,
    and on a month-partitioned copy they also prune partitions.
    """
    lo = F.lit(str(from_date)).cast("date")
    hi = F.lit(str(to_date)).cast("date")
    cond = (F.col("base_date") >= lo) & (F.col("base_date") <= hi)
    if platform_ids is not None:
        cond = cond & F.col("platform_id").isin([int(p) for p in platform_ids])
    return delivery.where(cond)


def duplicate_delivery_rows(delivery: DataFrame) -> DataFrame:
    """Deliveries equal in every column but the id: their values, copies and sorted ids."""
    return (
        delivery.groupBy(*DELIVERY_VALUE_COLUMNS)
        .agg(F.count(F.lit(1)).alias("copies"), F.sort_array(F.collect_list("delivery_id")).alias("ids"))
        .where(F.col("copies") >= 2)
    )


def delivery_multiset_diff(a: DataFrame, b: DataFrame) -> DataFrame:
    """Value tuples (all columns but the id) whose counts differ between two delivery states."""
    def counted(state: DataFrame, in_a: int) -> DataFrame:
        return state.select(*DELIVERY_VALUE_COLUMNS, F.lit(in_a).alias("in_a"), F.lit(1 - in_a).alias("in_b"))

    return counted(a, 1).union(counted(b, 0)).groupBy(*DELIVERY_VALUE_COLUMNS).agg(
        F.sum("in_a").alias("a_rows"), F.sum("in_b").alias("b_rows")).where(F.col("a_rows") != F.col("b_rows"))


def export_deliveries_by_month(delivery: DataFrame, out_root: str) -> DataFrame:
    """Write the delivery table partitioned by month as a new snapshot, then report each month.

    Rows are rebalanced by month, so each month's files come from few tasks
    while adaptive execution splits a month too large for one task. The
    snapshot folder is new for every run and becomes current only when the
    ``_exports`` record is appended after the write, so the previous copy stays
    readable until the new one is complete; months without rows simply have no
    partition in the new snapshot.
    """
    spark = delivery.sparkSession
    run = scratch_folder(spark, "export").rsplit("/", 1)[1]
    folder = f"{out_root}/snapshots/{run}"
    (
        delivery.withColumn("month", month_start("base_date"))
        .hint("rebalance", "month")
        .write.mode("errorifexists").partitionBy("month").parquet(folder)
    )
    previous = _latest_export(spark, out_root)
    version = 1 if previous is None else previous[0] + 1
    spark.createDataFrame([(version, folder)], "version long, folder string").coalesce(1).write.mode(
        "append").parquet(f"{out_root}/_exports")
    written = spark.read.parquet(folder)
    return written.groupBy(F.col("month").cast("date").alias("month")).agg(
        F.count(F.lit(1)).alias("rows"),
        F.min("delivery_id").alias("min_id"),
        F.max("delivery_id").alias("max_id"),
        F.sum("volume").alias("volume"),
    )


def _latest_export(spark: SparkSession, out_root: str) -> tuple[int, str] | None:
    try:
        row = spark.read.parquet(f"{out_root}/_exports").orderBy(F.col("version").desc()).first()
    except AnalysisException:
        return None
    return None if row is None else (int(row["version"]), row["folder"])


def read_exported_deliveries(spark: SparkSession, out_root: str) -> DataFrame:
    """The delivery rows of the latest completed export, without the partition column."""
    latest = _latest_export(spark, out_root)
    if latest is None:
        raise FileNotFoundError(f"no completed delivery export under {out_root}")
    return spark.read.parquet(latest[1]).drop("month")


def delivery_kpi_outliers(delivery: DataFrame) -> DataFrame:
    """Deliveries whose own KPI lies far outside those of their platform's year: (delivery_id, kpi, value, low, high).

    The limits lie one and a half times the distance between the exact quartiles below the first and above the third.
    A KPI whose divisor is 0 is left out; repeated rows count each time.
    """
    ratio = lambda name, part, whole: F.struct(F.lit(name).alias("kpi"), F.when(F.col(whole) != 0, as_double(part) / as_double(whole)).alias("value"))
    values = delivery.select("delivery_id", year_of("base_date").alias("year"), "platform_id", F.inline(F.array(
        ratio("cost_per_litre", "cost", "volume"), ratio("density", "volume", "km"), ratio("volume_per_vehicle", "daily_volume", "vehicles")))).where(
        "value is not null")
    groups = ["kpi", "year", "platform_id"]
    quartiles = exact_quantiles(values, groups, "value", {"q1": (1, 4), "q3": (3, 4)})
    reach = 1.5 * (F.col("q3") - F.col("q1"))
    limits = stage(quartiles.select(*groups, (F.col("q1") - reach).alias("low"), (F.col("q3") + reach).alias("high")), "kpi-limits")
    return values.join(limits, groups).where("value < low or value > high").select("delivery_id", "kpi", "value", "low", "high")


# ---- jobs over a warehouse folder -------------------------------------------------------------

def daily_platform_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return daily_platform_totals(Warehouse(spark, root).delivery)


def delivery_site_totals_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_site_totals(Warehouse(spark, root).delivery)


def top_sites_by_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return top_sites_by_volume(Warehouse(spark, root).delivery)


def platform_share_of_volume_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_share_of_volume(Warehouse(spark, root).delivery)


def rolling_three_month_density_job(spark: SparkSession, root: str) -> DataFrame:
    return rolling_three_month_density(Warehouse(spark, root).delivery)


def approx_distinct_sites_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_distinct_sites(Warehouse(spark, root).delivery)


def approx_cost_per_litre_quantiles_job(spark: SparkSession, root: str) -> DataFrame:
    return approx_cost_per_litre_quantiles(Warehouse(spark, root).delivery)


def payment_code_profile_job(spark: SparkSession, root: str) -> DataFrame:
    return payment_code_profile(Warehouse(spark, root).delivery)


def delivery_day_gaps_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_day_gaps(Warehouse(spark, root).delivery)


def site_activity_job(spark: SparkSession, root: str) -> DataFrame:
    return site_activity(Warehouse(spark, root).delivery)


def delivery_kpi_outliers_job(spark: SparkSession, root: str) -> DataFrame:
    return delivery_kpi_outliers(Warehouse(spark, root).delivery)


def scan_delivery_range_job(spark: SparkSession, root: str) -> DataFrame:
    return scan_delivery_range(Warehouse(spark, root).delivery)


def duplicate_delivery_rows_job(spark: SparkSession, root: str) -> DataFrame:
    return duplicate_delivery_rows(Warehouse(spark, root).delivery)


def export_deliveries_by_month_job(spark: SparkSession, root: str) -> DataFrame:
    return export_deliveries_by_month(Warehouse(spark, root).delivery, scratch_folder(spark, "delivery-export"))
