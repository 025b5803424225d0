"""Name hygiene of the platform and carrier dimensions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from milkrun.sources.warehouse import Warehouse


def normalised_name(col: str) -> Column:
    """Trimmed, inner white-space runs made one space, lower-cased; accents kept."""
    trimmed = F.regexp_replace(F.col(col), r"^\s+|\s+$", "")
    return F.lower(F.regexp_replace(trimmed, r"\s+", " "))


def carrier_name_variants(carrier: DataFrame, carrier_alias: DataFrame) -> DataFrame:
    """Normalised carrier names shared by several ids, with spellings and alias counts."""
    aliases = carrier_alias.groupBy("carrier_id").agg(F.count(F.lit(1)).alias("n_alias"))
    return (
        carrier.join(aliases, "carrier_id", "left")
        .groupBy(normalised_name("carrier_name").alias("name"))
        .agg(
            F.sort_array(F.collect_set("carrier_id")).alias("ids"),
            F.sort_array(F.collect_set("carrier_name")).alias("spellings"),
            F.coalesce(F.sum("n_alias"), F.lit(0)).cast("long").alias("aliases"),
        )
        .where(F.size("ids") >= 2)
    )


def platform_name_collisions(platform: DataFrame) -> DataFrame:
    """Platform names shared once case is folded, and the id each loader picks.

    Lower-case matching (routing and targets) takes the lowest id, upper-case
    matching (deliveries) the highest.
    """
    frames = []
    for fold, fn, pick in (("lower", F.lower, F.min), ("upper", F.upper, F.max)):
        frames.append(
            platform.groupBy(fn("platform_name").alias("folded_name"))
            .agg(F.sort_array(F.collect_set("platform_id")).alias("ids"), pick("platform_id").alias("chosen"))
            .where(F.size("ids") >= 2)
            .select(F.lit(fold).alias("fold"), "folded_name", "ids", "chosen")
        )
    return frames[0].unionByName(frames[1])


def carrier_name_variants_job(spark: SparkSession, root: str) -> DataFrame:
    w = Warehouse(spark, root)
    return carrier_name_variants(w.carrier, w.carrier_alias)


def platform_name_collisions_job(spark: SparkSession, root: str) -> DataFrame:
    return platform_name_collisions(Warehouse(spark, root).platform)
