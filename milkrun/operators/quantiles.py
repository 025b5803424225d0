"""Exact quantiles of groups of any size."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from milkrun.session import stage


def size_bin(value: Column) -> Column:
    """A whole number that never falls as the value grows; values in one bin differ by about 3 % at most."""
    number = value.cast("double")
    size = F.floor(32 * F.least(F.ln(F.abs(number)), F.lit(1000.0)))  # infinity and NaN share the last bin
    return F.when(number > 0, 40_000 + size).when(number < 0, -40_000 - size).otherwise(0)


def _placed(ranges: DataFrame, keys: Sequence[str], by: str) -> DataFrame:
    """Sizes of ranges, each with the number of values before it and in all ranges of its keys."""
    group = Window.partitionBy(*keys)
    before = F.coalesce(F.sum("size").over(group.orderBy(by).rowsBetween(Window.unboundedPreceding, -1)), F.lit(0))
    return ranges.select(*keys, by, "size", before.alias("before"), F.sum("size").over(group).alias("total"))


def exact_quantiles(rows: DataFrame, groups: Sequence[str], value: str, fractions: dict[str, tuple[int, int]]) -> DataFrame:
    """Per group, for each named fraction (p, q), the smallest value whose rank is at least p/q of the group's size.

    Numbers are first counted in bins of similar size, which tells in which bin a rank lies. Only the values of
    those bins are looked at one by one: equal values are counted, then all bins are sorted together in ranges, one task
    each. The sizes of the ranges tell in which one a rank lies, and only that range is counted through. So a group
    may hold any share of the rows, and a bin any share of a group. Null values have no rank; the groups must not be null.
    """
    binned = rows.where(F.col(value).isNotNull()).select(*groups, value, size_bin(F.col(value)).alias("bin"))
    wanted = F.array(*[F.struct(F.lit(name).alias("name"), F.ceil(F.col("total") * p / q).alias("rank")) for name, (p, q) in fractions.items()])
    bins = _placed(binned.groupBy(*groups, "bin").agg(F.count("*").alias("size")), groups, "bin")
    bins = bins.select(*groups, "bin", "size", "before", F.inline(wanted)).where("rank > before and rank <= before + size")
    keys = [*groups, "bin"]
    ranks = stage(bins.select(*keys, "name", (F.col("rank") - F.col("before")).alias("rank")), "sought-bins")

    counted = binned.join(ranks, keys, "left_semi").groupBy(*keys, value).agg(F.count("*").alias("n"))
    # The upper bits of the id name the task that sorted the row.
    part = F.shiftright(F.monotonically_increasing_id(), 33).alias("part")
    values = stage(counted.orderBy(*keys, value).select("*", part), "sorted-values")
    ranges = _placed(values.groupBy(*keys, "part").agg(F.sum("n").alias("size")), keys, "part")
    sought = ranges.join(ranks, keys).where("rank > before and rank <= before + size")
    sought = stage(sought.select(*keys, "part", "name", (F.col("rank") - F.col("before")).alias("rank")), "sought-ranks")
    upto = F.sum("n").over(Window.partitionBy(*keys, "part", "name").orderBy(value))
    found = values.join(sought, [*keys, "part"]).withColumn("upto", upto).where("upto >= rank and upto - n < rank")
    return found.groupBy(*groups).agg(*[F.max(F.when(F.col("name") == name, F.col(value))).alias(name) for name in fractions])
