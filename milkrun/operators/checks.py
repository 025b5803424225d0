"""Integrity checks of the warehouse constraints, run as data-quality jobs.

Parquet cannot enforce keys, NOT NULL or declared precisions, so each check
returns the offending keys or columns instead; a clean warehouse gives no rows.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from milkrun.schemas import FOREIGN_KEYS, MAX_TEXT, PRIMARY_KEYS, TABLES, TEXT_LIMITS


def _union(frames: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, frames)


def duplicate_keys(df: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Key values held by more than one row: (key_value, rows)."""
    key_value = F.concat_ws("|", *[F.col(k).cast("string") for k in keys])
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1).select(
        key_value.alias("key_value"), "rows")


def duplicate_primary_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Every declared primary key value held by more than one row, per table."""
    return _union([
        duplicate_keys(tables[t], keys).select(F.lit(t).alias("table_name"), "key_value", "rows")
        for t, keys in PRIMARY_KEYS.items()
    ])


def orphan_foreign_keys(tables: dict[str, DataFrame]) -> DataFrame:
    """Child ids with no parent row (NULL ids count as absent), per declared foreign key.

    Rows are counted per id first, so the join sees each id once, however many rows a parent has.
    """
    frames = []
    for child, ccol, parent, pcol in FOREIGN_KEYS:
        parents = tables[parent].select(F.col(pcol).alias("id")).distinct()
        frames.append(
            tables[child].groupBy(F.col(ccol).alias("id")).agg(F.count(F.lit(1)).alias("rows"))
            .join(parents, "id", "left_anti")
            .select(F.lit(child).alias("child_table"), "id", "rows")
        )
    return _union(frames)


def null_counts(df: DataFrame, table: str) -> DataFrame:
    """(table_name, column_name, rows) for each column with NULLs; one scan of the table."""
    cols = [f.name for f in TABLES[table].fields]
    counts = df.agg(*[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols])
    entries = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("rows")) for c in cols])
    return counts.select(F.lit(table).alias("table_name"), F.inline(entries)).where(F.col("rows") > 0)


def null_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Every required column holding NULLs; empty strings pass."""
    return _union([null_counts(tables[t], t) for t in TABLES])


def _precision_breach(c: F.Column, dtype: T.DecimalType) -> F.Column:
    fitted = c.try_cast(dtype)
    return c.isNotNull() & (fitted.isNull() | (fitted.cast("decimal(38,18)") != c.cast("decimal(38,18)")))


def domain_violations(tables: dict[str, DataFrame]) -> DataFrame:
    """Text over 200 characters and decimals beyond their declared precision or scale."""
    frames = []
    for table, schema in TABLES.items():
        df = tables[table]
        rules = []
        for col in TEXT_LIMITS.get(table, ()):
            rules.append((col, "length", F.length(F.col(col)) > MAX_TEXT))
        for f in schema.fields:
            if isinstance(f.dataType, T.DecimalType):
                rules.append((f.name, "precision", _precision_breach(F.col(f.name), f.dataType)))
        if not rules:
            continue
        aggs = []
        for col, rule, bad in rules:
            aggs.append(F.count(F.when(bad, 1)).alias(f"{col}:{rule}:n"))
            aggs.append(F.min(F.when(bad, F.col(col).cast("string"))).alias(f"{col}:{rule}:x"))
        row = df.agg(*aggs)
        entries = F.array(*[
            F.struct(F.lit(col).alias("column_name"), F.lit(rule).alias("rule"),
                     F.col(f"`{col}:{rule}:n`").alias("rows"), F.col(f"`{col}:{rule}:x`").alias("example"))
            for col, rule, _ in rules
        ])
        frames.append(row.select(F.lit(table).alias("table_name"), F.inline(entries)).where(F.col("rows") > 0))
    return _union(frames)
