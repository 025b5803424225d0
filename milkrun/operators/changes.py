"""Table changes and lookups as pure DataFrame functions.

Each change returns the table's next state; nothing is modified in place.
Order-dependent picks take an explicit order (a list of columns), because
``dropDuplicates`` keeps an arbitrary row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def _order(cols: Sequence[str]) -> Column:
    return F.struct(*[F.col(c) for c in cols])


def _pick_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str], last: bool) -> DataFrame:
    rest = [c for c in df.columns if c not in keys]
    if not rest:
        return df.select(*keys).distinct()
    pick = F.max_by if last else F.min_by
    return df.groupBy(*keys).agg(pick(F.struct(*rest), _order(order)).alias("_row")).select(
        *keys, *[F.col(f"_row.{c}").alias(c) for c in rest])


def first_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The first row of every key in ``order`` (the effect of checking, then inserting, row by row)."""
    return _pick_per_key(df, keys, order, last=False)


def last_per_key(df: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """The last row of every key in ``order`` (the effect of upserting row by row)."""
    return _pick_per_key(df, keys, order, last=True)


def new_keys(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Batch rows whose key is not stored yet."""
    return batch.join(table.select(*keys).distinct(), list(keys), "left_anti")


def duplicate_new_keys(batch: DataFrame, table: DataFrame, keys: Sequence[str]) -> DataFrame:
    """New keys given more than once in a batch, with their row counts."""
    return new_keys(batch, table, keys).groupBy(*keys).agg(F.count(F.lit(1)).alias("rows")).where(F.col("rows") > 1)


def insert_if_absent(table: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Add the first batch row of every key not stored yet; stored rows never change."""
    fresh = first_per_key(new_keys(batch, table, keys), keys, order)
    return table.unionByName(fresh.select(table.columns))


def upsert(table: DataFrame, batch: DataFrame, keys: Sequence[str], order: Sequence[str]) -> DataFrame:
    """Overwrite stored keys with the batch's last row per key and add new keys; other rows stay."""
    last = last_per_key(batch, keys, order).select(table.columns)
    return table.join(last.select(*keys), list(keys), "left_anti").unionByName(last)


def repoint(child: DataFrame, moved: DataFrame, column: str) -> DataFrame:
    """Child rows with each moved parent id (``old_id``) replaced by its ``new_id``; null and other ids stay."""
    return child.join(moved.select(F.col("old_id").alias(column), "new_id"), column, "left").withColumn(
        column, F.coalesce("new_id", column)).select(child.columns)


def delete_where(table: DataFrame, predicate: Column) -> DataFrame:
    """Remove rows where ``predicate`` is true; rows where it is NULL stay."""
    return table.where(~F.coalesce(predicate, F.lit(False)))


def batch_bounds(df: DataFrame, date_col: str, by: Sequence[str] = ()) -> DataFrame:
    """Earliest and latest date per batch; a batch without dates has NULL bounds."""
    agg = [F.min(date_col).alias("first_date"), F.max(date_col).alias("last_date")]
    return df.groupBy(*by).agg(*agg) if by else df.agg(*agg)


def replace_date_range(table: DataFrame, batch: DataFrame, date_col: str = "base_date") -> DataFrame:
    """Delete every stored row dated inside the batch's first..last date, then append the whole batch."""
    return replace_date_ranges(table, batch.withColumn("_batch", F.lit(0)), ["_batch"], date_col).drop("_batch")


def covering_batches(batches: DataFrame, batch_cols: Sequence[str], date_col: str = "base_date") -> DataFrame:
    """(date, batch) for every day inside each batch's first..last date."""
    bounds = batch_bounds(batches, date_col, batch_cols).where(F.col("first_date").isNotNull())
    return bounds.select(*batch_cols, F.explode(F.sequence("first_date", "last_date")).alias(date_col))


def replace_date_ranges(table: DataFrame, batches: DataFrame, batch_cols: Sequence[str],
                        date_col: str = "base_date") -> DataFrame:
    """Apply many range replacements in batch order in one plan.

    A stored row survives unless some batch covers its date; a batch row
    survives unless a later batch covers its date. The per-day table of the
    last covering batch is bounded by the calendar, not by the rows.
    """
    cover = covering_batches(batches, batch_cols, date_col)
    last = cover.groupBy(date_col).agg(F.max(_order(batch_cols)).alias("_last"))
    kept = table.join(last.select(date_col), date_col, "left_anti")
    fresh = batches.join(last, date_col).where(F.col("_last") == _order(batch_cols)).drop("_last")
    return kept.unionByName(fresh, allowMissingColumns=True)


def assign_ids(batch: DataFrame, start: int, batch_cols: Sequence[str], row_col: str = "row_idx",
               id_col: str = "delivery_id") -> DataFrame:
    """Consecutive ids from ``start`` in (batch, row) order; rows are numbered 1..n within each batch.

    Offsets are a running sum over one row per batch, so the fact itself is
    never numbered by a global window.
    """
    sizes = batch.groupBy(*batch_cols).agg(F.max(row_col).alias("_n"))
    w = Window.orderBy(*batch_cols).rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select(*batch_cols, F.coalesce(F.sum("_n").over(w), F.lit(0)).alias("_offset"))
    return batch.join(offsets, list(batch_cols)).withColumn(
        id_col, F.lit(start) + F.col("_offset") + F.col(row_col) - 1).drop("_offset")


def fold(col: Column, mode: str) -> Column:
    """Case folding for name matching: 'lower' or 'upper'; accents and spaces are kept."""
    if mode == "lower":
        return F.lower(col)
    if mode == "upper":
        return F.upper(col)
    raise ValueError(f"fold must be 'lower' or 'upper', not {mode!r}")


def lookup_table(dim: DataFrame, key: str, value: str, mode: str = "upper", pick: str = "max") -> DataFrame:
    """Folded key -> one value; ties between keys equal after folding take the max (or min) value."""
    agg = F.max if pick == "max" else F.min
    return dim.groupBy(fold(F.col(key), mode).alias("_key")).agg(agg(value).alias(value))


def lookup_by_key(table: DataFrame, probes: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Stored rows for a table of simple or composite keys."""
    return table.join(probes.select(*keys).distinct(), list(keys), "left_semi")


def resolve_names(df: DataFrame, dim: DataFrame, name_col: str, mode: str, id_col: str = "platform_id",
                  dim_name: str = "platform_name") -> DataFrame:
    """Replace a name by the id of the dimension row with the same folded name (NULL when unknown).

    Lower-case matching takes the lowest id, upper-case the highest. The join
    never multiplies rows because the lookup holds one row per folded name.
    """
    ids = lookup_table(dim, dim_name, id_col, mode, "min" if mode == "lower" else "max")
    return df.withColumn("_key", fold(F.col(name_col), mode)).join(ids, "_key", "left").drop("_key")


def unresolved_names(df: DataFrame, dim: DataFrame, name_col: str, mode: str,
                     dim_name: str = "platform_name") -> DataFrame:
    """Rows whose name matches no dimension row after folding."""
    known = dim.select(fold(F.col(dim_name), mode).alias("_key")).distinct()
    return df.withColumn("_key", fold(F.col(name_col), mode)).join(known, "_key", "left_anti").drop("_key")
