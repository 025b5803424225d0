"""Column expressions for KPI arithmetic and calendar keys.

Sums stay exact decimals; they are cast to double only for the final
division, so the KPIs do not depend on the order of summation.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def year_of(col: str | Column) -> Column:
    return F.year(col).cast("int")


def month_start(col: str | Column) -> Column:
    return F.trunc(col, "month")


def as_double(col: str | Column) -> Column:
    return F.col(col).cast("double") if isinstance(col, str) else col.cast("double")


def guarded_ratio(num: Column, den: Column, guard: Column) -> Column:
    """0 when ``guard`` is 0, else num/den as double; NULL inputs give NULL."""
    return F.when(guard == 0, F.lit(0.0)).otherwise(as_double(num) / as_double(den))


def cost_per_litre(cost: Column, volume: Column, km: Column, on_zero_volume: str = "fail") -> Column:
    """Σcost/Σvolume, 0 when Σkm is 0.

    The zero test is on km although the division is by volume; with km non-zero
    and volume zero the ratio is undefined and the query fails
    (``on_zero_volume="fail"``) or yields NULL (``"null"``).
    """
    if on_zero_volume == "fail":
        undefined = F.raise_error(F.lit("cost per litre: total km is not 0 but total volume is 0"))
    elif on_zero_volume == "null":
        undefined = F.lit(None)
    else:
        raise ValueError(f"on_zero_volume must be 'fail' or 'null', not {on_zero_volume!r}")
    return (
        F.when(km == 0, F.lit(0.0))
        .when(volume == 0, undefined.cast("double"))
        .otherwise(as_double(cost) / as_double(volume))
    )


def mean_of(sum_col: Column, count_col: Column) -> Column:
    """Exact-sum mean as double, NULL when nothing was counted."""
    return F.when(count_col > 0, as_double(sum_col) / count_col.cast("double"))


def nonzero(col: str | Column) -> Column:
    """The value when it is measured (non-zero), else NULL."""
    c = F.col(col) if isinstance(col, str) else col
    return F.when(c != 0, c)


def delivery_kpis(total_daily_volume: Column, total_vehicles: Column, total_volume: Column,
                  total_km: Column, total_cost: Column, on_zero_volume: str = "fail") -> list[Column]:
    """volume_per_vehicle, density and cost_per_litre from delivery sums."""
    return [
        guarded_ratio(total_daily_volume, total_vehicles, total_vehicles).alias("volume_per_vehicle"),
        guarded_ratio(total_volume, total_km, total_km).alias("density"),
        cost_per_litre(total_cost, total_volume, total_km, on_zero_volume).alias("cost_per_litre"),
    ]
