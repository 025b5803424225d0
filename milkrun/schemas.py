"""Declared schemas of the logistics warehouse and of the raw workbook cells.

Every warehouse column is required (NOT NULL). Keys, foreign keys, text
limits and decimal precisions are declared here once and used by the
loaders and by the data-quality checks.
"""

from __future__ import annotations

from pyspark.sql import types as T

ID = T.LongType()
DATE = T.DateType()
TEXT = T.StringType()


def dec(precision: int, scale: int) -> T.DecimalType:
    return T.DecimalType(precision, scale)


TABLES: dict[str, T.StructType] = {
    "platform": T.StructType([
        T.StructField("platform_id", ID),
        T.StructField("platform_name", TEXT),
    ]),
    "platform_alias": T.StructType([
        T.StructField("alias", TEXT),
        T.StructField("platform_id", ID),
    ]),
    "carrier": T.StructType([
        T.StructField("carrier_id", ID),
        T.StructField("carrier_name", TEXT),
    ]),
    "carrier_alias": T.StructType([
        T.StructField("alias", TEXT),
        T.StructField("carrier_id", ID),
    ]),
    "global_target": T.StructType([
        T.StructField("base_date", DATE),
        T.StructField("compliance", dec(7, 3)),
        T.StructField("adherence", dec(7, 3)),
    ]),
    "platform_target": T.StructType([
        T.StructField("base_date", DATE),
        T.StructField("platform_id", ID),
        T.StructField("cost_per_litre", dec(7, 4)),
        T.StructField("volume", dec(12, 0)),
        T.StructField("km", dec(12, 0)),
        T.StructField("cost", dec(12, 2)),
        T.StructField("vehicles", dec(7, 2)),
        T.StructField("volume_per_km", dec(7, 4)),
        T.StructField("volume_per_vehicle", dec(12, 4)),
    ]),
    "routing": T.StructType([
        T.StructField("base_date", DATE),
        T.StructField("platform_id", ID),
        T.StructField("compliance", dec(7, 3)),
        T.StructField("adherence", dec(7, 3)),
    ]),
    "delivery": T.StructType([
        T.StructField("delivery_id", ID),
        T.StructField("base_date", DATE),
        T.StructField("platform_id", ID),
        T.StructField("payment_code", TEXT),
        T.StructField("delivery_site", TEXT),
        T.StructField("cost", dec(12, 2)),
        T.StructField("volume", dec(12, 0)),
        T.StructField("daily_volume", dec(12, 4)),
        T.StructField("km", dec(12, 0)),
        T.StructField("vehicles", dec(7, 2)),
    ]),
}

TABLE_NAMES = tuple(TABLES)

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    "platform": ("platform_id",),
    "platform_alias": ("alias",),
    "carrier": ("carrier_id",),
    "carrier_alias": ("alias",),
    "global_target": ("base_date",),
    "platform_target": ("base_date", "platform_id"),
    "routing": ("base_date", "platform_id"),
    "delivery": ("delivery_id",),
}

# (child table, child column, parent table, parent column)
FOREIGN_KEYS: tuple[tuple[str, str, str, str], ...] = (
    ("platform_alias", "platform_id", "platform", "platform_id"),
    ("carrier_alias", "carrier_id", "carrier", "carrier_id"),
    ("platform_target", "platform_id", "platform", "platform_id"),
    ("routing", "platform_id", "platform", "platform_id"),
    ("delivery", "platform_id", "platform", "platform_id"),
)

# Text columns declared VARCHAR(200); payment_code is unbounded.
MAX_TEXT = 200
TEXT_LIMITS: dict[str, tuple[str, ...]] = {
    "platform": ("platform_name",),
    "platform_alias": ("alias",),
    "carrier": ("carrier_name",),
    "carrier_alias": ("alias",),
    "delivery": ("delivery_site",),
}

DELIVERY_MEASURES = ("cost", "volume", "daily_volume", "km", "vehicles")
PLATFORM_TARGET_MEASURES = (
    "cost_per_litre", "volume", "km", "cost", "vehicles", "volume_per_km", "volume_per_vehicle",
)
PERCENT_MEASURES = ("compliance", "adherence")


def column_type(table: str, column: str) -> T.DataType:
    return TABLES[table][column].dataType


# One row per non-empty spreadsheet cell.
CELLS = T.StructType([
    T.StructField("source", TEXT),
    T.StructField("batch_seq", T.LongType()),
    T.StructField("sheet", TEXT),
    T.StructField("row_idx", T.IntegerType()),
    T.StructField("col_idx", T.IntegerType()),
    T.StructField("text_value", TEXT),
    T.StructField("num_value", T.DoubleType()),
    T.StructField("date1904", T.BooleanType()),
    T.StructField("n_rows", T.IntegerType()),
    T.StructField("n_cols", T.IntegerType()),
])

# Sheet names, exactly as the workbooks carry them, in loader order.
SHEET_PLATFORMS = "Plataforma"
SHEET_CARRIERS = "Transportadora"
SHEET_ROUTING = "Roteirização"
SHEET_GLOBAL_TARGETS = "Meta Geral"
SHEET_PLATFORM_TARGETS = "Metas Plataforma"
SHEET_DELIVERIES = "Indicadores"
SHEETS = (
    SHEET_PLATFORMS, SHEET_CARRIERS, SHEET_ROUTING,
    SHEET_GLOBAL_TARGETS, SHEET_PLATFORM_TARGETS, SHEET_DELIVERIES,
)

# Column-0 markers of the two measure blocks of the routing cross-tab.
MARKER_COMPLIANCE = "% Cumprimento"
MARKER_ADHERENCE = "% Aderência"

# Load steps in the order each workbook runs them.
LOAD_STEPS = ("platforms", "carriers", "routing", "global_targets", "platform_targets", "deliveries")
STEP_SHEET = dict(zip(LOAD_STEPS, SHEETS))
