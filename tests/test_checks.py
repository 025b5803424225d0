"""Constraint checks find every planted violation and nothing in clean tables (rows made up for the tests)."""

import datetime as dt
from decimal import Decimal

from milkrun.operators import checks
from milkrun.schemas import TABLES


def state(spark, **rows):
    return {name: spark.createDataFrame(rows.get(name, []), schema) for name, schema in TABLES.items()}


def test_clean_state_has_no_findings(spark):
    s = state(spark, platform=[(1, "A")], platform_alias=[("a", 1)], carrier=[(5, "C")], carrier_alias=[("c", 5)])
    assert checks.duplicate_primary_keys(s).count() == 0
    assert checks.orphan_foreign_keys(s).count() == 0
    assert checks.null_violations(s).count() == 0
    assert checks.domain_violations(s).count() == 0


def test_planted_violations(spark):
    d = dt.date(2018, 1, 1)
    s = state(
        spark,
        platform=[(1, "A"), (1, "A again"), (2, "x" * 201), (None, "nameless")],
        platform_alias=[("a", 1), ("A", 1), ("a", 2), ("ghost", 99)],
        routing=[(d, 1, Decimal("0.5"), Decimal("0.5")), (d, 1, Decimal("0.6"), None), (d, 7, Decimal("0"), Decimal("0"))],
        delivery=[(1, d, 1, "0", "", Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1")),
                  (2, d, None, "0", "s" * 201, Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"), Decimal("1"))],
    )
    dups = {(r["table_name"], r["key_value"]): r["rows"] for r in checks.duplicate_primary_keys(s).collect()}
    assert dups == {("platform", "1"): 2, ("platform_alias", "a"): 2, ("routing", "2018-01-01|1"): 2}
    orphans = {(r["child_table"], r["id"]): r["rows"] for r in checks.orphan_foreign_keys(s).collect()}
    assert orphans == {("platform_alias", 99): 1, ("routing", 7): 1, ("delivery", None): 1}
    nulls = {(r["table_name"], r["column_name"]): r["rows"] for r in checks.null_violations(s).collect()}
    assert nulls == {("platform", "platform_id"): 1, ("routing", "adherence"): 1, ("delivery", "platform_id"): 1}
    dom = {(r["table_name"], r["column_name"], r["rule"]): r["rows"] for r in checks.domain_violations(s).collect()}
    assert dom == {("platform", "platform_name", "length"): 1, ("delivery", "delivery_site", "length"): 1}


def test_precision_breach_on_wider_input(spark):
    from pyspark.sql import functions as F
    df = spark.createDataFrame([(Decimal("10000.0001"),), (Decimal("1.23456"),), (Decimal("5.5"),)],
                               "compliance decimal(12,5)")
    s = state(spark)
    s["global_target"] = df.select(F.lit(dt.date(2018, 1, 1)).alias("base_date"), "compliance",
                                   F.col("compliance").alias("adherence"))
    rows = {(r["column_name"]): r["rows"] for r in checks.domain_violations(s).collect()}
    assert rows == {"compliance": 2, "adherence": 2}
