"""Warehouse constraint checks as jobs over a warehouse folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from milkrun.operators import checks
from milkrun.schemas import TABLE_NAMES
from milkrun.sources.warehouse import Warehouse


def _raw_tables(spark: SparkSession, root: str) -> dict[str, DataFrame]:
    w = Warehouse(spark, root)
    return {t: w.raw(t) for t in TABLE_NAMES}


def duplicate_primary_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.duplicate_primary_keys(_raw_tables(spark, root))


def orphan_foreign_keys_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.orphan_foreign_keys(_raw_tables(spark, root))


def null_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.null_violations(_raw_tables(spark, root))


def domain_violations_job(spark: SparkSession, root: str) -> DataFrame:
    return checks.domain_violations(_raw_tables(spark, root))
