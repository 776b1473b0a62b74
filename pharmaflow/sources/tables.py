"""Catalog-style access to the source tables of a data folder, always with declared schemas."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from pharmaflow.sources.schemas import TABLES


def table_path(base_dir: str, name: str) -> str:
    """``<base_dir>/<name>.parquet`` if present, else ``<base_dir>/<name>`` (a folder of parts)."""
    single = os.path.join(base_dir, f"{name}.parquet")
    if "://" in base_dir or os.path.exists(single):
        return single
    return os.path.join(base_dir, name)


def read_table(spark: SparkSession, base_dir: str, name: str) -> DataFrame:
    """Scan one source table with its declared schema; filters and projections reach the scan."""
    return spark.read.schema(TABLES[name]).parquet(table_path(base_dir, name))


def register_views(spark: SparkSession, base_dir: str, names: list[str] | None = None) -> None:
    """Register each table as a temporary view under its own name, for SQL use."""
    for name in names or list(TABLES):
        read_table(spark, base_dir, name).createOrReplaceTempView(name)
