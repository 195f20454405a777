"""Reading the source extracts: one Parquet file or folder per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.schemas import SOURCE_SCHEMAS


def read_source(spark: SparkSession, root: str, table: str) -> DataFrame:
    """Read one source table under ``root`` with its declared schema."""
    if table not in SOURCE_SCHEMAS:
        raise ValueError(f"unknown source table {table!r}")
    return spark.read.schema(SOURCE_SCHEMAS[table]).parquet(f"{root.rstrip('/')}/{table}.parquet")


def read_sources(spark: SparkSession, root: str, tables=None) -> dict[str, DataFrame]:
    """Read several source tables, keyed by table name (all seven by default)."""
    return {t: read_source(spark, root, t) for t in (tables or SOURCE_SCHEMAS)}
