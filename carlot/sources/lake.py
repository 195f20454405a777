"""Reading and writing date-partitioned Parquet tables (lakes and facts)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.functions.dates import parse_run_date, part_names
from carlot.operators.ingest import read_lake_or_none


def scan_partitioned(spark: SparkSession, path: str, schema: T.StructType | str | None = None) -> DataFrame:
    """Read a partitioned table from its root; folder names become integer date columns.

    ``month=02`` and ``month=2`` parse to the same integer. A missing folder
    reads as an empty table when a schema is given.
    """
    if schema is None:
        return spark.read.parquet(path)
    existing = read_lake_or_none(spark, path)
    if existing is None:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path)


def scan_day(spark: SparkSession, path: str, load_date, schema: T.StructType, prefix: str = "") -> DataFrame:
    """Rows of one load date without the date columns; a missing day is an empty table."""
    day = parse_run_date(load_date)
    y, m, d = part_names(prefix)
    rows = scan_partitioned(spark, path, schema).where(
        (F.col(y) == day.year) & (F.col(m) == day.month) & (F.col(d) == day.day))
    return rows.drop(y, m, d)


def write_partitions(df: DataFrame, path: str, partition_cols, replace: bool = True) -> None:
    """Write a partitioned table; with ``replace`` only the partitions present in ``df`` change.

    Dynamic partition overwrite makes a rebuild of one date idempotent and
    leaves every other date untouched. ``replace=False`` appends instead.
    """
    writer = df.write.partitionBy(*partition_cols)
    if replace:
        writer = writer.mode("overwrite").option("partitionOverwriteMode", "dynamic")
    else:
        writer = writer.mode("append")
    writer.parquet(path)


def replace_partition(df: DataFrame, path: str, partition: dict) -> None:
    """Make ``df`` the whole content of one partition, given as column names and values in folder order.

    Unlike a dynamic overwrite this also works without rows: the partition is then empty.
    """
    folder = "/".join(f"{name}={value}" for name, value in partition.items())
    df.drop(*partition).write.mode("overwrite").parquet(f"{path}/{folder}")


def replace_dates(df: DataFrame, path: str, dates, column: str = "load_date") -> None:
    """Make ``df`` the whole content of the partitions of ``dates``; those without rows end up empty.

    Pass a stored table, since it is read twice. ``dates`` is bounded by the calendar.
    """
    write_partitions(df, path, [column])
    filled = {r[column] for r in df.select(column).distinct().collect()}
    for date in set(dates) - filled:
        replace_partition(df.limit(0), path, {column: date})
