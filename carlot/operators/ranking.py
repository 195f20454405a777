"""Snapshots of the newest partition, distributions and top-k rankings."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.dates import part_names


def latest_partition_key(df: DataFrame, prefix: str = "") -> tuple | None:
    """Newest (year, month, day) as one whole date, never each part's own maximum."""
    y, m, d = part_names(prefix)
    newest = df.agg(F.max(F.struct(y, m, d)).alias("k")).first()["k"]
    return None if newest is None else (newest[0], newest[1], newest[2])


def partition_filter(df: DataFrame, year: int, month: int, day: int, prefix: str = "") -> DataFrame:
    """Rows of one date partition; on a partitioned scan this prunes folders."""
    y, m, d = part_names(prefix)
    return df.where((F.col(y) == year) & (F.col(m) == month) & (F.col(d) == day))


def latest_snapshot(df: DataFrame, prefix: str = "") -> DataFrame:
    """All rows of the newest date partition; empty when the table is.

    The newest date is a scalar subquery over the partition columns, so the
    plan stays lazy: on a stored table Spark evaluates it first and reads only
    the matching folders, and on a computed table the subquery's shuffles are
    reused by the main query.
    """
    key = F.struct(*part_names(prefix))
    newest = df.select(F.max(key)).scalar()
    return df.where(key == newest)


def share(part: Column, total: Column) -> Column:
    """``part * 100 / total`` as a double, null when the total is zero or null."""
    p, t = part.cast("double"), total.cast("double")
    return F.when(t != 0, p * 100 / t)


def with_share(agg: DataFrame, value: str, out: str = "pct") -> DataFrame:
    """Add each row's percentage of the column total.

    The total is a scalar subquery, evaluated once and used as a constant,
    rather than a window that would gather every group into one task.
    """
    total = agg.select(F.sum(value)).scalar()
    return agg.withColumn(out, share(F.col(value), total))


def distribution(df: DataFrame, key: str, out_count: str = "n", out_pct: str = "pct") -> DataFrame:
    """Rows per distinct ``key`` value (null its own group) and their percentage of all rows."""
    return with_share(df.groupBy(key).agg(F.count(F.lit(1)).alias(out_count)), out_count, out_pct)


def top_k(df: DataFrame, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows by ``order`` with their 1-based rank as the first column.

    ``order`` must break every tie so the ranking is repeatable. ``orderBy``
    and ``limit`` stay adjacent so Spark keeps only ``k`` rows per task.
    """
    limited = df.orderBy(*order).limit(k)
    return limited.select(F.row_number().over(Window.orderBy(*order)).alias(rank_col), *df.columns)


def top_k_within(df: DataFrame, by: str, order: list[Column], k: int, rank_col: str = "rank") -> DataFrame:
    """The first ``k`` rows of each ``by`` value by ``order``, with their rank.

    Spark keeps only ``k`` rows of a value per task before it shuffles them,
    so a value that holds most rows costs no more than the others.
    """
    return df.withColumn(rank_col, F.row_number().over(Window.partitionBy(by).orderBy(*order))).where(F.col(rank_col) <= k)
