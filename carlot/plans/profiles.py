"""Column profiles of the source extracts by commit date, so that a day with a broken or changed extract stands out."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carlot.schemas import SOURCE_SCHEMAS, SOURCE_TABLES
from carlot.sources.tables import read_sources

# Longer texts are told apart by a digest; no text of this length or less can equal one.
LONGEST_PLAIN = 60


def _plain_text(value: Column, data_type: T.DataType) -> Column:
    """A value as text; timestamps to the second."""
    if isinstance(data_type, (T.TimestampType, T.TimestampNTZType)):
        return F.date_format(value, "yyyy-MM-dd HH:mm:ss")
    return value.cast("string")


def column_profiles(table: DataFrame, ts: str = "created_at") -> DataFrame:
    """``column_name, commit_date, n_rows, nulls, distinct_values, lowest, highest`` for every column and date of ``ts``.

    Counts and extremes of all columns take one pass whose partial results are
    one row per date. Distinct values are counted apart, from one row per
    column, date and value, in which long texts are digests.
    """
    day = F.to_date(ts).alias("commit_date")
    fields = [(f.name, f.dataType) for f in table.schema.fields]
    totals = table.groupBy(day).agg(F.count(F.lit(1)).alias("n_rows"), *(
        F.struct(F.count(c).alias("filled"), F.min(c).alias("lowest"), F.max(c).alias("highest")).alias(f"of_{k}") for k, (c, _) in enumerate(fields)))
    by_column = totals.select("commit_date", "n_rows", F.explode(F.array(*(F.struct(
        F.lit(c.lower()).alias("column_name"), F.col(f"of_{k}.filled").alias("filled"), _plain_text(F.col(f"of_{k}.lowest"), t).alias("lowest"),
        _plain_text(F.col(f"of_{k}.highest"), t).alias("highest")) for k, (c, t) in enumerate(fields)))).alias("x")).select("commit_date", "n_rows", "x.*")

    def value(name: str) -> Column:
        text = F.col(name).cast("string")
        return F.when(F.length(text) > LONGEST_PLAIN, F.sha2(text, 256)).otherwise(text)

    values = table.select(day, F.explode(F.array(*(F.struct(F.lit(c.lower()).alias("column_name"), value(c).alias("value")) for c, _ in fields))).alias("x"))
    distinct = (values.select("commit_date", "x.*").where("value IS NOT NULL").distinct()
                .groupBy("commit_date", "column_name").agg(F.count(F.lit(1)).alias("distinct_values")))
    return by_column.join(distinct, ["commit_date", "column_name"], "left").select(
        "column_name", "commit_date", "n_rows", (F.col("n_rows") - F.col("filled")).alias("nulls"),
        F.coalesce("distinct_values", F.lit(0)).alias("distinct_values"), "lowest", "highest")


def source_column_profile(spark: SparkSession, source_root: str) -> DataFrame:
    """The profile of every column of the seven source tables on every commit date."""
    found = None
    for name, table in read_sources(spark, source_root).items():
        part = column_profiles(table).select(F.lit(name).alias("table_name"), "*")
        found = part if found is None else found.unionByName(part)
    return found


def _profile_sql(table: str, column: str, data_type: T.DataType) -> str:
    text = "strftime({}, '%Y-%m-%d %H:%M:%S')" if isinstance(data_type, T.TimestampNTZType) else "CAST({} AS VARCHAR)"
    return f"""
SELECT '{table}' AS table_name, '{column}' AS column_name, CAST(created_at AS DATE) AS commit_date, count(*) AS n_rows,
       count(*) - count({column}) AS nulls, count(DISTINCT {column}) AS distinct_values,
       {text.format(f'min({column})')} AS lowest, {text.format(f'max({column})')} AS highest
FROM {table} GROUP BY CAST(created_at AS DATE)"""


SOURCE_COLUMN_PROFILE_SQL = " UNION ALL ".join(_profile_sql(t, f.name, f.dataType) for t in SOURCE_TABLES for f in SOURCE_SCHEMAS[t].fields)
