"""Version history of a table whose source changes and deletes rows.

Each run compares the source's present rows with what the history last saw and
stores only the differences, as one partition by run date: new and changed
rows as they are now, and the keys that are gone. Earlier partitions are never
rewritten, so repeating the newest run, also after it stopped midway, replaces
its own differences by the same ones.
"""

from __future__ import annotations

import functools
import operator

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.dates import parse_run_date
from carlot.sources.lake import replace_partition, scan_partitioned


def _changes(spark: SparkSession, path: str, state: DataFrame) -> DataFrame:
    """The stored differences, empty before the first run."""
    columns = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in state.schema.fields)
    return scan_partitioned(spark, path, f"{columns}, present boolean, seen_on date")


def record_versions(state: DataFrame, path: str, run_date, key: str = "id") -> None:
    """Store how ``state``, one row per ``key``, differs from the history's rows before ``run_date``.

    Two nulls are equal. A run date before the newest one is refused, since
    later differences build on what it stored.
    """
    day = parse_run_date(run_date)
    changes = _changes(state.sparkSession, path, state)
    newest = changes.agg(F.max("seen_on")).first()[0]
    if newest is not None and newest > day:
        raise ValueError(f"the history already holds {newest}; cannot record {day}")
    values = [c for c in state.columns if c != key]
    row = F.struct(*values)
    known = (changes.where(F.col("seen_on") < F.lit(day)).groupBy(key)
             .agg(F.max_by(F.struct("present", row.alias("row")), "seen_on").alias("old")).where("old.present").select(key, "old.row"))
    both = state.select(key, row.alias("now")).join(known, key, "full")
    same = functools.reduce(operator.and_, (F.col(f"now.{c}").eqNullSafe(F.col(f"row.{c}")) for c in values), F.lit(True))
    kept = F.col("now").isNotNull() & F.col("row").isNotNull() & same
    found = both.where(~kept).select(key, *(F.col(f"now.{c}").alias(c) for c in values), F.col("now").isNotNull().alias("present"))
    replace_partition(found.select(*state.columns, "present"), path, {"seen_on": day})


def read_versions(spark: SparkSession, path: str, schema, key: str = "id") -> DataFrame:
    """Every version with ``valid_from``, the run that first saw it, and ``valid_to``, the first that no longer did (null if current)."""
    changes = _changes(spark, path, spark.createDataFrame([], schema))
    following = F.lead("seen_on").over(Window.partitionBy(key).orderBy("seen_on"))
    return (changes.withColumn("valid_to", following).where("present")
            .withColumnRenamed("seen_on", "valid_from").drop("present"))
