"""As-of matching: the latest earlier event of the same key."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def with_latest(rows: DataFrame, events: DataFrame, keys: list[str], day: str, value: str) -> DataFrame:
    """``rows`` with the ``value`` and ``matched_day`` of the latest event on or before their ``day`` with equal ``keys``.

    Of several events on that day the largest value counts. Both columns are
    null where there is no such event; null keys match nothing.

    Both sides are first reduced to one row per key and day, so even a key with
    a third of all rows brings at most a calendar of rows to the window that
    looks back in time. The rows then find their own day in an equi-join.
    """
    asked = rows.select(*keys, day, F.lit(None).cast(events.schema[value].dataType).alias(value), F.lit(True).alias("asked"))
    timeline = (asked.unionByName(events.select(*keys, day, value, F.lit(False).alias("asked")))
                .groupBy(*keys, day).agg(F.max(value).alias(value), F.max("asked").alias("asked")))
    back = Window.partitionBy(*keys).orderBy(day).rowsBetween(Window.unboundedPreceding, 0)
    event = F.when(F.col(value).isNotNull(), F.struct(F.col(day).alias("matched_day"), value))
    latest = (timeline.withColumn("latest", F.last(event, ignorenulls=True).over(back))
              .where("asked AND latest IS NOT NULL").select(*keys, day, "latest.*"))
    return rows.join(latest, [*keys, day], "left")
