"""Even scores: in which fifth (or other part) of all rows a value lies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.workspace import store


def _cut_values(rows: DataFrame, measures: list[str], groups: int) -> dict[str, list]:
    """For each measure the values at ranks ``ceil(k * N / groups)`` from the lowest, for k below ``groups``; nulls are lowest.

    The distinct values with their counts are sorted over all tasks. How many
    rows each sorted part holds tells which parts have the wanted ranks, and
    only those are counted through. The driver gets one total per part.
    """
    values = F.array(*(F.struct(F.lit(m).alias("measure"), F.col(m).cast("decimal(38,2)").alias("value")) for m in measures))
    counts = store(rows.select(F.explode(values).alias("x")).select("x.*").groupBy("measure", "value").agg(F.count(F.lit(1)).alias("n"))
                   .repartitionByRange("measure", "value").withColumn("part", F.spark_partition_id()), "ranks")
    parts = counts.groupBy("measure", "part").agg(F.sum("n").alias("n")).orderBy("measure", "part").collect()
    total = sum(p["n"] for p in parts) // len(measures)
    ranks = [-(-k * total // groups) for k in range(1, groups)]
    wanted, before = [], dict.fromkeys(measures, 0)
    for p in parts:
        start = before[p["measure"]]
        before[p["measure"]] += p["n"]
        wanted += [(p["measure"], p["part"], k, rank - start) for k, rank in enumerate(ranks) if start < rank <= start + p["n"]]
    asked = rows.sparkSession.createDataFrame(wanted, "measure string, part int, k int, rank long")
    upto = F.sum("n").over(Window.partitionBy("measure", "part").orderBy("value"))
    found = (counts.join(F.broadcast(asked.select("measure", "part").distinct()), ["measure", "part"], "left_semi").withColumn("upto", upto)
             .join(F.broadcast(asked), ["measure", "part"]).where("rank > upto - n AND rank <= upto").select("measure", "k", "value").collect())
    return {m: [r["value"] for r in sorted(found, key=lambda r: r["k"]) if r["measure"] == m] for m in measures}


def even_scores(rows: DataFrame, measures: list[str], groups: int = 5) -> dict[str, Column]:
    """For each measure a score from 1 to ``groups``: ``1 + floor(groups * worse / N)``.

    ``worse`` is the number of the N rows with a strictly lower value, so equal
    values score the same. A null is lower than any value. Measures are numbers
    with up to two decimals. ``rows`` is read more than once; pass a stored table.
    """
    def above(measure: str, value) -> Column:
        reached = F.col(measure).isNotNull()
        return (reached if value is None else reached & (F.col(measure) > F.lit(value))).cast("int")

    # At least k / groups of all rows are worse exactly if the row at that rank is.
    return {m: sum((above(m, v) for v in values), F.lit(1))
            for m, values in _cut_values(rows, measures, groups).items()}
