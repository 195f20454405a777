"""Mixing sources to target weights with dependent rounding.

A source's target fixes how often each of its documents is wanted: a whole
number of copies and a fraction. Pivotal rounding turns the fractions into
decisions: of two documents with fractional mass (words), a random one takes
mass from the other until one of them is wholly taken or wholly left; what
remains meets the next document. Small groups are folded in parallel and
their one remaining document goes up a reduction tree. Every document keeps
its expectation, but for the last one of each source, which is rounded to the
nearer side, so a source ends within half a document of its target.

Randomness is hashed from ids, so reruns agree. Null texts have size 0 and
are never taken. Repeated rows are rounded one by one.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.workspace import materialize

MAX_COPIES = 3
GROUP = 32
WORD = r"[^\x20\x09-\x0D]+"


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, rows, target`` for a table of ``source, size``.

    Sources in code point order, null last, weigh 1, 2, 3, repeating, and
    share all words; no target exceeds ``MAX_COPIES`` times its source's
    size, and what is cut off goes to the others by weight. The windows run
    over one row per source.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("rows"))
    weighed = sources.withColumn("weight", (F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1) % 3 + 1)
    full = (F.col("source_size") * MAX_COPIES).cast("double")
    everything = Window.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    before = Window.orderBy(full / F.col("weight"), F.asc_nulls_last("source")).rowsBetween(Window.unboundedPreceding, -1)
    left = F.sum("source_size").over(everything) - F.coalesce(F.sum(full).over(before), F.lit(0.0))
    weight_left = F.sum("weight").over(everything) - F.coalesce(F.sum("weight").over(before), F.lit(0))
    return (weighed.withColumn("level", left / weight_left).withColumn("level", F.max("level").over(everything))
            .select("source", "source_size", "rows", F.least(full, F.col("level") * F.col("weight")).alias("target")))


def _with_targets(rows: DataFrame, targets: DataFrame) -> DataFrame:
    """Each row with its source's target columns; null is a source like any other."""
    named = targets.withColumnRenamed("source", "target_of")
    return rows.join(named, F.equal_null("source", "target_of")).drop("target_of")


def _uniform(*of: Column) -> Column:
    return F.pmod(F.xxhash64(*of), F.lit(1 << 52)) / float(1 << 52)


def _fold(items: Column, level: int) -> Column:
    """Pivotal rounding over an array of items: the one still open, and the decided ones."""

    def meet(state: Column, b: Column) -> Column:
        a = state["open"]
        up_a, up_b = F.least(a["size"] - a["mass"], b["mass"]), F.least(a["mass"], b["size"] - b["mass"])
        a_gains = _uniform(F.lit(level), a["draw"], b["draw"]) * (up_a + up_b) < up_b
        up, down = F.when(a_gains, a).otherwise(b), F.when(a_gains, b).otherwise(a)
        fills = up["size"] - up["mass"] <= down["mass"]
        mass = F.when(fills, down["mass"] - (up["size"] - up["mass"])).otherwise(up["mass"] + down["mass"])
        return F.struct(F.when(fills, down).otherwise(up).withField("mass", mass).alias("open"),
                        F.concat(state["done"], F.array(F.when(fills, up.withField("mass", up["size"]))
                                                        .otherwise(down.withField("mass", F.lit(0.0))))).alias("done"))

    first = F.struct(items[0].alias("open"), F.slice(items, 1, 0).alias("done"))
    return F.aggregate(F.slice(items, 2, F.greatest(F.size(items) - 1, F.lit(0))), first, meet)


def round_copies(items: DataFrame, most_rows: int) -> DataFrame:
    """Decide the fractional copy of each item: ``source, doc_id, size, whole, mass`` with mass 0 or the size.

    ``items`` have a ``mass`` between 0 and ``size`` (double), a ``draw``
    (long) to order and randomise by, and the ``rows`` of their source, of
    which ``most_rows`` is the largest.
    """
    fields = ["draw", "doc_id", "whole", "size", "mass"]
    groups = F.ceil(F.col("rows") / GROUP)
    decided = []
    for level in range(1 + max(1, math.ceil(math.log(max(most_rows, 2), GROUP)))):
        groups = F.greatest(groups, F.lit(1))
        folded = materialize(
            items.groupBy("source", "rows", F.pmod(F.xxhash64(F.lit(level), "draw"), groups).alias("group"))
            .agg(F.array_sort(F.collect_list(F.struct(*fields))).alias("items"))
            .select("source", "rows", _fold(F.col("items"), level).alias("folded")))
        decided.append(folded.select("source", F.explode("folded.done").alias("item")))
        items = folded.select("source", "rows", "folded.open.*")
        groups = F.ceil(groups / GROUP)
    # One document per source is still open: the nearer decision keeps the source closest to its target.
    last = F.when(2 * F.col("mass") >= F.col("size"), F.col("size")).otherwise(0.0)
    rounded = items.withColumn("mass", last).select("source", *fields)
    for rows in decided:
        rounded = rounded.unionByName(rows.select("source", "item.*"))
    return rounded.select("source", "doc_id", "size", "whole", "mass")


def mix_sources(documents: DataFrame) -> DataFrame:
    """``doc_id, source, size, source_size, target, copies, taken`` for every document."""
    sized = documents.select("doc_id", "source", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size"))
    # Repeated rows are counted first and numbered after the shuffle, so they spread over the groups.
    rows = materialize(sized.groupBy("source", "doc_id", "size").agg(F.count("*").alias("n")))
    targets = materialize(source_targets(rows.select("source", "size", F.explode(F.sequence(F.lit(1), F.col("n"))))))
    each = _with_targets(rows, targets).withColumn("row", F.explode(F.sequence(F.lit(1), F.col("n"))))
    wanted = F.when(F.col("source_size") > 0, F.col("target") / F.col("source_size")).otherwise(0.0)
    items = (each.withColumn("whole", F.floor(wanted)).withColumn("fraction", wanted - F.floor(wanted))
             .select("source", "rows", "doc_id", "whole", F.col("size").cast("double").alias("size"),
                     F.xxhash64("source", "doc_id", "size", "row").alias("draw"),
                     (F.col("fraction") * F.col("size")).alias("mass")))
    most = targets.agg(F.max("rows")).first()[0] or 0
    open_items = F.col("mass") > 0
    rounded = round_copies(items.where(open_items), most).unionByName(
        items.where(~open_items).select("source", "doc_id", "size", "whole", "mass"))
    copies = F.col("whole") + (F.col("mass") > 0).cast("long")
    return _with_targets(rounded, targets).select(
        "doc_id", "source", F.col("size").cast("long").alias("size"), "source_size", "target", copies.alias("copies"),
        (copies * F.col("size")).cast("long").alias("taken"))
