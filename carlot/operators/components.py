"""Connected components of records linked through shared keys.

Records and keys form a bipartite graph: a record is linked to each of its
keys, never to the other records of a key, so a key shared by millions of
records costs millions of edges rather than all pairs. Labels start as the
record's own id and are propagated as minima, record -> key -> record, until
nothing changes; each round is two aggregations with map-side combining plus
a pointer-jumping join, and its labels are checkpointed to the shared
checkpoint folder so the lineage stays one round long and a lost executor
recomputes at most one round.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.workspace import materialize


def min_label_components(nodes: DataFrame, memberships: DataFrame, node: str = "id") -> DataFrame:
    """``(node, cluster_id)``: the smallest node id reachable through shared keys.

    ``nodes`` has one row per node in column ``node``; ``memberships`` has
    ``(node, key)`` rows with non-null keys. Nodes without keys are their own
    cluster.
    """
    links = materialize(memberships.select(F.col(node).alias("n"), F.col("key")).distinct())
    labels = materialize(nodes.select(F.col(node).alias("n"), F.col(node).alias("label")))
    moved = True
    while moved:
        key_min = links.join(labels, "n").groupBy("key").agg(F.min("label").alias("key_label"))
        node_min = links.join(key_min, "key").groupBy("n").agg(F.min("key_label").alias("via_key"))
        step = labels.join(node_min, "n", "left").select(
            "n", "label", F.least("label", F.coalesce("via_key", "label")).alias("new_label"))
        # Pointer jumping: a label is itself a node of the same cluster, so take
        # that node's label too; chains then shorten by doubling each round.
        hop = step.select(F.col("n").alias("hop_n"), F.col("new_label").alias("hop_label"))
        step = step.join(hop, step["new_label"] == hop["hop_n"], "left").select(
            "n", F.least("new_label", F.coalesce("hop_label", "new_label")).alias("new_label"), "label")
        step = materialize(step.select("n", F.col("new_label").alias("label"),
                                       (F.col("new_label") < F.col("label")).alias("moved")))
        labels = step.select("n", "label")
        moved = not step.where("moved").isEmpty()
    return labels.select(F.col("n").alias(node), F.col("label").alias("cluster_id"))
