"""Session settings for running the jobs on a cluster.

The jobs leave physical choices to Spark; these settings give the optimizer
room to make them well at large scale: adaptive execution re-plans joins and
splits skewed partitions at run time, and shuffle and file-split sizes keep
each task's share of the data within executor memory.
"""

from __future__ import annotations

import math

# Target bytes of shuffle data per task after adaptive coalescing.
ADVISORY_PARTITION_BYTES = 256 * 1024 * 1024


def cluster_conf(input_bytes: int | None = None, total_cores: int | None = None) -> dict[str, str]:
    """Spark settings sized for ``input_bytes`` of source data on ``total_cores`` task slots."""
    conf = {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(ADVISORY_PARTITION_BYTES),
        "spark.sql.adaptive.optimizeSkewsInRebalancePartitions.enabled": "true",
        "spark.sql.files.maxPartitionBytes": str(256 * 1024 * 1024),
        "spark.sql.sources.partitionOverwriteMode": "dynamic",
        "spark.sql.session.timeZone": "UTC",
    }
    if input_bytes:
        # Start with enough shuffle partitions for the advisory size; AQE coalesces the rest.
        partitions = max(1, math.ceil(input_bytes / ADVISORY_PARTITION_BYTES))
        if total_cores:
            partitions = max(partitions, 2 * total_cores)
        conf["spark.sql.shuffle.partitions"] = str(partitions)
        conf["spark.sql.adaptive.coalescePartitions.initialPartitionNum"] = str(partitions)
    return conf
