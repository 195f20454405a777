"""Where jobs put the tables and stream checkpoints they write themselves.

Jobs that materialise a lake, a fact table or a stream's progress write under
the shared folder named by ``spark.checkpoint.dir``, so that executors on any
host can read what another wrote and a lost executor loses nothing. Only a
local session (tests, notebooks) gets a fresh folder of its own when the
setting is missing; a cluster session without it is an error.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
FREE_SHUFFLES_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, choosing a local one if unset."""
    sc = spark.sparkContext
    root = sc.getConf().get(CHECKPOINT_CONF, None) or spark.conf.get(CHECKPOINT_CONF, None)
    if root:
        if sc.getCheckpointDir() is None:
            sc.setCheckpointDir(root)
        return root.rstrip("/")
    current = sc.getCheckpointDir()
    if current:
        return current.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(f"{CHECKPOINT_CONF} is not set; jobs on a cluster need a shared folder")
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="carlot-"))
    return sc.getCheckpointDir().rstrip("/")


def new_work_dir(spark: SparkSession, name: str) -> str:
    """A folder path, unused so far, under the shared checkpoint folder."""
    return f"{checkpoint_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df):
    """Checkpoint ``df`` to the shared checkpoint folder, computing it only once.

    Cuts the lineage so later uses (and recovery from a lost executor) read
    the written rows instead of recomputing the plan that produced them.
    """
    checkpoint_root(df.sparkSession)
    df = df.persist()
    try:
        return df.checkpoint(eager=True)
    finally:
        df.unpersist()


def write_and_free(df, folder: str) -> None:
    """Write ``df`` as Parquet and free the shuffle files behind it.

    Spark otherwise keeps them until the driver happens to collect its garbage,
    so that a job of many stages fills the disk with files nothing reads again.
    """
    conf = df.sparkSession.conf
    before = conf.get(FREE_SHUFFLES_CONF, None)
    conf.set(FREE_SHUFFLES_CONF, "true")
    try:
        df.write.parquet(folder)
    finally:
        if before is None:
            conf.unset(FREE_SHUFFLES_CONF)
        else:
            conf.set(FREE_SHUFFLES_CONF, before)


def store(df, name: str = "stage"):
    """Write ``df`` as Parquet to the shared checkpoint folder and read it back.

    Like ``materialize`` this computes ``df`` once and cuts its lineage, but
    keeps only one compressed, columnar copy and nothing in executor memory,
    which suits large tables and tables read by column.
    """
    folder = new_work_dir(df.sparkSession, name)
    df.write.parquet(folder)
    return df.sparkSession.read.schema(df.schema).parquet(folder)
