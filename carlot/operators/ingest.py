"""Insert-only daily ingest of a source table into a date-partitioned lake.

The daily rule: run ``D`` sees the source rows committed before ``D+1 00:00``.
The first run loads everything it sees; a later run loads the visible rows
whose key is above the lake's high-water mark (its largest key) and stamps
them with ``D``. Rows that commit late, below the mark, are never loaded.

Two ways to apply the rule:

* ``incremental_ingest`` performs one run against a lake folder, as a daily
  job does: it reads the mark from the lake, appends the increment and skips
  the write when nothing is new.
* ``replay_ingest`` computes what a series of runs leaves in the lake as one
  set-based job. After run ``R`` the mark equals the largest key committed
  before ``R+1``, so a row committed on day ``c`` is loaded by the first run
  ``R >= c`` exactly when that run is the first one or the row's key exceeds
  the largest key committed before the previous run's cut-off. The per-day
  maxima form a table with one row per calendar day (computed from the key
  and commit-time columns alone), which is broadcast to the rows; the only
  shuffle of the rows themselves is the removal of repeated keys.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, Observation, SparkSession, Window
from pyspark.sql import functions as F

from carlot.functions.dates import date_range, parse_run_date, part_names, parts_to_date, split_date, stamp_load_date
from carlot.operators.ranking import partition_filter
from carlot.schemas import LAKE_PARTITION_COLUMNS
from carlot.workspace import materialize

# Error classes that mean "there is no lake yet", as opposed to a broken one.
_NO_LAKE_ERRORS = ("PATH_NOT_FOUND", "UNABLE_TO_INFER_SCHEMA")


def visible_rows(source: DataFrame, run_date, ts: str = "created_at") -> DataFrame:
    """Rows committed before the end of ``run_date``."""
    cutoff = dt.datetime.combine(parse_run_date(run_date) + dt.timedelta(days=1), dt.time())
    return source.where(F.col(ts) < F.lit(cutoff).cast("timestamp_ntz"))


def new_rows(df: DataFrame, mark, key: str = "id") -> DataFrame:
    """Rows whose key is strictly above ``mark``; every row when there is no mark."""
    return df if mark is None else df.where(F.col(key) > F.lit(mark))


def read_lake_or_none(spark: SparkSession, lake_path: str) -> DataFrame | None:
    """The lake at ``lake_path``, or None when the folder is missing or holds no data files."""
    try:
        return spark.read.parquet(lake_path)
    except AnalysisException as exc:
        if exc.getCondition() in _NO_LAKE_ERRORS:
            return None
        raise


def high_water_mark(lake: DataFrame | None, key: str = "id"):
    """Largest key in the lake; None for a first load. A lake without the key is an error."""
    if lake is None:
        return None
    if key not in lake.columns:
        raise ValueError(f"lake has no {key!r} column; refusing to ingest into it")
    return lake.agg(F.max(key)).first()[0]


def partition_dates(spark: SparkSession, path: str, prefix: str = "") -> Iterator[tuple[int, int, int]]:
    """The dates of a partitioned table, newest first, from folder names alone.

    Folders are listed as far as the caller reads on: the newest date takes
    three listings, however long the history. ``month=02`` and ``month=2`` are
    one partition. A date may hold no rows, if a rebuild emptied it.
    """
    path_of = spark._jvm.org.apache.hadoop.fs.Path
    root = path_of(path)
    files = root.getFileSystem(spark._jsc.hadoopConfiguration())

    def below(folders, names):
        if not names:
            yield ()
            return
        found: dict[int, list] = {}
        for folder in folders:
            for status in files.listStatus(folder):
                name, _, value = status.getPath().getName().partition("=")
                if status.isDirectory() and name == names[0] and value.isdigit():
                    found.setdefault(int(value), []).append(status.getPath())
        for value in sorted(found, reverse=True):
            for rest in below(found[value], names[1:]):
                yield value, *rest

    if files.exists(root):
        yield from below([root], part_names(prefix))


def newest_mark(spark: SparkSession, lake_path: str, before: dt.date, key: str = "id"):
    """Largest key loaded before ``before``, read from the newest date that has rows; None if there is none.

    Every insert-only run loads keys above all keys loaded before it, so one
    partition is enough.
    """
    lake = spark.read.parquet(lake_path)
    for y, m, d in partition_dates(spark, lake_path):
        if dt.date(y, m, d) < before:
            mark = high_water_mark(partition_filter(lake, y, m, d), key)
            if mark is not None:
                return mark
    return None


def _loads_path(lake_path: str) -> str:
    # Readers of the lake skip folders that begin with an underscore.
    return f"{lake_path}/_loads"


def record_load(spark: SparkSession, lake_path: str, load_date: dt.date, mark: int) -> None:
    """Note that a load on ``load_date`` is complete and left ``mark`` as the lake's largest key."""
    (spark.createDataFrame([(load_date, mark)], "load_date date, mark long").coalesce(1)
     .write.mode("append").parquet(_loads_path(lake_path)))


def last_load(spark: SparkSession, lake_path: str):
    """``(load_date, mark)`` of the complete load with the largest key; None if none was recorded."""
    loads = read_lake_or_none(spark, _loads_path(lake_path))
    return None if loads is None else loads.agg(F.max(F.struct("mark", "load_date")).alias("last")).first()["last"]


def incremental_ingest(spark: SparkSession, source: DataFrame, lake_path: str, run_date,
                       key: str = "id", ts: str = "created_at") -> int:
    """Run one insert-only load into ``lake_path``, stamped ``run_date``; return the number of rows appended.

    A date may be loaded more than once: each load takes the visible keys above
    the largest key of the lake. Complete loads are recorded beside the lake,
    so keys above the last recorded mark can only come from a load that
    stopped midway; the next one then starts from that mark and leaves out what
    is stored, whichever keys the stopped load had published. In a lake without
    records, the mark comes from the load dates before ``run_date``. Repeated
    copies of a key are loaded once.

    The read is bounded by ``(mark, upper]`` with ``upper`` fixed first, which a
    JDBC source receives as a pushed-down key range. Rows are counted while they
    are written.
    """
    day = parse_run_date(run_date)
    lake, stored, last, mark = read_lake_or_none(spark, lake_path), None, None, None
    if lake is not None:
        if key not in lake.columns:
            raise ValueError(f"lake has no {key!r} column; refusing to ingest into it")
        last = last_load(spark, lake_path)
        mark = last["mark"] if last else newest_mark(spark, lake_path, day, key)
        stored = new_rows(lake.where(parts_to_date() >= F.lit(last["load_date"] if last else day)), mark, key).select(key)
    visible = new_rows(visible_rows(source, day, ts), mark, key)
    # Fix the upper key before reading, so that a live source that gains rows
    # in between does not move the mark that is recorded at the end.
    upper = visible.agg(F.max(key)).first()[0]
    unfinished = high_water_mark(stored, key)
    n = 0
    if upper is not None:
        pending = visible.where(F.col(key) <= F.lit(upper)).dropDuplicates([key])
        if unfinished is not None:
            pending = pending.join(stored, key, "left_anti").select(*source.columns)
        if unfinished is None or not pending.isEmpty():
            written = Observation()
            write_lake(stamp_load_date(pending.observe(written, F.count(F.lit(1)).alias("n")), day), lake_path)
            n = written.get["n"]
    if n or unfinished is not None:
        record_load(spark, lake_path, day, max(x for x in (upper, unfinished) if x is not None))
    return n


def write_lake(df: DataFrame, lake_path: str) -> None:
    """Append rows to a lake partitioned by year, month and day."""
    df.write.partitionBy(*LAKE_PARTITION_COLUMNS).mode("append").parquet(lake_path)


def write_lake_span(df: DataFrame, lake_path: str) -> None:
    """Write a many-day load from ``replay_many``, whose tasks hold few days each.

    The days it holds are replaced, so repeating a load leaves the same rows.
    """
    (df.write.partitionBy(*LAKE_PARTITION_COLUMNS)
     .mode("overwrite").option("partitionOverwriteMode", "dynamic").parquet(lake_path))


def _run_calendar(spark: SparkSession, runs: list[dt.date], tables) -> DataFrame:
    """``(table, run_date, prev_run)`` for every table and run: built from the parameters alone."""
    ordered = sorted(set(runs))
    rows = [(t, r, ordered[i - 1] if i else None) for t in tables for i, r in enumerate(ordered)]
    return spark.createDataFrame(rows, "table string, run_date date, prev_run date")


def load_plans(sources: dict[str, DataFrame], runs, key: str = "id", ts: str = "created_at",
               catch_late: bool = False) -> DataFrame:
    """Per table and commit day: the run that first sees it (``load_date``) and the mark to beat.

    ``(table, commit_day, load_date, mark)`` with one row per table and
    calendar day that has commits up to the last run, so the result stays
    small however large the tables are; the windows run per table. ``mark`` is
    null for rows the run loads unconditionally (the first run, or
    ``catch_late``). Several tables share one aggregation job.
    """
    spark = next(iter(sources.values())).sparkSession
    calendar = _run_calendar(spark, [parse_run_date(r) for r in runs], list(sources))
    per_day = None
    for name, source in sources.items():
        part = source.groupBy(F.to_date(ts).alias("day")).agg(F.max(key).alias("day_max")) \
            .select(F.lit(name).alias("table"), "day", "day_max", F.lit(False).alias("is_run"))
        per_day = part if per_day is None else per_day.unionByName(part)
    run_rows = calendar.select("table", F.col("run_date").alias("day"), F.lit(None).cast("long").alias("day_max"),
                               F.lit(True).alias("is_run"))
    timeline = per_day.unionByName(run_rows)
    # Commits of a day sort before that day's run, which sees them.
    order = Window.partitionBy("table").orderBy("day", "is_run")
    timeline = timeline.withColumns({
        "mark_after": F.max("day_max").over(order.rowsBetween(Window.unboundedPreceding, 0)),
        "next_run": F.min(F.when(F.col("is_run"), F.col("day"))).over(
            order.rowsBetween(0, Window.unboundedFollowing)),
    })
    marks = timeline.where("is_run").select("table", F.col("day").alias("prev_run"), "mark_after")
    runs_df = calendar.join(marks, ["table", "prev_run"], "left").select(
        "table", "run_date", F.col("mark_after").alias("mark"))
    plan = (timeline.where(~F.col("is_run") & F.col("next_run").isNotNull())
            .select("table", F.col("day").alias("commit_day"), F.col("next_run").alias("run_date"))
            .join(runs_df, ["table", "run_date"]))
    if catch_late:
        plan = plan.withColumn("mark", F.lit(None).cast("long"))
    return plan.select("table", "commit_day", F.col("run_date").alias("load_date"), "mark")


def load_plan(source: DataFrame, runs, key: str = "id", ts: str = "created_at",
              catch_late: bool = False) -> DataFrame:
    """``load_plans`` for a single table, without the table column."""
    return load_plans({"t": source}, runs, key, ts, catch_late).drop("table")


def _with_plan(source: DataFrame, plan: DataFrame, ts: str) -> DataFrame:
    # The plan has one row per commit day: a bounded broadcast.
    return source.join(F.broadcast(plan), F.to_date(F.col(ts)) == plan["commit_day"], "inner")


def replay_with_plan(source: DataFrame, plan: DataFrame, key: str = "id", ts: str = "created_at", in_order: bool = False) -> DataFrame:
    """Apply a table's load plan: source columns plus year, month, day of the load date.

    With ``in_order`` the rows are dealt out by ranges of the key. Insert-only
    runs load ever larger keys, so a load date's rows then lie together and can
    be written without moving them again.
    """
    loaded = _with_plan(source, plan.select("commit_day", "load_date", "mark"), ts).where(
        F.col("mark").isNull() | (F.col(key) > F.col("mark")))
    # One row per key. De-duplicating on the key alone keeps the lake's key
    # unique and lets Spark read only the columns a consumer uses; its hash
    # partitioning by key also serves later joins on the key.
    loaded = loaded.select(*source.columns, "load_date")
    loaded = (loaded.repartitionByRange(key) if in_order else loaded).dropDuplicates([key])
    return loaded.select(*source.columns, *split_date(F.col("load_date")).values()).toDF(
        *source.columns, *LAKE_PARTITION_COLUMNS)


def replay_ingest(source: DataFrame, runs, key: str = "id", ts: str = "created_at",
                  catch_late: bool = False) -> DataFrame:
    """The lake that the daily runs on ``runs`` leave: source columns plus year, month, day.

    With ``catch_late`` every run loads all visible keys not yet in the lake,
    so each key lands on its first visible run and none is missed.
    """
    # The plan is a few hundred rows; checkpointing it once (to the shared
    # checkpoint folder) spares every later use its own aggregate and windows.
    return replay_with_plan(source, materialize(load_plan(source, runs, key, ts, catch_late)), key, ts)


def replay_many(sources: dict[str, DataFrame], runs, key: str = "id", ts: str = "created_at") -> dict[str, DataFrame]:
    """``replay_ingest`` for several tables, planning all of them in one job; their rows come in key order, to be stored."""
    plans = materialize(load_plans(sources, runs, key, ts))
    return {name: replay_with_plan(src, plans.where(F.col("table") == name), key, ts, in_order=True)
            for name, src in sources.items()}


def replay_daily(source: DataFrame, start, end, **kwargs) -> DataFrame:
    """``replay_ingest`` with a run on every day from ``start`` to ``end``."""
    return replay_ingest(source, date_range(start, end), **kwargs)


def missed_rows(source: DataFrame, runs, key: str = "id", ts: str = "created_at",
                plan: DataFrame | None = None) -> DataFrame:
    """Distinct rows the insert-only runs never load, with the mark that hid each one."""
    if plan is None:
        plan = materialize(load_plan(source, runs, key, ts))
    return (_with_plan(source.select(key, ts), plan.select("commit_day", "load_date", "mark"), ts)
            .where(F.col("mark").isNotNull() & (F.col(key) <= F.col("mark")))
            .select(key, ts, "mark").distinct())


def loads_by_run(lake: DataFrame, key: str = "id") -> DataFrame:
    """Per load date: rows loaded and the lake's high-water mark after that run."""
    per_run = lake.groupBy(F.make_date("year", "month", "day").alias("load_date")).agg(
        F.count(key).alias("rows_loaded"), F.max(key).alias("run_max"))
    # One row per load date: a small, bounded window.
    upto = Window.orderBy("load_date").rowsBetween(Window.unboundedPreceding, 0)
    return per_run.select("load_date", "rows_loaded", F.max("run_max").over(upto).alias("mark"))
