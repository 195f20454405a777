"""Upkeep of a stored warehouse: repeated loads on a date, rebuilt dates and rows that committed late.

Every job can be run again, also after it stopped midway, and then leaves the
same warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import date_range, parts_to_date, split_date, stamp_load_date
from carlot.operators import facts as fx
from carlot.operators.ingest import incremental_ingest, visible_rows, write_lake
from carlot.plans.daily import FACTS, Layout, backfill, build_facts_for_date, read_fact, read_lake, read_rejects
from carlot.plans.warehouse import SPAN_END, SPAN_START, Warehouse, fact_sql, lake_sql, rejects_sql
from carlot.schemas import LAKE_PARTITION_COLUMNS, SOURCE_SCHEMAS, SOURCE_TABLES
from carlot.sources.lake import replace_dates, scan_partitioned, write_partitions
from carlot.sources.tables import read_source
from carlot.workspace import new_work_dir, store

DIMENSIONS = ("customers", "car_models")


# Ids sent to every task: some 400 MB in each executor at most.
MAX_SENT_IDS = 5_000_000


# ---------------------------------------------------------------- late rows

def _rows_without(rows: DataFrame, known: DataFrame) -> DataFrame:
    """The ``rows`` whose id is not among ``known``; whole rows are moved only if very many are left."""
    ids = store(rows.select("id").join(known, "id", "left_anti").distinct().withColumnRenamed("id", "left_id"), "left")
    few = ids.count() <= MAX_SENT_IDS
    return rows.join(F.broadcast(ids) if few else ids, F.col("id").eqNullSafe(F.col("left_id")), "left_semi")


def load_missed_rows(spark: SparkSession, source: DataFrame, layout: Layout, table: str, upto) -> None:
    """Append the rows committed up to the date ``upto`` whose id the lake lacks, stamped with their commit date."""
    lake = read_lake(spark, layout, table)
    missed = store(_rows_without(visible_rows(source, upto), lake.select("id")).dropDuplicates(["id"]), "missed")
    if not missed.isEmpty():
        write_lake(missed.withColumns(split_date(F.to_date("created_at"))), layout.lake(table))


def extend_fact(spark: SparkSession, layout: Layout, name: str) -> DataFrame:
    """Bring a stored fact up to date with lakes that gained rows below their mark; return the fact rows gained.

    Only lake rows without a fact row are matched again. Those that match now
    are appended to their dates, whose other rows stay as they are, and a
    date's rejects are replaced if they changed. Dates that gain nothing are
    not touched.
    """
    spec, table, _ = FACTS[name]
    fact = read_fact(spark, layout, name)
    lake, customers, models = (read_lake(spark, layout, t) for t in (table, *DIMENSIONS))
    without = _rows_without(lake, fact.select(F.col(spec.key_alias).alias("id")))
    matched = store(fx.classify_facts(without, customers, models, spec), name)
    gained = matched.where("reject_reason IS NULL")
    if not gained.isEmpty():
        write_partitions(gained.select(*spec.columns), layout.fact(name), spec.partition_columns, replace=False)

    now = matched.where("reject_reason IS NOT NULL").select(spec.key_alias, F.col("reject_reason").alias("reason"), "load_date")
    before = read_rejects(spark, layout, name).select(*now.columns)
    # At most one row per load date.
    changed = [r["load_date"] for r in now.exceptAll(before).union(before.exceptAll(now)).select("load_date").distinct().collect()]
    if changed:
        replace_dates(store(now.where(F.col("load_date").isin(changed)), "rejects"), layout.rejects(name), changed)
    return gained


def repair_late_rows(spark: SparkSession, sources: dict[str, DataFrame], layout: Layout, upto) -> DataFrame:
    """Load what the daily ingest missed up to the date ``upto``, and extend both facts.

    Returns ``fact, id, load_date, customer_id, customer_name, model_id,
    model_name`` of every fact row gained. A row may have been missed itself,
    or its customer or car model.
    """
    for table in (*DIMENSIONS, *(table for _, table, _ in FACTS.values())):
        load_missed_rows(spark, sources[table], layout, table, upto)
    gained = None
    for name, (spec, _, _) in FACTS.items():
        part = extend_fact(spark, layout, name).select(
            F.lit(name.removesuffix("_fact")).alias("fact"), F.col(spec.key_alias).alias("id"), "load_date",
            "customer_id", "customer_name", "model_id", "model_name")
        gained = part if gained is None else gained.unionByName(part)
    return gained


# ---------------------------------------------------------------- queries

def warehouse_late_row_repair(spark: SparkSession, source_root: str) -> DataFrame:
    """The fact rows regained when a warehouse built by insert-only runs loads the rows that committed late."""
    layout = Layout(new_work_dir(spark, "warehouse"))
    sources = {t: read_source(spark, source_root, t) for t in ("dealer_transactions", "reviews", *DIMENSIONS)}
    backfill(spark, sources, layout, date_range(SPAN_START, SPAN_END))
    return repair_late_rows(spark, sources, layout, SPAN_END)


def transaction_fact_rebuild_one_day(spark: SparkSession, source_root: str) -> DataFrame:
    """The stored transaction fact after the span's last day was loaded at noon and again at night, and rebuilt."""
    layout = Layout(new_work_dir(spark, "warehouse"))
    sources = {t: read_source(spark, source_root, t) for t in ("dealer_transactions", *DIMENSIONS)}
    *earlier, day = date_range(SPAN_START, SPAN_END)
    backfill(spark, sources, layout, earlier, names=["transaction_fact"])

    def load(rows: dict[str, DataFrame]) -> DataFrame:
        for table, source in rows.items():
            incremental_ingest(spark, source, layout.lake(table), day)
        build_facts_for_date(spark, layout, day, names=["transaction_fact"])
        return read_fact(spark, layout, "transaction_fact")

    loaded_on = parts_to_date("transaction_")
    noon = F.expr(f"TIMESTAMP_NTZ '{day} 12:00:00'")
    first = load({t: source.where(F.col("created_at") < noon) for t, source in sources.items()})
    before = store(first.where(loaded_on == F.lit(day)).select("transaction_id", F.lit(False).alias("added")), "first-load")
    # A fresh scan: the rebuild replaced the files that the first one lists.
    fact = load(sources)
    return (fact.join(before, "transaction_id", "left")
            .select(*fact.columns, F.coalesce("added", loaded_on == F.lit(day)).alias("added")))


ROUND_TRIP_BEFORE, ROUND_TRIP_DATE = "2024-06-14", "2024-06-15"


def incremental_ingest_round_trip(spark: SparkSession, source_root: str) -> DataFrame:
    """Every row of the seven lakes after one scheduled day's ingest into lakes that hold all earlier rows."""
    layout = Layout(new_work_dir(spark, "warehouse"))
    lakes = None
    for table in SOURCE_TABLES:
        source = read_source(spark, source_root, table)
        write_lake(stamp_load_date(visible_rows(source, ROUND_TRIP_BEFORE).dropDuplicates(["id"]), ROUND_TRIP_BEFORE), layout.lake(table))
        incremental_ingest(spark, source, layout.lake(table), ROUND_TRIP_DATE)
        part = read_lake(spark, layout, table).select(F.lit(table).alias("table_name"), "id", "created_at", parts_to_date().alias("load_date"))
        lakes = part if lakes is None else lakes.unionByName(part)
    return lakes


def review_fact_same_day_rejects(spark: SparkSession, source_root: str) -> DataFrame:
    """The loaded reviews that the same-day fact drops, stored by load date, with both scopes' reasons."""
    wh = Warehouse(spark, source_root)
    wh.prepare("reviews", *DIMENSIONS)
    path = Layout(new_work_dir(spark, "warehouse")).rejects("review_fact_same_day")
    rejects = fx.same_day_rejects(wh.lake("reviews"), *map(wh.lake, DIMENSIONS), fx.REVIEW_FACT)
    write_partitions(rejects, path, ["load_date"])
    return scan_partitioned(spark, path, rejects.schema).select(*rejects.columns)


# ---------------------------------------------------------------- reference SQL (DuckDB)

REVIEW_FACT_SAME_DAY_REJECTS_SQL = f"""
SELECT r.id AS review_id, r.load_date,
       CASE WHEN r.customer_id IS NULL THEN 'null_customer' WHEN c.id IS NULL THEN 'unknown_customer'
            WHEN c.load_date < r.load_date THEN 'returning_customer' WHEN r.model_id IS NULL THEN 'null_model'
            WHEN m.id IS NULL THEN 'unknown_model' ELSE 'older_model' END AS reason, x.reason AS cumulative_reason
FROM {lake_sql('reviews')} r LEFT JOIN {lake_sql('customers')} c ON r.customer_id = c.id AND c.load_date <= r.load_date
LEFT JOIN {lake_sql('car_models')} m ON r.model_id = m.id AND m.load_date <= r.load_date
LEFT JOIN ({rejects_sql('reviews')}) x ON x.review_id = r.id
WHERE r.id NOT IN (SELECT review_id FROM ({fact_sql('reviews', 'same_day')}))"""


def _repaired_lake_sql(table: str) -> str:
    cols = ", ".join(f.name for f in SOURCE_SCHEMAS[table].fields)
    lake = lake_sql(table)
    return f"""(SELECT {cols}, load_date FROM {lake} UNION ALL
    SELECT {cols}, CAST(created_at AS DATE) FROM (SELECT DISTINCT * FROM {table})
    WHERE created_at < DATE '{SPAN_END}' + INTERVAL 1 DAY AND id NOT IN (SELECT id FROM {lake}))"""


def _gained_sql(name: str, table: str, key: str) -> str:
    return f"""
SELECT '{name}' AS fact, f.id, f.load_date, f.customer_id, c.customer_name, f.model_id, m.model_name
FROM {_repaired_lake_sql(table)} f
JOIN {_repaired_lake_sql('customers')} c ON f.customer_id = c.id AND c.load_date <= f.load_date
JOIN {_repaired_lake_sql('car_models')} m ON f.model_id = m.id AND m.load_date <= f.load_date
WHERE f.id NOT IN (SELECT {key} FROM ({fact_sql(table)}))"""


WAREHOUSE_LATE_ROW_REPAIR_SQL = (_gained_sql("transaction", "dealer_transactions", "transaction_id") + " UNION ALL "
                                 + _gained_sql("review", "reviews", "review_id"))


def _loaded_above_mark_sql(name: str, table: str, lake: str, before: str) -> str:
    cols = ", ".join(f.name for f in SOURCE_SCHEMAS[table].fields)
    return f"""{name} AS (SELECT {cols} FROM (SELECT DISTINCT * FROM {table}) WHERE created_at < TIMESTAMP '{before}'
    AND id > coalesce((SELECT max(id) FROM {lake}), -9223372036854775808))"""


def _two_loads_sql(table: str, short: str) -> str:
    """``short``: the lake after both loads of the last day, with the load (0 for earlier dates) of each row."""
    cols = ", ".join(f.name for f in SOURCE_SCHEMAS[table].fields)
    last = date_range(SPAN_START, SPAN_END)[-2]
    return f"""{short}0 AS (SELECT {cols}, load_date FROM {lake_sql(table, end=str(last))}),
{_loaded_above_mark_sql(short + '1', table, short + '0', SPAN_END + ' 12:00:00')},
{_loaded_above_mark_sql(short + '2', table, f'(SELECT id FROM {short}0 UNION ALL SELECT id FROM {short}1)', '2024-07-01 00:00:00')},
{short} AS (SELECT *, 0 AS load FROM {short}0 UNION ALL SELECT *, DATE '{SPAN_END}', 1 FROM {short}1
            UNION ALL SELECT *, DATE '{SPAN_END}', 2 FROM {short}2)"""


TRANSACTION_FACT_REBUILD_ONE_DAY_SQL = f"""
WITH {_two_loads_sql('dealer_transactions', 't')}, {_two_loads_sql('customers', 'c')}, {_two_loads_sql('car_models', 'm')}
SELECT t.customer_id, c.customer_name, t.model_id, m.model_name, t.id AS transaction_id, t.amount, t.payment_method,
       CAST(year(t.load_date) AS INT) AS transaction_year, CAST(month(t.load_date) AS INT) AS transaction_month,
       CAST(day(t.load_date) AS INT) AS transaction_day,
       t.load_date = DATE '{SPAN_END}' AND greatest(t.load, c.load, m.load) = 2 AS added
FROM t JOIN c ON t.customer_id = c.id AND c.load_date <= t.load_date JOIN m ON t.model_id = m.id AND m.load_date <= t.load_date"""

INCREMENTAL_INGEST_ROUND_TRIP_SQL = " UNION ALL ".join(f"""
SELECT DISTINCT '{t}' AS table_name, id, created_at,
       CASE WHEN created_at < DATE '{ROUND_TRIP_DATE}' THEN DATE '{ROUND_TRIP_BEFORE}' ELSE DATE '{ROUND_TRIP_DATE}' END AS load_date
FROM {t} WHERE created_at < DATE '{ROUND_TRIP_DATE}' OR (created_at < DATE '{ROUND_TRIP_DATE}' + INTERVAL 1 DAY
      AND id > coalesce((SELECT max(id) FROM {t} WHERE created_at < DATE '{ROUND_TRIP_DATE}'), -9223372036854775808))"""
                                                       for t in SOURCE_TABLES)
