"""Stored warehouses under repeated loads, rebuilt dates, late rows and interrupted jobs; the reports and audits built on them."""

import datetime as dt
import pathlib

import pytest
from pyspark.sql import functions as F

from carlot.functions.dates import date_range
from carlot.operators.ingest import replay_many
from carlot.plans import archive, customers, daily, reconciliation, reviews, sales, upkeep
from carlot.sources.tables import read_source
from conftest import assert_same_rows, data_dir, rows_of

CASES = [
    (upkeep.transaction_fact_rebuild_one_day, upkeep.TRANSACTION_FACT_REBUILD_ONE_DAY_SQL),
    (upkeep.warehouse_late_row_repair, upkeep.WAREHOUSE_LATE_ROW_REPAIR_SQL),
    (upkeep.incremental_ingest_round_trip, upkeep.INCREMENTAL_INGEST_ROUND_TRIP_SQL),
    (upkeep.review_fact_same_day_rejects, upkeep.REVIEW_FACT_SAME_DAY_REJECTS_SQL),
    (archive.report_page_archive, archive.REPORT_PAGE_ARCHIVE_SQL),
    (reconciliation.source_to_fact_reconciliation, reconciliation.SOURCE_TO_FACT_RECONCILIATION_SQL),
    (customers.customer_single_view, customers.CUSTOMER_SINGLE_VIEW_SQL),
]
TABLES = ("dealer_transactions", "reviews", "customers", "car_models")
RUNS = date_range("2024-06-20", "2024-06-30")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.fixture(scope="module")
def sources(spark):
    return {t: read_source(spark, data_dir("sf0.001"), t) for t in TABLES}


def tables(spark, layout):
    """The rows of every stored table."""
    found = {t: daily.read_lake(spark, layout, t) for t in TABLES}
    for name in daily.FACTS:
        found |= {name: daily.read_fact(spark, layout, name), f"{name}_rejects": daily.read_rejects(spark, layout, name)}
    return {name: rows_of(df.select(*sorted(df.columns)).collect()) for name, df in found.items()}


def files(folder):
    return {str(f) for f in pathlib.Path(folder).rglob("*.parquet")}


def test_repair_can_be_repeated_and_resumed(spark, sources, tmp_path):
    layouts = [daily.Layout(str(tmp_path / name)) for name in ("whole", "stopped")]
    for layout in layouts:
        daily.backfill(spark, sources, layout, RUNS)
    whole, stopped = layouts
    before, fact_files = tables(spark, whole), files(whole.fact("transaction_fact"))
    gained = rows_of(upkeep.repair_late_rows(spark, sources, whole, RUNS[-1]).collect())
    after = tables(spark, whole)
    assert gained and set(before["transaction_fact"]) < set(after["transaction_fact"])
    assert len(after["transaction_fact"]) + len(after["review_fact"]) == len(before["transaction_fact"]) + len(before["review_fact"]) + len(gained)
    # Stored fact files stay; only dates that gain rows get new ones.
    new = files(whole.fact("transaction_fact")) - fact_files
    assert fact_files < files(whole.fact("transaction_fact"))
    assert len({pathlib.Path(f).parent for f in new}) == len({r[2] for r in gained if r[0] == (1, "transaction")})
    assert upkeep.repair_late_rows(spark, sources, whole, RUNS[-1]).isEmpty() and tables(spark, whole) == after
    # Every loaded row is in the fact or its rejects.
    assert len(after["reviews"]) == len(after["review_fact"]) + len(after["review_fact_rejects"])

    # The other repair stopped after some late rows of one lake, and again after the first fact.
    upkeep.load_missed_rows(spark, sources["dealer_transactions"].where("id % 200 = 0"), stopped, "dealer_transactions", RUNS[-1])
    upkeep.load_missed_rows(spark, sources["customers"], stopped, "customers", RUNS[-1])
    upkeep.extend_fact(spark, stopped, "transaction_fact")
    upkeep.repair_late_rows(spark, sources, stopped, RUNS[-1])
    assert tables(spark, stopped) == after


def test_daily_runs_go_on_after_a_repair(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    daily.backfill(spark, sources, layout, RUNS[:-1])
    upkeep.repair_late_rows(spark, sources, layout, RUNS[-1])
    for t in TABLES:
        daily.incremental_ingest(spark, sources[t], layout.lake(t), RUNS[-1])
        lake = daily.read_lake(spark, layout, t)
        assert lake.count() == lake.select("id").distinct().count() == sources[t].where("created_at < '2024-07-01'").select("id").distinct().count()


def test_overlapping_backfill_is_refused(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    daily.backfill(spark, sources, layout, RUNS[:3])
    before = tables(spark, layout)
    with pytest.raises(ValueError, match="already holds 2024-06-20"):
        daily.backfill(spark, sources, layout, RUNS[1:4])
    daily.backfill(spark, sources, layout, RUNS[:3])
    assert tables(spark, layout) == before


def test_newest_pages_equal_the_report_queries(spark):
    folder = data_dir("sf0.001")
    pages = archive.report_page_archive(spark, folder)
    for page, query in (("sales", sales.sales_page_refresh), ("reviews", reviews.review_page_refresh)):
        mine = pages.where(F.col("page") == page)
        newest = mine.where(F.col("load_date") == mine.agg(F.max("load_date")).first()[0])
        assert rows_of(newest.select("section", "rank", "label", "value").collect()) == rows_of(query(spark, folder).collect())


def test_archiving_a_date_leaves_other_dates(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    daily.backfill(spark, sources, layout, RUNS)
    archive.archive_pages(spark, layout, RUNS[:2])
    archive.archive_pages(spark, layout, RUNS[2:4])
    before, kept = rows_of(archive.read_pages(spark, layout).collect()), files(f"{layout.pages}/load_date=2024-06-20")
    assert {r[0][1] for r in before} == {str(d) for d in RUNS[:4]}
    # A rebuilt date without fact rows has no page; the others keep their files.
    for name, (spec, _, _) in daily.FACTS.items():
        daily.replace_partition(daily.read_fact(spark, layout, name).limit(0), layout.fact(name), dict(zip(spec.partition_columns, (2024, 6, 21))))
    archive.archive_pages(spark, layout, ["2024-06-21"])
    assert rows_of(archive.read_pages(spark, layout).collect()) == [r for r in before if r[0][1] != "2024-06-21"]
    assert files(f"{layout.pages}/load_date=2024-06-20") == kept


def test_reconciliation_adds_up_to_the_extract(spark):
    folder = data_dir("odd")
    found = reconciliation.source_to_fact_reconciliation(spark, folder)
    for table, amount in (("dealer_transactions", F.sum("amount")), ("reviews", F.lit(None))):
        day = F.to_date("created_at").alias("commit_date")
        want = read_source(spark, folder, table).groupBy(day).agg(F.count("*"), amount)
        got = found.where(F.col("table_name") == table).groupBy("commit_date").agg(F.sum("n"), F.sum("amount"))
        assert rows_of(got.collect()) == rows_of(want.collect())


def test_persons_add_up_and_average_over_reviews(spark):
    clusters = spark.createDataFrame([(1, 1), (2, 1), (3, 3)], "id long, cluster_id long")
    fact = lambda prefix, rows, measure: spark.createDataFrame(rows, f"customer_id long, {measure}, {prefix}year int, {prefix}month int, {prefix}day int")
    bought = fact("transaction_", [(1, 5, 2024, 1, 3), (2, None, 2024, 2, 1)], "amount int")
    rated = fact("review_", [(1, 5, 2024, 1, 2), (2, 1, 2024, 1, 4), (2, 1, 2024, 1, 5), (2, None, 2024, 1, 6)], "rating int")
    got = {r.cluster_id: tuple(r)[1:] for r in customers.person_profiles(clusters, bought, rated).collect()}
    assert got[1] == (2, 2, 5, 4, 7 / 3, dt.date(2024, 1, 2), dt.date(2024, 2, 1))
    assert got[3] == (1, 0, None, 0, None, None, None)


def test_only_ids_are_moved_to_find_missing_rows(spark, sources, capsys):
    # Made-up rows, one of them without an id.
    rows = spark.createDataFrame([(i if i else None, f"text {i}") for i in range(40)], "id long, comment string")
    left = upkeep._rows_without(rows, spark.range(5, 40))
    assert {r["comment"] for r in left.collect()} == {f"text {i}" for i in range(5)}
    threshold = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        left.explain()
        assert "hashpartitioning" not in capsys.readouterr().out
        replay_many({"reviews": sources["reviews"]}, RUNS)["reviews"].explain()
        plan = capsys.readouterr().out
        assert plan.count("rangepartitioning(id") == 1 and "hashpartitioning" not in plan
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", threshold)
