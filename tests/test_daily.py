"""The day-by-day batch, its reruns and the one-pass backfill leave the same tables."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from carlot.functions.dates import date_range
from carlot.operators import facts as fx
from carlot.operators.ingest import (high_water_mark, incremental_ingest, last_load, newest_mark, partition_dates,
                                     replay_ingest)
from carlot.plans import daily
from carlot.schemas import SOURCE_TABLES
from carlot.sources.lake import replace_partition
from carlot.sources.tables import read_sources
from conftest import assert_same_rows, data_dir, rows_of

RUNS = date_range("2024-01-01", "2024-01-05")


def _same(a, b):
    assert rows_of(a.collect()) == rows_of(b.select(*a.columns).collect())


@pytest.fixture(scope="module")
def sources(spark):
    return read_sources(spark, data_dir("odd"))


def test_daily_runs_equal_replay_and_rerun_changes_nothing(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    for d in RUNS:
        daily.run_daily_batch(spark, sources, layout, d)
    for t in SOURCE_TABLES:
        _same(replay_ingest(sources[t], RUNS), daily.read_lake(spark, layout, t))
    lakes = {t: replay_ingest(sources[t], RUNS) for t in ("customers", "car_models", "dealer_transactions")}
    want_fact = fx.transaction_fact(lakes["dealer_transactions"], lakes["customers"], lakes["car_models"])
    _same(want_fact, daily.read_fact(spark, layout, "transaction_fact"))
    before = {t: rows_of(daily.read_lake(spark, layout, t).collect()) for t in SOURCE_TABLES}
    report = daily.run_daily_batch(spark, sources, layout, RUNS[2])
    assert all(n == 0 for n in report["loaded"].values())
    for t in SOURCE_TABLES:
        assert rows_of(daily.read_lake(spark, layout, t).collect()) == before[t]
    _same(want_fact, daily.read_fact(spark, layout, "transaction_fact"))


def test_run_stopped_midway_then_rerun(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    for d in RUNS[:2]:
        daily.run_daily_batch(spark, sources, layout, d)
    for t in SOURCE_TABLES[:3]:
        incremental_ingest(spark, sources[t], layout.lake(t), RUNS[2])
    daily.run_daily_batch(spark, sources, layout, RUNS[2])
    for t in SOURCE_TABLES:
        _same(replay_ingest(sources[t], RUNS[:3]), daily.read_lake(spark, layout, t))


def test_first_load_then_increments(spark, tmp_path):
    # Made-up rows: keys 0..2 commit on day one, 3..4 on day two.
    rows = [(k, dt.datetime(2024, 1, 1 if k < 3 else 2, 9)) for k in range(5)]
    src = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    lake = str(tmp_path / "lake")
    assert incremental_ingest(spark, src.where("id < 3"), lake, "2024-01-01") == 3
    assert incremental_ingest(spark, src, lake, "2024-01-02") == 2
    assert incremental_ingest(spark, src, lake, "2024-01-02") == 0
    assert spark.read.parquet(lake).agg(F.max("id")).first()[0] == 4


def test_partly_published_run_is_completed(spark, tmp_path):
    # Made-up rows: the run of day two stopped after publishing only its higher keys.
    rows = [(k, dt.datetime(2024, 1, 1 if k < 3 else 2, 9)) for k in range(10)]
    src = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    lake = str(tmp_path / "lake")
    incremental_ingest(spark, src, lake, "2024-01-01")
    src.where("id > 6").write.parquet(f"{lake}/year=2024/month=1/day=2")
    assert incremental_ingest(spark, src, lake, "2024-01-02") == 4
    assert incremental_ingest(spark, src, lake, "2024-01-02") == 0
    assert incremental_ingest(spark, src, lake, "2024-01-01") == 0
    assert sorted(r.id for r in spark.read.parquet(lake).collect()) == list(range(10))


def test_rebuild_without_rows_clears_only_its_date(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    for d in RUNS[:3]:
        daily.run_daily_batch(spark, sources, layout, d)
    day = F.make_date("transaction_year", "transaction_month", "transaction_day")
    others = rows_of(daily.read_fact(spark, layout, "transaction_fact").where(day != F.lit(RUNS[2])).collect())
    # Same-day scope keeps only customers and models loaded that day.
    built = daily.build_facts_for_date(spark, layout, RUNS[2], "same_day")
    fact = daily.read_fact(spark, layout, "transaction_fact")
    assert fact.where(day == F.lit(RUNS[2])).count() == built["transaction_fact"]
    assert rows_of(fact.where(day != F.lit(RUNS[2])).collect()) == others
    empty = spark.createDataFrame([], fact.schema)
    y, m, d = (f"transaction_{x}" for x in ("year", "month", "day"))
    replace_partition(empty, layout.fact("transaction_fact"), {y: 2024, m: 1, d: 1})
    left = daily.read_fact(spark, layout, "transaction_fact")
    assert left.where(day == "2024-01-01").count() == 0 and left.count() == fact.where(day != "2024-01-01").count()


def test_late_row_below_mark_is_not_loaded(spark, tmp_path):
    rows = [(1, dt.datetime(2024, 1, 1, 9)), (3, dt.datetime(2024, 1, 1, 10)), (2, dt.datetime(2024, 1, 2, 9))]
    src = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    lake = str(tmp_path / "lake")
    incremental_ingest(spark, src, lake, "2024-01-01")
    assert incremental_ingest(spark, src, lake, "2024-01-02") == 0
    assert replay_ingest(src, ["2024-01-01", "2024-01-02"]).count() == 2
    assert replay_ingest(src, ["2024-01-01", "2024-01-02"], catch_late=True).count() == 3


def test_lake_without_key_column_is_an_error(spark, tmp_path):
    lake = str(tmp_path / "lake")
    spark.createDataFrame([(1,)], "other long").write.parquet(lake)
    src = spark.createDataFrame([(5, dt.datetime(2024, 1, 1))], "id long, created_at timestamp_ntz")
    with pytest.raises(ValueError):
        incremental_ingest(spark, src, lake, "2024-01-01")
    assert spark.read.parquet(lake).columns == ["other"]


@pytest.mark.parametrize("bad", ["2024-02-31", "2024-13-01", "yesterday", "2024/01/01"])
def test_invalid_run_date_is_rejected(spark, sources, tmp_path, bad):
    with pytest.raises(ValueError):
        daily.run_daily_batch(spark, sources, daily.Layout(str(tmp_path)), bad)


def test_month_written_with_or_without_zero_reads_as_one_partition(spark, tmp_path):
    root = tmp_path / "lake"
    spark.createDataFrame([(1,)], "id long").write.parquet(str(root / "year=2024/month=02/day=01"))
    spark.createDataFrame([(2,)], "id long").write.parquet(str(root / "year=2024/month=2/day=1"))
    from carlot.sources.lake import scan_partitioned
    df = scan_partitioned(spark, str(root), "id long, year int, month int, day int")
    assert sorted(r[0] for r in df.where("month = 2 AND day = 1").select("id").collect()) == [1, 2]


def test_repeated_backfill_clears_dates_without_rows(spark, sources, tmp_path):
    layout = daily.Layout(str(tmp_path))
    daily.backfill(spark, sources, layout, RUNS[:3])
    tables = lambda at: [rows_of(read(spark, at, name).collect()) for name in daily.FACTS for read in (daily.read_fact, daily.read_rejects)]
    # Same-day scope keeps only customers and models loaded that day, so later dates lose facts.
    daily.backfill(spark, sources, layout, RUNS[:3], "same_day")
    fresh = daily.Layout(str(tmp_path / "fresh"))
    daily.backfill(spark, sources, fresh, RUNS[:3], "same_day")
    assert tables(layout) == tables(fresh)
    stored = daily.read_fact(spark, layout, "transaction_fact")
    columns = [f"transaction_{part}" for part in ("year", "month", "day")]
    daily._replace_table(spark.createDataFrame([], stored.schema), stored, layout.fact("transaction_fact"), columns)
    assert daily.read_fact(spark, layout, "transaction_fact").count() == 0


def test_empty_day_scan(spark, tmp_path):
    from carlot.schemas import lake_schema
    from carlot.sources.lake import scan_day
    assert scan_day(spark, str(tmp_path / "missing"), "2024-06-30", lake_schema("reviews")).count() == 0


@pytest.mark.parametrize("query,sql", [
    (daily.daily_batch_end_to_end, daily.DAILY_BATCH_END_TO_END_SQL),
    (daily.lake_root_scan, daily.LAKE_ROOT_SCAN_SQL),
    (daily.single_day_scan, daily.SINGLE_DAY_SCAN_SQL),
], ids=["daily_batch_end_to_end", "lake_root_scan", "single_day_scan"])
def test_stored_tables_match_reference_sql(spark, query, sql):
    folder = data_dir("odd")
    assert_same_rows(query(spark, folder), sql, folder)


def test_mark_from_newest_partition_equals_full_scan(spark, sources, tmp_path):
    lake_path = daily.Layout(str(tmp_path)).lake("dealer_transactions")
    for d in RUNS[:3]:
        incremental_ingest(spark, sources["dealer_transactions"], lake_path, d)
    lake = spark.read.parquet(lake_path)
    assert newest_mark(spark, lake_path, RUNS[3]) == high_water_mark(lake) == last_load(spark, lake_path)["mark"]
    # An emptied date does not hide the mark of the one before.
    replace_partition(lake.limit(0), lake_path, {"year": 2024, "month": 1, "day": 4})
    assert next(partition_dates(spark, lake_path)) == (2024, 1, 4)
    assert newest_mark(spark, lake_path, RUNS[4]) == high_water_mark(lake)


def test_newest_date_comes_from_folder_names(spark, tmp_path):
    assert list(partition_dates(spark, str(tmp_path / "missing"))) == []
    for folder in ("year=2023/month=12/day=31", "year=2024/month=02/day=9", "year=2024/month=2/day=10", "year=2024/month=1/day=30", "_loads"):
        (tmp_path / folder).mkdir(parents=True)
        (tmp_path / folder / "part-0.parquet").write_text("not a data file: reading it would fail")
    assert list(partition_dates(spark, str(tmp_path))) == [(2024, 2, 10), (2024, 2, 9), (2024, 1, 30), (2023, 12, 31)]


def test_second_load_on_a_date_obeys_the_mark(spark, tmp_path):
    # Made-up rows: id 5 commits late, after ids 1 and 10 were loaded that day.
    rows = [(1, dt.datetime(2024, 1, 1, 9)), (10, dt.datetime(2024, 1, 1, 10)), (5, dt.datetime(2024, 1, 1, 11)),
            (12, dt.datetime(2024, 1, 1, 13)), (14, dt.datetime(2024, 1, 1, 14))]
    src = spark.createDataFrame(rows, "id long, created_at timestamp_ntz")
    lake = str(tmp_path / "lake")
    assert incremental_ingest(spark, src.where("id IN (1, 10)"), lake, "2024-01-01") == 2
    # The second load stopped after publishing only id 14; running it again completes it.
    src.where("id = 14").write.mode("append").parquet(f"{lake}/year=2024/month=1/day=1")
    assert incremental_ingest(spark, src, lake, "2024-01-01") == 1
    assert incremental_ingest(spark, src, lake, "2024-01-01") == 0
    assert sorted(r.id for r in spark.read.parquet(lake).collect()) == [1, 10, 12, 14]


def test_command_line_runs(spark, tmp_path, capsys):
    from carlot.__main__ import main
    sources, warehouse = ["--sources", data_dir("sf0.001")], ["--warehouse", str(tmp_path), "--run-date", "2024-01-01"]
    assert main(["daily", *sources, *warehouse]) == 0
    layout = daily.Layout(str(tmp_path))
    assert daily.read_lake(spark, layout, "customers").count() > 0
    assert main(["facts", *warehouse]) == main(["repair", *sources, *warehouse]) == main(["pages", *warehouse]) == 0
    assert '"gained": {}' in capsys.readouterr().out
    assert spark.read.parquet(layout.pages).where("section = 'count'").first()["value"] == daily.read_fact(spark, layout, "transaction_fact").count()


def test_sparse_runs_after_stops_equal_replay(spark, sources, tmp_path):
    runs = ["2024-01-01", "2024-01-31", "2024-03-01", "2024-04-15", "2024-06-30"]
    lake = str(tmp_path / "lake")
    for d in runs:
        incremental_ingest(spark, sources["dealer_transactions"], lake, d)
    got = spark.read.parquet(lake)
    want = replay_ingest(sources["dealer_transactions"], runs)
    _same(want, got.select(*want.columns))
