"""Erased customers leave no trace in stored files, and nothing else changes."""

import pathlib

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from carlot.functions.dates import date_range
from carlot.plans import daily, erasure
from carlot.sources.tables import read_source
from conftest import assert_same_rows, data_dir, rows_of

TABLES = ("dealer_transactions", "reviews", "customers", "car_models")


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_matches_reference_sql(spark, scale):
    assert_same_rows(erasure.customer_erasure(spark, data_dir(scale)), erasure.CUSTOMER_ERASURE_SQL, data_dir(scale))


def stored_rows(spark, layout):
    return rows_of(erasure.customer_rows(spark, layout).collect())


def test_erasure_is_complete_repeatable_and_resumable(spark, tmp_path, monkeypatch):
    runs = date_range("2024-06-20", "2024-06-30")
    sources = {t: read_source(spark, data_dir("sf0.001"), t) for t in TABLES}
    layouts = [daily.Layout(str(tmp_path / name)) for name in ("whole", "stopped")]
    for layout in layouts:
        daily.backfill(spark, sources, layout, runs)
    whole, stopped = layouts
    # A made-up request: a customer with transactions, one of another day and one that does not exist.
    buyer = daily.read_fact(spark, whole, "transaction_fact").where("transaction_day = 25 AND customer_id > 1").agg(F.min("customer_id")).first()[0]
    ids = spark.createDataFrame([(buyer,), (buyer,), (-5,), (None,)], "id long")
    files = lambda: {f: f.stat().st_mtime_ns for f in pathlib.Path(whole.root).rglob("*.parquet") if "_erasing" not in str(f)}
    before, rows_before = files(), len(stored_rows(spark, whole))

    erasure.erase_customers(ids, whole)
    after, rows = files(), stored_rows(spark, whole)
    assert len(rows) == rows_before
    untouched = {f for f in before if f in after}
    assert untouched and untouched != set(before)
    for folder in (whole.lake("customers"), *(whole.fact(f) for f in daily.FACTS)):
        for file in pathlib.Path(folder).rglob("*.parquet"):
            held = pq.ParquetFile(file).read().to_pylist()
            assert all(r["customer_name"] is None for r in held if r.get("customer_id", r.get("id")) == buyer), file

    erasure.erase_customers(ids, whole)
    assert files() == after
    daily.build_facts_for_date(spark, whole, "2024-06-25")
    assert stored_rows(spark, whole) == rows

    # Stop after the new rows are prepared and the first date's old files are gone.
    publish = erasure.write_partitions

    def stop(prepared, path, partitions):
        date = prepared.select(*partitions).first().asDict()
        for file in pathlib.Path(path, *(f"{k}={v}" for k, v in date.items())).glob("*.parquet"):
            file.unlink()
        raise KeyboardInterrupt

    monkeypatch.setattr(erasure, "write_partitions", stop)
    with pytest.raises(KeyboardInterrupt):
        erasure.erase_customers(ids, stopped)
    monkeypatch.setattr(erasure, "write_partitions", publish)
    erasure.erase_customers(ids, stopped)
    assert stored_rows(spark, stopped) == rows
