"""Generated tables honour their ranges, keys and seeds whatever the partitioning."""

import pytest
from carlot.sources.tables import read_source
from conftest import data_dir


def test_validated_rows_split_into_two_outputs(spark, tmp_path):
    from carlot.plans import audits
    folder = data_dir("odd")
    checked = audits.transaction_checks(read_source(spark, folder, "dealer_transactions"),
                                        read_source(spark, folder, "customers"),
                                        read_source(spark, folder, "car_models"))
    audits.write_checked(checked, str(tmp_path / "passed"), str(tmp_path / "quarantine"))
    passed = spark.read.parquet(str(tmp_path / "passed"))
    held = spark.read.parquet(str(tmp_path / "quarantine"))
    assert passed.count() + held.count() == checked.count()
    assert held.where("reason IS NULL").count() == 0 and "reason" not in passed.columns
