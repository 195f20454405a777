"""Version histories under changes, deletions, repeated and refused runs, on rows made up for the test."""

import datetime as dt

import pytest

from carlot.operators.versions import read_versions, record_versions

SCHEMA = "id long, name string, city string"
STATES = {
    "2024-01-01": [(1, "Ann", None), (2, "Bo", "Hue"), (3, "Cy", "Hue")],
    "2024-01-05": [(1, "Ann", None), (2, "Bo", None), (4, None, None)],
    "2024-01-09": [(1, "Ann", "Hue"), (2, "Bo", "Hue"), (3, "Cy", "Hue"), (4, None, None)],
    "2024-01-10": [],
}


def versions_on(rows, day):
    return sorted(((r.id, r.name, r.city) for r in rows if r.valid_from <= day and (r.valid_to is None or day < r.valid_to)), key=str)


def test_versions_of_a_date_are_its_state(spark, tmp_path):
    path = str(tmp_path / "history")
    for day, state in STATES.items():
        state = spark.createDataFrame(state, SCHEMA)
        record_versions(state, path, day)
        once = sorted(read_versions(spark, path, SCHEMA).collect(), key=str)
        record_versions(state, path, day)
        assert sorted(read_versions(spark, path, SCHEMA).collect(), key=str) == once
    for day, state in STATES.items():
        assert versions_on(once, dt.date.fromisoformat(day)) == sorted(state, key=str)
    assert len(once) == 8  # 1 and 2 change, 3 returns, 4 stays the same while it exists
    with pytest.raises(ValueError):
        record_versions(spark.createDataFrame([], SCHEMA), path, "2024-01-09")


def test_a_run_that_stopped_is_completed(spark, tmp_path):
    path = str(tmp_path / "history")
    first, second, *_ = STATES.items()
    record_versions(spark.createDataFrame(first[1], SCHEMA), path, first[0])
    # A stopped run may have published some of its rows.
    record_versions(spark.createDataFrame(second[1][:2] + first[1][2:], SCHEMA), path, second[0])
    record_versions(spark.createDataFrame(second[1], SCHEMA), path, second[0])
    assert versions_on(read_versions(spark, path, SCHEMA).collect(), dt.date(2024, 1, 5)) == sorted(second[1], key=str)
