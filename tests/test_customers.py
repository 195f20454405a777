"""Customer scores, verified reviews and column profiles: reference SQL and small rows made up for the tests."""

import datetime as dt
import random

import pytest

from carlot.operators.asof import with_latest
from carlot.operators.scores import even_scores
from carlot.plans import customers, profiles
from conftest import assert_same_rows, data_dir

CASES = [
    (customers.customer_rfm_scores, customers.CUSTOMER_RFM_SCORES_SQL),
    (customers.verified_reviews, customers.VERIFIED_REVIEWS_SQL),
    (profiles.source_column_profile, profiles.SOURCE_COLUMN_PROFILE_SQL),
]


@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
@pytest.mark.parametrize("query,sql", CASES, ids=[q.__name__ for q, _ in CASES])
def test_matches_reference_sql(spark, scale, query, sql):
    folder = data_dir(scale)
    assert_same_rows(query(spark, folder), sql, folder)


@pytest.mark.parametrize("n", [0, 1, 4, 5, 203])
def test_scores_count_the_rows_that_are_worse(spark, n):
    draw = random.Random(n)
    values = [(k, draw.choice([None, 7, draw.randrange(50)])) for k in range(n)]
    rows = spark.createDataFrame(values, "id int, x int")
    worse = lambda x: sum((y is None and x is not None) or (None not in (x, y) and y < x) for _, y in values)
    got = rows.select("id", even_scores(rows, ["x"])["x"].alias("score")).collect()
    assert {r.id: r.score for r in got} == {k: 1 + 5 * worse(x) // n for k, x in values}


def test_latest_event_up_to_a_day(spark):
    draw = random.Random(3)
    key = lambda: draw.choice(["a", "a", "a", "b", None])
    day = lambda: dt.date(2024, 1, draw.randrange(1, 25))
    rows = [(k, key(), day()) for k in range(60)]
    events = [(100 + k, key(), day()) for k in range(25)]
    found = with_latest(spark.createDataFrame(rows, "id int, k string, day date"), spark.createDataFrame(events, "event int, k string, day date"),
                        ["k"], "day", "event")
    best = lambda k, day: max(((d, e) for e, other, d in events if k is not None and other == k and d <= day), default=(None, None))
    assert {(r.id, r.matched_day, r.event) for r in found.collect()} == {(i, *best(k, d)) for i, k, d in rows}
