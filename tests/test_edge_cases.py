"""Small hand-made inputs for the decisions the jobs take on awkward data."""

import datetime as dt
from decimal import Decimal


from carlot.functions.dates import stamp_load_date
from carlot.operators import facts as fx
from carlot.operators.ingest import incremental_ingest, write_lake
from carlot.operators.ranking import latest_partition_key, latest_snapshot, with_share
from carlot.plans import daily, reviews, sales
from carlot.schemas import SOURCE_SCHEMAS, TRANSACTION_FACT_SCHEMA, REVIEW_FACT_SCHEMA

D1, D2 = dt.date(2024, 1, 1), dt.date(2024, 1, 2)
TS = dt.datetime(2024, 1, 1, 12)


def _lake(spark, table, rows, day):
    """A one-day lake slice of made-up source rows."""
    return stamp_load_date(spark.createDataFrame(rows, SOURCE_SCHEMAS[table]), day)


def _customer(i, name="Ann"):
    return (i, name, None, None, None, TS)


def _model(i, name="Tern"):
    return (i, name, None, Decimal("10000.00"), None, TS)


def _tx(i, customer, model, amount="100.00", method="Cash"):
    return (i, customer, model, None if amount is None else Decimal(amount), method, "purchase", TS)


def test_latest_date_is_the_whole_date(spark):
    df = spark.createDataFrame([(2024, 1, 31), (2024, 2, 1)], "year int, month int, day int")
    assert latest_partition_key(df) == (2024, 2, 1)
    df = spark.createDataFrame([(2023, 12, 31), (2024, 1, 1)], "year int, month int, day int")
    assert latest_partition_key(df) == (2024, 1, 1)


def test_returning_customer_and_future_dimension(spark):
    customers = _lake(spark, "customers", [_customer(1)], D1).unionByName(
        _lake(spark, "customers", [_customer(2)], D2))
    models = _lake(spark, "car_models", [_model(7)], D2)
    txs = _lake(spark, "dealer_transactions", [_tx(10, 1, 7)], D2).unionByName(
        _lake(spark, "dealer_transactions", [_tx(11, 2, 7)], D1))
    cumulative = fx.transaction_fact(txs, customers, models, "cumulative")
    same_day = fx.transaction_fact(txs, customers, models, "same_day")
    assert [r.transaction_id for r in cumulative.collect()] == [10]
    assert same_day.count() == 0


def test_orphans_are_rejected_with_reasons(spark):
    customers = _lake(spark, "customers", [_customer(1)], D1)
    models = _lake(spark, "car_models", [_model(7)], D1)
    txs = _lake(spark, "dealer_transactions",
                [_tx(10, None, 7), _tx(11, 99, 7), _tx(12, 1, None), _tx(13, 1, 98), _tx(14, 1, 7)], D1)
    assert [r.transaction_id for r in fx.transaction_fact(txs, customers, models).collect()] == [14]
    got = {r.transaction_id: r.reason for r in fx.fact_rejects(txs, customers, models, fx.TRANSACTION_FACT).collect()}
    assert got == {10: "null_customer", 11: "unknown_customer", 12: "null_model", 13: "unknown_model"}


def test_quiet_day_and_rebuild(spark, tmp_path):
    layout = daily.Layout(str(tmp_path))
    write_lake(_lake(spark, "customers", [_customer(1)], D1), layout.lake("customers"))
    write_lake(_lake(spark, "car_models", [_model(7)], D1), layout.lake("car_models"))
    write_lake(_lake(spark, "dealer_transactions", [_tx(10, 1, 7)], D1), layout.lake("dealer_transactions"))
    write_lake(_lake(spark, "dealer_transactions", [_tx(11, 1, 7)], D2), layout.lake("dealer_transactions"))
    write_lake(_lake(spark, "reviews", [(5, 1, 7, 4, "ok", TS)], D2), layout.lake("reviews"))
    counts = daily.build_facts_for_date(spark, layout, D1)
    assert counts == {"transaction_fact": 1, "review_fact": 0}
    daily.build_facts_for_date(spark, layout, D2)
    daily.build_facts_for_date(spark, layout, D1)
    fact = daily.read_fact(spark, layout, "transaction_fact")
    assert sorted(r.transaction_id for r in fact.collect()) == [10, 11]
    assert daily.read_fact(spark, layout, "review_fact").count() == 1


def test_two_loads_in_one_day(spark, tmp_path):
    lake = str(tmp_path / "lake")
    early = spark.createDataFrame([(3, TS), (4, TS)], "id long, created_at timestamp_ntz")
    assert incremental_ingest(spark, early, lake, D1) == 2
    later = early.unionByName(spark.createDataFrame([(5, TS)], "id long, created_at timestamp_ntz"))
    assert incremental_ingest(spark, later, lake, D1) == 1
    assert sorted(r.id for r in spark.read.parquet(lake).where("day = 1").collect()) == [3, 4, 5]


def _tx_fact(spark, rows):
    full = [(1, "Ann", i, name, i, None if amt is None else Decimal(amt), method, 2024, 1, 1)
            for i, (name, amt, method) in enumerate(rows)]
    return spark.createDataFrame(full, TRANSACTION_FACT_SCHEMA)


def test_shared_model_name_is_one_group(spark):
    tx = _tx_fact(spark, [("A", "10.00", "Cash"), ("A", "20.00", "Cash")])
    assert [(r.model_name, r.revenue) for r in sales.revenue_by_model(tx).collect()] == [("A", Decimal("30.00"))]


def _rv_fact(spark, rows):
    full = [(1, "Ann", i, name, i, rating, comment, 2024, 1, 1) for i, (name, rating, comment) in enumerate(rows)]
    return spark.createDataFrame(full, REVIEW_FACT_SCHEMA)


def test_best_and_worst_tie_breaks(spark):
    rv = _rv_fact(spark, [("A", 5, "x"), ("A", 5, "x"), ("B", 5, "x"), ("C", 1, "x"), ("C", 1, "x"),
                          ("D", 1, "x"), ("E", 1, "x")])
    stats = reviews.rating_stats(rv)
    assert [r.model_name for r in reviews.best_rated(stats).orderBy("rank").collect()] == list("ABCDE")
    assert [r.model_name for r in reviews.worst_rated(stats).orderBy("rank").collect()] == list("CDEAB")


def test_null_rating_counts_but_does_not_average(spark):
    stats = reviews.rating_stats(_rv_fact(spark, [("A", 4, "x"), ("A", None, "x")])).first()
    assert (stats.avg_rating, stats.n) == (4.0, 2)


def test_tokens_keep_case_punctuation_and_edge_empties(spark):
    # Made-up comments: padded text, an empty comment and a missing one.
    rv = _rv_fact(spark, [("A", 5, " Car  car.\ncar "), ("A", 5, ""), ("A", 5, None)])
    from carlot.functions.text import explode_tokens
    got = dict(reviews.word_counts(explode_tokens(rv)).collect())
    assert got == {"Car": 1, "car.": 1, "car": 1, "": 3}


def test_no_break_space_does_not_split(spark):
    from carlot.functions.text import explode_tokens
    rv = _rv_fact(spark, [("A", 5, "a\u00a0b c\x0bd")])
    assert [r.word for r in explode_tokens(rv).orderBy("pos").collect()] == ["a\u00a0b", "c", "d"]


def test_empty_snapshot(spark):
    tx = latest_snapshot(_tx_fact(spark, []), "transaction_")
    k = sales.kpis(tx).first()
    assert (k.revenue, k.n) == (None, 0)
    assert sales.top_by_revenue(sales.revenue_by_model(tx)).count() == 0
    page = {(r.section, r.value) for r in sales.sales_page(tx).collect()}
    assert page == {("revenue", None), ("count", 0.0)}
    assert reviews.review_page(latest_snapshot(_rv_fact(spark, []), "review_")).count() == 0


def test_zero_revenue_gives_null_shares(spark):
    tx = _tx_fact(spark, [("A", "0.00", "Cash"), ("B", "0.00", "Cash")])
    shares = with_share(sales.revenue_by_model(tx), "revenue").collect()
    assert [r.pct for r in shares] == [None, None]


def test_refunds_can_push_shares_outside_0_100(spark):
    tx = _tx_fact(spark, [("A", "150.00", "Cash"), ("B", "-50.00", "Cash")])
    got = {r.model_name: r.pct for r in with_share(sales.revenue_by_model(tx), "revenue").collect()}
    assert got == {"A": 150.0, "B": -50.0}


def test_cluster_settings_scale_with_input():
    from carlot.settings import cluster_conf
    small, large = cluster_conf(10 * 2**30, 100), cluster_conf(100 * 2**40, 8000)
    assert int(small["spark.sql.shuffle.partitions"]) == 200
    assert int(large["spark.sql.shuffle.partitions"]) == 409600
    assert large["spark.sql.adaptive.skewJoin.enabled"] == "true"


def test_same_day_build_with_a_missing_dimension_day(spark, tmp_path):
    layout = daily.Layout(str(tmp_path))
    write_lake(_lake(spark, "customers", [_customer(1)], D1), layout.lake("customers"))
    write_lake(_lake(spark, "car_models", [_model(7)], D2), layout.lake("car_models"))
    write_lake(_lake(spark, "dealer_transactions", [_tx(10, 1, 7)], D2), layout.lake("dealer_transactions"))
    counts = daily.build_facts_for_date(spark, layout, D2, scope="same_day")
    assert counts == {"transaction_fact": 0, "review_fact": 0}
    rejects = spark.read.parquet(layout.rejects("transaction_fact")).collect()
    assert [(r.transaction_id, r.reason) for r in rejects] == [(10, "unknown_customer")]
