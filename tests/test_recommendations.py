"""Offers against a plain Python version that scores the whole catalogue, and against offering everyone the same names."""

import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from carlot.functions.dates import parts_to_date
from carlot.operators import offers
from carlot.operators.offers import learn_brand_weight, rank_offers
from carlot.plans import recommendations
from carlot.plans.warehouse import Warehouse
from conftest import data_dir

WEIGHTS = (0.0, 0.1, 5.0)


def plain_offers(rows, weight, k=5):
    names = {n: len({c for c, other in rows if other == n}) for _, n in rows}
    brand = lambda name: name.split(" ")[0].lower()
    brands = Counter()
    for name, buyers in names.items():
        brands[brand(name)] += buyers
    own, has = Counter((c, brand(n)) for c, n in rows), defaultdict(set)
    for c, n in rows:
        has[c].add(n)
    for c in has:
        score = {n: b * (1 + weight * (sum(names.values()) * own[c, brand(n)] / brands[brand(n)])) for n, b in names.items() if n not in has[c]}
        for rank, name in enumerate(sorted(score, key=lambda n: (-score[n], n))[:k], 1):
            yield weight, c, rank, name


@pytest.mark.parametrize("n", [0, 1, 30, 400])
def test_offers_match_plain_python(spark, n):
    draw = random.Random(n)
    # Purchases made up for the test; customer 1 buys much of everything.
    catalogue = [f"{brand} {model}" for brand in ("Aa", "aa", "Bb", "Cé", "D") for model in "uvwxyz"]
    rows = [(draw.choice([1, draw.randrange(40)]), draw.choice(catalogue[:draw.choice([4, 12, 30])])) for _ in range(n)]
    got = rank_offers(spark.createDataFrame(rows, "customer_id long, model_name string"), WEIGHTS).collect()
    assert sorted(map(tuple, got)) == sorted(offer for w in WEIGHTS for offer in plain_offers(rows, w))


def test_weight_follows_loyal_customers(spark):
    # Made-up customers who stay with one brand although another sells more.
    frame = lambda rows: spark.createDataFrame(rows, "customer_id long, model_name string")
    earlier = [(c, f"Rare {c % 9}") for c in range(30)] + [(c, f"Big {c % 7}") for c in range(100, 300)]
    loyal = [(c, f"Rare {(c + 1) % 9}") for c in range(30)]
    assert learn_brand_weight(frame(earlier), frame(loyal)) > 0
    assert learn_brand_weight(frame(earlier), frame([])) == 0


@pytest.mark.parametrize("scale", ["sf0.01", "odd"])
def test_june_purchases_confirm_the_offers(spark, scale):
    folder = data_dir(scale)
    offers = recommendations.customer_model_recommendations(spark, folder)
    fact = Warehouse(spark, folder).transaction_fact().where("model_name IS NOT NULL")
    learned = parts_to_date("transaction_") < F.lit(recommendations.LEARN_BEFORE)
    known = {(r.customer_id, r.model_name) for r in fact.where(learned).collect()}
    later = {(r.customer_id, r.model_name) for r in fact.where(~learned).collect()}
    got = [tuple(r) for r in offers.collect()]
    names = {n for _, n in known}
    bought = Counter(c for c, _ in known)
    assert Counter(c for c, _, _ in got) == Counter({c: min(5, len(names) - n) for c, n in bought.items() if n < len(names)})
    assert len({(c, n) for c, _, n in got}) == len(got) and not {(c, n) for c, _, n in got} & known
    same = list(plain_offers(list(known), 0.0)) if scale == "odd" else [tuple(r) for r in rank_offers(fact.where(learned), (0.0,)).collect()]
    popular = sum((c, n) in later for _, c, _, n in same)
    assert sum((c, n) in later for c, _, n in got) >= 0.9 * popular


def test_customers_are_dealt_out_once(spark, capsys, monkeypatch):
    monkeypatch.setattr(offers, "BOUGHT_PER_TASK", 10)
    # Made-up purchases. Their places and weighted offers are many times more rows and must not be moved again.
    bought = spark.createDataFrame([(c, f"Aa {c % 7}") for c in range(50)], "customer_id long, model_name string")
    rank_offers(bought, WEIGHTS).explain()
    assert capsys.readouterr().out.count("hashpartitioning(customer_id") == 1
