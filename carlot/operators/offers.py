"""Which model names to offer customers next, from what they and everyone else bought."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.functions.text import brand_of
from carlot.workspace import store

# How much a customer's own purchases of a brand count beside the general demand for a name; zero leaves only demand.
BRAND_WEIGHTS = (0.0, 0.01, 0.03, 0.1, 0.3, 1.0)

# A task ranks some tens of rows for each name bought.
BOUGHT_PER_TASK = 50_000


def rank_offers(bought: DataFrame, weights: tuple[float, ...], k: int = 5) -> DataFrame:
    """The ``k`` best names that each customer has not bought yet, for each weight: ``weight, customer_id, rank, model_name``.

    ``bought`` has one row per purchase with ``customer_id`` and a non-null
    ``model_name``. A name's score is its number of buyers, times one plus the
    weight times the customer's purchases of its brand over the brand's share of
    all buyers. Equal scores go by name. Customers with fewer names left get all
    of them, and those with none left get no row.

    A customer is not compared with the whole catalogue. Within a brand the
    order of names is the same for everyone, and a brand's own purchases only
    ever raise it, so the best ``k`` are among the first names of each brand
    bought and the first names overall: as many as were bought, and ``k`` more.

    The names bought are dealt out by customer once. Places, names and ranks are
    then worked out where they lie, since there are many times more of them.
    """
    pairs = store(bought.groupBy("customer_id", "model_name").agg(F.count(F.lit(1)).alias("n"))
                  .withColumn("brand", F.lower(brand_of(F.col("model_name")))), "bought")
    order = [F.col("buyers").desc(), F.col("model_name")]
    # One row per name of the catalogue.
    names = store(pairs.groupBy("brand", "model_name").agg(F.count(F.lit(1)).alias("buyers")).select(
        "*", F.sum("buyers").over(Window.partitionBy("brand")).alias("brand_buyers"),
        F.row_number().over(Window.partitionBy("brand").orderBy(*order)).alias("brand_place"),
        F.row_number().over(Window.orderBy(*order)).alias("place"),
        F.sum("buyers").over(Window.partitionBy()).alias("all_buyers")), "names")
    listed = names.select(F.explode(F.array(
        F.struct(F.lit(True).alias("of_brand"), "brand", F.col("brand_place").alias("at")),
        F.struct(F.lit(False).alias("of_brand"), F.lit("").alias("brand"), F.col("place").alias("at")))).alias("list"),
        F.col("model_name").alias("name"), "buyers", (F.col("all_buyers") / F.col("brand_buyers")).alias("rarity")).select("list.*", "name", "buyers", "rarity")

    # The i-th name bought, of a brand and overall, stands for the i-th place of that list, and the last one for k more.
    customer, brand = Window.partitionBy("customer_id"), Window.partitionBy("customer_id", "brand")
    counted = pairs.repartition(1 + pairs.count() // BOUGHT_PER_TASK, "customer_id").select(
        "customer_id", "model_name", "brand", F.sum("n").over(brand).alias("own"),
        F.row_number().over(brand.orderBy("model_name")).alias("brand_i"), F.count(F.lit(1)).over(brand).cast("int").alias("brand_names"),
        F.row_number().over(customer.orderBy("brand", "model_name")).alias("i"), F.count(F.lit(1)).over(customer).cast("int").alias("names"))

    def places(of_brand: bool, brand: Column, i: str, n: str, own: Column) -> Column:
        upto = F.col(i) + F.when(F.col(i) == F.col(n), k).otherwise(0)
        return F.transform(F.sequence(i, upto), lambda at: F.struct(
            F.lit(of_brand).alias("of_brand"), brand.alias("brand"), at.alias("at"), own.alias("own"), F.lit(None).cast("string").alias("has")))

    # A name bought has no place in the lists, so it is joined to nothing.
    has = F.array(F.struct(F.lit(True).alias("of_brand"), F.col("brand"), (-F.col("i")).alias("at"), F.lit(0).cast("long").alias("own"),
                           F.col("model_name").alias("has")))
    looked_up = counted.select("customer_id", F.explode(F.concat(
        has, places(True, F.col("brand"), "brand_i", "brand_names", F.col("own")),
        places(False, F.lit(""), "i", "names", F.lit(0).cast("long")))).alias("p")).select("customer_id", "p.*")
    left = (looked_up.join(listed, ["of_brand", "brand", "at"], "left")
            .select("customer_id", F.coalesce("has", "name").alias("model_name"), "buyers", (F.col("own") * F.col("rarity")).alias("pull"), "has")
            .where("model_name IS NOT NULL").groupBy("customer_id", "model_name")
            .agg(F.max("buyers").alias("buyers"), F.max("pull").alias("pull"), F.max("has").alias("has")).where("has IS NULL"))
    scored = left.withColumn("weight", F.explode(F.array(*map(F.lit, weights)))).withColumn(
        "score", F.col("buyers") * (1 + F.col("weight") * F.col("pull")))
    best = Window.partitionBy("customer_id", "weight").orderBy(F.col("score").desc(), F.col("model_name"))
    return scored.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("weight", "customer_id", "rank", "model_name")


def hits(offers: DataFrame, later: DataFrame) -> DataFrame:
    """How many offers of each weight the customer took up in ``later``: ``weight, hits``; weights without any are missing."""
    taken = later.select("customer_id", "model_name").distinct()
    return offers.join(taken, ["customer_id", "model_name"], "left_semi").groupBy("weight").agg(F.count(F.lit(1)).alias("hits"))


def learn_brand_weight(earlier: DataFrame, later: DataFrame, weights: tuple[float, ...] = BRAND_WEIGHTS) -> float:
    """The weight whose offers, made from ``earlier`` purchases, were taken up most often in ``later`` ones; the smallest of equals."""
    found = {row["weight"]: row["hits"] for row in hits(rank_offers(earlier, weights), later).collect()}
    return max(sorted(weights), key=lambda weight: found.get(weight, 0))
