"""Denormalised daily fact tables: lake facts with customer and model names attached.

Every load date ``D`` of the fact lake is joined to the customers and car
models loaded on or before ``D`` (``scope="cumulative"``) or only to those
loaded on ``D`` itself (``scope="same_day"``, which drops returning customers). Lake
keys are unique, so both joins are many-to-one equi-joins on the id with a
load-date condition; Spark picks broadcast or sort-merge by the dimension's
measured size, and adaptive execution splits a skewed key such as the
walk-in customer.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.functions.dates import parts_to_date, split_date

SCOPES = ("cumulative", "same_day")


@dataclass(frozen=True)
class FactSpec:
    """How one fact table is shaped from its lake rows."""

    key_alias: str          # name of the fact's own id column
    measures: tuple         # lake columns copied unchanged after the key
    prefix: str             # prefix of the three date-part columns

    @property
    def columns(self) -> tuple:
        return ("customer_id", "customer_name", "model_id", "model_name", self.key_alias,
                *self.measures, f"{self.prefix}year", f"{self.prefix}month", f"{self.prefix}day")

    @property
    def partition_columns(self) -> tuple:
        return (f"{self.prefix}year", f"{self.prefix}month", f"{self.prefix}day")


TRANSACTION_FACT = FactSpec("transaction_id", ("amount", "payment_method"), "transaction_")
REVIEW_FACT = FactSpec("review_id", ("rating", "comment"), "review_")


def _with_load_date(lake: DataFrame) -> DataFrame:
    return lake.withColumn("load_date", parts_to_date())


def _dimension(lake: DataFrame, fk: str, name_col: str) -> DataFrame:
    return _with_load_date(lake).select(
        F.col("id").alias(f"{fk}_key"), F.col(name_col), F.col("load_date").alias(f"{fk}_date"))


def _match(facts: DataFrame, dim: DataFrame, fk: str, scope: str) -> Column:
    same_key = facts[fk] == dim[f"{fk}_key"]
    if scope == "same_day":
        return same_key & (facts["load_date"] == dim[f"{fk}_date"])
    if scope == "cumulative":
        return same_key & (dim[f"{fk}_date"] <= facts["load_date"])
    raise ValueError(f"scope must be one of {SCOPES}, not {scope!r}")


def _joined(facts_lake, customers_lake, models_lake, scope, how):
    facts = _with_load_date(facts_lake)
    customers = _dimension(customers_lake, "customer_id", "customer_name")
    models = _dimension(models_lake, "model_id", "model_name")
    joined = facts.join(customers, _match(facts, customers, "customer_id", scope), how)
    return joined.join(models, _match(joined, models, "model_id", scope), how)


def _project(joined: DataFrame, spec: FactSpec) -> DataFrame:
    return joined.select(
        "customer_id", "customer_name", "model_id", "model_name",
        F.col("id").alias(spec.key_alias), *spec.measures,
        *[c.alias(n) for n, c in split_date(F.col("load_date"), spec.prefix).items()])


def build_fact(facts_lake: DataFrame, customers_lake: DataFrame, models_lake: DataFrame,
               spec: FactSpec, scope: str = "cumulative") -> DataFrame:
    """Fact rows for every load date in ``facts_lake``; null or unmatched keys drop the row."""
    return _project(_joined(facts_lake, customers_lake, models_lake, scope, "inner"), spec)


def transaction_fact(transactions_lake, customers_lake, models_lake, scope="cumulative"):
    """The transaction fact over every load date of the transactions lake."""
    return build_fact(transactions_lake, customers_lake, models_lake, TRANSACTION_FACT, scope)


def review_fact(reviews_lake, customers_lake, models_lake, scope="cumulative"):
    """The review fact over every load date of the reviews lake."""
    return build_fact(reviews_lake, customers_lake, models_lake, REVIEW_FACT, scope)


def _reason() -> Column:
    return (F.when(F.col("customer_id").isNull(), "null_customer")
            .when(F.col("customer_id_key").isNull(), "unknown_customer")
            .when(F.col("model_id").isNull(), "null_model")
            .when(F.col("model_id_key").isNull(), "unknown_model"))


def match_facts(facts_lake: DataFrame, customers_lake: DataFrame, models_lake: DataFrame,
                scope: str = "cumulative") -> DataFrame:
    """Every fact lake row with its names, ``load_date`` and ``reject_reason`` (null when the fact keeps it)."""
    joined = _joined(facts_lake, customers_lake, models_lake, scope, "left")
    return joined.select(*facts_lake.columns, "customer_name", "model_name", "load_date", _reason().alias("reject_reason"))


def classify_facts(facts_lake, customers_lake, models_lake, spec: FactSpec,
                   scope: str = "cumulative") -> DataFrame:
    """Every lake fact row with its fact columns and ``reject_reason`` (null when kept).

    Built on left joins, so the fact and its rejects come from one plan and
    together hold each loaded row exactly once.
    """
    matched = match_facts(facts_lake, customers_lake, models_lake, scope)
    return matched.select(
        "customer_id", "customer_name", "model_id", "model_name",
        F.col("id").alias(spec.key_alias), *spec.measures,
        *[c.alias(n) for n, c in split_date(F.col("load_date"), spec.prefix).items()],
        "load_date", "reject_reason")


def fact_rejects(facts_lake, customers_lake, models_lake, spec: FactSpec,
                 scope: str = "cumulative") -> DataFrame:
    """Loaded fact rows that the fact drops: the row's id, its load date and the first reason."""
    classified = classify_facts(facts_lake, customers_lake, models_lake, spec, scope)
    return classified.where(F.col("reject_reason").isNotNull()).select(
        spec.key_alias, "load_date", F.col("reject_reason").alias("reason"))


def same_day_rejects(facts_lake, customers_lake, models_lake, spec: FactSpec) -> DataFrame:
    """Loaded rows that the same-day fact drops, with the first reason and the reason under cumulative scope.

    Beside null and unknown keys, the same-day fact drops customers and models
    that an earlier date had loaded. ``cumulative_reason`` is null where the
    cumulative fact keeps the row.
    """
    joined = _joined(facts_lake, customers_lake, models_lake, "cumulative", "left")
    reason = (F.when(F.col("customer_id").isNull(), "null_customer").when(F.col("customer_id_key").isNull(), "unknown_customer")
              .when(F.col("customer_id_date") < F.col("load_date"), "returning_customer")
              .when(F.col("model_id").isNull(), "null_model").when(F.col("model_id_key").isNull(), "unknown_model")
              .when(F.col("model_id_date") < F.col("load_date"), "older_model"))
    return joined.select(F.col("id").alias(spec.key_alias), "load_date", reason.alias("reason"),
                         _reason().alias("cumulative_reason")).where("reason IS NOT NULL")
