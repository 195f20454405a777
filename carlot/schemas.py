"""Declared schemas of the dealership's source, lake and fact tables.

Sources are read with these schemas rather than inferred ones, so a drifted
extract fails loudly instead of silently changing column types downstream.
"""

from __future__ import annotations

from pyspark.sql import types as T

MONEY = T.DecimalType(12, 2)

SOURCE_SCHEMAS: dict[str, T.StructType] = {
    "customers": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "car_models": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("model_name", T.StringType()),
        T.StructField("description", T.StringType()),
        T.StructField("price", MONEY),
        T.StructField("specifications", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "suppliers": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("supplier_name", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("contact_person", T.StringType()),
        T.StructField("phone_number", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "dealer_transactions": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("amount", MONEY),
        T.StructField("payment_method", T.StringType()),
        T.StructField("transaction_type", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "reviews": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("customer_id", T.LongType()),
        T.StructField("model_id", T.LongType()),
        T.StructField("rating", T.IntegerType()),
        T.StructField("comment", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "service_history": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("model_id", T.LongType()),
        T.StructField("service_date", T.DateType()),
        T.StructField("description", T.StringType()),
        T.StructField("cost", MONEY),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
    "employees": T.StructType([
        T.StructField("id", T.LongType(), False),
        T.StructField("employee_name", T.StringType()),
        T.StructField("position", T.StringType()),
        T.StructField("hire_date", T.DateType()),
        T.StructField("contact_number", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("address", T.StringType()),
        T.StructField("created_at", T.TimestampNTZType(), False),
    ]),
}

# The seven tables in the order a daily batch ingests them.
SOURCE_TABLES = tuple(SOURCE_SCHEMAS)

TRANSACTION_FACT_COLUMNS = (
    "customer_id", "customer_name", "model_id", "model_name", "transaction_id",
    "amount", "payment_method", "transaction_year", "transaction_month", "transaction_day",
)
REVIEW_FACT_COLUMNS = (
    "customer_id", "customer_name", "model_id", "model_name", "review_id",
    "rating", "comment", "review_year", "review_month", "review_day",
)

TRANSACTION_FACT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("transaction_id", T.LongType()),
    T.StructField("amount", MONEY),
    T.StructField("payment_method", T.StringType()),
    T.StructField("transaction_year", T.IntegerType()),
    T.StructField("transaction_month", T.IntegerType()),
    T.StructField("transaction_day", T.IntegerType()),
])
REVIEW_FACT_SCHEMA = T.StructType([
    T.StructField("customer_id", T.LongType()),
    T.StructField("customer_name", T.StringType()),
    T.StructField("model_id", T.LongType()),
    T.StructField("model_name", T.StringType()),
    T.StructField("review_id", T.LongType()),
    T.StructField("rating", T.IntegerType()),
    T.StructField("comment", T.StringType()),
    T.StructField("review_year", T.IntegerType()),
    T.StructField("review_month", T.IntegerType()),
    T.StructField("review_day", T.IntegerType()),
])

LAKE_PARTITION_COLUMNS = ("year", "month", "day")


def lake_schema(table: str) -> T.StructType:
    """Schema of a lake table: the source columns plus integer year, month, day."""
    fields = list(SOURCE_SCHEMAS[table].fields)
    fields += [T.StructField(c, T.IntegerType()) for c in LAKE_PARTITION_COLUMNS]
    return T.StructType(fields)
