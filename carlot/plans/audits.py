"""Data-quality audits of the sources and of the ingest itself."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.dates import date_range
from carlot.functions.text import WHITESPACE_CLASS, normalized_email, phone_digits, strip_whitespace
from carlot.operators.components import min_label_components
from carlot.operators.ingest import load_plans, loads_by_run, missed_rows, replay_ingest
from carlot.plans.warehouse import SPAN_END, SPAN_START, Warehouse, lake_sql
from carlot.schemas import SOURCE_TABLES
from carlot.sources.tables import read_source
from carlot.workspace import materialize

PAYMENT_METHODS = ("Cash", "Credit Card", "Debit Card")
TRANSACTION_TYPES = ("purchase", "service")
AMOUNT_MIN, AMOUNT_MAX = 100, 1000

# The two weeks without runs in the catch-up scenario.
PAUSE_START, PAUSE_END = "2024-04-01", "2024-04-14"


# ---------------------------------------------------------------- operators

def repeated_keys(df: DataFrame, key: str = "id") -> DataFrame:
    """Keys delivered more than once, with the number of copies."""
    return df.groupBy(key).agg(F.count(F.lit(1)).alias("copies")).where("copies > 1")


def transaction_checks(transactions: DataFrame, customers: DataFrame, car_models: DataFrame) -> DataFrame:
    """Distinct transactions with ``reason``: the first failed value rule, null when all pass."""
    tx = transactions.distinct()
    known_customers = customers.select(F.col("id").alias("_cid"), F.lit(True).alias("_c_ok")).distinct()
    known_models = car_models.select(F.col("id").alias("_mid"), F.lit(True).alias("_m_ok")).distinct()
    checked = (tx.join(known_customers, tx["customer_id"] == known_customers["_cid"], "left")
               .join(known_models, tx["model_id"] == known_models["_mid"], "left"))
    reason = (F.when(F.col("_c_ok").isNull(), "customer_missing")
              .when(F.col("_m_ok").isNull(), "model_missing")
              .when(F.col("amount").isNull(), "amount_missing")
              .when((F.col("amount") < AMOUNT_MIN) | (F.col("amount") > AMOUNT_MAX), "amount_range")
              .when(~F.coalesce(F.col("payment_method").isin(*PAYMENT_METHODS), F.lit(False)), "payment_method")
              .when(~F.coalesce(F.col("transaction_type").isin(*TRANSACTION_TYPES), F.lit(False)),
                    "transaction_type"))
    return checked.select(*tx.columns, reason.alias("reason"))


def write_checked(checked: DataFrame, passed_path: str, quarantine_path: str, mode: str = "errorifexists") -> None:
    """Write passing rows and quarantined rows (with their reason) to separate folders.

    ``checked`` is persisted for the two writes, so the checks run once.
    """
    checked = checked.persist()
    try:
        checked.where(F.col("reason").isNull()).drop("reason").write.mode(mode).parquet(passed_path)
        checked.where(F.col("reason").isNotNull()).write.mode(mode).parquet(quarantine_path)
    finally:
        checked.unpersist()


def repeated_submissions(reviews: DataFrame) -> DataFrame:
    """Reviews whose content repeats an earlier one, pointing to the smallest id of the group.

    The content (customer, model, rating and exact comment, nulls equal to
    each other) is reduced to a SHA-256 digest of its JSON form, so grouping
    and the join back shuffle ids and 32-byte digests instead of long comment
    texts; a hot group of copies is a single partially aggregated key.
    """
    content = F.to_json(F.struct("customer_id", "model_id", "rating", "comment"))
    rows = reviews.where(F.col("customer_id").isNotNull()).select(
        "id", F.sha2(content, 256).alias("digest"))
    groups = rows.groupBy("digest").agg(F.min("id").alias("kept_id"), F.count(F.lit(1)).alias("size")) \
        .where("size > 1").select("digest", "kept_id")
    return rows.join(groups, "digest").where(F.col("id") != F.col("kept_id")).select(
        F.col("id").alias("review_id"), "kept_id")


def identity_clusters(customers: DataFrame) -> DataFrame:
    """Customers linked by a shared normalised email or phone number, grouped transitively."""
    emails = customers.select("id", F.concat(F.lit("e:"), normalized_email(F.col("email"))).alias("key"))
    phones = customers.select("id", F.concat(F.lit("p:"), phone_digits(F.col("phone_number"))).alias("key"))
    keys = emails.unionByName(phones).where(F.col("key").isNotNull())
    return min_label_components(customers.select("id"), keys)


def name_duplicates(df: DataFrame, name_col: str, key: str = "id") -> DataFrame:
    """Groups of two or more rows whose names match ignoring case and edge white space."""
    name_key = F.lower(strip_whitespace(F.col(name_col)))
    return (df.where(F.col(name_col).isNotNull()).groupBy(name_key.alias("name_key"))
            .agg(F.count(F.lit(1)).alias("n"), F.min(key).alias("first_id")).where("n >= 2"))


# ---------------------------------------------------------------- queries

def source_duplicate_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Transaction ids that the at-least-once extract delivered more than once."""
    return repeated_keys(read_source(spark, source_root, "dealer_transactions"))


def validate_dealer_transactions(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions failing a value rule, with the first rule they fail."""
    checked = transaction_checks(read_source(spark, source_root, "dealer_transactions"),
                                 read_source(spark, source_root, "customers"),
                                 read_source(spark, source_root, "car_models"))
    return checked.where(F.col("reason").isNotNull()).select("id", "reason")


def duplicate_review_submissions(spark: SparkSession, source_root: str) -> DataFrame:
    """Reviews submitted more than once, each copy pointing to the kept review."""
    return repeated_submissions(read_source(spark, source_root, "reviews"))


def customer_identity_clusters(spark: SparkSession, source_root: str) -> DataFrame:
    """Cluster id (smallest member id) of every customer."""
    return identity_clusters(read_source(spark, source_root, "customers"))


def supplier_name_duplicates(spark: SparkSession, source_root: str) -> DataFrame:
    """Suppliers recorded more than once under names differing only in case or edge spaces."""
    return name_duplicates(read_source(spark, source_root, "suppliers"), "supplier_name")


def model_name_catalog(spark: SparkSession, source_root: str) -> DataFrame:
    """Each catalogue model name with its number of ids and price range."""
    models = read_source(spark, source_root, "car_models")
    return models.groupBy("model_name").agg(F.count(F.lit(1)).alias("n_models"),
                                            F.min("price").alias("min_price"), F.max("price").alias("max_price"))


def service_cost_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Service volume and cost per model name."""
    service = read_source(spark, source_root, "service_history")
    models = read_source(spark, source_root, "car_models").select(
        F.col("id").alias("model_id"), "model_name")
    return service.join(models, "model_id").groupBy("model_name").agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("total_cost"), F.avg("cost").alias("avg_cost"))


def monthly_service_cost(spark: SparkSession, source_root: str) -> DataFrame:
    """Service records and cost per calendar month of the service date."""
    service = read_source(spark, source_root, "service_history")
    return service.groupBy(F.year("service_date").alias("year"), F.month("service_date").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.sum("cost").alias("total_cost"))


def headcount_by_position(spark: SparkSession, source_root: str) -> DataFrame:
    """Staff per position with the earliest and latest hire dates."""
    staff = read_source(spark, source_root, "employees")
    return staff.groupBy("position").agg(F.count(F.lit(1)).alias("n"), F.min("hire_date").alias("first_hire"),
                                         F.max("hire_date").alias("last_hire"))


def ingest_missed_late_rows(spark: SparkSession, source_root: str) -> DataFrame:
    """Source rows of all seven tables that the insert-only ingest never loads."""
    runs = date_range(SPAN_START, SPAN_END)
    sources = {t: read_source(spark, source_root, t) for t in SOURCE_TABLES}
    plans = materialize(load_plans(sources, runs))
    out = None
    for table in SOURCE_TABLES:
        plan = plans.where(F.col("table") == table)
        part = missed_rows(sources[table], runs, plan=plan).select(
            F.lit(table).alias("table_name"), "id", "created_at", "mark")
        out = part if out is None else out.unionByName(part)
    return out


def high_water_marks_by_day(spark: SparkSession, source_root: str) -> DataFrame:
    """Per table and run date with loads: rows loaded and the mark after the run."""
    wh = Warehouse(spark, source_root)
    wh.prepare(*SOURCE_TABLES)
    out = None
    for table in SOURCE_TABLES:
        part = loads_by_run(wh.lake(table)).select(F.lit(table).alias("table_name"), "load_date",
                                                     "rows_loaded", "mark")
        out = part if out is None else out.unionByName(part)
    return out


def catch_up_runs() -> list:
    """Every day of the span except the two weeks the job did not run."""
    paused = set(date_range(PAUSE_START, PAUSE_END))
    return [d for d in date_range(SPAN_START, SPAN_END) if d not in paused]


def ingest_catch_up_after_stop(spark: SparkSession, source_root: str) -> DataFrame:
    """Transactions lake after a two-week stop: the resumed run loads everything new since."""
    lake = replay_ingest(read_source(spark, source_root, "dealer_transactions"), catch_up_runs())
    return lake.select("id", F.make_date("year", "month", "day").alias("load_date"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

_STRIP = f"regexp_replace(%s, '^{WHITESPACE_CLASS}+|{WHITESPACE_CLASS}+$', '', 'g')"

SOURCE_DUPLICATE_ROWS_SQL = "SELECT id, count(*) AS copies FROM dealer_transactions GROUP BY id HAVING count(*) > 1"
VALIDATE_DEALER_TRANSACTIONS_SQL = """
SELECT id, CASE
  WHEN customer_id IS NULL OR NOT EXISTS (SELECT 1 FROM customers c WHERE c.id = t.customer_id) THEN 'customer_missing'
  WHEN model_id IS NULL OR NOT EXISTS (SELECT 1 FROM car_models m WHERE m.id = t.model_id) THEN 'model_missing'
  WHEN amount IS NULL THEN 'amount_missing'
  WHEN amount < 100 OR amount > 1000 THEN 'amount_range'
  WHEN payment_method IS NULL OR payment_method NOT IN ('Cash', 'Credit Card', 'Debit Card') THEN 'payment_method'
  WHEN transaction_type IS NULL OR transaction_type NOT IN ('purchase', 'service') THEN 'transaction_type'
END AS reason
FROM (SELECT DISTINCT * FROM dealer_transactions) t
WHERE reason IS NOT NULL"""
DUPLICATE_REVIEW_SUBMISSIONS_SQL = """
WITH g AS (SELECT customer_id, model_id, rating, comment, min(id) AS kept_id FROM reviews
           WHERE customer_id IS NOT NULL GROUP BY ALL)
SELECT r.id AS review_id, g.kept_id FROM reviews r JOIN g
  ON r.customer_id = g.customer_id AND r.model_id IS NOT DISTINCT FROM g.model_id
 AND r.rating IS NOT DISTINCT FROM g.rating AND r.comment IS NOT DISTINCT FROM g.comment
WHERE r.id <> g.kept_id"""
CUSTOMER_IDENTITY_CLUSTERS_SQL = f"""
WITH RECURSIVE keys AS (
  SELECT id, 'e:' || lower({_STRIP % 'email'}) AS k FROM customers
   WHERE email IS NOT NULL AND lower({_STRIP % 'email'}) <> ''
  UNION ALL
  SELECT id, 'p:' || regexp_replace(phone_number, '[^0-9]', '', 'g') FROM customers
   WHERE length(regexp_replace(phone_number, '[^0-9]', '', 'g')) >= 7),
edges AS (SELECT a.id AS src, b.id AS dst FROM keys a JOIN keys b USING (k)),
reach(src, dst) AS (SELECT id, id FROM customers UNION SELECT r.src, e.dst FROM reach r JOIN edges e ON r.dst = e.src)
SELECT src AS id, min(dst) AS cluster_id FROM reach GROUP BY src"""
SUPPLIER_NAME_DUPLICATES_SQL = f"""
SELECT lower({_STRIP % 'supplier_name'}) AS name_key, count(*) AS n, min(id) AS first_id
FROM suppliers WHERE supplier_name IS NOT NULL GROUP BY 1 HAVING count(*) >= 2"""
MODEL_NAME_CATALOG_SQL = """
SELECT model_name, count(*) AS n_models, min(price) AS min_price, max(price) AS max_price
FROM car_models GROUP BY model_name"""
SERVICE_COST_BY_MODEL_SQL = """
SELECT m.model_name, count(*) AS n, CAST(sum(s.cost) AS DECIMAL(22,2)) AS total_cost,
       CAST(avg(s.cost) AS DECIMAL(16,6)) AS avg_cost
FROM service_history s JOIN car_models m ON s.model_id = m.id GROUP BY m.model_name"""
MONTHLY_SERVICE_COST_SQL = """
SELECT CAST(year(service_date) AS INT) AS year, CAST(month(service_date) AS INT) AS month, count(*) AS n,
       CAST(sum(cost) AS DECIMAL(22,2)) AS total_cost FROM service_history GROUP BY 1, 2"""
HEADCOUNT_BY_POSITION_SQL = """
SELECT position, count(*) AS n, min(hire_date) AS first_hire, max(hire_date) AS last_hire
FROM employees GROUP BY position"""


def _missed_sql(table: str) -> str:
    return f"""
SELECT DISTINCT '{table}' AS table_name, s.id, s.created_at, d.before_max AS mark
FROM {table} s JOIN (
  SELECT day, max(day_max) OVER (ORDER BY day ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS before_max
  FROM (SELECT CAST(created_at AS DATE) AS day, max(id) AS day_max FROM {table} GROUP BY 1)) d
  ON CAST(s.created_at AS DATE) = d.day
WHERE d.day > DATE '{SPAN_START}' AND d.day <= DATE '{SPAN_END}' AND s.id <= d.before_max"""


def _marks_sql(table: str) -> str:
    return f"""
SELECT '{table}' AS table_name, load_date, rows_loaded,
       max(run_max) OVER (ORDER BY load_date ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS mark
FROM (SELECT load_date, count(*) AS rows_loaded, max(id) AS run_max FROM {lake_sql(table)} GROUP BY load_date)"""


INGEST_MISSED_LATE_ROWS_SQL = " UNION ALL ".join(_missed_sql(t) for t in SOURCE_TABLES)
HIGH_WATER_MARKS_BY_DAY_SQL = " UNION ALL ".join(_marks_sql(t) for t in SOURCE_TABLES)
INGEST_CATCH_UP_AFTER_STOP_SQL = f"""
WITH runs AS (SELECT CAST(r AS DATE) AS run FROM generate_series(DATE '{SPAN_START}', DATE '{SPAN_END}',
              INTERVAL 1 DAY) g(r) WHERE CAST(r AS DATE) NOT BETWEEN DATE '{PAUSE_START}' AND DATE '{PAUSE_END}'),
src AS (SELECT DISTINCT id, created_at FROM dealer_transactions),
firstrun AS (SELECT s.id, s.created_at, (SELECT min(run) FROM runs WHERE run >= CAST(s.created_at AS DATE)) AS run
             FROM src s),
prevrun AS (SELECT f.*, (SELECT max(run) FROM runs WHERE run < f.run) AS prev FROM firstrun f WHERE run IS NOT NULL)
SELECT p.id, p.run AS load_date FROM prevrun p
WHERE p.prev IS NULL OR p.id > (SELECT max(id) FROM src WHERE CAST(created_at AS DATE) <= p.prev)"""
