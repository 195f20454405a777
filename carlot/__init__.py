"""carlot: daily sales and review analytics for a car dealership, as Spark jobs.

Sources are copied by an insert-only daily ingest into date-partitioned
Parquet lakes, joined into transaction and review facts, and summarised into
report tables. Everything is a DataFrame plan; callers decide what to collect.
"""

__version__ = "0.1.0"
