"""Bounded, repeatable samples of labelled documents for fitting small models."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def id_remainder(doc_id: Column | str, modulus: int) -> Column:
    """CRC-32 of the id's text, modulo ``modulus``; null for a null id."""
    return F.crc32(F.col(doc_id).cast("string") if isinstance(doc_id, str) else doc_id.cast("string")) % modulus


def labelled_documents(documents: DataFrame, labels: DataFrame, label: str, limit: int) -> DataFrame:
    """``(doc_id, text, label)`` of at most ``limit`` labelled ids, chosen by a hash of the id.

    The chosen ids are a top-k of a narrow table, so their join to the texts
    broadcasts at most ``limit`` ids. Ids with contradicting labels are left out.
    """
    chosen = (labels.where(F.col("doc_id").isNotNull() & F.col(label).isNotNull())
              .groupBy("doc_id").agg(F.min(label).alias("label"), F.max(label).alias("other"))
              .where("label = other").orderBy(F.xxhash64("doc_id"), "doc_id").limit(limit)
              .select("doc_id", F.col("label").cast("double").alias("label")))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")
