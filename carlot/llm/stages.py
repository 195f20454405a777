"""Corpus preparation steps over a table of documents, each built on one operator.

Every step takes ``(spark, docs, root)`` with the columns of ``documents`` and
the folder that holds ``labels`` and ``benchmark``. Filtering steps return the
same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import contamination, mixing, near_duplicates, repeated_passages, toxicity
from carlot.llm.contamination import text_key
from carlot.llm.queries import read_table

# From this similarity up, documents count as copies of each other.
COPY_PERCENT = 80


def drop_toxic(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    model = toxicity.train_toxicity(docs, read_table(spark, root, "labels"))
    return toxicity.score_toxicity(docs, model).where("predicted = 0").select("document.*")


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """One document of each near-duplicate group, that with the smallest id; repeated rows of it count once.

    Documents without words are copies of nothing, so each of them stays.
    """
    groups = near_duplicates.group_near_duplicates(docs, COPY_PERCENT).where("kept").select("doc_id", "text_key").distinct()
    packed = docs.select(F.struct(*docs.columns).alias("document"), docs["doc_id"].alias("id"), text_key(docs["text"]).alias("text_key"))
    chosen = packed.join(groups, F.equal_null(packed["id"], groups["doc_id"]) & (packed["text_key"] == groups["text_key"]), "left_semi")
    return chosen.dropDuplicates(["id", "text_key"]).select("document.*")


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without the passages that others repeat; those without any keep their text as it is."""
    cut = repeated_passages.cut_repeated(docs)
    text = F.when(F.col("n_removed") > 0, F.col("kept_words")).otherwise(F.col("document.text"))
    changed = F.col("document").withField("text", text)
    if "n_chars" in docs.columns:
        changed = changed.withField("n_chars", F.when(F.col("n_removed") > 0, F.length("kept_words")).otherwise(
            F.col("document.n_chars")).cast(docs.schema["n_chars"].dataType))
    # A document that was nothing but repeated passages has nothing left to keep.
    return cut.where("n_removed = 0 OR n_removed < n_words").select(changed.alias("document")).select("document.*")


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Documents without a benchmark passage."""
    index = contamination.build_index(docs, read_table(spark, root, "benchmark"))
    return contamination.mark_contamination(docs, index, proximity=False).where("n_hit = 0").select("document.*")


def mix_to_weights(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Which documents the mix takes, how often, and how many words that gives."""
    return mixing.mix_sources(docs).where("copies > 0")
