"""Training corpus pipeline: from raw documents to a mix of sources, one operator a stage.

Each stage takes ``(spark, docs, sf_dir)``, where ``docs`` has the columns of
``documents`` and ``sf_dir`` holds the labels and the benchmark, and returns
what the next stage works on. The last stage returns the mix: which documents
to take and how often.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from carlot.llm import stages
from carlot.workspace import new_work_dir

STAGES = [
    ("toxicity", stages.drop_toxic),
    ("near_duplicates", stages.keep_one_of_each_group),
    ("repeated_passages", stages.cut_repeated_passages),
    ("benchmark_passages", stages.drop_contaminated),
    ("source_mix", stages.mix_to_weights),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The mix of the ``documents`` table, with every stage's result stored and read again."""
    folder = new_work_dir(spark, "corpus")
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for k, (name, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{k}-{name}")
        docs = spark.read.parquet(f"{folder}/{k}-{name}")
    return docs
