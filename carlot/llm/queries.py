"""The operators applied to whole tables in a folder of Parquet files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.llm import (contamination, divergence, fingerprints, hard_negatives, katz, language_id, line_quality, mixing,
                        near_duplicates, repeated_passages, toxicity, url_filter, warc)
from carlot.llm.samples import id_remainder
from carlot.llm.url_filter import UrlRule
from carlot.workspace import new_work_dir

URL_RULES = [UrlRule("com", "/", "allow"), UrlRule("example.com", "/en/", "block"), UrlRule("www.example.com", "/en/", "allow"),
             UrlRule("net", "/es/", "block"), UrlRule("net", "/fr/", "block")]


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """One Parquet table of the folder."""
    return spark.read.parquet(f"{root}/{name}.parquet")


def line_quality_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """Counts, base rules and the line labeller's verdict for every document."""
    documents = read_table(spark, root, "documents")
    field = line_quality.train_line_field(documents, read_table(spark, root, "labels"))
    return line_quality.judge_documents(documents, field)


def language_predictions(spark: SparkSession, root: str) -> DataFrame:
    """The language of every document; a quarter of the ids is held out from training."""
    documents = read_table(spark, root, "documents")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    dictionaries = language_id.train_dictionaries(documents.where(~held_out))
    return language_id.identify_language(documents, dictionaries).select(
        "doc_id", held_out.alias("held_out"), "lang_pred", "score", "accepted")


def toxicity_scores(spark: SparkSession, root: str) -> DataFrame:
    """A toxicity score for every document; a quarter of the ids is held out from training."""
    documents, labels = read_table(spark, root, "documents"), read_table(spark, root, "labels")
    held_out = F.coalesce(id_remainder("doc_id", 4) == 2, F.lit(False))
    model = toxicity.train_toxicity(documents, labels.where(~held_out))
    return toxicity.score_toxicity(documents.select("doc_id", held_out.alias("held_out"), "text"), model).select(
        "document.doc_id", "document.held_out", "score", "predicted")


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """Benchmark windows of ten words found in every document, word for word or with most words near each other."""
    documents = read_table(spark, root, "documents")
    index = contamination.build_index(documents, read_table(spark, root, "benchmark"))
    return contamination.mark_contamination(documents.select("doc_id", "text"), index).select(
        "document.doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ","), 256).alias("items_sha256"), (F.col("n_hit") > 0).alias("contaminated"),
        F.size("near_items").cast("long").alias("n_near_items"))


def source_mix(spark: SparkSession, root: str) -> DataFrame:
    """How many words of every document a mix of the sources to their target weights takes."""
    return mixing.mix_sources(read_table(spark, root, "documents")).select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies")


def url_verdicts(spark: SparkSession, root: str) -> DataFrame:
    """A verdict for every page's URL; URLs that a rule decides are the labels for the others."""
    pages = url_filter.split_url(read_table(spark, root, "pages").select("page_id", "url"))
    blocked = url_filter.matching_rule([r for r in URL_RULES])
    blocking = [r.text for r in URL_RULES if r.verdict == "block"]
    labelled = pages.where(blocked.isNotNull()).withColumn("blocked", blocked.isin(blocking).cast("int"))
    return url_filter.judge_urls(pages, URL_RULES, url_filter.train_url_model(labelled)).select(
        "page_id", "host", "path", "rule", "verdict")


def page_archive(spark: SparkSession, root: str) -> DataFrame:
    """Every page written to WARC archives and read back through their index."""
    folder = new_work_dir(spark, "archive")
    records = warc.plan_records(read_table(spark, root, "pages"))
    warc.write_archives(records, f"{folder}/warc").write.parquet(f"{folder}/index")
    index = spark.read.parquet(f"{folder}/index")
    return warc.resolve_revisits(index, warc.read_records(index, f"{folder}/warc"))


def near_duplicate_groups(spark: SparkSession, root: str) -> DataFrame:
    """The near-duplicate group of every document; the smallest id of a group is kept."""
    return near_duplicates.group_near_duplicates(read_table(spark, root, "documents")).select(
        "doc_id", "n_shingles", "component_id", "kept")


def repeated_passage_removal(spark: SparkSession, root: str) -> DataFrame:
    """Every document without the words of passages that occur more than once."""
    cut = repeated_passages.cut_repeated(read_table(spark, root, "documents").select("doc_id", "text"))
    return cut.select("document.doc_id", "n_words", "n_removed", F.sha2("kept_words", 256).alias("kept_sha256"))


def language_model_scores(spark: SparkSession, root: str) -> DataFrame:
    """The language model's score of every document; a fifth of the ids is held out from training."""
    documents = read_table(spark, root, "documents").select("doc_id", "text")
    held_out = F.coalesce(id_remainder("doc_id", 5) == 1, F.lit(False))
    model = katz.train_katz(documents.where(~held_out), new_work_dir(spark, "katz"))
    return katz.score_texts(documents, model).select(
        "doc_id", held_out.alias("held_out"), "n_tokens", "n_known", "train_tokens", "base_score", "score")


def fingerprint_groups(spark: SparkSession, root: str) -> DataFrame:
    """The group of every document among fingerprints that differ in at most four bits."""
    found = fingerprints.group_similar(read_table(spark, root, "documents"))
    return found.select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def hard_negatives_of_anchors(spark: SparkSession, root: str) -> DataFrame:
    """Hard negatives for every hundredth embedding; every seventh row counts under the next label, as noise."""
    label = F.when(F.col("vec_id") % 7 == 0, (F.col("label") + 1) % 10).otherwise(F.col("label"))
    return hard_negatives.mine_hard_negatives(read_table(spark, root, "embeddings"), "vec_id", label, "embedding", F.col("id") % 100 == 0)


def source_divergence(spark: SparkSession, root: str) -> DataFrame:
    """How far each source's terms diverge from the other sources of its language."""
    return divergence.audit_sources(read_table(spark, root, "documents"))
