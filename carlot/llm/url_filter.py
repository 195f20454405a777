"""Allowing or blocking URLs: explicit host and path rules first, boosted trees for the rest.

The trees see only the URL's form: length, path depth, digit ratio, character
entropy, parameter count, host labels and statistics of the host's last
label. They are trained on a bounded sample of labelled URLs.

A null URL, or one without ``://``, has an empty host and path and fits no
rule. Without labels of both kinds the trees' verdict is the only label there
is, or allow.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.ml import Pipeline, PipelineModel
from pyspark.ml.classification import GBTClassifier
from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.contamination import LOWER, UPPER

TRAINING_URLS = 20000
SUFFIX_PRIOR = 20.0
FORM = ["url_chars", "depth", "digits", "entropy", "parameters", "host_labels", "host_chars", "hyphens"]
FEATURES = FORM + ["suffix_share", "suffix_blocked"]


@dataclass(frozen=True)
class UrlRule:
    """A verdict for a host, its subdomains, and the paths that start with ``path``."""

    host: str
    path: str
    verdict: str

    @property
    def text(self) -> str:
        return self.host + self.path


def split_url(urls: DataFrame) -> DataFrame:
    """Adds ``host`` (A-Z lower-cased) and ``path`` to a table with ``url``."""
    url = F.coalesce("url", F.lit(""))
    return urls.withColumns({
        "host": F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER),
        "path": F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1)})


def matching_rule(rules: list[UrlRule]) -> Column:
    """Text of the longest rule that fits ``host`` and ``path``, or null."""
    tests = [F.when(((F.col("host") == r.host) | F.col("host").endswith("." + r.host)) & F.col("path").startswith(r.path),
                    F.lit(r.text)) for r in sorted(rules, key=lambda r: -len(r.text))]
    return F.coalesce(*tests, F.lit(None).cast("string"))


def url_features(urls: DataFrame) -> DataFrame:
    """The table with lexical features of ``url``, ``host`` and ``path``, and the host's last label as ``suffix``."""
    fields = urls.schema.fields

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            urls, hosts = pc.fill_null(batch["url"], ""), batch["host"]
            count = lambda column, pattern: pc.count_substring_regex(column, pattern).to_numpy(zero_copy_only=False)
            sizes = pc.binary_length(urls).to_numpy(zero_copy_only=False).astype(np.int64)
            letters = np.frombuffer(b"".join(x.encode() for x in urls.to_pylist()), np.uint8)
            cells, times = np.unique(np.repeat(np.arange(len(sizes)), sizes) * 256 + letters, return_counts=True)
            shares = times / np.maximum(sizes, 1)[cells // 256]
            entropy = np.bincount(cells // 256, -shares * np.log2(shares), len(sizes))
            values = [sizes, count(batch["path"], "/"), count(urls, "[0-9]") / np.maximum(sizes, 1), entropy,
                      count(urls, "[?&][^=&]*="), count(hosts, r"\.") + 1, pc.utf8_length(hosts).to_numpy(zero_copy_only=False),
                      count(hosts, "-")]
            suffix = pc.extract_regex(hosts, r"(?P<last>[^.]*)$").field("last")
            yield pa.RecordBatch.from_arrays(batch.columns + [pa.array(np.asarray(v, np.float64)) for v in values] + [suffix],
                                             [f.name for f in fields] + FORM + ["suffix"])

    schema = ", ".join([f"`{f.name}` {f.dataType.simpleString()}" for f in fields] + [f"{x} double" for x in FORM] + ["suffix string"])
    return urls.mapInArrow(describe, schema)


@dataclass
class UrlModel:
    """Statistics by suffix and the trees over all features."""

    suffixes: DataFrame
    blocked_rate: float
    trees: PipelineModel


def train_url_model(labelled: DataFrame, limit: int = TRAINING_URLS) -> UrlModel | str:
    """Fit on ``url, host, path, blocked`` (0 or 1), the trees on at most ``limit`` rows chosen by a hash of the URL.

    Suffix statistics cover all labelled rows. With one kind of label only,
    that verdict is returned in place of a model.
    """
    features = url_features(labelled.select("url", "host", "path", F.col("blocked").cast("double").alias("label")))
    total = features.agg(F.count("*").alias("n"), F.avg("label").alias("rate")).first()
    if not total.n or total.rate in (0.0, 1.0):
        return "block" if total.n and total.rate == 1.0 else "allow"
    suffixes = features.groupBy("suffix").agg(
        (F.count("*") / F.lit(total.n)).alias("suffix_share"),
        ((F.sum("label") + SUFFIX_PRIOR * total.rate) / (F.count("*") + SUFFIX_PRIOR)).alias("suffix_blocked"))
    # Both kinds weigh the same, so the verdict does not follow how many URLs the rules happen to block.
    weight = F.when(F.col("label") == 1, 1 / total.rate).otherwise(1 / (1 - total.rate))
    sample = (features.orderBy(F.xxhash64("url"), "url").limit(limit).join(suffixes, "suffix")
              .withColumn("weight", weight).coalesce(4).persist())
    try:
        boost = GBTClassifier(labelCol="label", weightCol="weight", maxIter=15, maxDepth=4, stepSize=0.2, minInstancesPerNode=5, seed=7)
        trees = Pipeline(stages=[VectorAssembler(inputCols=FEATURES, outputCol="features"), boost]).fit(sample)
    finally:
        sample.unpersist()
    return UrlModel(suffixes, total.rate, trees)


def judge_urls(urls: DataFrame, rules: list[UrlRule], model: UrlModel | str) -> DataFrame:
    """The table (with ``host`` and ``path``) plus ``rule`` and ``verdict``: the rule's, or else the model's."""
    by_rule = F.coalesce(*(F.when(F.col("rule") == r.text, F.lit(r.verdict)) for r in rules), F.lit(None).cast("string"))
    ruled = urls.withColumn("rule", matching_rule(rules))
    if isinstance(model, str):
        return ruled.withColumn("verdict", F.coalesce(by_rule, F.lit(model)))
    known = url_features(ruled).join(model.suffixes, "suffix", "left").fillna(
        {"suffix_share": 0.0, "suffix_blocked": model.blocked_rate})
    guess = F.when(F.col("prediction") == 1, "block").otherwise("allow")
    return model.trees.transform(known).select(*ruled.columns, F.coalesce(by_rule, guess).alias("verdict"))
