"""Toxicity scores from boosted trees over dense text features, calibrated by isotonic regression.

The features are densities: words of two lexicons (strong and weak signs of
toxicity, mined from labelled texts), lexicon words close to a second-person
pronoun, capitals, punctuation, symbols and words that mix letters with
digits or signs. Everything is fitted on a bounded sample of labelled
documents; every document is scored over its whole text.

Null and empty texts have all densities at zero and get the score of such a
text. Without labels of both kinds every score is 0.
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
from pyspark.ml.functions import vector_to_array
from pyspark.ml.regression import IsotonicRegression, IsotonicRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StructField, StructType

from carlot.llm.samples import labelled_documents
from carlot.llm.words import covered, pieces, split_words, sum_by, word_codes

TRAINING_DOCUMENTS = 20000
LEXICON_WORDS = 500
MIN_LEXICON_DOCUMENTS = 3
NEAR_WORDS = 3
THRESHOLD = 0.3
SECOND_PERSON = ["you", "your", "yours", "yourself", "u", "ur", "du", "dich", "dir", "dein", "deine", "ihr", "euch",
                 "tu", "te", "toi", "ton", "ta", "tes", "vous", "votre", "vos", "tú", "ti", "usted", "ustedes", "vos"]
LOOKALIKES = {"0": "o", "1": "i", "3": "e", "4": "a", "5": "s", "7": "t", "@": "a", "$": "s"}
FEATURES = ["log_words", "strong", "weak", "any_strong", "near_you", "capitals", "exclaims", "punctuation", "symbols",
            "obfuscated", "word_chars"]


def plain_words(distinct: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """Words lower-cased without outer signs and with look-alike characters read as letters; which were disguised."""
    inner = pc.replace_substring_regex(pc.utf8_lower(distinct), r"^[^\p{L}\p{N}@$]+|[^\p{L}\p{N}]+$", "")
    disguised = pc.match_substring_regex(inner, r"\p{L}[0-9@$*]+\p{L}")
    plain = inner
    for sign, letter in LOOKALIKES.items():
        plain = pc.if_else(disguised, pc.replace_substring(plain, sign, letter), plain)
    return plain, disguised.to_numpy(zero_copy_only=False)


def mine_lexicons(sample: DataFrame, size: int = LEXICON_WORDS) -> tuple[list[str], list[str]]:
    """Words that mark toxic texts: strongly (most texts with them are toxic) and weakly (clearly more than usual)."""

    def text_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            offsets, words = split_words(piece["text"])
            codes, distinct = word_codes(words)
            plain, _ = plain_words(distinct)
            text = np.repeat(np.arange(piece.num_rows), np.diff(offsets))
            found = pa.table({"text": text, "word": plain.take(pa.array(codes))}).group_by(["text", "word"]).aggregate([])
            labels = piece["label"].take(found["text"])
            counts = pa.table({"word": found["word"], "toxic": labels}).group_by("word").aggregate(
                [("toxic", "sum"), ("toxic", "count")])
            yield from counts.select(["word", "toxic_sum", "toxic_count"]).rename_columns(
                ["word", "toxic", "texts"]).to_batches()

    rate = sample.agg(F.avg("label")).first()[0] or 0.0
    counts = (sample.mapInArrow(text_words, "word string, toxic double, texts long")
              .groupBy("word").agg(F.sum("toxic").alias("toxic"), F.sum("texts").alias("texts"))
              .where((F.col("toxic") >= MIN_LEXICON_DOCUMENTS) & (F.length("word") > 1)))
    share, texts = F.col("toxic") / F.col("texts"), F.col("texts")
    surplus = (share - rate) * F.sqrt(texts) / F.lit(max(rate * (1 - rate), 1e-9) ** 0.5)
    marked = (counts.withColumn("surplus", surplus).where("surplus > 4")
              .orderBy(F.desc("surplus"), "word").limit(size).select("word", share.alias("share")).collect())
    return ([x.word for x in marked if x.share >= 0.6], [x.word for x in marked if x.share < 0.6])


def text_features(documents: DataFrame, lexicons: tuple[list[str], list[str]]) -> DataFrame:
    """Every row as the struct ``document``, with the dense features of its text."""
    text_of = lambda batch: pc.struct_field(batch["document"], "text")
    strong_words, weak_words, you = pa.array(lexicons[0], pa.string()), pa.array(lexicons[1], pa.string()), pa.array(SECOND_PERSON)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_of):
            texts = pc.fill_null(text_of(piece), "")
            offsets, words = split_words(texts)
            codes, distinct = word_codes(words)
            plain, disguised = plain_words(distinct)
            within = lambda lexicon: pc.is_in(plain, value_set=lexicon).to_numpy(zero_copy_only=False)[codes]
            strong, weak = within(strong_words), within(weak_words)
            near = np.clip(np.flatnonzero(within(you)) - NEAR_WORDS, 0, None)
            near = covered(near, np.minimum(2 * NEAR_WORDS + 1, len(codes) - near), len(codes))
            n, chars = np.diff(offsets), pc.utf8_length(texts).to_numpy(zero_copy_only=False)
            count = lambda pattern: pc.count_substring_regex(texts, pattern).to_numpy(zero_copy_only=False)
            per_word, per_char = np.maximum(n, 1), np.maximum(chars, 1)
            values = [np.log1p(n), sum_by(strong, offsets) / per_word, sum_by(weak, offsets) / per_word,
                      sum_by(strong, offsets) > 0, sum_by((strong | weak) & near, offsets) / per_word,
                      count(r"\p{Lu}") / per_char, count("!") / per_word, count("[.,;:?]") / per_word,
                      count("[#*$%&|<>@]") / per_word, sum_by(disguised[codes], offsets) / per_word, chars / per_word]
            yield pa.RecordBatch.from_arrays(
                [piece["document"], *(pa.array(np.asarray(v, np.float64)) for v in values)], ["document", *FEATURES])

    packed = documents.select(F.struct(*documents.columns).alias("document"))
    return packed.mapInArrow(describe, StructType(packed.schema.fields + [StructField(x, DoubleType()) for x in FEATURES]))


@dataclass
class ToxicityModel:
    """Lexicons, trees and the calibration of their raw probability."""

    lexicons: tuple[list[str], list[str]]
    trees: PipelineModel
    calibration: IsotonicRegressionModel


def _raw_score(trees: PipelineModel, features: DataFrame) -> DataFrame:
    return trees.transform(features).withColumn("raw", vector_to_array("probability")[1])


def train_toxicity(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> ToxicityModel | None:
    """Fit lexicons and trees on three quarters of at most ``limit`` labelled documents, the calibration on the rest."""
    sample = labelled_documents(documents, labels, "toxic", limit).where("label IN (0, 1)")
    part = F.pmod(F.xxhash64("doc_id", F.lit("part")), F.lit(4))
    fitting = sample.where(part > 0)
    if fitting.agg(F.count_distinct("label")).first()[0] < 2:
        return None
    lexicons = mine_lexicons(fitting)
    features = (text_features(sample.withColumn("part", part), lexicons)
                .select("document.label", "document.part", *FEATURES).coalesce(4).persist())
    try:
        assemble = VectorAssembler(inputCols=FEATURES, outputCol="features")
        boost = GBTClassifier(labelCol="label", maxIter=20, maxDepth=4, stepSize=0.2, minInstancesPerNode=10, seed=7)
        trees = Pipeline(stages=[assemble, boost]).fit(features.where("part > 0"))
        held_back = _raw_score(trees, features.where("part = 0"))
        if held_back.isEmpty():
            held_back = _raw_score(trees, features)
        calibration = IsotonicRegression(featuresCol="raw", labelCol="label", predictionCol="score").fit(held_back)
        return ToxicityModel(lexicons, trees, calibration)
    finally:
        features.unpersist()


def score_toxicity(documents: DataFrame, model: ToxicityModel | None) -> DataFrame:
    """``document`` (the whole row), ``score`` and ``predicted`` for every document."""
    if model is None:
        return documents.select(F.struct(*documents.columns).alias("document"), F.lit(0.0).alias("score"), F.lit(0).alias("predicted"))
    raw = _raw_score(model.trees, text_features(documents, model.lexicons))
    score = F.greatest(F.lit(0.0), F.least(F.lit(1.0), F.col("score")))
    return model.calibration.transform(raw).select("document", score.alias("score"),
                                                   (score >= THRESHOLD).cast("int").alias("predicted"))
