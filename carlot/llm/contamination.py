"""Benchmark passages inside a training corpus, found through a positional inverted index.

Each benchmark item is cut into windows of consecutive words. The corpus is
indexed by the rarest terms of the windows only: one posting per occurrence,
with its position. Lists of a window's rarest terms are intersected after
subtracting each term's offset in the window, which leaves the places where
the whole window may start; those are compared word for word with the text.
The same postings answer proximity questions: where the two rarest known terms
of a window stand near each other, the text is checked for most of the window's
words within a short run, in any order and with others between them.

Everything is DataFrame expressions. Equal texts share their postings, so
copies are searched once. Words are runs of ASCII letters, digits and
non-ASCII characters, with A-Z lower-cased; null and empty texts have none.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from carlot.llm.joins import broadcast_within
from carlot.workspace import materialize

WINDOW_WORDS = 10
RAREST_TERMS = 3
# A further term must not be much more frequent than the rarest, or its list costs more than it rules out.
MAX_TERM_RATIO = 4
# A run of so many words that holds this share of a window's different words is a proximity match.
NEAR_WORDS = 20
NEAR_SHARE = 0.8
# All ASCII but letters and digits, one by one: the regex engine looks single characters up in one table.
SEPARATORS = "[" + "".join(f"\\x{c:02X}" for c in range(128) if not chr(c).isalnum()) + "]+"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


def lower_ascii(text: Column) -> Column:
    """A-Z lower-cased, other characters unchanged; pure ASCII takes the fast built-in."""
    return F.when(F.length(text) == F.octet_length(text), F.lower(text)).otherwise(F.translate(text, UPPER, LOWER))


def words_of(text: Column) -> Column:
    """Words of a text in their own case; none for null.

    Lower-casing single words later is much cheaper than whole texts, where one accent rules out the fast built-in.
    """
    return F.array_remove(F.split(F.coalesce(text, F.lit("")), SEPARATORS), "")


def text_key(text: Column) -> Column:
    """128 bits that stand for a text."""
    return F.struct(F.xxhash64(F.lit(1), text).alias("a"), F.xxhash64(F.lit(2), text).alias("b"))


@dataclass
class PhraseIndex:
    """Distinct benchmark windows, their rarest terms, and the corpus postings of those terms.

    A term of a window has its ``offset``; ``n_terms`` of them are
    ``in_phrase``, and ``near`` is 1 and 2 for the two that proximity asks for, else 0.
    """

    windows: DataFrame
    terms: DataFrame
    postings: DataFrame


def build_index(documents: DataFrame, benchmark: DataFrame) -> PhraseIndex:
    """Index the corpus by the rarest terms of every benchmark window."""
    words = F.col("words")
    last = F.greatest(F.size(words) - WINDOW_WORDS, F.lit(0))
    windows = materialize(
        benchmark.select(F.col("item_id").cast("string").alias("item_id"),
                         F.transform(words_of(F.col("text")), lower_ascii).alias("words"))
        .where(F.size(words) > 0)
        .select("item_id", F.explode(F.transform(F.sequence(F.lit(0), last), lambda k: F.slice(words, k + 1, WINDOW_WORDS)))
                .alias("phrase"))
        .groupBy("phrase").agg(F.collect_set("item_id").alias("items"))
        .withColumn("window_id", F.xxhash64("phrase")))
    places = windows.select("window_id", F.posexplode("phrase").alias("offset", "term"))
    vocabulary = materialize(places.select("term").distinct())

    corpus = documents.select(words_of(F.col("text")).alias("words"), text_key(F.col("text")).alias("text_key"))
    counts = (corpus.select(F.explode("words").alias("term")).withColumn("term", lower_ascii(F.col("term")))
              .join(broadcast_within(vocabulary), "term")
              .groupBy("term").agg(F.count("*").alias("n")))
    # Of each window, the terms with the fewest occurrences. One that never occurs rules the phrase out, while proximity passes over it.
    by_n, none = F.col("by_n"), F.array().cast("array<struct<n: bigint, term: string, offset: int>>")
    known = F.filter(by_n, lambda x: x["n"] > 0)
    phrase = F.when(by_n[0]["n"] > 0, F.filter(F.slice(by_n, 1, RAREST_TERMS), lambda x: x["n"] <= MAX_TERM_RATIO * by_n[0]["n"])).otherwise(none)
    pair = F.when(F.size(known) >= F.greatest(F.lit(2), NEAR_SHARE * F.size(by_n)), F.slice(known, 1, 2)).otherwise(none)
    ranked = (places.groupBy("window_id", "term").agg(F.min("offset").alias("offset"))
              .join(counts, "term", "left").groupBy("window_id")
              .agg(F.sort_array(F.collect_list(F.struct(F.coalesce("n", F.lit(0)).alias("n"), "term", "offset"))).alias("by_n"))
              .select("window_id", phrase.alias("phrase"), pair.alias("pair")))
    terms = materialize(ranked.select("window_id", "phrase", "pair", F.explode(F.array_union("phrase", "pair")).alias("x"))
                        .select("window_id", F.size("phrase").alias("n_terms"), "x.term", "x.offset",
                                F.array_contains("phrase", F.col("x")).alias("in_phrase"), F.array_position("pair", F.col("x")).alias("near")))
    postings = materialize(corpus.select("text_key", F.posexplode("words").alias("position", "term"))
                           .withColumn("term", lower_ascii(F.col("term")))
                           .join(broadcast_within(terms.select("term").distinct()), "term")
                           .select("term", "text_key", "position").distinct())
    return PhraseIndex(windows, terms, postings)


def phrase_candidates(index: PhraseIndex) -> DataFrame:
    """``text_key, window_id, start``: where all rarest terms of a window stand at their offsets."""
    return (index.postings.join(index.terms.where("in_phrase"), "term")
            .groupBy("text_key", "window_id", (F.col("position") - F.col("offset")).alias("start"))
            .agg(F.count("*").alias("met"), F.first("n_terms").alias("n_terms"))
            .where("met = n_terms AND start >= 0").select("text_key", "window_id", "start"))


def proximity_candidates(index: PhraseIndex) -> DataFrame:
    """``text_key, window_id, start``: stretches of twice ``NEAR_WORDS`` words with both rare terms of a window.

    The stretches overlap by half, so any run of ``NEAR_WORDS`` words lies in one.
    """
    halves = lambda k: F.collect_set(F.when(F.col("near") == k, F.floor(F.col("position") / NEAR_WORDS).cast("int"))).alias(f"of_{k}")
    begins = lambda k: F.array_union(f"of_{k}", F.transform(f"of_{k}", lambda half: half - 1))
    return (index.postings.join(index.terms.where("near > 0"), "term").groupBy("text_key", "window_id").agg(halves(1), halves(2))
            .select("text_key", "window_id", F.explode(F.array_intersect(begins(1), begins(2))).alias("half")).where("half >= 0")
            .select("text_key", "window_id", (F.col("half") * NEAR_WORDS).alias("start")))


def _stands_near(words: Column, candidate: Column) -> Column:
    """Whether a run of ``NEAR_WORDS`` words in the candidate's stretch holds both rare terms and enough of the window's words."""
    stretch = F.transform(F.slice(words, candidate["start"] + 1, 2 * NEAR_WORDS), lower_ascii)
    enough = lambda run: F.size(F.array_intersect(run, candidate["phrase"])) >= NEAR_SHARE * F.size(F.array_distinct(candidate["phrase"]))
    return enough(stretch) & F.exists(F.sequence(F.lit(1), F.lit(NEAR_WORDS + 1)), lambda k: (
        (F.size(F.array_intersect(F.slice(stretch, k, NEAR_WORDS), candidate["rare"])) == 2) & enough(F.slice(stretch, k, NEAR_WORDS))))


def mark_contamination(documents: DataFrame, index: PhraseIndex, proximity: bool = True) -> DataFrame:
    """``document`` (the whole row), ``n_words``, ``n_hit`` (words inside a benchmark window), the ``items`` found and ``near_items``.

    ``near_items`` are the items found and those with a window of which most words stand near each other;
    without ``proximity`` only the former are searched.
    """
    places = phrase_candidates(index).withColumn("by_words", F.lit(False))
    if proximity:
        places = places.unionByName(proximity_candidates(index).withColumn("by_words", F.lit(True)))
    pairs = index.terms.where("near > 0").groupBy("window_id").agg(F.collect_list("term").alias("pair"))
    candidates = materialize(places.join(index.windows.join(pairs, "window_id", "left"), "window_id")
                             .withColumn("rare", F.when(F.col("by_words"), F.col("pair"))).groupBy("text_key")
                             .agg(F.collect_list(F.struct("start", "phrase", "items", "rare")).alias("candidates")))
    words = F.col("words")
    found = F.coalesce("candidates", F.array().cast(candidates.schema["candidates"].dataType))
    exact = F.filter(found, lambda c: c["rare"].isNull() & (
        F.transform(F.slice(words, c["start"] + 1, F.size(c["phrase"])), lower_ascii) == c["phrase"]))
    near = F.filter(found, lambda c: c["rare"].isNotNull() & _stands_near(words, c))
    hit = F.array_distinct(F.flatten(F.transform("matches", lambda c: F.sequence(
        c["start"], c["start"] + F.size(c["phrase"]) - 1))))
    items = lambda matches: F.array_sort(F.array_distinct(F.flatten(F.transform(matches, lambda c: c["items"]))))
    packed = documents.select(F.struct(*documents.columns).alias("document"), text_key(documents["text"]).alias("text_key"))
    small = broadcast_within(candidates, F.size("candidates") * WINDOW_WORDS)
    return (packed.join(small, "text_key", "left")
            .select("document", words_of(F.col("document.text")).alias("words"), "candidates")
            .select("document", F.size("words").cast("long").alias("n_words"), exact.alias("matches"), near.alias("near"))
            .select("document", "n_words", F.size(hit).cast("long").alias("n_hit"), items("matches").alias("items"),
                    items(F.concat("matches", "near")).alias("near_items")))
