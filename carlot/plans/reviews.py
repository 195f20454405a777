"""Review report of the latest load date: rating mix, best and worst models, word frequencies."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from carlot.functions.text import explode_tokens, tokens
from carlot.operators.facts import REVIEW_FACT
from carlot.operators.ranking import distribution, share, top_k
from carlot.plans.warehouse import REVIEW_FACT_CUMULATIVE_SQL, Warehouse
from carlot.workspace import materialize


def review_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    return Warehouse(spark, source_root).latest_fact("reviews", REVIEW_FACT)


# ---------------------------------------------------------------- operators

def rating_stats(rv: DataFrame, key: str = "model_name") -> DataFrame:
    """Mean of non-null ratings and number of reviews (null ratings included) per group."""
    return rv.groupBy(key).agg(F.avg("rating").alias("avg_rating"), F.count(F.lit(1)).alias("n"))


def best_rated(stats: DataFrame, k: int = 5, key: str = "model_name") -> DataFrame:
    return top_k(stats, [F.col("avg_rating").desc_nulls_last(), F.col("n").desc(),
                         F.col(key).asc_nulls_first()], k)


def worst_rated(stats: DataFrame, k: int = 5, key: str = "model_name") -> DataFrame:
    """Lowest mean first; ties go to the group with more reviews."""
    return top_k(stats, [F.col("avg_rating").asc_nulls_first(), F.col("n").desc(),
                         F.col(key).asc_nulls_first()], k)


def word_counts(token_rows: DataFrame) -> DataFrame:
    """Occurrences of each exact token; partial aggregation absorbs very common words."""
    return token_rows.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def top_words(counts: DataFrame, k: int = 50) -> DataFrame:
    return top_k(counts, [F.col("n").desc(), F.col("word").asc()], k)


def review_page(rv: DataFrame) -> DataFrame:
    """Every figure of the review page as (section, rank, label, value) rows.

    The snapshot is exploded once into tokens, keeping null comments as one
    row; one grouping-sets aggregate then counts reviews per rating and per
    model (on each review's first row only) and tokens per word.
    """
    rows = rv.select("rating", "model_name",
                     F.posexplode_outer(tokens(F.col("comment"))).alias("pos", "word"))
    first = F.col("pos").isNull() | (F.col("pos") == 0)
    agg = rows.groupingSets([["rating"], ["model_name"], ["word"]], "rating", "model_name", "word").agg(
        F.count(F.when(first, 1)).alias("reviews"),
        F.avg(F.when(first, F.col("rating"))).alias("avg_rating"),
        F.count("word").alias("tokens"),
        F.grouping_id().alias("gid"))
    # One row per rating, model name or word: checkpointed so the sections
    # below read this result instead of the snapshot again.
    agg = materialize(agg)
    # Bits of gid, highest first: rating, model_name, word (1 = rolled up).
    per_rating = agg.where("gid = 3").select("rating", F.col("reviews").alias("n"))
    per_model = agg.where("gid = 5").select("model_name", "avg_rating", F.col("reviews").alias("n"))
    per_word = agg.where("gid = 6 AND tokens > 0").select("word", F.col("tokens").alias("n"))
    total = per_rating.select(F.sum("n")).scalar()

    def section(df, name, label, value, ranked=True):
        return df.select(F.lit(name).alias("section"),
                         (F.col("rank") if ranked else F.lit(None)).cast("int").alias("rank"),
                         F.col(label).cast("string").alias("label"), value.cast("double").alias("value"))

    out = section(per_rating, "rating", "rating", share(F.col("n"), total), ranked=False)
    out = out.unionByName(section(best_rated(per_model), "best", "model_name", F.col("avg_rating")))
    out = out.unionByName(section(worst_rated(per_model), "worst", "model_name", F.col("avg_rating")))
    return out.unionByName(section(top_words(per_word), "words", "word", F.col("n")))


# ---------------------------------------------------------------- queries

def latest_review_snapshot(spark: SparkSession, source_root: str) -> DataFrame:
    """Every fact row of the review fact's newest load date."""
    return review_snapshot(spark, source_root)


def rating_distribution(spark: SparkSession, source_root: str) -> DataFrame:
    """Reviews and their percentage per rating on the latest load date."""
    return distribution(review_snapshot(spark, source_root), "rating")


def rating_stats_by_model(spark: SparkSession, source_root: str) -> DataFrame:
    """Mean rating and number of reviews per model name on the latest load date."""
    return rating_stats(review_snapshot(spark, source_root))


def best_rated_models(spark: SparkSession, source_root: str) -> DataFrame:
    """The five best-rated model names on the latest load date."""
    return best_rated(rating_stats(review_snapshot(spark, source_root)))


def worst_rated_models(spark: SparkSession, source_root: str) -> DataFrame:
    """The five worst-rated model names on the latest load date."""
    return worst_rated(rating_stats(review_snapshot(spark, source_root)))


def review_tokens(spark: SparkSession, source_root: str) -> DataFrame:
    """One row per white-space separated token of the latest day's comments."""
    return explode_tokens(review_snapshot(spark, source_root))


def review_word_counts(spark: SparkSession, source_root: str) -> DataFrame:
    """Occurrences of each token across the latest day's comments."""
    return word_counts(explode_tokens(review_snapshot(spark, source_root)))


def top_fifty_review_words(spark: SparkSession, source_root: str) -> DataFrame:
    """The fifty most frequent tokens of the latest day: the word-cloud input."""
    return top_words(word_counts(explode_tokens(review_snapshot(spark, source_root))))


def review_page_refresh(spark: SparkSession, source_root: str) -> DataFrame:
    """The whole review page from one read of the latest snapshot."""
    return review_page(review_snapshot(spark, source_root))


def review_word_counts_by_rating(spark: SparkSession, source_root: str) -> DataFrame:
    """Token frequencies per rating over the whole review history."""
    fact = Warehouse(spark, source_root).review_fact()
    rows = fact.select("rating", F.explode(tokens(F.col("comment"))).alias("word"))
    return rows.groupBy("rating", "word").agg(F.count(F.lit(1)).alias("n"))


# ---------------------------------------------------------------- reference SQL (DuckDB)

# DuckDB's \s differs from Java's, so the separator class is spelled out.
DUCK_WHITESPACE = "'[ \\t\\n\\x0B\\f\\r]+'"

SNAPSHOT_CTE = f"""
WITH fact AS ({REVIEW_FACT_CUMULATIVE_SQL}),
snap AS (SELECT * FROM fact WHERE make_date(review_year, review_month, review_day) =
         (SELECT max(make_date(review_year, review_month, review_day)) FROM fact)),
stats AS (SELECT model_name, avg(rating) AS avg_rating, count(*) AS n FROM snap GROUP BY model_name),
toks AS (SELECT review_id, CAST(t.pos - 1 AS INT) AS pos, t.word FROM snap,
         LATERAL (SELECT unnest(w) AS word, generate_subscripts(w, 1) AS pos
                  FROM (SELECT regexp_split_to_array(comment, {DUCK_WHITESPACE}) AS w)) t
         WHERE comment IS NOT NULL),
wc AS (SELECT word, count(*) AS n FROM toks GROUP BY word)
"""
LATEST_REVIEW_SNAPSHOT_SQL = SNAPSHOT_CTE + "SELECT * FROM snap"
RATING_DISTRIBUTION_SQL = SNAPSHOT_CTE + """
SELECT rating, count(*) AS n, CAST(count(*) AS DOUBLE) * 100 / CAST((SELECT count(*) FROM snap) AS DOUBLE) AS pct
FROM snap GROUP BY rating"""
RATING_STATS_BY_MODEL_SQL = SNAPSHOT_CTE + "SELECT model_name, avg_rating, n FROM stats"
BEST_RATED_MODELS_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, n DESC, model_name ASC NULLS FIRST) AS INT)
       AS rank, model_name, avg_rating, n FROM stats ORDER BY rank LIMIT 5"""
WORST_RATED_MODELS_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, n DESC, model_name ASC NULLS FIRST) AS INT)
       AS rank, model_name, avg_rating, n FROM stats ORDER BY rank LIMIT 5"""
REVIEW_TOKENS_SQL = SNAPSHOT_CTE + "SELECT review_id, pos, word FROM toks"
REVIEW_WORD_COUNTS_SQL = SNAPSHOT_CTE + "SELECT word, n FROM wc"
TOP_FIFTY_REVIEW_WORDS_SQL = SNAPSHOT_CTE + """
SELECT CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INT) AS rank, word, n FROM wc ORDER BY rank LIMIT 50"""
REVIEW_PAGE_REFRESH_SQL = SNAPSHOT_CTE + """
SELECT 'rating' AS section, CAST(NULL AS INT) AS rank, CAST(rating AS VARCHAR) AS label,
       CAST(count(*) AS DOUBLE) * 100 / CAST((SELECT count(*) FROM snap) AS DOUBLE) AS value
FROM snap GROUP BY rating
UNION ALL SELECT * FROM (SELECT 'best', CAST(row_number() OVER (ORDER BY avg_rating DESC NULLS LAST, n DESC,
       model_name ASC NULLS FIRST) AS INT) AS r, model_name, avg_rating FROM stats ORDER BY r LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'worst', CAST(row_number() OVER (ORDER BY avg_rating ASC NULLS FIRST, n DESC,
       model_name ASC NULLS FIRST) AS INT) AS r, model_name, avg_rating FROM stats ORDER BY r LIMIT 5)
UNION ALL SELECT * FROM (SELECT 'words', CAST(row_number() OVER (ORDER BY n DESC, word ASC) AS INT) AS r,
       word, CAST(n AS DOUBLE) FROM wc ORDER BY r LIMIT 50)"""
REVIEW_WORD_COUNTS_BY_RATING_SQL = f"""
WITH fact AS ({REVIEW_FACT_CUMULATIVE_SQL})
SELECT rating, word, count(*) AS n
FROM (SELECT rating, unnest(regexp_split_to_array(comment, {DUCK_WHITESPACE})) AS word
      FROM fact WHERE comment IS NOT NULL)
GROUP BY rating, word"""
