"""Comment tokenisation and text normalisation, all as built-in column expressions."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# The six ASCII white-space characters that separate tokens: space, tab, line
# feed, vertical tab, form feed, carriage return. A no-break space is not one.
WHITESPACE_CLASS = "[ \\t\\n\\x0B\\f\\r]"
WHITESPACE_RUN = WHITESPACE_CLASS + "+"


def tokens(col: Column) -> Column:
    """Split text at every maximal white-space run, keeping edge empty tokens.

    A null input stays null, so exploding it yields no row; an empty text
    gives one empty token.
    """
    return F.split(col, WHITESPACE_RUN, -1)


def tokenize(df: DataFrame, text_col: str = "comment", out: str = "words") -> DataFrame:
    """Add the token array of ``text_col`` as ``out``."""
    return df.withColumn(out, tokens(F.col(text_col)))


def explode_tokens(df: DataFrame, text_col: str = "comment", keep=("review_id",)) -> DataFrame:
    """One row per token with its position: ``keep`` columns, ``pos`` and ``word``."""
    return df.select(*keep, F.posexplode(tokens(F.col(text_col))).alias("pos", "word"))


def strip_whitespace(col: Column) -> Column:
    """Remove leading and trailing ASCII white space (``trim`` only removes spaces)."""
    return F.regexp_replace(col, f"^{WHITESPACE_RUN}|{WHITESPACE_RUN}$", "")


def normalized_email(col: Column) -> Column:
    """Email compared without surrounding white space and case; empty becomes null."""
    key = F.lower(strip_whitespace(col))
    return F.when(key != "", key)


def phone_digits(col: Column, min_digits: int = 7) -> Column:
    """Digits 0-9 of a phone number, null when fewer than ``min_digits`` remain."""
    digits = F.regexp_replace(col, "[^0-9]", "")
    return F.when(F.length(digits) >= min_digits, digits)


def brand_of(model_name: Column) -> Column:
    """Text before the first space of a model name; the whole name if there is none."""
    return F.substring_index(model_name, " ", 1)
