"""How far the sources of each language differ in the terms that they use.

Terms are runs of letters (A-Z lower-cased; every character outside ASCII counts
as a letter). Each language keeps the terms found in enough of its documents.
A source gives every kept term a smoothed share of its words, in whole
billionths, and two sources diverge by the sum over all kept terms of
``(p - q)^2 / (p + q)``, each term rounded down.

The work forms a cube: source by source by term. Sources and terms are cut into
blocks, and a cell owns one pair of source blocks and one block of terms. The
slices of the term shares that a cell needs are copied to it, it sums the
divergence over its own terms, and the parts are added up along the term axis.
A cell's size is fixed, however many sources or terms a language has.

Null text, language and source read as empty. A document without terms still
makes its source appear, and a language without kept terms gives divergence 0.
Every row counts as a document, repeated rows included.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.llm.words import pieces, split_words
from carlot.workspace import store

MIN_DOCUMENTS = 10
TOP_TERMS = 10
WHOLE = 1_000_000_000
# A cell holds two blocks of sources over one block of terms: 2 MB.
SOURCE_BLOCK, TERM_BLOCK = 64, 2048

GROUP = ["lang", "source"]


def _letters() -> np.ndarray:
    """For every byte, its lower-case letter, itself beyond ASCII, or a space."""
    table = np.arange(256, dtype=np.uint8)
    table[:128] = ord(" ")
    for letter in b"abcdefghijklmnopqrstuvwxyz":
        table[[letter, letter - 32]] = letter
    return table


LETTERS = _letters()


def term_lists(texts: pa.Array) -> tuple[np.ndarray, pa.Array]:
    """All terms of the texts in order, and the offsets where each text's terms begin."""
    texts = pa.concat_arrays([pc.fill_null(texts, "").cast(pa.large_string())])
    _, offsets, data = texts.buffers()
    if data is None or not data.size:
        return np.zeros(len(texts) + 1, np.int64), pa.array([], pa.string())
    spaced = pa.py_buffer(LETTERS[np.frombuffer(data, np.uint8)])
    return split_words(pa.LargeStringArray.from_buffers(len(texts), offsets, spaced, offset=texts.offset))


def count_terms(documents: DataFrame) -> DataFrame:
    """``lang, source, term, n, docs``: occurrences of each term and documents with it; term '' counts all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            offsets, terms = term_lists(piece["text"])
            coded = terms.dictionary_encode()
            names, n_names = coded.dictionary, len(coded.dictionary) + 1
            group, groups = pd.factorize(pd.MultiIndex.from_arrays([piece[name].to_pandas() for name in GROUP]))
            rows = np.arange(piece.num_rows)
            # The code after the last term stands for the document itself.
            owner = np.concatenate([np.repeat(rows, np.diff(offsets)), rows])
            code = np.concatenate([coded.indices.to_numpy(zero_copy_only=False).astype(np.int64), np.full(len(rows), n_names - 1)])
            in_document, n = np.unique(owner * n_names + code, return_counts=True)
            cell, place = np.unique(group[in_document // n_names] * n_names + in_document % n_names, return_inverse=True)
            term = pa.concat_arrays([names.cast(pa.string()), pa.array([""])]).take(pa.array(cell % n_names))
            lang, source = (pa.array(groups.get_level_values(k).take(cell // n_names), pa.string()) for k in (0, 1))
            yield pa.RecordBatch.from_arrays(
                [lang, source, term, pa.array(np.bincount(place, n, len(cell)).astype(np.int64)), pa.array(np.bincount(place, minlength=len(cell)))],
                ["lang", "source", "term", "n", "docs"])

    named = documents.select(*[F.coalesce(F.col(name).cast("string"), F.lit("")).alias(name) for name in GROUP], "text")
    return (named.mapInArrow(count, "lang string, source string, term string, n long, docs long")
            .groupBy(*GROUP, "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs")))


def smoothed_share(n: Column, total: Column, terms: Column) -> Column:
    """One plus the whole billionths that ``n + 2`` is of all counts, two added to each; exact at any size."""
    return F.call_function("div", (n + 2).cast("decimal(19,0)") * F.lit(WHOLE).cast("decimal(10,0)"),
                           (total + 2 * terms).cast("decimal(19,0)")) + 1


def term_divergence(p, q):
    """The part of one term in the divergence of two shares; works on columns by SQL's ``div`` and on whole-number arrays."""
    if isinstance(p, Column):
        return F.call_function("div", (p - q) * (p - q), p + q)
    return (p - q) ** 2 // (p + q)


def keep_terms(counts: DataFrame, min_documents: int) -> DataFrame:
    """``lang, term, share, terms, block, place``: the kept terms with the language's own share of each.

    ``terms`` is how many the language keeps; ``place`` numbers the terms of a block.
    """
    kept = (counts.where("term != ''").groupBy("lang", "term").agg(F.sum("n").alias("n"), F.sum("docs").alias("docs"))
            .where(F.col("docs") >= min_documents))
    totals = kept.groupBy("lang").agg(F.count("*").alias("terms"), F.sum("n").alias("total"))
    in_block = Window.partitionBy("lang", "block").orderBy("term")
    return (kept.join(totals, "lang")
            .withColumn("block", F.pmod(F.xxhash64("term"), F.ceil(F.col("terms") / TERM_BLOCK)))
            .repartition("lang", "block")  # else a language's terms are numbered by one task
            .select("lang", "term", smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share"), "terms", "block",
                    (F.row_number().over(in_block) - 1).alias("place")))


def cell_divergence(cell: pa.Table) -> pa.Table:
    """``lang, source, item, value``: the divergence over one block of terms, for pairs with one source in each block of the cell."""
    rest, places, shares = (cell[name].combine_chunks() for name in ("rest", "places", "shares"))
    p = np.repeat(rest.to_numpy()[:, None], cell["block_terms"][0].as_py(), 1)
    sizes = places.value_lengths().to_numpy()
    p[np.repeat(np.arange(len(sizes)), sizes), places.flatten().to_numpy()] = shares.flatten().to_numpy()
    block, low, high = cell["own"].to_numpy(), cell["low"][0].as_py(), cell["high"][0].as_py()
    others = np.flatnonzero(block == high)
    pairs = []
    for k in np.flatnonzero(block == low):
        partners = others[others > k] if low == high else others
        pairs.append((np.full(len(partners), k), partners, term_divergence(p[partners], p[k]).sum(1)))
    a, b, value = (np.concatenate(x) for x in zip(*pairs)) if pairs else [np.zeros(0, np.int64)] * 3
    source, item = cell["source"].take(np.concatenate([a, b])), cell["source"].take(np.concatenate([b, a]))
    return pa.table({"lang": cell["lang"].take(np.zeros(len(source), np.int64)), "source": source, "item": item,
                     "value": np.concatenate([value, value]).astype(np.int64)})


def pair_divergence(groups: DataFrame, shares: DataFrame, kept: DataFrame) -> DataFrame:
    """``lang, source, item, value`` for every two sources of a language, in both orders."""
    blocks = kept.groupBy("lang", "block").agg(F.count("*").cast("int").alias("block_terms"))
    everywhere = groups.join(blocks, "lang", "left").select(
        *GROUP, "rest", "source_blocks", F.coalesce("block", F.lit(0)).alias("block"), F.coalesce("block_terms", F.lit(0)).alias("block_terms"))
    packed = (shares.groupBy(*GROUP, "block").agg(F.collect_list(F.struct("place", "share")).alias("s"))
              .select(*GROUP, "block", F.col("s.place").alias("places"), F.col("s.share").alias("shares")))
    slices = everywhere.join(packed, [*GROUP, "block"], "left").select(
        *everywhere.columns, F.coalesce("places", F.array().cast("array<int>")).alias("places"),
        F.coalesce("shares", F.array().cast("array<bigint>")).alias("shares"),
        F.pmod(F.xxhash64("source"), "source_blocks").alias("own"))
    copied = slices.withColumn("other", F.explode(F.sequence(F.lit(0).cast("long"), F.col("source_blocks") - 1)))
    cells = copied.withColumns({"low": F.least("own", "other"), "high": F.greatest("own", "other")})
    return (cells.groupBy("lang", "block", "low", "high")
            .applyInArrow(cell_divergence, "lang string, source string, item string, value long")
            .groupBy(*GROUP, "item").agg(F.sum("value").alias("value")))


def audit_sources(documents: DataFrame, min_documents: int = MIN_DOCUMENTS, top_terms: int = TOP_TERMS) -> DataFrame:
    """``lang, source, part, item, value, rank``: what sets each source of a language apart.

    Part ``pair`` has the divergence from every other source of the language,
    part ``term`` the terms that the source uses more than its language does.
    """
    counts = store(count_terms(documents), "term-counts")
    kept = store(keep_terms(counts, min_documents), "kept-terms")
    own = counts.select(*GROUP, "term", "n").join(kept, ["lang", "term"])
    sizes = own.groupBy(*GROUP).agg(F.sum("n").alias("total"))
    languages = kept.groupBy("lang").agg(F.first("terms").alias("terms"))
    named = counts.where("term = ''").select(*GROUP)
    source_blocks = named.groupBy("lang").agg(F.ceil(F.count("*") / SOURCE_BLOCK).alias("source_blocks"))
    none = F.lit(0).cast("long")
    rest = F.when(F.col("terms") > 0, smoothed_share(none, F.col("total"), F.col("terms"))).otherwise(none)
    groups = store(named.join(source_blocks, "lang").join(languages, "lang", "left").join(sizes, GROUP, "left")
                   .withColumn("total", F.coalesce("total", none)).withColumn("rest", rest), "sources")
    shares = own.join(groups.select(*GROUP, "total"), GROUP).select(
        *GROUP, "term", "block", "place", F.col("share").alias("common"),
        smoothed_share(F.col("n"), F.col("total"), F.col("terms")).alias("share"))

    order = Window.partitionBy(*GROUP).orderBy(F.desc("value"), "item")
    pairs = pair_divergence(groups, shares, kept).withColumn("rank", F.row_number().over(order))
    terms = (shares.where(F.col("share") > F.col("common"))
             .select(*GROUP, F.col("term").alias("item"), term_divergence(F.col("share"), F.col("common")).alias("value"))
             .withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top_terms))
    return pairs.withColumn("part", F.lit("pair")).unionByName(terms.withColumn("part", F.lit("term"))).select(
        *GROUP, "part", "item", "value", "rank")
