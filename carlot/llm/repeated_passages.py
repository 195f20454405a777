"""Removal of passages that occur more than once in a corpus.

A passage is a window of consecutive words. Every window has an anchor, the
word sequence with the smallest hash inside it, so equal windows have equal
anchors, and neighbouring windows mostly share one. Runs of windows whose
anchor occurs only once are dropped. The distinct remaining runs go to shards
by anchor; each shard builds a compressed full-text index of its runs and
streams them through it to find the windows that occur twice. Runs of an
anchor with very many contexts are taken window by window instead: hashes of
the windows are counted, and of those found more than once the index gets the
words of two copies, so no passage, however common, fills a shard.

All occurrences are removed, the first one included, judged on the input.
Null and empty texts have no words.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from carlot.llm.contamination import text_key
from carlot.llm.fm_index import FmIndex, repeated_windows
from carlot.llm.joins import broadcast_within
from carlot.llm.words import SMALL_PIECE_BYTES, covered, hash_windows, hash_words, mix, pieces, split_words, sum_by, window_starts
from carlot.workspace import store

WINDOW_WORDS = 35
ANCHOR_WORDS = 10
MASK_BITS = WINDOW_WORDS - ANCHOR_WORDS + 1
SHARD_RUNS = 10_000
KEY = "text_key struct<a: bigint, b: bigint>"


def _smallest(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of every ``size`` consecutive values."""
    length = 1
    while 2 * length <= size:
        values = np.minimum(values[:-length], values[length:])
        length *= 2
    rest = size - length
    return np.minimum(values[:len(values) - rest], values[rest:]) if rest else values


def anchored_runs(documents: DataFrame) -> DataFrame:
    """``text_key, anchor, run, start, windows``: each text's windows, in runs with one anchor; ``run`` hashes the content."""

    def find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=SMALL_PIECE_BYTES):
            offsets, words = split_words(piece["text"])
            starts = window_starts(offsets, WINDOW_WORDS)
            if not len(starts):
                continue
            hashes = hash_words(words)
            grams = hash_windows(hashes, ANCHOR_WORDS)
            anchors = _smallest(grams, WINDOW_WORDS - ANCHOR_WORDS + 1)[starts]
            windows = hash_windows(hashes, WINDOW_WORDS)[starts]
            texts = np.repeat(np.arange(piece.num_rows), np.maximum(np.diff(offsets) - WINDOW_WORDS + 1, 0))
            # A run ends where its anchor leaves on the left, even if the next window has an equal one.
            first = np.ones(len(starts), bool)
            first[1:] = (anchors[1:] != anchors[:-1]) | (texts[1:] != texts[:-1]) | (grams[starts[:-1]] == anchors[:-1])
            first = np.flatnonzero(first)
            last = np.append(first[1:], len(starts)) - 1
            runs = mix(windows[first] * np.uint64(31) + windows[last] + (last - first).astype(np.uint64))
            yield pa.RecordBatch.from_arrays(
                [piece["text_key"].take(pa.array(texts[first])), pa.array(anchors[first].view(np.int64)), pa.array(runs.view(np.int64)),
                 pa.array((starts - offsets[texts])[first]), pa.array(last - first + 1)],
                ["text_key", "anchor", "run", "start", "windows"])

    return documents.select("text", text_key(F.col("text")).alias("text_key")).mapInArrow(
        find, f"{KEY}, anchor long, run long, start long, windows long")


def _cut_runs(texts: DataFrame) -> DataFrame:
    """``shard, run, n, shift, words`` of the ``runs`` wanted from each text.

    A run of a crowded anchor comes as one row a window, without words, whose
    shard is the window's hash and whose shift is its place in the run.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=SMALL_PIECE_BYTES):
            offsets, words = split_words(piece["text"])
            lists = piece["runs"]
            shard, run, n, start, windows, crowded = (x.to_numpy(zero_copy_only=False) for x in lists.flatten().flatten())
            start = start + offsets[pc.list_parent_indices(lists).to_numpy()]

            whole = np.flatnonzero(~crowded)
            at, edges = _positions(start[whole], windows[whole] + WINDOW_WORDS - 1)
            parts = pc.binary_join(pa.ListArray.from_arrays(pa.array(edges.astype(np.int32)), words.take(pa.array(at))), " ")
            yield _run_rows(shard[whole], run[whole], n[whole], np.zeros(len(whole), np.int64), parts)

            single = np.flatnonzero(crowded)
            if len(single):
                at, edges = _positions(start[single], windows[single])
                owner = np.repeat(single, windows[single])
                hashes = hash_windows(hash_words(words), WINDOW_WORDS)[at].view(np.int64)
                yield _run_rows(hashes, run[owner], n[owner], at - start[owner], pa.nulls(len(at), pa.string()))

    return texts.mapInArrow(cut, "shard long, run long, n long, shift long, words string")


def _positions(starts: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """All positions of the stretches given by start and size, and the offsets where each stretch begins among them."""
    edges = np.concatenate([[0], np.cumsum(sizes)]).astype(np.int64)
    return np.repeat(starts - edges[:-1], sizes) + np.arange(edges[-1]), edges


def _run_rows(shard, run, n, shift, words) -> pa.RecordBatch:
    return pa.RecordBatch.from_arrays([*(pa.array(x, pa.int64()) for x in (shard, run, n, shift)), words], ["shard", "run", "n", "shift", "words"])


def _two_copies(windows: DataFrame, distinct: DataFrame) -> DataFrame:
    """Where to find two copies of each window that has more than one place, or one copy that stands for several.

    The window's hash takes the place of the run.
    """
    place = F.struct("run", "shift")
    counted = (windows.groupBy("shard").agg(F.sum("n").alias("places"), F.min(place).alias("first"), F.max(place).alias("last"))
               .where("places > 1"))
    copies = F.array_distinct(F.array("first", "last"))
    rows = counted.select("shard", F.when(F.size(copies) > 1, 1).otherwise(F.col("places")).cast("long").alias("n"), F.explode(copies).alias("copy"))
    return (rows.select("shard", "n", "copy.*").join(distinct.select("run", "text_key", "start"), "run")
            .select("text_key", "shard", F.col("shard").alias("run"), "n", (F.col("start") + F.col("shift")).alias("start"),
                    F.lit(1).cast("long").alias("windows"), F.lit(False).alias("crowded")))


def _search_shards(runs: DataFrame) -> DataFrame:
    """``run, repeated``: for each run a bit mask of the windows that occur twice, by an index per partition."""

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        batches = [batch for batch in batches if batch.num_rows]
        if not batches:
            return
        table = pa.Table.from_batches(batches)
        offsets, words = split_words(table["words"].combine_chunks())
        codes = words.dictionary_encode()
        # Symbol 0 ends each run, so no match crosses from one to the next.
        text = np.zeros(len(words) + table.num_rows, np.int64)
        begins, ends = offsets[:-1] + np.arange(table.num_rows), offsets[1:] + np.arange(table.num_rows)
        text[np.arange(len(words)) + np.repeat(np.arange(table.num_rows), np.diff(offsets))] = codes.indices.to_numpy() + 1
        index = FmIndex(text, len(codes.dictionary) + 1)
        found = repeated_windows(index, text, begins, ends, WINDOW_WORDS)
        sizes = ends - begins - WINDOW_WORDS + 1
        at = np.repeat(begins - (np.cumsum(sizes) - sizes), sizes) + np.arange(sizes.sum())
        # A run that stands in several places repeats as a whole.
        repeated = found[at] | np.repeat(table["n"].to_numpy() > 1, sizes)
        bits = repeated.astype(np.int64) << (np.repeat(table["shift"].to_numpy() - begins, sizes) + at)
        masks = sum_by(bits, np.concatenate([[0], np.cumsum(sizes)]))
        yield pa.RecordBatch.from_arrays([table["run"].combine_chunks(), pa.array(masks)], ["run", "repeated"]).filter(pa.array(masks != 0))

    return runs.mapInArrow(search, "run long, repeated long")


def find_repeated(documents: DataFrame) -> DataFrame:
    """``text_key, spots``: for each text with repeated windows, a number per run: its start, then one bit a window."""
    runs = anchored_runs(documents)
    common = store(runs.groupBy("anchor").agg(F.count("*").alias("n")).where("n > 1").select("anchor"), "anchors")
    # Both sides of the join are plain tables, so adaptive execution can split an anchor that very many texts share.
    runs = store(runs.join(broadcast_within(common), "anchor"), "runs")
    distinct = store(runs.groupBy("anchor", "run").agg(
        F.count("*").alias("n"), F.min(F.struct("text_key", "start", "windows")).alias("at")).select("anchor", "run", "n", "at.*"), "distinct-runs")
    # At most a few rows for each shard.
    crowded = distinct.groupBy("anchor").agg(F.count("*").alias("contexts")).where(F.col("contexts") > SHARD_RUNS // 4)
    wanted = distinct.join(F.broadcast(crowded), "anchor", "left").select(
        "text_key", F.col("anchor").alias("shard"), "run", "n", "start", "windows", F.col("contexts").isNotNull().alias("crowded"))
    texts = documents.select(text_key(F.col("text")).alias("text_key"), "text")

    def run_rows(chosen: DataFrame) -> DataFrame:
        # If few texts are wanted, the others are dropped before the shuffle that brings copies together.
        keys = store(chosen.select("text_key").distinct(), "wanted-texts")
        once = texts.join(broadcast_within(keys), "text_key", "left_semi").dropDuplicates(["text_key"])
        lists = chosen.groupBy("text_key").agg(F.collect_list(F.struct("shard", "run", "n", "start", "windows", "crowded")).alias("runs"))
        return store(_cut_runs(once.join(lists, "text_key").select("text", "runs")), "run-words")

    rows = run_rows(wanted)
    windows = rows.where("words IS NULL")
    indexed = rows.where("words IS NOT NULL").unionByName(run_rows(store(_two_copies(windows, distinct), "window-copies")))
    shards = max(1, math.ceil(indexed.count() / SHARD_RUNS))
    found = store(_search_shards(indexed.repartition(shards, "shard")), "repeated-runs")
    # What the index says of a window holds in every run that has it.
    repeated = store(found.select(F.col("run").alias("shard")).distinct(), "repeated-windows")
    spread = windows.select("shard", "run", "shift").join(broadcast_within(repeated), "shard")
    found = (found.union(spread.select("run", F.expr("shiftleft(1L, CAST(shift AS INT))")))
             .groupBy("run").agg(F.bit_or("repeated").alias("repeated")))
    return (runs.select("text_key", "run", "start").join(found, "run").groupBy("text_key")
            .agg(F.collect_set(F.shiftleft("start", MASK_BITS).bitwiseOR(F.col("repeated"))).alias("spots")))


def cut_repeated(documents: DataFrame) -> DataFrame:
    """``document`` (the whole row), ``n_words``, ``n_removed`` and ``kept_words``, the words left joined by one space."""
    packed = documents.select(F.struct(*documents.columns).alias("document"), text_key(documents["text"]).alias("text_key"))
    found = store(find_repeated(documents), "repeated-spots")
    # The spots grow with the corpus, so Spark chooses by their stored size whether they or the texts move.
    joined = packed.join(found, "text_key", "left").select("document", "spots")
    text_of = lambda batch: pc.struct_field(batch["document"], "text")

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, text_of, SMALL_PIECE_BYTES):
            offsets, words = split_words(text_of(piece))
            spots = piece["spots"]
            flat = spots.flatten().to_numpy(zero_copy_only=False).astype(np.int64)
            owner = pc.list_parent_indices(spots).to_numpy()
            starts = offsets[owner] + (flat >> MASK_BITS)
            windows = np.concatenate([starts[(flat >> k) & 1 == 1] + k for k in range(MASK_BITS)])
            removed = covered(windows, WINDOW_WORDS, len(words))
            kept = np.concatenate([[0], np.cumsum(~removed)])[offsets]
            lists = pa.ListArray.from_arrays(pa.array(kept.astype(np.int32)), words.filter(pa.array(~removed)))
            yield pa.RecordBatch.from_arrays(
                [piece["document"], pa.array(np.diff(offsets)), pa.array(sum_by(removed, offsets)), pc.binary_join(lists, " ")],
                ["document", "n_words", "n_removed", "kept_words"])

    schema = StructType([joined.schema["document"], StructField("n_words", LongType()), StructField("n_removed", LongType()),
                         StructField("kept_words", StringType())])
    return joined.mapInArrow(cut, schema)
