"""Hard negatives for contrastive training, mined by one sorted pass over scored pairs.

Components are scaled and rounded down to integers, so that scores are exact
integer inner products. An anchor's positives are the best-scored other rows
of its label; a hard negative of a positive is a row of another label whose
score lies between two percentages of the positive's.

Pairs travel as packed keys that sort by anchor, descending score and id. They
are dealt out by anchor and sorted within partitions, and an iterator then
reads each anchor as a stream: a positive opens a window of scores, and rows
of other labels are emitted to the windows that they fall into.

Every row is scored against every anchor, but each task sends on only the rows
that could still be among an anchor's results, found exactly: the positives
are settled in a first pass, and a task keeps the first few rows of each of
their windows. Anchors are taken in waves whose vectors fit a fixed size, and
each wave's result is stored before the next begins.

Rows without id, label or vector, and rows with a null or non-finite component,
take no part. Rows that repeat an id count once, as the one that sorts first.
Of vectors of unequal length, the shorter ends in zeros. Scores beyond the range
of a long stay at its end.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from carlot.workspace import new_work_dir, store

SCALE = 256
POSITIVES = 5
NEGATIVES = 10
# Bounds of a negative's score, as percentages of the positive's.
LEAST_PERCENT, MOST_PERCENT = 30, 90
# Components of the anchors that are sent to every task at a time: 8 MB.
WAVE_NUMBERS = 1_000_000
# Rows and anchors scored at once.
SCORE_ROWS, SCORE_ANCHORS = 2048, 512
PENDING_ROWS = 200_000
LARGEST = 2 ** 63 - 1

RESULT = "anchor_id long, positive_id long, rank int, negative_id long, positive_score long, negative_score long"
KEY = np.dtype([("anchor", ">u8"), ("score", ">u8"), ("negative", "u1"), ("id", ">u8")])
SIGN = np.uint64(1 << 63)


def usable_rows(embeddings: DataFrame, row_id: str, label: Column, vector: str) -> DataFrame:
    """``id, label, vector`` of the rows that take part, one for each id; labels become hashes of their text."""
    rows = embeddings.select(F.col(row_id).cast("long").alias("id"), label.alias("label"), F.col(vector).cast("array<double>").alias("vector"))
    return (rows.where("id IS NOT NULL AND label IS NOT NULL AND vector IS NOT NULL")
            .where(F.forall("vector", lambda x: x.isNotNull() & (F.abs(x) < float("inf"))))
            .groupBy("id").agg(F.min(F.struct("label", "vector")).alias("row"))
            .select("id", F.xxhash64(F.col("row.label").cast("string")).alias("label"), "row.vector"))


def integer_vectors(vectors: pa.Array, width: int) -> np.ndarray:
    """The scaled components as whole numbers in a matrix of ``width`` columns."""
    sizes = vectors.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
    matrix = np.zeros((len(sizes), width))
    matrix[np.arange(width) < sizes[:, None]] = np.floor(SCALE * vectors.flatten().to_numpy(zero_copy_only=False))
    return np.clip(matrix, -2.0 ** 63, 2.0 ** 63)


def integer_scores(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Exact inner products of every row of ``a`` with every row of ``b``."""
    if a.size and b.size and a.shape[1] * np.abs(a).max() * np.abs(b).max() >= 2 ** 53:
        whole = [np.array([[int(x) for x in row] for row in m], object) for m in (a, b)]
        return np.clip(whole[0] @ whole[1].T, -LARGEST, LARGEST).astype(np.int64)
    return (a @ b.T).astype(np.int64)


def score_window(positive: int) -> tuple[int, int]:
    """The lowest and highest score of a hard negative; no score fits if the positive's is below zero."""
    return -(-LEAST_PERCENT * positive // 100), MOST_PERCENT * positive // 100


class FirstRows:
    """The first ``size`` rows of each slot by descending score, then id."""

    def __init__(self, slots: int, size: int):
        self.size, self.least = size, np.full(slots, -LARGEST)
        self.rows, self.new, self.n_new = np.zeros((3, 0), np.int64), [], 0

    def add(self, slots: np.ndarray, scores: np.ndarray, ids: np.ndarray) -> None:
        """Offer rows; those scored below ``least`` of their slot need not be offered."""
        self.new.append(np.stack([slots, scores, ids]))
        self.n_new += len(ids)
        if self.n_new > max(PENDING_ROWS, self.rows.shape[1]):
            self.settle()

    def settle(self) -> np.ndarray:
        """Slot, score and id of the rows held, in order."""
        rows = np.concatenate([self.rows, *self.new], 1)
        rows = rows[:, np.lexsort((rows[2], -rows[1], rows[0]))]
        starts = np.flatnonzero(np.diff(rows[0], prepend=-1))
        place = np.arange(rows.shape[1]) - np.repeat(starts, np.diff(np.append(starts, rows.shape[1])))
        self.rows, self.new, self.n_new = rows[:, place < self.size], [], 0
        full = rows[:, place == self.size - 1]
        self.least[full[0]] = full[1]
        return self.rows


def first_in_windows(batches: Iterator[pa.RecordBatch], wave: dict, same_label: bool, size: int) -> np.ndarray:
    """Window, score and id of the first ``size`` rows of these batches in every window of every anchor.

    ``low`` and ``high`` of the wave have a row for each anchor and a column for each of its windows.
    """
    windows = wave["low"].shape[1]
    found = FirstRows(wave["low"].size, size)
    for batch in batches:
        for start in range(0, batch.num_rows, SCORE_ROWS):
            part = batch.slice(start, SCORE_ROWS)
            ids, labels = part["id"].to_numpy(), part["label"].to_numpy()
            vectors = integer_vectors(part["vector"], wave["width"])
            for first in range(0, len(wave["id"]), SCORE_ANCHORS):
                some = slice(first, first + SCORE_ANCHORS)
                scores = integer_scores(wave["vector"][some], vectors)
                wanted = ((wave["label"][some, None] == labels) == same_label) & (wave["id"][some, None] != ids)
                for k in range(windows):
                    slots = np.arange(len(wave["id"]))[some] * windows + k
                    low = np.maximum(wave["low"][some, k], found.least[slots])
                    anchor, row = np.nonzero(wanted & (scores >= low[:, None]) & (scores <= wave["high"][some, k, None]))
                    found.add(slots[anchor], scores[anchor, row], ids[row])
    return found.settle()


def pack_keys(anchors: np.ndarray, scores: np.ndarray, ids: np.ndarray, negative: bool) -> pa.Array:
    """Keys whose bytes sort by anchor, descending score, positives first, then id."""
    keys = np.empty(len(ids), KEY)
    keys["anchor"], keys["id"] = anchors.view(np.uint64) ^ SIGN, ids.view(np.uint64) ^ SIGN
    keys["score"], keys["negative"] = ~(scores.view(np.uint64) ^ SIGN), negative
    return pa.FixedSizeBinaryArray.from_buffers(pa.binary(KEY.itemsize), len(keys), [None, pa.py_buffer(keys.tobytes())]).cast(pa.binary())


def emit_negatives(keys: Iterator[tuple[bytes, None]]) -> Iterator[tuple]:
    """Rows of the result from sorted keys; only the open windows of one anchor are held."""
    current, opened = None, []
    for key, _ in keys:
        anchor, score, row = (int.from_bytes(key[a:b], "big") - 2 ** 63 for a, b in ((0, 8), (8, 16), (17, 25)))
        score = -1 - score
        if anchor != current:
            current, opened = anchor, []
        if not key[16]:
            opened.append([row, score, *score_window(score), 0])
            continue
        for window in opened:
            positive, positive_score, low, high, rank = window
            if low <= score <= high and rank < NEGATIVES:
                window[4] += 1
                yield anchor, positive, rank + 1, row, positive_score, score


def _wave(rows: pa.Table, width: int) -> dict:
    ids = rows["id"].to_numpy()
    everything = np.full((len(ids), 1), LARGEST)
    return {"id": ids, "label": rows["label"].to_numpy(), "width": width, "low": -everything, "high": everything,
            "vector": integer_vectors(rows["vector"].combine_chunks(), width)}


def find_positives(rows: DataFrame, wave: dict) -> pa.Table:
    """``anchor, score, id`` of the positives of a wave's anchors: at most ``POSITIVES`` each."""
    sent = rows.sparkSession.sparkContext.broadcast(wave)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slots, scores, ids = first_in_windows(batches, sent.value, True, POSITIVES)
        yield pa.RecordBatch.from_arrays([pa.array(x) for x in (slots, scores, ids)], ["anchor", "score", "id"])

    best = Window.partitionBy("anchor").orderBy(F.desc("score"), "id")
    found = (rows.mapInArrow(score, "anchor long, score long, id long")
             .withColumn("place", F.row_number().over(best)).where(F.col("place") <= POSITIVES).toArrow())
    sent.unpersist()
    return found


def pair_keys(rows: DataFrame, sent) -> DataFrame:
    """Packed keys of the rows that can be hard negatives of the wave's anchors."""

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        wave = sent.value
        slots, scores, ids = first_in_windows(batches, wave, False, NEGATIVES)
        pairs = np.unique(np.stack([slots // wave["low"].shape[1], scores, ids]), axis=1)
        yield pa.RecordBatch.from_arrays([pack_keys(wave["id"][pairs[0]], pairs[1], pairs[2], True)], ["key"])

    return rows.mapInArrow(score, "key binary")


def mine_wave(rows: DataFrame, wave: dict, folder: str) -> None:
    """Write the hard negatives of one wave of anchors."""
    spark = rows.sparkSession
    positives = find_positives(rows, wave)
    anchor, score, row = (positives[name].to_numpy() for name in ("anchor", "score", "id"))
    place = positives["place"].to_numpy() - 1
    bounds = np.array([score_window(int(x)) for x in score], np.int64).reshape(-1, 2)
    low, high = np.full((len(wave["id"]), POSITIVES), LARGEST), np.full((len(wave["id"]), POSITIVES), -LARGEST)
    low[anchor, place], high[anchor, place] = bounds[:, 0], bounds[:, 1]
    sent = spark.sparkContext.broadcast(wave | {"low": low, "high": high})
    opening = spark.createDataFrame(pa.table({"key": pack_keys(wave["id"][anchor], score, row, False)}), "key binary")
    partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ordered = (pair_keys(rows, sent).union(opening).rdd.map(lambda r: (bytes(r[0]), None))
               .repartitionAndSortWithinPartitions(partitions, lambda key: zlib.crc32(key[:8])))
    spark.createDataFrame(ordered.mapPartitions(emit_negatives), RESULT).write.mode("append").parquet(folder)
    sent.unpersist()


def mine_hard_negatives(embeddings: DataFrame, row_id: str, label: Column, vector: str, is_anchor: Column) -> DataFrame:
    """For each anchor and each of its positives, its hard negatives from the best-scored down.

    ``is_anchor`` is a condition on the column ``id``.
    """
    spark = embeddings.sparkSession
    rows = store(usable_rows(embeddings, row_id, label, vector), "embedding-rows")
    anchors = rows.where(is_anchor)
    size = rows.agg(F.count_if(is_anchor).alias("n"), F.max(F.size("vector")).alias("width")).first()
    waves = -(-size["n"] * (size["width"] or 1) // WAVE_NUMBERS)
    folder = new_work_dir(spark, "hard-negatives")
    spark.createDataFrame([], RESULT).write.parquet(folder)
    for k in range(waves):
        chosen = anchors.where(F.pmod(F.xxhash64("id"), F.lit(waves)) == k).toArrow()
        if chosen.num_rows:
            mine_wave(rows, _wave(chosen, size["width"]), folder)
    return spark.read.schema(RESULT).parquet(folder)
