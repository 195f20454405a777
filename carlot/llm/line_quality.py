"""Document quality from a line labeller: which lines are content, which are boilerplate.

Each line of a text is described by a few dense features. A linear-chain
conditional random field with the two states boilerplate and content is
trained on a bounded sample of documents whose quality is labelled; Viterbi
decoding then labels the lines of every document, and the share of its words
that stand in content lines decides whether it is kept. Simple base rules
(length, repeated five-word windows) reject documents before the verdict
counts.

Null and empty texts have no words and fail the base rules. Without labels of
both kinds the labeller calls every line content, so only the base rules act.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame

from carlot.llm.samples import labelled_documents
from carlot.llm.words import (covered, hash_windows, mix, pieces, split_words, sum_by, window_starts, word_codes)

MIN_WORDS = 10
MAX_REPEAT_PERCENT = 20
MIN_CONTENT_SHARE = 0.5
TRAINING_DOCUMENTS = 2000
TRAINING_LINES = 30
SYMBOLS = "[#*$%&|<>]"


@dataclass
class LineStats:
    """Features of all lines of some texts, and the counts of each text."""

    line_offsets: np.ndarray
    line_words: np.ndarray
    features: np.ndarray
    n_words: np.ndarray
    word_chars: np.ndarray
    n_symbols: np.ndarray
    n_dup_lines: np.ndarray
    n_repeat_words: np.ndarray


def _repeats(groups: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """For each value: does its group hold it twice or more, and is this a later occurrence."""
    order = np.lexsort((values, groups))
    same = np.zeros(len(order) + 1, bool)
    g, v = groups[order], values[order]
    same[1:-1] = (g[1:] == g[:-1]) & (v[1:] == v[:-1])
    twice, later = np.empty(len(order), bool), np.empty(len(order), bool)
    twice[order], later[order] = same[1:] | same[:-1], same[:-1]
    return twice, later


def line_stats(texts: pa.Array) -> LineStats:
    """Counts and line features of whole texts; a line is what stands between newlines."""
    lists = pc.split_pattern(pc.fill_null(texts, ""), "\n")
    line_offsets = lists.offsets.to_numpy().astype(np.int64)
    line_offsets -= line_offsets[0]
    lines = lists.flatten()
    word_offsets, words = split_words(lines)
    line_words = np.diff(word_offsets)
    text_of_line = np.repeat(np.arange(len(texts)), np.diff(line_offsets))

    codes, distinct = word_codes(words)
    chars = pc.utf8_length(distinct).to_numpy(zero_copy_only=False)[codes] if len(codes) else np.zeros(0, np.int64)
    offsets = word_offsets[line_offsets]
    repeated_word = np.zeros(len(codes), bool)
    starts = window_starts(offsets, 5)
    if len(starts):
        windows = hash_windows(mix(codes + 1), 5)[starts]
        text_of_window = np.repeat(np.arange(len(texts)), np.maximum(np.diff(offsets) - 4, 0))
        repeated_word = covered(starts[_repeats(text_of_window, windows)[0]], 5, len(codes))

    line_codes = lines.dictionary_encode().indices.to_numpy().astype(np.int64)
    _, later = _repeats(text_of_line, line_codes)
    dup_line = later & (line_words > 0)

    count = lambda pattern: pc.count_substring_regex(lines, pattern).to_numpy(zero_copy_only=False)
    symbols = count(SYMBOLS)
    line_chars = sum_by(chars, word_offsets)
    same_as_last = np.zeros(len(codes), bool)
    same_as_last[1:] = codes[1:] == codes[:-1]
    per_word, per_char = np.maximum(line_words, 1), np.maximum(line_chars, 1)
    features = np.column_stack([
        np.log1p(line_words), np.log1p(10 * symbols / per_word), count("[|<>]") / per_word > 0.1, count(r"\p{Lu}") / per_char, count("[0-9]") / per_char,
        count("[.,;:?]") / per_word, np.log1p(10 * count("!") / per_word), line_chars / per_word / 10,
        sum_by(same_as_last, word_offsets) / per_word, sum_by(repeated_word, word_offsets) / per_word,
        dup_line, np.ones(len(lines))]).astype(np.float64)
    return LineStats(line_offsets, line_words, features, np.diff(offsets), sum_by(chars, offsets),
                     sum_by(symbols, line_offsets), sum_by(dup_line, line_offsets), sum_by(repeated_word, offsets))


@dataclass
class LineField:
    """A two-state linear-chain field: score of content per feature, and of each step from state to state."""

    weights: np.ndarray
    steps: np.ndarray

    def decode(self, features: np.ndarray, line_offsets: np.ndarray) -> np.ndarray:
        """Best state of every line (1: content), by Viterbi over all texts at once."""
        content = features @ self.weights
        lengths = np.diff(line_offsets)
        order = np.argsort(-lengths, kind="stable")
        begin, sizes = line_offsets[:-1][order], lengths[order]
        came_from = np.zeros((len(features), 2), np.int8)
        best = np.zeros((len(order), 2))
        for t in range(int(sizes[0]) if len(sizes) else 0):
            alive = int(np.searchsorted(-sizes, -t, "left"))
            at = begin[:alive] + t
            if t:
                paths = best[:alive, :, None] + self.steps
                came_from[at] = paths.argmax(1)
                best[:alive] = paths.max(1)
            best[:alive, 1] += content[at]
        states = np.zeros(len(features), np.int8)
        now = best.argmax(1)
        for t in range(int(sizes[0]) - 1 if len(sizes) else -1, -1, -1):
            alive = int(np.searchsorted(-sizes, -t, "left"))
            at = begin[:alive] + t
            states[at] = now[:alive]
            if t:
                now[:alive] = came_from[at, now[:alive]]
        return states


def fit_field(features: np.ndarray, states: np.ndarray, mask: np.ndarray, chained: bool = True,
              rounds: int = 100) -> LineField:
    """Maximum likelihood by gradient ascent; arrays are padded to (texts, lines, ...).

    Unless ``chained``, each line counts for itself and the steps stay zero.
    """
    n, length, width = features.shape
    params, m, v = np.zeros(width + 4), np.zeros(width + 4), np.zeros(width + 4)
    both = mask[:, 1:] & mask[:, :-1] & chained
    seen = np.concatenate([np.tensordot((states * mask).astype(float), features),
                           [(both & (states[:, :-1] == a) & (states[:, 1:] == b)).sum() for a in (0, 1) for b in (0, 1)]])
    total = mask.sum()
    for k in range(1, rounds + 1):
        content = features @ params[:width]
        steps = params[width:].reshape(2, 2)
        if chained:
            forward, backward = np.zeros((length, 2, n)), np.zeros((length, 2, n))
            forward[0, 1] = content[:, 0]
            for t in range(1, length):
                for b in (0, 1):
                    step = np.logaddexp(forward[t - 1, 0] + steps[0, b], forward[t - 1, 1] + steps[1, b]) + b * content[:, t]
                    forward[t, b] = np.where(mask[:, t], step, forward[t - 1, b])
            for t in range(length - 2, -1, -1):
                for a in (0, 1):
                    step = np.logaddexp(steps[a, 0] + backward[t + 1, 0], steps[a, 1] + content[:, t + 1] + backward[t + 1, 1])
                    backward[t, a] = np.where(mask[:, t + 1], step, 0)
            norm = np.logaddexp(forward[-1, 0], forward[-1, 1])
            is_content = np.exp(forward[:, 1] + backward[:, 1] - norm).T * mask
            pairs = np.array([[(np.exp(forward[:-1, a] + steps[a, b] + b * content[:, 1:].T + backward[1:, b] - norm).T
                                * both).sum() for b in (0, 1)] for a in (0, 1)])
            expected = np.concatenate([np.tensordot(is_content, features), pairs.ravel()])
        else:
            lone = np.tensordot(mask / (1 + np.exp(-np.clip(content, -30, 30))), features)
            expected = np.concatenate([lone, np.zeros(4)])
        slope = (seen - expected) / total - 1e-4 * params
        m, v = 0.9 * m + 0.1 * slope, 0.99 * v + 0.01 * slope ** 2
        params += 0.2 * (m / (1 - 0.9 ** k)) / (np.sqrt(v / (1 - 0.99 ** k)) + 1e-8)
    return LineField(params[:width], params[width:].reshape(2, 2))


def train_line_field(documents: DataFrame, labels: DataFrame, limit: int = TRAINING_DOCUMENTS) -> LineField | None:
    """Fit the field on at most ``limit`` documents with a quality label, up to ``TRAINING_LINES`` neighbouring lines of each.

    A document's label first stands for all its lines, taken one by one. In
    poor documents, lines that look like content are then relabelled (unless
    no other line would stay), and the chain is fitted on the result.
    """
    width = line_stats(pa.array(["a"])).features.shape[1]

    def collect_features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            stats = line_stats(piece["text"])
            rows = []
            for text, a, b in zip(piece["text"], stats.line_offsets[:-1], stats.line_offsets[1:]):
                # Neighbouring lines from a hashed position, so that every part of long texts is learned.
                a += zlib.crc32(text.as_buffer() or b"") % max(b - a - TRAINING_LINES + 1, 1)
                rows.append(stats.features[a:min(b, a + TRAINING_LINES)].astype(np.float32).tobytes())
            yield pa.RecordBatch.from_arrays([piece["label"], pa.array(rows, pa.binary())], ["label", "features"])

    sample = labelled_documents(documents, labels, "quality", limit)
    rows = sample.mapInArrow(collect_features, "label double, features binary").toPandas()
    if rows["label"].nunique() < 2:
        return None
    texts = [np.frombuffer(x, np.float32).reshape(-1, width) for x in rows["features"]]
    length = max(map(len, texts))
    features, mask = np.zeros((len(texts), length, width)), np.zeros((len(texts), length), bool)
    for k, lines in enumerate(texts):
        features[k, :len(lines)], mask[k, :len(lines)] = lines, True
    states = np.repeat(rows["label"].to_numpy(int)[:, None], length, 1)
    lone_lines = fit_field(features, states, mask, chained=False)
    poor = states[:, 0] == 0
    found = lone_lines.decode(features[mask], np.concatenate([[0], np.cumsum(mask.sum(1))]))
    again = np.zeros_like(states)
    again[mask] = found
    mixed = poor & (again == 0).any(1, where=mask)
    states[mixed] = again[mixed]
    return fit_field(features, states, mask)


def judge_documents(documents: DataFrame, field: LineField | None) -> DataFrame:
    """Counts, base rules, content share and verdict of every document, in one pass without a shuffle."""

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            s = line_stats(piece["text"])
            content = s.line_words if field is None else s.line_words * field.decode(s.features, s.line_offsets)
            share = sum_by(content, s.line_offsets) / np.maximum(s.n_words, 1)
            failed = (s.n_words < MIN_WORDS) | (100 * s.n_repeat_words > MAX_REPEAT_PERCENT * s.n_words)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], *(pa.array(x.astype(np.int64)) for x in (
                    s.n_words, s.word_chars, s.n_symbols, s.n_dup_lines, s.n_repeat_words)),
                 pa.array(failed), pa.array(~failed & (share >= MIN_CONTENT_SHARE)), pa.array(share.astype(np.float64))],
                ["doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed",
                 "kept", "content_share"])

    return documents.select("doc_id", "text").mapInArrow(
        judge, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, n_words long, word_chars long, "
               "n_symbols long, n_dup_lines long, n_repeat_words long, base_failed boolean, kept boolean, "
               "content_share double")
