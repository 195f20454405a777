"""Text scores from a Katz backoff language model over word pairs.

Every word stands for itself, as a context and as what follows. Both orders
use Good-Turing discounts: seen pairs keep their discounted share, and what
that frees goes to the unseen ones in proportion to the lower order, with a
backoff weight for each context that makes it sum to one. The mass that the
lower order frees is split among the estimated number of words never seen.

The log probability of a text is a sum over its words and word pairs: a word
adds its own probability and its backoff weight as a context, and a pair seen
in training adds what it gains over backing off. Null and empty texts are one
end token.

Most pairs occur once, so their table is about as large as the texts. It is
dealt out by hash into parts, whose rows hold many entries each as packed
numbers; that takes a fraction of the disk of a row for each entry. A rare word
has all its pairs in one part, which tells how often it occurs. Only words and
pairs above a fixed share of all tokens, and so few, are sent to every task.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.words import hash_words, mix, pieces, split_words
from carlot.workspace import new_work_dir, write_and_free

# Words (or pairs) above this part of all tokens are broadcast; there can be no more of them than this.
COMMON = 200_000
MAX_DISCOUNTED = 5
# Training tokens for each part of the counted pairs, and of their gains; a task holds a few parts in memory.
PART_TOKENS = 500_000
GAIN_TOKENS = 2_000_000
# Texts are scored in so many turns, so that only this share of their words is on disk at a time.
TURNS = 4
# Gains are stored as multiples of this in 32 bits: up to 32 either way, and closer than single precision.
GAIN_STEP = 2.0 ** -26
PACKED = "part smallint, before binary, word binary, n binary"
GAINS = "part smallint, key binary, gain binary, uses binary"
END = int(mix(np.array([2 ** 63], np.uint64)).view(np.int64)[0])


def _tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and hashes of each text's lower-case words, with an end token after each text."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    ends = offsets[1:] + np.arange(len(texts))
    tokens = np.full(len(words) + len(texts), END, np.int64)
    is_word = np.ones(len(tokens), bool)
    is_word[ends] = False
    tokens[is_word] = hash_words(words).view(np.int64)
    return np.concatenate([[0], ends + 1]), tokens


def _before(tokens: np.ndarray) -> np.ndarray:
    """The token before each one; a text begins after the end of another."""
    return np.concatenate([[END], tokens[:-1]])


def _pair_keys(before: np.ndarray, tokens: np.ndarray) -> np.ndarray:
    """One number for each pair of hashes."""
    bits = before.view(np.uint64)
    return (bits << np.uint64(1) | bits >> np.uint64(63)).view(np.int64) ^ tokens


def _part(keys: np.ndarray, parts: int) -> np.ndarray:
    return ((keys.view(np.uint64) >> np.uint64(20)) % np.uint64(parts)).astype(np.int16)


def _deal(part: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """One row for each part, with the packed values of its entries in their order."""
    order = np.argsort(part, kind="stable")
    part = part[order]
    starts = np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)])
    ends = np.append(starts[1:], len(part))
    packed = [pa.array([c[i:j].tobytes() for i, j in zip(starts, ends)], pa.binary()) for c in (c[order] for c in columns.values())]
    return pa.RecordBatch.from_arrays([pa.array(part[starts]), *packed], ["part", *columns])


def _unpack(rows: pa.Table | pa.RecordBatch, **kinds: type) -> list[np.ndarray]:
    return [np.frombuffer(b"".join(rows[name].to_pylist()), kind) for name, kind in kinds.items()]


def _find(keys: np.ndarray, among: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Which keys are among the sorted ones, and where those are."""
    if not len(among):
        return np.zeros(len(keys), bool), np.zeros(0, np.int64)
    at = np.minimum(np.searchsorted(among, keys), len(among) - 1)
    found = among[at] == keys
    return found, at[found]


def _sums(keys: np.ndarray, *values: np.ndarray) -> tuple[np.ndarray, ...]:
    """The distinct keys, where each key is among them, and the sums of their values."""
    distinct, at = np.unique(keys, return_inverse=True)
    return distinct, at, *(np.bincount(at, v, len(distinct)).astype(float) for v in values)


def _count_words(documents: DataFrame) -> DataFrame:
    """How often each word occurs in all documents."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words, times = np.unique(_tokens(piece["text"])[1], return_counts=True)
            yield pa.RecordBatch.from_arrays([pa.array(words), pa.array(times)], ["word", "n"])

    return documents.select("text").mapInArrow(count, "word long, n long").groupBy("word").agg(F.sum("n").alias("n"))


def _distinct_pairs(before: np.ndarray, words: np.ndarray, n: np.ndarray) -> tuple[np.ndarray, ...]:
    """Each pair once with its sum; equal contexts side by side, since those take little space once compressed."""
    keys = _pair_keys(before, words)
    order = np.argsort(keys)
    keys = keys[order]
    starts = np.flatnonzero(np.append(True, keys[1:] != keys[:-1]))
    n, first = np.add.reduceat(n[order], starts), order[starts]
    order = np.argsort(before[first])
    return before[first][order], words[first][order], n[order]


def _count_pairs(documents: DataFrame, common: np.ndarray, parts: int) -> DataFrame:
    """How often each word pair occurs in all documents, packed by part."""
    shared = documents.sparkSession.sparkContext.broadcast(common)

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            words = _tokens(piece["text"])[1]
            before, words, n = _distinct_pairs(_before(words), words, np.ones(len(words), np.int64))
            by = np.where(_find(words, shared.value)[0], _pair_keys(before, words), words)
            yield _deal(_part(by, parts), before=before, word=words, n=n)

    def count(rows: pa.Table) -> pa.Table:
        before, words, n = _distinct_pairs(*_unpack(rows, before=np.int64, word=np.int64, n=np.int64))
        part = np.full(len(n), rows["part"][0].as_py(), np.int16)
        return pa.Table.from_batches([_deal(part, before=before, word=words, n=n)])

    return documents.select("text").mapInArrow(deal, PACKED).repartition(parts, "part").groupBy("part").applyInArrow(count, PACKED)


def discounts(count_of_counts: np.ndarray) -> np.ndarray:
    """Factor for each count from 0 to ``MAX_DISCOUNTED`` by Good-Turing, larger counts being trusted.

    ``count_of_counts[r]`` is the number of kinds seen ``r`` times. Where the
    estimate breaks down on few data, half a count is taken off instead.
    """
    n, k = count_of_counts.astype(float), MAX_DISCOUNTED
    r = np.arange(k + 1)
    plain = 1 - 0.5 / np.maximum(r, 1)
    with np.errstate(all="ignore"):
        common = (k + 1) * n[k + 1] / n[1]
        factors = ((r + 1) * n[1:k + 2] / (np.maximum(r, 1) * n[:k + 1]) - common) / (1 - common)
    return np.where(np.isfinite(factors) & (factors > 0) & (factors < 1), factors, plain)


def _count_of_counts(counts: DataFrame) -> tuple[np.ndarray, int, int]:
    """Kinds seen 0 to ``MAX_DISCOUNTED + 1`` times, all kinds and all tokens."""
    r = F.least("n", F.lit(MAX_DISCOUNTED + 2)).alias("r")
    rows = counts.groupBy(r).agg(F.sum("kinds").alias("kinds"), F.sum(F.col("n") * F.col("kinds")).alias("tokens")).collect()
    kinds = np.zeros(MAX_DISCOUNTED + 3, np.int64)
    for row in rows:
        kinds[row["r"]] = row["kinds"]
    return kinds[:-1], int(kinds.sum()), sum(row["tokens"] for row in rows)


def _counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """How many pairs of each packed row have each count."""
    for batch in batches:
        n, kinds = np.unique(_unpack(batch, n=np.int64)[0], return_counts=True)
        yield pa.RecordBatch.from_arrays([pa.array(n), pa.array(kinds)], ["n", "kinds"])


def _discounted(n: np.ndarray, factors: np.ndarray) -> np.ndarray:
    """The counts less their discounts."""
    return n * np.append(factors, 1.0)[np.minimum(n, MAX_DISCOUNTED + 1).astype(np.int64)]


@dataclass
class Estimates:
    """Discount factors of words and pairs, the discounted tokens with what they free, and the freed share."""

    words: np.ndarray
    pairs: np.ndarray
    total: float
    freed: float

    def share(self, uses: np.ndarray) -> np.ndarray:
        """Probability of words used so often."""
        return _discounted(uses, self.words) / self.total

    def weights(self, uses: np.ndarray, kept: np.ndarray, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Logarithms of contexts' backoff weights, and of the share that each discounted count of a pair stands for.

        A context keeps at least one count's worth of mass for what it has not seen.
        """
        share = np.minimum(kept / uses, uses / (uses + 1))
        return np.log10((1 - share) / np.maximum(1 - seen, self.freed)), np.log10(share / kept)


@dataclass
class KatzModel:
    """What each word and seen pair adds to a score, and the totals of the training texts.

    ``gains`` has them packed by part (``key, gain, uses``, the last being 0 for
    pairs); ``common`` has the same three for the entries sent to every task.
    """

    gains: DataFrame
    common: tuple[np.ndarray, np.ndarray, np.ndarray]
    parts: int
    tokens: int
    kinds: int
    log_unseen: float


def _gains(pairs: DataFrame, common: tuple[np.ndarray, np.ndarray], parts: int, gain_parts: int, least: float,
           of: Estimates, log_unseen: float) -> tuple[DataFrame, tuple[np.ndarray, np.ndarray, np.ndarray]]:
    """The packed gains of all pairs and rare words, pairs used more than ``least`` times in part -1; and those of common words."""
    context = pairs.sparkSession.sparkContext.broadcast(common)

    def read(batches: Iterator[pa.RecordBatch], of_common: bool) -> Iterator[tuple[np.ndarray, ...]]:
        """Pairs whose context is common, or not: context, its place, word, count and the word's uses."""
        words_in_use, their_uses = context.value
        for batch in batches:
            for i in range(batch.num_rows):
                before, words, n = _unpack(batch.slice(i, 1), before=np.int64, word=np.int64, n=np.int64)
                _, at, uses = _sums(words, n)
                uses = uses[at].astype(np.int64)
                here, at = _find(words, words_in_use)
                uses[here] = their_uses[at]
                here, at = _find(before, words_in_use)
                kept = here if of_common else ~here
                yield before[kept], at, words[kept], n[kept], uses[kept]

    def sum_contexts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, _, _, n, uses in read(batches, True):
            distinct, _, kept, seen = _sums(before, _discounted(n, of.pairs), of.share(uses))
            yield pa.RecordBatch.from_arrays([pa.array(distinct), pa.array(kept), pa.array(seen)], ["word", "kept", "seen"])

    sums = pairs.mapInArrow(sum_contexts, "word long, kept double, seen double").groupBy("word").agg(
        F.sum("kept").alias("kept"), F.sum("seen").alias("seen")).toArrow().sort_by("word")
    backoff, scale = of.weights(common[1], sums["kept"].to_numpy(), sums["seen"].to_numpy())
    weights = pairs.sparkSession.sparkContext.broadcast((backoff, scale))

    def pack(keys: np.ndarray, gain: np.ndarray, uses: np.ndarray, part: np.ndarray) -> pa.RecordBatch:
        return _deal(part, key=keys, gain=np.rint(gain / GAIN_STEP).astype(np.int32), uses=uses)

    def gain_of_pairs(n: np.ndarray, uses: np.ndarray, backoff: np.ndarray, scale: np.ndarray) -> np.ndarray:
        return np.log10(_discounted(n, of.pairs)) + scale - backoff - np.log10(of.share(uses))

    def after_common(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, at, words, n, uses in read(batches, True):
            keys = _pair_keys(before, words)
            yield pack(keys, gain_of_pairs(n, uses, *(w[at] for w in weights.value)), np.zeros_like(n), np.where(n > least, np.int16(-1), _part(keys, gain_parts)))

    def deal_rare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for before, _, words, n, uses in read(batches, False):
            yield _deal(_part(before, parts), before=before, word=words, n=n, uses=uses)

    def after_rare(rows: pa.Table) -> pa.Table:
        before, words, n, uses = _unpack(rows, before=np.int64, word=np.int64, n=np.int64, uses=np.int64)
        contexts, at, own, kept, seen = _sums(before, n, _discounted(n, of.pairs), of.share(uses))
        backoff, scale = of.weights(own, kept, seen)
        keys = np.concatenate([contexts, _pair_keys(before, words)])
        gain = np.concatenate([np.log10(of.share(own)) + backoff - log_unseen, gain_of_pairs(n, uses, backoff[at], scale[at])])
        return pa.Table.from_batches([pack(keys, gain, np.concatenate([own.astype(np.int64), np.zeros_like(n)]), _part(keys, gain_parts))])

    rare = pairs.mapInArrow(deal_rare, f"{PACKED}, uses binary").repartition(parts, "part").groupBy("part").applyInArrow(after_rare, GAINS)
    return pairs.mapInArrow(after_common, GAINS).union(rare), (common[0], np.log10(of.share(common[1])) + backoff - log_unseen, common[1])


def train_katz(documents: DataFrame, folder: str, common: int = COMMON) -> KatzModel:
    """Count the documents' words and word pairs and evaluate them in tables under ``folder``."""
    spark = documents.sparkSession
    write_and_free(_count_words(documents), f"{folder}/words")
    words = spark.read.parquet(f"{folder}/words")
    of_counts, kinds, tokens = _count_of_counts(words.withColumn("kinds", F.lit(1)))
    factors, least = discounts(of_counts), tokens / common
    freed = float((of_counts[:-1] * np.arange(MAX_DISCOUNTED + 1) * (1 - factors)).sum())
    kept, freed = tokens - freed, max(freed, 0.5)
    unseen_kinds = max(1.0, of_counts[1] ** 2 / max(2.0 * of_counts[2], 1.0))
    log_unseen = float(np.log10(freed / (kept + freed) / unseen_kinds))

    often = words.where(F.col("n") > least).toArrow().sort_by("word")
    often = often["word"].to_numpy(), often["n"].to_numpy()
    parts, gain_parts = (min(tokens // size + 1, 2 ** 15 - 1) for size in (PART_TOKENS, GAIN_TOKENS))
    counted = new_work_dir(spark, "pairs")
    write_and_free(_count_pairs(documents, often[0], parts), counted)
    pairs = spark.read.schema(PACKED).parquet(counted)
    pair_factors = discounts(_count_of_counts(pairs.mapInArrow(_counts, "n long, kinds long"))[0])
    estimates = Estimates(factors, pair_factors, kept + freed, freed / (kept + freed))
    gains, of_words = _gains(pairs, often, parts, gain_parts, least, estimates, log_unseen)
    write_and_free(gains, f"{folder}/gains")
    # The counts are no longer needed: an empty table takes their place, and frees their disk.
    spark.createDataFrame([], PACKED).write.mode("overwrite").parquet(counted)

    gains = spark.read.schema(GAINS).parquet(f"{folder}/gains")
    of_pairs = _unpack(gains.where("part < 0").toArrow(), key=np.int64, gain=np.int32, uses=np.int64)
    of_pairs[1] = of_pairs[1] * GAIN_STEP
    keys, *values = (np.concatenate(x) for x in zip(of_words, of_pairs))
    order = np.argsort(keys)
    return KatzModel(gains.where("part >= 0"), (keys[order], *(v[order] for v in values)), gain_parts, tokens, kinds, log_unseen)


def score_texts(documents: DataFrame, model: KatzModel) -> DataFrame:
    """``doc_id, n_tokens, n_known, train_tokens, base_score, score`` of every document.

    ``base_score`` is the unigram score with half a count added to each kind;
    ``score`` is the model's log10 probability of the text.
    """
    spark, folder = documents.sparkSession, new_work_dir(documents.sparkSession, "scores")
    shared = spark.sparkContext.broadcast(model.common)
    turn = F.pmod(F.xxhash64("doc_id", "text"), F.lit(TURNS))
    for k in range(TURNS):
        write_and_free(_score(documents.where(turn == k), model, shared), f"{folder}/{k}")
    return spark.read.parquet(*(f"{folder}/{k}" for k in range(TURNS)))


def _score(documents: DataFrame, model: KatzModel, shared) -> DataFrame:
    log_base_unseen, log_unseen, parts = float(np.log10(0.5 / (model.tokens + 0.5 * (model.kinds + 1)))), model.log_unseen, model.parts
    id_type = documents.schema["doc_id"].dataType.simpleString()
    names = ["row", "doc_id", "n_tokens", "known", "base", "score"]

    def deal(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """What is known here of each text, and the other words and pairs by part."""
        common, gains, uses = shared.value
        for piece in pieces(batches):
            offsets, tokens = _tokens(piece["text"])
            n, lengths, rows = piece.num_rows, np.diff(offsets), piece["row"].to_numpy()
            texts = np.tile(np.repeat(np.arange(n), lengths), 2)
            keys = np.concatenate([tokens, _pair_keys(_before(tokens), tokens)])
            here, at = _find(keys, common)
            add = lambda values: np.bincount(texts[here], values[at], n).astype(float)
            own = [piece["row"], piece["doc_id"], pa.array(lengths), pa.array(add(uses > 0)),
                   pa.array(lengths * log_base_unseen + add(np.log10(2.0 * uses + 1))), pa.array(lengths * log_unseen + add(gains))]
            own = pa.ListArray.from_arrays(pa.array([0, n], pa.int32()), pa.StructArray.from_arrays(own, names))
            texts, keys = texts[~here], keys[~here]
            order = np.argsort(keys)
            texts, keys = texts[order], keys[order]
            dealt = _deal(_part(keys, parts), key=keys, text=(rows[texts] - rows[0]).astype(np.int32))
            first = pa.array(np.full(dealt.num_rows, rows[0]))
            yield pa.RecordBatch.from_arrays([*dealt.columns, first, pa.nulls(dealt.num_rows, own.type)], ["part", "key", "text", "first", "own"])
            yield pa.RecordBatch.from_arrays([pa.array([rows[0] % parts], pa.int16()), pa.array([b""]), pa.array([b""]), pa.array(rows[:1]), own],
                                             ["part", "key", "text", "first", "own"])

    def look_up(asked: pa.Table, gains: pa.Table) -> pa.Table:
        """What the words and pairs of this part add to each text, packed by the piece that asked."""
        known, gain, uses = _unpack(gains, key=np.int64, gain=np.int32, uses=np.int64)
        order = np.argsort(known)
        keys, texts = _unpack(asked, key=np.int64, text=np.int32)
        first = asked["first"].to_numpy()
        rows = texts + np.repeat(first, pc.binary_length(asked["key"]).to_numpy() // 8)
        # What training has not seen adds nothing.
        here, at = _find(keys, known[order])
        gain, uses = gain[order][at] * GAIN_STEP, uses[order][at]
        rows, _, *sums = _sums(rows[here], uses > 0, np.log10(2.0 * uses + 1), gain)
        first = np.unique(first)
        added = _deal(first[np.searchsorted(first, rows, "right") - 1], row=rows, **dict(zip(names[3:], sums)))
        added = pa.Table.from_batches([added]).append_column("own", pa.nulls(added.num_rows, asked["own"].type))
        own = asked.filter(pc.is_valid(asked["own"]))
        nothing = pa.array([b""] * own.num_rows, pa.binary())
        return pa.concat_tables([added, pa.Table.from_arrays([own["first"], *[nothing] * 4, own["own"]], added.column_names)])

    def total(found: pa.Table) -> pa.Table:
        """The scores of one piece's texts."""
        rows, ids, lengths, *own = pc.list_flatten(found["own"]).combine_chunks().flatten()
        at, *added = _unpack(found, row=np.int64, known=float, base=float, score=float)
        at = np.searchsorted(rows.to_numpy(), at)
        known, base, score = (o.to_numpy() + np.bincount(at, a, len(rows)) for o, a in zip(own, added))
        return pa.Table.from_arrays([ids, lengths, pa.array(known.astype(np.int64)), pa.array(np.full(len(rows), tokens)), pa.array(base), pa.array(score)],
                                    ["doc_id", "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    tokens, own_type = model.tokens, f"array<struct<row: bigint, doc_id: {id_type}, n_tokens: bigint, known: double, base: double, score: double>>"
    asked = documents.select("doc_id", "text", F.monotonically_increasing_id().alias("row")).mapInArrow(
        deal, f"part smallint, key binary, text binary, first long, own {own_type}")
    found = asked.groupBy("part").cogroup(model.gains.groupBy("part")).applyInArrow(
        look_up, f"part long, row binary, known binary, base binary, score binary, own {own_type}")
    return found.groupBy("part").applyInArrow(
        total, f"doc_id {id_type}, n_tokens long, n_known long, train_tokens long, base_score double, score double")
