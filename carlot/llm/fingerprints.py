"""Groups of documents whose SimHash fingerprints differ in few bits.

A document's fingerprint has a bit set where more than half of its shingle
hashes have it (XXH64 of the words joined by one space; repeats count). To
find the fingerprints within ``distance`` bits of each other, the 64 bits are
cut into ``distance + 1`` segments on a ring. By the pigeonring principle two
such fingerprints have a segment from which every chain of ``n`` consecutive
segments differs in at most ``n - 1`` bits: the first segment agrees, the
first two differ in one bit at most, the first three in two. Fingerprints meet
in a bucket when the first two budgets hold, the third prunes the pairs of a
bucket, and what is left is checked on all 64 bits.

Equal fingerprints are one node from the start. A bucket emits links that
connect its members, not all of its pairs, and a bucket too large for one task
is compared block by block. Every row keeps its own result: null and empty
texts have fingerprint zero, and rows that repeat an id stay apart. A
component is named by its smallest id, null only if it has no id at all.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.words import pieces, split_words
from carlot.operators.components import min_label_components
from carlot.workspace import store

SHINGLE_WORDS = 4
HASH_SEED = 42
MAX_DISTANCE = 4
# A task compares at most two such blocks of fingerprints (8 bytes each) at a time.
BLOCK_ROWS = 1_000_000
# Shingles whose bits are counted at once.
COUNT_ROWS = 1 << 16
# Buckets up to this size are compared by shifting whole columns against each other.
SMALL_BUCKET = 6


def shingle_hashes(texts: pa.Array, size: int = SHINGLE_WORDS) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every shingle and the row of the text that holds it."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    end, space = (pa.scalar(text, pa.large_string()) for text in ("", " "))
    spaced = pa.concat_arrays([pc.binary_join_element_wise(words.cast(pa.large_string()), end, space)])
    _, ends, data = spaced.buffers()
    ends = np.frombuffer(ends, np.int64)[spaced.offset:spaced.offset + len(spaced) + 1] if len(spaced) else np.zeros(1, np.int64)
    data = data.to_pybytes() if len(spaced) else b""
    lengths = np.diff(offsets)
    counts = np.where(lengths >= size, lengths - size + 1, np.minimum(lengths, 1))
    owners = np.repeat(np.arange(len(lengths)), counts)
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(owners))
    last = np.minimum(first + size, offsets[1:][owners])
    spans = zip(ends[first].tolist(), (ends[last] - 1).tolist())
    return np.fromiter((xxhash.xxh64_intdigest(data[a:b], HASH_SEED) for a, b in spans), np.uint64, len(owners)), owners


def majority_bits(hashes: np.ndarray, owners: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` owners, the bits set in over half of its hashes."""
    ones = np.zeros((n, 64), np.int64)
    for start in range(0, len(hashes), COUNT_ROWS):
        part, own = hashes[start:start + COUNT_ROWS], owners[start:start + COUNT_ROWS]
        edges = np.concatenate([[0], np.flatnonzero(own[1:] != own[:-1]) + 1])
        bits = np.unpackbits(part.view(np.uint8).reshape(-1, 8), axis=1)
        ones[own[edges]] += np.add.reduceat(bits, edges, axis=0, dtype=np.int64)
    set_bits = 2 * ones > np.bincount(owners, minlength=n)[:, None]
    return np.packbits(set_bits, axis=1).reshape(-1).view(np.uint64)


def fingerprint_documents(documents: DataFrame) -> DataFrame:
    """``doc_id, fingerprint`` of every document; the fingerprint's 64 bits are a signed long."""

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches):
            bits = majority_bits(*shingle_hashes(piece["text"]), piece.num_rows)
            yield pa.RecordBatch.from_arrays([piece["doc_id"], pa.array(bits.view(np.int64))], ["doc_id", "fingerprint"])

    kind = documents.schema["doc_id"].dataType.simpleString()
    return documents.select("doc_id", "text").mapInArrow(describe, f"doc_id {kind}, fingerprint long")


def segment_masks(distance: int) -> list[int]:
    """The 64 bits cut into ``distance + 1`` runs of nearly equal length."""
    edges = [64 * k // (distance + 1) for k in range(distance + 2)]
    return [(1 << high) - (1 << low) for low, high in zip(edges[:-1], edges[1:])]


def _signed(mask: int) -> int:
    return mask - (1 << 64) if mask >> 63 else mask


def chain_starts(distance: int) -> dict[int, int]:
    """The bits that members of a bucket share, for every kind of bucket, and the segment from which its chains start.

    The bits are those of that segment and its neighbour but for one bit, so
    that fingerprints that differ there still meet.
    """
    segments = segment_masks(distance)
    starts = {}
    for k, segment in enumerate(segments):
        after = segments[(k + 1) % len(segments)]
        starts |= {_signed((segment | after) ^ (1 << bit)): k for bit in range(64) if after >> bit & 1}
    return starts


def ring_buckets(nodes: DataFrame, distance: int) -> DataFrame:
    """``mask, block, fingerprint``: rows equal in mask, block and the masked bits share a bucket."""
    starts = chain_starts(distance)
    kinds = [F.struct(F.lit(_signed(segment)).alias("segment"), F.array(*[F.lit(m) for m, start in starts.items() if start == k]).alias("masks"))
             for k, segment in enumerate(segment_masks(distance))]
    rows = (nodes.select("fingerprint", F.explode(F.array(*kinds)).alias("kind")).select("fingerprint", "kind.*")
            .withColumn("agreed", F.col("fingerprint").bitwiseAND(F.col("segment"))))
    # At most (distance + 1) / BLOCK_ROWS as many rows as there are fingerprints.
    crowded = (rows.groupBy("segment", "agreed").count().where(F.col("count") > BLOCK_ROWS)
               .select("segment", "agreed", F.ceil(F.col("count") / BLOCK_ROWS).alias("blocks")))
    blocks = F.coalesce("blocks", F.lit(1).cast("long"))
    own = F.pmod(F.xxhash64("fingerprint"), blocks)
    cells = F.transform(F.sequence(F.lit(0).cast("long"), blocks - 1),
                        lambda other: F.least(own, other) * blocks + F.greatest(own, other))
    return (rows.join(F.broadcast(crowded), ["segment", "agreed"], "left")
            .select("masks", "fingerprint", F.explode(cells).alias("block"))
            .select(F.explode("masks").alias("mask"), "block", "fingerprint"))


class RingCheck:
    """The tests that a pair of one bucket must pass, the cheaper pruning first."""

    def __init__(self, distance: int):
        segments = segment_masks(distance)
        self.distance, self.length = distance, min(3, len(segments))
        self.chains = np.array([sum({segments[(k + j) % len(segments)] for j in range(self.length)})
                                for k in range(len(segments))], np.uint64)

    def linked(self, a: np.ndarray, b: np.ndarray, start: np.ndarray) -> np.ndarray:
        """Positions at which ``a`` and ``b`` are close enough."""
        differing = a ^ b
        in_budget = np.flatnonzero(np.bitwise_count(differing & self.chains[start]) < self.length)
        return in_budget[np.bitwise_count(differing[in_budget]) <= self.distance]


def connect_bucket(members: np.ndarray, start: int, check: RingCheck) -> tuple[np.ndarray, np.ndarray]:
    """Links that join all members of a bucket that are reachable from each other, at most one a member."""
    left, waiting, sources, targets = np.unique(members), [], [], []
    while len(left):
        if not waiting:
            waiting.append(left[-1])
            left = left[:-1]
        node = waiting.pop()
        found = check.linked(left, node, start)
        if len(found):
            sources.append(np.full(len(found), node))
            targets.append(left[found])
            waiting.extend(left[found])
            left = np.delete(left, found)
    return np.concatenate([np.zeros(0, np.uint64), *sources]), np.concatenate([np.zeros(0, np.uint64), *targets])


def link_buckets(buckets: DataFrame, distance: int) -> DataFrame:
    """``a, b``: fingerprints within ``distance`` bits, enough of them to connect every bucket."""
    check, starts = RingCheck(distance), chain_starts(distance)
    masks = np.array(sorted(starts), np.int64)
    start_of = np.array([starts[mask] for mask in masks.tolist()])

    def links_of(edges: np.ndarray, start: np.ndarray, bits: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
        sizes = np.diff(edges)
        bucket = np.repeat(np.arange(len(sizes)), sizes)
        small = sizes[bucket] <= SMALL_BUCKET
        for shift in range(1, min(SMALL_BUCKET, len(bits))):
            at = np.flatnonzero(small[shift:] & (bucket[shift:] == bucket[:-shift]))
            at = at[check.linked(bits[at], bits[at + shift], start[at])]
            yield bits[at], bits[at + shift]
        for k in np.flatnonzero(sizes > SMALL_BUCKET):
            yield connect_bucket(bits[edges[k]:edges[k + 1]], start[edges[k]], check)

    def connect(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held = np.zeros((3, 0), np.int64)
        for batch in chain(batches, [None]):
            if batch is not None:
                held = np.concatenate([held, [batch[name].to_numpy() for name in ("mask", "block", "fingerprint")]], 1)
            if not held.shape[1]:
                continue
            mask, block, bits = held
            shared = np.stack([mask, block, mask & bits])
            edges = np.concatenate([[0], np.flatnonzero((shared[:, 1:] != shared[:, :-1]).any(0)) + 1, [len(bits)]])
            if batch is not None:
                edges = edges[:-1]  # the last bucket may go on in the next batch
            start = start_of[np.searchsorted(masks, mask)]
            for a, b in links_of(edges, start[:edges[-1]], bits[:edges[-1]].view(np.uint64)):
                if len(a):
                    yield pa.RecordBatch.from_arrays([pa.array(x.view(np.int64)) for x in (np.minimum(a, b), np.maximum(a, b))], ["a", "b"])
            held = held[:, edges[-1]:]

    bucket = ["mask", "block", "shared"]
    return (buckets.withColumn("shared", F.col("mask").bitwiseAND(F.col("fingerprint")))
            .repartition(*bucket).sortWithinPartitions(*bucket).select("mask", "block", "fingerprint")
            .mapInArrow(connect, "a long, b long"))


def group_fingerprints(described: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every row of a stored ``doc_id, fingerprint`` table."""
    nodes = store(described.groupBy("fingerprint").agg(F.min("doc_id").alias("first_id")), "fingerprints")
    links = store(link_buckets(ring_buckets(nodes, distance), distance).distinct(), "fingerprint-links")
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.xxhash64("a", "b").alias("key"))
    groups = min_label_components(ends.select("id").distinct(), ends).select(F.col("id").alias("fingerprint"), "cluster_id")
    named = nodes.join(groups, "fingerprint", "left").withColumn("group", F.coalesce("cluster_id", "fingerprint"))
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    # Both sides are stored tables, so adaptive execution can split a fingerprint that very many documents share.
    components = store(named.join(names, "group").select("fingerprint", "component_id"), "fingerprint-components")
    return described.join(components, "fingerprint").select("doc_id", "fingerprint", "component_id")


def group_similar(documents: DataFrame, distance: int = MAX_DISTANCE) -> DataFrame:
    """``doc_id, fingerprint, component_id`` of every document; fingerprints at most ``distance`` bits apart are linked."""
    return group_fingerprints(store(fingerprint_documents(documents), "document-fingerprints"), distance)
