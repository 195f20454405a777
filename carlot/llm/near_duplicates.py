"""Groups of near-duplicate documents, by sketches, banding and an exact check.

A document is the set of its distinct five-word shingles (A-Z lower-cased;
with fewer words, the whole sequence is the one shingle). Fast similarity
sketching fills a fixed number of bins: in each of the first rounds every
shingle is thrown into one random bin, and only empty bins take a value; a
second series of rounds throws all shingles into one bin after the other, so
every bin is filled in the end. Bins are joined into bands, documents that
share a band are candidates, and links are confirmed on full shingle sets.

Equal sets are one node from the start, so exact copies cost one row. In a
band, nodes are first compared with one leader each; nodes left outside the
band's main group are then compared with all others of the band, block by
block, and only the links found leave the task. Null and empty texts have
no shingles, link with nothing and stay on their own. A component is named by
its smallest id; null ids count as larger than any.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.contamination import text_key
from carlot.llm.joins import broadcast_within
from carlot.llm.words import SMALL_PIECE_BYTES, hash_windows, hash_words, mix, pieces, split_words, sum_by
from carlot.operators.components import min_label_components
from carlot.workspace import materialize

SHINGLE_WORDS = 5
SIMILAR_PERCENT = 85
BANDS = 40
# How likely a pair that is just similar enough may be to share no band.
MAX_MISSED = 1e-5
# A task holds the sets of at most two such blocks at a time.
BLOCK_SHINGLES = 500_000
EMPTY = np.uint64(2 ** 64 - 1)


def shingle_sets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Offsets and hashes of every text's distinct shingles."""
    offsets, words = split_words(pc.ascii_lower(pc.fill_null(texts, "")))
    hashes, lengths = hash_words(words), np.diff(offsets)
    counts = np.where(lengths >= SHINGLE_WORDS, lengths - SHINGLE_WORDS + 1, np.minimum(lengths, 1))
    owners = np.repeat(np.arange(len(lengths)), counts)
    first = np.repeat(offsets[:-1] - np.concatenate([[0], np.cumsum(counts)[:-1]]), counts) + np.arange(len(owners))
    padded = np.concatenate([hashes, np.zeros(SHINGLE_WORDS, np.uint64)])
    shingles = hash_windows(padded, SHINGLE_WORDS)[first]
    for k in np.flatnonzero((lengths > 0) & (lengths < SHINGLE_WORDS)):
        own = np.concatenate([hashes[offsets[k]:offsets[k + 1]], np.zeros(SHINGLE_WORDS - lengths[k], np.uint64)])
        shingles[np.searchsorted(owners, k)] = hash_windows(own, SHINGLE_WORDS)[0]
    order = np.lexsort((shingles, owners))
    owners, shingles = owners[order], shingles[order]
    new = np.ones(len(order), bool)
    new[1:] = (owners[1:] != owners[:-1]) | (shingles[1:] != shingles[:-1])
    return np.concatenate([[0], np.cumsum(np.bincount(owners[new], minlength=len(lengths)))]), shingles[new]


def sketches(offsets: np.ndarray, shingles: np.ndarray, size: int) -> np.ndarray:
    """``size`` bins per set; two sets agree in a bin with about the probability of their similarity."""
    n = len(offsets) - 1
    bins = np.full((n, size), EMPTY)
    flat = bins.reshape(-1)
    owners = np.repeat(np.arange(n), np.diff(offsets))
    for k in range(2 * size):
        if not len(owners):
            break
        values = mix(shingles + np.uint64((k + 1) * 0xD1342543DE82EF95 % 2 ** 64))
        bin_of = (values % np.uint64(size)).astype(np.int64) if k < size else np.full(len(owners), k - size)
        slots = owners * size + bin_of
        free = flat[slots] == EMPTY
        np.minimum.at(flat, slots[free], values[free])
        if free.any():
            unfinished = (bins == EMPTY).any(1)[owners]
            owners, shingles = owners[unfinished], shingles[unfinished]
    return bins


def band_rows(similar_percent: int) -> int:
    """The most bins a band may have so that pairs of this similarity are still found."""
    rows = 1
    while (1 - (similar_percent / 100) ** (rows + 1)) ** BANDS <= MAX_MISSED:
        rows += 1
    return rows


def describe_sets(documents: DataFrame, similar_percent: int) -> DataFrame:
    """``doc_id, text_key, node, n_shingles, bands`` of every document; node and bands are null without shingles."""
    rows = band_rows(similar_percent)

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=SMALL_PIECE_BYTES):
            offsets, shingles = shingle_sets(piece["text"])
            sizes = np.diff(offsets)
            nodes = mix(sum_by(mix(shingles), offsets) + sizes.astype(np.uint64)).view(np.int64)
            bins = sketches(offsets, shingles, rows * BANDS).reshape(len(sizes), BANDS, rows)
            bands = np.broadcast_to(np.arange(BANDS, dtype=np.uint64), bins.shape[:2]).copy()
            for k in range(rows):
                bands = mix(bands + bins[:, :, k])
            lists = pa.ListArray.from_arrays(pa.array(np.arange(len(sizes) + 1, dtype=np.int32) * BANDS),
                                             pa.array(bands.view(np.int64).ravel()))
            real = pa.array(sizes > 0)
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], piece["text_key"], pc.if_else(real, pa.array(nodes), None), pa.array(sizes.astype(np.int64)),
                 pc.if_else(real, lists, None)], ["doc_id", "text_key", "node", "n_shingles", "bands"])

    keyed = documents.select("doc_id", "text", text_key(F.col("text")).alias("text_key"))
    return keyed.mapInArrow(describe, f"doc_id {keyed.schema['doc_id'].dataType.simpleString()}, text_key struct<a: bigint, b: bigint>, "
                                      "node long, n_shingles long, bands array<bigint>")


def texts_of(wanted: DataFrame, nodes: DataFrame, documents: DataFrame) -> DataFrame:
    """``node, text``: one text of every wanted node."""
    keys = materialize(nodes.join(wanted.distinct(), "node").select("node", "text_key"))
    return (documents.select("text", text_key(F.col("text")).alias("text_key")).join(broadcast_within(keys), "text_key")
            .groupBy("node").agg(F.first("text").alias("text")))


def confirm_links(pairs: DataFrame, nodes: DataFrame, documents: DataFrame, similar_percent: int) -> DataFrame:
    """The pairs ``a, b`` of nodes whose full shingle sets are similar enough."""

    def confirm(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, lambda batch: batch["text_a"], SMALL_PIECE_BYTES):
            n = piece.num_rows
            sets = [shingle_sets(piece[name]) for name in ("text_a", "text_b")]
            owners = np.concatenate([np.repeat(np.arange(n), np.diff(offsets)) for offsets, _ in sets])
            shingles = np.concatenate([hashes for _, hashes in sets])
            order = np.lexsort((shingles, owners))
            owners, shingles = owners[order], shingles[order]
            both = np.bincount(owners[1:][(owners[1:] == owners[:-1]) & (shingles[1:] == shingles[:-1])], minlength=n)
            either = sum(np.diff(offsets) for offsets, _ in sets) - both
            yield piece.select(["a", "b"]).filter(pa.array(100 * both >= similar_percent * either))

    texts = texts_of(pairs.select(F.col("a").alias("node")).union(pairs.select(F.col("b").alias("node"))), nodes, documents)
    # The leaders (a) are few: the texts of the others move to them.
    with_b = pairs.join(texts.select(F.col("node").alias("b"), F.col("text").alias("text_b")), "b")
    return (with_b.join(texts.select(F.col("node").alias("a"), F.col("text").alias("text_a")), "a")
            .select("a", "b", "text_a", "text_b").mapInArrow(confirm, "a long, b long"))


def _cells(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The rows of one cell at a time, from batches sorted by cell."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        cells = batch["cell"].to_numpy()
        edges = [0, *(np.flatnonzero(cells[1:] != cells[:-1]) + 1), len(cells)]
        for start, stop in zip(edges[:-1], edges[1:]):
            if start == stop:
                continue
            if held and held[0]["cell"][0].as_py() != cells[start]:
                yield pa.concat_batches(held)
                held = []
            held.append(batch.slice(start, stop - start))
    if held:
        yield pa.concat_batches(held)


def link_groups(members: DataFrame, groups: DataFrame, nodes: DataFrame, documents: DataFrame, similar_percent: int) -> DataFrame:
    """Links ``a, b`` between different groups that meet in a band, at least one for every two groups that have any.

    Nodes of a band's largest group need no comparison with each other. A band
    is cut into blocks by the size of its sets, and each pair of blocks is a
    cell of its own, so no task holds a large band whole.
    """

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for cell in _cells(batches):
            node, group, main = (cell[name].to_numpy() for name in ("node", "group", "main"))
            sizes = cell["shingles"].value_lengths().to_numpy().astype(np.int64)
            offsets = np.concatenate([[0], np.cumsum(sizes)])
            distinct, codes = np.unique(cell["shingles"].flatten().to_numpy(), return_inverse=True)
            own = np.zeros(len(distinct), bool)
            for k in np.flatnonzero(group != main):
                mine = codes[offsets[k]:offsets[k + 1]]
                own[mine] = True
                both = np.add.reduceat(own[codes], offsets[:-1], dtype=np.int64)
                own[mine] = False
                linked = np.flatnonzero((100 * both >= similar_percent * (sizes + sizes[k] - both)) & (group != group[k]))
                if len(linked):
                    linked = linked[np.unique(group[linked], return_index=True)[1]]
                    yield pa.RecordBatch.from_arrays([pa.array(np.full(len(linked), node[k])), pa.array(node[linked])], ["a", "b"])

    def describe(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for piece in pieces(batches, size=SMALL_PIECE_BYTES):
            offsets, shingles = shingle_sets(piece["text"])
            lists = pa.ListArray.from_arrays(pa.array(offsets.astype(np.int32)), pa.array(shingles.view(np.int64)))
            yield pa.RecordBatch.from_arrays([piece["node"], lists], ["node", "shingles"])

    grouped = members.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node"))
    # Bands with the same members would give the same links: one of them is enough.
    bands = (grouped.groupBy("band", "group")
             .agg(F.count("*").alias("n"), F.sum("size").alias("size"), F.bit_xor(F.xxhash64("node")).alias("members"))
             .groupBy("band").agg(F.max_by("group", F.struct("n", "group")).alias("main"), F.count("*").alias("groups"),
                                  F.sum("n").alias("n"), F.bit_xor("members").alias("members"),
                                  F.ceil(F.sum("size") / BLOCK_SHINGLES).alias("blocks"))
             .where("groups > 1").dropDuplicates(["n", "members"]).select("band", "main", "blocks"))
    mixed = materialize(grouped.join(bands, "band").select("band", "node", "group", "main", "blocks"))
    sets = texts_of(mixed.select("node"), nodes, documents).mapInArrow(describe, "node long, shingles array<bigint>")
    block = F.pmod(F.xxhash64("node"), F.col("blocks"))
    cells = F.transform(F.sequence(F.lit(0).cast("long"), F.col("blocks") - 1),
                        lambda other: F.xxhash64("band", F.least(block, other), F.greatest(block, other)))
    return (mixed.withColumn("cell", F.explode(cells)).join(sets, "node").select("cell", "node", "group", "main", "shingles")
            .repartition("cell").sortWithinPartitions("cell").mapInArrow(compare, "a long, b long"))


def _components(links: DataFrame) -> DataFrame:
    """``node, group`` of every linked node."""
    ends = links.select(F.explode(F.array("a", "b")).alias("id"), F.xxhash64("a", "b").alias("key"))
    return min_label_components(ends.select("id").distinct(), ends).select(F.col("id").alias("node"), F.col("cluster_id").alias("group"))


def group_near_duplicates(documents: DataFrame, similar_percent: int = SIMILAR_PERCENT) -> DataFrame:
    """``doc_id, text_key, n_shingles, component_id, kept`` for every document; pairs from ``similar_percent`` up are linked."""
    described = materialize(describe_sets(documents, similar_percent))
    nodes = materialize(described.where("node IS NOT NULL").groupBy("node").agg(
        F.min("doc_id").alias("first_id"), F.min("text_key").alias("text_key"), F.first("n_shingles").alias("size")))
    bands = described.where("node IS NOT NULL").groupBy("node").agg(F.first("bands").alias("bands"), F.first("n_shingles").alias("size"))
    members = bands.select("node", "size", F.explode("bands").alias("band"))
    leaders = members.groupBy("band").agg(F.min("node").alias("leader"), F.max("node").alias("other")).where("leader < other")
    members = materialize(members.join(leaders.select("band", "leader"), "band"))

    first = members.where("node != leader").select(F.col("leader").alias("a"), F.col("node").alias("b")).distinct()
    links = materialize(confirm_links(first, nodes, documents, similar_percent))
    groups = _components(links)
    more = materialize(link_groups(members, groups, nodes, documents, similar_percent))
    if not more.isEmpty():
        groups = _components(links.union(more))

    named = nodes.join(groups, "node", "left").withColumn("group", F.coalesce("group", "node")).select("node", "first_id", "group")
    names = named.groupBy("group").agg(F.min("first_id").alias("component_id"))
    component = F.when(F.col("node").isNull(), F.col("doc_id")).otherwise(F.col("component_id"))
    return (described.select("doc_id", "text_key", "node", "n_shingles")
            .join(named.join(names, "group").select("node", "component_id"), "node", "left")
            .select("doc_id", "text_key", "n_shingles", component.alias("component_id"))
            .withColumn("kept", F.equal_null("doc_id", "component_id")))
