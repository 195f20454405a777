"""Fingerprint groups, hard negatives and source divergence against plain Python versions.

All rows are made up for the tests: null and empty texts, repeated rows and
ids, ties, and extra columns whose names clash with those of the operators.
"""

import random
import re
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from carlot.llm import divergence, fingerprints, hard_negatives, queries

CLASHES = "n long, share string, block string, fingerprint string, place long"


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


@pytest.fixture(scope="module")
def documents(spark):
    rng = random.Random(11)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(120)]
    bases = [" ".join(rng.choices(vocabulary, k=400)) for _ in range(4)]
    texts = [None, "", " \n\t", "one", "Two Words", "don't stop now", *bases, bases[0].upper(), "x " * 500]
    for base in bases * 12:
        changed = base.split(" ")
        for _ in range(rng.randint(1, 4)):
            changed[rng.randrange(400)] = rng.choice(vocabulary)
        texts.append("  ".join(changed))
    texts += [" ".join(rng.choices(vocabulary, k=30)) for _ in range(40)]
    rows = [(k, t, rng.choice(["aa", "aa", "bb", None]), rng.choice(["s1", "s2", "s3", None]), 1, "clash", "clash", "clash", 2)
            for k, t in enumerate(texts)]
    rows += [rows[7], (3, texts[8], "cc", "alone", None, None, None, None, None), (None, texts[9], "aa", "s1", 1, "", "", "", 0)]
    return spark.createDataFrame(rows, f"doc_id long, text string, lang string, source string, {CLASHES}").repartition(3)


def fingerprint(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", lower(text))
    shingles = [" ".join(words[k:k + 4]) for k in range(max(len(words) - 3, 1))] if words else []
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << bit for bit in range(64) if 2 * sum(h >> bit & 1 for h in hashes) > len(hashes))


def components(values, distance):
    """The smallest id that each position reaches over values that differ in few enough bits."""
    label = list(range(len(values)))
    for a in range(len(values)):
        for b in range(a):
            if (values[a] ^ values[b]).bit_count() <= distance and label[a] != label[b]:
                old, new = label[a], label[b]
                label = [new if x == old else x for x in label]
    return label


def test_fingerprint_groups_match_plain_python(documents):
    rows = documents.select("doc_id", "text").collect()
    values = [fingerprint(r.text) for r in rows]
    labels, smallest = components(values, 4), {}
    for r, label in zip(rows, labels):
        ids = [x for x in (smallest.get(label), r.doc_id) if x is not None]
        smallest[label] = min(ids, default=None)
    want = Counter((r.doc_id, v - (v >> 63 << 64), smallest[label]) for r, v, label in zip(rows, values, labels))
    assert Counter(tuple(r) for r in fingerprints.group_similar(documents).collect()) == want
    assert len(smallest) < len(set(values)) < len(rows)


@pytest.mark.parametrize("distance, block, small", [(4, 40, 6), (3, 7, 1), (1, 1_000_000, 3)])
def test_links_connect_what_is_near(spark, monkeypatch, distance, block, small):
    monkeypatch.setattr(fingerprints, "BLOCK_ROWS", block)
    monkeypatch.setattr(fingerprints, "SMALL_BUCKET", small)
    rng = random.Random(distance)
    values = {0, 1, 2 ** 64 - 1, 1 << 63}
    for _ in range(12):
        value = rng.getrandbits(64)
        for _ in range(25):  # a chain whose ends are far apart
            values.add(value)
            for _ in range(rng.randint(1, distance + 1)):
                value ^= 1 << rng.randrange(64)
    values = sorted(values)
    nodes = spark.createDataFrame([(k, v - (v >> 63 << 64)) for k, v in enumerate(values)], "doc_id long, fingerprint long")
    got = {r.doc_id: r.component_id for r in fingerprints.group_fingerprints(nodes, distance).collect()}
    labels = components(values, distance)
    assert got == {k: labels.index(label) for k, label in enumerate(labels)}


def test_fingerprints_of_no_documents(documents):
    assert fingerprints.group_similar(documents.limit(0)).collect() == []


def plain_negatives(rows):
    """``rows``: id -> (label, integer vector)."""
    found = []
    for anchor, (label, vector) in rows.items():
        if anchor % 100:
            continue
        scored = sorted((-sum(a * b for a, b in zip(vector, other)), row) for row, (_, other) in rows.items() if row != anchor)
        for score, positive in [x for x in scored if rows[x[1]][0] == label][:5]:
            hits = [(s, row) for s, row in scored if rows[row][0] != label and -30 * score <= -100 * s <= -90 * score][:10]
            found += [(anchor, positive, k + 1, row, -score, -s) for k, (s, row) in enumerate(hits)]
    return Counter(found)


@pytest.fixture(scope="module")
def embeddings(spark):
    rng = np.random.default_rng(3)
    rows = []
    for k in range(-300, 900):
        vector = (rng.normal(size=6) + (k % 4 == np.arange(6))).round(2).tolist()
        rows.append((k, vector, int(k % 4), "clash"))
    rows += [rows[300], (1001, None, 1, ""), (1002, [1.0, None], 1, ""), (1003, [float("nan")] * 6, 1, ""), (1004, [float("inf")] * 6, 1, ""),
             (1005, [1.0] * 6, None, ""), (None, [1.0] * 6, 1, ""), (1100, [0.0] * 6, 2, ""), (1006, [0.5], 2, ""), (1200, [], 3, "")]
    return spark.createDataFrame(rows, "id long, vector array<double>, label int, score string").repartition(5)


def usable(rows):
    whole = {r.id: (r.label, r.vector) for r in rows if r.id is not None and r.label is not None and r.vector is not None
             and all(x is not None and np.isfinite(x) for x in r.vector)}
    return {k: (label, [int(np.floor(256 * x)) for x in vector]) for k, (label, vector) in whole.items()}


@pytest.mark.parametrize("wave_numbers, pending", [(1_000_000, 200_000), (30, 10)])
def test_hard_negatives_match_plain_python(embeddings, monkeypatch, wave_numbers, pending):
    monkeypatch.setattr(hard_negatives, "WAVE_NUMBERS", wave_numbers)
    monkeypatch.setattr(hard_negatives, "PENDING_ROWS", pending)
    got = hard_negatives.mine_hard_negatives(embeddings, "id", F.col("label"), "vector", F.col("id") % 100 == 0)
    want = plain_negatives(usable(embeddings.collect()))
    assert want and Counter(tuple(r) for r in got.collect()) == want


def test_hard_negatives_of_no_rows(embeddings):
    assert hard_negatives.mine_hard_negatives(embeddings.limit(0), "id", F.col("label"), "vector", F.col("id") % 100 == 0).collect() == []


def test_scores_beyond_exact_floats():
    a, b = np.array([[2.0 ** 40, 1.0]]), np.array([[2.0 ** 20, 1.0], [2.0 ** 60, 0.0]])
    assert hard_negatives.integer_scores(a, b).tolist() == [[2 ** 60 + 1, 2 ** 63 - 1]]


def plain_audit(rows, least=10, top=10):
    share = lambda n, total, v: 1 + 10 ** 9 * (n + 2) // (total + 2 * v)
    part = lambda p, q: (p - q) ** 2 // (p + q)
    counts, docs = defaultdict(Counter), defaultdict(Counter)
    for r in rows:
        terms = re.findall(r"[^\x00-\x40\x5B-\x60\x7B-\x7F]+", lower(r.text))
        counts[r.lang or "", r.source or ""].update(terms)
        docs[r.lang or ""].update(set(terms))
    found = []
    for lang, source in counts:
        kept = [t for t, n in docs[lang].items() if n >= least]
        ours = {s: c for (other, s), c in counts.items() if other == lang}
        whole = sum(ours.values(), Counter())
        shares = {s: {t: share(c[t], sum(c[x] for x in kept), len(kept)) for t in kept} for s, c in [*ours.items(), (None, whole)]}
        p = shares[source]
        pairs = [(s, sum(part(p[t], shares[s][t]) for t in kept)) for s in ours if s != source]
        terms = [(t, part(p[t], shares[None][t])) for t in kept if ours[source][t] and p[t] > shares[None][t]]
        for name, items, limit in (("pair", pairs, None), ("term", terms, top)):
            ranked = sorted(items, key=lambda x: (-x[1], x[0].encode()))[:limit]
            found += [(lang, source, name, item, value, k + 1) for k, (item, value) in enumerate(ranked)]
    return Counter(found)


@pytest.mark.parametrize("source_block, term_block", [(64, 2048), (1, 7)])
def test_source_divergence_matches_plain_python(documents, monkeypatch, source_block, term_block):
    monkeypatch.setattr(divergence, "SOURCE_BLOCK", source_block)
    monkeypatch.setattr(divergence, "TERM_BLOCK", term_block)
    want = plain_audit(documents.collect())
    assert {k[2] for k in want} == {"pair", "term"}
    assert Counter(tuple(r) for r in divergence.audit_sources(documents).collect()) == want


def test_source_divergence_without_kept_terms(documents):
    got = divergence.audit_sources(documents, min_documents=10_000).collect()
    assert {(r.part, r.value) for r in got} == {("pair", 0)}
    assert divergence.audit_sources(documents.limit(0)).collect() == []


def test_queries_over_stored_tables(spark, documents, embeddings, tmp_path):
    documents.write.parquet(f"{tmp_path}/documents.parquet")
    embeddings.select(F.col("id").alias("vec_id"), F.col("vector").alias("embedding"), "label").write.parquet(f"{tmp_path}/embeddings.parquet")
    groups = queries.fingerprint_groups(spark, str(tmp_path))
    assert groups.columns == ["doc_id", "fingerprint", "component_id"]
    by_id = {r.doc_id: r.fingerprint for r in groups.where("doc_id < 100 AND doc_id NOT IN (3)").collect()}
    assert by_id == {r.doc_id: f"{fingerprint(r.text):016x}" for r in documents.where("doc_id < 100 AND doc_id NOT IN (3)").collect()}
    rows = usable(embeddings.collect())
    noisy = {k: ((label + 1) % 10 if k % 7 == 0 else label, vector) for k, (label, vector) in rows.items()}
    assert Counter(map(tuple, queries.hard_negatives_of_anchors(spark, str(tmp_path)).collect())) == plain_negatives(noisy)
    assert queries.source_divergence(spark, str(tmp_path)).count() == sum(plain_audit(documents.collect()).values())
