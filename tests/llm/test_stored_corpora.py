"""Queries and the pipeline over whole stored tables. All texts, labels and URLs are made up for the tests."""

import hashlib
import random
import zlib

import pytest

import corpus_pipeline
from carlot.llm import queries

COPY, PASSAGE, BENCHMARK, SOURCES = 300, (20, 21), 42, ["a", "b", None, "ä"]


def remainder(doc_id, modulus):
    return zlib.crc32(str(doc_id).encode()) % modulus


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    """Three hundred texts in two languages, a third of them abusive, with a near copy, a shared passage and a benchmark item."""
    rng, folder = random.Random(8), str(tmp_path_factory.mktemp("corpus"))
    vocabulary = {lang: ["".join(rng.choices(letters, k=rng.randint(4, 8))) for _ in range(900)]
                  for lang, letters in (("aa", "abcdefghi"), ("bb", "mnopqrstu"))}
    texts = {k: rng.choices(vocabulary["aa" if k % 2 else "bb"], k=120) for k in range(300)}
    texts[PASSAGE[1]][30:90] = texts[PASSAGE[0]][10:70]
    for k in range(1, 300, 3):
        texts[k][::20] = ["rotter"] * 6  # stands for an abusive word
    texts[COPY] = texts[0][:60] + ["changed"] + texts[0][61:]
    source = lambda k: SOURCES[min(k % 10, 3)]
    rows = [(k, " ".join(w), "aa" if k % 2 else "bb", source(k), len(" ".join(w))) for k, w in texts.items()]
    rows += [(301, None, None, "a", None), (302, "", "aa", "b", 0)]
    tables = {
        "documents": (rows, "doc_id long, text string, lang string, source string, n_chars long"),
        "labels": ([(k, int(k % 3 != 1), int(k % 3 == 1)) for k in range(300)], "doc_id long, quality int, toxic int"),
        "benchmark": ([("item", " ".join(texts[BENCHMARK][50:65])), ("other", "never seen at all")], "item_id string, text string"),
        "pages": ([(k, f"http://shop{k}.com/plain") for k in range(0, 400, 4)]
                  + [(k, f"http://a.example.com/en/x/{k}77123?id={k}901&p=22{k}") for k in range(1, 400, 4)]
                  + [(k, f"http://shop{k}.org/plain") for k in range(2, 400, 4)]
                  + [(k, f"http://a.example.org/en/x/{k}77123?id={k}901&p=22{k}") for k in range(3, 400, 4)] + [(400, None)], "page_id long, url string"),
    }
    for name, (content, schema) in tables.items():
        spark.createDataFrame(content, schema).write.parquet(f"{folder}/{name}.parquet")
    return folder, {k: (t or "").split() for k, t, *_ in rows}, {r[0]: r[3] for r in rows}


def by_id(df):
    rows = df.collect()
    found = {r[0]: r for r in rows}
    assert len(found) == len(rows)
    return found


def test_models_hold_out_their_share_of_ids(spark, corpus):
    folder, texts, _ = corpus
    languages, toxic, scores = (by_id(query(spark, folder)) for query in (
        queries.language_predictions, queries.toxicity_scores, queries.language_model_scores))
    assert set(languages) == set(toxic) == set(scores) == set(texts)
    for k, words in texts.items():
        assert languages[k].held_out == toxic[k].held_out == (remainder(k, 4) == 2)
        assert scores[k].held_out == (remainder(k, 5) == 1) and scores[k].n_tokens == len(words) + 1
        assert languages[k].lang_pred == (("aa" if k % 2 else "bb") if words else "und") or k == COPY
        assert toxic[k].predicted == int(toxic[k].score >= 0.3)
    assert sum(toxic[k].predicted == (k % 3 == 1) for k in range(300)) >= 297
    assert {r.train_tokens for r in scores.values()} == {sum(len(w) + 1 for k, w in texts.items() if remainder(k, 5) != 1)}


def test_planted_texts_are_found(spark, corpus):
    folder, texts, _ = corpus
    groups, cut, marked, lines = (by_id(query(spark, folder)) for query in (
        queries.near_duplicate_groups, queries.repeated_passage_removal, queries.benchmark_contamination, queries.line_quality_verdicts))
    assert {k for k, r in groups.items() if not r.kept} == {COPY} and groups[COPY].component_id == 0
    assert {k: r.n_removed for k, r in cut.items() if r.n_removed} == {0: 119, COPY: 119, PASSAGE[0]: 60, PASSAGE[1]: 60}
    assert cut[5].kept_sha256 == hashlib.sha256(" ".join(texts[5]).encode()).hexdigest()
    assert {k: (r.n_hit, r.n_items, r.items_sha256) for k, r in marked.items() if r.contaminated} == {
        BENCHMARK: (15, 1, hashlib.sha256(b"item").hexdigest())}
    assert all(r.n_words == len(texts[k]) and r.base_failed == (len(texts[k]) < 10) for k, r in lines.items())


def test_corpus_without_repeated_passages(spark, tmp_path):
    texts = {k: " ".join(f"w{k}x{i}" for i in range(50)) for k in range(20)}
    spark.createDataFrame(list(texts.items()), "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    found = by_id(queries.repeated_passage_removal(spark, str(tmp_path)))
    assert {k: (r.n_words, r.n_removed, r.kept_sha256) for k, r in found.items()} == {
        k: (50, 0, hashlib.sha256(t.encode()).hexdigest()) for k, t in texts.items()}


def plain_targets(sizes):
    """Shares of all words by weight, none above three times its source."""
    order = sorted(sizes, key=lambda s: (s is None, s or ""))
    weights = {s: k % 3 + 1 for k, s in enumerate(order)}
    targets, left = {}, sum(sizes.values())
    while len(targets) < len(sizes):
        level = left / sum(w for s, w in weights.items() if s not in targets)
        full = [s for s, w in weights.items() if s not in targets and w * level > 3 * sizes[s]]
        for s in full:
            targets[s] = 3 * sizes[s]
            left -= targets[s]
        if not full:
            targets |= {s: w * level for s, w in weights.items() if s not in targets}
    return targets


def test_mix_targets_match_plain_python(spark, corpus):
    folder, texts, sources = corpus
    sizes = {s: sum(len(w) for k, w in texts.items() if sources[k] == s) for s in SOURCES}
    targets, found = plain_targets(sizes), by_id(queries.source_mix(spark, folder))
    assert 3 * sizes["b"] in targets.values() or max(targets[s] / sizes[s] for s in SOURCES) < 3
    for k, r in found.items():
        assert r.source_size == sizes[sources[k]] and r.target == pytest.approx(targets[sources[k]]) and r.taken <= 3 * r["size"]
    for s in SOURCES:
        assert abs(sum(r.taken for k, r in found.items() if sources[k] == s) - targets[s]) <= 120


def test_url_trees_judge_what_no_rule_decides(spark, corpus):
    found = by_id(queries.url_verdicts(spark, corpus[0]))
    assert all(r.rule == ("com/", "example.com/en/", None, None)[k % 4] for k, r in found.items() if k < 400)
    right = [r.verdict == ("allow", "block")[k % 2] for k, r in found.items() if k < 400]
    assert sum(right) >= 0.95 * len(right) and found[400].verdict in ("allow", "block")


def test_pipeline_drops_what_it_should_and_keeps_the_rest(spark, corpus):
    folder, texts, _ = corpus
    docs, kept = spark.read.parquet(f"{folder}/documents.parquet"), []
    for name, stage in corpus_pipeline.STAGES[:-1]:
        after = stage(spark, docs, folder)
        assert after.columns == docs.columns
        path = f"{folder}/{name}"
        after.write.parquet(path)
        docs = spark.read.parquet(path)
        kept.append({r.doc_id: r.text for r in docs.collect()})
    clean, single, cut, uncontaminated = kept
    assert len(set(clean) ^ {k for k in texts if k >= 300 or k % 3 != 1}) <= 3
    assert set(clean) - set(single) == {COPY}
    assert set(cut) == set(single) and {k for k in cut if cut[k] != single[k]} == set(PASSAGE)
    assert set(cut) - set(uncontaminated) == {BENCHMARK}
    mix = corpus_pipeline.run(spark, folder).collect()
    assert mix and {r.doc_id for r in mix} <= set(uncontaminated) and all(r.copies > 0 for r in mix)
