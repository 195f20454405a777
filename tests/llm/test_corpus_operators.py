"""Corpus operators against plain Python versions, on small rows made up for the tests.

The rows hold repeated and null ids, null, empty and long texts, copies, near
copies and texts that repeat themselves.
"""

import gzip
import hashlib
import random
import re
import time
from collections import Counter
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from carlot.llm import (contamination, fm_index, katz, language_id, line_quality, mixing, near_duplicates, repeated_passages,
                        stages, toxicity, url_filter, warc)
from carlot.llm.url_filter import UrlRule
from carlot.workspace import FREE_SHUFFLES_CONF, new_work_dir, write_and_free

WORD = r"[^\x20\x09-\x0D]+"
SCHEMA = "doc_id long, text string, lang string, source string, score string, words int"


def made_up_texts():
    rng = random.Random(5)
    vocabulary = ["".join(rng.choices("abcdeéßñ", k=rng.randint(1, 6))) for _ in range(300)]
    text = lambda n: " ".join(rng.choices(vocabulary, k=n))
    base, passage = text(160), text(60)
    near = base.split()
    near[80] = "changed"
    return [None, "", " \n\t ", "one", "Two words", base, base, base.upper(), " ".join(near), "x " * 120,
            text(30) + "\n" + passage + " " + text(40), text(50) + "  " + passage, text(5000), text(36), "a\na\nb\n\na"]


@pytest.fixture(scope="module")
def documents(spark):
    texts = made_up_texts()
    rows = [(k, t, "aa" if k % 2 else "bb", f"s{k % 3}" if k % 4 else None, "clash", 1) for k, t in enumerate(texts)]
    # A repeated row, a repeated id with another text, and a row without an id.
    rows += [rows[5], (3, texts[12], None, None, None, None), (None, texts[10], "aa", "s1", "clash", 2)]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def words(text, pattern=WORD):
    return re.findall(pattern, text or "")


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_line_counts_match_plain_python(documents):
    got = Counter(tuple(r)[:7] for r in line_quality.judge_documents(documents, None).collect())
    want = Counter()
    for doc_id, text, *_ in documents.collect():
        found, repeated, seen, dup = words(text), set(), set(), 0
        counts = Counter(tuple(found[i:i + 5]) for i in range(len(found) - 4))
        for i in range(len(found) - 4):
            if counts[tuple(found[i:i + 5])] > 1:
                repeated.update(range(i, i + 5))
        for line in (text or "").split("\n"):
            dup += bool(words(line)) and line in seen
            seen.add(line)
        failed = len(found) < 10 or 100 * len(repeated) > 20 * len(found)
        want[(doc_id, len(found), sum(map(len, found)), len(re.findall(r"[#*$%&|<>]", text or "")), dup, len(repeated), failed)] += 1
    assert got == want


def test_viterbi_finds_the_best_path():
    field = line_quality.LineField(np.array([1.0]), np.array([[0.5, -0.5], [-0.5, 0.5]]))
    scores = np.array([[0.4], [-0.3], [0.9], [-2.0], [0.1]])
    got = field.decode(scores, np.array([0, 3, 3, 5]))

    def best(values):
        paths = [[(k >> t) & 1 for t in range(len(values))] for k in range(2 ** len(values))]
        total = lambda p: sum(v * s for v, s in zip(values, p)) + sum(field.steps[a, b] for a, b in zip(p, p[1:]))
        return max(paths, key=total)

    assert got.tolist() == best(scores[:3, 0]) + best(scores[3:, 0])


def test_language_of_held_out_texts(spark):
    rng = random.Random(2)
    lists = {"aa": ["kato", "mira", "solun", "peta"], "bb": ["wrix", "ghult", "zhom", "qern"]}
    rows = [(k, " ".join(rng.choices(lists[lang], k=30)), lang) for k, lang in enumerate(["aa", "bb"] * 40)]
    df = spark.createDataFrame(rows + [(99, None, None), (98, "12 !", "aa")], "doc_id long, text string, lang string")
    found = language_id.identify_language(df, language_id.train_dictionaries(df.where("doc_id < 40"))).collect()
    assert {r.doc_id: r.lang_pred for r in found} == {k: lang for k, _, lang in rows} | {99: "und", 98: "und"}
    assert all(0 <= r.score <= 1 for r in found)
    assert language_id.train_dictionaries(df.where("false")) == {}


def assert_passages_match_plain_python(documents):
    rows = documents.collect()
    window = repeated_passages.WINDOW_WORDS
    counts = Counter(tuple(w[i:i + window]) for w in (words(r.text) for r in rows) for i in range(len(w) - window + 1))
    want = Counter()
    for r in rows:
        found, gone = words(r.text), set()
        for i in range(len(found) - window + 1):
            if counts[tuple(found[i:i + window])] > 1:
                gone.update(range(i, i + window))
        want[(r.doc_id, len(found), len(gone), " ".join(w for k, w in enumerate(found) if k not in gone))] += 1
    cut = repeated_passages.cut_repeated(documents)
    assert Counter(tuple(r) for r in cut.select("document.doc_id", "n_words", "n_removed", "kept_words").collect()) == want


def test_repeated_passages_match_plain_python(documents):
    assert_passages_match_plain_python(documents)


def test_common_passage_reaches_the_index_twice_at_most(spark, monkeypatch):
    # Anchors with more than five contexts count as crowded.
    monkeypatch.setattr(repeated_passages, "SHARD_RUNS", 20)
    search, seen = repeated_passages._search_shards, []
    monkeypatch.setattr(repeated_passages, "_search_shards", lambda runs: seen.append(runs) or search(runs))
    passage = " ".join(f"p{k}" for k in range(45))
    rows = [(k, " ".join(f"a{k}x{i}" for i in range(30)) + f" {passage} " + " ".join(f"b{k}x{i}" for i in range(30))) for k in range(40)]
    assert_passages_match_plain_python(spark.createDataFrame(rows, "doc_id long, text string"))
    window = " ".join(passage.split()[:repeated_passages.WINDOW_WORDS])
    assert seen[0].where(F.col("words").contains(window)).count() == 2


def test_backward_search_counts_occurrences():
    text = np.append(np.random.default_rng(3).integers(1, 5, 400), 0)
    index = fm_index.FmIndex(text, 5)
    for start in range(0, 390, 13):
        low, high = np.array([0]), np.array([len(text)])
        for symbol in text[start:start + 5][::-1]:
            low, high = index.extend(np.array([symbol]), low, high)
        want = sum((text[i:i + 5] == text[start:start + 5]).all() for i in range(len(text) - 4))
        assert high[0] - low[0] == want


def assert_groups_match_plain_python(documents, percent=85):
    rows = documents.collect()
    sets = []
    for r in rows:
        w = words(lower(r.text))
        sets.append({tuple(w[i:i + 5]) for i in range(max(len(w) - 4, 1))} if w else set())
    group = list(range(len(rows)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if group[i] != group[j] and a and b and 100 * len(a & b) >= percent * len(a | b):
                old, new = group[i], group[j]
                group = [new if g == old else g for g in group]
    names = {g: min((r.doc_id for r, h in zip(rows, group) if h == g and r.doc_id is not None), default=None) for g in group}
    want = Counter((r.doc_id, len(s), names[g] if s else r.doc_id) for r, s, g in zip(rows, sets, group))
    got = near_duplicates.group_near_duplicates(documents, percent).select("doc_id", "n_shingles", "component_id")
    assert Counter(tuple(r) for r in got.collect()) == want


def test_near_duplicates_match_plain_python(documents):
    assert_groups_match_plain_python(documents)


def test_near_copies_linked_only_through_others(spark, monkeypatch):
    # Small blocks, so that every shared band is compared in several cells.
    monkeypatch.setattr(near_duplicates, "BLOCK_SHINGLES", 2000)
    rng = random.Random(11)
    base, rows = [f"w{k}" for k in range(160)], []
    for k in range(120):
        copy = list(base)
        for place in rng.sample(range(160), rng.randint(1, 5)):
            copy[place] = f"c{k}x{place}"
        rows.append((k, " ".join(copy)))
    assert_groups_match_plain_python(spark.createDataFrame(rows, "doc_id long, text string"))


def test_stage_drops_near_copies_from_80_percent(spark):
    base = [f"w{k}" for k in range(160)]
    # 141 of 171 shingles are shared by the first two, 136 of 176 by the first and the last.
    copy = lambda name, places: " ".join(name if k in places else w for k, w in enumerate(base))
    rows = [(1, copy("", [])), (2, copy("changed", [40, 80, 120])), (3, copy("other", [30, 60, 90, 130]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert_groups_match_plain_python(docs, stages.COPY_PERCENT)
    assert sorted(r.doc_id for r in stages.keep_one_of_each_group(spark, docs, "").collect()) == [1, 3]
    for percent in (stages.COPY_PERCENT, near_duplicates.SIMILAR_PERCENT):
        rows = near_duplicates.band_rows(percent)
        assert (1 - (percent / 100) ** rows) ** near_duplicates.BANDS < 1e-5


def test_stage_keeps_every_document_without_words(spark):
    rows = [(1, None), (2, None), (3, ""), (4, ""), (4, ""), (5, "same text"), (6, "same text"), (5, "same text")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert sorted(r.doc_id for r in stages.keep_one_of_each_group(spark, docs, "").collect()) == [1, 2, 3, 4, 5]


def test_contamination_matches_plain_python(spark, documents):
    texts = made_up_texts()
    items = [(1, " ".join(texts[12].split()[100:130])), (2, "Two words"), (3, None), (4, ""), (5, "not in any text here"),
             (6, " ".join(reversed(texts[12].split()[300:309])) + " unseen"), (7, "one unseen"), (8, " ".join(texts[12].split()[400:430:3]))]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    pattern = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    windows = {}
    for k, t in items:
        w = words(lower(t), pattern)
        for i in range(max(len(w) - 9, 1) if w else 0):
            windows.setdefault(tuple(w[i:i + 10]), set()).add(str(k))
    want, rows = Counter(), documents.collect()
    counts = Counter(word for r in rows for word in words(lower(r.text), pattern))
    for r in rows:
        w, hit, found, near = words(lower(r.text), pattern), set(), set(), set()
        for phrase, ids in windows.items():
            for i in range(len(w) - len(phrase) + 1):
                if tuple(w[i:i + len(phrase)]) == phrase:
                    hit.update(range(i, i + len(phrase)))
                    found |= ids
            rare = set(sorted((t for t in set(phrase) if counts[t]), key=lambda t: (counts[t], t))[:2])
            if len(rare) == 2 and any(rare <= run and len(run & set(phrase)) >= 0.8 * len(set(phrase))
                                      for run in (set(w[i:i + 20]) for i in range(len(w)))):
                near |= ids
        want[(r.doc_id, len(w), len(hit), tuple(sorted(found)), tuple(sorted(found | near)))] += 1
    index = contamination.build_index(documents, benchmark)
    got = contamination.mark_contamination(documents, index).select("document.doc_id", "n_words", "n_hit", "items", "near_items").collect()
    assert Counter((a, b, c, tuple(d), tuple(e)) for a, b, c, d, e in got) == want
    assert {"1", "2", "6"} <= {item for r in got for item in r.near_items} and "6" not in {item for r in got for item in r.items}


def test_mix_meets_targets_and_repeats(spark, documents):
    rows = [(k, "w " * (k % 40), f"s{k % 4}") for k in range(2000)]
    df = spark.createDataFrame(rows, "doc_id long, text string, source string")
    got = mixing.mix_sources(df).collect()
    assert sorted(got) == sorted(mixing.mix_sources(df.repartition(7)).collect())
    assert len(got) == len(rows) and all(r.taken <= 3 * r["size"] for r in got)
    for s in ("s0", "s1", "s2", "s3"):
        mine = [r for r in got if r.source == s]
        assert abs(sum(r.taken for r in mine) - mine[0].target) <= 20
    assert mixing.mix_sources(documents).count() == documents.count()
    assert mixing.mix_sources(documents.where("false")).count() == 0


def plain_katz(texts):
    """Probability of a word after another by a backoff model over all word pairs of the texts, and the words' counts."""
    ends = [[None, *words(lower(t)), None] for t in texts]
    single = Counter(w for t in ends for w in t[1:])
    double = Counter(pair for t in ends for pair in zip(t, t[1:]))
    following = {}
    for (a, b), n in double.items():
        following.setdefault(a, {})[b] = n

    def discounted(counts):
        factors = katz.discounts(np.array([sum(n == r for n in counts.values()) for r in range(katz.MAX_DISCOUNTED + 2)]))
        return {k: n * (factors[n] if n <= katz.MAX_DISCOUNTED else 1) for k, n in counts.items()}

    kept, pairs = discounted(single), discounted(double)
    freed = max(0.5, sum(single.values()) - sum(kept.values()))
    total = sum(kept.values()) + freed
    once, twice = (sum(n == r for n in single.values()) for r in (1, 2))
    unseen = freed / total / max(1, once ** 2 / max(2 * twice, 1))

    def after(a, b):
        lower_order = kept[b] / total if b in kept else unseen
        if a not in following:
            return lower_order
        n, own = sum(following[a].values()), sum(pairs[a, w] for w in following[a])
        share = min(own / n, n / (n + 1))
        if b in following[a]:
            return pairs[a, b] / own * share
        return (1 - share) / (1 - sum(kept[w] for w in following[a]) / total) * lower_order

    return after, single, freed / total / unseen


def test_backoff_contexts_sum_to_one():
    after, single, unseen_kinds = plain_katz(made_up_texts())
    for context in [*list(single)[:40], "never seen"]:
        assert np.isclose(sum(after(context, w) for w in single) + unseen_kinds * after(context, "never seen"), 1)


# Every entry sent to all tasks, some of them, and none.
@pytest.mark.parametrize("common", [katz.COMMON, 200, 1])
def test_language_model_scores(spark, documents, tmp_path, common):
    training = documents.where("doc_id != 12")
    model = katz.train_katz(training, str(tmp_path / "model"), common)
    after, single, _ = plain_katz([r.text for r in training.collect()])
    tokens, want = sum(single.values()), []
    for r in documents.collect():
        w = [None, *words(lower(r.text)), None]
        base = sum(np.log10((single[b] + 0.5) / (tokens + 0.5 * (len(single) + 1))) for b in w[1:])
        want.append((r.doc_id or -1, len(w) - 1, sum(b in single for b in w[1:]), tokens, base, sum(np.log10(after(a, b)) for a, b in zip(w, w[1:]))))
    got = [(r.doc_id or -1, *r[1:]) for r in katz.score_texts(documents, model).collect()]
    assert np.allclose(sorted(got), sorted(want))
    assert all(r[-1] < 0 for r in got)


def test_language_model_takes_little_disk(spark, tmp_path):
    def stored():
        return sum(f.stat().st_size for folder in (tmp_path, Path(new_work_dir(spark, "x").removeprefix("file:")).parent) for f in folder.rglob("*.parquet"))

    rng, before = random.Random(4), stored()
    texts = [[f"w{rng.randrange(3000)}" for _ in range(500)] for _ in range(400)]
    documents = spark.createDataFrame([(k, " ".join(t)) for k, t in enumerate(texts)], "doc_id long, text string")
    katz.train_katz(documents, str(tmp_path / "model"))
    assert stored() - before < 15 * len({pair for t in texts for pair in zip(t, t[1:])})


def test_url_rules_and_verdicts(spark):
    rules = [UrlRule("com", "/", "allow"), UrlRule("bad.com", "/x/", "block")]
    rows = [(1, "http://A.bad.com/x/1"), (2, "https://notbad.com/x/1"), (3, None), (4, "no host"), (5, "http://bad.com"), (6, "h://o.org/x?a=1")]
    urls = url_filter.split_url(spark.createDataFrame(rows, "page_id long, url string"))
    got = {r.page_id: (r.host, r.path, r.rule, r.verdict) for r in url_filter.judge_urls(urls, rules, "allow").collect()}
    assert got == {1: ("a.bad.com", "/x/1", "bad.com/x/", "block"), 2: ("notbad.com", "/x/1", "com/", "allow"), 3: ("", "", None, "allow"),
                   4: ("", "", None, "allow"), 5: ("bad.com", "", None, "allow"), 6: ("o.org", "/x", None, "allow")}


def test_archive_round_trip(spark, tmp_path):
    page = "<p>é" + "x" * 200
    rows = [(4, "http://a/1", page), (2, "http://a/2", page), (3, None, None), (5, "http://b\n/3", "short"), (6, "http://a/4", "short"), (2, "http://a/2", page)]
    records = warc.plan_records(spark.createDataFrame(rows, "page_id long, url string, html string"))
    folder = f"file://{tmp_path}/warc"
    warc.write_archives(records, folder).write.parquet(f"{tmp_path}/index")
    index = spark.read.parquet(f"{tmp_path}/index")
    got = Counter(tuple(r) for r in warc.resolve_revisits(index, warc.read_records(index, folder)).collect())
    digest = lambda h: hashlib.sha256((h or "").encode()).hexdigest()
    assert got == Counter((i, len((h or "").encode()), digest(h), "revisit" if i == 4 else "response", 2 if i == 4 else None) for i, _, h in rows)
    for path in (tmp_path / "warc").iterdir():
        assert gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")


def test_toxicity_of_held_out_texts(spark):
    rng = random.Random(4)
    plain = ["tree", "river", "stone", "cloud", "light", "paper", "green"]
    rows = []
    for k in range(600):
        text = rng.choices(plain, k=30)
        if k % 3 == 0:
            text[rng.randrange(30)] = "rotter"  # made up as the one abusive word
        rows.append((k, " ".join(text), int(k % 3 == 0)))
    df = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.train_toxicity(df, df.where("doc_id < 450").select("doc_id", "toxic"))
    found = toxicity.score_toxicity(df.where("doc_id >= 450"), model).select("document.toxic", "predicted").collect()
    assert sum(r.toxic == r.predicted for r in found) >= 0.97 * len(found)
    odd = spark.createDataFrame([(1, None), (None, "")], "doc_id long, text string")
    assert toxicity.score_toxicity(odd, model).where(F.col("score").between(0, 1)).count() == 2
    assert toxicity.train_toxicity(df, df.where("false").select("doc_id", "toxic")) is None


def test_written_tables_leave_no_shuffle_files(spark, tmp_path):
    def shuffled_files():
        blocks = spark.sparkContext._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles()
        return {name for name in (blocks.apply(i).getName() for i in range(blocks.size())) if name.startswith("shuffle_")}

    before, setting = shuffled_files(), spark.conf.get(FREE_SHUFFLES_CONF, None)
    counts = spark.range(1000).groupBy((F.col("id") % 7).alias("k")).count()
    write_and_free(counts, str(tmp_path / "counts"))
    deadline = time.time() + 20
    while shuffled_files() - before and time.time() < deadline:
        time.sleep(0.2)
    assert not shuffled_files() - before
    assert spark.conf.get(FREE_SHUFFLES_CONF, None) == setting
    assert spark.read.parquet(str(tmp_path / "counts")).count() == 7
