"""Models learn from every part of long texts, not only from their beginnings. All texts are made up."""

import random

import pyarrow as pa

from carlot.llm import language_id, line_quality

RNG = random.Random(2)


def some_words(letters, n):
    return ["".join(RNG.choices(letters, k=RNG.randint(3, 8))) for _ in range(n)]


def test_language_dictionaries_hold_words_from_the_end(spark):
    start = " ".join(some_words("abcdef", 300))
    rows = [("aa", f"{start} " + " ".join(some_words("uvwxyz", 300)) + f" {k}") for k in range(60)]
    content = language_id.train_dictionaries(spark.createDataFrame(rows, "lang string, text string"))["aa"].decode()
    late = sum(map(content.count, "uvwxyz")) / sum(map(str.isalpha, content))
    assert 0.3 < late < 0.7


def test_line_labeller_learns_lines_from_the_end(spark):
    sentence = lambda: " ".join(some_words("abcdefghij", 12)).capitalize() + "."
    footer = lambda: "| $$ | ## | &&"
    same = [sentence() for _ in range(line_quality.TRAINING_LINES)]
    # Good and poor texts begin alike; only what follows sets them apart.
    texts = {k: "\n".join(same + [(sentence if k % 2 else footer)() for _ in range(200)]) for k in range(60)}
    documents = spark.createDataFrame(list(texts.items()), "doc_id long, text string")
    labels = spark.createDataFrame([(k, k % 2) for k in texts], "doc_id long, quality int")
    field = line_quality.train_line_field(documents, labels)
    stats = line_quality.line_stats(pa.array(["\n".join([sentence() for _ in range(20)] + [footer() for _ in range(20)])]))
    found = field.decode(stats.features, stats.line_offsets)
    assert found[:18].all() and not found[22:].any()
