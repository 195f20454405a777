"""Language identification by compression.

For each language a raw-content dictionary is built from a bounded sample of
its labelled texts. A text is encoded with every dictionary, in short pieces
so that the dictionary rather than the text's own repetition saves bytes, and
the language with the smallest total wins. A narrow margin is reported as not
accepted; the best guess is still given.

Null texts and texts without a letter are ``und`` with score 0. Without any
labelled text every document is ``und``. Equal sizes go to the language with
more labelled texts.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import zstandard
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from carlot.llm.words import pieces

UNKNOWN = "und"
SAMPLE_TEXTS = 600
SAMPLE_CHARS = 180
DICTIONARY_BYTES = 112 << 10
PIECE_BYTES = 2048
LEVEL = 6
MIN_MARGIN = 0.01


def normalise(texts: pa.Array) -> pa.Array:
    """Lower-case texts with every run of other characters than letters as one space."""
    return pc.replace_substring_regex(pc.utf8_lower(pc.fill_null(texts, "")), r"[^\p{L}]+", " ")


def train_dictionaries(documents: DataFrame, texts_per_language: int = SAMPLE_TEXTS) -> dict[str, bytes]:
    """A raw-content dictionary for each language in ``lang``.

    Each language gives about ``texts_per_language`` distinct texts, chosen by
    a hash of the text, with ``SAMPLE_CHARS`` characters of each from a hashed
    position anywhere in it; languages are few, so the sample is bounded.
    """
    known = documents.where("lang IS NOT NULL AND text IS NOT NULL")
    counts = {x["lang"]: x["count"] for x in known.groupBy("lang").count().collect()}
    if not counts:
        return {}
    rates = documents.sparkSession.createDataFrame(
        [(lang, 2.0 * texts_per_language / n) for lang, n in counts.items()], "lang string, rate double")
    draw = F.pmod(F.xxhash64("text"), F.lit(1 << 30)) / float(1 << 30)
    start = 1 + F.pmod(F.xxhash64("text", F.lit("start")), F.greatest(F.length("text") - SAMPLE_CHARS + 1, F.lit(1))).cast("int")
    sample = (known.select("lang", F.substring("text", start, F.lit(SAMPLE_CHARS)).alias("text"), draw.alias("draw"))
              .join(F.broadcast(rates), "lang").where("draw < rate").select("lang", "text", "draw").distinct()
              .toPandas().sort_values(["lang", "draw", "text"]))
    found = {}
    for lang, rows in sample.groupby("lang"):
        texts = normalise(pa.array(rows["text"].head(texts_per_language), pa.string())).to_pylist()
        content = "".join(texts).encode()[-DICTIONARY_BYTES:]
        if content.strip():
            found[str(lang)] = content
    return dict(sorted(found.items(), key=lambda x: (-counts[x[0]], x[0])))


def encoded_sizes(text: bytes, encoders: list) -> np.ndarray:
    """Bytes that the text takes with each encoder."""
    sizes = np.zeros(len(encoders))
    for start in range(0, len(text), PIECE_BYTES):
        piece = text[start:start + PIECE_BYTES]
        sizes += [len(x.compress(piece)) for x in encoders]
    return sizes


def identify_language(documents: DataFrame, dictionaries: dict[str, bytes],
                      min_margin: float = MIN_MARGIN) -> DataFrame:
    """``doc_id, lang_pred, score, accepted`` for every document.

    ``score`` is the probability of the best language when each saved bit
    counts in its favour, damped by the text's length; ``accepted`` is false
    where the runner-up is within ``min_margin`` of the best size.
    """
    names = list(dictionaries)

    def identify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoders = []
        for content in dictionaries.values():
            raw = zstandard.ZstdCompressionDict(content, dict_type=zstandard.DICT_TYPE_RAWCONTENT)
            raw.precompute_compress(level=LEVEL)
            encoders.append(zstandard.ZstdCompressor(dict_data=raw, level=LEVEL, write_content_size=False,
                                                     write_checksum=False, write_dict_id=False))
        for piece in pieces(batches):
            langs, scores, accepted = [], [], []
            for text in normalise(piece["text"]).to_pylist():
                if not encoders or not text.strip():
                    langs.append(UNKNOWN), scores.append(0.0), accepted.append(False)
                    continue
                sizes = encoded_sizes(text.encode(), encoders)
                best = int(sizes.argmin())
                gain = (sizes - sizes[best]) / np.sqrt(max(1.0, sizes[best] / 16))
                langs.append(names[best])
                scores.append(float(1 / np.exp2(-gain).sum()))
                others = np.delete(sizes, best)
                accepted.append(not len(others) or bool(others.min() >= (1 + min_margin) * sizes[best]))
            yield pa.RecordBatch.from_arrays(
                [piece["doc_id"], pa.array(langs, pa.string()), pa.array(scores, pa.float64()), pa.array(accepted, pa.bool_())],
                ["doc_id", "lang_pred", "score", "accepted"])

    return documents.select("doc_id", "text").mapInArrow(
        identify, f"doc_id {documents.schema['doc_id'].dataType.simpleString()}, lang_pred string, score double, "
                  "accepted boolean")
