"""Language of a text by hyperdimensional profiles.

Every letter has a fixed random vector of +1 and -1. The vectors of three
letters in a row, each rotated by its place, are multiplied (bound) into one
vector for the three; a text's profile is the sum (bundle) of these. Languages
have the summed profiles of their training texts, and a text gets the language
whose profile has the largest cosine with its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import text_slices, whole_text

DIMENSIONS = 512
# Letters share this many vectors, by code point; the letters of one script are far fewer.
LETTERS = 4096
# Training texts per language.
EXAMPLES = 1000
UNKNOWN = "und"

_items = np.random.default_rng(7).choice(np.array([-1, 1], np.int8), (LETTERS, DIMENSIONS))
_PLACES = tuple(np.roll(_items, k, axis=1) for k in (2, 1, 0))


class Profiles(NamedTuple):
    languages: list[str]
    vectors: np.ndarray  # one row of length 1 per language


def profiles(texts: pa.Array) -> np.ndarray:
    """Profile of each text, scaled to length 1; zero for a text without letters."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{M}]+", " ")
    plain = pc.binary_join_element_wise("", pc.utf8_trim(plain, " "), "", " ")
    sizes = pc.utf8_length(plain).to_numpy(zero_copy_only=False).astype(np.int64)
    code = np.frombuffer("".join(plain.to_pylist()).encode("utf-32-le", "surrogatepass"), "<u4").astype(np.int64) % LETTERS
    row = np.repeat(np.arange(len(texts)), sizes)[:-2]
    # Only runs of three within one text that has letters count.
    inside = (row == np.repeat(np.arange(len(texts)), sizes)[2:]) & (sizes[row] > 2)
    grams = ((code[:-2] * LETTERS + code[1:-1]) * LETTERS + code[2:])[inside]
    distinct, gram = np.unique(grams, return_inverse=True)
    parts = distinct // LETTERS ** 2, distinct // LETTERS % LETTERS, distinct % LETTERS
    bound = _PLACES[0][parts[0]] * _PLACES[1][parts[1]] * _PLACES[2][parts[2]]
    counts = np.bincount(row[inside] * len(distinct) + gram, minlength=len(texts) * len(distinct))
    out = counts.reshape(len(texts), len(distinct)).astype(np.float32) @ bound.astype(np.float32)
    return out / np.maximum(np.linalg.norm(out, axis=1, keepdims=True), 1e-9)


def _pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Small pieces, so that the table of texts and letter runs stays small."""
    for part in text_slices(batches, "text", 400_000):
        for i in range(0, part.num_rows, 500):
            yield part.slice(i, 500)


def train(docs: DataFrame, examples: int = EXAMPLES, text_col: str = "text", lang_col: str = "lang",
          id_col: str = "doc_id") -> Profiles:
    """Learn the profile of every language in ``docs`` from about ``examples`` texts each.

    The texts are picked by a hash of their id. Rows without text or language
    teach nothing.
    """
    rows = docs.select(F.col(id_col).alias("id"), F.col(lang_col).cast("string").alias("lang"),
                       F.col(text_col).alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    # One row per language.
    share = rows.groupBy("lang").agg((F.lit(float(examples)) / F.count("*")).alias("share"))
    picked = rows.join(F.broadcast(share), "lang").where(
        F.pmod(F.xxhash64("id"), F.lit(1_000_003)) < F.col("share") * 1_000_003)

    def bundle(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for part in _pieces(batches):
            found, names = profiles(part["text"]), np.array(part["lang"].to_pylist(), object)
            for name in set(names):
                sums[name] = sums.get(name, 0) + found[names == name].sum(axis=0)
        yield pa.RecordBatch.from_pydict(
            {"lang": list(sums), "sums": [v.astype(float) for v in sums.values()]},
            pa.schema([("lang", pa.string()), ("sums", pa.list_(pa.float64()))]))

    total: dict[str, np.ndarray] = {}
    for lang, part in picked.select("lang", "text").mapInArrow(bundle, "lang string, sums array<double>").collect():
        total[lang] = total.get(lang, 0) + np.array(part)
    known = sorted(name for name, v in total.items() if v.any())
    vectors = np.array([total[name] / np.linalg.norm(total[name]) for name in known])
    return Profiles(known, vectors.reshape(len(known), DIMENSIONS))


def predict(docs: DataFrame, learned: Profiles, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, lang_pred, score)``: the language of every text and its cosine, at least 0.

    A NULL text, one without letters, and any text when nothing was learned
    give ``und`` with score 0. Equal cosines go to the first language by name.
    """
    shared = docs.sparkSession.sparkContext.broadcast(learned)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        names = np.array([*shared.value.languages, UNKNOWN], object)
        for part in _pieces(batches):
            likeness = profiles(part["text"]) @ shared.value.vectors.T
            likeness = np.pad(likeness, ((0, 0), (0, 1)), constant_values=-2)
            best = likeness.argmax(axis=1)
            has_letter = pc.match_substring_regex(part["text"], r"\p{L}").to_numpy(zero_copy_only=False)
            best[~has_letter] = len(names) - 1
            cosine = np.clip(likeness[np.arange(len(best)), best], 0, 1)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(names[best], pa.string()), pa.array(cosine)],
                                             ["doc_id", "lang_pred", "score"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(compare, "doc_id long, lang_pred string, score double")
