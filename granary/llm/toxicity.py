"""Toxic documents, learned from confirmed toxic examples and unlabelled text.

Unlabelled text is a mixture: a known share (the class prior) is toxic. The
risk of calling it all clean is therefore corrected by that share of the risk
of calling the confirmed examples clean, and the corrected part is kept from
falling below zero, which would mean overfitting (non-negative
positive-unlabelled learning).
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from granary.llm.common import text_slices, whole_text

FEATURE_BITS = 18
# A training sample is bounded by these numbers of documents.
EXAMPLES = 4000
UNLABELLED = 8000
# A word stem is used if this many times as common in toxic examples as in other text.
CONTRAST = 2.5


class Model(NamedTuple):
    weights: np.ndarray  # one per feature
    bias: float


def _features(texts: pa.Array, kept: np.ndarray | None = None) -> tuple[np.ndarray, np.ndarray]:
    """Rows and features of a batch, each pair once: every word and its first 4, 5 and 6 letters, hashed."""
    plain = pc.replace_substring_regex(pc.utf8_lower(texts), r"[^\p{L}\p{N}\p{M}]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    found = lists.flatten().dictionary_encode()
    words = found.dictionary.to_pylist()
    mask = (1 << FEATURE_BITS) - 1
    ids = np.empty((len(words), 4), np.int64)
    ids[:, 0] = [xxh64_intdigest(w) & mask for w in words]
    for k in (4, 5, 6):
        ids[:, k - 3] = [xxh64_intdigest(w[:k], 1) & mask for w in words]
    word = found.indices.to_numpy()
    row = np.repeat(np.arange(len(texts)), np.diff(lists.offsets.to_numpy()))
    if kept is not None:
        known = kept[ids].any(axis=1)[word]
        word, row = word[known], row[known]
    pairs = np.unique((row[:, None] << FEATURE_BITS | ids[word]).ravel())
    return pairs >> FEATURE_BITS, pairs & mask


def fit(rows: np.ndarray, features: np.ndarray, n: int, positive: int, prior: float,
        steps: int = 300, rate: float = 0.1, decay: float = 1e-4) -> Model:
    """Fit a logistic classifier; of ``n`` documents the first ``positive`` are confirmed, the rest unlabelled."""
    size = 1 << FEATURE_BITS
    if not positive or n == positive:
        return Model(np.zeros(size), -10.0)
    seen = np.bincount(features[rows < positive], minlength=size)
    other = np.bincount(features[rows >= positive], minlength=size)
    kept = (seen >= max(3, positive / 120)) & (seen / positive >= CONTRAST * (other + 1) / (n - positive))
    used = kept[features]
    columns, inverse = np.unique(features[used], return_inverse=True)
    rows = rows[used]
    w = np.zeros(len(columns) + 1)
    w[-1] = -2.0
    mean, square = np.zeros_like(w), np.zeros_like(w)
    for step in range(1, steps + 1):
        z = np.bincount(rows, w[inverse], minlength=n) + w[-1]
        toxic = 0.5 * (1 + np.tanh(z / 2))
        clean_loss = np.logaddexp(0, z)
        corrected = clean_loss[positive:].mean() - prior * clean_loss[:positive].mean()
        g = np.empty(n)
        if corrected >= 0:
            # Calling examples toxic lowers one risk as much as it raises the part taken off the other.
            g[:positive] = -prior / positive
            g[positive:] = toxic[positive:] / (n - positive)
        else:
            g[:positive] = prior * toxic[:positive] / positive
            g[positive:] = -toxic[positive:] / (n - positive)
        grad = np.append(np.bincount(inverse, g[rows], minlength=len(columns)) + decay * w[:-1], g.sum())
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * (mean / (1 - 0.9 ** step)) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-8)
    weights = np.zeros(size)
    weights[columns] = w[:-1]
    return Model(weights, float(w[-1]))


def train(docs: DataFrame, toxic_ids: DataFrame, prior: float, examples: int = EXAMPLES,
          unlabelled: int = UNLABELLED, id_col: str = "doc_id", text_col: str = "text") -> Model:
    """Fit on at most ``examples`` confirmed documents and ``unlabelled`` others of ``docs``.

    ``toxic_ids`` has the ids of confirmed toxic documents; ``prior`` is the
    share of toxic documents in ``docs``. The sample is picked by a hash of the
    id. Without any confirmed document every text scores near 0.
    """
    ids = docs.select(F.col(id_col).cast("long").alias("id")).where("id IS NOT NULL")
    known = toxic_ids.select(F.col(toxic_ids.columns[0]).cast("long").alias("id")).distinct()
    order = F.xxhash64("id")
    picked = (known.join(ids, "id", "left_semi").orderBy(order).limit(examples).withColumn("known", F.lit(True))
              .union(ids.orderBy(order).limit(unlabelled).withColumn("known", F.lit(False))))

    def features(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            rows, found = _features(part["text"])
            ends = np.searchsorted(rows, np.arange(part.num_rows + 1)).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [part["known"], pa.ListArray.from_arrays(pa.array(ends), pa.array(found.astype(np.int32)))],
                ["known", "features"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    # The picked ids are bounded by the two limits.
    sample = (texts.join(F.broadcast(picked), "id").select("known", "text")
              .mapInArrow(features, "known boolean, features array<int>").toArrow().sort_by([("known", "descending")]))
    lists = sample["features"].combine_chunks()
    lists = lists if isinstance(lists, pa.ListArray) else pa.concat_arrays(lists.chunks or [pa.array([], lists.type)])
    rows = np.repeat(np.arange(len(lists)), np.diff(lists.offsets.to_numpy()))
    positive = pc.sum(sample["known"]).as_py() or 0
    return fit(rows, lists.flatten().to_numpy().astype(np.int64), len(lists), positive, prior)


def score(text: Column, model: Model) -> Column:
    """Score of each text from 0 (clean) to 1 (toxic); NULL counts as the empty text."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    @F.arrow_udf("double")
    def rate(texts: pa.Array) -> pa.Array:
        weights, bias = shared.value
        scores = [np.zeros(0)]
        for part in text_slices([pa.RecordBatch.from_arrays([texts], ["text"])], "text"):
            rows, found = _features(part["text"], weights != 0)
            scores.append(0.5 * (1 + np.tanh((np.bincount(rows, weights[found], minlength=part.num_rows) + bias) / 2)))
        return pa.array(np.concatenate(scores))

    return rate(F.coalesce(text.cast("string"), F.lit("")))
