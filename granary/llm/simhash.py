"""Near-duplicate documents by SimHash, joined by a generalised pigeonhole principle.

The 64 bits of a fingerprint are grouped into partitions so that correlated
bits share one, and each partition gets a threshold of its own. When the
thresholds plus one sum to the allowed distance plus one, two fingerprints
within that distance must be within the threshold of some partition. Dynamic
programming picks the thresholds with the fewest estimated candidates; the
estimates only steer the cost, every candidate is verified on all bits.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from granary.llm.common import connected_components, stash, text_slices, whole_text

# Fingerprints from which bit correlations and candidate counts are estimated.
SAMPLE = 4096
# Sending a row to a partition costs as much as checking this many candidates.
ROW_COST = 10


def fingerprint(text: bytes, shingle: int = 3) -> int:
    """64-bit SimHash of a text's word shingles, each counted as often as it occurs.

    A-Z count as a-z and words end at ASCII white space. A text with fewer
    words than a shingle is one shingle; one without words gives 0.
    """
    words = text.lower().split()
    if not words:
        return 0
    runs = zip(*(itertools.islice(words, k, None) for k in range(min(shingle, len(words)))))
    hashes = np.fromiter(map(xxh64_intdigest, map(b" ".join, runs), itertools.repeat(42)), "<u8")
    ones = np.zeros(64, np.int64)
    for i in range(0, len(hashes), 1 << 16):
        part = hashes[i:i + (1 << 16)].view(np.uint8).reshape(-1, 8)
        ones += np.unpackbits(part, axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    return int(np.packbits(2 * ones > len(hashes), bitorder="little").view("<u8")[0])


def fingerprints(docs: DataFrame, shingle: int = 3, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``(doc_id, fingerprint)`` of every document; a NULL text counts as empty."""

    def compute(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            prints = np.array([fingerprint(x, shingle) for x in part["text"].to_pylist()], np.uint64)
            yield pa.RecordBatch.from_arrays([part["id"], pa.array(prints.view(np.int64))], ["doc_id", "fingerprint"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).cast("binary").alias("text"))
    return texts.mapInArrow(compute, "doc_id long, fingerprint long")


def group_bits(sample: np.ndarray, parts: int) -> list[list[int]]:
    """Split the 64 bits into ``parts`` groups of near-equal size whose members correlate."""
    bits = np.unpackbits(sample.astype("<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").astype(float)
    bits -= bits.mean(axis=0)
    scale = np.sqrt((bits ** 2).sum(axis=0))
    like = np.abs(bits.T @ bits) / np.maximum(np.outer(scale, scale), 1e-9)
    left, groups = set(range(64)), []
    for k in range(parts):
        group = [min(left)]
        left.remove(group[0])
        for _ in range(64 // parts + (k < 64 % parts) - 1):
            group.append(max(sorted(left), key=lambda b: like[b, group].sum()))
            left.remove(group[-1])
        groups.append(sorted(group))
    return groups


def allot(costs: list[list[float]], distance: int) -> tuple[float, list[int]]:
    """Cheapest thresholds ``t`` with ``sum(t + 1) == distance + 1``; -1 leaves a partition out.

    ``costs[i][t]`` is the cost of threshold ``t`` in partition ``i``.
    """
    best = {0: (0.0, [])}
    for own in costs:
        step: dict[int, tuple[float, list[int]]] = {}
        for used, (cost, chosen) in best.items():
            for t in range(-1, distance + 1 - used):
                option = (cost + (own[t] if t >= 0 else 0.0), [*chosen, t])
                if used + t + 1 not in step or option < step[used + t + 1]:
                    step[used + t + 1] = option
        best = step
    return best[distance + 1]


def plan_partitions(sample: np.ndarray, total: int, distance: int) -> list[tuple[int, int]]:
    """Partitions as ``(bit mask, threshold)``, chosen for ``total`` fingerprints like ``sample``."""
    i, j = np.triu_indices(min(len(sample), 1500), 1)
    options = []
    for parts in range(1, distance + 2):
        masks = [sum(1 << b for b in group) for group in group_bits(sample, parts)]
        costs = []
        for mask in masks:
            apart = np.bitwise_count((sample[i] ^ sample[j]) & np.uint64(mask))
            width, row = mask.bit_count(), []
            for t in range(distance + 1):
                probes = sum(math.comb(width, k) for k in range(t + 1))
                match = max((apart <= t).mean() if len(apart) else 0.0, probes / 2.0 ** width)
                row.append(ROW_COST * total * (probes + 1) + total * total / 2 * match)
            costs.append(row)
        cost, thresholds = allot(costs, distance)
        options.append((cost, [(m, t) for m, t in zip(masks, thresholds) if t >= 0]))
    return min(options)[1]


def _flips(mask: int, threshold: int) -> list[int]:
    """Masks of all choices of at most ``threshold`` bits, as signed 64-bit integers."""
    bits = [1 << b for b in range(64) if mask >> b & 1]
    return [_signed(sum(c)) for k in range(threshold + 1) for c in itertools.combinations(bits, k)]


def _signed(x: int) -> int:
    return x - (1 << 64) if x >> 63 else x


def near_pairs(prints: DataFrame, distance: int = 3) -> DataFrame:
    """Pairs ``(a, b)`` of ``rep`` whose fingerprints differ in at most ``distance`` bits.

    ``prints`` has distinct ``fingerprint`` values and a ``rep`` for each. A
    pair may come up more than once.
    """
    total = prints.count()
    sample = prints.select("fingerprint").orderBy(F.xxhash64("fingerprint")).limit(SAMPLE).collect()
    plan = plan_partitions(np.array([r[0] for r in sample] or [0], np.int64).view(np.uint64), total, distance)

    def keyed(near: bool) -> DataFrame:
        keys = []
        for k, (mask, threshold) in enumerate(plan):
            own = F.col("fingerprint").bitwiseAND(F.lit(_signed(mask)))
            for flip in _flips(mask, threshold if near else 0):
                keys.append(F.struct(F.lit(k).alias("part"), own.bitwiseXOR(F.lit(flip)).alias("value")))
        return prints.select("fingerprint", "rep", F.explode(F.array(*keys)).alias("key"))

    a, b = keyed(True).alias("a"), keyed(False).alias("b")
    return (a.join(b, F.col("a.key") == F.col("b.key"))
            .where(F.col("a.fingerprint") != F.col("b.fingerprint"))
            .where(F.bit_count(F.col("a.fingerprint").bitwiseXOR(F.col("b.fingerprint"))) <= distance)
            .select(F.col("a.rep").alias("a"), F.col("b.rep").alias("b")))


def near_duplicates(docs: DataFrame, shingle: int = 3, distance: int = 3,
                    id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Group documents whose fingerprints are linked by steps of at most ``distance`` bits.

    Returns ``doc_id, fingerprint, component_id``; the component is the smallest
    id reachable, the document's own included. Documents without words share
    fingerprint 0 and are grouped like any others. Equal fingerprints are
    compared once. Other columns are ignored; a NULL id takes no part in
    naming a group.
    """
    prints = stash(fingerprints(docs, shingle, id_col, text_col), "fingerprints")
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("rep"))
    distinct = stash(distinct, "distinct-fingerprints")
    groups = connected_components(near_pairs(distinct.where("rep IS NOT NULL"), distance))
    named = distinct.join(groups, distinct["rep"] == groups["node"], "left").select(
        "fingerprint", F.coalesce("component", "rep").alias("component_id"))
    return prints.join(named, "fingerprint").select("doc_id", "fingerprint", "component_id")
