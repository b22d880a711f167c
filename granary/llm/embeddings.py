"""Near-duplicate embedding vectors by a pigeonhole join on subspaces.

A cosine of at least ``c`` between vectors of length 1 means a squared distance
of at most ``2 - 2c``. The vectors are rotated onto their principal axes and
split into blocks of dimensions. Each block gets a part of that squared
distance in proportion to its variance, so a close pair must be close in at
least one block. Per block, rows meet by ranges of the block's first axis; the
pairs that are close in the block are then checked exactly on all dimensions.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import connected_components, stash

BLOCKS = 4
# Vectors from which the principal axes are computed.
SAMPLE = 5000
# Rows that one task compares with each other; fuller ranges are compared in blocks of this size.
TASK_ROWS = 8192


def _rows(column: pa.Array, dims: int) -> np.ndarray:
    return column.flatten().to_numpy(zero_copy_only=False).astype(np.float64).reshape(-1, dims)


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.sqrt((x * x).sum(axis=1, keepdims=True))


def _axes(sample: np.ndarray, blocks: int) -> tuple[np.ndarray, list[slice], np.ndarray]:
    """Rotation to principal axes dealt over the blocks in turn, the blocks, and their shares of the variance."""
    values, vectors = np.linalg.eigh(np.cov(sample.T) if len(sample) > 1 else np.eye(sample.shape[1]))
    values = np.maximum(np.atleast_1d(values)[::-1], 0) + 1e-9
    order = np.concatenate([np.arange(k, len(values), blocks) for k in range(min(blocks, len(values)))])
    sizes = [len(range(k, len(values), blocks)) for k in range(min(blocks, len(values)))]
    ends = np.cumsum(sizes)
    parts = [slice(e - n, e) for e, n in zip(ends, sizes)]
    shares = np.array([values[order][p].sum() for p in parts])
    return vectors[:, ::-1][:, order], parts, shares / shares.sum()


def _local_groups(n: int, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Smallest row reachable from each of ``n`` rows over the links ``a``-``b``."""
    group = np.arange(n)
    while True:
        low = np.minimum(group[a], group[b])
        before = group.copy()
        np.minimum.at(group, a, low)
        np.minimum.at(group, b, low)
        group = group[group]
        if (group == before).all():
            return group


def close_vectors(vectors: DataFrame, cosine: float = 0.93, blocks: int = BLOCKS, task_rows: int = TASK_ROWS,
                  id_col: str = "vec_id", vector_col: str = "embedding", label_col: str = "label") -> DataFrame:
    """Link vectors of the same label whose cosine is at least ``cosine``.

    Returns per vector ``vec_id``, ``n_links`` (other vectors linked directly)
    and ``component_id`` (smallest id reachable, its own included). Every link
    is found and counted once; pairs are not written out. Vectors without a
    label, and those that are NULL, zero, of another length than most, or hold
    NULL or non-finite numbers, link with nothing. Ids must be unique.
    """
    vector = F.col(vector_col).cast("array<double>")
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(label_col).alias("label"),
                          vector.alias("vector"))
    bad = F.exists("vector", lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf")))
    valid = rows.where(F.col("label").isNotNull() & F.col("id").isNotNull() & ~bad
                       & F.exists("vector", lambda x: x != 0))
    sample = valid.orderBy(F.xxhash64("id")).limit(SAMPLE).select("vector").toArrow()["vector"].to_pylist()
    ids = rows.select(F.col("id").alias("vec_id"))
    if not sample:
        return ids.select("vec_id", F.lit(0).cast("long").alias("n_links"), F.col("vec_id").alias("component_id"))
    sizes = [len(v) for v in sample]
    dims = max(set(sizes), key=sizes.count)
    turn, parts, shares = _axes(_unit(np.array([v for v in sample if len(v) == dims])), blocks)
    # Slightly wide, so that rounding cannot part a close pair.
    budget = (2 - 2 * cosine) * shares * (1 + 1e-6) + 1e-9
    reach = np.sqrt(budget)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            turned = _unit(_rows(batch["vector"], dims)) @ turn
            for k, part in enumerate(parts):
                cell = np.floor(turned[:, part.start] / reach[k]).astype(np.int64)
                # A row meets its own range and, from above, the next lower one.
                for upper in (False, True):
                    yield pa.RecordBatch.from_arrays(
                        [batch["id"], batch["label"], pa.array(np.full(len(cell), k, np.int32)),
                         pa.array(cell - upper), pa.array(np.full(len(cell), upper)), batch["vector"]],
                        ["id", "label", "block", "cell", "upper", "vector"])

    label_type = dict(rows.dtypes)["label"]
    fields = f"id long, label {label_type}, block int, cell long, upper boolean"
    placed = stash(valid.where(F.size("vector") == dims).mapInArrow(place, f"{fields}, vector array<double>"), "ranges")
    cell = ["label", "block", "cell"]
    parts_of = placed.groupBy(*cell).agg(F.ceil(F.count("*") / task_rows).cast("int").alias("pieces"))
    piece, other = F.pmod(F.xxhash64("id"), F.col("pieces")).cast("int"), F.col("other")
    tasks = (placed.join(parts_of, cell).withColumn("piece", piece)
             .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
             .withColumn("low", F.least("piece", other)).withColumn("high", F.greatest("piece", other)))

    def compare(group: pa.Table) -> pa.Table:
        group = group.combine_chunks().sort_by([("id", "ascending"), ("upper", "ascending")])
        names, block = group["id"].to_numpy(), group["block"][0].as_py()
        upper = group["upper"].to_numpy(zero_copy_only=False)
        side = (group["piece"].to_numpy() == group["low"].to_numpy())
        apart = group["low"][0].as_py() != group["high"][0].as_py()
        unit = _unit(_rows(group["vector"].combine_chunks(), dims))
        turned = unit @ turn
        links, group_of = np.zeros(len(names), np.int64), np.arange(len(names))
        for first in range(0, len(names), 512):
            one = slice(first, first + 512)
            near = (unit[one] @ unit.T) >= cosine
            # Each pair once, never between two rows from the next range, and across pieces if there are two.
            near &= np.arange(len(names)) > np.arange(len(names))[one, None]
            near &= ~(upper[one, None] & upper)
            if apart:
                near &= side[one, None] != side
            a, b = np.nonzero(near)
            a += first
            for i in range(0, len(a), 100_000):
                x, y = a[i:i + 100_000], b[i:i + 100_000]
                gap = (turned[x] - turned[y]) ** 2
                within = np.stack([gap[:, p].sum(axis=1) <= w for p, w in zip(parts, budget)], axis=1)
                # A pair close in several blocks counts in the first of them.
                mine = within[:, block] & ~within[:, :block].any(axis=1)
                x, y = x[mine], y[mine]
                links += np.bincount(x, minlength=len(names)) + np.bincount(y, minlength=len(names))
                group_of = _local_groups(len(names), np.concatenate((x, np.arange(len(names)))),
                                         np.concatenate((y, group_of)))
        k = np.flatnonzero(links)
        return pa.table({"id": names[k], "links": links[k], "lowest": names[group_of[k]]})

    found = stash(tasks.select("id", *cell, "upper", "vector", "piece", "low", "high")
                  .groupBy(*cell, "low", "high").applyInArrow(compare, "id long, links long, lowest long"), "close")
    counts = found.groupBy("id").agg(F.sum("links").alias("n_links"))
    groups = connected_components(found.select("id", "lowest"))
    return (ids.join(counts, ids["vec_id"] == counts["id"], "left").drop("id")
            .join(groups, F.col("vec_id") == F.col("node"), "left")
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"),
                    F.coalesce("component", "vec_id").alias("component_id")))
