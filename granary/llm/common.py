"""Helpers shared by the corpus operators: stored intermediates, bounded batches, components."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from granary.session import run_folder

# Text bytes handled at a time inside a task; a single longer text is handled alone.
SLICE_BYTES = 1_000_000


def stash(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared folder and read it back.

    The result no longer depends on the executors that computed it, and later
    steps neither repeat the work nor read more columns than they need.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def whole_text(text_col: str) -> Column:
    """The text column with NULL read as the empty text."""
    return F.coalesce(F.col(text_col).cast("string"), F.lit(""))


def fold(id_col: str, folds: int = 5) -> Column:
    """Fold of a row: CRC-32 of its id written as text, modulo ``folds``."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % folds


def text_slices(batches: Iterator[pa.RecordBatch], column: str,
                limit: int = SLICE_BYTES) -> Iterator[pa.RecordBatch]:
    """Cut record batches so that each piece holds at most ``limit`` text bytes, or one row."""
    for batch in batches:
        ends = np.cumsum(pc.binary_length(batch[column]).to_numpy(zero_copy_only=False), dtype=np.int64)
        first = 0
        while first < batch.num_rows:
            base = ends[first - 1] if first else 0
            last = max(first + 1, int(np.searchsorted(ends, base + limit, side="right")))
            yield batch.slice(first, last - first)
            first = last
    # A worker outlives its task and would keep this memory from later stages.
    pa.default_memory_pool().release_unused()


def key_filter(keys: DataFrame, bits: int = 27) -> np.ndarray:
    """A bitmap of ``2**bits`` bits (16 MB by default) with one bit set per key.

    ``keys`` has one column of 64-bit hashes. The size is fixed, so the bitmap
    may be sent to every task however many keys there are; more keys only let
    more other hashes through. Test with ``passes``.
    """
    place = F.col(keys.columns[0]).bitwiseAND((1 << bits) - 1) + 1
    parts = keys.groupBy(F.bitmap_bucket_number(place).alias("part")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position(place)).alias("bitmap"))
    out = np.zeros((1 << bits) // 8, np.uint8)
    for part, bitmap in parts.toLocalIterator():
        at = (part - 1) * 4096
        out[at:at + len(bitmap)] |= np.frombuffer(bitmap, np.uint8)
    return out


def passes(bitmap: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Which 64-bit hashes may be among the keys of ``key_filter``."""
    place = keys.view(np.uint64) & np.uint64(len(bitmap) * 8 - 1)
    return (bitmap[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 > 0


def connected_components(edges: DataFrame) -> DataFrame:
    """Smallest node reachable from each node of an undirected graph.

    ``edges`` has two columns of ids. Returns ``(node, component)`` for every
    node that is not itself the smallest of its component; nodes without
    links, loops and NULL ends give no row. Neighbours are re-attached to ever
    smaller nodes (alternating large-star and small-star steps) until nothing
    changes, so the number of rounds grows with the logarithm of the longest
    chain; each round is written to the shared folder.
    """
    a, b = (F.col(c) for c in edges.columns)
    pairs = stash(edges.where(a != b).select(F.greatest(a, b).alias("u"), F.least(a, b).alias("v")).distinct(),
                  "links")
    mark = _mark(pairs)
    while mark[0]:
        both = pairs.union(pairs.select("v", "u"))
        lowest = both.groupBy("u").agg(F.least(F.min("v"), F.first("u")).alias("m"))
        large = both.where("v > u").join(lowest, "u").select(F.col("v").alias("u"), F.col("m").alias("v"))
        lowest = large.groupBy("u").agg(F.min("v").alias("m"))
        small = large.join(lowest, "u").where("v > m").select(F.col("v").alias("u"), F.col("m").alias("v"))
        pairs = stash(small.union(lowest).distinct(), "links")
        mark, before = _mark(pairs), mark
        if mark == before:
            break
    return pairs.select(F.col("u").alias("node"), F.col("v").alias("component"))


def _mark(pairs: DataFrame) -> tuple:
    return tuple(pairs.agg(F.count("*"), F.bit_xor(F.xxhash64("u", "v"))).first())
