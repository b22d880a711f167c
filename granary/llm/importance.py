"""Draw documents that resemble a target text collection, by importance resampling.

Words and word pairs are hashed into buckets. A bucket's gain says how much
more often the target uses it than the corpus does, and a document's weight is
the mean gain of its features. Each document keeps its bucket counts as bit
planes: plane ``j`` has a bit for every bucket whose count has bit ``j`` set.
With the gains stored alike, the sum of gains is exact and needs only AND, bit
counts and powers of two.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.llm.common import stash, text_slices, whole_text
from granary.llm.words import byte_kinds, split_words

BUCKETS = 10_000
# Bytes of a plane, in whole 64-bit words.
WIDTH = -(-BUCKETS // 64) * 8
# Planes unpacked at a time, to a byte for each bit.
BATCH = 512
# Words are ASCII letters and digits and everything beyond ASCII.
WORDS = byte_kinds(bytes(b for b in range(128) if not chr(b).isalnum()))

PLANES = "doc_id long, n_words long, n_features long, planes binary"


def _zero_byte_steps() -> np.ndarray:
    """Tables ``[j][k][v]``: what ``2**j`` zero bytes make of a CRC-32 register whose ``k``-th byte is ``v``."""
    register = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        register = (register >> 1) ^ (register & 1) * np.uint32(0xEDB88320)
    byte = np.arange(256, dtype=np.uint32)
    steps = [np.stack([register, byte, byte << 8, byte << 16])]
    for _ in range(31):
        steps.append(_follow(steps[-1], steps[-1]))
    return np.stack(steps)


def _follow(step: np.ndarray, register: np.ndarray) -> np.ndarray:
    return (step[0][register & 255] ^ step[1][register >> 8 & 255]
            ^ step[2][register >> 16 & 255] ^ step[3][register >> 24])


STEPS = _zero_byte_steps()


def joined_checksums(first: np.ndarray, second: np.ndarray, length: np.ndarray) -> np.ndarray:
    """CRC-32 of joined byte strings from those of their parts; ``length`` is the second part's."""
    out = first.copy()
    for j in range(int(length.max(initial=0)).bit_length()):
        some = length >> j & 1 > 0
        out[some] = _follow(STEPS[j], out[some])
    return out ^ second


def _features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """``(row of each word, row of each feature, bucket of each feature)`` of some texts."""
    words = split_words(texts, WORDS)
    single = words.checksums()
    size = pc.binary_length(words.distinct).to_numpy(zero_copy_only=False)
    spaced = joined_checksums(np.full(len(single), zlib.crc32(b" "), np.uint32), single, size)
    pair = np.flatnonzero(words.row[1:] == words.row[:-1])
    a, b = words.code[pair], words.code[pair + 1]
    hashes = np.concatenate((single[words.code], joined_checksums(single[a], spaced[b], size[b] + 1)))
    return words.row, np.concatenate((words.row, words.row[pair])), hashes % np.uint32(BUCKETS)


def bucket_planes(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Each text's ``doc_id, n_words, n_features`` and its bucket counts as planes, the lowest bit first."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "text"):
            word_row, row, bucket = _features(part["text"])
            cell, n = np.unique(row * BUCKETS + bucket, return_counts=True)
            row_of, bucket_of = np.divmod(cell, BUCKETS)
            top = np.zeros(part.num_rows, np.int64)
            np.maximum.at(top, row_of, n)
            depth = np.frexp(top.astype(float))[1].astype(np.int64)
            first = np.concatenate(([0], np.cumsum(depth)))
            planes = np.empty((first[-1], WIDTH), np.uint8)
            # Cells are in order of their text, so those of a few planes lie together.
            at = 0
            while at < part.num_rows:
                to = max(at + 1, int(np.searchsorted(first, first[at] + BATCH, side="right")) - 1)
                some = slice(*np.searchsorted(row_of, (at, to)))
                bits = np.zeros((first[to] - first[at], WIDTH * 8), bool)
                for j in range(int(depth[at:to].max())):
                    on = n[some] >> j & 1 > 0
                    bits[first[row_of[some][on]] - first[at] + j, bucket_of[some][on]] = True
                planes[first[at]:first[to]] = np.packbits(bits, axis=1, bitorder="little")
                at = to
            raw = pa.Array.from_buffers(pa.binary(), part.num_rows, [
                None, pa.py_buffer((first * WIDTH).astype(np.int32)), pa.py_buffer(planes)])
            yield pa.RecordBatch.from_arrays(
                [part["id"], pa.array(np.bincount(word_row, minlength=part.num_rows)),
                 pa.array(np.bincount(row, minlength=part.num_rows)), raw],
                ["doc_id", "n_words", "n_features", "planes"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    return texts.mapInArrow(count, PLANES)


def _stacked(planes: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All planes of some documents as rows of 64-bit words, each one's place in its document, and the documents' ends."""
    planes = planes.cast(pa.large_binary())
    at = np.frombuffer(planes.buffers()[1], np.int64)[planes.offset:planes.offset + len(planes) + 1]
    stack = np.frombuffer(planes.buffers()[2] or b"", np.uint8)[at[0]:at[-1]].view("<u8").reshape(-1, WIDTH // 8)
    ends = (at - at[0]) // WIDTH
    return stack, np.arange(len(stack)) - np.repeat(ends[:-1], np.diff(ends)), ends


def bucket_totals(planes: DataFrame) -> np.ndarray:
    """Features in each bucket over all documents."""

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = np.zeros(BUCKETS, np.int64)
        for part in text_slices(batches, "planes"):
            stack, level, _ = _stacked(part["planes"])
            for j in range(int(level.max(initial=-1)) + 1):
                mine = stack[level == j].view(np.uint8)
                for i in range(0, len(mine), BATCH):
                    bits = np.unpackbits(mine[i:i + BATCH], axis=1, count=BUCKETS, bitorder="little")
                    totals += bits.sum(axis=0, dtype=np.int64) << j
        yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), pa.array(totals)], ["bucket", "n"])

    totals = np.zeros(BUCKETS, np.int64)
    # One row per bucket.
    for bucket, n in planes.select("planes").mapInArrow(add, "bucket long, n long").groupBy("bucket").agg(F.sum("n")).collect():
        totals[bucket] = n
    return totals


def bucket_gains(corpus: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the log ratio of each bucket's share in the target to that in the corpus, one added to each count."""
    s, t = corpus.astype(float), target.astype(float)
    ratio = (t + 1) * (s.sum() + BUCKETS) / ((s + 1) * (t.sum() + BUCKETS))
    return np.floor(1000 * np.log(ratio)).astype(np.int64)


def gain_planes(gains: np.ndarray) -> list[tuple[int, np.ndarray]]:
    """Signed powers of two with the buckets whose gain has them."""
    out = []
    for sign in (1, -1):
        size = np.maximum(sign * gains, 0)
        for i in range(int(size.max()).bit_length()):
            bits = np.zeros(WIDTH * 8, bool)
            bits[:BUCKETS] = size >> i & 1 > 0
            out.append((sign << i, np.packbits(bits, bitorder="little").view("<u8")))
    return out


def resample(docs: DataFrame, target: DataFrame, share: float = 0.25, min_words: int = 20, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Weigh every document of ``docs`` and draw a ``share`` of those with ``min_words`` words or more.

    Returns ``doc_id, n_words, n_features, weight, score, rank`` for every row;
    the score is the weight plus Gumbel noise from a hash of the seed and the
    id, so the highest scores are a draw without replacement in proportion to
    the exponential of the weight. Drawn documents are numbered from 1, ties by
    the smaller id; the others have no rank. A NULL text has no words; a NULL id
    counts as an empty one for the noise and comes first among ties. A target
    without text gives every bucket the gain of its rarity. Other columns are
    ignored.
    """
    planes = stash(bucket_planes(docs, id_col, text_col), "planes")
    wanted = bucket_planes(target.select(F.lit(0).alias(id_col), text_col), id_col, text_col)
    gains = bucket_gains(bucket_totals(planes), bucket_totals(wanted))
    shared = docs.sparkSession.sparkContext.broadcast(gain_planes(gains))

    @F.arrow_udf("long")
    def total_gain(column: pa.Array) -> pa.Array:
        sums = [np.zeros(0, np.int64)]
        for part in text_slices(iter([pa.RecordBatch.from_arrays([column], ["planes"])]), "planes"):
            stack, level, ends = _stacked(part["planes"])
            value = np.zeros(len(stack), np.int64)
            for power, plane in shared.value:
                value += power * np.bitwise_count(stack & plane).sum(axis=1, dtype=np.int64)
            running = np.concatenate(([0], np.cumsum(value << level)))
            sums.append(np.diff(running[ends]))
        return pa.array(np.concatenate(sums))

    name = F.coalesce(F.col("doc_id").cast("string"), F.lit(""))
    h = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), name), 256), 1, 8), 16, 10).cast("double")
    noise = F.floor(-1000 * F.log(-F.log((h + 0.5) / 4294967296.0)))
    # Integer division truncates, so the remainder is taken off first to round down.
    mean = F.expr("CASE WHEN n_features = 0 THEN 0 ELSE (gain - pmod(gain, n_features)) div n_features END")
    scored = stash(
        planes.withColumn("gain", total_gain("planes")).withColumn("weight", mean)
        .select("doc_id", "n_words", "n_features", "weight", (F.col("weight") + noise).alias("score")), "scores")

    able = F.col("n_words") >= min_words
    quota = scored.where(able).count() * round(share * 10_000) // 10_000
    # Scores are thousandths of logarithms: some ten thousand different ones at any size of the corpus.
    steps = scored.where(able).groupBy("score").count()
    higher = Window.orderBy(F.desc("score")).rowsBetween(Window.unboundedPreceding, -1)
    steps = (steps.select(F.col("score").alias("step"), F.coalesce(F.sum("count").over(higher), F.lit(0)).alias("higher"))
             .where(F.col("higher") < quota))
    placed = scored.join(F.broadcast(steps), able & (F.col("score") == F.col("step")), "left").drop("step")
    rank = F.col("higher") + F.row_number().over(Window.partitionBy("score").orderBy("doc_id"))
    ranked = placed.where("higher IS NOT NULL").withColumn("rank", rank)
    return (ranked.withColumn("rank", F.when(F.col("rank") <= quota, F.col("rank")))
            .union(placed.where("higher IS NULL").withColumn("rank", F.lit(None).cast("long"))).drop("higher"))
