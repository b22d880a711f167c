"""Pack tokenised documents into training sequences of one length with little padding.

A document longer than a sequence is cut at every full sequence, so that only
its last piece is shorter; all other documents stay whole. Which lengths share
a sequence is decided by minimum bin slack: a subset-sum over the lengths still
unplaced finds the choice that fills a sequence closest to its capacity. The
choice depends on how many pieces there are of each length, not on the pieces,
and is repeated for as long as all its lengths last. So the driver handles at
most ``capacity`` counts at any size of the corpus, and tasks then look up the
place of the n-th piece of each length.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.joins import broadcast_if_small
from granary.llm.common import stash, text_slices, whole_text
from granary.llm.tokens import shared_encoder

PIECES = "shard int, doc_id long, start long, length int, doc_tokens long, nth long, ids binary"
# Pieces handed to Spark at a time; of 4096 ids each, they take 64 MB.
BATCH = 4096


class Places(NamedTuple):
    """Runs of pieces of equal length, sorted by length and first piece."""

    length: np.ndarray
    first: np.ndarray  # number of the run's first piece among those of its length
    copies: np.ndarray  # pieces of this length in each sequence
    sequence: np.ndarray  # the run's first sequence
    offset: np.ndarray  # where the first of the copies lies in its sequence

    def find(self, length: np.ndarray, nth: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Sequence and offset of the ``nth`` piece of each ``length``."""
        run = np.searchsorted(self.length << 48 | self.first, length << 48 | nth, side="right") - 1
        row, copy = np.divmod(nth - self.first[run], self.copies[run])
        return self.sequence[run] + row, self.offset[run] + copy * length


def fullest(left: list[tuple[int, int]], capacity: int) -> dict[int, int]:
    """Copies of each length whose sum comes closest to ``capacity``, the first length among them.

    ``left`` lists lengths, none above ``capacity``, with the number of pieces
    left. Bit ``s`` of a set says that some choice sums to ``s``.
    """
    sums, steps, room = 1, [], capacity - left[0][0]
    for i, (length, n) in enumerate(left):
        n = min(n - (i == 0), room // length)
        if n < 1:
            continue
        steps.append((length, n, sums))
        step = 1
        while n:
            step = min(step, n)
            sums |= sums << step * length
            n -= step
            step *= 2
        sums &= (2 << room) - 1
        if sums >> room:
            break
    chosen, rest = {left[0][0]: 1}, sums.bit_length() - 1
    for length, n, before in reversed(steps):
        copies = next(k for k in range(n + 1) if rest >= k * length and before >> rest - k * length & 1)
        if copies:
            chosen[length] = chosen.get(length, 0) + copies
            rest -= copies * length
    return chosen


def plan(counts: dict[int, int], capacity: int) -> Places:
    """Places for ``counts[length]`` pieces of each length, from the longest down."""
    left = dict(sorted(counts.items(), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        chosen = fullest(list(left.items()), capacity)
        times, offset = min(left[length] // n for length, n in chosen.items()), 0
        for length, n in chosen.items():
            rows.append((length, used[length], n, sequence, offset))
            offset += n * length
            used[length] += n * times
            left[length] -= n * times
            if not left[length]:
                del left[length]
        sequence += times
    return Places(*np.array(sorted(rows), np.int64).reshape(-1, 5).T)


def _ranks(values: np.ndarray) -> np.ndarray:
    """How many equal values come before each value."""
    order = np.argsort(values, kind="stable")
    ordered = values[order]
    out = np.empty(len(values), np.int64)
    out[order] = np.arange(len(values)) - np.searchsorted(ordered, ordered)
    return out


def pack_documents(docs: DataFrame, tokenizer_file: str, end_id: int, capacity: int = 4096, by_word: bool = False,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Encode every whole text, close it with ``end_id`` and give each of its pieces a place in a sequence.

    Returns ``doc_id, start, length, doc_tokens, sequence_id, offset, ids``, one
    row per piece: ``start`` counts the document's ids before it, ``ids`` are
    little-endian unsigned 32-bit integers. Offsets of a sequence leave no gap.
    A NULL or empty text gives just the end id; rows that share an id are
    packed apart; a NULL id is kept. Other columns are ignored. See
    ``tokens.TextEncoder`` for ``by_word``.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, shard = shared_encoder(tokenizer_file, by_word), TaskContext.get().partitionId()
        seen = np.zeros(capacity + 1, np.int64)
        for part in text_slices(batches, "text"):
            ids, lengths = encoder.encode(part["text"])
            ids = np.insert(ids, np.cumsum(lengths), end_id).astype("<u4")
            lengths = lengths + 1
            pieces = -(-lengths // capacity)
            doc = np.repeat(np.arange(len(lengths)), pieces)
            start = capacity * _ranks(doc)
            length = np.minimum(lengths[doc] - start, capacity)
            nth = seen[length] + _ranks(length)
            seen += np.bincount(length, minlength=capacity + 1)
            ends = np.concatenate(([0], np.cumsum(length)))
            names = part["id"].take(pa.array(doc))
            for i in range(0, len(doc), BATCH):
                at = ends[i:i + BATCH + 1]
                some = slice(i, i + len(at) - 1)
                raw = pa.Array.from_buffers(pa.binary(), len(at) - 1, [
                    None, pa.py_buffer((4 * (at - at[0])).astype(np.int32)), pa.py_buffer(ids[at[0]:at[-1]])])
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.full(len(at) - 1, shard, np.int32)), names[some], pa.array(start[some]),
                     pa.array(length[some].astype(np.int32)), pa.array(lengths[doc[some]]), pa.array(nth[some]), raw],
                    ["shard", "doc_id", "start", "length", "doc_tokens", "nth", "ids"])

    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
    pieces = stash(texts.mapInArrow(cut, PIECES), "pieces")
    shards = stash(pieces.groupBy("shard", "length").count(), "piece-lengths")
    # At most ``capacity`` rows.
    totals = {length: n for length, n in shards.groupBy("length").agg(F.sum("count")).collect()}
    places = docs.sparkSession.sparkContext.broadcast(plan(totals, capacity))

    @F.arrow_udf("struct<sequence_id: long, offset: long>")
    def place(length: pa.Array, nth: pa.Array) -> pa.Array:
        found = places.value.find(length.to_numpy().astype(np.int64), nth.to_numpy())
        return pa.StructArray.from_arrays(list(map(pa.array, found)), ["sequence_id", "offset"])

    earlier = Window.partitionBy("length").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    before = shards.select("shard", "length", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("before"))
    return (pieces.join(broadcast_if_small(before), ["shard", "length"])
            .withColumn("place", place("length", F.col("nth") + F.col("before")))
            .select("doc_id", "start", F.col("length").cast("long").alias("length"), "doc_tokens", "place.*", "ids"))


def sequences(pieces: DataFrame, pad_id: int, capacity: int = 4096) -> DataFrame:
    """``(sequence_id, n_ids, ids)`` of the packed pieces, ready for training.

    A sequence is padded with ``pad_id`` to ``capacity`` ids, unless it holds a
    power of two.
    """
    whole = pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_ids"), F.array_sort(F.collect_list(F.struct("offset", "ids"))).alias("parts"))
    ids = F.aggregate("parts", F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    padded = F.rpad(ids, 4 * capacity, F.lit(pad_id.to_bytes(4, "little")))
    return whole.select("sequence_id", "n_ids", F.when(F.bit_count("n_ids") == 1, ids).otherwise(padded).alias("ids"))
