"""Removal of long byte strings that occur more than once in a corpus.

A suffix is indexed only where the smallest hash of a window falls, so a few
per cent of all positions stand for every window: equal windows have their
smallest hash at the same place, and thus meet at equal indexed suffixes. The
index is a logarithmic family of levels. Each new batch of documents gets a
level of its own, an unsorted set of hashes of the suffixes' heads; it is joined
with the older levels to find heads that occur again; and levels that have
grown to equal size become one, so every suffix is rewritten only a
logarithmic number of times. The bytes around recurring heads decide, exactly
to the byte, which strings recur.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from granary.llm.common import key_filter, passes, stash, text_slices, whole_text

# Small pieces keep the arrays of one step inside the processor's cache.
PIECE_BYTES = 256_000
# Different surroundings of one head that a single task compares; busier heads are spread over tasks.
BUSY_HEAD = 50_000

_BYTE_HASH = np.random.default_rng(1).integers(0, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
_BASE = 0x9E3779B97F4A7C15
_POWERS = {b: np.ones(1, np.uint64) for b in (_BASE, pow(_BASE, -1, 1 << 64))}


def _powers(base: int, n: int) -> np.ndarray:
    if len(_POWERS[base]) < n:
        out = np.full(max(n, 1 << 19), base, np.uint64)
        out[0] = 1
        _POWERS[base] = np.cumprod(out, dtype=np.uint64)
    return _POWERS[base][:n]


def _mix(h: np.ndarray) -> np.ndarray:
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    return h ^ (h >> np.uint64(32))


class _Hashes:
    """Hashes of any substrings of one buffer, from running sums."""

    def __init__(self, text: np.ndarray):
        self.sums = np.zeros(len(text) + 1, np.uint64)
        np.cumsum(_BYTE_HASH[text] * _powers(_BASE, len(text)), out=self.sums[1:])
        self.back = _powers(pow(_BASE, -1, 1 << 64), len(text) + 1)

    def of(self, first: np.ndarray, end: np.ndarray) -> np.ndarray:
        return _mix((self.sums[end] - self.sums[first]) * self.back[first])


def _suffixes(text: np.ndarray, ends: np.ndarray, window: int) -> tuple[np.ndarray, ...]:
    """Indexed suffixes of the documents that end at ``ends``: document, head, block, first and last window.

    ``first`` and ``last`` are the windows (by their start in ``text``) whose
    smallest hash is this suffix; ``block`` is the hash of all their bytes.
    """
    head = (window + 1) // 2
    width = window - head + 1
    starts = np.concatenate(([0], ends[:-1]))
    change = np.zeros(len(text) + 2, np.int32)
    fits = ends - starts >= window
    np.add.at(change, starts[fits], 1)
    np.add.at(change, ends[fits] - window + 1, -1)
    at = np.flatnonzero(np.cumsum(change))
    if not len(at):
        return (np.zeros(0, np.int64), np.zeros(0, np.uint64), np.zeros(0, np.uint64), at, at)
    hashes = _Hashes(text)
    place = np.arange(len(text) - head + 1)
    heads = hashes.of(place, place + head)
    # High half: the hash; low half: the place, so that the leftmost of equal hashes wins.
    low = (heads & np.uint64(0xFFFFFFFF00000000)) | place.astype(np.uint64)
    reach = 1
    while reach * 2 <= width:
        low, reach = np.minimum(low[:-reach], low[reach:]), reach * 2
    if reach < width:
        low = np.minimum(low[:reach - width], low[width - reach:])
    chosen = (low[at] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.ones(len(at), bool)
    new[1:] = (chosen[1:] != chosen[:-1]) | (at[1:] != at[:-1] + 1)
    run = np.flatnonzero(new)
    first, last = at[run], at[np.append(run[1:], len(at)) - 1]
    block = _mix(hashes.of(first, last + window) + (last - first).astype(np.uint64))
    return np.searchsorted(ends, first, side="right"), heads[chosen[run]], block, first, last


def _pieces(batches: Iterator[pa.RecordBatch], window: int) -> Iterator[tuple]:
    """Per piece of text: its bytes, document ids and starts, and its indexed suffixes."""
    for part in text_slices(batches, "text", PIECE_BYTES):
        raw = part["text"].to_pylist()
        text, ends = np.frombuffer(b"".join(raw), np.uint8), np.cumsum([len(x) for x in raw])
        doc, head, block, first, last = _suffixes(text, ends, window)
        ids = part["id"].to_numpy(zero_copy_only=False)[doc]
        yield text, ids, np.concatenate(([0], ends))[doc], head, block, first, last


def _place_key(ids: np.ndarray, first: np.ndarray) -> np.ndarray:
    return _mix(ids.astype(np.int64).view(np.uint64) * np.uint64(_BASE) + first.astype(np.uint64))


class SuffixIndex:
    """Levels of suffix heads to which batches of documents are added one by one."""

    def __init__(self, window: int = 200):
        self.window = window
        self.levels: list[tuple[int, DataFrame]] = []
        self.found: list[DataFrame] = []

    def add(self, docs: DataFrame) -> None:
        """Index a batch (columns ``id`` and ``text`` as bytes) and note the heads that now recur."""
        window = self.window

        def heads(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for _, _, _, head, *_ in _pieces(batches, window):
                yield pa.RecordBatch.from_arrays([pa.array(head.view(np.int64))], ["head"])

        size, new = 1, docs.mapInArrow(heads, "head long").select("head", F.lit(1).alias("n"))
        merged = []
        while self.levels and self.levels[-1][0] == size:
            merged.append(self.levels.pop()[1].select("head", F.lit(1).alias("n")))
            size *= 2
        level = stash(reduce(DataFrame.union, merged, new).groupBy("head")
                      .agg((F.count("*") > 1).alias("again")), "suffixes")
        self.found.append(level.where("again").select("head"))
        self.found += [level.join(older, "head", "left_semi").select("head") for _, older in self.levels]
        self.levels.append((size, level))

    def recurring(self) -> DataFrame:
        """Heads of suffixes that occur more than once in all batches so far."""
        return reduce(DataFrame.union, self.found)


def repeated_spans(docs: DataFrame, window: int = 200, batches: int = 4, busy: int = BUSY_HEAD) -> DataFrame:
    """Byte spans ``(id, first, end)`` covered by ``window``-byte strings that start at two or more places.

    ``docs`` has ``id`` (unique) and ``text`` as bytes. Spans may overlap and
    touch. Strings never cross documents; a text shorter than ``window`` has none.
    """
    index = SuffixIndex(window)
    for k in range(batches):
        index.add(docs.where(F.pmod(F.xxhash64("id"), F.lit(batches)) == k))
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(index.recurring()))

    def candidates(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, ids, start, head, block, first, last in _pieces(parts, window):
            k = passes(shared.value, head)
            ids, first, last = ids[k], (first - start)[k], (last - start)[k]
            yield pa.RecordBatch.from_arrays([pa.array(x) for x in (
                ids, head[k].view(np.int64), block[k].view(np.int64), first, last - first,
                _place_key(ids, first).view(np.int64))], ["id", "head", "block", "first", "more", "place"])

    found = stash(docs.mapInArrow(candidates, "id long, head long, block long, first long, more long, place long"),
                  "recurring")
    blocks = stash(found.groupBy("head", "block").agg(F.count("*").alias("n"), F.min("place").alias("place")),
                   "blocks")
    # All windows of a block that occurs again recur.
    whole = (found.join(blocks.where("n > 1").select("head", "block"), ["head", "block"], "left_semi")
             .select("id", "first", (F.col("first") + F.col("more") + window).alias("end")))
    # Different blocks around one head may still share windows; one copy of each is compared.
    varied = blocks.groupBy("head").agg(F.count("*").alias("kinds")).where("kinds > 1")
    compared = docs.sparkSession.sparkContext.broadcast(
        key_filter(blocks.join(varied, "head", "left_semi").select("place")))

    def surroundings(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for text, ids, start, head, _, first, last in _pieces(parts, window):
            k = np.flatnonzero(passes(compared.value, _place_key(ids, first - start)))
            raw = text.tobytes()
            cut = [raw[a:b] for a, b in zip(first[k], last[k] + window)]
            yield pa.RecordBatch.from_arrays(
                [pa.array(ids[k]), pa.array(head[k].view(np.int64)), pa.array((first - start)[k]),
                 pa.array(cut, pa.binary())], ["id", "head", "first", "bytes"])

    around = docs.mapInArrow(surroundings, "id long, head long, first long, bytes binary")
    crowded = varied.where(F.col("kinds") > busy).select("head")
    if crowded.isEmpty():
        return whole.union(_compare_by_head(around, window))
    around = stash(around, "surroundings")
    return (whole.union(_compare_by_head(around.join(crowded, "head", "left_anti"), window))
            .union(_compare_by_window(around.join(crowded, "head", "left_semi"), window)))


def _windows(batch: pa.RecordBatch, window: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Every window in a batch of surroundings: its row, its start within the row, its hash with the head."""
    raw = batch["bytes"].to_pylist()
    sizes = np.array([len(x) for x in raw], np.int64)
    counts, starts = sizes - window + 1, np.cumsum(sizes) - sizes
    row = np.repeat(np.arange(len(raw)), counts)
    at = np.arange(len(row)) - np.repeat(np.cumsum(counts) - counts, counts)
    first = starts[row] + at
    print_ = _Hashes(np.frombuffer(b"".join(raw), np.uint8)).of(first, first + window)
    return row, at, _mix(print_ ^ batch["head"].to_numpy().view(np.uint64)[row])


def _compare_by_head(around: DataFrame, window: int) -> DataFrame:
    """Spans of windows that occur in two or more rows of one head; a head's rows meet in one task."""

    def spans(batch: pa.RecordBatch) -> pa.RecordBatch:
        row, at, key = _windows(batch, window)
        order = np.argsort(key, kind="stable")
        same = key[order][1:] == key[order][:-1]
        again = np.zeros(len(key) + 1, bool)
        again[order[1:][same]] = again[order[:-1][same]] = True
        k = np.flatnonzero(again)
        new = np.ones(len(k), bool)
        new[1:] = (row[k][1:] != row[k][:-1]) | (k[1:] != k[:-1] + 1)
        low, high = k[new], k[np.append(np.flatnonzero(new)[1:], len(k)) - 1] if len(k) else k
        base = batch["first"].to_numpy()[row[low]]
        return pa.RecordBatch.from_arrays(
            [pa.array(batch["id"].to_numpy()[row[low]]), pa.array(base + at[low]), pa.array(base + at[high] + window)],
            ["id", "first", "end"])

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.RecordBatch] = []
        for part in text_slices(batches, "bytes"):
            head = part["head"].to_numpy()
            # Rows come sorted by head; the last head may go on in the next piece.
            split = int(np.searchsorted(head, head[-1]))
            if split or held and held[-1]["head"][0].as_py() != head[0]:
                yield spans(pa.concat_batches([*held, part.slice(0, split)]))
                held = []
            held.append(part.slice(split))
        if held:
            yield spans(pa.concat_batches(held))

    return around.repartition("head").sortWithinPartitions("head").mapInArrow(compare, "id long, first long, end long")


def _compare_by_window(around: DataFrame, window: int) -> DataFrame:
    """The same spans, one row per window, for heads with too many surroundings for one task."""

    def explode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(batches, "bytes", PIECE_BYTES):
            row, at, key = _windows(part, window)
            yield pa.RecordBatch.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(part["id"].to_numpy()[row]),
                 pa.array(part["first"].to_numpy()[row] + at)], ["key", "id", "first"])

    windows = stash(around.mapInArrow(explode, "key long, id long, first long"), "windows")
    again = windows.groupBy("key").agg(F.count("*").alias("n")).where("n > 1").select("key")
    return windows.join(again, "key", "left_semi").select("id", "first", (F.col("first") + window).alias("end"))


def remove_repeats(docs: DataFrame, window: int = 200, batches: int = 4, busy: int = BUSY_HEAD,
                   id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Cut every byte covered by a string of ``window`` bytes that also starts anywhere else.

    Returns per document ``doc_id, n_bytes, n_removed, n_spans, kept``: its
    UTF-8 length, the bytes and maximal runs removed, and the bytes left (which
    may start or end inside a character). All copies of a string go, the first
    included. A NULL text counts as empty. Ids must be unique; a row with a
    NULL id is returned whole. Other columns are ignored.
    """
    texts = docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).cast("binary").alias("text"))
    spans = (repeated_spans(texts.where("id IS NOT NULL"), window, batches, busy).groupBy("id")
             .agg(F.collect_list("first").alias("first"), F.collect_list("end").alias("end")))

    def cut(parts: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in text_slices(parts, "text"):
            rows = []
            for name, text, first, end in zip(*(part[c].to_pylist() for c in ("id", "text", "first", "end"))):
                removed, runs, at, kept = 0, 0, 0, []
                if first:
                    first, end = np.sort(first), np.sort(end)
                    # Between sorted starts and ends, a gap lies where all spans begun have ended.
                    gap = np.flatnonzero(first[1:] > end[:-1])
                    low, high = first[np.concatenate(([0], gap + 1))], end[np.append(gap, len(end) - 1)]
                    removed, runs = int((high - low).sum()), len(low)
                    for a, b in zip(low.tolist(), high.tolist()):
                        kept.append(text[at:a])
                        at = b
                kept.append(text[at:])
                rows.append((name, len(text), removed, runs, b"".join(kept)))
            yield pa.RecordBatch.from_arrays(
                [pa.array(x, t) for x, t in zip(zip(*rows), (pa.int64(),) * 4 + (pa.binary(),))],
                ["doc_id", "n_bytes", "n_removed", "n_spans", "kept"])

    return texts.join(spans, "id", "left").mapInArrow(
        cut, "doc_id long, n_bytes long, n_removed long, n_spans long, kept binary")
