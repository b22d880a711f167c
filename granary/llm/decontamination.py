"""Documents that contain passages of benchmark items, with single words replaced or not.

Words are hashed and spaced seeds slide over them: a seed hashes the words at
fixed offsets and ignores those between, so a replaced word spoils only the
seeds that look at it. Equal seeds of a document and an item are joined and the
words around them compared place by place. Items shorter than a passage have
seeds made for their length.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from granary.llm.common import key_filter, passes, stash, text_slices, whole_text

# Word offsets of the seeds. Of any 13 words in a row with two replaced, one of these seeds is untouched.
SEEDS = ((0, 1, 2, 5, 7, 8), (0, 2, 3, 4, 7, 8))
SPAN = 9
OVERLAP = 13
SHARE = 0.8
# Characters of scripts that put no blanks between words, with the marks on them; each counts as a word.
UNSPACED = r"[\p{Han}\p{Hiragana}\p{Katakana}\p{Thai}\p{Lao}\p{Khmer}\p{Myanmar}]\p{M}*"


class Seed(NamedTuple):
    """Word offsets to hash. Of items, a seed with a ``length`` takes those of that many words, at word ``start`` only."""
    offsets: tuple[int, ...]
    length: int = 0
    start: int = 0


def _need(words: int, share: float) -> int:
    return math.ceil(share * words - 1e-9)


def _short_seeds(length: int, share: float) -> list[Seed]:
    """Seeds for items of ``length`` words, one of which is untouched however the words that may differ are placed.

    The item is cut into two more parts than words may differ, so two parts always stay whole.
    """
    parts = np.array_split(np.arange(length), length - _need(length, share) + 2)
    places = [[*map(int, one), *map(int, other)] for one, other in itertools.combinations(parts, 2)]
    return [Seed(tuple(p - at[0] for p in at), length, at[0]) for at in places if at]


def _words(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of all words (runs of letters and digits, any case) and the number of words of each text."""
    plain = pc.utf8_lower(texts)
    if pc.any(pc.match_substring_regex(plain, UNSPACED)).as_py():
        plain = pc.replace_substring_regex(plain, f"({UNSPACED})", r" \1 ")
    plain = pc.replace_substring_regex(plain, r"[^\p{L}\p{N}\p{M}]+", " ")
    lists = pc.split_pattern(pc.utf8_trim(plain, " "), " ")
    found = lists.flatten().dictionary_encode()
    hashes = np.fromiter(map(xxh64_intdigest, found.dictionary.to_pylist()), np.uint64, len(found.dictionary))
    # 0 stands for "no word", the single empty word of a text without any included.
    hashes[hashes == xxh64_intdigest("")] = 0
    return hashes[found.indices.to_numpy()], np.diff(lists.offsets.to_numpy())


def _seed_rows(part: pa.RecordBatch, radius: int, seeds: list[Seed], bitmap: np.ndarray | None) -> Iterator[pa.RecordBatch]:
    """One row per seed: row id, seed hash, number of words of the text, and the words around.

    Without ``bitmap`` the texts are items, else documents, of which only seeds in the bitmap count.
    """
    words, counts = _words(part["text"])
    # Zeros between texts keep the surroundings of a seed within its own text.
    gap = radius + SPAN
    padded = np.zeros(len(words) + gap * (len(counts) + 1), np.uint64)
    row = np.repeat(np.arange(len(counts)), counts)
    padded[np.arange(len(words)) + gap * (row + 1)] = words
    texts = np.zeros(len(padded), np.int64)
    texts[np.arange(len(words)) + gap * (row + 1)] = row
    first = np.cumsum(counts) - counts + gap * (np.arange(len(counts)) + 1)
    for seed in seeds:
        last = padded[seed.offsets[-1]:]
        at = np.flatnonzero((padded[:len(last)] != 0) & (last != 0))
        if bitmap is None and seed.length:
            at = at[(counts[texts[at]] == seed.length) & (at - first[texts[at]] == seed.start)]
        key = np.full(len(at), xxh64_intdigest(repr(tuple(seed))), np.uint64)
        for offset in seed.offsets:
            key = (key ^ padded[at + offset]) * np.uint64(0x9E3779B97F4A7C15)
            key ^= key >> np.uint64(29)
        # Two bits from one hash: a chance match would have to pass both.
        hit = slice(None) if bitmap is None else np.flatnonzero(passes(bitmap, key) & passes(bitmap, _second(key)))
        place, key = at[hit], key[hit]
        if len(seed.offsets) == seed.length:
            # The seed is the whole item, so one place in a text says as much as all.
            one = np.unique(np.stack((texts[place].view(np.uint64), key)), axis=1, return_index=True)[1]
            place, key = place[one], key[one]
        around = padded[place[:, None] + np.arange(-radius, SPAN + radius)]
        width = around.shape[1]
        yield pa.RecordBatch.from_arrays(
            [part["id"].take(pa.array(texts[place])), pa.array(key.view(np.int64)),
             pa.array(counts[texts[place]].astype(np.int64)),
             pa.ListArray.from_arrays(pa.array(np.arange(len(place) + 1, dtype=np.int32) * width),
                                      pa.array(around.ravel().view(np.int64)))],
            ["id", "key", "words", "around"])


def _second(key: np.ndarray) -> np.ndarray:
    return key >> np.uint64(32) | np.uint64(1 << 26)


def contaminated(docs: DataFrame, items: DataFrame, overlap: int = OVERLAP, share: float = SHARE,
                 id_col: str = "doc_id", text_col: str = "text",
                 item_col: str = "item_id", item_text_col: str = "text") -> DataFrame:
    """Pairs ``(doc_id, item_id)`` where a document repeats a passage of an item.

    A passage is ``overlap`` words in a row (the whole item if it is shorter)
    of which at least ``share`` stand in the document in the same places. Case
    and punctuation do not count; in scripts without blanks between words each
    character is a word. With the default settings no such passage is missed.
    Items of very few words match every document that has them in a row. NULL
    and empty texts match nothing. Other columns are ignored.
    """
    schema = "id long, key long, words long, around array<long>"
    radius = overlap

    def rows_of(table: DataFrame, name: str, text: str, kinds: list[Seed], shared=None) -> DataFrame:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for part in text_slices(batches, "text", 1_000_000):
                yield from _seed_rows(part, radius, kinds, shared.value if shared else None)

        return table.select(F.col(name).cast("long").alias("id"), whole_text(text).alias("text")).mapInArrow(rows, schema)

    long = [Seed(offsets) for offsets in SEEDS]
    short = {length: _short_seeds(length, share) for length in range(1, overlap)}
    seeds = stash(rows_of(items, item_col, item_text_col, long + sum(short.values(), [])), "benchmark-seeds")
    # Documents are searched only for the short lengths that items have.
    lengths = [r.words for r in seeds.where(F.col("words") < overlap).select("words").distinct().collect()]
    second = F.shiftrightunsigned("key", 32).bitwiseOR(F.lit(1 << 26))
    known = seeds.select("key").union(seeds.select(second)).distinct()
    shared = docs.sparkSession.sparkContext.broadcast(key_filter(known))

    def verify(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not batch.num_rows:
                continue
            one, other = (batch[c].flatten().to_numpy().reshape(batch.num_rows, -1) for c in ("around", "theirs"))
            same = np.cumsum(np.pad((one == other) & (other != 0), ((0, 0), (1, 0))), axis=1)
            most = (same[:, overlap:] - same[:, :-overlap]).max(axis=1)
            need = np.ceil(share * np.minimum(batch["words"].to_numpy(), overlap) - 1e-9)
            yield batch.select(["doc_id", "item_id"]).filter(pa.array(most >= need))

    hits = rows_of(docs, id_col, text_col, long + sum((short[n] for n in lengths), []), shared).select(F.col("id").alias("doc_id"), "key", "around")
    theirs = seeds.select(F.col("id").alias("item_id"), "key", "words", F.col("around").alias("theirs"))
    return hits.join(theirs, "key").mapInArrow(verify, "doc_id long, item_id long").distinct()
