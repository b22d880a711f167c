"""Token ids of whole documents, stored bit-packed in blocks that can be read alone.

Format: a Parquet folder with one row per block. A block holds the ids of
consecutive whole documents, each id in the fewest bits that hold the
vocabulary, least significant bit first. Beside the packed ids it carries the
ids and token counts of its documents and its offset within its shard; shards
follow each other in ascending document order. Spark's committer writes the
folder, so repeated or lost tasks leave no partial files, and any storage that
Spark reaches will do.
"""

from __future__ import annotations

import functools
import itertools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from granary.llm.common import text_slices, whole_text
from granary.llm.words import byte_kinds, split_words

# A block is closed once it holds this many ids.
BLOCK_IDS = 1 << 17
# Distinct words whose ids a worker remembers before it drops those not used lately.
REMEMBERED_WORDS = 200_000
WHITE_SPACE = byte_kinds(b" \t\n\v\f\r")

BLOCKS = ("shard int, start long, n_ids long, bits int, payload binary, "
          "doc_ids array<long>, doc_tokens array<long>")


def pack(ids: np.ndarray, bits: int) -> bytes:
    """Ids as a bit string, ``bits`` bits each, least significant bit first."""
    if bits in (8, 16, 32):
        return ids.astype(f"<u{bits // 8}").tobytes()
    rows = np.unpackbits(ids.astype("<u4").view(np.uint8).reshape(-1, 4), axis=1, bitorder="little")
    return np.packbits(rows[:, :bits].ravel(), bitorder="little").tobytes()


def unpack(payload: bytes, bits: int, first: int, n: int) -> np.ndarray:
    """``n`` ids from position ``first`` of a packed bit string, without reading the rest."""
    if bits in (8, 16, 32):
        return np.frombuffer(payload, f"<u{bits // 8}", n, first * bits // 8).astype("<u4")
    at, skip = divmod(first * bits, 8)
    raw = np.frombuffer(payload, np.uint8, (skip + n * bits + 7) // 8, at)
    rows = np.unpackbits(raw, bitorder="little")[skip:skip + n * bits].reshape(n, bits)
    wide = np.zeros((n, 32), np.uint8)
    wide[:, :bits] = rows
    return np.packbits(wide, axis=1, bitorder="little").view("<u4").ravel()


class TextEncoder:
    """Encodes texts; with ``by_word``, each distinct word only once.

    Encoding by word needs a tokenizer that drops white space and never joins
    tokens across it. Letters are then lower-cased early and full stops and
    commas set apart, where that cannot change the ids, so fewer words differ.
    """

    def __init__(self, tokenizer_file: str, by_word: bool):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.vocabulary = self.tokenizer.get_vocab_size(with_added_tokens=True)
        self.by_word = by_word
        by_id = sorted(self.tokenizer.get_vocab(with_added_tokens=True).items(), key=lambda entry: entry[1])
        self.closes_word = np.array([token.endswith("</w>") for token, _ in by_id])
        self.words: dict[str, int] = {}
        self.starts = np.zeros(1, np.int64)
        self.ids = np.zeros(0, np.uint32)
        # Number of the call that last used each word.
        self.used = np.zeros(0, np.int64)
        self.calls = 0

    def _raw(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        ids, lengths = [np.zeros(0, np.uint32)], np.zeros(len(texts), np.int64)
        for i in range(0, len(texts), 1000):
            found = [e.ids for e in self.tokenizer.encode_batch_fast(texts[i:i + 1000], add_special_tokens=False)]
            lengths[i:i + 1000] = list(map(len, found))
            ids.append(np.fromiter(itertools.chain.from_iterable(found), np.uint32))
        return np.concatenate(ids), lengths

    def _plain(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """As ``_raw``, for words of letters alone: one call takes many, since each ends with its only word end."""
        lines = [" ".join(words[i:i + 50]) for i in range(0, len(words), 50)]
        ids, _ = self._raw(lines)
        return ids, np.diff(np.flatnonzero(self.closes_word[ids]), prepend=-1)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids of ``texts`` in order, and the number of ids of each text."""
        if not self.by_word:
            return self._raw(texts.to_pylist())
        # Special tokens such as <|endoftext|> are told apart by case.
        lower = not pc.any(pc.match_substring_regex(texts, r"[\x{0300}-\x{036F}]|<\|")).as_py()
        found = split_words(texts, WHITE_SPACE, lower, apart=b".,")
        word = self._learn(found.distinct)[found.code]
        lengths = (self.starts[1:] - self.starts[:-1])[word]
        ends = np.concatenate(([0], np.cumsum(lengths)))
        at = np.repeat(self.starts[word] - ends[:-1], lengths) + np.arange(ends[-1])
        return self.ids[at], np.diff(ends[np.searchsorted(found.row, np.arange(len(texts) + 1))])

    def _learn(self, words: pa.Array) -> np.ndarray:
        """Place of each word among the remembered ones; new words are encoded."""
        if len(self.words) > REMEMBERED_WORDS:
            self._forget()
        self.calls += 1
        distinct = words.to_numpy(zero_copy_only=False).tolist()
        new = np.array([w not in self.words for w in distinct], bool)
        letters = pc.match_substring_regex(words, "^[a-zà-öø-ÿ]+$").to_numpy(zero_copy_only=False)
        for some, encode in ((new & letters, self._plain), (new & ~letters, self._raw)):
            names = list(itertools.compress(distinct, some))
            ids, lengths = encode(names)
            self.words.update(zip(names, range(len(self.words), len(self.words) + len(names))))
            self.starts = np.concatenate((self.starts, self.starts[-1] + np.cumsum(lengths)))
            self.ids = np.concatenate((self.ids, ids))
        place = np.fromiter(map(self.words.__getitem__, distinct), np.int64, len(distinct))
        self.used.resize(len(self.words), refcheck=False)
        self.used[place] = self.calls
        return place

    def _forget(self) -> None:
        """Keep only the more recently used half of the words."""
        kept = self.used > np.median(self.used)
        lengths = np.diff(self.starts)
        self.ids = self.ids[np.repeat(kept, lengths)]
        self.starts = np.concatenate(([0], np.cumsum(lengths[kept])))
        self.words = {w: i for i, w in enumerate(itertools.compress(self.words, kept))}
        self.used = self.used[kept]


@functools.lru_cache(maxsize=2)
def shared_encoder(tokenizer_file: str, by_word: bool) -> TextEncoder:
    return TextEncoder(tokenizer_file, by_word)


def write_token_files(docs: DataFrame, folder: str, tokenizer_file: str, end_id: int, by_word: bool = False,
                      id_col: str = "doc_id", text_col: str = "text") -> None:
    """Encode every whole text and write the block format described above.

    Documents are stored in ascending id order, each closed by ``end_id``. A
    NULL or empty text gives just the end id; rows that share an id keep a
    place each; a NULL id comes first. Other columns are ignored.
    """

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = shared_encoder(tokenizer_file, by_word)
        bits = max(max(encoder.vocabulary - 1, end_id).bit_length(), 1)
        shard, start, held, names, counts, size = TaskContext.get().partitionId(), 0, [], [], [], 0

        def block() -> pa.RecordBatch:
            rows = {"shard": [shard], "start": [start], "n_ids": [size], "bits": [bits],
                    "payload": [pack(np.concatenate(held), bits)], "doc_ids": [names], "doc_tokens": [counts]}
            return pa.RecordBatch.from_pydict(rows, pa.schema([
                ("shard", pa.int32()), ("start", pa.int64()), ("n_ids", pa.int64()), ("bits", pa.int32()),
                ("payload", pa.binary()), ("doc_ids", pa.list_(pa.int64())), ("doc_tokens", pa.list_(pa.int64()))]))

        for part in text_slices(batches, "text"):
            ids, lengths = encoder.encode(part["text"])
            ends = np.cumsum(lengths)
            ids = np.insert(ids, ends, end_id)
            ends += np.arange(1, len(ends) + 1)
            first = done = 0
            for i, name in enumerate(part["id"].to_pylist()):
                names.append(name)
                counts.append(int(lengths[i]) + 1)
                size += counts[-1]
                if size >= BLOCK_IDS:
                    held.append(ids[done:ends[i]])
                    yield block()
                    start, held, names, counts, size, done = start + size, [], [], [], 0, ends[i]
            held.append(ids[done:].copy())
        if names:
            yield block()

    (docs.select(F.col(id_col).cast("long").alias("id"), whole_text(text_col).alias("text"))
     .repartitionByRange("id").sortWithinPartitions("id")
     .mapInArrow(encode, BLOCKS).write.parquet(folder))


def read_blocks(spark: SparkSession, folder: str) -> DataFrame:
    """The stored blocks with ``start`` counted over all shards."""
    blocks = spark.read.schema(BLOCKS).parquet(folder)
    # One row per shard, so the running sum stays small.
    totals = blocks.groupBy("shard").agg(F.sum("n_ids").alias("n"))
    before = totals.select("shard", (F.sum("n").over(Window.orderBy("shard")) - F.col("n")).alias("base"))
    return blocks.join(F.broadcast(before), "shard").withColumn("start", F.col("start") + F.col("base")).drop("base")


def read_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Per stored document: ``doc_id, start, n_tokens, ids_crc32``, read from the packed ids.

    ``start`` counts the ids of all documents before it; ``ids_crc32`` is the
    CRC-32 of its ids as little-endian unsigned 32-bit integers.
    """

    def digest(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, bits, payload, names, counts in zip(*(batch[c].to_pylist() for c in (
                    "start", "bits", "payload", "doc_ids", "doc_tokens"))):
                ends = np.cumsum(counts)
                ids = unpack(payload, bits, 0, int(ends[-1]))
                crc = [zlib.crc32(ids[e - n:e]) for e, n in zip(ends, counts)]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(names, pa.int64()), pa.array(start + ends - counts), pa.array(counts, pa.int64()),
                     pa.array(crc, pa.int64())], ["doc_id", "start", "n_tokens", "ids_crc32"])

    return read_blocks(spark, folder).mapInArrow(digest, "doc_id long, start long, n_tokens long, ids_crc32 long")


def read_range(spark: SparkSession, folder: str, first: int, n: int) -> DataFrame:
    """Ids ``first`` to ``first + n - 1`` of the corpus: ``(start, ids)`` pieces of the blocks that hold them."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start, size, bits, payload in zip(*(batch[c].to_pylist() for c in (
                    "start", "n_ids", "bits", "payload"))):
                low, high = max(first, start), min(first + n, start + size)
                ids = unpack(payload, bits, low - start, high - low).astype(np.int32)
                yield pa.RecordBatch.from_pydict({"start": [low], "ids": [ids]})

    blocks = read_blocks(spark, folder).where((F.col("start") < first + n) & (F.col("start") + F.col("n_ids") > first))
    return blocks.mapInArrow(cut, "start long, ids array<int>")
