"""Phrases whose words occur together more often than their parts suggest.

Every word of a text begins one window: the word and the ones that follow it in
the same piece of text, up to the longest phrase. Only these windows are
counted. Spark's ROLLUP then sums them over ever shorter prefixes, which gives
the count of every shorter phrase, of every word and of all words at once.

A frequent phrase holds only frequent words, pairs and triples. So these are
counted first, and a window ends early where it could not be part of any
frequent phrase; that changes no count of a frequent phrase.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from granary.functions.joins import broadcast_if_small
from granary.llm.common import key_filter, passes, stash, text_slices, whole_text
from granary.llm.words import Words, byte_kinds, split_words

KINDS = byte_kinds(b" \t", b".,;:!?\n\v\f\r")


# Runs of up to so many words are counted to find where windows may end.
COUNTED = 3


def _runs(words: Words, group: np.ndarray, longest: int, filters: list[np.ndarray]) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For runs of 1 to ``longest`` words in one piece: which words begin a run that may be frequent, and hashes of the runs.

    ``filters`` tell which runs of 1 word, 2 words and so on are frequent;
    longer ones may be frequent if both runs that are one word shorter may be.
    """
    sums = words.checksums().astype(np.uint64)[words.code]
    key = group[words.row].astype(np.uint64)
    may = np.ones(len(key), bool)
    for k in range(longest):
        if k:
            may, key = may[:-1] & may[1:], key[:-1]
        if k == 1:
            may &= (words.row[1:] == words.row[:-1]) & (words.piece[1:] == words.piece[:-1])
        key = (key ^ sums[k:]) * np.uint64(0x9E3779B97F4A7C15)
        key ^= key >> np.uint64(32)
        if k < len(filters):
            may &= passes(filters[k], key)
        yield may, key


def phrase_counts(docs: DataFrame, longest: int, least: int, lang_col: str, text_col: str) -> DataFrame:
    """``(lang, words, n)`` of every phrase of 1 to ``longest`` words that occurs ``least`` times or more.

    A row without words has the number of all words of its language.
    """
    leads = [f"w{k}" for k in range(1, longest + 1)]
    lang = F.coalesce(F.col(lang_col).cast("string"), F.lit("und"))
    texts = docs.select(lang.alias("lang"), F.crc32(lang.cast("binary")).alias("lang_key"), whole_text(text_col).alias("text"))

    filters = []

    def runs(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for part in text_slices(batches, "text"):
            *_, (may, key) = _runs(split_words(part["text"], KINDS), part["lang_key"].to_numpy(), len(known) + 1, known)
            yield pa.RecordBatch.from_arrays([pa.array(key[may].view(np.int64))], ["run"])

    for _ in range(min(COUNTED, longest)):
        common = texts.mapInArrow(runs, "run long").groupBy("run").count().where(F.col("count") >= least)
        filters.append(docs.sparkSession.sparkContext.broadcast(key_filter(common.select("run"))))

    def windows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = [f.value for f in filters]
        for part in text_slices(batches, "text"):
            words = split_words(part["text"], KINDS)
            langs = part["lang"].dictionary_encode()
            same, columns = langs.indices.to_numpy()[words.row].astype(np.int64), []
            for k, (may, _) in enumerate(_runs(words, part["lang_key"].to_numpy(), longest, known)):
                # 0 stands for no word.
                lead = np.zeros(len(same), np.int64)
                lead[:len(may)][may] = words.code[k:][may] + 1
                columns.append(lead)
                same = np.unique(same * (len(words.distinct) + 1) + lead, return_inverse=True)[1]
            _, first, n = np.unique(same, return_index=True, return_counts=True)
            yield pa.RecordBatch.from_arrays(
                [part["lang"].take(pa.array(words.row[first]))]
                + [words.distinct.take(pa.array(c[first] - 1, mask=c[first] == 0)) for c in columns]
                + [pa.array(n)], ["lang", *leads, "n"])

    top = (texts.mapInArrow(windows, f"lang string, {', '.join(f'{w} string' for w in leads)}, n long")
           .groupBy("lang", *leads).agg(F.sum("n").alias("n")))
    # The grouping id has a bit for every column that is summed over.
    size = longest - F.bit_count(F.grouping_id())
    counts = top.rollup("lang", *leads).agg(F.sum("n").alias("n"), size.alias("size"))
    counts = counts.select("lang", F.array_compact(F.array(*leads)).alias("words"), "n", "size")
    # A padded window says nothing about prefixes longer than itself.
    return stash(counts.where((F.size("words") == F.col("size")) & ((F.col("n") >= least) | (F.col("size") == 0)))
                 .drop("size"), "phrases")


def collocations(docs: DataFrame, longest: int = 5, least: int = 100, top: int = 2000,
                 lang_col: str = "lang", text_col: str = "text") -> DataFrame:
    """The ``top`` phrases of each language: ``lang, rank, phrase, a, l, r, n, score``.

    A phrase has 2 to ``longest`` words of one piece of text and occurs ``a``
    times, ``least`` or more. Cut in two, its parts occur ``l`` and ``r`` times
    among ``n`` words, and ``1000 * a * n / (l * r)`` rounded down says how much
    oftener it occurs than independent parts would; the cut with the lowest
    score counts. A phrase is left out if a longer one holds it and occurs as
    often. A-Z count as a-z; a NULL language is ``und``; a NULL or empty text
    has no words; repeated rows count again. Other columns are ignored.
    """
    counts = phrase_counts(docs, longest, least, lang_col, text_col)
    totals = counts.where(F.size("words") == 0).select("lang", F.col("n").alias("total"))
    parts = counts.where(F.size("words") > 0)
    phrases = parts.where(F.size("words") > 1).withColumnRenamed("n", "a")

    cuts = phrases.select("lang", "words", "a", F.posexplode(F.slice("words", 1, F.size("words") - 1)).alias("k", "_"))
    cuts = cuts.withColumn("k", F.col("k") + 1).select(
        "lang", "words", "a", "k", F.slice("words", F.lit(1), F.col("k")).alias("head"),
        F.slice("words", F.col("k") + 1, F.size("words") - F.col("k")).alias("tail"))
    scored = (cuts.join(parts.select("lang", F.col("words").alias("head"), F.col("n").alias("l")), ["lang", "head"])
              .join(parts.select("lang", F.col("words").alias("tail"), F.col("n").alias("r")), ["lang", "tail"])
              .join(broadcast_if_small(totals), "lang"))
    # Decimals of 38 digits hold these products exactly.
    score = F.expr("(CAST(1000 * a AS DECIMAL(19)) * CAST(total AS DECIMAL(18))) div "
                   "(CAST(l AS DECIMAL(19)) * CAST(r AS DECIMAL(18)))")
    lowest = scored.groupBy("lang", "words").agg(
        F.min(F.struct(score.alias("score"), "k", "a", "l", "r", F.col("total").alias("n"))).alias("cut"))

    # No phrase occurs oftener than one inside it, so looking one word further finds every equal one.
    size = F.size("words") - 1
    held = (phrases.where(F.size("words") > 2)
            .select("lang", F.explode(F.array(F.slice("words", F.lit(1), size), F.slice("words", F.lit(2), size))).alias("words"), "a")
            .groupBy("lang", "words").agg(F.max("a").alias("longer")))
    kept = (lowest.join(held, ["lang", "words"], "left").where("longer IS NULL OR longer < cut.a")
            .select("lang", F.array_join("words", " ").alias("phrase"), "cut.*"))
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return (kept.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= top)
            .select("lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score"))
