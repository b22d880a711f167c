"""Corpus jobs over a folder of tables, each with its production settings."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.llm import (collocations, decontamination, embeddings, importance, language, lines, mixing, packing, secrets,
                         simhash, substrings, tokens, toxicity)
from granary.llm.common import fold
from granary.session import run_folder
from granary.sources.tables import read_table


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Place, length and checksum of every document's token ids, read from newly written token files."""
    target = run_folder(spark, "token-ids")
    tokens.write_token_files(
        read_table(spark, folder, "documents"), target,
        os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"), end_id=2, by_word=True)
    return tokens.read_documents(spark, target)


def repeated_substrings(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document without byte strings of 200 that occur more than once."""
    return substrings.remove_repeats(read_table(spark, folder, "documents")).select(
        "doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))


def near_duplicate_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(read_table(spark, folder, "documents")).select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id")


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that repeat a passage of a benchmark item, one row per document and item."""
    return decontamination.contaminated(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))


def toxicity_model(docs: DataFrame, labels: DataFrame) -> toxicity.Model:
    """Train on labels and texts outside the held-out fold; the class prior is the toxic share of those labels."""
    labels = labels.where((fold("doc_id") != 0) & F.col("toxic").isNotNull())
    prior = labels.agg(F.avg("toxic")).first()[0] or 0.0
    return toxicity.train(docs.where(fold("doc_id") != 0), labels.where("toxic = 1").select("doc_id"), prior)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Toxicity of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    model = toxicity_model(docs, read_table(spark, folder, "labels"))
    return (docs.select("doc_id", (fold("doc_id") == 0).alias("held_out"), toxicity.score(F.col("text"), model).alias("score"))
            .withColumn("predicted", (F.col("score") >= 0.5).cast("int")))


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document; a fifth of the documents is held out from training."""
    docs = read_table(spark, folder, "documents")
    learned = language.train(docs.where(fold("doc_id") != 0))
    return language.predict(docs, learned).select(
        "doc_id", (fold("doc_id") == 0).alias("held_out"), "lang_pred", "score")


def near_duplicate_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Links and near-duplicate group of every embedding; one vector of each group is kept."""
    found = embeddings.close_vectors(read_table(spark, folder, "embeddings"))
    return found.withColumn("kept", F.col("vec_id") == F.col("component_id"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Number and places of secrets in every document."""
    docs = read_table(spark, folder, "documents")
    found = secrets.scan(docs, secrets.train(secrets.corpus_samples(docs)))
    base = list(secrets.KINDS)
    return found.select(
        "doc_id", *(F.size(kind).cast("long").alias(f"n_{kind}") for kind in base),
        F.sha2(secrets.listing(base), 256).alias("base_sha256"),
        secrets.listing([*base, secrets.RANDOM]).alias("spans"))


def mixture(docs: DataFrame, share: float, epochs: int) -> DataFrame:
    """Documents mixed to equal weights of domains, of languages in a domain and of sources in a language.

    The domain of a source is its name without the digits at its end, which
    number the deliveries of one origin.
    """
    domain = F.regexp_replace("source", "[0-9]+$", "")
    return mixing.mix(docs, {"domain": domain, "lang": F.col("lang"), "source": F.col("source")}, share, epochs)


def source_mixture(spark: SparkSession, folder: str) -> DataFrame:
    """Documents of the training mixture with the epoch each is used in; small sources are repeated up to four times."""
    return mixture(read_table(spark, folder, "documents"), share=1.0, epochs=4).select(
        "row.doc_id", "row.lang", "row.source", "epoch", "tokens")


def repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of every document when each group of near-equal lines is kept once."""
    return lines.remove_near_lines(read_table(spark, folder, "documents")).select(
        "doc_id", "n_lines", "n_removed", F.sha2("text", 256).alias("kept_sha256"))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Place of every piece of every document in training sequences of 4096 tokens."""
    pieces = packing.pack_documents(
        read_table(spark, folder, "documents"), os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
        end_id=2, capacity=4096, by_word=True)
    return pieces.select("doc_id", "start", "length", F.crc32("ids").alias("ids_crc32"), "doc_tokens", "sequence_id", "offset")


def common_phrases(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest collocations of each language among phrases that occur 100 times or more."""
    return collocations.collocations(read_table(spark, folder, "documents"))


def benchmark_like_documents(spark: SparkSession, folder: str) -> DataFrame:
    """Weight of every document by its likeness to the benchmark, and the quarter drawn by it."""
    drawn = importance.resample(read_table(spark, folder, "documents"), read_table(spark, folder, "benchmark"))
    return drawn.select("doc_id", "n_features", "weight", "score", "rank")
