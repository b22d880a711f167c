"""From raw documents to token files: clean, deduplicated, free of benchmark passages and mixed by source.

Run with ``run(spark, folder)`` over a folder that holds the tables
``documents``, ``labels`` and ``benchmark``. Every stage reads what the one
before it stored.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from granary.functions.joins import broadcast_if_small
from granary.llm import decontamination, queries, simhash, tokens, toxicity
from granary.llm.common import stash
from granary.session import apply_defaults, run_folder
from granary.sources.tables import read_table


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the toxicity model does not reject."""
    apply_defaults(spark)
    model = queries.toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    return docs.where(toxicity.score(F.col("text"), model) < 0.5)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each near-duplicate group, the one with the smallest id."""
    apply_defaults(spark)
    groups = simhash.near_duplicates(docs)
    return _without(docs, groups.where("doc_id != component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that repeat no passage of a benchmark item."""
    apply_defaults(spark)
    found = decontamination.contaminated(docs, read_table(spark, sf_dir, "benchmark"))
    return _without(docs, found.select("doc_id").distinct())


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Four fifths of all tokens, taken evenly from domains, languages and sources; no document twice."""
    return queries.mixture(docs, share=0.8, epochs=1).select("row.*")


def write_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Write the token files and return each document's place, length and checksum in them."""
    apply_defaults(spark)
    target = run_folder(spark, "token-ids")
    tokens.write_token_files(docs, target, os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"),
                             end_id=2, by_word=True)
    return tokens.read_documents(spark, target)


STAGES = [
    ("toxicity", drop_toxic),
    ("near_duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("mixing", mix_sources),
    ("token_files", write_tokens),
]


def _without(docs: DataFrame, ids: DataFrame) -> DataFrame:
    return docs.join(broadcast_if_small(stash(ids, "dropped")), "doc_id", "left_anti").select(*docs.columns)


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of ``sf_dir`` and return the last one's result."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = stash(stage(spark, docs, sf_dir), name)
    return docs
