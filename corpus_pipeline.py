"""From raw documents to token files for training a language model.

Each stage is a function of (spark, docs, folder of the input tables) that
returns what it keeps; its result is written and read again before the next.

    spark-submit corpus_pipeline.py /data/tables
"""

from __future__ import annotations

import sys

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fencewatch.llm import decontaminate, langid, mixing, simhash, tokens
from fencewatch.llm.packing import few_rows_at_once
from fencewatch.llm.text import read_documents
from fencewatch.sources.tables import run_folder, table_path, write_version


def identify_language(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep documents written in one of the languages the labelled ones teach."""
    return langid.keep_identified(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the document with the smallest doc_id of each near-duplicate group, in one row."""
    firsts = simhash.near_duplicates(docs, shingle_words=3, max_distance=2).where("doc_id = component_id")
    return docs.join(firsts.select("doc_id"), "doc_id", "left_semi").dropDuplicates(["doc_id"]).select(*docs.columns)


def remove_benchmarks(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Cut passages of benchmark items from the texts."""
    return decontaminate.remove_passages(docs, spark.read.parquet(table_path(root, "benchmark")))


def mix(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Repeat or leave out documents so that sources reach their target weights."""
    copies = mixing.mix_sources(docs).groupBy(F.col("doc_id").alias("taken_id")).agg(F.max("copies").alias("n"))
    taken = copies.where("n > 0").select("taken_id", F.explode(F.expr("sequence(1L, n)")))
    return docs.join(taken, docs["doc_id"] == taken["taken_id"]).select(*(docs[name] for name in docs.columns))


def write_token_files(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Write the token files and return the place, length and checksum of each document in them."""
    return tokens.encode_documents(docs)


STAGES = [
    ("language", identify_language),
    ("near_duplicates", drop_near_duplicates),
    ("benchmarks", remove_benchmarks),
    ("mix", mix),
    ("tokens", write_token_files),
]

# Whole texts that a Python task receives together: it and Spark both hold them in memory.
TEXTS_AT_ONCE = 500
# The search for benchmark passages indexes the texts that come together, and is faster on more of them.
TEXTS_SEARCHED_AT_ONCE = 2500


def run(spark: SparkSession, root: str) -> DataFrame:
    """All stages over the stored documents."""
    docs = read_documents(spark, root)
    for name, stage in STAGES:
        with few_rows_at_once(spark, TEXTS_SEARCHED_AT_ONCE if name == "benchmarks" else TEXTS_AT_ONCE):
            docs = write_version(stage(spark, docs, root), run_folder(spark, f"corpus_{name}"))
    return docs


if __name__ == "__main__":
    run(SparkSession.builder.appName("corpus_pipeline").getOrCreate(), sys.argv[1]).show()
