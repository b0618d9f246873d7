"""Prepare a training corpus: drop toxic, repeated and leaked documents, mix the sources, write token files.

Each stage takes (spark, docs, folder) and returns a DataFrame. `run` writes it as Parquet to the session's
shared folder and reads it back as the next stage's documents, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from hireflow.llm import runs
from hireflow.llm.decontamination import without_benchmarks
from hireflow.llm.near_duplicates import without_near_duplicates
from hireflow.llm.source_mix import mixed_documents
from hireflow.llm.steps import saved
from hireflow.llm.token_files import tokenized
from hireflow.llm.toxicity import without_toxic


def drop_toxic(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_toxic(docs, runs.table(spark, folder, "labels"))


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_near_duplicates(docs)


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return without_benchmarks(docs, runs.table(spark, folder, "benchmark"))


def mix_sources(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return mixed_documents(docs, runs.WEIGHTS)


def write_token_files(spark: SparkSession, docs: DataFrame, folder: str) -> DataFrame:
    return tokenized(docs, runs.tokenizer_file(), runs.END_ID)


STAGES = [
    ("toxicity", drop_toxic),
    ("near duplicates", drop_near_duplicates),
    ("decontamination", drop_benchmark_leaks),
    ("source mix", mix_sources),
    ("token files", write_token_files),
]


def run(spark: SparkSession, folder: str) -> DataFrame:
    """Apply all stages to the documents table; returns what the token files hold, a row per document."""
    docs = runs.table(spark, folder, "documents")
    for name, stage in STAGES:
        docs = saved(stage(spark, docs, folder), "corpus-" + name.replace(" ", "-"))
    return docs
