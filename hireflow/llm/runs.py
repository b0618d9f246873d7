"""Corpus jobs over a folder of tables, with the parameters of a sample deployment.

Each takes (spark, folder) and reads `<folder>/<table>.parquet`: documents (doc_id, text, lang, source, n_chars),
labels (doc_id, toxic), benchmark (item_id, text), pages (page_id, url, html) or conversations (conv_id, turn, role,
text).
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from hireflow.llm.decontamination import benchmark_overlaps
from hireflow.llm.near_duplicates import near_duplicates
from hireflow.llm.personal_data import personal_data_digest
from hireflow.llm.phrases import collocations
from hireflow.llm.quality_rules import quality
from hireflow.llm.repeated_text import repeated_text_digest
from hireflow.llm.source_mix import mix_sources
from hireflow.llm.token_alignment import token_alignment
from hireflow.llm.token_files import tokenized
from hireflow.llm.toxicity import toxicity
from hireflow.llm.url_filter import judge_urls

#: Weights of the sources in order of their names, repeating.
WEIGHTS = [5.0, 2.0, 1.0]
#: Id after each document in token files.
END_ID = 2
URL_RULES = {"net/": "block", "example.net/en/": "allow", "example.com/de/": "block", "org/fr/": "allow"}


def table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def tokenizer_file() -> str:
    """The byte-level BPE vocabulary in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Cut passages of 400 bytes and more that occur anywhere else in the corpus."""
    return repeated_text_digest(table(spark, folder, "documents"), 400)


def toxicity_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Score every document for toxicity."""
    return toxicity(table(spark, folder, "documents"), table(spark, folder, "labels"))


def benchmark_leaks(spark: SparkSession, folder: str) -> DataFrame:
    """Documents that hold passages of the benchmark, with where and how much."""
    return benchmark_overlaps(table(spark, folder, "documents"), table(spark, folder, "benchmark"))


def personal_data_places(spark: SparkSession, folder: str) -> DataFrame:
    """Places of personal data and of the words that give it away."""
    return personal_data_digest(table(spark, folder, "documents"))


def token_files(spark: SparkSession, folder: str) -> DataFrame:
    """Write every document's token ids to compressed files and list what the files hold."""
    return tokenized(table(spark, folder, "documents"), tokenizer_file(), END_ID)


def quality_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Judge every document by its counts and by its host's common lines."""
    return quality(table(spark, folder, "documents"))


def source_mix(spark: SparkSession, folder: str) -> DataFrame:
    """How much of each document a mix of all sources takes."""
    return mix_sources(table(spark, folder, "documents"), WEIGHTS)


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Allow or block every page's URL."""
    return judge_urls(table(spark, folder, "pages"), URL_RULES)


def near_duplicate_groups(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents that share 80% of their four-word runs."""
    return near_duplicates(table(spark, folder, "documents"), 4, 80)


def phrase_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2000 strongest phrases of two and three words in each language."""
    return collocations(table(spark, folder, "documents"))


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How the tokens of two public tokenizers line up in every document."""
    model = os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")
    return token_alignment(table(spark, folder, "documents"), tokenizer_file(), model)[0]
