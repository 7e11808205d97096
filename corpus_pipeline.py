"""From raw documents to token ids, one stage after another.

Each stage takes all documents that the one before it kept. Its result is
written as Parquet in the session's shared checkpoint folder and read again,
so no stage is computed twice and a lost executor costs only its own tasks.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from tabflow.llm.byte_pairs import encode, load_vocabulary, token_count
from tabflow.llm.columns import beside_other_columns
from tabflow.llm.language import UNDETERMINED, fit_language_model, identify_language
from tabflow.llm.mixing import mix
from tabflow.llm.near_duplicates import keep_one_of_each_group
from tabflow.llm.quality import judge_quality_of_rows
from tabflow.session import work_path
from tabflow.sources.tables import read_table

#: What the stages work with; all other columns go through them untouched.
COLUMNS = ["doc_id", "text", "lang", "source"]
#: Below this no known language claims a text at all.
MIN_LANGUAGE_SCORE = 0.25


def known_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that occur in ``lang``."""
    found = docs.withColumn("__found", identify_language(docs, fit_language_model(docs)))
    return found.where(f"__found.lang <> '{UNDETERMINED}' and __found.score >= {MIN_LANGUAGE_SCORE}").drop("__found")


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that the quality rules keep."""
    return beside_other_columns(docs, COLUMNS, lambda d: judge_quality_of_rows(d).where("kept"))


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near-duplicates."""
    return beside_other_columns(docs, COLUMNS, lambda d: keep_one_of_each_group(d, shingle_words=4, max_bits=4))


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as often as the target weights of their sources ask for."""
    return beside_other_columns(docs, COLUMNS, mix)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Byte-level BPE ids, packed as little-endian 32-bit numbers.

    The vocabulary lies in the folder that ``TOKENIZER_DIR`` names.
    """
    vocabulary = load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = docs.select("doc_id", "lang", "source", encode(spark, "text", vocabulary).alias("token_ids"))
    return encoded.withColumn("n_tokens", token_count("token_ids"))


STAGES = [
    ("language", known_language),
    ("quality", good_quality),
    ("near_duplicates", without_near_duplicates),
    ("mixing", mixed_sources),
    ("tokens", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over the ``documents`` table in ``sf_dir``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, "corpus", name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
