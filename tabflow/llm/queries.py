"""Jobs that apply the text operators to whole tables.

Each takes ``(spark, data_dir)`` and returns one row per input row or query,
with digests where the operator itself gives texts, token ids or files.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tabflow.llm.byte_pairs import decode, encode, load_vocabulary, token_count
from tabflow.llm.collocations import collocations
from tabflow.llm.columns import key_remainder
from tabflow.llm.language import fit_language_model, identify_language
from tabflow.llm.licences import find_licences
from tabflow.llm.mixing import plan_copies
from tabflow.llm.near_duplicates import near_duplicate_groups
from tabflow.llm.neighbours import nearest_neighbours
from tabflow.llm.ngram_model import fit_ngram_model, score_texts
from tabflow.llm.quality import judge_quality
from tabflow.llm.secrets import PLAIN_KINDS, find_secrets, listed
from tabflow.llm.toxicity import fit_toxicity_model, toxic_passages
from tabflow.llm.vector_codes import compress_vectors
from tabflow.operators.joins import lookup_join
from tabflow.session import materialize
from tabflow.sources.tables import read_table, table_path


def document_languages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The language of every document, learned from four fifths of them."""
    docs = read_table(spark, data_dir, "documents")
    remainder = key_remainder("doc_id", 5)
    model = fit_language_model(docs.where(remainder != 0))
    found = docs.select("doc_id", F.coalesce(remainder == 0, F.lit(False)).alias("held_out"), identify_language(docs, model).alias("found"))
    return found.select("doc_id", "held_out", F.col("found.lang").alias("lang_pred"), F.col("found.score").alias("score"))


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Counts and the quality verdict of every document."""
    return judge_quality(read_table(spark, data_dir, "documents"))


def document_near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """SimHash fingerprint and near-duplicate group of every document."""
    return near_duplicate_groups(read_table(spark, data_dir, "documents"), shingle_words=4, max_bits=4)


def document_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """How many words of each document a mix of all sources takes."""
    planned = plan_copies(read_table(spark, data_dir, "documents"))
    return planned.select("doc_id", "size", "source_size", "target", (F.col("copies") * F.col("size")).alias("taken"), "copies")


def document_tokens(spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Digests of every document's token ids and of what they decode to.

    ``tokenizer_dir`` holds ``byte_bpe_50k.tiktoken`` and defaults to the
    environment variable ``TOKENIZER_DIR``.
    """
    vocabulary = load_vocabulary(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    encoded = read_table(spark, data_dir, "documents").select("doc_id", encode(spark, "text", vocabulary).alias("ids"))
    return encoded.select(
        "doc_id", token_count("ids").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"), F.sha2(decode(spark, "ids", vocabulary), 256).alias("decoded_sha256"))


def document_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Log probability of every document under a bigram model of four fifths
    of them, and under single-word counts."""
    docs = read_table(spark, data_dir, "documents")
    remainder = key_remainder("doc_id", 5)
    model = fit_ngram_model(docs.where(remainder != 1))
    scored = docs.select("doc_id", F.coalesce(remainder == 1, F.lit(False)).alias("held_out"), score_texts(model).alias("s"))
    return scored.select("doc_id", "held_out", "s.n_tokens", "s.n_known", F.lit(model.tokens).cast("long").alias("train_tokens"), "s.base_score", "s.score")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely every document is toxic, learned from three quarters of the
    labelled ones."""
    docs = read_table(spark, data_dir, "documents")
    remainder = key_remainder("doc_id", 4)
    labels = materialize(read_table(spark, data_dir, "labels").where("toxic is not null and doc_id is not null").groupBy("doc_id").agg(F.max("toxic").alias("toxic")))
    model = fit_toxicity_model(lookup_join(docs.where(remainder != 2).select("doc_id", "text"), labels, ["doc_id"], "inner"))
    scored = docs.select("doc_id", F.coalesce(remainder == 2, F.lit(False)).alias("held_out"), toxic_passages(docs, model).alias("t"))
    return scored.select("doc_id", "held_out", "t.score", (F.col("t.score") >= 0.3).cast("int").alias("predicted"), "t.passages")


def embedding_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth embedding among all."""
    vectors = spark.read.parquet(table_path(data_dir, "embeddings"))
    return nearest_neighbours(vectors, F.col("vec_id") % 20 == 0)


def document_licences(spark: SparkSession, data_dir: str) -> DataFrame:
    """Licence notices in every document, and the one found most clearly."""
    found = read_table(spark, data_dir, "documents").select("doc_id", find_licences().alias("licences"))
    return found.select("doc_id", F.get("licences", F.lit(0))["licence"].alias("licence"), F.get("licences", F.lit(0))["dice"].alias("dice"), "licences")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Secrets in every document, and a digest of those that go by looks."""
    found = materialize(read_table(spark, data_dir, "documents").select("doc_id", find_secrets().alias("s")))
    plain = F.filter("s", lambda s: s["kind"].isin(*PLAIN_KINDS))
    number = lambda kind: F.size(F.filter("s", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    return found.select("doc_id", *map(number, PLAIN_KINDS), F.sha2(listed(plain), 256).alias("base_sha256"), listed(F.col("s")).alias("spans"))


def document_collocations(spark: SparkSession, data_dir: str) -> DataFrame:
    """The strongest phrases of each language of the documents."""
    return collocations(read_table(spark, data_dir, "documents"))


def embedding_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """A 16-byte code for every embedding, and a digest of the codebooks."""
    codes, books = compress_vectors(spark.read.parquet(table_path(data_dir, "embeddings")))
    return codes.withColumn("codebooks_sha256", F.sha2(F.lit(books.listed()), 256))
