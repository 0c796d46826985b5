"""From raw documents to token ids: a pipeline of filtering and deduplication stages.

Every stage is a function of the session, the documents that the stage before it kept,
and the folder of tables. Its result is written as Parquet and read back as the next
stage's documents, so a failure repeats one stage at most.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import benchmark_leaks, byte_pairs, exact_copies, language, simhash
from tickloom.llm.common import without_ids
from tickloom.llm.queries import RANK_FILE
from tickloom.session import run_folder


def identify_language(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose language is recognised; those without a letter or a clear language go.

    Null and empty texts go, repeated rows share their fate. The languages are learned from the
    labelled documents, so it is an error if there are documents but no labelled one.
    """
    model = language.fit_languages(docs)
    if not model.languages and not docs.isEmpty():
        raise ValueError("no document has both a text and a language, so no language can be recognised")
    return docs.where(language.predicted_language(F.col("text"), model)["accepted"])


def drop_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document for each different text, the one with the largest id."""
    return exact_copies.drop_copies(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near copies, the one with the smallest id."""
    groups = simhash.near_groups(docs, shingle=3, radius=2)
    return without_ids(docs, groups.where("doc_id <> component_id").select("doc_id"))


def drop_benchmark_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    items = spark.read.parquet(f"{sf_dir}/benchmark.parquet")
    return without_ids(docs, benchmark_leaks.benchmark_leaks(docs, items).select("doc_id"))


def encode_tokens(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Packed token ids of every document, their number, and whether they decode to its text."""
    ranks = byte_pairs.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], RANK_FILE))
    ids = docs.select("doc_id", "text", byte_pairs.token_ids(F.col("text"), ranks).alias("token_ids"))
    back = byte_pairs.decoded(F.col("token_ids"), ranks)
    return ids.withColumn("restored", back).select(
        "doc_id",
        "token_ids",
        byte_pairs.token_count(F.col("token_ids")).alias("n_tokens"),
        (F.col("restored") == F.encode(F.coalesce("text", F.lit("")), "UTF-8")).alias("round_trip"),
    )


STAGES = [
    ("language", identify_language),
    ("exact copies", drop_exact_copies),
    ("near copies", drop_near_copies),
    ("benchmark leaks", drop_benchmark_leaks),
    ("tokens", encode_tokens),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents`` in ``sf_dir``, with results in the shared checkpoint folder."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    out = run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{out}/{number}")
        docs = spark.read.parquet(f"{out}/{number}")
    return docs
