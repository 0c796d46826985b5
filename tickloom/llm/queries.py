"""Runs of the text operators over whole tables: each takes a session and the folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tickloom.llm import (
    benchmark_leaks,
    byte_pairs,
    exact_copies,
    language,
    page_text,
    periodic_runs,
    quality,
    repeated_passages,
    similar_lines,
    simhash,
    target_resampling,
    url_filter,
    web_archives,
)
from tickloom.llm.common import checkpointed
from tickloom.session import run_folder

#: Hosts and paths with a fixed verdict.
URL_RULES = (
    url_filter.Rule("block", "net", "/"),
    url_filter.Rule("allow", "example.net", "/en/"),
    url_filter.Rule("block", "example.com", "/de/"),
    url_filter.Rule("allow", "org", "/fr/"),
)
RANK_FILE = "byte_bpe_50k.tiktoken"


def _table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/{name}.parquet")


def document_languages(spark: SparkSession, folder: str) -> DataFrame:
    """Language of every document, learned from three quarters of the labelled ones."""
    docs = _table(spark, folder, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    model = language.fit_languages(docs.where(~held_out))
    guess = language.predicted_language(F.col("text"), model)
    return docs.select("doc_id", held_out.alias("held_out"), guess.alias("guess")).select(
        "doc_id", "held_out", F.col("guess.lang").alias("lang_pred"), "guess.score", "guess.accepted"
    )


def page_main_text(spark: SparkSession, folder: str) -> DataFrame:
    """Main text of every web page."""
    pages = _table(spark, folder, "pages")
    return pages.select("page_id", "url", page_text.main_text_column(F.col("html")).alias("text")).withColumn(
        "n_chars", F.char_length("text").cast("long")
    )


def documents_without_repeats(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without passages of 20 words or more that occur earlier; texts by their SHA-256."""
    return repeated_passages.remove_repeats(_table(spark, folder, "documents")).select(
        "doc_id", "n_words", "n_removed", F.sha2("text", 256).alias("kept_sha256")
    )


def document_tokens(spark: SparkSession, folder: str, tokenizer_dir: str | None = None) -> DataFrame:
    """Token ids of every document and their way back to text, by number and SHA-256."""
    ranks = byte_pairs.read_ranks(os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], RANK_FILE))
    return (
        _table(spark, folder, "documents")
        .select("doc_id", byte_pairs.token_ids(F.col("text"), ranks).alias("ids"))
        .select("doc_id", "ids", byte_pairs.decoded(F.col("ids"), ranks).alias("decoded"))
        .select(
            "doc_id",
            byte_pairs.token_count(F.col("ids")).alias("n_tokens"),
            F.sha2("ids", 256).alias("ids_sha256"),
            F.sha2("decoded", 256).alias("decoded_sha256"),
        )
    )


def documents_without_similar_lines(spark: SparkSession, folder: str) -> DataFrame:
    """Documents without lines that nearly repeat an earlier line."""
    return similar_lines.drop_similar_lines(_table(spark, folder, "documents"))


def document_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents with the same text, and which one of each group stays."""
    return exact_copies.copy_groups(_table(spark, folder, "documents")).withColumnRenamed("digest", "text_sha256")


def url_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Whether each page may be used, judged by its URL."""
    return url_filter.judge_urls(_table(spark, folder, "pages"), URL_RULES)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of documents whose SimHash fingerprints lie within two bits of each other."""
    return simhash.near_groups(_table(spark, folder, "documents")).withColumn(
        "fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0"))
    )


def leaked_items(spark: SparkSession, folder: str) -> DataFrame:
    """Benchmark items found in documents, also in edited form."""
    return benchmark_leaks.benchmark_leaks(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def document_grades(spark: SparkSession, folder: str, least_probability: float = 0.3) -> DataFrame:
    """Expected grade of every document, and whether it is good enough to keep.

    Grades are 0 for toxic, 1 for poor and 2 for good documents, learned from the labelled ones.
    """
    docs = _table(spark, folder, "documents").select("doc_id", "text")
    labels = _table(spark, folder, "labels")
    grade = F.when(F.col("toxic") == 1, 0).when(F.col("quality") == 0, 1).when(F.col("quality") == 1, 2)
    model = quality.fit_grades(checkpointed(quality.rated_texts(docs, labels.select("doc_id", grade.alias("grade")))))
    return (
        docs.select("doc_id", quality.graded(F.col("text"), model, wanted=2).alias("g"))
        .select("doc_id", "g.*")
        .withColumn("kept", F.col("tail_probability") >= least_probability)
    )


def documents_like_benchmark(spark: SparkSession, folder: str) -> DataFrame:
    """A quarter of the documents, drawn by how much their words resemble the benchmark's."""
    return target_resampling.resample(_table(spark, folder, "documents"), _table(spark, folder, "benchmark"))


def archived_pages(spark: SparkSession, folder: str) -> DataFrame:
    """Every page as its record reads after a way through WARC archives with segments of 8 KiB."""
    pages, archives = _table(spark, folder, "pages"), run_folder(spark, "archives")
    web_archives.write_archives(pages, archives, segment_bytes=1 << 13)
    id_type = pages.schema["page_id"].dataType
    return web_archives.read_archives(spark, archives).select(
        web_archives.page_of(F.col("record_id")).cast(id_type).alias("page_id"),
        "payload_bytes",
        "payload_digest",
        "record_type",
        web_archives.page_of(F.col("refers_to")).cast(id_type).alias("refers_to"),
    )


def run_report(docs: DataFrame) -> DataFrame:
    """The longest periodic run of every document of ``docs``; all its runs and its collapsed text by SHA-256."""
    found = docs.select("doc_id", periodic_runs.collapse_runs(F.col("text")).alias("c")).select("doc_id", "c.*")
    # Of runs of one length the first counts, and of those the one with the shortest period.
    ranked = F.transform("runs", lambda r: F.struct(r["length"].alias("length"), -r["start"], -r["period"], r.alias("run")))
    listed = F.transform("runs", lambda r: F.concat_ws(",", r["start"], r["length"], r["period"]))
    return found.withColumn("top", F.array_max(ranked)["run"]).select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        "top.start",
        "top.length",
        "top.period",
        F.floor(1000 * F.col("top.length") / F.col("top.period")).alias("exponent_milli"),
        F.sha2(F.array_join(F.transform(listed, lambda line: F.concat(line, F.lit("\n"))), ""), 256).alias("runs_sha256"),
        F.sha2("text", 256).alias("collapsed_sha256"),
    )


#: DuckDB: groups of equal texts.
DOCUMENT_COPIES_SQL = """
SELECT doc_id, max(doc_id) OVER same AS keep_id, count(*) OVER same AS group_size,
    doc_id = max(doc_id) OVER same AS kept, sha256(coalesce(text, '')) AS text_sha256
FROM documents WINDOW same AS (PARTITION BY coalesce(text, ''))
"""
