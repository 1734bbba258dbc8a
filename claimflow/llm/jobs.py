"""Corpus jobs: each reads its table under ``source_dir`` and returns its whole result."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

from claimflow.llm import benchmark, bpe, codes, language, lines, pages, quality, repeats, secrets, simhash, token_store


def documents(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(f"{source_dir}/documents.parquet")


def tokenizer_definition(folder: str | None = None, name: str = "byte_bpe_50k.json") -> str:
    """The content of a tokenizer's JSON file; the folder defaults to ``$TOKENIZER_DIR``."""
    with open(os.path.join(folder or os.environ["TOKENIZER_DIR"], name), encoding="utf-8") as file:
        return file.read()


def secret_scan(spark: SparkSession, source_dir: str) -> DataFrame:
    """Credentials in every document."""
    return secrets.secret_report(documents(spark, source_dir))


def repeat_removal(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without long repeated strings."""
    return repeats.repeat_report(documents(spark, source_dir))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Documents that hold benchmark items, with the items."""
    return benchmark.find_leaks(documents(spark, source_dir), spark.read.parquet(f"{source_dir}/benchmark.parquet"))


def host_quality(spark: SparkSession, source_dir: str) -> DataFrame:
    """Quality counts of every document, and whether it and its host pass."""
    return quality.judge_documents(documents(spark, source_dir))


def bpe_round_trip(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document encoded to token ids and decoded again."""
    return bpe.round_trip(documents(spark, source_dir), tokenizer_definition())


def line_dedup(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is left of every document without the lines that many share."""
    return lines.line_report(documents(spark, source_dir))


def simhash_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Fingerprint and near-duplicate group of every document."""
    return simhash.near_duplicates(documents(spark, source_dir))


def token_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document's place and checksum in the token files written from the corpus."""
    return token_store.store_and_read(documents(spark, source_dir), tokenizer_definition())


def language_id(spark: SparkSession, source_dir: str) -> DataFrame:
    """The language of every document."""
    return language.language_report(documents(spark, source_dir))


def page_text(spark: SparkSession, source_dir: str) -> DataFrame:
    """The main text of every web page."""
    return pages.page_report(spark.read.parquet(f"{source_dir}/pages.parquet"))


def vector_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """A four-byte code for every embedding."""
    return codes.code_report(spark.read.parquet(f"{source_dir}/embeddings.parquet"))
