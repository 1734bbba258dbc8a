"""From raw documents to token ids: a training corpus in five stages.

Each stage takes what the one before it kept, as a stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.llm import benchmark, bpe, language, lines, simhash
from claimflow.llm.jobs import documents, tokenizer_definition
from claimflow.llm.tables import stored, text_of


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents without any letter, null texts among them; ``lang`` becomes the language found.

    Where no language can be learned, all others stay as they are.
    """
    rest = F.struct(*[F.col(f"`{c}`") for c in docs.columns if c != "text"]).alias("row")
    found = language.identify(docs.select("doc_id", "lang", "text", rest))
    kept = found.where(~F.col("lang_pred").eqNullSafe(language.UNKNOWN))
    changed = {"text": F.col("text"), "lang": F.coalesce("lang_pred", "lang")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take lines that many documents share out of all but one; every document stays."""
    kept = lines.drop_shared_lines(docs.select("doc_id", "text", F.struct(*docs.columns).alias("row")))
    changed = {"text": F.col("kept_text"), "n_chars": F.length("kept_text").cast("long")}
    return kept.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def without_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of each near-duplicate group."""
    return simhash.one_of_each(docs)


def without_benchmark(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that hold a benchmark item."""
    return benchmark.drop_leaks(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def encoded(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every document; ``exact`` tells whether they decode to its text.

    A null text has no tokens.  Of the documents' columns, doc_id, lang and source stay.
    """
    coded = bpe.encode_documents(docs.select("doc_id", "lang", "source", "text"), tokenizer_definition())
    exact = F.col("decoded") == text_of(coded)
    return coded.select("doc_id", "lang", "source", "n_tokens", "token_ids", exact.alias("exact"))


STAGES = [
    ("language ID", known_languages),
    ("line dedup", without_shared_lines),
    ("SimHash near-dedup", without_near_duplicates),
    ("benchmark decontamination", without_benchmark),
    ("BPE encoding and decoding", encoded),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents under ``sf_dir``; each result is written and read again."""
    docs = documents(spark, sf_dir)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, sf_dir), name.lower().replace(" ", "-"))
    return docs
