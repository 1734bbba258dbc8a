"""Fraud jobs over silver claims built from the landed files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.jobs.common import layers, written
from claimflow.operators import fraud


def _mc(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver claims, materialised once: every rule reads them more than once."""
    return layers(spark, source_dir).stored_member_claims()


def fraud_duplicate_7d(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.duplicate_7d(_mc(spark, source_dir))


def fraud_provider_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.provider_volume(_mc(spark, source_dir))


def specialty_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.specialty_stats(layers(spark, source_dir).member_claims)


def fraud_amount_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.amount_anomaly(_mc(spark, source_dir))


def fraud_flags(spark: SparkSession, source_dir: str) -> DataFrame:
    """The audit flags table."""
    return written(fraud.fraud_flags(_mc(spark, source_dir)), "fraud-flags", "fraud_pattern")


def fraud_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.fraud_summary(fraud.fraud_flags(_mc(spark, source_dir)))


def provider_fraud_exposure(spark: SparkSession, source_dir: str) -> DataFrame:
    mc = _mc(spark, source_dir)
    return fraud.provider_exposure(fraud.fraud_flags(mc), mc)


def feed_duplicate(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.feed_duplicate(_mc(spark, source_dir))


def feed_provider_volume(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.feed_provider_volume(_mc(spark, source_dir))


def feed_amount_anomaly(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.feed_amount_anomaly(_mc(spark, source_dir))


def fraud_feed(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.fraud_feed(_mc(spark, source_dir))


def fraud_feed_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.fraud_feed_counts(_mc(spark, source_dir))


def fraud_feed_page(spark: SparkSession, source_dir: str, fraud_type: str = "HIGH_VOLUME_PROVIDER",
                    page: int = 2) -> DataFrame:
    return fraud.fraud_feed_page(fraud.fraud_feed(_mc(spark, source_dir)), fraud_type, page)


def fraud_rule_disagreement(spark: SparkSession, source_dir: str) -> DataFrame:
    return fraud.rule_disagreement(_mc(spark, source_dir))
