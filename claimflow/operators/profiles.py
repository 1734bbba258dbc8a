"""Profiles of raw bronze tables, before any cleaning: row counts and counts
of missing or invalid values per raw group value (case and padding kept)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import blank_or_null


def _count(cond: F.Column, name: str) -> F.Column:
    return F.count_if(cond).cast("long").alias(name)


def profile_claims(bronze_claims: DataFrame) -> DataFrame:
    return bronze_claims.groupBy("claim_status").agg(
        F.count(F.lit(1)).alias("claim_count"),
        _count(F.col("claim_id").isNull(), "missing_claim_id_count"),
        _count(F.col("member_id").isNull(), "missing_member_id_count"),
        _count(F.col("provider_id").isNull(), "missing_provider_id_count"),
        _count(F.col("paid_amount") < 0, "negative_paid_amount_count"),
    )


def profile_members(bronze_members: DataFrame) -> DataFrame:
    return bronze_members.groupBy("plan_id").agg(
        F.count(F.lit(1)).alias("member_count"),
        _count(F.col("member_id").isNull(), "missing_member_id_count"),
        _count(F.col("date_of_birth").isNull(), "missing_date_of_birth_count"),
        _count(blank_or_null(F.col("full_name")), "missing_full_name_count"),
        _count(blank_or_null(F.col("state")), "missing_state_count"),
    )


def profile_providers(bronze_providers: DataFrame) -> DataFrame:
    return bronze_providers.groupBy("specialty").agg(
        F.count(F.lit(1)).alias("provider_count"),
        _count(F.col("provider_id").isNull(), "missing_provider_id_count"),
        _count(blank_or_null(F.col("provider_name")), "missing_provider_name_count"),
        _count(blank_or_null(F.col("npi")), "missing_npi_count"),
        _count(blank_or_null(F.col("state")), "missing_state_count"),
    )
