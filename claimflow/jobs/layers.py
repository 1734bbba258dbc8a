"""Jobs over the bronze, silver and gold layers computed from landed files."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession

from claimflow.jobs.common import landed, layers, written
from claimflow.operators import bronze, conform, features, history, marts, masking, profiles, refresh, reports
from claimflow.schemas import CLAIMS, MEMBERS, PROVIDERS

# Files landed up to this moment form the first load of the refresh scenarios.
FIRST_LOAD_UNTIL = "2026-04-30 23:59:59"


def bronze_claims_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze claims: latest version of each claim over all landed files."""
    return written(layers(spark, source_dir).claims, "bronze-claims")


def bronze_members_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze members: latest version of each member over all landed files."""
    return written(layers(spark, source_dir).members, "bronze-members")


def bronze_providers_load(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze providers: latest version of each provider over all landed files."""
    return written(layers(spark, source_dir).providers, "bronze-providers")


def bronze_merge_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per landed claims file: rows, and bronze rows inserted, updated, unchanged."""
    return bronze.merge_stats(landed(spark, source_dir, CLAIMS), CLAIMS)


def claim_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per claim: how often it was sent and changed across landed files."""
    return bronze.version_history(landed(spark, source_dir, CLAIMS), CLAIMS)


def late_arrival_profile(spark: SparkSession, source_dir: str) -> DataFrame:
    """Landed claim rows by landing month and service month."""
    return reports.late_arrival_profile(landed(spark, source_dir, CLAIMS))


def claims_rejects(spark: SparkSession, source_dir: str) -> DataFrame:
    """Bronze claims that silver drops, with the first rule each breaks."""
    return written(conform.claims_rejects(layers(spark, source_dir).claims), "claims-rejects")


def profile_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_claims(layers(spark, source_dir).claims)


def profile_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_members(layers(spark, source_dir).members)


def profile_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return profiles.profile_providers(layers(spark, source_dir).providers)


def silver_member_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    """Silver member_claims over all landed files."""
    return written(layers(spark, source_dir).member_claims, "member-claims", "claim_month", large=True)


def silver_claim_quality_metrics(spark: SparkSession, source_dir: str) -> DataFrame:
    return written(layers(spark, source_dir).claim_quality_metrics, "claim-quality-metrics", "claim_month")


def gold_monthly_cost_by_plan_state(spark: SparkSession, source_dir: str) -> DataFrame:
    return written(layers(spark, source_dir).monthly, "monthly-cost", "claim_month")


def gold_provider_specialty_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return written(layers(spark, source_dir).specialty, "provider-specialty", "claim_month")


def approx_monthly_distinct_members(spark: SparkSession, source_dir: str) -> DataFrame:
    return marts.approx_monthly_distinct(layers(spark, source_dir).member_claims)


def gold_reconciliation(spark: SparkSession, source_dir: str) -> DataFrame:
    mc = layers(spark, source_dir).stored_member_claims()
    return marts.reconciliation(mc, marts.monthly_cost_by_plan_state(mc), marts.provider_specialty_summary(mc))


def orphan_claims(spark: SparkSession, source_dir: str) -> DataFrame:
    L = layers(spark, source_dir)
    return conform.orphan_claims(L.member_claims, L.members, L.providers)


def high_watermark(spark: SparkSession, source_dir: str) -> DataFrame:
    return refresh.high_watermark(layers(spark, source_dir).member_claims)


def impacted_claim_ids(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Claims needing re-enrichment after ``mark``, over bronze of all files."""
    L = layers(spark, source_dir)
    return refresh.impacted_claim_ids(L.claims, L.members, L.providers, dt.datetime.fromisoformat(mark))


def impacted_months(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Old and new months of the claims impacted after ``mark``."""
    old = layers(spark, source_dir, until=mark).member_claims
    full = layers(spark, source_dir)
    ids = refresh.impacted_claim_ids(full.claims, full.members, full.providers, dt.datetime.fromisoformat(mark))
    return refresh.impacted_months(old, full.member_claims, ids)


def stale_gold_months(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Months silver (all files) touched after gold built from files up to ``mark`` last saw."""
    gold_then = layers(spark, source_dir, until=mark).monthly
    return refresh.stale_months(layers(spark, source_dir).member_claims, gold_then)


def claims_totals(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.claims_totals(layers(spark, source_dir).member_claims)


def cost_breakdown_since(spark: SparkSession, source_dir: str, since: str = "2026-01-01") -> DataFrame:
    return reports.cost_breakdown_since(layers(spark, source_dir).monthly, since)


def top_specialties_by_paid(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_specialties_by_paid(layers(spark, source_dir).specialty)


def monthly_series(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.monthly_series(layers(spark, source_dir).monthly)


def billed_by_plan(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.billed_by_plan(layers(spark, source_dir).monthly)


def specialty_leaderboard(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.specialty_leaderboard(layers(spark, source_dir).specialty)


def portfolio_kpis(spark: SparkSession, source_dir: str) -> DataFrame:
    mc = layers(spark, source_dir).stored_member_claims()
    return reports.portfolio_kpis(marts.monthly_cost_by_plan_state(mc), marts.provider_specialty_summary(mc))


def approx_top_providers(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.top_providers(layers(spark, source_dir).stored_member_claims())


def approx_billed_quantiles(spark: SparkSession, source_dir: str) -> DataFrame:
    return reports.billed_quantiles(layers(spark, source_dir).member_claims)


def claims_plan_at_service(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each silver claim with its member's plan and state on the service date."""
    return history.plan_at_service(layers(spark, source_dir).member_claims, landed(spark, source_dir, MEMBERS))


def paid_development_triangle(spark: SparkSession, source_dir: str) -> DataFrame:
    """Claims and paid total of each service month, as known after each month of landed files."""
    return history.development_triangle(landed(spark, source_dir, CLAIMS))


def claims_reserve(spark: SparkSession, source_dir: str) -> DataFrame:
    """What is still to be paid for each service month, going by how earlier months developed."""
    return history.reserves(written(paid_development_triangle(spark, source_dir), "paid-development"))


def member_cost_features(spark: SparkSession, source_dir: str) -> DataFrame:
    """Training table for predicting members' costs of the next month."""
    return features.member_cost_features(landed(spark, source_dir, CLAIMS))


def quarterly_claims_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validated claims, members and cost of each quarter and plan, with the claims left out counted."""
    return reports.quarterly_report(layers(spark, source_dir).member_claims)


def deidentified_claims(spark: SparkSession, source_dir: str, secret: str = "example-only") -> DataFrame:
    """Silver claims without names, cities, birth dates and member ids."""
    return written(masking.deidentify(layers(spark, source_dir).member_claims, secret), "deidentified-claims", "claim_month", large=True)


def restatement_causes(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Why monthly paid totals differ from those reported from the files up to ``mark``."""
    return history.restatement_causes(layers(spark, source_dir, until=mark).member_claims, layers(spark, source_dir).member_claims)


def provider_cost_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each provider's cost against the average cost of the same procedures."""
    return reports.provider_cost_index(layers(spark, source_dir).member_claims)
