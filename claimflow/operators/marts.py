"""Monthly aggregates: silver claim metrics and the two gold marts.

NULL group keys form groups of their own.  Money is summed exactly and
rounded half up to cents; means use the exact sums.  Exact distinct counts
are planned by Catalyst with an ``Expand`` and a partial aggregate per
(group, id), so no task ever holds a whole group.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import cents, div_half_up, mean_money, money, sum_money
from claimflow.schemas import (
    CLAIM_QUALITY_METRICS_SCHEMA,
    MONTHLY_COST_SCHEMA,
    SPECIALTY_SUMMARY_SCHEMA,
    columns_of,
)


def claim_quality_metrics(mc: DataFrame) -> DataFrame:
    """Per claim month, plan and status: claims, billed and paid totals, mean
    patient responsibility and the latest touch time."""
    return (
        mc.groupBy("claim_month", "plan_id", "claim_status")
        .agg(
            F.count(F.lit(1)).alias("claim_count"),
            sum_money(F.col("billed_amount")).alias("total_billed_amount"),
            sum_money(F.col("paid_amount")).alias("total_paid_amount"),
            mean_money(F.col("patient_responsibility")).alias("average_patient_responsibility"),
            F.max("last_touched_at").alias("source_max_last_touched_at"),
        )
        .select(*columns_of(CLAIM_QUALITY_METRICS_SCHEMA))
    )


def ratio_4dp(paid_total: F.Column, billed_total: F.Column) -> F.Column:
    """paid / billed of two cent-exact totals, rounded half up to 4 places.

    0.0 when billed is 0, NULL when billed is NULL.
    """
    p = cents(paid_total)
    b = cents(billed_total)
    scaled = div_half_up(p * F.lit(10000), b)
    return F.when(b == 0, F.lit(0.0)).otherwise((scaled / F.lit(10000)).cast("double"))


def monthly_cost_by_plan_state(mc: DataFrame) -> DataFrame:
    """Per claim month, plan and member state: volumes, exact distinct members
    and providers, billed and paid totals, mean paid and paid-to-billed ratio."""
    agg = mc.groupBy("claim_month", "plan_id", "member_state").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.count_distinct("member_id").alias("distinct_members"),
        F.count_distinct("provider_id").alias("distinct_providers"),
        sum_money(F.col("billed_amount")).alias("total_billed_amount"),
        sum_money(F.col("paid_amount")).alias("total_paid_amount"),
        mean_money(F.col("paid_amount")).alias("average_paid_amount"),
        F.max("last_touched_at").alias("source_max_last_touched_at"),
    )
    return agg.withColumn(
        "paid_to_billed_ratio", ratio_4dp(F.col("total_paid_amount"), F.col("total_billed_amount"))
    ).select(*columns_of(MONTHLY_COST_SCHEMA))


def provider_specialty_summary(mc: DataFrame) -> DataFrame:
    """Per claim month, provider specialty and provider state: volumes, exact
    distinct providers and members, paid total, mean patient responsibility and
    high-cost claim count."""
    return (
        mc.groupBy("claim_month", "provider_specialty", "provider_state")
        .agg(
            F.count(F.lit(1)).alias("total_claims"),
            F.count_distinct("provider_id").alias("distinct_providers"),
            F.count_distinct("member_id").alias("distinct_members"),
            sum_money(F.col("paid_amount")).alias("total_paid_amount"),
            mean_money(F.col("patient_responsibility")).alias("average_patient_responsibility"),
            F.count_if(F.col("is_high_cost_claim")).cast("long").alias("high_cost_claim_count"),
            F.max("last_touched_at").alias("source_max_last_touched_at"),
        )
        .select(*columns_of(SPECIALTY_SUMMARY_SCHEMA))
    )


def monthly_distinct_sketches(mc: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Per month, plan and member state: exact claim count and HyperLogLog
    sketches of members and providers.

    Sketches merge across months (``hll_union_agg``), so a refreshed month
    never forces a rescan of the others.  In their exact modes the sketches
    count small groups exactly; ``lg_config_k = 12`` keeps the relative error
    near 1.6 % for large ones.  Sketches skip empty strings, which are ids like
    any other here, so every id gets a prefix.
    """
    return mc.groupBy("claim_month", "plan_id", "member_state").agg(
        F.count(F.lit(1)).alias("total_claims"),
        F.hll_sketch_agg(F.concat(F.lit("#"), "member_id"), lg_config_k).alias("member_sketch"),
        F.hll_sketch_agg(F.concat(F.lit("#"), "provider_id"), lg_config_k).alias("provider_sketch"),
    )


def approx_monthly_distinct(mc: DataFrame, lg_config_k: int = 12) -> DataFrame:
    """Monthly cost groups with estimated distinct member and provider counts."""
    return monthly_distinct_sketches(mc, lg_config_k).select(
        "claim_month",
        "plan_id",
        "member_state",
        "total_claims",
        F.hll_sketch_estimate("member_sketch").alias("distinct_members"),
        F.hll_sketch_estimate("provider_sketch").alias("distinct_providers"),
    )


def reconciliation(mc: DataFrame, monthly: DataFrame, specialty: DataFrame) -> DataFrame:
    """Per claim month: silver claims and paid against both gold tables.

    Each side is aggregated to one row per month first, so the outer joins
    only see a few rows per month.  ``balanced`` is true when the three claim
    counts agree; a month missing on one side counts as 0 there.
    """
    s = mc.groupBy(F.col("claim_month").alias("_ms")).agg(
        F.count(F.lit(1)).alias("silver_claims"), F.sum(money(F.col("paid_amount"))).alias("silver_paid")
    )
    m = monthly.groupBy(F.col("claim_month").alias("_mm")).agg(
        F.sum("total_claims").alias("monthly_claims"),
        F.sum(money(F.col("total_paid_amount"))).alias("monthly_paid"),
    )
    p = specialty.groupBy(F.col("claim_month").alias("_mp")).agg(
        F.sum("total_claims").alias("specialty_claims"),
        F.sum(money(F.col("total_paid_amount"))).alias("specialty_paid"),
    )
    # Months may be NULL, so the outer joins match months null-safely.
    sm = s.join(m, F.col("_ms").eqNullSafe(F.col("_mm")), "full").withColumn(
        "_month", F.coalesce(F.col("_ms"), F.col("_mm"))
    )
    joined = sm.join(p, F.col("_month").eqNullSafe(F.col("_mp")), "full").withColumn(
        "claim_month", F.coalesce(F.col("_month"), F.col("_mp"))
    )
    out = joined.select(
        "claim_month",
        F.coalesce("silver_claims", F.lit(0)).cast("long").alias("silver_claims"),
        F.coalesce("monthly_claims", F.lit(0)).cast("long").alias("monthly_claims"),
        F.coalesce("specialty_claims", F.lit(0)).cast("long").alias("specialty_claims"),
        F.coalesce("silver_paid", F.lit(0)).cast("double").alias("silver_paid"),
        F.coalesce("monthly_paid", F.lit(0)).cast("double").alias("monthly_paid"),
        F.coalesce("specialty_paid", F.lit(0)).cast("double").alias("specialty_paid"),
    )
    return out.withColumn(
        "balanced",
        (F.col("silver_claims") == F.col("monthly_claims")) & (F.col("monthly_claims") == F.col("specialty_claims")),
    )
