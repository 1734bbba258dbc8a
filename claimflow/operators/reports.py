"""Reports over the gold marts and silver claims: cost breakdowns, dashboard
series, leaderboards, headline figures and heavy hitters.

Dashboard roll-ups count a NULL measure as 0.  Every top-k breaks ties on
its group key so results are repeatable.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import iso_date, money, month_start, sum_money, whole_months_between
from claimflow.operators.quality import passes_row_checks


def _unknown_if_blank(c: F.Column) -> F.Column:
    return F.when(c.isNull() | (c == ""), F.lit("Unknown")).otherwise(c)


def _money_sum0(c: F.Column) -> F.Column:
    """Exact sum where NULL counts as 0."""
    return F.coalesce(F.sum(money(c)), F.lit(0)).cast("double")


def cost_breakdown_since(monthly: DataFrame, since: str | dt.date) -> DataFrame:
    """Monthly cost rows from ``since`` on (NULL months excluded), largest paid first."""
    return (
        monthly.filter(F.col("claim_month") >= F.lit(str(since)).cast("date"))
        .select("claim_month", "plan_id", "member_state", "total_claims", "total_paid_amount", "paid_to_billed_ratio")
        .orderBy(F.desc_nulls_last("total_paid_amount"), "claim_month", "plan_id", "member_state")
    )


def top_specialties_by_paid(specialty: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` specialties with most paid across all months, with high-cost claims and volume."""
    return (
        specialty.groupBy("provider_specialty")
        .agg(
            sum_money(F.col("total_paid_amount")).alias("total_paid"),
            F.sum("high_cost_claim_count").cast("long").alias("high_cost_claims"),
            F.sum("total_claims").cast("long").alias("volume"),
        )
        .orderBy(F.desc_nulls_last("total_paid"), F.asc_nulls_last("provider_specialty"))
        .limit(k)
    )


def monthly_series(monthly: DataFrame, months: int = 20) -> DataFrame:
    """Billed, paid and claims per ``YYYY-MM``, keeping the *earliest* ``months`` months."""
    return (
        monthly.filter(F.col("claim_month").isNotNull())
        .groupBy(F.date_format("claim_month", "yyyy-MM").alias("month"))
        .agg(
            _money_sum0(F.col("total_billed_amount")).alias("billed"),
            _money_sum0(F.col("total_paid_amount")).alias("paid"),
            F.coalesce(F.sum("total_claims"), F.lit(0)).cast("long").alias("claims"),
        )
        .orderBy("month")
        .limit(months)
    )


def billed_by_plan(monthly: DataFrame) -> DataFrame:
    """Billed per plan (NULL or empty is ``Unknown``) and its share of all billed."""
    per_plan = monthly.groupBy(_unknown_if_blank(F.col("plan_id")).alias("plan")).agg(
        F.coalesce(F.sum(money(F.col("total_billed_amount"))), F.lit(0)).alias("_billed")
    )
    total = per_plan.agg(F.sum("_billed").alias("_total"))
    return (
        per_plan.crossJoin(F.broadcast(total))
        .select(
            "plan",
            F.col("_billed").cast("double").alias("billed"),
            F.when(F.col("_total") == 0, F.lit(0.0))
            .otherwise(F.col("_billed").cast("double") / F.col("_total").cast("double"))
            .alias("share"),
        )
        .orderBy(F.desc("billed"), "plan")
    )


def specialty_leaderboard(specialty: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` specialties with most claims, as the dashboard table shows them.

    ``providers`` is the largest monthly distinct-provider count, not a
    distinct count over all months.  ``billed`` is rebuilt from the rounded
    mean responsibility (paid + mean * claims), and ``approval_rate`` is
    paid / billed.
    """
    def z(c: str) -> F.Column:
        return F.coalesce(F.col(c), F.lit(0))

    rows = specialty.select(
        _unknown_if_blank(F.col("provider_specialty")).alias("specialty"),
        z("distinct_providers").alias("dp"),
        z("total_claims").alias("tc"),
        z("total_paid_amount").cast("double").alias("tp"),
        (z("total_paid_amount") + z("average_patient_responsibility") * z("total_claims")).cast("double").alias("tb"),
    )
    agg = rows.groupBy("specialty").agg(
        F.max("dp").cast("long").alias("providers"),
        F.sum("tc").cast("long").alias("claims"),
        F.sum("tp").alias("paid"),
        F.sum("tb").alias("billed"),
    )
    return (
        agg.select(
            "specialty", "providers", "claims", "paid", "billed",
            F.when(F.col("claims") > 0, F.col("paid") / F.col("claims")).otherwise(F.lit(0.0)).alias("avg_paid"),
            F.when(F.col("claims") > 0, F.col("billed") / F.col("claims")).otherwise(F.lit(0.0)).alias("avg_billed"),
            F.when(F.col("billed") > 0, F.col("paid") / F.col("billed")).otherwise(F.lit(0.0)).alias("approval_rate"),
        )
        .orderBy(F.desc("claims"), "specialty")
        .limit(k)
    )


def portfolio_kpis(monthly: DataFrame, specialty: DataFrame) -> DataFrame:
    """One row: total billed, paid and claims, paid / billed, and the number of
    specialties (NULL counting as one)."""
    totals = monthly.agg(
        _money_sum0(F.col("total_billed_amount")).alias("total_billed"),
        _money_sum0(F.col("total_paid_amount")).alias("total_paid"),
        F.coalesce(F.sum("total_claims"), F.lit(0)).cast("long").alias("total_claims"),
    )
    specs = specialty.agg(
        (F.count_distinct("provider_specialty") + F.max(F.col("provider_specialty").isNull().cast("int")))
        .cast("long")
        .alias("specialties")
    )
    return totals.crossJoin(specs).select(
        "total_billed",
        "total_paid",
        "total_claims",
        F.when(F.col("total_billed") > 0, F.col("total_paid") / F.col("total_billed"))
        .otherwise(F.lit(0.0))
        .alias("approval_rate"),
        F.coalesce(F.col("specialties"), F.lit(0)).cast("long").alias("specialties"),
    )


def claims_totals(mc: DataFrame) -> DataFrame:
    """Status-page totals: claims processed and paid (0.0 when there are none)."""
    return mc.agg(
        F.count(F.lit(1)).alias("total_claims_processed"),
        _money_sum0(F.col("paid_amount")).alias("total_paid_amount"),
    )


def top_providers(mc: DataFrame, min_share: float = 0.01) -> DataFrame:
    """Providers holding at least ``min_share`` of all claims, with counts and share.

    Counts are aggregated per provider with map-side combining, so the
    shuffle carries one row per provider and task, whatever the skew.
    """
    counts = mc.groupBy("provider_id").agg(F.count(F.lit(1)).alias("claims"))
    total = mc.agg(F.count(F.lit(1)).alias("_total"))
    return (
        counts.crossJoin(F.broadcast(total))
        .withColumn("share", F.col("claims") / F.col("_total"))
        .filter(F.col("share") >= min_share)
        .select("provider_id", "claims", "share")
        .orderBy(F.desc("claims"), "provider_id")
    )


def billed_quantiles(mc: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per specialty (NULL a group): exact count and approximate quartiles and
    99th percentile of billed amounts (rank error about 1/``accuracy`` of n)."""
    q = F.percentile_approx("billed_amount", [0.25, 0.5, 0.75, 0.99], accuracy)
    return (
        mc.filter(F.col("billed_amount").isNotNull())
        .groupBy("provider_specialty")
        .agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
        .select(
            "provider_specialty", "n",
            *[F.col("_q")[i].alias(name) for i, name in enumerate(["p25", "p50", "p75", "p99"])],
        )
    )


def late_arrival_profile(landed_claims: DataFrame) -> DataFrame:
    """Landed claim rows by landing month and service month, with how many
    whole months late they arrived."""
    rows = landed_claims.select(
        month_start(F.col("landed_at")).alias("landed_month"),
        month_start(iso_date(F.col("service_date"))).alias("service_month"),
        "claim_id",
    ).filter(F.col("service_month").isNotNull())
    return (
        rows.groupBy("landed_month", "service_month")
        .agg(F.count(F.lit(1)).alias("rows"), F.count_distinct("claim_id").alias("distinct_claims"))
        .select(
            "landed_month", "service_month",
            whole_months_between(F.col("landed_month"), F.col("service_month")).cast("long").alias("months_late"),
            "rows", "distinct_claims",
        )
    )


def provider_cost_index(mc: DataFrame) -> DataFrame:
    """Each provider's paid total against what the same procedures cost on average over all providers.

    Claims are summed per provider and procedure first, so that the means are taken over few rows.
    """
    code = F.trim("procedure_code").alias("code")
    sums = mc.where(F.col("claim_status") == "PAID").groupBy("provider_id", code).agg(
        F.max("provider_specialty").alias("provider_specialty"), F.count(F.lit(1)).alias("n"), F.sum("paid_amount").alias("paid"))
    everyone = Window.partitionBy("code")
    expected = F.col("n") * F.sum("paid").over(everyone) / F.sum("n").over(everyone)
    totals = sums.withColumn("expected", expected).groupBy("provider_id").agg(
        F.max("provider_specialty").alias("provider_specialty"), F.sum("n").alias("claims"),
        F.sum("paid").alias("total_paid"), F.sum("expected").alias("expected_paid"))
    return totals.withColumn("cost_index", F.when(F.col("expected_paid") != 0, F.col("total_paid") / F.col("expected_paid")))


def quarterly_report(mc: DataFrame) -> DataFrame:
    """Claims, members and cost of each quarter and plan over the silver claims that pass all row checks.

    Claims that fail one are only counted, also those without a month or plan.
    """
    valid = F.col("valid")

    def total(name: str) -> F.Column:
        exact = F.sum(F.when(valid, F.col(name).try_cast("decimal(28,8)")))
        return F.round(F.coalesce(exact, F.lit(0)), 2).cast("double")

    checked = mc.withColumn("valid", passes_row_checks("silver", "member_claims"))
    return checked.groupBy(F.trunc("claim_month", "quarter").alias("quarter"), "plan_id").agg(
        F.count_if(valid).alias("claims"),
        F.count_distinct(F.when(valid, F.col("member_id"))).alias("distinct_members"),
        total("billed_amount").alias("total_billed_amount"),
        total("paid_amount").alias("total_paid_amount"),
        F.count_if(~valid).alias("excluded_claims"),
    )
