"""Silver: clean bronze rows and enrich each claim with its member and provider."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.functions import iso_date, money_diff, month_start, title_words, upper_trim
from claimflow.schemas import CLAIMS_REJECTS_SCHEMA, MEMBER_CLAIMS_SCHEMA, columns_of
from claimflow.sources.storage import dealt

HIGH_COST_PAID = 200.0
NEVER = "1900-01-01 00:00:00"
#: Providers take some 200 bytes each in an executor's memory.
BROADCAST_PROVIDERS = 1_000_000


def reject_rules() -> list[tuple[str, F.Column]]:
    """Silver drops a claim for the first of these reasons that applies."""
    return [
        ("missing_claim_id", F.col("claim_id").isNull()),
        ("missing_member_id", F.col("member_id").isNull()),
        ("missing_provider_id", F.col("provider_id").isNull()),
        ("missing_paid_amount", F.col("paid_amount").isNull()),
        ("negative_paid_amount", F.col("paid_amount") < 0),
    ]


def keep_claim() -> F.Column:
    """Rows silver keeps: ids present, paid present and not negative (NaN is kept)."""
    cond = F.lit(True)
    for _, broken in reject_rules():
        cond = cond & ~F.coalesce(broken, F.lit(False))
    return cond


def clean_claims(bronze_claims: DataFrame) -> DataFrame:
    """Drop unusable claims, parse the service date and normalise the status."""
    return bronze_claims.filter(keep_claim()).select(
        "claim_id",
        "member_id",
        "provider_id",
        iso_date(F.col("service_date")).alias("service_date"),
        "diagnosis_code",
        "procedure_code",
        "billed_amount",
        "paid_amount",
        upper_trim(F.col("claim_status")).alias("claim_status"),
        "source_file",
        "ingested_at",
        "record_source",
    )


def clean_members(bronze_members: DataFrame) -> DataFrame:
    """Parse birth dates, upper-case states and capitalise cities. Drops nothing."""
    return bronze_members.select(
        "member_id",
        F.col("full_name").alias("member_name"),
        iso_date(F.col("date_of_birth")).alias("date_of_birth"),
        "gender",
        title_words(F.col("city")).alias("member_city"),
        upper_trim(F.col("state")).alias("member_state"),
        "plan_id",
        F.col("ingested_at").alias("member_ingested_at"),
    )


def clean_providers(bronze_providers: DataFrame) -> DataFrame:
    """Upper-case states and capitalise cities and specialties. Drops nothing."""
    return bronze_providers.select(
        "provider_id",
        "provider_name",
        title_words(F.col("specialty")).alias("provider_specialty"),
        "npi",
        title_words(F.col("city")).alias("provider_city"),
        upper_trim(F.col("state")).alias("provider_state"),
        F.col("ingested_at").alias("provider_ingested_at"),
    )


def member_claims(
    bronze_claims: DataFrame,
    bronze_members: DataFrame,
    bronze_providers: DataFrame,
    rows: int = 0,
) -> DataFrame:
    """The silver ``member_claims`` table: one row per kept claim.

    ``rows`` is about how many claims there are, if known; many of them get more tasks, so that they are sorted in memory.

    Claims are left-joined to members and then providers on their exact ids,
    so a claim with an unknown member or provider keeps NULL attributes.
    Up to ``BROADCAST_PROVIDERS`` providers are sent to every executor, so the claims
    aren't shuffled by provider (one laboratory holds a tenth of them). Otherwise
    adaptive execution splits skewed keys.
    """
    claims = dealt(clean_claims(bronze_claims), rows, "member_id")
    members = clean_members(bronze_members).filter(F.col("member_id").isNotNull())
    providers = clean_providers(bronze_providers).filter(F.col("provider_id").isNotNull())
    if providers.count() <= BROADCAST_PROVIDERS:
        providers = F.broadcast(providers)
    joined = claims.join(members, "member_id", "left").join(providers, "provider_id", "left")
    never = F.lit(NEVER).cast("timestamp")
    enriched = joined.select(
        "*",
        month_start(F.col("service_date")).alias("claim_month"),
        money_diff(F.col("billed_amount"), F.col("paid_amount")).alias("patient_responsibility"),
        (F.col("paid_amount") >= F.lit(HIGH_COST_PAID)).alias("is_high_cost_claim"),
        F.greatest(
            F.col("ingested_at"),
            F.coalesce(F.col("member_ingested_at"), never),
            F.coalesce(F.col("provider_ingested_at"), never),
        ).alias("last_touched_at"),
    )
    return enriched.select(*columns_of(MEMBER_CLAIMS_SCHEMA))


def claims_rejects(bronze_claims: DataFrame) -> DataFrame:
    """Bronze claims that silver drops, each with the first rule it breaks."""
    reason = None
    for name, broken in reject_rules():
        reason = F.when(broken, F.lit(name)) if reason is None else reason.when(broken, F.lit(name))
    return (
        bronze_claims.withColumn("reason", reason)
        .filter(F.col("reason").isNotNull())
        .select(*columns_of(CLAIMS_REJECTS_SCHEMA))
    )


def orphan_claims(mc: DataFrame, bronze_members: DataFrame, bronze_providers: DataFrame) -> DataFrame:
    """Silver claims whose member or provider id matches no bronze row."""
    members = bronze_members.select(F.col("member_id").alias("_m")).filter(F.col("_m").isNotNull()).distinct()
    providers = (
        bronze_providers.select(F.col("provider_id").alias("_p")).filter(F.col("_p").isNotNull()).distinct()
    )
    flagged = (
        mc.select("claim_id", "member_id", "provider_id")
        .join(members.withColumn("_hm", F.lit(True)), F.col("member_id") == F.col("_m"), "left")
        .join(providers.withColumn("_hp", F.lit(True)), F.col("provider_id") == F.col("_p"), "left")
        .select(
            "claim_id",
            "member_id",
            "provider_id",
            F.col("_hm").isNull().alias("missing_member"),
            F.col("_hp").isNull().alias("missing_provider"),
        )
    )
    return flagged.filter(F.col("missing_member") | F.col("missing_provider"))
