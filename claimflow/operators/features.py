"""Training rows for models of members' costs."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import iso_date, month_start
from claimflow.operators.bronze import NULL_KEY_HASH, by_key, changes
from claimflow.operators.conform import keep_claim
from claimflow.schemas import CLAIMS

HIGH_COST = 200


def member_cost_features(landed_claims: DataFrame) -> DataFrame:
    """What was known of each member's costs at the end of each month, and what the next month cost.

    A version of a claim is known from the month in which it landed until the month of its next change.
    So each version is spread over the months, twelve at most, that both know it and look back on its
    service month, and nothing that landed later leaks into a row.  Only ``next_month_paid`` is taken
    from the latest versions; it is null for the last month, whose successor isn't known yet.

    The versions are shuffled by member before they are spread, so that only they move and not their months.
    """
    files = Window.partitionBy("claim_id", NULL_KEY_HASH).orderBy("landed_at", "batch_file")
    last = landed_claims.agg(month_start(F.max("landed_at")).alias("last_month"))
    versions = changes(by_key(landed_claims.where(F.col("claim_id").isNotNull()), CLAIMS), CLAIMS).select(
        "member_id",
        "provider_id",
        F.col("paid_amount").try_cast("decimal(28,8)").alias("paid"),
        (F.col("paid_amount") >= HIGH_COST).alias("high_cost"),
        month_start(iso_date(F.col("service_date"))).alias("service_month"),
        keep_claim().alias("kept"),
        month_start(F.col("landed_at")).alias("known_from"),
        month_start(F.lead("landed_at").over(files)).alias("changed_in"),
    ).where("kept AND service_month IS NOT NULL")
    first = F.greatest("known_from", "service_month")
    until = F.least(F.add_months("changed_in", -1), F.add_months("service_month", 11), "last_month")
    known_in = F.transform(F.when(first <= until, F.sequence(first, until, F.expr("INTERVAL 1 MONTH"))), lambda month: F.struct(
        month.alias("feature_month"), F.lit(False).alias("following")))
    paid_in = F.when(F.col("changed_in").isNull(), F.array(F.struct(
        F.add_months("service_month", -1).alias("feature_month"), F.lit(True).alias("following"))))
    none = F.array().cast("array<struct<feature_month:date,following:boolean>>")
    months = F.concat(F.coalesce(known_in, none), F.coalesce(paid_in, none))
    spread = versions.repartition("member_id").crossJoin(F.broadcast(last)).select("*", F.inline(months))
    seen, recent = ~F.col("following"), F.col("service_month") >= F.add_months("feature_month", -2)
    # A row for each provider first, so that distinct providers are counted without keeping sets of them.
    providers = spread.groupBy("feature_month", "last_month", "member_id", "provider_id").agg(
        F.count_if(seen).alias("claims"),
        F.count_if(seen & F.col("high_cost")).alias("high_cost"),
        F.sum(F.when(seen, F.col("paid"))).alias("paid_12m"),
        F.sum(F.when(seen & recent, F.col("paid"))).alias("paid_3m"),
        F.sum(F.when(~seen, F.col("paid"))).alias("next_paid"),
    )
    known = providers.groupBy("feature_month", "last_month", "member_id").agg(
        F.sum("claims").alias("claims_12m"),
        F.count_if(F.col("claims") > 0).alias("providers_12m"),
        F.sum("high_cost").alias("high_cost_12m"),
        F.sum("paid_12m").alias("paid_12m"),
        F.sum("paid_3m").alias("paid_3m"),
        F.sum("next_paid").alias("next_paid"),
    ).where("claims_12m > 0")

    def rounded(name: str):
        return F.round(F.coalesce(F.col(name), F.lit(0)), 2).cast("double")

    return known.select(
        "feature_month", "member_id", "claims_12m", "providers_12m", "high_cost_12m",
        rounded("paid_12m").alias("paid_12m"),
        rounded("paid_3m").alias("paid_3m"),
        F.when(F.col("feature_month") < F.col("last_month"), rounded("next_paid")).alias("next_month_paid"),
    )
