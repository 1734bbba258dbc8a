"""Change detection for incremental refresh.

Silver remembers how far it has read through its high-water mark, the
latest ``last_touched_at`` it holds.  A bronze row ingested strictly after
the mark (a claim, or the member or provider of a claim) makes its claim
impacted; the months an impacted claim left or entered must be rewritten.
A file can also be loaded after others that landed later.  Its rows lie at or
before the mark, so their keys are found by the load that brought them.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.storage import in_values


def high_watermark(df: DataFrame, column: str = "last_touched_at") -> DataFrame:
    """One row: the greatest value of ``column`` (NULL for an empty table)."""
    return df.agg(F.max(column).alias("watermark"))


def _after(column: str, mark: dt.datetime | None) -> F.Column:
    if mark is None:
        return F.lit(True)
    return F.col(column) > F.lit(mark).cast("timestamp")


def impacted_claim_ids(
    bronze_claims: DataFrame,
    bronze_members: DataFrame,
    bronze_providers: DataFrame,
    mark: dt.datetime | None,
) -> DataFrame:
    """Distinct non-NULL claim ids whose claim, member or provider row was
    ingested strictly after ``mark``; every claim when there is no mark."""
    if mark is None:
        return bronze_claims.filter(F.col("claim_id").isNotNull()).select("claim_id").distinct()
    touched = [df.filter(_after("ingested_at", mark)) for df in (bronze_claims, bronze_members, bronze_providers)]
    return claims_of(bronze_claims, *touched)


def claims_of(bronze_claims: DataFrame, claims: DataFrame, members: DataFrame, providers: DataFrame) -> DataFrame:
    """Distinct non-NULL ids of the given claims and of all claims of the given members and providers."""
    known = bronze_claims.filter(F.col("claim_id").isNotNull())
    own = claims.filter(F.col("claim_id").isNotNull()).select("claim_id")
    by_member = known.join(members.select("member_id"), "member_id", "left_semi").select("claim_id")
    by_provider = known.join(providers.select("provider_id"), "provider_id", "left_semi").select("claim_id")
    return own.unionByName(by_member).unionByName(by_provider).distinct()


def late_rows(versions: DataFrame, loads: list[str | None], mark: dt.datetime) -> DataFrame:
    """Landed rows that came with one of ``loads`` although their file landed at or before ``mark``."""
    return versions.filter(in_values("load_id", loads) & ~F.coalesce(_after("landed_at", mark), F.lit(False)))


def impacted_months(old_silver: DataFrame | None, new_rows: DataFrame, impacted_ids: DataFrame) -> DataFrame:
    """Distinct months (NULL included) held by an impacted claim in the old
    silver table or in its rebuilt rows, so a claim that moves refreshes both."""
    new = new_rows.join(impacted_ids, "claim_id").select("claim_month")
    if old_silver is None:
        return new.distinct()
    old = old_silver.join(impacted_ids, "claim_id").select("claim_month")
    return old.unionByName(new).distinct()


def stale_months(silver: DataFrame, gold_monthly: DataFrame) -> DataFrame:
    """Non-NULL months holding silver rows touched after the latest
    ``source_max_last_touched_at`` gold has seen."""
    mark = gold_monthly.agg(F.max("source_max_last_touched_at").alias("_mark"))
    touched = silver.crossJoin(F.broadcast(mark)).filter(
        F.col("_mark").isNull() | (F.col("last_touched_at") > F.col("_mark"))
    )
    return touched.filter(F.col("claim_month").isNotNull()).select("claim_month").distinct()
