"""Fraud rules over silver ``member_claims``.

Two rule sets exist and deliberately disagree:

* the **audit** rules (``DUPLICATE_CLAIM_7D``, ``HIGH_VOLUME_PROVIDER_DAY``,
  ``AMOUNT_ANOMALY_3SIGMA``) written for investigators, and
* the **feed** rules (``DUPLICATE_CLAIM``, ``HIGH_VOLUME_PROVIDER``,
  ``AMOUNT_ANOMALY``) behind the dashboard, each capped to a few rows.

Counting rules are skew-safe: rows are first counted per (key, day, salt)
with map-side combining, window frames then run over those small daily
counts, and the counts are joined back on (key, day, salt).  The salt, a hash
of the claim id, spreads a hot provider-day or member over many tasks.
Specialty statistics are stored first, so that Spark knows their size and broadcasts them if they are small.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import div_half_up, mean_money, money, sum_money
from claimflow.sources.storage import stage

DEFAULT_SALT_BUCKETS = 16
FEED_COLUMNS = [
    "claim_id", "member_id", "provider_id", "service_date", "procedure_code", "billed_amount",
    "fraud_type", "severity",
]
FLAG_COLUMNS = [
    "claim_id", "provider_id", "provider_name", "provider_specialty", "member_id", "service_date",
    "billed_amount", "fraud_pattern", "severity", "flagged_at",
]
SEVERITY_ORDER = ["critical", "high", "medium"]
#: Claims of a provider on one day from which the audit flags them.
VOLUME_THRESHOLD = 10


def _salted(df: DataFrame, buckets: int) -> DataFrame:
    return df.withColumn("_salt", F.pmod(F.xxhash64("claim_id"), F.lit(buckets)))


def null_safe_join(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; keeps the left key columns."""
    r = right.select(*[F.col(k).alias(f"_r_{k}") for k in keys], *[c for c in right.columns if c not in keys])
    cond = None
    for k in keys:
        c = left[k].eqNullSafe(r[f"_r_{k}"])
        cond = c if cond is None else cond & c
    return left.join(r, cond, "inner").drop(*[f"_r_{k}" for k in keys])


def trailing_day_counts(
    rows: DataFrame, keys: list[str], days_back: int, out: str, buckets: int = DEFAULT_SALT_BUCKETS
) -> DataFrame:
    """Each row with ``out`` = rows of the same ``keys`` whose service_date lies
    from ``days_back`` days before to the same day.  Keys compare NULL-equal;
    NULL dates count only each other."""
    salted = _salted(rows, buckets)
    daily = salted.groupBy(*keys, "service_date", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys).orderBy(F.unix_date("service_date")).rangeBetween(-days_back, 0)
    windowed = daily.withColumn(out, F.sum("_n").over(w)).drop("_n")
    return null_safe_join(salted, windowed, [*keys, "service_date", "_salt"]).drop("_salt")


def same_day_counts(rows: DataFrame, keys: list[str], out: str, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Each row with ``out`` = rows sharing ``keys`` and service_date (NULL-equal)."""
    salted = _salted(rows, buckets)
    per_salt = salted.groupBy(*keys, "service_date", "_salt").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.partitionBy(*keys, "service_date")
    totals = per_salt.withColumn(out, F.sum("_n").over(w)).drop("_n")
    return null_safe_join(salted, totals, [*keys, "service_date", "_salt"]).drop("_salt")


# ---------------------------------------------------------------- audit rules


def not_denied() -> Column:
    """Claims that the audit's duplicate rule looks at."""
    return F.col("claim_status").isNotNull() & (F.col("claim_status") != "DENIED")


def duplicate_flags(counted: DataFrame) -> DataFrame:
    """The flags of claims that repeat others, from the claims and their ``claims_in_7d_window``."""
    return counted.select(
        "claim_id", "member_id", "procedure_code", "service_date", "billed_amount",
        F.col("claims_in_7d_window").cast("long").alias("claims_in_7d_window"),
        F.lit("DUPLICATE_CLAIM_7D").alias("fraud_pattern"),
        F.lit("high").alias("severity"),
    )


def volume_flags(counted: DataFrame, critical: int = 20) -> DataFrame:
    """The flags of claims on busy provider-days, from the claims and their ``claims_on_day``."""
    return counted.select(
        "claim_id", "provider_id", "provider_name", "provider_specialty", "service_date", "billed_amount",
        F.col("claims_on_day").cast("long").alias("claims_on_day"),
        F.lit("HIGH_VOLUME_PROVIDER_DAY").alias("fraud_pattern"),
        F.when(F.col("claims_on_day") >= critical, F.lit("critical")).otherwise(F.lit("high")).alias("severity"),
    )


def duplicate_7d(mc: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Non-denied claims repeating member and procedure within seven calendar days.

    The window runs from 6 days before to the same day, so same-day pairs both
    flag and the earlier of two claims on different days does not.
    """
    rows = mc.filter(not_denied()).select("claim_id", "member_id", "procedure_code", "service_date", "billed_amount")
    counted = trailing_day_counts(rows, ["member_id", "procedure_code"], 6, "claims_in_7d_window", buckets)
    return duplicate_flags(counted.filter(F.col("claims_in_7d_window") > 1))


def provider_volume(mc: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS, threshold: int = VOLUME_THRESHOLD,
                    critical: int = 20) -> DataFrame:
    """Every claim on a provider-day with ``threshold`` or more claims, all statuses."""
    rows = mc.select("claim_id", "provider_id", "provider_name", "provider_specialty", "service_date",
                     "billed_amount")
    counted = same_day_counts(rows, ["provider_id"], "claims_on_day", buckets)
    return volume_flags(counted.filter(F.col("claims_on_day") >= threshold), critical)


def _moments(df: DataFrame, group: str, value: str) -> DataFrame:
    """Per group: count, exact mean (decimal sum / count) and Spark's
    numerically stable standard deviations, which are 0 when all values are equal."""
    equal = F.min(value) == F.max(value)
    return df.groupBy(group).agg(
        F.count(value).alias("_n"),
        (F.sum(money(F.col(value))) / F.count(value)).cast("double").alias("_mean"),
        F.when(equal, 0.0).otherwise(F.stddev_pop(value)).alias("_sd_pop"),
        F.when(equal & (F.count(value) > 1), 0.0).otherwise(F.stddev_samp(value)).alias("_sd_samp"),
    )


def _read_back(stats: DataFrame) -> DataFrame:
    """Statistics per specialty from a small table: its size lets Spark broadcast them instead of shuffling all claims."""
    return stage(stats.sparkSession, stats, stats.schema, "specialty-stats")


def specialty_stats(mc: DataFrame) -> DataFrame:
    """Per specialty (NULL a group), over billed > 0: mean, population standard
    deviation and the three-sigma threshold."""
    m = _moments(mc.filter(F.col("billed_amount") > 0), "provider_specialty", "billed_amount")
    return m.select(
        "provider_specialty",
        F.col("_mean").alias("specialty_avg"),
        F.col("_sd_pop").alias("specialty_stddev"),
        (F.col("_mean") + F.lit(3) * F.col("_sd_pop")).alias("threshold_3sigma"),
    )


def amount_anomaly(mc: DataFrame, stats: DataFrame | None = None, sigma_guard: bool = False) -> DataFrame:
    """Claims billed at or above their specialty's three-sigma threshold.

    ``critical`` from five sigma.  When sigma is 0 every positive claim of the
    specialty flags ``critical`` with a NULL z-score; ``sigma_guard=True``
    skips such specialties instead.  NULL specialties never flag.
    """
    stats = stats if stats is not None else specialty_stats(mc)
    stats = stats.filter(F.col("provider_specialty").isNotNull())
    if sigma_guard:
        stats = stats.filter(F.col("specialty_stddev") > 0)
    joined = mc.select("claim_id", "provider_id", "provider_name", "provider_specialty", "service_date",
                       "billed_amount").join(_read_back(stats), "provider_specialty", "inner")
    flagged = joined.filter(F.col("billed_amount") >= F.col("threshold_3sigma"))
    sd = F.col("specialty_stddev")
    z = F.when(sd != 0, F.round((F.col("billed_amount") - F.col("specialty_avg")) / sd, 2))
    return flagged.select(
        "claim_id", "provider_id", "provider_name", "provider_specialty", "service_date", "billed_amount",
        "specialty_avg", "threshold_3sigma",
        z.alias("z_score"),
        F.lit("AMOUNT_ANOMALY_3SIGMA").alias("fraud_pattern"),
        F.when(F.col("billed_amount") >= F.col("specialty_avg") + F.lit(5) * sd, F.lit("critical"))
        .otherwise(F.lit("high"))
        .alias("severity"),
    )


def fraud_flags(mc: DataFrame, flagged_at: Column | None = None,
                buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Bag union of the three audit rules: one row per claim and rule."""
    at = flagged_at if flagged_at is not None else F.current_timestamp()
    dup = duplicate_7d(mc, buckets).select(
        "claim_id", F.lit(None).cast("string").alias("provider_id"),
        F.lit(None).cast("string").alias("provider_name"), F.lit(None).cast("string").alias("provider_specialty"),
        "member_id", "service_date", "billed_amount", "fraud_pattern", "severity",
    )
    vol = provider_volume(mc, buckets).select(
        "claim_id", "provider_id", "provider_name", "provider_specialty",
        F.lit(None).cast("string").alias("member_id"), "service_date", "billed_amount", "fraud_pattern", "severity",
    )
    amt = amount_anomaly(mc).select(
        "claim_id", "provider_id", "provider_name", "provider_specialty",
        F.lit(None).cast("string").alias("member_id"), "service_date", "billed_amount", "fraud_pattern", "severity",
    )
    return dup.unionByName(vol).unionByName(amt).withColumn("flagged_at", at).select(*FLAG_COLUMNS)


def fraud_summary(flags: DataFrame) -> DataFrame:
    """Per pattern and severity: flags, distinct claims, billed at risk and
    service-date span; ordered critical, high, medium, others, then by flags."""
    rank = F.when(F.col("severity") == "critical", 0).when(F.col("severity") == "high", 1).when(
        F.col("severity") == "medium", 2).otherwise(3)
    return (
        flags.groupBy("fraud_pattern", "severity")
        .agg(
            F.count(F.lit(1)).alias("flagged_claims"),
            F.count_distinct("claim_id").alias("distinct_claims"),
            sum_money(F.col("billed_amount")).alias("total_billed_at_risk"),
            mean_money(F.col("billed_amount")).alias("avg_billed_per_flag"),
            F.min("service_date").alias("earliest_flag_date"),
            F.max("service_date").alias("latest_flag_date"),
        )
        .orderBy(rank, F.desc("flagged_claims"), "fraud_pattern", "severity")
    )


def provider_exposure(flags: DataFrame, mc: DataFrame) -> DataFrame:
    """Per provider with flags: flags per pattern, distinct flagged claims,
    billed at risk over those claims and the provider's silver claim count.

    Duplicate flags carry no provider; they take the provider of their claim.
    """
    claims = mc.select("claim_id", F.col("provider_id").alias("_claim_provider"), F.col("billed_amount").alias("_billed"))
    owned = flags.join(claims, "claim_id", "left").withColumn(
        "owner", F.coalesce(F.col("provider_id"), F.col("_claim_provider"))
    ).filter(F.col("owner").isNotNull())
    per_flag = owned.groupBy("owner").agg(
        F.count_if(F.col("fraud_pattern") == "DUPLICATE_CLAIM_7D").alias("duplicate_flags"),
        F.count_if(F.col("fraud_pattern") == "HIGH_VOLUME_PROVIDER_DAY").alias("volume_flags"),
        F.count_if(F.col("fraud_pattern") == "AMOUNT_ANOMALY_3SIGMA").alias("amount_flags"),
    )
    distinct_claims = owned.select("owner", "claim_id", "_billed").dropDuplicates(["owner", "claim_id"])
    per_claim = distinct_claims.groupBy("owner").agg(
        F.count(F.lit(1)).alias("flagged_claims"), sum_money(F.col("_billed")).alias("billed_at_risk")
    )
    volume = mc.groupBy(F.col("provider_id").alias("owner")).agg(F.count(F.lit(1)).alias("provider_claims"))
    return (
        per_flag.join(per_claim, "owner").join(volume, "owner", "left")
        .select(
            F.col("owner").alias("provider_id"),
            *[F.col(c).cast("long").alias(c) for c in ("duplicate_flags", "volume_flags", "amount_flags", "flagged_claims")],
            "billed_at_risk",
            F.coalesce(F.col("provider_claims"), F.lit(0)).cast("long").alias("provider_claims"),
        )
    )


# ----------------------------------------------------------------- feed rules


def _feed(df: DataFrame, fraud_type: str, severity: Column) -> DataFrame:
    return df.select(
        "claim_id", "member_id", "provider_id", "service_date", "procedure_code", "billed_amount",
        F.lit(fraud_type).alias("fraud_type"), severity.alias("severity"),
    )


def _cap(df: DataFrame, limit: int | None) -> DataFrame:
    return df if limit is None else df.orderBy("claim_id").limit(limit)


def feed_duplicate(mc: DataFrame, limit: int | None = 100, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Claims repeating member and procedure within eight calendar days (7 back
    to the same day), any status, dated claims only; first ``limit`` by id."""
    rows = mc.filter(F.col("service_date").isNotNull())
    counted = trailing_day_counts(rows, ["member_id", "procedure_code"], 7, "_n7", buckets)
    return _cap(_feed(counted.filter(F.col("_n7") > 1), "DUPLICATE_CLAIM", F.lit("HIGH")), limit)


def feed_provider_volume(mc: DataFrame, limit: int | None = 100, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Dated claims on provider-days with at least ten claims; first ``limit`` by id."""
    rows = mc.filter(F.col("service_date").isNotNull())
    counted = same_day_counts(rows, ["provider_id"], "_day", buckets).filter(F.col("_day") >= 10)
    sev = F.when(F.col("_day") >= 20, F.lit("CRITICAL")).otherwise(F.lit("HIGH"))
    return _cap(_feed(counted, "HIGH_VOLUME_PROVIDER", sev), limit)


def feed_amount_anomaly(mc: DataFrame, limit: int | None = 50) -> DataFrame:
    """Claims billed above their specialty's mean plus three sample standard
    deviations (NULL specialty is a group; sigma must be positive); first
    ``limit`` by id."""
    stats = _read_back(_moments(mc, "provider_specialty", "billed_amount"))
    joined = null_safe_join(mc, stats, ["provider_specialty"])
    flagged = joined.filter(
        (F.col("_sd_samp") > 0) & (F.col("billed_amount") > F.col("_mean") + F.lit(3) * F.col("_sd_samp"))
    )
    return _cap(_feed(flagged, "AMOUNT_ANOMALY", F.lit("MEDIUM")), limit)


FEED_TYPES = ["DUPLICATE_CLAIM", "HIGH_VOLUME_PROVIDER", "AMOUNT_ANOMALY"]


def fraud_feed(mc: DataFrame, limit: int = 200, caps: tuple[int, int, int] = (100, 100, 50)) -> DataFrame:
    """The capped feed rules concatenated in rule order, each by claim id; first ``limit``.

    The input to the final ordering holds at most ``sum(caps)`` rows, so the
    rank window runs on a bounded set.
    """
    parts = [
        feed_duplicate(mc, caps[0]).withColumn("_rule", F.lit(0)),
        feed_provider_volume(mc, caps[1]).withColumn("_rule", F.lit(1)),
        feed_amount_anomaly(mc, caps[2]).withColumn("_rule", F.lit(2)),
    ]
    feed = parts[0].unionByName(parts[1]).unionByName(parts[2])
    ranked = feed.withColumn("rank", F.row_number().over(Window.orderBy("_rule", "claim_id")).cast("long"))
    return ranked.filter(F.col("rank") <= limit).select("rank", *FEED_COLUMNS)


def fraud_feed_counts(mc: DataFrame, caps: tuple[int, int, int] = (100, 100, 50)) -> DataFrame:
    """Flags per feed rule after its cap, the total, and each rule's share in percent (1 dp)."""
    spark = mc.sparkSession
    capped = (
        feed_duplicate(mc, caps[0]).unionByName(feed_provider_volume(mc, caps[1]))
        .unionByName(feed_amount_anomaly(mc, caps[2]))
    )
    counts = capped.groupBy("fraud_type").agg(F.count(F.lit(1)).alias("flags"))
    types = spark.createDataFrame([(t, i) for i, t in enumerate(FEED_TYPES)], "fraud_type string, _order int")
    filled = types.join(counts, "fraud_type", "left").select(
        "fraud_type", "_order", F.coalesce(F.col("flags"), F.lit(0)).cast("long").alias("flags")
    )
    total = F.sum("flags").over(Window.partitionBy(F.lit(1))).cast("long")
    with_total = filled.withColumn("total", total)
    percent = F.when(F.col("total") == 0, F.lit(0.0)).otherwise(
        (div_half_up(F.col("flags") * F.lit(1000), F.col("total")) / F.lit(10)).cast("double")
    )
    return with_total.withColumn("percent", percent).orderBy("_order").select("fraud_type", "flags", "total", "percent")


def fraud_feed_page(feed: DataFrame, fraud_type: str | None, page: int, page_size: int = 25) -> DataFrame:
    """Page ``page`` (1-based) of the feed, optionally filtered to one flag type."""
    rows = feed if fraud_type is None else feed.filter(F.col("fraud_type") == fraud_type)
    return rows.orderBy("rank").offset(page_size * (page - 1)).limit(page_size)


def rule_disagreement(mc: DataFrame, buckets: int = DEFAULT_SALT_BUCKETS) -> DataFrame:
    """Claims flagged by exactly one rule set, per rule family (uncapped feed rules)."""
    def tag(df: DataFrame, family: str, side: str) -> DataFrame:
        return df.select("claim_id", F.lit(family).alias("family"), F.lit(side).alias("flagged_by"))

    both = (
        tag(duplicate_7d(mc, buckets), "duplicate", "audit")
        .unionByName(tag(feed_duplicate(mc, None, buckets), "duplicate", "feed"))
        .unionByName(tag(provider_volume(mc, buckets), "volume", "audit"))
        .unionByName(tag(feed_provider_volume(mc, None, buckets), "volume", "feed"))
        .unionByName(tag(amount_anomaly(mc), "amount", "audit"))
        .unionByName(tag(feed_amount_anomaly(mc, None), "amount", "feed"))
    )
    return (
        both.groupBy("claim_id", "family")
        .agg(F.count_distinct("flagged_by").alias("_sides"), F.max("flagged_by").alias("flagged_by"))
        .filter(F.col("_sides") == 1)
        .select("claim_id", "family", "flagged_by")
    )
