"""What was known when: versions of members and providers, members' plans at the time of service, how paid totals grew."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from claimflow.functions import iso_date, money, money_diff, month_start, record_hash, upper_trim, whole_months_between
from claimflow.operators.bronze import changes, hashed
from claimflow.operators.conform import keep_claim
from claimflow.schemas import CLAIMS, MEMBERS, SourceSpec


def valid_versions(versions: DataFrame, spec: SourceSpec, current: DataFrame | None = None) -> DataFrame:
    """Every version of each key with the time it was valid, from hashed landed rows.

    Files without a key, or with the same content again, end no version; content that returns after
    a change is a new one.  With the ``current`` rows of an older history, ``versions`` are those of
    later files, and the result takes the place of these rows.  Rows without a key have no history.
    """
    versions = versions.select(*spec.columns, "batch_file", "landed_at", "record_hash", F.lit(None).cast("long").alias("version"))
    if current is not None:
        versions = versions.unionByName(current.select(
            *spec.columns, F.lit("").alias("batch_file"), F.col("valid_from").alias("landed_at"), record_hash(spec.schema).alias("record_hash"), "version"))
    files = Window.partitionBy(spec.key).orderBy("landed_at", "batch_file")
    before = F.coalesce(F.max("version").over(Window.partitionBy(spec.key)), F.lit(1)) - 1
    ended = F.lead("landed_at").over(files)
    return changes(versions.where(F.col(spec.key).isNotNull()), spec).select(
        spec.key,
        (F.row_number().over(files) + before).alias("version"),
        *[c for c in spec.columns if c != spec.key],
        F.col("landed_at").alias("valid_from"),
        ended.alias("valid_to"),
        ended.isNull().alias("is_current"),
    )


def plan_at_service(mc: DataFrame, landed_members: DataFrame) -> DataFrame:
    """Silver claims with the plan and state that their member had on the service date.

    The latest members file up to that day counts; before a member's first file,
    that one, and without a service date the latest.  Only changes of plan or state are
    joined, each with the days on which it held, so a claim meets the few versions of
    its own member, and members may be broadcast or skewed joins split.
    """
    files = Window.partitionBy("member_id").orderBy("landed_at", "batch_file")
    content = F.struct("plan_id", "state")
    known = changes(hashed(landed_members.where(F.col("member_id").isNotNull()), MEMBERS), MEMBERS).select(
        "member_id", "landed_at", "batch_file", "plan_id", upper_trim(F.col("state")).alias("state")
    )
    before = known.withColumn("_before", F.lag(content).over(files))
    versions = before.where(F.col("_before").isNull() | (F.col("_before") != content)).select(
        F.col("member_id").alias("_member"),
        F.when(F.col("_before").isNotNull(), F.to_date("landed_at")).alias("_from"),
        F.lead(F.to_date("landed_at")).over(files).alias("_until"),
        F.col("plan_id").alias("service_plan_id"),
        F.col("state").alias("service_state"),
    )
    day = F.coalesce(F.col("service_date"), F.lit("9999-12-31").cast("date"))
    held = (F.col("_from").isNull() | (F.col("_from") <= day)) & (F.col("_until").isNull() | (day < F.col("_until")))
    claims = mc.select("claim_id", "member_id", "service_date", "paid_amount", "plan_id", "member_state")
    return claims.join(versions, (F.col("member_id") == F.col("_member")) & held, "left").select(
        "claim_id", "member_id", "service_date", "paid_amount", "service_plan_id", "service_state",
        F.col("plan_id").alias("current_plan_id"), F.col("member_state").alias("current_state"),
    )


def development_triangle(landed_claims: DataFrame) -> DataFrame:
    """Claims and paid total of each service month, as known at the end of each landing month.

    Every change of a claim takes its old version out of one service month and puts
    the new one into another, in the month in which it landed.  So one pass over the versions
    gives what changed, and sums along the landing months give what was known.
    """
    month = month_start(iso_date(F.col("service_date")))
    kept = F.when(keep_claim() & month.isNotNull(), F.struct(month.alias("service_month"), money(F.col("paid_amount")).alias("paid")))
    keyed = hashed(landed_claims.where(F.col("claim_id").isNotNull()), CLAIMS)
    changed = changes(keyed, CLAIMS).select("claim_id", "landed_at", "batch_file", kept.alias("now"))
    before = F.lag("now").over(Window.partitionBy("claim_id").orderBy("landed_at", "batch_file"))
    moves = changed.withColumn("before", before).select(
        month_start(F.col("landed_at")).alias("as_of_month"),
        F.explode(F.array(F.struct(F.col("now").alias("v"), F.lit(1).alias("sign")), F.struct(F.col("before").alias("v"), F.lit(-1).alias("sign")))).alias("m"),
    )
    deltas = moves.where("m.v IS NOT NULL").groupBy("m.v.service_month", "as_of_month").agg(
        F.sum("m.sign").alias("claims"), F.sum(F.coalesce(F.col("m.v.paid"), F.lit(0)) * F.col("m.sign")).alias("paid")
    )
    # From here on there is a row for each pair of months at most.
    so_far = Window.partitionBy("service_month").orderBy("as_of_month")
    known = deltas.withColumn("known", F.sum("claims").over(so_far)).where("known > 0")
    last = landed_claims.agg(month_start(F.max("landed_at")).alias("last"))
    months = known.groupBy("service_month").agg(F.min("as_of_month").alias("first")).crossJoin(F.broadcast(last)).select(
        "service_month", F.explode(F.sequence("first", "last", F.expr("INTERVAL 1 MONTH"))).alias("as_of_month")
    )
    filled = months.join(deltas, ["service_month", "as_of_month"], "left")
    none = F.lit(0).cast("decimal(20,2)")
    change = F.coalesce(F.col("paid"), none)
    return filled.select(
        "service_month",
        "as_of_month",
        whole_months_between(F.col("as_of_month"), F.col("service_month")).cast("long").alias("development_months"),
        F.sum(F.coalesce("claims", F.lit(0))).over(so_far).cast("long").alias("claims"),
        F.sum(change).over(so_far).cast("double").alias("paid_to_date"),
        change.cast("double").alias("paid_change"),
    )


def reserves(triangle: DataFrame) -> DataFrame:
    """What is still to be paid for each service month by the chain ladder, from a :func:`development_triangle`.

    The growth from one development month to the next is that of all service months which have
    both; a month's total is expected to grow as older ones did.  Without older months, or where
    nothing was paid, the factor is 1.
    """
    paid = F.col("paid_to_date").cast("decimal(28,2)")
    later = F.lead(paid).over(Window.partitionBy("service_month").orderBy("development_months"))
    steps = triangle.select("development_months", paid.alias("paid"), later.alias("later")).where("development_months >= 0 AND later IS NOT NULL")
    growth = F.sum("later").cast("double") / F.when(F.sum("paid") != 0, F.sum("paid")).cast("double")
    factors = steps.groupBy("development_months").agg(F.coalesce(growth, F.lit(1.0)).alias("factor"))
    # One entry for each month of development.
    ladder = factors.agg(F.sort_array(F.collect_list(F.struct("development_months", "factor"))).alias("ladder"))
    latest = triangle.groupBy("service_month").agg(
        F.max("development_months").alias("development_months"), F.max_by("paid_to_date", "development_months").alias("paid_to_date")
    ).where("development_months >= 0")
    ahead = F.filter("ladder", lambda step: step.development_months >= F.col("development_months"))
    projected = F.round(F.col("paid_to_date") * F.col("factor_to_ultimate"), 2)
    return (
        latest.crossJoin(F.broadcast(ladder))
        .withColumn("factor_to_ultimate", F.aggregate(ahead, F.lit(1.0), lambda product, step: product * step.factor))
        .withColumn("projected_paid", projected)
        .select("service_month", "development_months", "paid_to_date", "factor_to_ultimate", "projected_paid",
                money_diff(F.col("projected_paid"), F.col("paid_to_date")).alias("reserve"))
    )


def restatement_causes(reported: DataFrame, current: DataFrame) -> DataFrame:
    """Why monthly paid totals differ between two states of the silver claims.

    Per month and cause: the claims, and what they add to the month's total.  Claims that moved to
    another month count in both; null is a month of its own.
    """
    paid = F.col("paid_amount").try_cast("decimal(28,8)").alias("paid")
    old = reported.select("claim_id", F.struct("claim_month", paid, "paid_amount").alias("old"))
    new = current.select("claim_id", F.struct("claim_month", paid, "paid_amount").alias("new"))

    def part(cause: str, month: str, change: Column) -> Column:
        return F.struct(F.col(month).alias("claim_month"), F.lit(cause).alias("cause"), change.cast("decimal(30,8)").alias("change"))

    same_month = F.col("old.claim_month").eqNullSafe(F.col("new.claim_month"))
    causes = (
        F.when(F.col("old").isNull(), F.array(part("new", "new.claim_month", F.col("new.paid"))))
        .when(F.col("new").isNull(), F.array(part("withdrawn", "old.claim_month", -F.col("old.paid"))))
        .when(~same_month, F.array(part("moved_out", "old.claim_month", -F.col("old.paid")), part("moved_in", "new.claim_month", F.col("new.paid"))))
        .when(~F.col("old.paid_amount").eqNullSafe(F.col("new.paid_amount")),
              F.array(part("repriced", "new.claim_month", F.col("new.paid") - F.col("old.paid"))))
    )
    return old.join(new, "claim_id", "full").select(F.explode(causes).alias("c")).groupBy("c.claim_month", "c.cause").agg(
        F.count(F.lit(1)).alias("claims"), F.round(F.sum("c.change"), 2).cast("double").alias("paid_change"))
