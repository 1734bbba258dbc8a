"""Analytics over the run log: one record per run with a list of stage records.

A run may be logged twice; copies share their ``run_id`` and are counted
once.  Per-run totals use higher-order functions over the ``stages`` array,
so no explode or shuffle is needed for them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_runs(runs: DataFrame) -> DataFrame:
    return runs.dropDuplicates(["run_id"])


def _stage_sum(field: str, cast: str) -> F.Column:
    return F.aggregate(
        F.coalesce(F.col("stages"), F.array()),
        F.lit(0).cast(cast),
        lambda acc, s: acc + F.coalesce(s[field].cast(cast), F.lit(0).cast(cast)),
    )


def run_summary(runs: DataFrame, latest: int = 10) -> DataFrame:
    """The ``latest`` runs, newest first, with rows out, errors and seconds summed over stages."""
    return (
        distinct_runs(runs)
        .select(
            "run_id", "layer", "started_at", "finished_at", "status",
            _stage_sum("records_out", "long").alias("total_records_processed"),
            _stage_sum("error_count", "long").alias("total_errors"),
            F.round(_stage_sum("duration_seconds", "double"), 3).alias("total_duration_seconds"),
        )
        .orderBy(F.desc("started_at"), F.desc("run_id"))
        .limit(latest)
    )


def stage_records(runs: DataFrame) -> DataFrame:
    """One row per stage record, with its run id and run status."""
    return distinct_runs(runs).select(
        "run_id", F.col("status").alias("run_status"), F.explode("stages").alias("s")
    ).select("run_id", "run_status", "s.*")


def stage_row_counts(runs: DataFrame) -> DataFrame:
    """Per stage name: records, rows in, out and dropped, and failed records."""
    s = stage_records(runs)
    both = F.col("records_in").isNotNull() & F.col("records_out").isNotNull()
    dropped = F.when(both, F.greatest(F.lit(0), F.col("records_in") - F.col("records_out")))
    return s.groupBy("stage").agg(
        F.count(F.lit(1)).alias("runs"),
        F.sum("records_in").cast("long").alias("records_in"),
        F.sum("records_out").cast("long").alias("records_out"),
        F.coalesce(F.sum(dropped), F.lit(0)).cast("long").alias("records_dropped"),
        F.count_if((F.col("status") == "failed") | (F.col("error_count") > 0)).cast("long").alias("failed_stages"),
    )


def layer_throughput(runs: DataFrame) -> DataFrame:
    """Seconds per 1,000 records for each layer, over timed stages that wrote rows."""
    s = stage_records(runs).filter(F.col("duration_seconds").isNotNull() & (F.col("records_out") > 0))
    return (
        s.groupBy(F.substring_index("stage", ".", 1).alias("layer"))
        .agg(
            F.count(F.lit(1)).alias("stages"),
            F.sum("duration_seconds").alias("seconds"),
            F.sum("records_out").cast("long").alias("records"),
        )
        .withColumn("seconds_per_1000", F.lit(1000.0) * F.col("seconds") / F.col("records"))
    )


def failed_run_errors(runs: DataFrame) -> DataFrame:
    """Every logged error message with its run, run status, stage and stage start."""
    s = stage_records(runs)
    return s.select(
        "run_id", "run_status", "stage", F.col("started_at").alias("stage_started_at"),
        F.explode("errors").alias("error"),
    )
