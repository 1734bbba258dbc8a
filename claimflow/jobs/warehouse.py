"""Jobs that build a warehouse on storage and report on it.

Each job builds its own warehouse in a new folder under the session's
checkpoint folder (``spark.checkpoint.dir``, a shared file system on a
cluster) and returns a DataFrame read back from the written tables.
"""

from __future__ import annotations

import datetime as dt
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DateType, StructField, StructType

from claimflow.jobs.common import landed, layers
from claimflow.jobs.layers import FIRST_LOAD_UNTIL
from claimflow.operators import adapter, marts, merge, quality
from claimflow.plans.warehouse import RefreshInterrupted, Warehouse
from claimflow.schemas import CLAIMS, MEMBERS, PROVIDERS, SOURCES
from claimflow.sources.landed import read_landed_csv, table_path
from claimflow.sources.snapshots import SnapshotTable
from claimflow.sources.storage import in_values, new_scratch_dir


def new_warehouse(spark: SparkSession, purpose: str) -> Warehouse:
    return Warehouse(spark, new_scratch_dir(spark, purpose))


def _window(spark: SparkSession, source_dir: str, after: str | None, until: str | None) -> dict[str, DataFrame]:
    out = {}
    for spec in (CLAIMS, MEMBERS, PROVIDERS):
        df = landed(spark, source_dir, spec)
        if after is not None:
            df = df.filter(F.col("landed_at") > F.lit(after).cast("timestamp"))
        if until is not None:
            df = df.filter(F.col("landed_at") <= F.lit(until).cast("timestamp"))
        out[spec.name] = df
    return out


def load_all(wh: Warehouse, batch: dict[str, DataFrame]) -> None:
    for spec in (MEMBERS, PROVIDERS, CLAIMS):
        wh.load_bronze(spec, batch[spec.name])


def build_until(spark: SparkSession, source_dir: str, until: str | None, purpose: str) -> Warehouse:
    """A warehouse fully built (bronze, silver, gold) from files landed up to ``until``."""
    wh = new_warehouse(spark, purpose)
    load_all(wh, _window(spark, source_dir, None, until))
    wh.build_silver()
    wh.build_gold()
    return wh


def bronze_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "bronze-gate")
    load_all(wh, _window(spark, source_dir, None, None))
    return wh.gate("bronze", mode="warn")


def silver_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = new_warehouse(spark, "silver-gate")
    load_all(wh, _window(spark, source_dir, None, None))
    wh.build_silver()
    return wh.gate("silver", mode="warn")


def gold_quality_gate(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_until(spark, source_dir, None, "gold-gate")
    return wh.gate("gold", mode="warn")


def quality_scorecard(spark: SparkSession, source_dir: str) -> DataFrame:
    wh = build_until(spark, source_dir, None, "scorecard")
    for layer in ("bronze", "silver", "gold"):
        wh.gate(layer, mode="warn")
    return quality.scorecard(quality.read_reports(spark, wh.path("quality")))


def warehouse_full_run(spark: SparkSession, source_dir: str) -> DataFrame:
    """End-to-end run with gates in warn-only mode; one row per stage."""
    wh = new_warehouse(spark, "full-run")
    records = wh.full_run(_window(spark, source_dir, None, None))
    rows = [(r.stage, r.records_in, r.records_out, r.records_dropped, r.checks_failed) for r in records]
    return spark.createDataFrame(
        rows, "stage string, records_in bigint, records_out bigint, records_dropped bigint, checks_failed bigint"
    )


def warehouse_incremental_run(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """The everyday run over the files landed after ``mark``, on a warehouse built from those before; one row per stage."""
    wh = build_until(spark, source_dir, mark, "incremental-run")
    records = wh.run(_window(spark, source_dir, mark, None))
    rows = [(r.stage, r.records_in, r.records_out, r.checks_failed) for r in records]
    return spark.createDataFrame(rows, "stage string, records_in bigint, records_out bigint, checks_failed bigint")


def member_history(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Every version of each member with the time it was valid; providers get the same table.

    The files landed after ``mark`` are added to a history of those before.
    """
    wh = new_warehouse(spark, "history")
    for after, until in ((None, mark), (mark, None)):
        files = _window(spark, source_dir, after, until)
        for spec in (PROVIDERS, MEMBERS):
            wh.load_bronze(spec, files[spec.name])
            wh.refresh_history(spec)
    return wh.history(MEMBERS)


def merge_upsert(spark: SparkSession, source_dir: str, keys: tuple[str, ...] = ("member_id", "plan_id")) -> DataFrame:
    """All landed members merged into one stored table, a row for each member and plan."""
    columns = ["member_id", "plan_id", "full_name", "date_of_birth", "gender", "city", "state", "batch_file", "landed_at"]
    members = landed(spark, source_dir, MEMBERS).select(*columns)
    table = SnapshotTable(spark, new_scratch_dir(spark, "member-plans"), members.schema, "plan_id")
    merge.upsert(table, members, list(keys))
    return table.read()


REPLACED_MONTHS = (dt.date(2025, 2, 1), dt.date(2026, 2, 1), dt.date(2026, 3, 1), None)


def replace_partitions(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL,
                       months: tuple[dt.date | None, ...] = REPLACED_MONTHS) -> DataFrame:
    """Quality metrics built from the files up to ``mark``, with some months replaced by what all files say.

    Of the months, the first only loses its old rows.
    """
    then = layers(spark, source_dir, until=mark).claim_quality_metrics
    table = SnapshotTable(spark, new_scratch_dir(spark, "replaced-months"), then.schema, "claim_month")
    table.write(then)
    now = marts.claim_quality_metrics(layers(spark, source_dir).member_claims.where(in_values("claim_month", months[1:])))
    table.replace(now, months)
    return table.read()


def _refreshed(spark: SparkSession, source_dir: str, purpose: str, mark: str) -> Warehouse:
    wh = build_until(spark, source_dir, mark, purpose)
    load_all(wh, _window(spark, source_dir, mark, None))
    wh.refresh_silver()
    return wh


def silver_incremental_refresh(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Silver after one incremental refresh over the files landed after ``mark``."""
    return _refreshed(spark, source_dir, "silver-refresh", mark).member_claims()


def gold_incremental_refresh(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Gold monthly costs after incremental silver and gold refreshes."""
    wh = _refreshed(spark, source_dir, "gold-refresh", mark)
    wh.refresh_gold()
    return wh.monthly()


PENDING_STEPS = ("2026-03-31 23:59:59", "2026-04-30 23:59:59", "2026-05-31 23:59:59")


def pending_months(spark: SparkSession, source_dir: str, steps: tuple[str, ...] = PENDING_STEPS) -> DataFrame:
    """The gold pending set after a full build and two silver refreshes, no gold run between."""
    wh = build_until(spark, source_dir, steps[0], "pending")
    for after, until in zip(steps[:-1], steps[1:]):
        load_all(wh, _window(spark, source_dir, after, until))
        wh.refresh_silver()
    months = wh.pending.current("gold")
    return spark.createDataFrame([(m,) for m in months], StructType([StructField("claim_month", DateType())]))


def refresh_restart_recovery(spark: SparkSession, source_dir: str, mark: str = FIRST_LOAD_UNTIL) -> DataFrame:
    """Gold specialty summary after a refresh stopped after its silver merge and rerun."""
    wh = build_until(spark, source_dir, mark, "restart")
    load_all(wh, _window(spark, source_dir, mark, None))
    try:
        wh.refresh_silver(stop_after="merge")
    except RefreshInterrupted:
        pass
    wh.refresh_silver()
    wh.refresh_gold()
    return wh.specialty()


def export_landing_files(spark: SparkSession, source_dir: str, landing_dir: str) -> dict[str, str]:
    """Write the adapter's three landing files as header CSV folders; returns their paths."""
    from claimflow.jobs import adapter as adapter_jobs

    claims = adapter_jobs.adapter_claims(spark, source_dir)
    members = adapter.to_members(spark.read.parquet(table_path(source_dir, "ehr_patients")), claims)
    providers = adapter.to_providers(spark.read.parquet(table_path(source_dir, "ehr_providers")), claims)
    paths = {}
    for spec, df in ((CLAIMS, claims), (MEMBERS, members), (PROVIDERS, providers)):
        if set(df.columns) != set(spec.columns):
            raise ValueError(f"{spec.name} columns {sorted(df.columns)} differ from {sorted(spec.columns)}")
        path = os.path.join(landing_dir, f"{spec.name}.csv")
        df.select(*spec.columns).write.mode("overwrite").option("header", True).csv(path)
        paths[spec.name] = path
    return paths


def adapter_export_csv(spark: SparkSession, source_dir: str) -> DataFrame:
    """The exported claims landing file read back under the declared schema."""
    landing = new_scratch_dir(spark, "export")
    paths = export_landing_files(spark, source_dir, landing)
    return read_landed_csv(spark, paths["claims"], CLAIMS, landed_at="2000-01-01 00:00:00").select(*CLAIMS.columns)


def export_to_gold(spark: SparkSession, source_dir: str, landed_at: str = "2026-08-01 00:00:00") -> DataFrame:
    """Adapt an export, land its three files, then build bronze, silver and gold."""
    landing = new_scratch_dir(spark, "export")
    paths = export_landing_files(spark, source_dir, landing)
    wh = new_warehouse(spark, "export-gold")
    for name, path in paths.items():
        wh.load_bronze(SOURCES[name], read_landed_csv(spark, path, SOURCES[name], landed_at, batch_file=path))
    wh.build_silver()
    wh.build_gold()
    return wh.monthly().select(
        "claim_month", "plan_id", "member_state", "total_claims", "distinct_members", "distinct_providers",
        "total_billed_amount", "total_paid_amount",
    )
