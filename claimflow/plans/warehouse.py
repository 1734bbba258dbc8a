"""The claims warehouse on storage: bronze, silver and gold tables under one root.

Layout:

* ``bronze/<source>/landed``: every landed row, a partition for each load;
* ``bronze/<source>/current``: the latest version of each key after the loads it names.
  Small later loads are merged on reading; the first reading after larger or late ones writes it anew;
* ``bronze/<source>/history``: all versions of members or providers with the time they were valid,
  partitioned by the month in which they ended;
* ``silver/member_claims``, ``silver/claim_quality_metrics`` and the gold
  marts, partitioned by ``claim_month`` (NULL months included), so a refresh
  rewrites only impacted months;
* ``silver/claims_rejects``: rows silver dropped, with the reason;
* ``state/``: pending months, refresh intent and refreshed loads (append-only logs);
* ``quality/<layer>/<table>``: quality reports; ``runs``: the run log.

All tables but the logs are :class:`~claimflow.sources.snapshots.SnapshotTable`
tables, which change all at once.  Impacted months are recorded before any table
changes and cleared only after every table depending on them is written, and a
silver refresh that did not finish is repeated from the same high-water mark.
So a run that was stopped anywhere is mended by the next one.
"""

from __future__ import annotations

import datetime as dt
import json
import os
import time
import uuid
from dataclasses import dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType, TimestampType

from claimflow.functions import month_start, record_hash
from claimflow.operators import bronze, conform, history, keysets, marts, quality, refresh
from claimflow.plans.state import PendingMonths, RefreshedLoads, RefreshIntent
from claimflow.schemas import (
    CLAIM_QUALITY_METRICS_SCHEMA,
    CLAIMS,
    CLAIMS_REJECTS_SCHEMA,
    MEMBER_CLAIMS_SCHEMA,
    MEMBERS,
    MONTHLY_COST_SCHEMA,
    PROVIDERS,
    RUN_LOG_SCHEMA,
    SPECIALTY_SUMMARY_SCHEMA,
    SourceSpec,
)
from claimflow.sources.snapshots import SnapshotTable
from claimflow.sources.storage import in_values, read_table, shuffles_dropped, stage

SILVER_METRICS = "silver_metrics"
GOLD = "gold"
LAYERS = ("bronze", "silver", "gold")
#: Name of loads with files that landed before others which were loaded earlier.
LATE = "late-"
#: Loads, and rows in them, after which the current version of a bronze table is written anew.
COMPACT_AFTER = 16
COMPACT_ROWS = 100_000


def _now() -> dt.datetime:
    return dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)


class RefreshInterrupted(RuntimeError):
    """Raised by a refresh asked to stop at a given step (for recovery drills)."""


@dataclass
class StageRecord:
    stage: str
    started_at: dt.datetime
    finished_at: dt.datetime | None = None
    duration_seconds: float | None = None
    records_in: int | None = None
    records_out: int | None = None
    records_dropped: int | None = None
    error_count: int = 0
    status: str = "success"
    errors: list[str] = field(default_factory=list)
    checks_failed: int = 0

    def fail(self, err: Exception) -> None:
        self.status = "failed"
        self.error_count += 1
        self.errors.append(f"{type(err).__name__}: {err}")


class Warehouse:
    """A warehouse rooted at ``root`` (a shared file-system folder)."""

    def __init__(self, spark: SparkSession, root: str, gate_mode: str = "warn"):
        self.spark = spark
        self.root = root
        self.gate_mode = gate_mode
        self.pending = PendingMonths(spark, self.path("state", "pending_months"))
        self.intent = RefreshIntent(spark, self.path("state", "silver_refresh"))
        self.loads = RefreshedLoads(spark, self.path("state", "refreshed_loads"))

    # ------------------------------------------------------------ locations

    def path(self, *parts: str) -> str:
        return os.path.join(self.root, *parts)

    def _landed(self, spec: SourceSpec) -> SnapshotTable:
        schema = StructType([*spec.landed_schema.fields, StructField("load_id", StringType())])
        return SnapshotTable(self.spark, self.path("bronze", spec.name, "landed"), schema, "load_id")

    def _current(self, spec: SourceSpec) -> SnapshotTable:
        """Without hashes: they follow from the other columns, and would take more room than those."""
        columns = [f for f in spec.bronze_schema.fields if f.name != "record_hash"]
        schema = StructType([*columns, StructField("seen_at", TimestampType()), StructField("seen_file", StringType())])
        return SnapshotTable(self.spark, self.path("bronze", spec.name, "current"), schema)

    def _table(self, layer: str, name: str, schema: StructType, partition_by: str | None = "claim_month") -> SnapshotTable:
        return SnapshotTable(self.spark, self.path(layer, name), schema, partition_by)

    def _member_claims(self) -> SnapshotTable:
        return SnapshotTable(self.spark, self.path("silver", "member_claims"), MEMBER_CLAIMS_SCHEMA, "claim_month", large=True)

    def versions(self, spec: SourceSpec) -> DataFrame | None:
        """All landed rows of a source with the load that brought them."""
        return self._landed(spec).read()

    def _new_since(self, spec: SourceSpec) -> list[str]:
        """Loads that the stored current version does not hold."""
        return sorted(set(self._landed(spec).values()) - set(json.loads(self._current(spec).note() or "[]")))

    def _stored_state(self, spec: SourceSpec) -> DataFrame | None:
        state = self._current(spec).read()
        return None if state is None else state.withColumn("record_hash", record_hash(spec.schema))

    def _state(self, spec: SourceSpec) -> DataFrame | None:
        versions, known, new = self.versions(spec), self._stored_state(spec), self._new_since(spec)
        if versions is None or (known is not None and not new):
            return known
        added = versions.filter(F.col("load_id").isin(new))
        if known is None or any(load.startswith(LATE) for load in new) or len(new) >= COMPACT_AFTER or added.count() >= COMPACT_ROWS:
            self.compact_bronze(spec)
            return self._stored_state(spec)
        return bronze.merged_state(known, bronze.hashed(added, spec), spec)

    def bronze(self, spec: SourceSpec) -> DataFrame | None:
        """The latest version of each key."""
        state = self._state(spec)
        return None if state is None else state.select(*spec.bronze_columns)

    def bronze_tables(self) -> tuple[DataFrame, DataFrame, DataFrame]:
        tables = [self.bronze(s) for s in (CLAIMS, MEMBERS, PROVIDERS)]
        if any(t is None for t in tables):
            raise RuntimeError("bronze tables are missing; load bronze first")
        return tables[0], tables[1], tables[2]

    def _new_loads(self) -> list[str]:
        """Bronze loads that silver does not reflect yet."""
        return self.loads.missing([load for s in (CLAIMS, MEMBERS, PROVIDERS) for load in self._landed(s).values()])

    def member_claims(self) -> DataFrame | None:
        return self._member_claims().read()

    def claim_quality_metrics(self) -> DataFrame | None:
        return self._table("silver", "claim_quality_metrics", CLAIM_QUALITY_METRICS_SCHEMA).read()

    def claims_rejects(self) -> DataFrame | None:
        return self._table("silver", "claims_rejects", CLAIMS_REJECTS_SCHEMA, None).read()

    def monthly(self) -> DataFrame | None:
        return self._table("gold", "monthly_cost_by_plan_state", MONTHLY_COST_SCHEMA).read()

    def specialty(self) -> DataFrame | None:
        return self._table("gold", "provider_specialty_summary", SPECIALTY_SUMMARY_SCHEMA).read()

    # --------------------------------------------------------------- bronze

    def load_bronze(self, spec: SourceSpec, landed: DataFrame) -> None:
        """Add landed files to a bronze table.

        Loading a file again changes nothing, and the order of loads does not
        matter.  A corrected file may come under its old name, with its own landing time.
        Conflicting rows for one key within one file, also if a part of the file
        was loaded before, fail the load before anything is written.
        """
        incoming = landed.select(*spec.columns, "batch_file", "landed_at")
        order = F.struct("landed_at", "batch_file")
        first, count = incoming.agg(F.min(order), F.count(F.lit(1))).first()
        if first is None:
            return
        stored, late = self.versions(spec), False
        together = incoming
        if stored is not None:
            late = tuple(first) <= tuple(stored.agg(F.max(order).alias("last")).first()["last"])
        if late:  # only then can a part of these files be stored already
            files = incoming.select("batch_file", "landed_at").distinct()
            together = incoming.unionByName(stored.drop("load_id").join(F.broadcast(files), ["batch_file", "landed_at"], "left_semi"))
        with shuffles_dropped(self.spark):
            conflict = bronze.first_conflict(together, spec, count >= bronze.MANY_ROWS)
        if conflict is not None:
            raise bronze.ConflictingRowsError(f"conflicting {spec.name} rows for {spec.key} {conflict[0]} in file {conflict[1]}")
        load_id = (LATE if late else "") + uuid.uuid4().hex
        self._landed(spec).replace(incoming.withColumn("load_id", F.lit(load_id)), [load_id])

    def compact_bronze(self, spec: SourceSpec) -> None:
        """Write the current version of a bronze table anew, with all loads.

        Loads that aren't late are merged into the version before, so that only rows of their keys are shuffled.
        """
        loads, new, known, versions = sorted(self._landed(spec).values()), self._new_since(spec), self._current(spec).read(), self.versions(spec)
        if known is None or any(load.startswith(LATE) for load in new):
            state = bronze.landed_state(versions, spec, versions.count() >= bronze.MANY_ROWS)
        else:
            state = bronze.merged_many(known, versions.filter(F.col("load_id").isin(new)), spec)
        self._current(spec).write(state.select(*self._current(spec).schema.names), json.dumps(loads))

    def _history(self, spec: SourceSpec) -> SnapshotTable:
        columns = [spec.schema[spec.key], StructField("version", LongType()), *[f for f in spec.schema.fields if f.name != spec.key]]
        schema = StructType(columns).add("valid_from", "timestamp").add("valid_to", "timestamp").add("is_current", "boolean").add("ended_in", "date")
        return SnapshotTable(self.spark, self.path("bronze", spec.name, "history"), schema, "ended_in")

    def history(self, spec: SourceSpec) -> DataFrame | None:
        """Every version of each key with the time it was valid, as of the last :meth:`refresh_history`."""
        rows = self._history(spec).read()
        return None if rows is None else rows.drop("ended_in")

    def refresh_history(self, spec: SourceSpec) -> None:
        """Bring the history of a source up to date with its loaded files.

        New files only close current rows and add new ones, so months that ended before them stay as
        they are.  A file that landed before others which were loaded earlier builds the history anew.
        """
        table, landed = self._history(spec), self._landed(spec)
        loads = landed.values()
        new = sorted(set(loads) - set(json.loads(table.note() or "[]")))
        if table.exists() and not new:
            return
        versions = landed.read() if loads else self.spark.createDataFrame([], landed.schema)
        versions = versions.withColumn("record_hash", record_hash(spec.schema))
        note = json.dumps(sorted(loads))
        ended_in = month_start(F.col("valid_to"))
        if not table.exists() or any(load.startswith(LATE) for load in new):
            table.write(history.valid_versions(versions, spec).withColumn("ended_in", ended_in), note)
            return
        known, added = table.read(), versions.filter(F.col("load_id").isin(new))
        fresh = stage(self.spark, history.valid_versions(added, spec, known.where("is_current")).withColumn("ended_in", ended_in), table.schema, "history")
        months = [r[0] for r in fresh.where("ended_in IS NOT NULL").select("ended_in").distinct().collect()]
        table.replace(known.where(in_values("ended_in", months)).unionByName(fresh), [None, *months], note)

    # --------------------------------------------------------------- silver

    def build_silver(self) -> None:
        """Full silver build from the stored bronze tables."""
        self._build_member_claims()
        self._build_metrics()

    def _build_member_claims(self) -> None:
        loads = self._new_loads()
        claims, members, providers = self.bronze_tables()
        self._member_claims().write(conform.member_claims(claims, members, providers, self.versions(CLAIMS).count()))
        self._write_rejects(claims)
        self.loads.add(loads)

    def _build_metrics(self) -> None:
        self._table("silver", "claim_quality_metrics", CLAIM_QUALITY_METRICS_SCHEMA).write(marts.claim_quality_metrics(self.member_claims()))
        self.pending.clear(SILVER_METRICS)

    def refresh_silver(self, stop_after: str | None = None) -> list:
        """Incremental silver refresh; returns the months it rewrote."""
        months, _ = self._refresh_member_claims()
        if stop_after == "merge":
            raise RefreshInterrupted("silver refresh stopped after the member_claims merge")
        self._refresh_metrics()
        return months

    def _refresh_member_claims(self) -> tuple[list, int]:
        """Bring member_claims up to date; returns the months rewritten and the number of impacted claims.

        Steps: high-water mark (or the mark of an unfinished refresh),
        impacted claims (also those that a late file brought), their rebuilt rows, impacted months (recorded as
        pending before any write), merge by claim id into those months (a
        claim corrected into invalid values leaves silver), rejects; then the loads are
        recorded and the intent is closed.
        """
        silver = self.member_claims()
        if silver is None:
            self._build_member_claims()
            months = self._member_claims().values()
            self.pending.add(months, [SILVER_METRICS, GOLD])
            return months, self.bronze(CLAIMS).count()
        loads = self._new_loads()
        claims, members, providers = self.bronze_tables()
        unfinished, mark = self.intent.pending()
        if not unfinished:
            if not loads:
                return [], 0
            mark = refresh.high_watermark(silver).collect()[0]["watermark"]
            self.intent.open(mark)
        impacted = refresh.impacted_claim_ids(claims, members, providers, mark)
        if mark is not None and loads:
            late = [refresh.late_rows(self.versions(s), loads, mark) for s in (CLAIMS, MEMBERS, PROVIDERS)]
            impacted = impacted.unionByName(refresh.claims_of(claims, *late)).distinct()
        ids = stage(self.spark, impacted, StructType([CLAIMS.schema["claim_id"]]), "impacted-ids")
        count, months = ids.count(), []
        if count:
            listed, claim_id = keysets.KeySet(ids), F.col("claim_id")
            rows = stage(
                self.spark,
                conform.member_claims(listed.split(claims, claim_id)[0].join(ids, "claim_id"), members, providers, count),
                MEMBER_CLAIMS_SCHEMA,
                "impacted-rows",
            )
            with shuffles_dropped(self.spark):
                months = [r[0] for r in refresh.impacted_months(listed.split(silver, claim_id)[0], rows, ids).collect()]
            self.pending.add(months, [SILVER_METRICS, GOLD])
            maybe, kept = listed.split(silver.filter(in_values("claim_month", months)), claim_id)
            # Spark would move an anti join below the split, and so shuffle all rows.
            others = maybe.join(ids.withColumn("_listed", F.lit(True)), "claim_id", "left").where("_listed IS NULL").drop("_listed")
            self._member_claims().replace(kept.unionByName(others).unionByName(rows), months)
        self._write_rejects(claims)
        self.loads.add(loads)
        self.intent.close()
        return months, count

    def _refresh_metrics(self) -> int:
        """Recompute the metrics of pending months; returns the number of claims in them."""
        table = self._table("silver", "claim_quality_metrics", CLAIM_QUALITY_METRICS_SCHEMA)
        months = self.pending.current(SILVER_METRICS)
        if not table.exists():
            self._build_metrics()
            return self.member_claims().count()
        if not months:
            return 0
        claims = self.member_claims().filter(in_values("claim_month", months))
        table.replace(marts.claim_quality_metrics(claims), months)
        self.pending.clear(SILVER_METRICS)
        return claims.count()

    def _write_rejects(self, claims: DataFrame) -> None:
        """All rejects, since finding them takes a look at each claim and no join."""
        self._table("silver", "claims_rejects", CLAIMS_REJECTS_SCHEMA, None).write(conform.claims_rejects(claims))

    # ----------------------------------------------------------------- gold

    def build_gold(self) -> None:
        self._build_monthly()
        self._build_specialty()

    def _build_monthly(self) -> None:
        self._table("gold", "monthly_cost_by_plan_state", MONTHLY_COST_SCHEMA).write(marts.monthly_cost_by_plan_state(self.member_claims()))

    def _build_specialty(self) -> None:
        self._table("gold", "provider_specialty_summary", SPECIALTY_SUMMARY_SCHEMA).write(
            marts.provider_specialty_summary(self.member_claims()))
        self.pending.clear(GOLD)

    def refresh_gold(self) -> list:
        """Recompute the pending months of both gold tables (or, with none
        pending, the months silver touched after gold last saw them)."""
        if self.monthly() is None or self.specialty() is None:
            self.build_gold()
            return []
        months = self._gold_months()
        self._refresh_monthly()
        self._refresh_specialty()
        return months

    def _gold_months(self) -> list:
        """Months that gold has to recompute; they stay pending until both gold tables have them."""
        months, monthly = self.pending.current(GOLD), self.monthly()
        if not months and monthly is not None:
            months = [r[0] for r in refresh.stale_months(self.member_claims(), monthly).collect()]
            self.pending.add(months, [GOLD])
        return months

    def _refresh_monthly(self) -> int:
        return self._refresh_mart("monthly_cost_by_plan_state", MONTHLY_COST_SCHEMA, marts.monthly_cost_by_plan_state, self._gold_months())

    def _refresh_specialty(self) -> int:
        """The last gold table: with it, no month is pending any more."""
        months = self.pending.current(GOLD)
        count = self._refresh_mart("provider_specialty_summary", SPECIALTY_SUMMARY_SCHEMA, marts.provider_specialty_summary, months)
        if months:
            self.pending.clear(GOLD)
        return count

    def _refresh_mart(self, name: str, schema: StructType, build, months: list) -> int:
        """Recompute some months of a gold table, or all if it is new; returns the number of claims read."""
        table, claims = self._table("gold", name, schema), self.member_claims()
        if not table.exists():
            table.write(build(claims))
            return claims.count()
        if not months:
            return 0
        claims = claims.filter(in_values("claim_month", months))
        table.replace(build(claims), months)
        return claims.count()

    # ------------------------------------------------------------ catch-up

    def catch_up(self, landed: dict[str, DataFrame], days: list[dt.date] | None = None) -> list[dt.date]:
        """Replay landed files one landing day at a time: load that day's member,
        provider and claim files into bronze, refresh silver, refresh gold.

        Each round rewrites only the months its files impact.  Landing days are
        few (one per calendar day), so the list of days is read to the driver.
        Returns the days applied.
        """
        if days is None:
            found: set[dt.date] = set()
            for df in landed.values():
                found |= {r[0] for r in df.select(F.to_date("landed_at")).distinct().collect()}
            days = sorted(found)
        for day in days:
            for spec in (MEMBERS, PROVIDERS, CLAIMS):
                batch = landed[spec.name].filter(F.to_date("landed_at") == F.lit(day))
                if not batch.isEmpty():
                    self.load_bronze(spec, batch)
            self.refresh_silver()
            self.refresh_gold()
        return days

    # ------------------------------------------------------- quality gates

    def _as_stored(self, table: SnapshotTable, df: DataFrame | None, extra: tuple[str, ...] = ()) -> DataFrame | None:
        """``df``, or a table with the columns that the newest files have, if they aren't those of the schema.

        Partition columns live in folder names and ``extra`` ones are internal, so their place is not compared.
        """
        hidden = {table.partition_by, *extra}
        stored = [c for c in table.stored_columns() if c not in hidden]
        if df is None or stored == [c for c in table.schema.names if c not in hidden]:
            return df
        return self.spark.createDataFrame([], StructType([StructField(c, StringType()) for c in stored]))

    def gate(self, layer: str, mode: str | None = None) -> DataFrame:
        """Check a layer's tables and store the reports; see :func:`claimflow.operators.quality.quality_gate`."""
        if layer == "bronze":
            tables = dict(zip(("claims", "members", "providers"), self.bronze_tables()))
            tables = {s.name: self._as_stored(self._current(s), tables[s.name], ("record_hash", "seen_at", "seen_file")) for s in (CLAIMS, MEMBERS, PROVIDERS)}
        else:
            schemas = {
                "silver": {"member_claims": MEMBER_CLAIMS_SCHEMA, "claim_quality_metrics": CLAIM_QUALITY_METRICS_SCHEMA},
                "gold": {"monthly_cost_by_plan_state": MONTHLY_COST_SCHEMA, "provider_specialty_summary": SPECIALTY_SUMMARY_SCHEMA},
            }[layer]
            stored = {name: self._table(layer, name, schema) for name, schema in schemas.items()}
            tables = {name: self._as_stored(table, table.read()) for name, table in stored.items()}
        return quality.quality_gate(self.spark, layer, tables, self.path("quality"), mode or self.gate_mode)

    # ----------------------------------------------------------------- runs

    def full_run(self, landed: dict[str, DataFrame], pipeline_name: str = "claims_warehouse") -> list[StageRecord]:
        """Bronze loads, silver build and gold build; see :meth:`run`."""
        return self.run(landed, incremental=False, pipeline_name=pipeline_name)

    def run(self, landed: dict[str, DataFrame], layers: tuple[str, ...] = LAYERS, incremental: bool = True,
            pipeline_name: str = "claims_warehouse") -> list[StageRecord]:
        """Run some or all layers, each followed by its quality gate.

        An incremental run refreshes what the landed files changed; otherwise
        silver and gold are built anew.  Every table is a stage with its own work, rows
        read and stored, time and errors.  One run record is appended to the run
        log, also when a stage fails.  Unless the gate only warns, failed checks
        fail the stages of their tables, and later layers don't run.
        """

        def load(spec: SourceSpec) -> int:
            self.load_bronze(spec, landed[spec.name])
            return landed[spec.name].count()

        def build(work, source) -> int:
            work()
            return source().count()

        steps: dict[str, list[tuple]] = {
            "bronze": [(f"bronze.{s.name}", lambda s=s: load(s), lambda s=s: self.bronze(s)) for s in (CLAIMS, MEMBERS, PROVIDERS)],
            "silver": [
                ("silver.member_claims", (lambda: self._refresh_member_claims()[1]) if incremental
                 else lambda: build(self._build_member_claims, lambda: self.bronze(CLAIMS)), self.member_claims),
                ("silver.claim_quality_metrics", self._refresh_metrics if incremental
                 else lambda: build(self._build_metrics, self.member_claims), self.claim_quality_metrics),
            ],
            "gold": [
                ("gold.monthly_cost_by_plan_state", self._refresh_monthly if incremental
                 else lambda: build(self._build_monthly, self.member_claims), self.monthly),
                ("gold.provider_specialty_summary", self._refresh_specialty if incremental
                 else lambda: build(self._build_specialty, self.member_claims), self.specialty),
            ],
        }
        started, run_id = _now(), uuid.uuid4().hex[:16]
        records: list[StageRecord] = []
        status = "failed"
        try:
            for layer in layers:
                for name, work, target in steps[layer]:
                    self._timed(records, name, work, target)
                self._apply_gate(layer, records[-len(steps[layer]):])
            status = "success"
        finally:
            self._log_run(run_id, pipeline_name, "all" if layers == LAYERS else ",".join(layers), started, status, records)
        return records

    def _timed(self, records: list[StageRecord], name: str, work, target) -> None:
        """Run one stage and count its rows; its record is in ``records`` even if it fails."""
        rec = StageRecord(name, _now())
        records.append(rec)
        t0 = time.perf_counter()
        try:
            rec.records_in = work()
            stored = target()
            rec.records_out = 0 if stored is None else stored.count()
            rec.records_dropped = max(0, rec.records_in - rec.records_out)
        except Exception as err:
            rec.fail(err)
            raise
        finally:
            rec.finished_at = _now()
            rec.duration_seconds = round(time.perf_counter() - t0, 3)

    def _apply_gate(self, layer: str, recs: list[StageRecord]) -> None:
        """Check a layer's tables; failed checks count for their table's stage, the time for the last one."""
        t0 = time.perf_counter()
        try:
            results = self.gate(layer, "off" if self.gate_mode == "off" else "warn")
            failed = {r["table_name"]: (r["n"], r["types"]) for r in results.filter(~F.col("success")).groupBy("table_name").agg(
                F.count(F.lit(1)).alias("n"), F.array_sort(F.collect_set("check_type")).alias("types")).collect()}
            errors = []
            for rec in recs:
                rec.checks_failed, types = failed.get(rec.stage.split(".", 1)[1], (0, []))
                if rec.checks_failed and self.gate_mode == "enforce":
                    errors.append(f"{rec.stage}: {', '.join(types)}")
                    rec.fail(quality.QualityGateError(f"data quality checks failed: {errors[-1]}"))
        except Exception as err:
            recs[-1].fail(err)
            raise
        finally:
            recs[-1].finished_at = _now()
            recs[-1].duration_seconds = round(recs[-1].duration_seconds + time.perf_counter() - t0, 3)
        if errors:
            raise quality.QualityGateError(f"data quality checks failed: {'; '.join(errors)}")

    def _log_run(self, run_id: str, name: str, layer: str, started: dt.datetime, status: str,
                 records: list[StageRecord]) -> None:
        stages = [
            (r.stage, r.started_at, r.finished_at, r.duration_seconds, r.records_in, r.records_out,
             r.records_dropped, r.error_count, r.status, r.errors)
            for r in records
        ]
        row = [(run_id, name, layer, started, _now(), status, stages)]
        self.spark.createDataFrame(row, RUN_LOG_SCHEMA).coalesce(1).write.mode("append").parquet(self.path("runs"))

    def run_log(self) -> DataFrame | None:
        return read_table(self.spark, self.path("runs"), RUN_LOG_SCHEMA)
