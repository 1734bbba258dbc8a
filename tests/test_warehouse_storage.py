"""Bronze tables take files late, again and in any order; runs record their failures."""

import datetime as dt

import pytest
from pyspark.sql import functions as F

from claimflow.jobs.warehouse import load_all
from claimflow.operators import bronze, fraud, marts, reports
from claimflow.operators.bronze import ConflictingRowsError
from claimflow.plans.warehouse import Warehouse
from claimflow.schemas import CLAIMS, MEMBERS, PROVIDERS
from claimflow.sources.snapshots import SnapshotTable


def landed(spark, spec, day, *rows):
    """Rows of one landed file; each gives some columns, the others are null."""
    names = spec.schema.names
    df = spark.createDataFrame([tuple(r.get(c) for c in names) for r in rows], spec.schema)
    return df.withColumn("batch_file", F.lit(f"f{day}")).withColumn("landed_at", F.lit(dt.datetime(2025, 1, day)))


def claim(amount, claim_id="C1"):
    return {"claim_id": claim_id, "member_id": "M", "provider_id": "P", "service_date": "2025-01-01",
            "billed_amount": amount, "paid_amount": 1.0, "claim_status": "PAID"}


def test_order_of_loads_and_reloads_do_not_matter(spark, tmp_path):
    files = [landed(spark, CLAIMS, day, claim(amount)) for day, amount in ((1, 5.0), (2, 6.0), (3, 5.0))]
    for i, order in enumerate([(0, 1, 2), (0, 2, 1), (2, 1, 0, 0, 1)]):
        wh = Warehouse(spark, str(tmp_path / f"w{i}"))
        for k in order:
            before = {f.name for f in (tmp_path / f"w{i}").rglob("*.parquet")}
            wh.load_bronze(CLAIMS, files[k])
            assert before <= {f.name for f in (tmp_path / f"w{i}").rglob("*.parquet")}
        assert [(r.billed_amount, r.source_file) for r in wh.bronze(CLAIMS).collect()] == [(5.0, "f3")]


def test_conflicting_rows_are_not_written(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    with pytest.raises(ConflictingRowsError):
        wh.load_bronze(CLAIMS, landed(spark, CLAIMS, 1, claim(1.0), claim(2.0)))
    assert wh.bronze(CLAIMS) is None


def batch(spark, day, *claims):
    return {"claims": landed(spark, CLAIMS, day, *claims), "members": landed(spark, MEMBERS, day, {"member_id": "M"}),
            "providers": landed(spark, PROVIDERS, day, {"provider_id": "P"})}


def test_incremental_runs_keep_all_rejects_and_log_failures(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.run(batch(spark, 1, claim(1.0), claim(2.0, None)))
    records = wh.run(batch(spark, 2, claim(3.0, "C2"), claim(4.0, None)))
    assert wh.member_claims().count() + wh.claims_rejects().count() == wh.bronze(CLAIMS).count() == 4
    assert all(r.status == "success" and r.duration_seconds > 0 for r in records)
    assert wh.monthly().agg(F.sum("total_claims")).first()[0] == 2
    with pytest.raises(ConflictingRowsError):
        wh.run(batch(spark, 3, claim(1.0), claim(2.0)), layers=("bronze",))
    last = wh.run_log().orderBy(F.desc("started_at")).first()
    assert (last.status, last.layer, last.stages[-1].stage, last.stages[-1].status) == ("failed", "bronze", "bronze.claims", "failed")
    assert last.stages[-1].finished_at is not None and "conflicting" in last.stages[-1].errors[0]


def test_late_files_reach_silver_and_gold(spark, tmp_path):
    files = [
        batch(spark, 1, claim(1.0), claim(2.0, "C2")),
        batch(spark, 2, claim(5.0), claim(6.0, "C3")),
        batch(spark, 3, claim(7.0, "C2"), claim(8.0, "C4")),
    ]
    files[1]["members"] = landed(spark, MEMBERS, 2, {"member_id": "M", "first_name": "Late"})
    files[2]["members"] = landed(spark, MEMBERS, 3, {"member_id": "N"})
    late, full = Warehouse(spark, str(tmp_path / "late")), Warehouse(spark, str(tmp_path / "full"))
    for wh, first in ((late, (0, 2)), (full, (0, 1, 2))):
        for k in first:
            load_all(wh, files[k])
        wh.build_silver()
        wh.build_gold()
    load_all(late, files[1])
    late.refresh_silver()
    late.refresh_gold()
    for table in ("member_claims", "claim_quality_metrics", "claims_rejects", "monthly", "specialty"):
        assert sorted(map(repr, getattr(late, table)().collect())) == sorted(map(repr, getattr(full, table)().collect()))
    assert late.member_claims().count() == 4
    assert late.refresh_silver() == []


def test_gate_sees_the_columns_that_files_have(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.run(batch(spark, 1, claim(1.0)))

    def columns_fit() -> dict[str, bool]:
        return {r.table_name: r.success for r in wh.gate("gold", "warn").where("column_name is null").collect()}

    assert all(columns_fit().values())
    wrong = wh.monthly().withColumn("extra", F.lit(1))
    SnapshotTable(spark, wh.path("gold", "monthly_cost_by_plan_state"), wrong.schema, "claim_month").write(wrong)
    assert columns_fit() == {"monthly_cost_by_plan_state": False, "provider_specialty_summary": True}


def test_equal_amounts_have_no_deviation(spark):
    rows = [(f"C{i}", "P", "n", "lab", dt.date(2025, 1, 1), 50.10) for i in range(21)]
    mc = spark.createDataFrame(
        rows, "claim_id string, provider_id string, provider_name string, provider_specialty string, service_date date, billed_amount double"
    ).repartition(7)
    found = fraud.amount_anomaly(mc).collect()
    assert len(found) == 21 and all(r.severity == "critical" and r.z_score is None for r in found)


def test_small_shares_are_not_cut(spark):
    monthly = spark.createDataFrame([("a", 0.37), ("b", 987_654.0)], "plan_id string, total_billed_amount double")
    shares = {r.plan: r.share for r in reports.billed_by_plan(monthly).collect()}
    assert shares["a"] == pytest.approx(0.37 / 987_654.37, rel=1e-12)


def test_empty_ids_count_as_members(spark):
    mc = spark.createDataFrame([("m", "p", "s", "", "x"), ("m", "p", "s", "a", "x")],
                               "claim_month string, plan_id string, member_state string, member_id string, provider_id string")
    assert marts.approx_monthly_distinct(mc).first().distinct_members == 2


def test_a_corrected_file_under_its_old_name(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    file = landed(spark, CLAIMS, 1, claim(5.0), claim(1.0, "C2"))
    wh.load_bronze(CLAIMS, file)
    same_time = landed(spark, CLAIMS, 1, claim(6.0))
    with pytest.raises(ConflictingRowsError):
        wh.load_bronze(CLAIMS, same_time)
    assert {(r.claim_id, r.billed_amount) for r in wh.bronze(CLAIMS).collect()} == {("C1", 5.0), ("C2", 1.0)}
    wh.load_bronze(CLAIMS, same_time.withColumn("landed_at", F.lit(dt.datetime(2025, 1, 4))))
    assert {(r.claim_id, r.billed_amount) for r in wh.bronze(CLAIMS).collect()} == {("C1", 6.0), ("C2", 1.0)}


def test_stored_versions_and_later_loads_equal_the_whole_history(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    files = [landed(spark, CLAIMS, day, claim(a), claim(b, "C2"), claim(c, None))
             for day, a, b, c in ((1, 1.0, 1.0, 1.0), (3, 1.0, 2.0, 1.0), (4, 2.0, 2.0, 3.0), (5, 1.0, 3.0, 3.0), (2, 9.0, 2.0, 1.0))]
    everything = files[0].limit(0)
    for file in files:  # the last one comes late
        wh.load_bronze(CLAIMS, file)
        everything = everything.unionByName(file)
        whole = bronze.load_bronze(everything, CLAIMS)
        assert sorted(map(repr, wh.bronze(CLAIMS).collect())) == sorted(map(repr, whole.collect()))
        assert len(wh._new_since(CLAIMS)) == (0 if file in (files[0], files[-1]) else files.index(file))


def test_each_stage_fails_under_its_own_name(spark, tmp_path, monkeypatch):
    wh = Warehouse(spark, str(tmp_path))
    wh.run(batch(spark, 1, claim(1.0)))
    build = marts.provider_specialty_summary
    monkeypatch.setattr(marts, "provider_specialty_summary", lambda mc: build(mc).withColumn("total_claims", F.raise_error(F.lit("no disk")).cast("long")))
    with pytest.raises(Exception, match="no disk"):
        wh.run(batch(spark, 2, claim(3.0)))
    stages = wh.run_log().orderBy(F.desc("started_at")).first().stages
    assert [(s.stage, s.status) for s in stages][-2:] == [("gold.monthly_cost_by_plan_state", "success"), ("gold.provider_specialty_summary", "failed")]
    monkeypatch.setattr(marts, "provider_specialty_summary", build)
    records = wh.run(batch(spark, 2, claim(3.0)), layers=("gold",))
    assert [r.records_in for r in records] == [1, 1]
    assert wh.specialty().first().total_claims == 1 and wh.pending.current("gold") == []
