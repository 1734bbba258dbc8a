"""What large tables cost: which rows and columns are shuffled, stored or kept as state."""

import datetime as dt
import re

from pyspark.sql import functions as F

from claimflow.jobs.warehouse import load_all
from claimflow.operators import bronze, conform, features, keysets
from claimflow.plans.warehouse import Warehouse
from claimflow.schemas import CLAIMS, MEMBERS, PROVIDERS
from claimflow.sources.snapshots import SnapshotTable
from claimflow.sources.storage import DROP_SHUFFLES
from tests.test_warehouse_storage import batch, claim, landed


def shuffles(df) -> int:
    plan = df._jdf.queryExecution().executedPlan().toString()
    return plan.count("Exchange hashpartitioning")


def test_claims_are_not_shuffled_by_provider(spark):
    claims, members, providers = (spark.createDataFrame([], s.bronze_schema).repartition(2) for s in (CLAIMS, MEMBERS, PROVIDERS))
    plan = conform.member_claims(claims, members, providers)._jdf.queryExecution().executedPlan().toString()
    assert "hashpartitioning(provider_id" not in plan


def test_member_costs_shuffle_versions_not_months(spark):
    assert shuffles(features.member_cost_features(landed(spark, CLAIMS, 1, claim(1.0)))) == 2


def test_hashes_are_computed_after_the_shuffle(spark):
    plan = bronze.load_bronze(landed(spark, CLAIMS, 1, claim(1.0)), CLAIMS)._jdf.queryExecution().executedPlan().toString()
    assert plan.count("Exchange hashpartitioning") == 1
    assert "record_hash" not in plan.split("Exchange hashpartitioning")[1]


def test_late_loads_write_the_current_version_once(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    for day in (4, 3, 2, 1):
        wh.load_bronze(CLAIMS, landed(spark, CLAIMS, day, claim(float(day))))
    assert [r.billed_amount for r in wh.bronze(CLAIMS).collect()] == [4.0]
    assert len(list((tmp_path / "bronze" / "claims" / "current" / "data").iterdir())) == 1


def test_rows_outside_a_set_of_keys_are_not_shuffled(spark):
    rows = spark.range(1000).select(F.when(F.col("id") > 0, F.concat(F.lit("C"), "id")).alias("claim_id")).repartition(3)
    may, other = keysets.KeySet(rows.where("claim_id LIKE 'C1%'")).split(rows, F.col("claim_id"))
    found = {r.claim_id for r in may.collect()}
    assert {r.claim_id for r in rows.where("claim_id LIKE 'C1%' OR claim_id IS NULL").collect()} <= found and len(found) < 250
    assert may.count() + other.count() == 1000 and not found & {r.claim_id for r in other.collect()}
    assert shuffles(other) == 0


def test_many_landed_rows_give_the_same_tables(spark, tmp_path, monkeypatch):
    days = [landed(spark, CLAIMS, day, *[claim(float(day * (i % 3)), f"C{i}") for i in range(day, 9)], claim(1.0, None), claim(1.0, None)) for day in (1, 2, 3)]
    whole = days[0].unionByName(days[1]).unionByName(days[2])
    expected = sorted(map(repr, bronze.load_bronze(whole, CLAIMS).collect()))
    monkeypatch.setattr(bronze, "MANY_ROWS", 1)
    monkeypatch.setattr("claimflow.plans.warehouse.COMPACT_ROWS", 1)
    assert sorted(map(repr, bronze.load_bronze(whole, CLAIMS).collect())) == expected
    assert bronze.first_conflict(whole, CLAIMS, True) is None
    assert bronze.first_conflict(whole.unionByName(landed(spark, CLAIMS, 2, claim(77.0, "C5"))), CLAIMS, True).claim_id == "C5"
    wh = Warehouse(spark, str(tmp_path))
    for file in days:
        wh.load_bronze(CLAIMS, file)
        wh.bronze(CLAIMS)
        assert wh._new_since(CLAIMS) == [] and "record_hash" not in wh._current(CLAIMS).stored_columns()
    assert sorted(map(repr, wh.bronze(CLAIMS).collect())) == expected


def test_a_refresh_leaves_unchanged_claims_in_their_tasks(spark, tmp_path, monkeypatch):
    wh, plans, replace = Warehouse(spark, str(tmp_path)), [], SnapshotTable.replace
    load_all(wh, batch(spark, 1, claim(1.0), claim(2.0, "C2")))
    wh.build_silver()
    wh.load_bronze(CLAIMS, landed(spark, CLAIMS, 2, claim(3.0)))

    def noted(table, df, values, note=None):
        if table.path.endswith("member_claims"):
            plans.append(df._jdf.queryExecution().executedPlan().toString())
        replace(table, df, values, note)

    monkeypatch.setattr(SnapshotTable, "replace", noted)
    wh.refresh_silver()
    assert "getbit" in plans[0].split("Exchange hashpartitioning")[0] and "LeftAnti" not in plans[0]
    assert {(r.claim_id, r.billed_amount) for r in wh.member_claims().collect()} == {("C1", 3.0), ("C2", 2.0)}


def test_many_claims_are_joined_in_tasks_that_sort_in_memory(spark, monkeypatch):
    monkeypatch.setattr("claimflow.sources.storage.TASK_ROWS", 10)
    claims = bronze.load_bronze(landed(spark, CLAIMS, 1, claim(1.0), claim(2.0, "C2")), CLAIMS)
    members, providers = (spark.createDataFrame([], s.bronze_schema) for s in (MEMBERS, PROVIDERS))
    few, many = (conform.member_claims(claims, members, providers, rows) for rows in (20, 1000))
    plans = [df._jdf.queryExecution().executedPlan().toString() for df in (few, many)]
    assert [re.search(r"hashpartitioning\(member_id#\d+, 100\)", plan) is not None for plan in plans] == [False, True]
    assert plans[0].count("hashpartitioning(member_id") == plans[1].count("hashpartitioning(member_id")
    assert sorted(map(repr, few.collect())) == sorted(map(repr, many.collect()))


def test_loads_drop_the_shuffles_of_their_check(spark, tmp_path, monkeypatch):
    kept, check = [], bronze.first_conflict
    monkeypatch.setattr(bronze, "first_conflict", lambda *args: kept.append(spark.conf.get(DROP_SHUFFLES)) or check(*args))
    Warehouse(spark, str(tmp_path)).load_bronze(CLAIMS, landed(spark, CLAIMS, 1, claim(1.0)))
    assert kept == ["true"] and spark.conf.get(DROP_SHUFFLES) == "false"
