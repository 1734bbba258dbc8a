"""Incremental refreshes end equal to full rebuilds, and survive a restart."""

import os

from claimflow.jobs import layers as layer_jobs
from claimflow.jobs import warehouse as wh_jobs


def rows(df):
    return sorted((tuple(r) for r in df.collect()), key=repr)


def test_incremental_equals_full(spark, sf0001):
    wh = wh_jobs.build_until(spark, sf0001, layer_jobs.FIRST_LOAD_UNTIL, "test-refresh")
    wh_jobs.load_all(wh, wh_jobs._window(spark, sf0001, layer_jobs.FIRST_LOAD_UNTIL, None))
    wh.refresh_silver()
    wh.refresh_gold()
    assert rows(wh.member_claims()) == rows(layer_jobs.silver_member_claims(spark, sf0001))
    assert rows(wh.claim_quality_metrics()) == rows(layer_jobs.silver_claim_quality_metrics(spark, sf0001))
    assert rows(wh.monthly()) == rows(layer_jobs.gold_monthly_cost_by_plan_state(spark, sf0001))
    assert rows(wh.specialty()) == rows(layer_jobs.gold_provider_specialty_summary(spark, sf0001))
    assert wh.pending.current("gold") == []
    before = rows(wh.member_claims())
    assert wh.refresh_silver() == []
    assert rows(wh.member_claims()) == before


def test_restart_after_merge_recovers(spark, sf0001):
    got = wh_jobs.refresh_restart_recovery(spark, sf0001)
    assert rows(got) == rows(layer_jobs.gold_provider_specialty_summary(spark, sf0001))


def test_bronze_reload_is_a_no_op(spark, sf0001):
    from claimflow.schemas import CLAIMS

    wh = wh_jobs.new_warehouse(spark, "test-reload")
    batch = wh_jobs._window(spark, sf0001, None, None)
    wh.load_bronze(CLAIMS, batch["claims"])
    first = rows(wh.bronze(CLAIMS))
    wh.load_bronze(CLAIMS, batch["claims"])
    assert rows(wh.bronze(CLAIMS)) == first
    assert os.path.isdir(wh.path("bronze", "claims"))


def test_catch_up_by_landing_day_equals_full_build(spark, sf0001):
    import datetime as dt

    from pyspark.sql import functions as F

    start = "2026-06-27 23:59:59"
    wh = wh_jobs.build_until(spark, sf0001, start, "test-catch-up")
    later = wh_jobs._window(spark, sf0001, start, None)
    days = sorted({r[0] for r in later["claims"].select(F.to_date("landed_at")).distinct().collect()})[:3]
    assert days and all(isinstance(d, dt.date) for d in days)
    wh.catch_up(later, days)
    until = f"{days[-1].isoformat()} 23:59:59"
    full = wh_jobs.build_until(spark, sf0001, until, "test-catch-up-full")
    assert rows(wh.monthly()) == rows(full.monthly())
    assert rows(wh.member_claims()) == rows(full.member_claims())
    assert wh.pending.current("gold") == []
