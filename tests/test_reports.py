"""Report operators over small gold marts with the expected rows written out."""

from __future__ import annotations

import datetime as dt

import pytest

from claimflow.operators import reports

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def rows(df):
    return [tuple(r) for r in df.collect()]


@pytest.fixture(scope="module")
def monthly(spark):
    return spark.createDataFrame(
        [
            (JAN, "PLAN_GOLD", "TX", 4, 300.0, 150.0, 0.5),
            (FEB, "PLAN_GOLD", "TX", 2, 100.0, 90.0, 0.9),
            (FEB, "", "CA", 1, 400.0, 200.0, 0.5),
            (None, None, "NY", 3, 200.0, None, None),
        ],
        "claim_month date, plan_id string, member_state string, total_claims long, "
        "total_billed_amount double, total_paid_amount double, paid_to_billed_ratio double",
    )


@pytest.fixture(scope="module")
def specialty(spark):
    return spark.createDataFrame(
        [
            (JAN, "Cardiology", 3, 10, 1, 500.0, 50.0),
            (FEB, "Cardiology", 5, 10, 2, 300.0, 10.0),
            (JAN, "Radiology", 2, 4, 0, 900.0, 25.0),
            (JAN, None, 1, 1, 0, None, None),
        ],
        "claim_month date, provider_specialty string, distinct_providers long, total_claims long, "
        "high_cost_claim_count long, total_paid_amount double, average_patient_responsibility double",
    )


def test_cost_breakdown_since_leaves_out_earlier_and_unknown_months(monthly):
    assert rows(reports.cost_breakdown_since(monthly, "2025-02-01")) == [
        (FEB, "", "CA", 1, 200.0, 0.5),
        (FEB, "PLAN_GOLD", "TX", 2, 90.0, 0.9),
    ]


def test_top_specialties_by_paid(specialty):
    assert rows(reports.top_specialties_by_paid(specialty, 2)) == [("Radiology", 900.0, 0, 4), ("Cardiology", 800.0, 3, 20)]


def test_monthly_series_keeps_the_earliest_months(monthly):
    assert rows(reports.monthly_series(monthly)) == [("2025-01", 300.0, 150.0, 4), ("2025-02", 500.0, 290.0, 3)]
    assert rows(reports.monthly_series(monthly, 1)) == [("2025-01", 300.0, 150.0, 4)]


def test_billed_by_plan_joins_blank_and_missing_plans(monthly):
    assert rows(reports.billed_by_plan(monthly)) == [("Unknown", 600.0, 0.6), ("PLAN_GOLD", 400.0, 0.4)]


def test_specialty_leaderboard(specialty):
    assert rows(reports.specialty_leaderboard(specialty)) == [
        ("Cardiology", 5, 20, 800.0, 1400.0, 40.0, 70.0, 800 / 1400),
        ("Radiology", 2, 4, 900.0, 1000.0, 225.0, 250.0, 0.9),
        ("Unknown", 1, 1, 0.0, 0.0, 0.0, 0.0, 0.0),
    ]
