"""Restated months and providers' cost indexes on claims made up for the tests."""

import datetime as dt
import math

from claimflow.jobs import common, layers
from claimflow.operators import history, reports

JAN, FEB = dt.date(2025, 1, 1), dt.date(2025, 2, 1)


def test_restatement_causes(spark):
    schema = "claim_id string, claim_month date, paid_amount double"
    old = [("same", JAN, 5.0), ("price", JAN, 10.0), ("gone", FEB, 7.5), ("moved", JAN, 20.0), ("undated", None, 3.0)]
    new = [("same", JAN, 5.0), ("price", JAN, 8.25), ("moved", FEB, 21.0), ("undated", JAN, 3.0), ("fresh", None, 1.0)]
    got = history.restatement_causes(spark.createDataFrame(old, schema), spark.createDataFrame(new, schema))
    assert set(map(tuple, got.collect())) == {
        (JAN, "repriced", 1, -1.75), (FEB, "withdrawn", 1, -7.5), (JAN, "moved_out", 1, -20.0), (FEB, "moved_in", 1, 21.0),
        (None, "moved_out", 1, -3.0), (JAN, "moved_in", 1, 3.0), (None, "new", 1, 1.0),
    }


def test_provider_cost_index(spark):
    rows = [("A", "s", " X", "PAID", 10.0), ("A", "s", "X", "PAID", 20.0), ("B", "t", "X ", "PAID", 60.0), ("B", "t", None, "PAID", 4.0),
            ("C", None, None, "PAID", 0.0), ("B", "t", "X", "DENIED", 999.0), ("Z", "t", "free", "PAID", 0.0)]
    schema = "provider_id string, provider_specialty string, procedure_code string, claim_status string, paid_amount double"
    got = reports.provider_cost_index(spark.createDataFrame(rows, schema))
    assert set(map(tuple, got.collect())) == {
        ("A", "s", 2, 30.0, 60.0, 0.5), ("B", "t", 2, 64.0, 32.0, 2.0), ("C", None, 1, 0.0, 2.0, 0.0), ("Z", "t", 1, 0.0, 0.0, None)}


def test_sums_over_landed_claims(spark, sf0001):
    index = layers.provider_cost_index(spark, sf0001).selectExpr("sum(total_paid)", "sum(expected_paid)").first()
    assert math.isclose(*index, rel_tol=1e-9)
    change = layers.restatement_causes(spark, sf0001).selectExpr("sum(paid_change)").first()[0]
    then, now = (common.layers(spark, sf0001, until).member_claims.selectExpr("sum(paid_amount)").first()[0]
                 for until in (layers.FIRST_LOAD_UNTIL, None))
    assert change and math.isclose(change, now - then, abs_tol=0.01)
