"""Histories that grow file by file, reserves and cost features. All rows are made up for the tests."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import features, history, reports
from claimflow.plans.warehouse import Warehouse
from claimflow.schemas import CLAIMS, MEMBER_CLAIMS_SCHEMA, MEMBERS

JAN, FEB, MAR, APR = (dt.date(2025, m, 1) for m in range(1, 5))


def landed(spark, spec, day, *rows):
    df = spark.createDataFrame([tuple(r.get(c) for c in spec.schema.names) for r in rows], spec.schema)
    return df.withColumn("batch_file", F.lit(f"f{day:%m%d}")).withColumn("landed_at", F.lit(dt.datetime(day.year, day.month, day.day)))


def member(plan, member_id="M"):
    return {"member_id": member_id, "plan_id": plan}


def spans(wh):
    return [(r.member_id, r.version, r.plan_id, r.valid_from.date(), r.valid_to and r.valid_to.date(), r.is_current)
            for r in wh.history(MEMBERS).orderBy("member_id", "version").collect()]


def test_history_grows_file_by_file(spark, tmp_path):
    files = [landed(spark, MEMBERS, day, *rows) for day, rows in (
        (JAN, [member("a"), member("a"), member("x", None), member("k", "N")]), (FEB, [member("b")]), (MAR, [member("b"), member(None, "N")]), (APR, [member("a")]))]
    expected = [("M", 1, "a", JAN, FEB, False), ("M", 2, "b", FEB, APR, False), ("M", 3, "a", APR, None, True),
                ("N", 1, "k", JAN, MAR, False), ("N", 2, None, MAR, None, True)]
    for name, order in (("in order", (0, 1, 2, 3)), ("late and again", (0, 2, 1, 3, 3))):
        wh = Warehouse(spark, str(tmp_path / name))
        wh.refresh_history(MEMBERS)
        assert spans(wh) == []
        for k in order:
            wh.load_bronze(MEMBERS, files[k])
            wh.refresh_history(MEMBERS)
        assert spans(wh) == expected
        current = {(r.member_id, r.plan_id, r.ingested_at) for r in wh.bronze(MEMBERS).where("member_id IS NOT NULL").collect()}
        assert current == {(r.member_id, r.plan_id, r.valid_from) for r in wh.history(MEMBERS).where("is_current").collect()}


def test_several_changes_in_one_load(spark, tmp_path):
    wh = Warehouse(spark, str(tmp_path))
    wh.load_bronze(MEMBERS, landed(spark, MEMBERS, JAN, member("a")))
    wh.refresh_history(MEMBERS)
    wh.load_bronze(MEMBERS, landed(spark, MEMBERS, FEB, member("b")).unionByName(landed(spark, MEMBERS, MAR, member("c"))))
    wh.refresh_history(MEMBERS)
    assert [s[1:5] for s in spans(wh)] == [(1, "a", JAN, FEB), (2, "b", FEB, MAR), (3, "c", MAR, None)]


def test_reserves(spark):
    rows = [(JAN, JAN, 0, 100.0), (JAN, FEB, 1, 150.0), (JAN, MAR, 2, 165.0), (FEB, FEB, 0, 100.0), (FEB, MAR, 1, 250.0), (MAR, MAR, 0, 10.0),
            (APR, MAR, -1, 7.0)]
    triangle = spark.createDataFrame(rows, "service_month date, as_of_month date, development_months long, paid_to_date double")
    got = {r.service_month: (round(r.factor_to_ultimate, 9), r.projected_paid, r.reserve) for r in history.reserves(triangle).collect()}
    assert got == {JAN: (1.0, 165.0, 0.0), FEB: (1.1, 275.0, 25.0), MAR: (2.2, 22.0, 12.0)}
    assert history.reserves(triangle.limit(0)).collect() == []


def claim(claim_id, service, paid, provider="P"):
    return {"claim_id": claim_id, "member_id": "M", "provider_id": provider, "service_date": service, "paid_amount": paid}


def test_features_know_nothing_of_later_files(spark):
    files = [landed(spark, CLAIMS, JAN, claim("1", "2025-01-01", 10.0), claim("old", "2024-02-01", 5.0), claim("2", "no date", 1.0)),
             landed(spark, CLAIMS, FEB, claim("1", "2025-01-01", 250.0), claim("3", "2025-02-01", 1.5, "Q")),
             landed(spark, CLAIMS, MAR, claim("3", "2025-02-01", -1.0, "Q"))]
    every = files[0].unionByName(files[1]).unionByName(files[2])
    got = sorted(map(tuple, features.member_cost_features(every).collect()))
    assert got == [(JAN, "M", 2, 1, 0, 15.0, 10.0, 0.0), (FEB, "M", 2, 2, 1, 251.5, 251.5, 0.0), (MAR, "M", 1, 1, 1, 250.0, 250.0, None)]
    earlier = sorted(map(tuple, features.member_cost_features(files[0].unionByName(files[1])).collect()))
    assert [r[:-1] for r in earlier] == [r[:-1] for r in got[:2]]
    assert features.member_cost_features(every.limit(0)).collect() == []


def test_quarterly_report_counts_what_it_leaves_out(spark):
    good = {"claim_id": "1", "member_id": "M", "provider_id": "P", "member_name": "n", "provider_name": "n", "plan_id": "A", "claim_month": JAN,
            "claim_status": "PAID", "npi": "1234567890", "paid_amount": 1.25}
    rows = [good, good | {"claim_month": MAR, "billed_amount": 2.0}, good | {"npi": "12"}, good | {"claim_month": None}, good | {"plan_id": None}]
    mc = spark.createDataFrame([tuple(r.get(c) for c in MEMBER_CLAIMS_SCHEMA.names) for r in rows], MEMBER_CLAIMS_SCHEMA)
    assert set(map(tuple, reports.quarterly_report(mc).collect())) == {
        (JAN, "A", 2, 1, 2.0, 2.5, 1), (None, "A", 0, 0, 0.0, 0.0, 1), (JAN, None, 0, 0, 0.0, 0.0, 1)}
