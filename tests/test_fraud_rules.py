"""Boundary cases of the audit and dashboard fraud rules on hand-built claims."""

import datetime as dt

from pyspark.sql import functions as F

from claimflow.operators import fraud
from claimflow.schemas import MEMBER_CLAIMS_SCHEMA

D0 = dt.date(2025, 3, 1)


def mc(spark, rows):
    """Silver-shaped rows from (claim_id, member, provider, specialty, date, procedure, status, billed).

    All claims in this module are made up for the tests.
    """
    full = []
    for cid, member, provider, spec, day, proc, status, billed in rows:
        r = {f.name: None for f in MEMBER_CLAIMS_SCHEMA.fields}
        r.update(claim_id=cid, member_id=member, provider_id=provider, provider_specialty=spec, service_date=day,
                 procedure_code=proc, claim_status=status, billed_amount=billed, paid_amount=0.0)
        full.append(tuple(r[f.name] for f in MEMBER_CLAIMS_SCHEMA.fields))
    return spark.createDataFrame(full, MEMBER_CLAIMS_SCHEMA)


def ids(df):
    return sorted(r["claim_id"] for r in df.select("claim_id").collect())


def test_duplicate_windows_differ_between_rule_sets(spark):
    rows = []
    for gap in (0, 6, 7, 8):
        m = f"M{gap}"
        rows += [(f"{m}a", m, "P", "S", D0, "X", "PAID", 10.0),
                 (f"{m}b", m, "P", "S", D0 + dt.timedelta(days=gap), "X", "PAID", 10.0)]
    rows += [("Da", "MD", "P", "S", D0, "X", "PAID", 10.0), ("Db", "MD", "P", "S", D0, "X", "DENIED", 10.0)]
    rows += [("Na", "MN", "P", "S", None, "X", "PAID", 10.0), ("Nb", "MN", "P", "S", None, "X", "PAID", 10.0)]
    df = mc(spark, rows)
    assert ids(fraud.duplicate_7d(df)) == ["M0a", "M0b", "M6b", "Na", "Nb"]
    assert ids(fraud.feed_duplicate(df, None)) == ["Da", "Db", "M0a", "M0b", "M6b", "M7b"]


def test_provider_volume_thresholds(spark):
    rows = []
    for n in (9, 10, 19, 20):
        rows += [(f"P{n}-{i:02d}", f"M{i}", f"P{n}", "S", D0, "X", "PAID", 10.0) for i in range(n)]
    df = mc(spark, rows)
    sev = {r["provider_id"]: r["severity"] for r in fraud.provider_volume(df).collect()}
    assert sev == {"P10": "high", "P19": "high", "P20": "critical"}
    feed = {r["provider_id"]: r["severity"] for r in fraud.feed_provider_volume(df, None).collect()}
    assert feed == {"P10": "HIGH", "P19": "HIGH", "P20": "CRITICAL"}


def test_amount_anomaly_boundaries(spark):
    rows = [(f"A{i}", f"M{i}", "P", "Ten", D0, "X", "PAID", 100.0) for i in range(10)]
    rows += [("A-big", "MB", "P", "Ten", D0, "X", "PAID", 1000.0)]
    rows += [(f"B{i}", f"N{i}", "P", "TwentySix", D0, "X", "PAID", 100.0) for i in range(26)]
    rows += [("B-big", "NB", "P", "TwentySix", D0, "X", "PAID", 1000.0)]
    rows += [("C1", "O1", "P", "Flat", D0, "X", "PAID", 50.0), ("C2", "O2", "P", "Flat", D0, "X", "PAID", 50.0)]
    df = mc(spark, rows)
    audit = {r["claim_id"]: (r["severity"], r["z_score"]) for r in fraud.amount_anomaly(df).collect()}
    assert audit == {"A-big": ("high", 3.16), "B-big": ("critical", 5.1), "C1": ("critical", None),
                     "C2": ("critical", None)}
    assert ids(fraud.feed_amount_anomaly(df, None)) == ["A-big", "B-big"]


def test_feed_caps_and_counts(spark):
    rows = [(f"C{i:04d}", f"M{i % 150}", f"P{i % 5}", "S", D0, "X", "PAID", 10.0) for i in range(600)]
    rows += [(f"Z{i:03d}", f"Q{i}", "PZ", f"S{i}", D0, "Y", "PAID", 10.0) for i in range(60)]
    df = mc(spark, rows)
    feed = fraud.fraud_feed(df)
    assert feed.count() == 200
    assert feed.filter(F.col("fraud_type") == "AMOUNT_ANOMALY").count() == 0
    counts = {r["fraud_type"]: (r["flags"], r["total"], r["percent"]) for r in fraud.fraud_feed_counts(df).collect()}
    assert counts["DUPLICATE_CLAIM"] == (100, 200, 50.0)
    assert counts["AMOUNT_ANOMALY"] == (0, 200, 0.0)
    page = fraud.fraud_feed_page(feed, "HIGH_VOLUME_PROVIDER", 2).collect()
    assert [r["rank"] for r in page] == list(range(126, 151))


def test_statistics_are_broadcast(spark, capsys):
    rows = [(f"C{i}", "P", "n", "lab", None, 50.0 + i) for i in range(50)]
    mc = spark.createDataFrame(rows, "claim_id string, provider_id string, provider_name string, provider_specialty string, "
                                     "service_date date, billed_amount double")
    fraud.amount_anomaly(mc).explain()
    plan = capsys.readouterr().out
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan
