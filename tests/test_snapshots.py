"""Stored tables change all at once; upserts by any keys; what a masked table shows. All rows are made up."""

import datetime as dt
import hashlib
import hmac
import re

import pytest
from pyspark.sql import functions as F

from claimflow.operators import masking, merge
from claimflow.sources import storage
from claimflow.sources.snapshots import SnapshotTable

JAN, FEB, MAR = dt.date(2025, 1, 1), dt.date(2025, 2, 1), dt.date(2025, 3, 1)


def months(spark, *rows):
    return spark.createDataFrame(list(rows), "claim_month date, n int")


def held(table):
    return sorted((tuple(r) for r in table.read().collect()), key=repr)


def test_replaced_months_and_stops_in_between(spark, tmp_path, monkeypatch):
    first = months(spark, (JAN, 1), (FEB, 2), (FEB, 3), (None, 4))
    table = SnapshotTable(spark, str(tmp_path / "t"), first.schema, "claim_month")
    assert table.read() is None
    table.write(first)
    before = held(table)
    with pytest.raises(ValueError, match="outside"):
        table.replace(months(spark, (FEB, 9), (MAR, 9)), [FEB])
    assert held(table) == before
    # Stopped when the new rows are written but not yet named: readers see the old table, and a rerun completes it.
    commit = SnapshotTable._commit
    monkeypatch.setattr(SnapshotTable, "_commit", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    fresh = months(spark, (JAN, 7), (None, 8))
    with pytest.raises(OSError):
        table.replace(fresh, [JAN, FEB, None])
    assert held(table) == before
    monkeypatch.setattr(SnapshotTable, "_commit", commit)
    for listed in ([JAN, FEB, None], [None, FEB, JAN, FEB]):
        table.replace(fresh, listed)
        assert held(table) == [(None, 8), (JAN, 7)]
    assert set(table.values()) == {JAN, None}
    table.replace(months(spark), [])
    table.replace(table.read().where(F.col("n") == 7).withColumn("n", F.lit(6)), [JAN])
    assert held(table) == [(None, 8), (JAN, 6)]
    table.write(months(spark))
    assert held(table) == []


SCHEMA = "a string, b string, x string, batch_file string, landed_at timestamp"


def landed(spark, day, *rows):
    at = dt.datetime(2025, 1, day)
    return spark.createDataFrame([(*r, f"f{day}", at) for r in rows], SCHEMA)


@pytest.mark.parametrize("partition", [None, "b"])
def test_upsert_by_two_keys(spark, tmp_path, partition):
    files = [
        landed(spark, 1, ("1", "p", "old"), ("1", "q", "old"), ("1", None, "u"), ("1", None, "v"), (" 1", "p", "other")),
        landed(spark, 2, ("1", "p", "new"), ("1", "p", "new"), ("1", None, "u"), ("2", "r", None)),
    ]
    table = SnapshotTable(spark, str(tmp_path / "t"), files[0].schema, partition)
    with pytest.raises(ValueError):
        merge.upsert(table, files[0], [])
    assert table.read() is None
    expected = {("1", "p", "new", "f2"), ("1", "q", "old", "f1"), ("1", None, "u", "f2"), ("1", None, "v", "f1"), (" 1", "p", "other", "f1"), ("2", "r", None, "f2")}
    for file in (*files, files[1]):
        merge.upsert(table, file, ["a", "b"])
    assert sorted((r[:4] for r in table.read().collect()), key=repr) == sorted(expected, key=repr)
    with pytest.raises(Exception, match="different rows for one a, b in file f3"):
        merge.upsert(table, landed(spark, 3, ("1", "p", "x"), ("1", "p", "y")), ["a", "b"])
    assert table.read().count() == 6


def test_masked_claims(spark, sf0001, capsys):
    from claimflow.jobs.layers import silver_member_claims

    mc = silver_member_claims(spark, sf0001)
    with pytest.raises(ValueError):
        masking.deidentify(mc, "")
    masked = masking.deidentify(mc, "made-up secret")
    masked.explain("extended")
    shown = capsys.readouterr().out
    padded = b"made-up secret".ljust(64, b"\0")
    assert "member_key" in shown
    assert not any(t in shown for t in ("made-up secret", bytes(b ^ 0x36 for b in padded).hex().upper(), bytes(b ^ 0x5C for b in padded).hex().upper()))
    ids = {r.claim_id: r.member_id for r in mc.collect()}
    rows = masked.collect()
    assert len(rows) == len(ids) > 0
    assert all(r.member_key == hmac.new(b"made-up secret", ids[r.claim_id].encode(), hashlib.sha256).hexdigest() for r in rows)
    assert not {"member_id", "member_name", "member_city", "date_of_birth"} & set(masked.columns)


def test_writes_drop_their_shuffle_files(spark, tmp_path):
    def shuffled():
        files = spark._jvm.org.apache.spark.SparkEnv.get().blockManager().diskBlockManager().getAllFiles().mkString(" ")
        return set(re.findall(r"shuffle_\w+\.data", files))

    rows = spark.range(1000).repartition(5, "id")
    before = shuffled()
    storage.stage(spark, rows, rows.schema, "rows")
    SnapshotTable(spark, str(tmp_path), rows.schema).write(rows)
    assert shuffled() <= before
    assert spark.conf.get(storage.DROP_SHUFFLES) == "false"
