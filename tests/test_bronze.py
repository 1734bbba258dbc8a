"""Bronze upsert against a brute-force file-by-file replay, plus its laws."""

import hashlib
import os

import pytest
from pyspark.sql import functions as F

from claimflow.operators import bronze
from claimflow.schemas import CLAIMS
from claimflow.sources.landed import read_landed_table
from tests.conftest import data_root


def _text(v):
    if v is None:
        return "<null>"
    return repr(v) if isinstance(v, float) else str(v)


def replay(rows):
    """Apply files one at a time in (landed_at, batch_file) order as upserts."""
    state = {}
    files = sorted({(r["landed_at"], r["batch_file"]) for r in rows})
    for landed_at, batch in files:
        in_file = {}
        for r in rows:
            if r["batch_file"] != batch:
                continue
            h = hashlib.sha256("||".join(_text(r[c]) for c in CLAIMS.columns).encode()).hexdigest()
            key = ("k", r["claim_id"]) if r["claim_id"] is not None else ("h", h)
            if key in in_file and in_file[key][0] != h:
                raise AssertionError("conflict")
            in_file[key] = (h, r)
        for key, (h, r) in in_file.items():
            if key not in state or state[key][0] != h:
                state[key] = (h, r, batch, landed_at)
    return {(h, r["claim_id"], batch, landed_at) for h, r, batch, landed_at in state.values()}


def bronze_keys(df):
    return {(r["record_hash"], r["claim_id"], r["source_file"], r["ingested_at"]) for r in df.collect()}


def test_matches_sequential_replay(spark, sf0001):
    landed = read_landed_table(spark, os.path.join(sf0001, "claims.parquet"), CLAIMS)
    assert bronze_keys(bronze.load_bronze(landed, CLAIMS)) == replay([r.asDict() for r in landed.collect()])


def test_odd_rows_fail_on_conflicts_and_match_replay_without_them(spark):
    landed = read_landed_table(spark, os.path.join(data_root(), "odd", "claims.parquet"), CLAIMS)
    with pytest.raises(Exception, match="conflicting claims rows"):
        bronze.load_bronze(landed, CLAIMS).collect()
    content = F.struct(*CLAIMS.columns)
    bad = (landed.filter(F.col("claim_id").isNotNull()).groupBy("claim_id", "batch_file")
           .agg(F.count_distinct(content).alias("n")).filter("n > 1").select("claim_id"))
    clean = landed.join(bad, "claim_id", "left_anti")
    assert bronze_keys(bronze.load_bronze(clean, CLAIMS)) == replay([r.asDict() for r in clean.collect()])


def _rows(spark, data):
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLAIMS.schema.fields)
    df = spark.createDataFrame(data, f"{schema}, batch_file string, landed_at string")
    return df.withColumn("landed_at", F.col("landed_at").cast("timestamp"))


def claim(cid, paid, batch, at, member="M1"):
    """A made-up landed claim row for these tests."""
    return (cid, member, "P1", "2025-01-05", "A00", "11111", 100.0, paid, "PAID", batch, at)


def test_reverted_content_takes_the_latest_change(spark):
    rows = _rows(spark, [claim("C1", 10.0, "f1", "2025-01-01 00:00:00"), claim("C1", 20.0, "f2", "2025-01-02 00:00:00"),
                         claim("C1", 10.0, "f3", "2025-01-03 00:00:00"), claim("C1", 10.0, "f4", "2025-01-04 00:00:00")])
    out = bronze.load_bronze(rows, CLAIMS).collect()
    assert len(out) == 1
    assert out[0]["paid_amount"] == 10.0 and out[0]["source_file"] == "f3"


def test_reload_and_incremental_change_nothing(spark):
    first = _rows(spark, [claim("C1", 10.0, "f1", "2025-01-01 00:00:00"), claim("C2", 5.0, "f1", "2025-01-01 00:00:00")])
    base = bronze.load_bronze(first, CLAIMS)
    again = bronze.load_bronze(first, CLAIMS, existing=base)
    assert sorted(map(tuple, base.collect())) == sorted(map(tuple, again.collect()))


def test_conflicting_rows_in_one_file_fail(spark):
    rows = _rows(spark, [claim("C1", 10.0, "f1", "2025-01-01 00:00:00"), claim("C1", 11.0, "f1", "2025-01-01 00:00:00")])
    with pytest.raises(Exception, match="conflicting claims rows"):
        bronze.load_bronze(rows, CLAIMS).collect()


def test_identical_rows_in_one_file_count_once(spark):
    rows = _rows(spark, [claim("C1", 10.0, "f1", "2025-01-01 00:00:00")] * 3
                 + [claim(None, 1.0, "f1", "2025-01-01 00:00:00")] * 2
                 + [claim(None, 1.0, "f2", "2025-01-02 00:00:00")])
    out = bronze.load_bronze(rows, CLAIMS).collect()
    assert len(out) == 2
    null_row = [r for r in out if r["claim_id"] is None][0]
    assert null_row["source_file"] == "f1"


def test_merge_stats_laws(spark, sf0001):
    landed = read_landed_table(spark, os.path.join(sf0001, "claims.parquet"), CLAIMS)
    stats = bronze.merge_stats(landed, CLAIMS)
    total = stats.agg(F.sum("rows_in"), F.sum("inserted")).collect()[0]
    assert total[0] == landed.count()
    assert total[1] == bronze.load_bronze(landed, CLAIMS).count()
