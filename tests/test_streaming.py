"""Streaming bronze ingestion equals the batch load, across a stop and restart."""

import datetime as dt
import os

from pyspark.sql import functions as F

from claimflow.operators import bronze
from claimflow.plans.warehouse import Warehouse
from claimflow.schemas import CLAIMS
from claimflow.streaming.bronze_stream import start_bronze_stream


def _land(spark, folder, rows, landed_at):
    """Write one landed file (made-up claims for the test) with its landing time as mtime."""
    schema = ", ".join(f"{f.name} {f.dataType.simpleString()}" for f in CLAIMS.schema.fields)
    df = spark.createDataFrame(rows, schema).withColumn("batch_file", F.lit(os.path.basename(folder))).withColumn(
        "landed_at", F.lit(landed_at).cast("timestamp"))
    df.coalesce(1).write.mode("overwrite").parquet(folder)
    stamp = dt.datetime.fromisoformat(landed_at).replace(tzinfo=dt.timezone.utc).timestamp()
    for f in os.listdir(folder):
        os.utime(os.path.join(folder, f), (stamp, stamp))
    return df


def test_stream_with_restart_equals_batch(spark, tmp_path):
    landing = tmp_path / "landing"
    def c(cid, paid):
        return (cid, "M1", "P1", "2025-01-05", "A00", "11111", 100.0, paid, "PAID")

    files = [
        ([c("C1", 10.0), c("C2", 5.0)], "2025-01-01 01:00:00"),
        ([c("C1", 20.0), c("C1", 20.0)], "2025-01-02 01:00:00"),
        ([c("C1", 10.0), c("C3", 1.0)], "2025-01-03 01:00:00"),
    ]
    frames = [_land(spark, str(landing / "f1"), *files[0]), _land(spark, str(landing / "f2"), *files[1])]
    wh = Warehouse(spark, str(tmp_path / "wh"))
    ckpt = str(tmp_path / "ckpt")
    start_bronze_stream(wh, CLAIMS, str(landing) + "/*", ckpt, files_per_trigger=1).awaitTermination()
    frames.append(_land(spark, str(landing / "f3"), *files[2]))
    start_bronze_stream(wh, CLAIMS, str(landing) + "/*", ckpt, files_per_trigger=1).awaitTermination()
    everything = frames[0].unionByName(frames[1]).unionByName(frames[2])
    expected = sorted(map(tuple, bronze.load_bronze(everything, CLAIMS).collect()))
    assert sorted(map(tuple, wh.bronze(CLAIMS).collect())) == expected
