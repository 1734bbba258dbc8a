"""Recommended Spark settings for running the warehouse jobs."""

from __future__ import annotations

import tempfile

from pyspark.sql import SparkSession

# Settings the jobs are designed for.  Adaptive execution coalesces small
# shuffle partitions, splits skewed join partitions and turns joins into
# broadcasts when a side proves small at run time.  Timestamps are UTC.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.sources.partitionOverwriteMode": "static",
    "spark.sql.parquet.compression.codec": "zstd",
}


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "claimflow") -> SparkSession:
    """A local session with the recommended settings and no web UI.

    Without a configured checkpoint folder it gets a temporary one, which only
    suits a session whose executors all run on this machine.
    """
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.driver.memory", "8g")
    )
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    spark = builder.getOrCreate()
    if not spark.conf.get("spark.checkpoint.dir", None) and not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="claimflow-"))
    spark.sparkContext.setLogLevel("ERROR")
    return spark
