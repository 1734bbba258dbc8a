"""Readers for landed source files.

A landed file is one batch of raw rows.  Every row carries ``batch_file`` (the
file it came in) and ``landed_at`` (the file's arrival time, shared by all its
rows).  Landed data may come as a table that already holds those two columns,
or as header CSV files, one per batch, read under the declared schema.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.schemas import SourceSpec


def read_landed_table(spark: SparkSession, path: str, spec: SourceSpec) -> DataFrame:
    """Read a table of landed rows and project it onto the declared columns."""
    df = spark.read.parquet(path)
    return df.select(
        *[F.col(f.name).cast(f.dataType).alias(f.name) for f in spec.landed_schema.fields]
    )


def read_landed_csv(
    spark: SparkSession,
    path: str,
    spec: SourceSpec,
    landed_at: str | None = None,
    batch_file: str | None = None,
) -> DataFrame:
    """Read header CSV files under the declared all-nullable schema.

    Columns bind by position; empty fields and unparseable numbers become NULL.
    ``batch_file`` is the given name, or else the file path (a landed batch
    written by Spark is a folder of part files, which should share one name).
    ``landed_at`` is the given literal, or else the file's modification time.
    """
    raw = (
        spark.read.schema(spec.schema)
        .option("header", True)
        .option("mode", "PERMISSIVE")
        .option("enforceSchema", True)
        .csv(path)
    )
    arrival = (
        F.lit(landed_at).cast("timestamp")
        if landed_at is not None
        else F.col("_metadata.file_modification_time")
    )
    return raw.select(
        *spec.columns,
        (F.lit(batch_file) if batch_file is not None else F.col("_metadata.file_path")).alias("batch_file"),
        arrival.alias("landed_at"),
    )


def table_path(source_dir: str, name: str) -> str:
    """Location of a named parquet table inside a directory of tables."""
    return os.path.join(source_dir, f"{name}.parquet")
