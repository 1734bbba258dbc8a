"""Folders for intermediate tables, and reading Parquet tables that may not exist yet."""

from __future__ import annotations

import datetime as dt
import os
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType


#: Codec of stored and intermediate tables. Hashes and ids in text take half the room that Spark's default needs.
COMPRESSION = "zstd"
#: Rows that a task can sort in memory, at some 600 bytes each for a claim with its member and provider.
TASK_ROWS = 200_000
DROP_SHUFFLES = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def scratch_root(spark: SparkSession) -> str:
    """The shared folder for intermediate tables: ``spark.checkpoint.dir``.

    On a cluster this must be a shared file system.  Raises ValueError when the
    session has no checkpoint folder.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
    return root


def new_scratch_dir(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder under the scratch root for one run."""
    stamp = dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S")
    return os.path.join(scratch_root(spark), f"{purpose}-{stamp}-{uuid.uuid4().hex[:8]}")


def read_table(spark: SparkSession, path: str, schema: StructType | None = None) -> DataFrame | None:
    """Read a Parquet table; None when it does not exist yet.

    With a schema, columns (partition columns included) come back with the
    declared types and in the declared order.
    """
    try:
        reader = spark.read
        if schema is not None:
            reader = reader.schema(schema)
        df = reader.parquet(path)
    except AnalysisException as err:
        if "PATH_NOT_FOUND" in str(err) or "Path does not exist" in str(err) or "UNABLE_TO_INFER_SCHEMA" in str(err):
            return None
        raise
    if schema is not None:
        df = df.select(*[f.name for f in schema.fields])
    return df


@contextmanager
def shuffles_dropped(spark: SparkSession) -> Iterator[None]:
    """Writes and queries made in this block drop their shuffle files as soon as they are done.

    Spark otherwise keeps them until the driver happens to collect its garbage, so a long run
    would hold the shuffles of all its steps on disk at once.
    """
    before = spark.conf.get(DROP_SHUFFLES)
    spark.conf.set(DROP_SHUFFLES, "true")
    try:
        yield
    finally:
        spark.conf.set(DROP_SHUFFLES, before)


def stage(spark: SparkSession, df: DataFrame, schema: StructType, purpose: str) -> DataFrame:
    """Materialise ``df`` in a new scratch folder and return a reader over it.

    Cuts the lineage, so later writes may replace the tables ``df`` was
    computed from, and a lost executor only recomputes from the staged files.
    """
    path = new_scratch_dir(spark, purpose)
    with shuffles_dropped(spark):
        df.write.mode("overwrite").parquet(path, compression=COMPRESSION)
    return spark.read.schema(schema).parquet(path).select(*[f.name for f in schema.fields])


def dealt(df: DataFrame, rows: int, column: str) -> DataFrame:
    """``df``, of about ``rows`` rows, dealt out by ``column`` to so many tasks that sorts of their rows don't spill to disk.

    Spark would make tasks of one size in bytes as shuffled, which take many times that in memory. Tables with less than
    ``TASK_ROWS`` rows for each core are left to it.
    """
    tasks = rows // TASK_ROWS
    return df.repartition(tasks, column) if tasks > df.sparkSession.sparkContext.defaultParallelism else df


def in_values(column: str, values: Iterable[object]):
    """Predicate ``column IN values`` in which a NULL value matches NULL rows."""
    values = list(values)
    non_null = [v for v in values if v is not None]
    cond = F.col(column).isin(non_null) if non_null else F.lit(False)
    if any(v is None for v in values):
        cond = cond | F.col(column).isNull()
    return cond
