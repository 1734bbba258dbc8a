"""Jobs over the run log table (``pipeline_runs.parquet``)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from claimflow.operators import runlog
from claimflow.sources.landed import table_path


def _runs(spark: SparkSession, source_dir: str) -> DataFrame:
    return spark.read.parquet(table_path(source_dir, "pipeline_runs"))


def run_log_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    return runlog.run_summary(_runs(spark, source_dir))


def stage_row_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    return runlog.stage_row_counts(_runs(spark, source_dir))


def layer_throughput(spark: SparkSession, source_dir: str) -> DataFrame:
    return runlog.layer_throughput(_runs(spark, source_dir))


def failed_run_errors(spark: SparkSession, source_dir: str) -> DataFrame:
    return runlog.failed_run_errors(_runs(spark, source_dir))
