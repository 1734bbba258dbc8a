"""Loading landed tables and building the layers in memory for the jobs."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from claimflow.operators import bronze, conform, marts
from claimflow.schemas import CLAIMS, MEMBER_CLAIMS_SCHEMA, MEMBERS, PROVIDERS, SourceSpec
from claimflow.sources.landed import read_landed_table, table_path
from claimflow.sources.snapshots import SnapshotTable
from claimflow.sources.storage import new_scratch_dir, stage


def landed(spark: SparkSession, source_dir: str, spec: SourceSpec) -> DataFrame:
    return read_landed_table(spark, table_path(source_dir, spec.name), spec)


def landed_until(spark: SparkSession, source_dir: str, spec: SourceSpec, until: str | None) -> DataFrame:
    """Landed rows of files that arrived at or before ``until`` (all when None)."""
    df = landed(spark, source_dir, spec)
    if until is not None:
        df = df.filter(F.col("landed_at") <= F.lit(until).cast("timestamp"))
    return df


@dataclass
class Layers:
    """The warehouse tables computed lazily from landed rows."""

    claims: DataFrame
    members: DataFrame
    providers: DataFrame
    landed_claims: int = 0

    @property
    def member_claims(self) -> DataFrame:
        return conform.member_claims(self.claims, self.members, self.providers, self.landed_claims)

    def stored_member_claims(self) -> DataFrame:
        """Silver written once to the scratch folder and read back, for jobs
        that read it several times (as they would read the stored table)."""
        return stage(self.claims.sparkSession, self.member_claims, MEMBER_CLAIMS_SCHEMA, "silver")

    @property
    def claim_quality_metrics(self) -> DataFrame:
        return marts.claim_quality_metrics(self.member_claims)

    @property
    def monthly(self) -> DataFrame:
        return marts.monthly_cost_by_plan_state(self.member_claims)

    @property
    def specialty(self) -> DataFrame:
        return marts.provider_specialty_summary(self.member_claims)


def layers(spark: SparkSession, source_dir: str, until: str | None = None) -> Layers:
    """Bronze tables over all landed files (or those landed up to ``until``)."""
    return Layers(
        claims=bronze.load_bronze(landed_until(spark, source_dir, CLAIMS, until), CLAIMS),
        members=bronze.load_bronze(landed_until(spark, source_dir, MEMBERS, until), MEMBERS),
        providers=bronze.load_bronze(landed_until(spark, source_dir, PROVIDERS, until), PROVIDERS),
        landed_claims=landed_until(spark, source_dir, CLAIMS, until).count(),
    )


def written(df: DataFrame, name: str, partition_by: str | None = None, large: bool = False) -> DataFrame:
    """Write a job's table to a new folder under ``spark.checkpoint.dir`` and read it back."""
    table = SnapshotTable(df.sparkSession, new_scratch_dir(df.sparkSession, name), df.schema, partition_by, large)
    table.write(df)
    return table.read()
