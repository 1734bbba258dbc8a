"""Stream landed files into a bronze table with the batch upsert rules.

The file source hands over whole files in modification-time order (land
files so that this is landing order), never splitting a file across
micro-batches.  Each micro-batch is upserted with
:meth:`claimflow.plans.warehouse.Warehouse.load_bronze`, which is idempotent:
re-applying a batch after a failure changes nothing, so together with the
source's checkpoint every file takes effect exactly once, whatever the
batch sizes and however often the stream is stopped and restarted.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.plans.warehouse import Warehouse
from claimflow.schemas import SourceSpec


def landed_stream(spark: SparkSession, landing_dir: str, spec: SourceSpec, files_per_trigger: int | None = None,
                  partition_columns: tuple[str, ...] = ()) -> DataFrame:
    """A stream of landed rows from Parquet files under ``landing_dir``.

    ``partition_columns`` names folder partition columns of the landing
    layout (``key=value`` folders); they are read as strings and dropped.
    """
    schema = StructType(spec.landed_schema.fields + [StructField(c, StringType()) for c in partition_columns])
    reader = spark.readStream.schema(schema).option("latestFirst", False)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    stream = reader.parquet(landing_dir)
    return stream.drop(*partition_columns) if partition_columns else stream


def start_bronze_stream(
    warehouse: Warehouse,
    spec: SourceSpec,
    landing_dir: str,
    checkpoint_dir: str,
    files_per_trigger: int | None = None,
    available_now: bool = True,
    partition_columns: tuple[str, ...] = (),
) -> StreamingQuery:
    """Start upserting landed files into ``warehouse``'s bronze table for ``spec``.

    With ``available_now`` the query processes every file present and stops;
    otherwise it keeps watching the folder.
    """
    stream = landed_stream(warehouse.spark, landing_dir, spec, files_per_trigger, partition_columns)

    def apply(batch: DataFrame, epoch_id: int) -> None:
        warehouse.load_bronze(spec, batch)

    writer = stream.writeStream.foreachBatch(apply).option("checkpointLocation", checkpoint_dir)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="30 seconds")
    return writer.queryName(f"bronze_{spec.name}_stream").start()
