"""Upsert landed rows into a stored table by any list of key columns."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.sources.snapshots import SnapshotTable


def latest_by_keys(versions: DataFrame, keys: list[str], columns: list[str]) -> DataFrame:
    """One row for each key: that of the latest file (``landed_at``, then ``batch_file``).

    Rows with a null key only replace rows that are equal in all ``columns``.
    Two different rows for one key in one file fail the job.
    """
    content = F.struct(*columns)
    whole = F.when(F.greatest(*[F.col(k).isNull() for k in keys], F.lit(False)), content)
    order = F.struct("landed_at", "batch_file")
    # Rows of one file first: that needs no order within a key, and most keys come once a file.
    files = versions.groupBy(*keys, whole.alias("_whole"), "landed_at", "batch_file").agg(
        F.min(content).alias("_row"), (F.min(content) != F.max(content)).alias("_differ")
    )
    latest = files.groupBy(*keys, "_whole").agg(
        F.max_by(F.struct("_row", "landed_at", "batch_file"), order).alias("_last"),
        F.max(F.when(F.col("_differ"), F.col("batch_file"))).alias("_conflict"),
    )
    message = F.concat(F.lit(f"different rows for one {', '.join(keys)} in file "), F.col("_conflict"))
    checked = latest.where(F.when(F.col("_conflict").isNotNull(), F.raise_error(message).cast("boolean")).otherwise(True))
    return checked.select(*[F.col(f"_last._row.{c}").alias(c) for c in columns], "_last.batch_file", "_last.landed_at")


def upsert(table: SnapshotTable, landed: DataFrame, keys: list[str]) -> None:
    """Merge landed rows into ``table``, which is made if it is missing.

    A landed row replaces the stored row with the same keys, also if nothing
    changed; other landed rows are added, and nothing is deleted.  ``landed`` may hold
    several files.  Files must be merged in the order in which they landed; merging the
    latest one again changes nothing.  If the table is partitioned by a key, only
    partitions that landed rows belong to are written.
    """
    if not keys:
        raise ValueError("an upsert needs at least one key column")
    columns = [c for c in table.schema.names if c not in ("batch_file", "landed_at")]
    landed = landed.select(*table.schema.names)
    stored = table.read()
    if stored is None:
        table.write(latest_by_keys(landed, keys, columns).select(*table.schema.names))
    elif table.partition_by in keys:
        values = [r[0] for r in landed.select(table.partition_by).distinct().collect()]
        same = landed.select(F.col(table.partition_by).alias("_value")).distinct()
        touched = stored.join(same, F.col(table.partition_by).eqNullSafe(F.col("_value")), "left_semi")
        table.replace(latest_by_keys(touched.unionByName(landed), keys, columns).select(*table.schema.names), values)
    else:
        table.write(latest_by_keys(stored.unionByName(landed), keys, columns).select(*table.schema.names))
