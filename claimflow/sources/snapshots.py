"""Parquet tables that change all at once.

New content always goes to a folder of its own, which nobody reads yet.  One
row for each changed partition then names that folder in the table's log, and
the log takes the rows of a change as a single file.  So readers see the table
before a change or after it, and a change that was stopped anywhere has not happened:
it is simply made again.  Folders that no partition names any more stay until
someone removes them.
"""

from __future__ import annotations

import os
import time
import uuid
from collections import defaultdict
from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from claimflow.sources.storage import COMPRESSION, in_values, read_table, shuffles_dropped

WHOLE = "whole"
PART = "part"


def _folders(log: list) -> dict[object, str | None]:
    """The folder that holds each partition; None where it is empty."""
    return {r.value: r.folder for r in log if r.folder is not None or r.kind == PART}


class SnapshotTable:
    """The table under ``path``, in one piece or in partitions by the values of a column.

    The values of that column must be few enough for a list, like months.
    Writing gives each partition to a task of its own, or to several if it is large. That shuffles all rows, so
    the rows of a ``large`` table stay in their tasks instead, and each task writes a file for every partition it has rows of.
    """

    def __init__(self, spark: SparkSession, path: str, schema: StructType, partition_by: str | None = None, large: bool = False):
        self.spark, self.path, self.schema, self.partition_by, self.large = spark, path, schema, partition_by, large
        value = schema[partition_by].dataType if partition_by else StringType()
        self.log_schema = StructType([StructField("value", value)]).add("folder", "string").add("kind", "string").add(
            "note", "string").add("seq", "long")

    def _folder(self, name: str) -> str:
        return os.path.join(self.path, "data", f"folder={name}")

    def _log(self) -> list:
        log = read_table(self.spark, os.path.join(self.path, "log"), self.log_schema)
        rows = [] if log is None else sorted(log.collect(), key=lambda r: r.seq)
        last = max((r.seq for r in rows if r.kind == WHOLE), default=None)
        return [r for r in rows if last is None or r.seq >= last]

    def exists(self) -> bool:
        return bool(self._log())

    def note(self) -> str | None:
        """The last note left with a change since the whole table was written."""
        return next((r.note for r in reversed(self._log()) if r.note is not None), None)

    def values(self) -> list:
        """The values of the partition column that the table holds."""
        return [v for v, folder in _folders(self._log()).items() if folder is not None]

    def read(self) -> DataFrame | None:
        """The table as it is now; None if it was never written."""
        log = self._log()
        if not log:
            return None
        written, current = defaultdict(set), defaultdict(set)
        for row in log:
            written[row.folder].add(row.value)
        for value, folder in _folders(log).items():
            current[folder].add(value)
        current.pop(None, None)
        if not current:
            return self.spark.createDataFrame([], self.schema)
        whole = [f for f, values in current.items() if values == written[f]]
        used = F.col("folder").isin(whole)
        for folder, values in current.items():
            if folder not in whole:
                used = used | ((F.col("folder") == folder) & in_values(self.partition_by, values))
        schema = StructType([*self.schema.fields, StructField("folder", StringType())])
        data = self.spark.read.schema(schema).option("basePath", os.path.join(self.path, "data"))
        return data.parquet(*map(self._folder, sorted(current))).where(used).select(*self.schema.names)

    def stored_columns(self) -> list[str]:
        """The columns of the newest files, as they are; that of the partitions comes last."""
        newest = [r.folder for r in self._log() if r.folder is not None]
        return self.spark.read.parquet(self._folder(newest[-1])).columns if newest else self.schema.names

    def _put(self, df: DataFrame, single: bool = False) -> tuple[str, list]:
        """Write ``df`` to a new folder; returns its name and the partitions that it holds.

        Rows of a ``single`` partition stay in the tasks that they are in.
        """
        name = uuid.uuid4().hex
        if not self.partition_by:
            with shuffles_dropped(self.spark):
                df.write.parquet(self._folder(name), compression=COMPRESSION)
            return name, [None]
        dealt = df if single or self.large else df.hint("rebalance", self.partition_by)
        with shuffles_dropped(self.spark):
            dealt.write.partitionBy(self.partition_by).parquet(self._folder(name), compression=COMPRESSION)
        stored = self.spark.read.schema(self.schema).parquet(self._folder(name))
        return name, [r[0] for r in stored.select(self.partition_by).distinct().collect()]

    def _commit(self, changes: list[tuple], kind: str, note: str | None = None) -> None:
        seq = time.time_ns()
        rows = [(value, folder, kind, note, seq) for value, folder in changes]
        self.spark.createDataFrame(rows, self.log_schema).coalesce(1).write.mode("append").parquet(os.path.join(self.path, "log"))

    def write(self, df: DataFrame, note: str | None = None) -> None:
        """Replace the whole table by ``df``, which may read the table itself."""
        name, values = self._put(df)
        self._commit([(v, name) for v in values] or [(None, None)], WHOLE, note)

    def replace(self, df: DataFrame, values: Iterable[object], note: str | None = None) -> None:
        """Make the partitions ``values`` hold exactly the rows of ``df``, which may read the table itself.

        Null is a value like any other.  Listed partitions without rows end up empty, all
        others stay.  Rows of other partitions raise a ValueError, and the table stays as it was.
        """
        values = list(dict.fromkeys(values))
        name, held = self._put(df, len(values) == 1)
        if not set(held) <= set(values):
            raise ValueError(f"rows outside the listed {self.partition_by} values: {sorted(map(str, set(held) - set(values)))}")
        if values:
            self._commit([(v, name if v in held else None) for v in values], PART, note)
