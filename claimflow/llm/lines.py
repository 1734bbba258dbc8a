"""Drop lines that many documents share, with levelled sorted runs.

The index of lines is a set of runs: tables of line hashes in order, each with
the number of documents that hold the line and the largest id among them.
Documents come in batches from the largest ids down, so the first batch with a
line names the document that keeps it.  Each batch leaves out the lines that
the runs have already settled (an anti-join), and adds the rest as a run of
its own.  When a level is full, its runs are merged into one of the next.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import md5

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.memory import each_batch
from claimflow.llm.tables import SPACE, own_columns, stored, text_of

LOWEST_ID = -(1 << 63)
LINES = "array<struct<pos:int,line:binary>>"


class LineRuns:
    """Sorted runs (line, n_docs, last_doc); ``fan`` runs of a level are merged into one."""

    def __init__(self, least_docs: int, fan: int = 2):
        self.least_docs, self.fan = least_docs, fan
        self.levels: list[list[DataFrame]] = [[]]

    def runs(self) -> list[DataFrame]:
        return [run for level in self.levels for run in level]

    def add(self, batch: DataFrame) -> None:
        """Add a batch (line, doc_id); its ids must all be below those of earlier batches."""
        counted = batch.distinct().groupBy("line").agg(
            F.count("*").alias("n_docs"), F.max("doc_id").alias("last_doc")
        )
        for run in self.runs():
            counted = counted.join(run.where(F.col("n_docs") >= self.least_docs), "line", "left_anti")
        self._put(counted, 0)

    def _put(self, run: DataFrame, level: int) -> None:
        if level == len(self.levels):
            self.levels.append([])
        self.levels[level].append(stored(run.sortWithinPartitions("line"), f"lines-level{level}"))
        if len(self.levels[level]) == self.fan:
            merged = self._merge(self.levels[level])
            self.levels[level] = []
            self._put(merged, level + 1)

    @staticmethod
    def _merge(runs: list[DataFrame]) -> DataFrame:
        every = runs[0]
        for run in runs[1:]:
            every = every.union(run)
        return every.groupBy("line").agg(F.sum("n_docs").alias("n_docs"), F.max("last_doc").alias("last_doc"))

    def settled(self) -> DataFrame:
        """Lines found in at least ``least_docs`` documents."""
        return self._merge(self.runs()).where(F.col("n_docs") >= self.least_docs)


def long_lines(text: str, least_chars: int) -> list[dict]:
    """Place and hash of each line whose key (stripped, A-Z in lower case) is long enough."""
    keys = ((i, line.strip(SPACE)) for i, line in enumerate(text.split("\n")))
    return [{"pos": i, "line": md5(k.encode().lower()).digest()} for i, k in keys if len(k) >= least_chars]


def drop_shared_lines(docs: DataFrame, least_chars: int = 40, least_docs: int = 5, batches: int = 4) -> DataFrame:
    """The rows of ``docs`` with ``n_lines``, ``n_dropped`` and ``kept_text``.

    A line whose key has ``least_chars`` code points and is found in
    ``least_docs`` documents stays only in the one with the largest id.  A null
    or empty text is one empty line.  Documents are told apart by doc_id; rows
    without one count together as a single document below all others.
    """

    @F.arrow_udf(LINES)
    def keyed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("pos", pa.int32()), ("line", pa.binary())]))
        return each_batch(lambda texts: pa.array([long_lines(t.as_py(), least_chars) for t in texts], kind), batches)

    text = text_of(docs)
    doc = F.coalesce(docs["doc_id"], F.lit(LOWEST_ID)).alias("doc_id")
    row = F.xxhash64("doc_id", "text").alias("row")
    cuts = docs.approxQuantile("doc_id", [i / batches for i in range(batches - 1, 0, -1)], 0.01)
    batch = sum((F.col("doc_id") <= cut).cast("int") for cut in cuts) if cuts else F.lit(0)
    lines = docs.select(doc, row, keyed(text).alias("keyed")).select("doc_id", "row", F.inline("keyed"), batch.alias("batch"))
    lines = stored(lines, "lines")

    index = LineRuns(least_docs)
    for i in range(batches):
        index.add(lines.where(F.col("batch") == i).select("line", "doc_id"))
    shared = stored(index.settled().select("line", "last_doc"), "lines-shared")

    extra = lines.join(shared, "line").where("doc_id <> last_doc")
    extra = extra.groupBy("doc_id", "row").agg(F.collect_set("pos").alias("_extra"))
    extra = stored(extra.select(F.col("doc_id").alias("_doc"), F.col("row").alias("_row"), "_extra"), "lines-dropped")

    @F.arrow_udf("string")
    def without(texts: pa.Array, places: pa.Array) -> pa.Array:
        def kept(text: str, drop: list[int]) -> str:
            gone = set(drop)
            return "\n".join(line for i, line in enumerate(text.split("\n")) if i not in gone)

        return pa.array([kept(t.as_py(), p.as_py()) if p.is_valid else t.as_py() for t, p in zip(texts, places)], pa.string())

    joined = docs.join(extra, (F.xxhash64(docs["doc_id"], docs["text"]) == extra["_row"]) & (F.coalesce(docs["doc_id"], F.lit(LOWEST_ID)) == extra["_doc"]), "left")
    return joined.select(
        *own_columns(docs, "n_lines", "n_dropped", "kept_text"),
        (F.length(text) - F.length(F.replace(text, F.lit("\n"), F.lit(""))) + 1).cast("long").alias("n_lines"),
        F.coalesce(F.size(extra["_extra"]), F.lit(0)).cast("long").alias("n_dropped"),
        F.when(extra["_extra"].isNull(), text).otherwise(without(text, extra["_extra"])).alias("kept_text"),
    )


def line_report(docs: DataFrame) -> DataFrame:
    """Per document: lines, lines dropped, and the digest of the text that is left."""
    kept = drop_shared_lines(docs.select("doc_id", "text"))
    return kept.select("doc_id", "n_lines", "n_dropped", F.sha2("kept_text", 256).alias("kept_sha256"))
