"""Short codes for vectors: product quantisation with ball k-means.

A vector is cut into parts, and each part gets the number of the nearest entry
in its position's codebook.  The parts of an entry form a ball around it.  By
the triangle inequality,

* only entries within twice the ball's radius can take a part away (its neighbours);
* a part closer to its entry than half the way to the nearest neighbour stays (the stable core);
* a part further out only needs those neighbours that are within twice its
  own distance.  So the ball is cut into rings, and each ring is compared with its candidates.

Vectors are whole numbers, so distances, ties and means are exact.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import stored

PARTS = 4
ENTRIES = 256
ROUNDS = 4
#: Vector components are multiplied by this and rounded down.
SCALE = 1024
#: The largest absolute component after scaling for which sums of squares are exact.
LARGEST = 1 << 22
#: Rows compared at once.
BLOCK = 50_000


def squares(x: np.ndarray) -> np.ndarray:
    return np.einsum("ij,ij->i", x, x)


def nearest(points: np.ndarray, entries: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The closest entry of each point (ties: the first) and its squared distance."""
    distance = squares(entries) - 2 * points @ entries.T
    best = distance.argmin(axis=1)
    return best, distance[np.arange(len(points)), best] + squares(points)


def reassign(points: np.ndarray, entries: np.ndarray, before: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """As :func:`nearest`, given the entry of each point before the entries moved."""
    between = np.array([squares(entries - e) for e in entries])
    order = np.argsort(between, axis=1, kind="stable")
    code, error = before.copy(), squares(points - entries[before])
    by_ball = np.argsort(before, kind="stable")
    borders = np.searchsorted(before[by_ball], np.arange(len(entries) + 1))
    for ball in range(len(entries)):
        members = by_ball[borders[ball] : borders[ball + 1]]
        if not len(members):
            continue
        # How many entries, the ball's own included, lie within twice each member's distance.
        reach = np.searchsorted(between[ball, order[ball]], 4 * error[members], "right")
        inner, most = 1, int(reach.max())
        while inner < most:
            outer = min(most, 4 * inner)
            ring = members[(reach > inner) & (reach <= outer)]
            if len(ring):
                candidates = np.sort(order[ball, :outer])
                best, error[ring] = nearest(points[ring], entries[candidates])
                code[ring] = candidates[best]
            inner = outer
    return code, error


def blocks_of(batches: Iterator[pa.RecordBatch], rows: int = BLOCK) -> Iterator[pa.Table]:
    """The batches put together to tables of about ``rows`` rows."""
    held: list[pa.RecordBatch] = []
    for batch in batches:
        held.append(batch)
        if sum(map(len, held)) >= rows:
            yield pa.Table.from_batches(held)
            held = []
    if held:
        yield pa.Table.from_batches(held)


def part_matrix(table: pa.Table, parts: int) -> np.ndarray:
    """The vectors of a table as (part, row, component)."""
    flat = table["vector"].combine_chunks().flatten().to_numpy().astype(np.float64)
    return flat.reshape(len(table), parts, -1).transpose(1, 0, 2)


def assign(vectors: DataFrame, books: np.ndarray) -> DataFrame:
    """``vectors`` with the ``code`` of each part and its squared ``error``, by the codebooks (part, entry, component).

    Codes from an earlier round, if any, tell in which ball a part lies.
    """

    def coded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in blocks_of(batches):
            points, found = part_matrix(table, len(books)), []
            before = table["code"].combine_chunks()
            known = before.null_count == 0
            old = before.flatten().to_numpy().reshape(len(table), -1) if known else None
            for part, entries in enumerate(books):
                found.append(reassign(points[part], entries, old[:, part].astype(np.int64)) if known else nearest(points[part], entries))
            code = np.stack([c for c, _ in found], axis=1).astype(np.int32).ravel()
            error = np.sum([e for _, e in found], axis=0).astype(np.int64)
            ends = pa.array(np.arange(len(table) + 1, dtype=np.int32) * len(books))
            table = table.set_column(table.schema.get_field_index("code"), "code", pa.ListArray.from_arrays(ends, pa.array(code)))
            yield from table.set_column(table.schema.get_field_index("error"), "error", pa.array(error)).combine_chunks().to_batches()

    return vectors.mapInArrow(coded, vectors.schema)


def moved(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """The codebooks with each used entry at the mean of its parts, rounded down.

    Tasks add up their parts; one row for each used entry and component reaches the driver.
    """
    shape = books.shape

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums, counts = np.zeros(shape), np.zeros(shape[:2])
        for table in blocks_of(batches):
            codes = table["code"].combine_chunks().flatten().to_numpy().reshape(len(table), -1)
            for part, points in enumerate(part_matrix(table, shape[0])):
                code = codes[:, part]
                counts[part] += np.bincount(code, minlength=shape[1])
                for i in range(shape[2]):
                    sums[part, :, i] += np.bincount(code, points[:, i], minlength=shape[1])
        part, entry = np.nonzero(counts)
        total = pa.array(list(sums[part, entry].astype(np.int64)), pa.list_(pa.int64()))
        yield pa.RecordBatch.from_arrays(
            [pa.array(part), pa.array(entry), pa.array(counts[part, entry].astype(np.int64)), total], ["part", "entry", "n", "total"]
        )

    sums = (
        vectors.select("code", "vector")
        .mapInArrow(summed, "part long, entry long, n long, total array<long>")
        .select("part", "entry", "n", F.posexplode("total").alias("i", "x"))
        .groupBy("part", "entry", "i")
        .agg(F.sum("x").alias("x"), F.sum("n").alias("n"))
    )
    books = books.copy()
    for part, entry, i, x, n in sums.collect():
        books[part, entry, i] = x // n
    return books


def whole_vectors(rows: DataFrame, vector: Column, parts: int = PARTS) -> DataFrame:
    """``rows`` that have a vector of finite components, with the ``vector`` in whole numbers.

    Components too large for exact distances, and vectors that do not all have the
    same length, a multiple of ``parts``, fail the job.
    """
    kept = rows.withColumn("vector", vector.cast("array<double>")).where(
        F.col("vector").isNotNull()
        & F.forall("vector", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) != F.lit(float("inf"))))
    )
    fits = F.forall("vector", lambda x: F.abs(x) * SCALE < LARGEST) & (F.size("vector") % parts == 0)
    whole = F.transform("vector", lambda x: F.floor(x * SCALE).cast("int"))
    return kept.withColumn("vector", F.when(fits, whole).otherwise(F.raise_error(F.lit(
        f"vector components must be below {LARGEST // SCALE}, and their number a multiple of {parts}"))))


def compress(rows: DataFrame, key: str, vector: str, parts: int = PARTS, entries: int = ENTRIES, rounds: int = ROUNDS) -> tuple[DataFrame, np.ndarray]:
    """Codes of all vectors, and the codebooks (part, entry, component) that they refer to.

    The codebooks start with the vectors of the smallest keys; ``rounds`` times the
    parts are assigned to their nearest entries, and the entries move to the means
    of their parts.  Rows with a null vector, or with components that are null or not finite, are dropped.
    The result has ``code`` (an entry for each part) and ``error`` (squared distance) besides the columns of ``rows``
    but for the vector, which is there in whole numbers; its columns ``code`` and ``error`` are replaced.
    """
    others = [F.col(f"`{c}`") for c in rows.columns if c not in {vector, "vector", "code", "error"}]
    whole = whole_vectors(rows.select(*others, F.col(f"`{vector}`").alias("vector")), F.col("vector"), parts)
    coded = whole.withColumn("code", F.lit(None).cast("array<int>")).withColumn("error", F.lit(None).cast("long"))
    first = [r.vector for r in coded.orderBy(F.col(key).asc_nulls_last(), "vector").select("vector").limit(entries).collect()]
    books = np.array(first, np.float64).reshape(len(first), parts, -1 if first else 0).transpose(1, 0, 2)
    if not first:
        return coded, books
    for _ in range(rounds):
        coded = stored(assign(coded, books), "vector-codes")
        books = moved(coded, books)
    return stored(assign(coded, books), "vector-codes"), books


def code_report(rows: DataFrame) -> DataFrame:
    """Per vector: its code in hexadecimal digits, its error, the error of all vectors with its label, and a digest of the codebooks.

    Vectors without a label share one sum.
    """
    coded, books = compress(rows.select("vec_id", "label", "embedding"), "vec_id", "embedding")
    entries = ",".join(str(int(x)) for x in books.ravel())
    labels = coded.groupBy("label").agg(F.sum("error").alias("label_error")).withColumnRenamed("label", "of")
    digits = F.transform("code", lambda c: F.lower(F.lpad(F.hex(c), 2, "0")))
    return coded.join(labels, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id",
        F.array_join(digits, "").alias("code"),
        "error",
        "label_error",
        F.sha2(F.lit(entries.encode()), 256).alias("codebooks_sha256"),
    )
