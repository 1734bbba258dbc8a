"""Near duplicates by SimHash fingerprints, found with vantage-point trees.

A fingerprint is cut into blocks of 16 bits.  Two fingerprints within four
bits of each other differ by at most one bit in some block, so each block has
a vantage-point tree over its values: a node splits them by their Hamming
distance from a vantage point.  A search ball of radius one only enters the
branches that the triangle inequality leaves open.  The tree's leaves are the
shards; a fingerprint is a member of one shard and visits those whose border
its ball crosses, where all 64 bits are compared.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.graph import components
from claimflow.llm.memory import each_batch
from claimflow.llm.tables import stored, text_of

WIDTH = 16
BLOCKS = 64 // WIDTH
#: Fingerprints compared with each other in one task; larger shards are dealt out in pairs of parts.
PART = 20_000


def fingerprint_of(text: str, shingle: int) -> int:
    """SimHash of the word shingles of a text: a bit is set if over half the shingles' hashes have it."""
    words = text.encode().lower().split()
    if not words:
        return 0
    joined = b" ".join(words)
    lengths = np.fromiter(map(len, words), np.int64, len(words))
    ends = np.cumsum(lengths + 1) - 1
    starts = (ends - lengths).tolist()
    ends = ends[min(shingle, len(words)) - 1 :].tolist()
    ones = np.zeros(64, np.int64)
    for a in range(0, len(ends), 1 << 16):
        some = ends[a : a + (1 << 16)]
        hashes = np.array([xxhash.xxh64_intdigest(joined[i:j], 42) for i, j in zip(starts[a:], some)], "<u8")
        ones += np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little").sum(axis=0, dtype=np.int64)
    bits = (2 * ones > len(ends)).astype(np.uint8)
    return int(np.packbits(bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle: int) -> Column:
    """Signed 64-bit SimHash of a text."""

    @F.arrow_udf("long")
    def hashed(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each_batch(lambda texts: pa.array([fingerprint_of(t.as_py(), shingle) for t in texts], pa.int64()), batches)

    return hashed(text)


@lru_cache(maxsize=8)
def vantage_shards(leaf: int, radius: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The tree over all block values: (value, shard, whether it is a member there), by value.

    ``leaf`` is the most values that a shard may have as members.
    """
    found: list[tuple[np.ndarray, np.ndarray]] = []

    def split(members: np.ndarray, visitors: np.ndarray) -> None:
        if len(members) <= leaf:
            closest = np.min([np.bitwise_count(visitors ^ m) for m in members], axis=0)
            found.append((members, visitors[closest <= radius]))
            return
        vantage = members[len(members) // 2]
        far, visitors_far = (np.bitwise_count(v ^ vantage) for v in (members, visitors))
        border = max(0, min(int(np.median(far)), int(far.max()) - 1))
        inside = far <= border
        near = members[~inside & (far <= border + radius)]
        split(members[inside], np.concatenate([near, visitors[visitors_far <= border + radius]]))
        split(members[~inside], visitors[visitors_far + radius > border])

    split(np.arange(1 << WIDTH, dtype=np.uint16), np.empty(0, np.uint16))
    values = np.concatenate([np.concatenate(pair) for pair in found])
    shards = np.repeat(np.arange(len(found)), [len(m) + len(v) for m, v in found])
    member = np.concatenate([np.repeat([True, False], [len(m), len(v)]) for m, v in found])
    order = np.argsort(values, kind="stable")
    return values[order], shards[order], member[order]


def _shards_of(leaf: int, radius: int):
    def sharded(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        values, shards, member = vantage_shards(leaf, radius)
        first = np.searchsorted(values, np.arange((1 << WIDTH) + 1))
        for batch in batches:
            prints = batch["print"].to_numpy()
            for block in range(BLOCKS):
                value = prints.astype("<i8", copy=False).view("<u2").reshape(-1, BLOCKS)[:, block].astype(np.int64)
                n = first[value + 1] - first[value]
                place = np.arange(n.sum()) + np.repeat(first[value] - (np.cumsum(n) - n), n)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(np.repeat(prints, n)), pa.array(shards[place] * BLOCKS + block), pa.array(member[place])],
                    ["print", "shard", "member"],
                )

    return sharded


def link_within(prints: np.ndarray, member: np.ndarray, most_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links (fingerprint, representative) that connect all fingerprints within ``most_bits``.

    Each member is compared with all others; groups are merged as they are
    found, so a large group gives one link for each of its fingerprints.
    """
    label = np.arange(len(prints))
    unsigned = prints.view(np.uint64)
    rows = np.flatnonzero(member)
    step = max(1, (1 << 21) // max(1, len(prints)))
    for a in range(0, len(rows), step):
        some = rows[a : a + step]
        near = np.bitwise_count(unsigned[some, None] ^ unsigned[None, :]) <= most_bits
        for i in np.flatnonzero(near.sum(axis=1) > 1):
            labels = label[near[i]]
            least = labels.min()
            if (labels != least).any():
                label[np.isin(label, labels)] = least
    linked = np.flatnonzero(label != np.arange(len(prints)))
    return prints[linked], prints[label[linked]]


def near_links(prints: DataFrame, most_bits: int, leaf: int = 16) -> DataFrame:
    """Links (a, b) that connect all distinct fingerprints (column ``print``) within ``most_bits``."""
    sharded = stored(prints.mapInArrow(_shards_of(leaf, most_bits // BLOCKS), "print long, shard long, member boolean"), "simhash-shards")
    # One row for each leaf of the trees at most, whatever the number of fingerprints.
    parts = sharded.groupBy("shard").agg(F.ceil(F.count("*") / PART).cast("int").alias("parts"))
    part = F.pmod(F.xxhash64("print"), F.col("parts")).cast("int")
    dealt = (
        sharded.join(F.broadcast(parts), "shard")
        .withColumn("part", part)
        .withColumn("other", F.explode(F.sequence(F.lit(0), F.col("parts") - 1)))
        .select("shard", F.least("part", "other").alias("low"), F.greatest("part", "other").alias("high"), "print", "member")
    )

    def linked(key: tuple, group: pa.Table) -> pa.Table:
        a, b = link_within(group["print"].to_numpy(), group["member"].to_numpy(), most_bits)
        return pa.table({"a": pa.array(a), "b": pa.array(b)})

    return dealt.groupBy("shard", "low", "high").applyInArrow(linked, "a long, b long")


def _groups(docs: DataFrame, shingle: int, most_bits: int) -> tuple[DataFrame, DataFrame]:
    """Rows (doc_id, row, print) of the documents, and the component (root) of each fingerprint."""
    row = F.xxhash64("doc_id", "text").alias("row")
    marked = stored(docs.select("doc_id", row, fingerprint(text_of(docs), shingle).alias("print")), "simhash-prints")
    distinct = stored(marked.groupBy("print").agg(F.min("doc_id").alias("first")), "simhash-distinct")
    roots = components(near_links(distinct.select("print"), most_bits))
    grouped = distinct.join(roots, F.col("print") == F.col("node"), "left")
    return marked, grouped.select("print", "first", F.coalesce("root", "print").alias("root"))


def near_duplicates(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """Per row of ``docs``: doc_id, fingerprint (hex) and component_id, the smallest doc_id reachable.

    Null and blank texts share the fingerprint zero and are linked like any
    other.  Rows with a null doc_id take part but name no component, unless
    all rows of a component lack one: then its component_id is null.
    """
    marked, grouped = _groups(docs, shingle, most_bits)
    named = grouped.join(grouped.groupBy("root").agg(F.min("first").alias("component_id")), "root")
    named = stored(named.select("print", "component_id"), "simhash-components")
    return marked.join(named, "print").select(
        "doc_id", F.lower(F.lpad(F.hex("print"), 16, "0")).alias("fingerprint"), "component_id"
    )


def one_of_each(docs: DataFrame, shingle: int = 4, most_bits: int = 4) -> DataFrame:
    """The rows of ``docs`` with the smallest doc_id of their component; of repeated rows, one."""
    marked, grouped = _groups(docs, shingle, most_bits)
    grouped = stored(grouped.select("print", "root"), "simhash-components")
    first = F.min(F.struct(F.col("doc_id").isNull(), "doc_id", "row")).alias("first")
    kept = marked.join(grouped, "print").groupBy("root").agg(first).select(F.col("first.row").alias("__row"))
    return docs.withColumn("__row", F.xxhash64("doc_id", "text")).join(kept, "__row", "left_semi").dropDuplicates(["__row"]).drop("__row")
