"""Remove long byte strings that occur more than once in a corpus.

Every string of ``LENGTH`` bytes is assigned to an anchor inside it: the gram
of ``GRAM`` bytes with the smallest hash.  Equal strings have equal anchors, so
strings with different anchors never need comparing.  Neighbouring strings
with the same anchor form a segment of text.

* A segment that occurs twice as a whole repeats in every string.
* Different segments of one anchor are compared byte by byte: their
  Burrows-Wheeler transform is searched breadth-first by extending strings
  backwards, which yields the common prefixes of neighbouring suffixes by
  increasing value.  The search stops at ``LENGTH``; suffixes that it has not
  separated by then share a string of that length.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import own_columns, stored, text_of

LENGTH = 200
GRAM = 48
#: Positions of a text that are hashed at once.
BLOCK = 1 << 18
PLACE_BITS = np.uint64(20)
#: Bytes of segments whose transform is built at once.
TRANSFORM_BYTES = 1 << 18
#: Anchors with more different segments than this have their strings compared by digest, spread over all tasks.
MOST_SEGMENTS = 8000

_random = np.random.default_rng(3)
BYTE_VALUES = _random.integers(1, 1 << 63, 256, np.uint64)
BASE = 0x9E3779B97F4A7C15
POWERS = np.concatenate([[np.uint64(1)], np.full(BLOCK + LENGTH, BASE, np.uint64)]).cumprod(dtype=np.uint64)
INVERSES = np.concatenate([[np.uint64(1)], np.full(BLOCK + LENGTH, pow(BASE, -1, 1 << 64), np.uint64)]).cumprod(dtype=np.uint64)


def _gram_hashes(text: np.ndarray) -> np.ndarray:
    """A mixed 64-bit hash of each run of GRAM bytes."""
    sums = np.concatenate([[np.uint64(0)], np.cumsum(BYTE_VALUES[text] * POWERS[: len(text)], dtype=np.uint64)])
    mixed = (sums[GRAM:] - sums[:-GRAM]) * INVERSES[: len(text) - GRAM + 1]
    mixed ^= mixed >> np.uint64(31)
    mixed *= np.uint64(0xBF58476D1CE4E5B9)
    return mixed ^ (mixed >> np.uint64(29))


def segments(text: bytes) -> list[np.ndarray]:
    """Tables of (anchor, digest, start, number of strings) of each segment; a segment has LENGTH - 1 bytes more than strings."""
    found = []
    for begin in range(0, len(text) - LENGTH + 1, BLOCK):
        part = np.frombuffer(text[begin : begin + BLOCK + LENGTH - 1], np.uint8)
        hashes = _gram_hashes(part)
        least = (hashes >> PLACE_BITS << PLACE_BITS) | np.arange(len(hashes), dtype=np.uint64)
        width, wanted = 1, LENGTH - GRAM + 1
        while width * 2 <= wanted:
            least = np.minimum(least[:-width], least[width:])
            width *= 2
        if width < wanted:
            least = np.minimum(least[: width - wanted], least[wanted - width :])
        place = (least & np.uint64((1 << 20) - 1)).astype(np.int64)
        starts = np.flatnonzero(np.concatenate([[True], place[1:] != place[:-1]]))
        counts = np.diff(np.append(starts, len(place)))
        anchors = hashes[place[starts]].view(np.int64)
        starts += begin
        ends = starts + counts + (LENGTH - 1)
        digests = [xxhash.xxh3_64_intdigest(text[a:b]) for a, b in zip(starts.tolist(), ends.tolist())]
        found.append(np.column_stack([anchors, np.array(digests, np.uint64).view(np.int64), starts, counts]))
    return found


def suffix_order(symbols: np.ndarray, depth: int) -> np.ndarray:
    """Suffixes in the order of their first ``depth`` symbols (or more); symbols are below 512."""
    n, done = len(symbols), 7
    key = np.zeros(n, np.int64)
    for i in range(done):
        key <<= 9
        key[: n - i] |= symbols[i:]
    while True:
        order = np.argsort(key)
        ordered = key[order]
        rank = np.empty(n, np.int64)
        rank[order] = np.cumsum(np.concatenate([[1], ordered[1:] != ordered[:-1]]))
        if done >= depth or rank[order[-1]] == n:
            return order
        key = rank << 32
        key[:-done] |= rank[done:]
        done *= 2


def separated(symbols: np.ndarray, depth: int) -> tuple[np.ndarray, np.ndarray]:
    """The suffix order, and for each border in it the common prefix's length, or -1 from ``depth`` on.

    Symbol 0 ends a segment; prefixes that go on behind one are not looked at.
    """
    n = len(symbols)
    order = suffix_order(symbols, depth + 1)
    place = np.empty(n, np.int64)
    place[order] = np.arange(n)
    before = place[order - 1]  # row of the suffix that is one symbol longer
    transform = symbols[order - 1]
    first = np.concatenate([symbols[order], [-1]])
    common = np.full(n + 1, -1, np.int16)
    common[[0, n]] = 0
    owner = np.full(n + 2, -1, np.int64)
    lows, highs, serial = np.array([0]), np.array([n]), 0
    for length in range(depth):
        widths = highs - lows
        ids = np.repeat(np.arange(serial, serial + len(lows)), widths)
        serial += len(lows)
        rows = np.arange(len(ids)) + np.repeat(lows - (np.cumsum(widths) - widths), widths)
        real = (transform[rows] > 0) | (length == 0)
        ids, longer = ids[real], before[rows[real]]
        owner[longer] = ids
        ends = np.sort(longer[(owner[longer + 1] != ids) | (first[longer + 1] != first[longer])]) + 1
        begins = np.sort(longer[(owner[longer - 1] != ids) | (first[longer - 1] != first[longer])])
        fresh = common[ends] < 0
        common[ends[fresh]] = length
        lows, highs = begins[fresh], ends[fresh]
        if not len(lows):
            break
    return order, common


def repeated_strings(texts: list[bytes]) -> list[np.ndarray]:
    """For each segment, which of its strings of LENGTH bytes also start elsewhere in the segments."""
    sizes = np.fromiter(map(len, texts), np.int64, len(texts)) + 1
    symbols = np.zeros(int(sizes.sum()), np.int16)
    ends = np.cumsum(sizes)
    for text, end in zip(texts, ends):
        symbols[end - len(text) - 1 : end - 1] = np.frombuffer(text, np.uint8).astype(np.int16) + 1
    order, common = separated(symbols, LENGTH)
    shared = np.empty(len(symbols), bool)
    shared[order] = (common[:-1] < 0) | (common[1:] < 0)
    return [shared[end - size : end - LENGTH] for size, end in zip(sizes, ends)]


FOUND = "anchor long, digest long, strings binary"


def _compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Compare the segments of each anchor; rows come sorted by anchor."""

    def result(rows: list[tuple[int, int, bytes]]) -> pa.RecordBatch:
        found = [np.packbits(r).tobytes() if r.any() else None for r in repeated_strings([t for _, _, t in rows])]
        hit = [(a, d, f) for (a, d, _), f in zip(rows, found) if f]
        return pa.RecordBatch.from_arrays(
            [pa.array([h[i] for h in hit], t) for i, t in enumerate((pa.int64(), pa.int64(), pa.binary()))],
            ["anchor", "digest", "strings"],
        )

    held: list[tuple[int, int, bytes]] = []
    size = 0
    for batch in batches:
        for row in zip(*(batch[c].to_pylist() for c in ("anchor", "digest", "bytes"))):
            if size >= TRANSFORM_BYTES and row[0] != held[-1][0]:
                yield result(held)
                held, size = [], 0
            held.append(row)
            size += len(row[2])
    if held:
        yield result(held)


def _by_digest(cut: DataFrame) -> DataFrame:
    """What :func:`_compare` finds, for anchors with very many segments: equal digests of single strings."""

    @F.arrow_udf("array<binary>")
    def digests(texts: pa.Array) -> pa.Array:
        each = [[xxhash.xxh3_128_digest(t[i : i + LENGTH]) for i in range(len(t) - LENGTH + 1)] for t in texts.to_pylist()]
        return pa.array(each, pa.list_(pa.binary()))

    @F.arrow_udf("binary")
    def bits(places: pa.Array) -> pa.Array:
        def packed(at: list[int]) -> bytes:
            flags = np.zeros(max(at) + 1, bool)
            flags[at] = True
            return np.packbits(flags).tobytes()

        return pa.array([packed(p) for p in places.to_pylist()], pa.binary())

    strings = cut.select("anchor", "digest", digests("bytes").alias("each"))
    strings = strings.select("anchor", "digest", F.posexplode("each").alias("place", "string"))
    twice = stored(strings.groupBy("string").count().where("count > 1").select("string"), "repeats-twice")
    places = strings.join(twice, "string").groupBy("anchor", "digest").agg(F.collect_set("place").alias("places"))
    return places.select("anchor", "digest", bits("places").alias("strings"))


def find_repeats(texts: DataFrame) -> DataFrame:
    """Per distinct text (``key``, its md5): array ``repeats`` of (start, n, strings).

    ``strings`` has one bit for each of the ``n`` strings from ``start`` on, or
    is null if all of them are repeated.  ``texts`` has the column ``text``.
    """

    @F.arrow_udf("array<struct<anchor:long,digest:long,start:int,n:int>>")
    def cut_up(column: pa.Array) -> pa.Array:
        parts = [segments(t.as_py().encode()) for t in column]
        flat = np.concatenate([np.empty((0, 4), np.int64), *(table for part in parts for table in part)])
        kinds = {"anchor": pa.int64(), "digest": pa.int64(), "start": pa.int32(), "n": pa.int32()}
        rows = pa.StructArray.from_arrays([pa.array(flat[:, i], t) for i, t in enumerate(kinds.values())], [*kinds])
        return pa.ListArray.from_arrays(pa.array(np.cumsum([0, *(sum(map(len, part)) for part in parts)]), pa.int32()), rows)

    @F.arrow_udf("array<binary>")
    def sliced(column: pa.Array, places: pa.Array) -> pa.Array:
        cut = []
        for text, at in zip(column, places):
            whole = text.as_py().encode()
            cut.append([whole[p["start"] : p["start"] + p["n"] + LENGTH - 1] for p in at.as_py()])
        return pa.array(cut, pa.list_(pa.binary()))

    key = F.unhex(F.md5("text")).alias("key")
    every = texts.select(key, cut_up("text").alias("cut")).select("key", F.inline("cut"))
    every = stored(every, "repeats-segments")
    copied = every.groupBy("anchor", "digest").agg(F.count("*").alias("n")).where("n > 1").select("anchor", "digest")
    varied = every.groupBy("anchor").agg(F.min("digest").alias("low"), F.max("digest").alias("high")).where("low <> high")

    varied = stored(varied.select("anchor"), "repeats-anchors")
    single = every.join(varied, "anchor").groupBy("anchor", "digest").agg(F.min(F.struct("key", "start", "n")).alias("at"))
    single = stored(single, "repeats-varied")
    many = single.groupBy("anchor").count().select("anchor", (F.col("count") > MOST_SEGMENTS).alias("many"))
    wanted = single.join(many, "anchor").groupBy("at.key").agg(
        F.collect_list(F.struct("anchor", "digest", "many", "at.start", "at.n")).alias("places")
    )
    wanted = stored(wanted, "repeats-wanted")
    once = texts.select(key, "text").join(wanted, "key").dropDuplicates(["key"])
    cut = once.select(F.explode(F.arrays_zip("places", sliced("text", "places").alias("bytes"))).alias("x"))
    cut = stored(cut.select("x.places.anchor", "x.places.digest", "x.places.many", "x.bytes"), "repeats-bytes")
    compared = (
        cut.where("not many")
        .select("anchor", "digest", "bytes")
        .repartition("anchor")
        .sortWithinPartitions("anchor")
        .mapInArrow(_compare, FOUND)
    )
    partly = compared.union(_by_digest(cut.where("many")))
    found = partly.union(copied.select("anchor", "digest", F.lit(None).cast("binary")))
    # A segment may be found both ways: then all its strings are repeated.
    found = stored(found, "repeats-found")
    # Every copy of a text brings its segments; a set keeps each of them once.
    return every.join(found, ["anchor", "digest"]).groupBy("key").agg(
        F.collect_set(F.struct("start", "n", "strings")).alias("repeats")
    )


def remove_repeats(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``n_bytes``, ``n_removed``, ``n_spans`` and ``kept`` (binary).

    Texts count as UTF-8 bytes, null as empty.  Each byte goes that lies in a
    string of LENGTH bytes which also starts anywhere else in the corpus; rows
    with equal texts repeat each other.
    """
    text = text_of(docs)
    found = stored(find_repeats(docs.select(text.alias("text"))).withColumnRenamed("key", "_key"), "repeats")

    @F.arrow_udf("struct<n_removed:long,n_spans:long,kept:binary>")
    def without(column: pa.Array, repeats: pa.Array) -> pa.Array:
        removed, spans, kept = [], [], []
        for text, at in zip(column, repeats):
            whole = np.frombuffer(text.as_py().encode(), np.uint8)
            if not at.is_valid:
                removed.append(0)
                spans.append(0)
                kept.append(whole.tobytes())
                continue
            start, n = (at.values.field(c).to_numpy() for c in ("start", "n"))
            strings = at.values.field("strings")
            full = strings.is_null().to_numpy(zero_copy_only=False)
            edges = np.zeros(len(whole) + 1, np.int32)
            np.add.at(edges, start[full], 1)
            np.add.at(edges, start[full] + n[full] - 1 + LENGTH, -1)
            for i in np.flatnonzero(~full):
                flags = np.unpackbits(np.frombuffer(strings[i].as_py(), np.uint8), count=n[i])
                starts = np.flatnonzero(flags) + start[i]
                edges[starts] += 1
                edges[starts + LENGTH] -= 1
            gone = np.cumsum(edges[:-1]) > 0
            removed.append(int(gone.sum()))
            spans.append(int(gone[0]) + int((gone[1:] & ~gone[:-1]).sum()))
            kept.append(whole[~gone].tobytes())
        return pa.StructArray.from_arrays(
            [pa.array(removed, pa.int64()), pa.array(spans, pa.int64()), pa.array(kept, pa.binary())], ["n_removed", "n_spans", "kept"]
        )

    joined = docs.join(found, F.unhex(F.md5(text)) == found["_key"], "left")
    left = joined.select(*own_columns(docs, "n_bytes", "n_removed", "n_spans", "kept"), text.alias("__text"), found["repeats"].alias("__repeats"))
    left = left.withColumn("n_bytes", F.octet_length("__text").cast("long")).withColumn("__left", without("__text", "__repeats"))
    return left.select("*", "__left.*").drop("__text", "__repeats", "__left")


def repeat_report(docs: DataFrame) -> DataFrame:
    """Per document: bytes, bytes removed, removed runs, and the digest of what is left."""
    left = remove_repeats(docs.select("doc_id", "text"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
