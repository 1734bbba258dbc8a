"""Find passages of benchmark items in documents.

For each benchmark item, a document is seen through windows of the item's size
in words.  Windows and items get SimHash fingerprints of their word shingles.
Fingerprints are cut into one block more than the largest distance allowed, so
two within that distance have an equal block, and an index by block values
finds all of them.  The weighted similarity of the shingles then decides.

Only windows that share enough shingles with the benchmark are fingerprinted.
Two bags of n shingles with similarity s share 2ns / (1 + s), so no other
window can be similar.

A shingle that repeats weighs more in a fingerprint, so that similar texts can
be far apart.  Where a window or an item repeats one, fingerprints are not asked:
each window that shares enough shingles with the item is compared.
"""

from __future__ import annotations

import math
import re
from collections import Counter, defaultdict
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from claimflow.llm.memory import each_batch
from claimflow.llm.tables import stored, text_of

SHINGLE = 5
LEAST_SIMILARITY = 0.8
#: Two texts without repeated shingles and with the least similarity differ in about 10 of 64 bits, and in more than 20 hardly ever.
MOST_BITS = 20
#: Benchmark text that is held in memory at once; a larger benchmark is searched in several passes.
PASS_BYTES = 4 << 20
LEAKS = "array<struct<item_id:long,first_word:int,similarity:double>>"
WORD = re.compile(r"\w+")


def words_of(text: str) -> list[str]:
    return WORD.findall(text.lower())


def shingles_of(words: list[str]) -> list[tuple[str, ...]]:
    """Word shingles; fewer words than a shingle make a single one."""
    size = min(SHINGLE, len(words))
    return [tuple(words[i : i + size]) for i in range(len(words) - size + 1)] if words else []


def similarity(a: Counter, b: Counter) -> float:
    """Weighted Jaccard similarity of shingle counts."""
    return sum((a & b).values()) / sum((a | b).values())


def shingle_bits(shingles: list[tuple[str, ...]]) -> np.ndarray:
    hashes = np.array([xxhash.xxh64_intdigest(" ".join(s)) for s in shingles], "<u8")
    return np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")


def fingerprints(bits: np.ndarray, window: int) -> np.ndarray:
    """SimHash of each run of ``window`` shingles."""
    sums = np.concatenate([np.zeros((1, 64), np.int32), np.cumsum(bits, axis=0, dtype=np.int32)])
    ones = sums[window:] - sums[:-window]
    return np.packbits(2 * ones > window, axis=1, bitorder="little").view("<u8").ravel()


class BenchmarkIndex:
    """Fingerprints of benchmark items by window size and block.

    Items are told apart by their ids, and those without an id by their texts.
    """

    def __init__(self, items: list[tuple[int | None, str]]):
        self.by_size: dict[int, list[tuple[tuple[int | None, str], Counter]]] = defaultdict(list)
        #: By shingle size: each shingle's items, as (words, place in ``by_size``).
        self.known: dict[int, dict[tuple, list[tuple[int, int]]]] = defaultdict(lambda: defaultdict(list))
        self.vocabulary: set[str] = set()
        for item, text in items:
            words = words_of(text)
            if words:
                shingles = shingles_of(words)
                place, counts = (len(words), len(self.by_size[len(words)])), Counter(shingles)
                self.by_size[len(words)].append(((item, text if item is None else ""), counts))
                for shingle in counts:
                    self.known[len(shingle)][shingle].append(place)
                self.vocabulary.update(words)
        self.known = {size: dict(holders) for size, holders in self.known.items()}
        self.repetitive = {n: np.array([max(c.values()) > 1 for _, c in members]) for n, members in self.by_size.items()}
        edges = np.linspace(0, 64, MOST_BITS + 2).astype(int).tolist()
        self.blocks = [(np.uint64(a), np.uint64((1 << (b - a)) - 1)) for a, b in zip(edges, edges[1:])]
        self.tables: dict[int, tuple[np.ndarray, list[np.ndarray]]] = {}
        for size, members in self.by_size.items():
            prints = np.concatenate(
                [fingerprints(shingle_bits(list(c.elements())), sum(c.values())) for _, c in members]
            )
            tables = []
            for shift, mask in self.blocks:
                table = np.zeros((int(mask) + 1, len(members)), bool)
                table[(prints >> shift & mask).astype(int), np.arange(len(members))] = True
                tables.append(table)
            self.tables[size] = prints, tables

    def shared(self, words: list[str], size: int) -> np.ndarray:
        """Places of the shingles of ``size`` words that the benchmark has, too."""
        familiar = np.fromiter((w in self.vocabulary for w in words), bool, len(words))
        runs = np.concatenate([[0], np.cumsum(familiar)])
        places = np.flatnonzero(runs[size:] - runs[:-size] == size) if len(words) >= size else []
        known = self.known[size]
        return np.array([i for i in places if tuple(words[i : i + size]) in known], np.int64)

    def repeating(self, part: list[tuple[str, ...]], length: int, window: int, need: int) -> np.ndarray:
        """(window, item): whether they share ``need`` shingles or more and one of them repeats a shingle."""
        starts, items = np.arange(len(part) - window + 1), self.repetitive[length]
        found = np.zeros((len(starts), len(items)), bool)
        if len(set(part)) == len(part) and not items.any():
            return found
        again, seen = np.full(len(part), len(part)), {}
        for i in range(len(part) - 1, -1, -1):
            again[i] = seen.get(part[i], len(part))
            seen[part[i]] = i
        repeats = np.minimum.accumulate(again[::-1])[::-1][: len(starts)] < np.minimum(starts + window, len(part))
        if repeats.any() or items.any():
            shared: dict[int, list[int]] = defaultdict(list)
            for i, shingle in enumerate(part):
                for words, member in self.known[len(shingle)].get(shingle, ()):
                    if words == length:
                        shared[member].append(i)
            for member, places in shared.items():
                if len(places) >= need:
                    sums = np.concatenate([[0], np.cumsum(np.bincount(places, minlength=len(part)))])
                    found[:, member] = (sums[window:] - sums[:-window] >= need) & (repeats | items[member])
        return found

    def leaks(self, text: str) -> list[dict]:
        """For each item found in a text, the most similar window."""
        words, best = words_of(text), {}
        places = {size: self.shared(words, size) for size in self.known}
        for length, members in self.by_size.items():
            size = min(SHINGLE, length)
            window = length - size + 1
            need = max(1, math.ceil(2 * LEAST_SIMILARITY / (1 + LEAST_SIMILARITY) * window - 1e-9))
            if len(places[size]) < need or len(words) < length:
                continue
            first, last = places[size][: len(places[size]) - need + 1], places[size][need - 1 :]
            begins = np.maximum(last - window + 1, 0)
            ends = np.minimum(first + 1, len(words) - length + 1)
            begins, ends = begins[begins < ends], ends[begins < ends]
            if not len(begins):
                continue
            apart = np.flatnonzero(begins[1:] > ends[:-1])
            prints, tables = self.tables[length]
            for begin, end in zip(begins[[0, *(apart + 1)]].tolist(), ends[[*apart, -1]].tolist()):
                part = [tuple(words[i : i + size]) for i in range(begin, end + window - 1)]
                seen = fingerprints(shingle_bits(part), window)
                found = np.zeros((len(seen), len(members)), bool)
                for (shift, mask), table in zip(self.blocks, tables):
                    found |= table[(seen >> shift & mask).astype(int)]
                found &= np.bitwise_count(seen[:, None] ^ prints[None, :]) <= MOST_BITS
                found |= self.repeating(part, length, window, need)
                for at, member in zip(*np.nonzero(found)):
                    item, shingles = members[member]
                    alike = similarity(Counter(part[at : at + window]), shingles)
                    if alike >= LEAST_SIMILARITY and alike > best.get(item, (0, 0.0))[1]:
                        best[item] = begin + int(at), alike
        ordered = sorted(best, key=lambda item: (item[0] is None, item[0] or 0, item[1]))
        return [{"item_id": item[0], "first_word": best[item][0], "similarity": best[item][1]} for item in ordered]


def _passes(benchmark: DataFrame) -> Iterator[BenchmarkIndex]:
    """Indexes over parts of the benchmark that each fit in memory."""
    items = benchmark.where(F.col("text").isNotNull())
    size = items.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    parts = 1 + size // PASS_BYTES
    for part in range(parts):
        mine = items.where(F.pmod(F.xxhash64("item_id", "text"), F.lit(parts)) == part).select("item_id", "text")
        yield BenchmarkIndex([(r.item_id, r.text) for r in mine.collect()])


def _with_leaks(docs: DataFrame, index: BenchmarkIndex) -> DataFrame:
    shipped = docs.sparkSession.sparkContext.broadcast(index)

    @F.arrow_udf(LEAKS)
    def leaks(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        kind = pa.list_(pa.struct([("item_id", pa.int64()), ("first_word", pa.int32()), ("similarity", pa.float64())]))
        return each_batch(lambda texts: pa.array([shipped.value.leaks(t.as_py()) for t in texts], kind), batches)

    return docs.withColumn("__leaks", leaks(text_of(docs)))


def find_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """One row for each document and benchmark item found in it: doc_id, item_id, first_word, similarity.

    Null and empty texts hold nothing; items without words are never found.
    An item without an id is found like any other, with a null item_id.
    Repeated rows of ``docs`` give repeated rows.
    """
    found = None
    for index in _passes(benchmark):
        part = _with_leaks(docs.select("doc_id", "text"), index).select("doc_id", F.inline("__leaks"))
        found = part if found is None else found.union(part)
    return found


def drop_leaks(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of ``docs`` that hold no benchmark item."""
    for i, index in enumerate(_passes(benchmark)):
        docs = _with_leaks(stored(docs, "decontaminated") if i else docs, index).where(F.size("__leaks") == 0).drop("__leaks")
    return docs
