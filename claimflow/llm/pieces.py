"""Split texts into the pieces that a byte-level BPE tokenizer encodes one by one.

The split runs as a Spark expression.  Encoders then see each distinct piece
of a batch once; Arrow lays out the ids of the whole batch.
"""

from __future__ import annotations

import re
from array import array
from collections.abc import Callable, Iterable, Iterator
from contextlib import contextmanager

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql import functions as F

from claimflow.llm.memory import give_back

WHITE = r"\t-\r\x20\x85\xA0\u1680\u2000-\u200A\u2028\u2029\u202F\u205F\u3000"
#: The split pattern of byte-level BPE, with Unicode's white space written out.
PIECE = (
    r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+"
    rf"| ?[^{WHITE}\p{{L}}\p{{N}}]+|[{WHITE}]+(?![^{WHITE}])|[{WHITE}]+"
)
#: Texts whose pieces are encoded at once.
PART = 2500


class Remembered:
    """An encoder that keeps its results for the batches to come.

    A Python worker sees many batches, and most words come again.  Pieces are
    kept in two generations of about ``most`` each: when the younger is full, the
    older goes, and with it the pieces that were not seen since.
    """

    def __init__(self, encode: Callable[[list[str]], list[list[int]]], most: int = 50_000):
        self.encode, self.most = encode, most
        self.known: dict[str, bytes] = {}
        self.older: dict[str, bytes] = {}

    def __call__(self, words: list[str]) -> list[bytes]:
        """The ids of each piece as packed 32-bit integers, which take less memory than lists."""
        if len(self.known) > self.most:
            self.known, self.older = {}, self.known
        known, older = self.known, self.older
        known.update((w, older[w]) for w in words if w in older and w not in known)
        new = [w for w in words if w not in known]
        known.update(zip(new, (array("i", ids).tobytes() for ids in self.encode(new))))
        return [known[w] for w in words]


@contextmanager
def remembered(encode: Callable[[list[str]], list[list[int]]]) -> Iterator[Remembered]:
    """An encoder for the batches of one task.

    Memory is given back at the end, and first what loading the vocabulary and earlier tasks left.
    """
    give_back()
    encoder = Remembered(encode)
    try:
        yield encoder
    finally:
        encoder.known, encoder.older = {}, {}
        give_back()


def pieces(text: Column, special: Iterable[str]) -> Column:
    """Array of a text's pieces in order; each special token's string is a piece of its own."""
    plain = F.regexp_extract_all(text, F.lit(PIECE), F.lit(0))
    special = list(special)
    if not special:
        return plain
    found = "|".join(re.escape(s).replace("/", r"\/") for s in special)
    between = F.transform(F.split(text, found, -1), lambda t: F.regexp_extract_all(t, F.lit(PIECE), F.lit(0)))
    marks = F.transform(F.regexp_extract_all(text, F.lit(found), F.lit(0)), lambda m: F.array(m))
    mixed = F.flatten(F.zip_with(between, marks, lambda a, b: F.concat(a, F.coalesce(b, F.array().cast("array<string>")))))
    return F.when(F.regexp_like(text, F.lit(found)), mixed).otherwise(plain)


def encode_lists(lists: pa.Array, encode: Remembered) -> pa.Array:
    """Replace each list of pieces by the list of their ids; ``encode`` gets distinct pieces.

    A part of the batch at a time, so that the worker needs less memory.
    """
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    parts = [_encode_part(lists.slice(a, PART), encode) for a in range(0, max(1, len(lists)), PART)]
    pa.default_memory_pool().release_unused()
    return pa.concat_arrays(parts)


def _encode_part(lists: pa.Array, encode: Remembered) -> pa.Array:
    words = lists.flatten().dictionary_encode()
    coded = encode(words.dictionary.to_pylist())
    ends = (np.cumsum([0, *map(len, coded)]) // 4).astype(np.int32)
    flat = np.frombuffer(b"".join(coded), np.int32)
    ids = pa.ListArray.from_arrays(pa.array(ends), pa.array(flat)).take(words.indices)
    # The pieces of all texts lie end to end, so a text's ids are those from its first piece to its last.
    pieces_before = lists.offsets.to_numpy() - lists.offsets[0].as_py()
    return pa.ListArray.from_arrays(pa.array(ids.offsets.to_numpy()[pieces_before]), ids.values)
