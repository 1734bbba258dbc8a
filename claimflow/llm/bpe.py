"""Byte-pair encoding by a walk over the trie of distinct words, and decoding.

The last token of a prefix determines its whole encoding: drop that token and
look up the shorter prefix.  So a depth-first walk over the trie of a batch's
words computes one last token for each prefix, and words that begin alike
share the work.  A token can follow another exactly if no merge would have
joined them across their border.
"""

from __future__ import annotations

import json
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.pieces import PART, encode_lists, pieces, remembered
from claimflow.llm.tables import own_columns, text_of


def byte_symbols() -> dict[str, int]:
    """The printable stand-ins by which byte-level vocabularies write bytes."""
    shown = [*range(33, 127), *range(161, 173), *range(174, 256)]
    hidden = [b for b in range(256) if b not in set(shown)]
    return {chr(b): b for b in shown} | {chr(256 + i): b for i, b in enumerate(hidden)}


class Vocabulary:
    """Tokens and merges of a byte-level BPE model in the tokenizers library's JSON format."""

    def __init__(self, definition: str):
        parts = json.loads(definition)
        symbols = byte_symbols()
        self.special = {t["content"]: t["id"] for t in parts["added_tokens"]}
        self.ids = {bytes(symbols[c] for c in t): i for t, i in parts["model"]["vocab"].items() if t not in self.special}
        self.bytes_of = {i: t for t, i in self.ids.items()} | {i: t.encode() for t, i in self.special.items()}
        self.merges: dict[tuple[int, int], int] = {}
        self.parts: dict[int, tuple[int, int, int]] = {}  # token: its rank and the two tokens that it joins
        for rank, pair in enumerate(parts["model"]["merges"]):
            left, right = (self.ids[bytes(symbols[c] for c in t)] for t in (pair.split(" ") if isinstance(pair, str) else pair))
            self.merges[left, right] = rank
            self.parts.setdefault(self.ids[self.bytes_of[left] + self.bytes_of[right]], (rank, left, right))
        self.longest = [0] * 256  # of the tokens that end with a byte
        for token in self.ids:
            self.longest[token[-1]] = max(self.longest[token[-1]], len(token))

    def may_follow(self, left: int, right: int) -> bool:
        """Whether ``left`` and ``right`` stay apart when their joined text is encoded.

        Goes back through the merges that built the two tokens, latest first,
        and asks at each moment whether the two pieces at the border would
        have merged before either was merged into its own token.
        """
        never = len(self.merges)
        left_until = right_until = never
        while True:
            rank = self.merges.get((left, right))
            if rank is not None and rank < left_until and rank <= right_until:
                return False
            made_left, made_right = self.parts.get(left), self.parts.get(right)
            if made_left is None and made_right is None:
                return True
            if made_right is None or (made_left is not None and made_left[0] > made_right[0]):
                left_until, _, left = made_left
            else:
                right_until, right, _ = made_right

    def encode_words(self, words: list[str]) -> list[list[int]]:
        """Token ids of each word.

        Sorted, the words are the trie's leaves in depth-first order; the
        stack holds the last token and its length for each prefix on the path.
        """
        ids, longest, may_follow = self.ids, self.longest, self.may_follow
        order = sorted((w.encode(), i) for i, w in enumerate(words) if w not in self.special)
        out: list[list[int]] = [[self.special[w]] if w in self.special else [] for w in words]
        before, path = b"", []
        for word, place in order:
            shared = 0
            for a, b in zip(word, before):
                if a != b:
                    break
                shared += 1
            del path[shared:]
            for end in range(shared + 1, len(word) + 1):
                for start in range(max(0, end - longest[word[end - 1]]), end):
                    token = ids.get(word[start:end])
                    if token is not None and (start == 0 or may_follow(path[start - 1][0], token)):
                        path.append((token, start))
                        break
            coded, end = out[place], len(word)
            while end:
                token, end = path[end - 1]
                coded.append(token)
            coded.reverse()
            before = word
        return out


@lru_cache(maxsize=2)
def vocabulary(definition: str) -> Vocabulary:
    return Vocabulary(definition)


@lru_cache(maxsize=2)
def token_table(definition: str) -> pa.Array:
    """The bytes of each token, by id."""
    tokens = vocabulary(definition).bytes_of
    return pa.array([tokens.get(i) for i in range(max(tokens) + 1)], pa.binary())


def _decoded(lists: pa.ListArray, definition: str) -> pa.Array:
    """The text of each list of ids; broken UTF-8 shows as replacement characters.

    A part of the batch at a time, so that the worker needs less memory.
    """
    return pa.concat_arrays([_decoded_part(lists.slice(a, PART), definition) for a in range(0, max(1, len(lists)), PART)])


def _decoded_part(lists: pa.ListArray, definition: str) -> pa.Array:
    # The tokens of all texts lie end to end, so a text is a slice of their bytes.
    tokens = token_table(definition).take(lists.flatten())
    ends = np.frombuffer(tokens.buffers()[1], np.int32)[: len(tokens) + 1]
    cuts = pa.py_buffer(ends[lists.offsets.to_numpy() - lists.offsets[0].as_py()].tobytes())
    texts = pa.Array.from_buffers(pa.binary(), len(lists), [None, cuts, tokens.buffers()[2]])
    try:
        return texts.cast(pa.string())
    except pa.ArrowInvalid:
        return pa.array([t.decode("utf-8", "replace") for t in texts.to_pylist()], pa.string())


def encode(text: Column, definition: str) -> Column:
    """Token ids (array of int) of a text; no special tokens are added, those in the text are found.

    ``definition`` is the content of the tokenizer's JSON file.
    """

    @F.arrow_udf("array<int>")
    def coded(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with remembered(vocabulary(definition).encode_words) as encoder:
            for words in batches:
                yield encode_lists(words, encoder)
                del words

    return coded(pieces(text, vocabulary(definition).special))


def decode(ids: Column, definition: str) -> Column:
    """The text of token ids, special tokens included; broken UTF-8 shows as replacement characters."""

    @F.arrow_udf("string")
    def text(lists: pa.Array) -> pa.Array:
        return _decoded(lists, definition)

    return text(ids)


def encode_and_decode(text: Column, definition: str) -> Column:
    """A struct of a text's ``token_ids`` and of the text ``decoded`` from them, each text encoded once."""

    @F.arrow_udf("token_ids array<int>, decoded string")
    def both(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        with remembered(vocabulary(definition).encode_words) as encoder:
            for words in batches:
                ids = encode_lists(words, encoder)
                yield pa.StructArray.from_arrays([ids, _decoded(ids, definition)], ["token_ids", "decoded"])
                del words, ids

    return both(pieces(text, vocabulary(definition).special))


def encode_documents(docs: DataFrame, definition: str) -> DataFrame:
    """The rows of ``docs`` with ``token_ids``, ``n_tokens`` and the text ``decoded`` from the ids.

    A null text has no tokens and decodes to the empty text.  Columns of these names are replaced.
    """
    added = ("token_ids", "n_tokens", "decoded")
    coded = docs.select(*own_columns(docs, *added), encode_and_decode(text_of(docs), definition).alias("_coded"))
    return coded.select(
        *own_columns(coded, "_coded"),
        F.col("_coded.token_ids").alias("token_ids"),
        F.size("_coded.token_ids").cast("long").alias("n_tokens"),
        F.col("_coded.decoded").alias("decoded"),
    )


def round_trip(docs: DataFrame, definition: str) -> DataFrame:
    """Per document: number of tokens, digest of the ids, digest of the text decoded from them."""
    return encode_documents(docs.select("doc_id", "text"), definition).select(
        "doc_id",
        "n_tokens",
        F.sha2(F.array_join(F.col("token_ids").cast("array<string>"), ","), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )
