"""Language identification with hyperdimensional profiles.

Every letter has a random vector of +1 and -1.  An n-gram's vector binds its
letters' vectors, each permuted by its place (here: rolled), by multiplying
them.  A text's vector bundles (adds) those of all its n-grams, a language's
prototype bundles its training texts, and the prototype with the largest
cosine names the language.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.memory import each_batch, give_back
from claimflow.llm.tables import own_columns, text_of

DIMENSIONS = 1024
ORDER = 3
#: Rows of the letter table; letters whose code points are equal modulo this share a vector.
LETTERS = 1 << 12
#: Training documents a language, give or take chance: those with the smallest hashes of their ids.
TRAINING_DOCS = 2000
#: N-grams whose vectors are held at once.
BLOCK = 1 << 10
UNKNOWN = "und"


@lru_cache(maxsize=1)
def letter_vectors() -> np.ndarray:
    """Letter vectors for each place in an n-gram: (place, letter, dimension)."""
    signs = np.random.default_rng(10).integers(0, 2, (LETTERS, DIMENSIONS), np.int8) * 2 - 1
    return np.stack([np.roll(signs, place, axis=1) for place in range(ORDER)])


@lru_cache(maxsize=1)
def is_letter() -> np.ndarray:
    return np.fromiter((chr(c).isalpha() for c in range(0x110000)), bool, 0x110000)


def text_vector(text: str) -> np.ndarray | None:
    """The bundled n-gram vector of a whole text; None if it has no letter.

    Everything between letters counts as one space, and so do the text's ends.
    """
    points = np.frombuffer(text.lower().encode("utf-32-le", "replace"), np.uint32)
    letter = is_letter()[points]
    if not letter.any():
        return None
    keep = letter | np.concatenate([[False], letter[:-1]])
    codes = np.where(letter, points % (LETTERS - 1) + 1, 0)[keep]
    codes = np.concatenate([[0], codes, [0]] if codes[-1] else [[0], codes]).astype(np.int64)
    grams = sum(codes[i : len(codes) - ORDER + 1 + i] * LETTERS**i for i in range(ORDER))
    grams, counts = np.unique(grams, return_counts=True)
    letters, total = letter_vectors(), np.zeros(DIMENSIONS, np.float32)
    for a in range(0, len(grams), BLOCK):
        some = grams[a : a + BLOCK]
        bound = letters[0][some % LETTERS]
        for place in range(1, ORDER):
            bound = bound * letters[place][some // LETTERS**place % LETTERS]
        total += counts[a : a + BLOCK].astype(np.float32) @ bound.astype(np.float32)
    return total


def held_out(doc_id: Column) -> Column:
    """True for the third of the documents that training never sees."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 3 == 1, F.lit(False))


def train_profiles(docs: DataFrame, most_docs: int = TRAINING_DOCS) -> dict[str, list[float]]:
    """A prototype of length one for each language in ``lang``, from documents that aren't held out.

    A language with more than ``most_docs`` documents is learned from about
    that many, chosen by the hashes of their ids.  One vector for each language
    reaches the driver.
    """
    known = docs.where(F.col("lang").isNotNull() & F.col("text").isNotNull() & ~held_out(F.col("doc_id")))
    sizes = known.groupBy("lang").agg(F.count("*").alias("n"))
    place = F.xxhash64("doc_id") / 2.0**64 + 0.5  # between 0 and 1
    sample = known.join(F.broadcast(sizes), "lang").where(place * F.col("n") <= most_docs).select("lang", "text")

    def bundled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums: dict[str, np.ndarray] = {}
        for batch in batches:
            for lang, text in zip(batch["lang"].to_pylist(), batch["text"].to_pylist()):
                vector = text_vector(text)
                if vector is not None:
                    sums[lang] = sums.get(lang, 0) + vector / np.linalg.norm(vector).clip(1)
        rows = [(lang, i, float(x)) for lang, vector in sums.items() for i, x in enumerate(vector)]
        yield pa.RecordBatch.from_pylist(
            [{"lang": a, "i": b, "x": c} for a, b, c in rows], pa.schema([("lang", pa.string()), ("i", pa.int32()), ("x", pa.float64())])
        )
        give_back()

    parts = sample.mapInArrow(bundled, "lang string, i int, x double").groupBy("lang", "i").agg(F.sum("x").alias("x"))
    profiles: dict[str, np.ndarray] = {}
    for lang, i, x in parts.collect():
        profiles.setdefault(lang, np.zeros(DIMENSIONS))[i] = x
    return {lang: (v / max(np.linalg.norm(v), 1e-9)).tolist() for lang, v in sorted(profiles.items())}


def predict(text: Column, profiles: dict[str, list[float]]) -> Column:
    """Struct (lang, score): the closest language and its cosine, or ``und`` and 0 without letters.

    Without any profile, the language of a text with letters is null, and its score 0.
    """
    names = [*profiles]
    matrix = np.array([profiles[n] for n in names], np.float32).reshape(len(names), DIMENSIONS)

    def found(texts: pa.Array) -> pa.Array:
        langs, scores = [], []
        for text in texts:
            vector = text_vector(text.as_py())
            if vector is None or not names:
                langs.append(UNKNOWN if vector is None else None)
                scores.append(0.0)
                continue
            cosines = matrix @ vector / max(float(np.linalg.norm(vector)), 1e-9)
            best = int(cosines.argmax())
            langs.append(names[best])
            scores.append(min(1.0, max(0.0, float(cosines[best]))))
        return pa.StructArray.from_arrays([pa.array(langs, pa.string()), pa.array(scores, pa.float64())], ["lang", "score"])

    @F.arrow_udf("struct<lang:string,score:double>")
    def closest(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        return each_batch(found, batches)

    # Otherwise Spark computes it once for a filter on the result and once more for the result.
    return closest.asNondeterministic()(text)


def identify(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``lang_pred`` and ``score``; profiles are learned from ``docs`` itself.

    A null text and one without letters are ``und`` with score 0.  Where no
    document teaches a language, texts with letters have a null ``lang_pred``.
    """
    profiles = train_profiles(docs.select("doc_id", "lang", "text"))
    found = docs.withColumn("__found", predict(text_of(docs), profiles))
    return found.select(*own_columns(found, "lang_pred", "score", "__found"), F.col("__found.lang").alias("lang_pred"), F.col("__found.score").alias("score"))


def language_report(docs: DataFrame) -> DataFrame:
    """Per document: whether it was held out of training, the language found, and its score."""
    found = identify(docs.select("doc_id", "lang", "text"))
    return found.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "lang_pred", "score")
