"""Periodic runs: stretches of words that repeat with a fixed period, four times or more.

Each word of such a run occurs in it at least four times.  So a word that
occurs less often within a segment of a text lies in no run there and splits the
segment.  The parts are counted anew until no word splits them; most text is
gone by then.  The segments that are left are scanned lag by lag: a run of
period q holds four equal words at places that are multiples of q.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import own_columns, text_of

#: A run repeats its period so many times, and has at least so many words.
TIMES = 4
LEAST = 6
#: Bytes of text whose words are numbered at once; a longer text is taken alone.
PART = 4 << 20
RUNS = "array<struct<start:long,length:long,period:long>>"


def words_of(texts: pa.StringArray) -> tuple[pa.BinaryArray, np.ndarray]:
    """The words of all texts end to end, and the number of words before each text (and after the last)."""
    ends = np.frombuffer(texts.buffers()[1], np.int32)[texts.offset : texts.offset + len(texts) + 1].astype(np.int64)
    data = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[ends[0] : ends[-1]]
    ends = ends - ends[0]
    letter = ~((data == 32) | ((data >= 9) & (data <= 13)))
    first = letter.copy()
    first[1:] &= ~letter[:-1]
    borders = ends[ends < len(data)]
    first[borders] = letter[borders]
    starts = np.flatnonzero(first)
    cuts = np.append(np.cumsum(letter)[starts] - 1, letter.sum()).astype(np.int32)
    buffers = [None, pa.py_buffer(cuts.tobytes()), pa.py_buffer(data[letter].tobytes())]
    return pa.Array.from_buffers(pa.binary(), len(starts), buffers), np.searchsorted(starts, ends)


def segments(codes: np.ndarray, cuts: np.ndarray) -> Iterator[tuple[int, int]]:
    """The parts (start, end) of texts in which every word occurs often enough to be in a run.

    ``cuts`` are the places where texts begin and end.
    """
    at = np.arange(len(codes))
    segment = np.repeat(np.arange(len(cuts) - 1), np.diff(cuts))
    while len(at):
        _, word, counts = np.unique(segment * (codes.max() + 1) + codes[at], return_inverse=True, return_counts=True)
        stays = counts[word] >= TIMES
        split = np.bincount(segment, ~stays) > 0
        whole = ~split[segment]
        if whole.any():
            starts = np.flatnonzero(np.diff(segment[whole], prepend=-1))
            yield from zip(at[whole][starts].tolist(), (at[whole][np.append(starts[1:], whole.sum()) - 1] + 1).tolist())
        left = stays & ~whole
        at, segment = at[left], segment[left]
        if len(at):
            fresh = np.concatenate([[True], (np.diff(at) > 1) | (np.diff(segment) > 0)])
            segment = np.cumsum(fresh) - 1
            long = np.bincount(segment)[segment] >= LEAST
            at, segment = at[long], np.unique(segment[long], return_inverse=True)[1]


def alike(a: np.ndarray, b: np.ndarray) -> int:
    """The number of equal values before the first difference."""
    done, step, most = 0, 64, min(len(a), len(b))
    while done < most:
        differ = a[done : min(done + step, most)] != b[done : min(done + step, most)]
        if differ.any():
            return done + int(differ.argmax())
        done, step = done + step, 2 * step
    return most


def scan(codes: np.ndarray) -> list[tuple[int, int, int]]:
    """The runs (start, length, period) of one segment."""
    found: dict[tuple[int, int], int] = {}
    wide: list[tuple[int, int, int]] = []  # runs that are long enough to hold places of the lag
    for lag in range(1, len(codes) // TIMES + 1):
        wide = [run for run in wide if run[1] - run[0] > 3 * lag]
        every = codes[::lag]
        same = every[1:] == every[:-1]
        places = np.flatnonzero(same[:-2] & same[1:-1] & same[2:]) * lag
        if not len(places):
            continue
        for start, end, period in wide:  # inside a run whose period divides the lag, there is no new run
            if lag % period == 0:
                places = places[(places < start) | (places + 3 * lag >= end)]
        after = 0
        for place in places.tolist():
            if place < after:
                continue
            end = place + alike(codes[place:], codes[place + lag :]) + lag
            start = place - alike(codes[:place][::-1], codes[lag : place + lag][::-1])
            after = end - lag
            if end - start >= max(LEAST, TIMES * lag) and (start, end) not in found:  # the smallest period comes first
                found[start, end] = lag
                wide.append((start, end, lag))
    return sorted(((start, end - start, period) for (start, end), period in found.items()), key=lambda run: (run[0], run[2]))


def runs_of(texts: pa.StringArray) -> pa.StructArray:
    """Per text: its runs, and its words without repetitions, joined by spaces."""
    words, cuts = words_of(texts)
    codes = words.dictionary_encode().indices.to_numpy().astype(np.int64)
    starts, lengths, periods = [], [], []
    keep = np.ones(len(codes), bool)
    for a, b in sorted(segments(codes, cuts)):
        for start, length, period in scan(codes[a:b]):
            starts.append(a + start)
            lengths.append(length)
            periods.append(period)
            keep[a + start + period : a + start + length] = False
    text = np.searchsorted(cuts, starts, "right") - 1
    runs = pa.StructArray.from_arrays(
        [pa.array(np.array(starts, np.int64) - cuts[text]), pa.array(lengths, pa.int64()), pa.array(periods, pa.int64())],
        ["start", "length", "period"],
    )
    ends = np.searchsorted(text, np.arange(len(texts) + 1)).astype(np.int32)
    kept = np.concatenate([[0], np.cumsum(keep)])[cuts].astype(np.int32)
    lists = pa.ListArray.from_arrays(pa.array(kept), words.filter(pa.array(keep)))
    collapsed = pc.binary_join(lists, b" ").cast(pa.string())
    return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends), runs), collapsed], ["runs", "collapsed"])


def periodic_runs(text: Column) -> Column:
    """A struct of a text's ``runs`` (start and length in words, and period; by start) and the text ``collapsed``.

    A run has the smallest period that it repeats, at least four periods and six
    words, and no neighbouring word continues it.  The collapsed text keeps the
    first period of each run; its words are joined by one space.
    """

    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def found(texts: pa.Array) -> pa.Array:
        texts = texts.cast(pa.string())
        part = np.cumsum(pc.binary_length(texts).to_numpy()) // PART
        borders = [0, *(np.flatnonzero(np.diff(part)) + 1).tolist(), len(texts)]
        return pa.concat_arrays([runs_of(texts.slice(a, b - a)) for a, b in zip(borders, borders[1:])])

    return found(text)


def find_runs(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` with ``runs`` and ``collapsed``, which replace columns of these names.

    A null text has no words and no runs.
    """
    found = docs.withColumn("__found", periodic_runs(text_of(docs)))
    return found.select(*own_columns(found, "runs", "collapsed", "__found"), "__found.runs", "__found.collapsed")


def run_report(docs: DataFrame) -> DataFrame:
    """Per document: number of runs, the longest run, and digests of all runs and of the collapsed text.

    Of equally long runs the first counts.  ``exponent_milli`` is how many times the
    longest run repeats its period, in thousandths.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(r.length.alias("length"), (-r.start).alias("before"), (-r.period).alias("shorter"))))
    found = find_runs(docs.select("doc_id", "text")).withColumn("longest", longest)
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r.start, r.length, r.period), F.lit("\n")))
    length, period = F.col("longest.length"), -F.col("longest.shorter")
    return found.select(
        "doc_id",
        F.size("runs").cast("long").alias("n_runs"),
        (-F.col("longest.before")).alias("start"),
        length.alias("length"),
        period.alias("period"),
        F.floor(1000 * length / period).alias("exponent_milli"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"),
        F.sha2("collapsed", 256).alias("collapsed_sha256"),
    )
