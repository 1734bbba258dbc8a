"""Periodic runs against a plain search of all lags."""

import re

import numpy as np
import pyarrow as pa
import pytest

from claimflow.llm import periods


def plain_runs(words: list[str]) -> list[tuple[int, int, int]]:
    found = {}
    for lag in range(1, len(words) // 4 + 1):
        start = 0
        while start + lag < len(words):
            end = start + lag
            while end < len(words) and words[end] == words[end - lag]:
                end += 1
            if end - start >= max(6, 4 * lag):
                found.setdefault((start, end - start), lag)
            start = max(start + 1, end - lag + 1)
    return sorted(((a, n, lag) for (a, n), lag in found.items()), key=lambda r: (r[0], r[2]))


def plain_collapsed(words: list[str], runs: list[tuple[int, int, int]]) -> str:
    gone = {i for start, length, period in runs for i in range(start + period, start + length)}
    return " ".join(w for i, w in enumerate(words) if i not in gone)


def random_texts() -> list[str]:
    random = np.random.default_rng(1)
    texts = []
    for _ in range(400):
        words = []
        for _ in range(random.integers(0, 6)):
            period = [f"w{i}" for i in random.integers(0, random.integers(1, 6), random.integers(1, 7))]
            words += (period * 9)[: random.integers(0, 40)]
        texts.append(random.choice([" ", "\n", "\t ", "\x0b"]).join(words))
    return texts


@pytest.mark.parametrize("part", [64, periods.PART])
def test_runs_equal_a_plain_search(monkeypatch, part):
    monkeypatch.setattr(periods, "PART", part)
    texts = ["", " ", "a " * 5, "a " * 6, "a b " * 3, "a b " * 4, "é\xa0é é\xa0é é\xa0é " * 3, *random_texts(), "x " * 30000, "x y z " * 5000 + "y"]
    found = [r for a in range(0, len(texts), 50) for r in periods.runs_of(pa.array(texts[a : a + 50])).to_pylist()]
    some = 0
    for text, row in zip(texts, found):
        words = re.findall("[^\x20\x09-\x0d]+", text)
        expected = plain_runs(words) if len(words) < 1000 else [(0, len(words), 1)] if text[1] == " " and text[2] == "x" else [(0, 15000, 3)]
        assert [tuple(r.values()) for r in row["runs"]] == expected
        assert row["collapsed"] == plain_collapsed(words, expected)
        some += len(expected) > 1
    assert some > 50


def test_documents_with_odd_rows(spark, odd_docs):
    docs = odd_docs.withColumnRenamed("kinds", "runs")
    found = periods.find_runs(docs)
    assert sorted(found.columns) == sorted([*docs.columns, "collapsed"])
    assert sorted(r.text or "" for r in found.collect()) == sorted(r.text or "" for r in docs.collect())
    report = {r.doc_id: r for r in periods.run_report(odd_docs).collect()}
    assert report[0].n_runs == 0 and report[0].start is None and report[0].exponent_milli is None
    assert (report[12].start, report[12].length, report[12].period, report[12].exponent_milli) == (0, 6000, 2, 3_000_000)
    assert periods.run_report(odd_docs.limit(0)).count() == 0
