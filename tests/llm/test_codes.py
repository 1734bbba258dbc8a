"""Vector codes against plain k-means with whole numbers."""

import hashlib
from collections import defaultdict

import numpy as np

from claimflow.llm import codes


def plain_codes(vectors: np.ndarray, entries: int = 256, rounds: int = 4):
    parts = np.floor(vectors.astype(float) * 1024).astype(int).reshape(len(vectors), 4, -1)
    found, errors, books = [], 0, []
    for k in range(4):
        points, book = parts[:, k], parts[:entries, k].copy()
        for r in range(rounds + 1):
            distance = ((points[:, None] - book[None]) ** 2).sum(axis=-1)
            code = distance.argmin(axis=1)
            for j in set(code) if r < rounds else ():
                book[j] = points[code == j].sum(axis=0) // (code == j).sum()
        found.append(code)
        errors = errors + distance.min(axis=1)
        books.append(book)
    return np.stack(found, axis=1), errors, np.stack(books)


def test_codes_equal_plain_k_means(spark):
    random = np.random.default_rng(2)
    vectors = np.concatenate([random.normal(0, 0.3, (700, 16)), np.repeat(random.normal(0, 0.3, (3, 16)), 60, axis=0)]).astype(np.float32)
    labels = [None if i % 7 == 0 else int(i % 3) for i in range(len(vectors))]
    rows = [(i, v.tolist(), n, "x", -1) for i, (v, n) in enumerate(zip(vectors, labels))]
    bad = [(-3, None, 1, "x", 0), (-2, [0.5] * 15 + [None], 1, "x", 0), (-1, [float("nan")] * 16, None, "x", 0), (900, [float("inf")] * 16, 2, "x", 0)]
    table = spark.createDataFrame(bad + rows, "vec_id long, embedding array<float>, label int, code string, error long").repartition(5)
    code, error, books = plain_codes(vectors)
    sums = defaultdict(int)
    for label, e in zip(labels, error.tolist()):
        sums[label] += e
    digest = hashlib.sha256(",".join(map(str, books.ravel())).encode()).hexdigest()
    expected = {(i, "".join(f"{c:02x}" for c in code[i]), int(error[i]), sums[labels[i]], digest) for i in range(len(vectors))}
    assert {tuple(r) for r in codes.code_report(table).collect()} == expected


def test_few_rows_and_none(spark):
    kind = "vec_id long, embedding array<double>, label int"
    few = spark.createDataFrame([(None, [1.0] * 8, 1), (5, [0.0] * 8, None), (5, [0.0] * 8, None)], kind)
    assert sorted((r.code, r.error, r.label_error) for r in codes.code_report(few).collect()) == [("00000000", 0, 0)] * 2 + [("02020202", 0, 0)]
    assert codes.code_report(few.limit(0)).count() == 0


def test_balls_skip_no_closer_entry():
    random = np.random.default_rng(3)
    for spread in (1, 5, 400):
        points = random.integers(-spread, spread + 1, (3000, 3)).astype(float)
        entries = random.integers(-spread, spread + 1, (40, 3)).astype(float)
        before = random.integers(0, 40, 3000)
        for a, b in zip(codes.reassign(points, entries, before), codes.nearest(points, entries)):
            assert (a == b).all()
