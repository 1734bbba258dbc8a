"""Column functions: money rounding, double text, hashing moduli, dates."""

import hashlib

from pyspark.sql import functions as F

from claimflow.functions import div_half_up, double_text, iso_date, md5_mod, mean_money


def test_div_half_up(spark):
    cases = [(5, 2, 3), (-5, 2, -3), (4, 3, 1), (7, 2, 4), (1, 3, 0), (0, 5, 0), (3, 0, None)]
    df = spark.createDataFrame([(a, b) for a, b, _ in cases], "a long, b long")
    got = [r[0] for r in df.select(div_half_up(F.col("a"), F.col("b"))).collect()]
    assert [None if g is None else int(g) for g in got] == [c for _, _, c in cases]


def test_mean_money_rounds_half_up_exactly(spark):
    df = spark.createDataFrame([(1.00,), (1.01,), (None,)], "x double")
    assert df.agg(mean_money(F.col("x"))).collect()[0][0] == 1.01


def test_double_text_matches_shortest_repr(spark):
    values = [12.0, 91.54, -0.01, 0.0, -0.0, 1e7, 12345678.9, 1e-4, 1e-5, 1e16, 2.5e20, 123.456]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    got = [r[0] for r in df.select(double_text(F.col("x"))).collect()]
    assert got == [repr(v) for v in values]


def test_md5_mod_matches_integer_arithmetic(spark):
    ids = [f"id-{i}" for i in range(50)] + ["", "00000000-7777-4777-a000-100000000000"]
    df = spark.createDataFrame([(i,) for i in ids], "id string")
    for m in (4, 15, 100, 9_000_000_000):
        got = [r[0] for r in df.select(md5_mod(F.col("id"), m)).collect()]
        assert got == [int(hashlib.md5(i.encode()).hexdigest(), 16) % m for i in ids]


def test_iso_date_is_strict(spark):
    df = spark.createDataFrame([("2025-01-31",), ("2025-02-30",), ("01/31/2025",), ("n/a",), ("",), (None,),
                                ("2025-1-5",), (" 2025-01-31",)], "d string")
    got = [r[0] for r in df.select(iso_date(F.col("d")).cast("string")).collect()]
    assert got == ["2025-01-31", None, None, None, None, None, None, None]
