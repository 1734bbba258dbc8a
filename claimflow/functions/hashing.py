"""Row fingerprints and hash-derived attributes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType, StructType

HASH_SEPARATOR = "||"
NULL_TOKEN = "<null>"

_SCI = r"^(-?)(\d)\.(\d+)E(-?\d+)$"


def double_text(c: Column) -> Column:
    """A double as its shortest round-trip decimal text with a fraction.

    Spark prints ``1.0E7`` and ``1.0E-4`` where the conventional form is
    ``10000000.0`` and ``0.0001``; plain notation is used for exponents from
    -4 to 15 and ``1e+16``-style notation beyond, as most languages print
    floats.  ``12.0`` stays ``12.0``.
    """
    s = c.cast("string")
    sign = F.regexp_extract(s, _SCI, 1)
    lead = F.regexp_extract(s, _SCI, 2)
    frac = F.regexp_extract(s, _SCI, 3)
    exp = F.regexp_extract(s, _SCI, 4).cast("int")
    digits = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(frac))
    ndig = F.length(digits)
    int_part = F.when(
        ndig <= exp + 1, F.concat(digits, F.repeat(F.lit("0"), exp + 1 - ndig))
    ).otherwise(F.substring(digits, F.lit(1), exp + 1))
    frac_part = F.when(ndig <= exp + 1, F.lit("0")).otherwise(
        F.substring(digits, exp + 2, F.lit(1 << 20))
    )
    positive = F.concat(sign, int_part, F.lit("."), frac_part)
    negative = F.concat(sign, F.lit("0."), F.repeat(F.lit("0"), -exp - 1), digits)
    mantissa = F.concat(lead, F.when(frac == "0", F.lit("")).otherwise(F.concat(F.lit("."), frac)))
    scientific = F.concat(
        sign,
        mantissa,
        F.lit("e"),
        F.when(exp < 0, F.lit("-")).otherwise(F.lit("+")),
        F.lpad(F.abs(exp).cast("string"), 2, "0"),
    )
    return (
        F.when(F.isnan(c), F.lit("nan"))
        .when(c == F.lit(float("inf")), F.lit("inf"))
        .when(c == F.lit(float("-inf")), F.lit("-inf"))
        .when(~s.rlike(_SCI), s)
        .when((exp >= 0) & (exp < 16), positive)
        .when((exp < 0) & (exp >= -4), negative)
        .otherwise(scientific)
    )


def record_hash(schema: StructType, columns: Sequence[str] | None = None) -> Column:
    """Lower-case hex SHA-256 of the given columns as text joined by ``||``.

    NULL is written ``<null>`` and doubles in shortest round-trip form.  The
    format is ambiguous when a value contains ``||`` or the text ``<null>``;
    it is kept because downstream change detection depends on it.
    """
    names = list(columns) if columns is not None else [f.name for f in schema.fields]
    types = {f.name: f.dataType for f in schema.fields}
    parts = []
    for name in names:
        col = F.col(name)
        text = double_text(col) if isinstance(types.get(name), (DoubleType, FloatType)) else col.cast("string")
        parts.append(F.coalesce(text, F.lit(NULL_TOKEN)))
    return F.sha2(F.concat_ws(HASH_SEPARATOR, *parts), 256)


def md5_mod(c: Column, modulus: int) -> Column:
    """The MD5 of a string read as a 128-bit unsigned integer, modulo ``modulus``.

    A 128-bit value does not fit a long, so the 32 hex digits are folded four
    at a time: ``acc = (acc * 65536 + chunk) mod m``.  Every step stays below
    ``m * 65536``, which fits a long for any modulus below 2**47.
    """
    if not 0 < modulus < (1 << 47):
        raise ValueError("modulus must be positive and below 2**47")
    h = F.md5(c)
    acc = F.lit(0).cast("long")
    for i in range(8):
        chunk = F.conv(F.substring(h, 4 * i + 1, 4), 16, 10).cast("long")
        acc = F.pmod(acc * F.lit(65536) + chunk, F.lit(modulus))
    return acc
