"""Claims for analysts who must not see who the members are."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Bytes of a block of SHA-256, to which the secret is padded.
BLOCK = 64
COLUMNS = [
    "claim_id", "member_key", "birth_year", "gender", "member_state", "plan_id", "provider_id", "provider_specialty",
    "provider_state", "service_date", "claim_month", "diagnosis_code", "procedure_code", "claim_status", "billed_amount",
    "paid_amount", "patient_responsibility", "is_high_cost_claim",
]


def _keyed_hash(text: Column, inner: Column, outer: Column) -> Column:
    """HMAC-SHA256 in hexadecimal digits; ``inner`` and ``outer`` are the two paddings of the secret."""
    first = F.unhex(F.sha2(F.concat(inner, F.encode(text, "UTF-8")), 256))
    return F.sha2(F.concat(outer, first), 256)


def deidentify(mc: DataFrame, secret: str) -> DataFrame:
    """Silver claims with ``member_key`` for the member's id and the year of birth for the date; names and cities go.

    The key is an HMAC of the exact id, so it can't be computed without the secret.
    The secret enters as a row of data, not as a literal, so that no plan shows it.
    """
    if not secret:
        raise ValueError("a secret is needed to mask member ids")
    key = secret.encode()
    if len(key) > BLOCK:
        raise ValueError(f"the secret must not be longer than {BLOCK} bytes")
    padded = key.ljust(BLOCK, b"\0")
    pads = (bytearray(b ^ 0x36 for b in padded), bytearray(b ^ 0x5C for b in padded))
    one_row = mc.sparkSession.createDataFrame([pads], "_inner binary, _outer binary")
    keyed = mc.crossJoin(F.broadcast(one_row)).withColumn("member_key", _keyed_hash(F.col("member_id"), F.col("_inner"), F.col("_outer")))
    return keyed.withColumn("birth_year", F.year("date_of_birth")).select(*COLUMNS)
