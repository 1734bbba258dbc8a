"""Tell rows whose keys may be in a large set from those whose keys are not, without a shuffle.

Joining a large table with a set of keys shuffles all its rows, though most of them have no match.
Here each key sets one bit, chosen by its hash, and the bits are sent to every task.  A row whose
bit is not set has no match and stays where it is.  About one in sixteen of the others passes by mistake,
so the rows that may match still need an exact join or grouping.  Use inner or outer joins for that:
Spark moves semi and anti joins to the table itself, where they shuffle all rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, LongType, StructField, StructType

from claimflow.sources.storage import stage

BITS_PER_KEY = 16
#: Bits are stored in blocks of this many 64-bit words, 4 KB each.
WORDS = 512
#: 64 MB in each executor. Larger sets let more rows pass by mistake.
MAX_BLOCKS = 16_384
HASH_SCHEMA = StructType([StructField("_hash", LongType())])
BITS_SCHEMA = StructType([StructField("_block", LongType()), StructField("_bits", ArrayType(LongType()))])


class KeySet:
    """The keys in the only column of ``keys``."""

    def __init__(self, keys: DataFrame):
        spark = keys.sparkSession
        hashes = stage(spark, keys.select(F.xxhash64(keys.columns[0]).alias("_hash")), HASH_SCHEMA, "key-hashes")
        wanted = hashes.count() * BITS_PER_KEY
        self.blocks = 1
        while self.blocks < MAX_BLOCKS and self.blocks * WORDS * 64 < wanted:
            self.blocks *= 2
        places = hashes.select(self._place(F.col("_hash")).alias("_place"))
        words = places.selectExpr("_place DIV 64 AS _word", "shiftleft(1L, CAST(_place % 64 AS INT)) AS _set")
        empty = spark.range(self.blocks * WORDS).select(F.col("id").alias("_word"), F.lit(0).cast("long").alias("_set"))
        words = words.unionByName(empty).groupBy("_word").agg(F.bit_or("_set").alias("_set"))
        blocks = words.groupBy(F.expr(f"_word DIV {WORDS}").alias("_block")).agg(
            F.array_sort(F.collect_list(F.struct("_word", "_set")))["_set"].alias("_bits"))
        self.bits = stage(spark, blocks, BITS_SCHEMA, "key-set")

    def _place(self, key_hash: Column) -> Column:
        return F.pmod(key_hash, F.lit(self.blocks * WORDS * 64))

    def split(self, rows: DataFrame, key: Column) -> tuple[DataFrame, DataFrame]:
        """The rows whose key may be in the set or is null, and those whose key is not in it."""
        placed = rows.withColumn("_key", key).withColumn("_place", self._place(F.xxhash64("_key")))
        known = placed.join(F.broadcast(self.bits), F.expr(f"_place DIV {WORDS * 64}") == F.col("_block"))
        may = F.expr(f"_key IS NULL OR getbit(_bits[CAST(_place DIV 64 % {WORDS} AS INT)], CAST(_place % 64 AS INT)) = 1")
        return known.where(may).select(*rows.columns), known.where(~may).select(*rows.columns)


def repeated(rows: DataFrame, *columns: str) -> KeySet:
    """The 32-bit hashes of ``columns`` that more than one row has; only they are shuffled."""
    hashes = rows.select(F.hash(*columns).alias("_hash")).groupBy("_hash").agg(F.count(F.lit(1)).alias("_rows"))
    return KeySet(hashes.where("_rows > 1").select("_hash"))
