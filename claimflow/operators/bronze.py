"""Bronze: hash landed rows and keep the latest version of each business key.

Files apply in ``landed_at`` order, then ``batch_file``.  Applying them one by
one as upserts ("replace the row when its hash differs") is equivalent to a
set-based computation per key, which Spark runs as a single shuffle:

* rows of one key are ordered by (landed_at, batch_file, record_hash);
* a row whose hash differs from the row before it is a *change point*;
* the bronze row of the key is its last change point: its content is the
  latest content, and its file and landing time are those of the file that
  last changed the content.  Resent identical content creates no change point.

Rows whose key is NULL cannot be matched by key and are matched by their hash
instead, so the partitioning key is ``(key, hash when key is NULL)``.  That also
spreads NULL-key rows over many tasks instead of one.

The *state* of a bronze table also knows the latest file that carried each row's
content.  Later files merge into the state as into the whole history, and only
keys that they hold are worked through (:func:`merged_state`).  A file that
landed before others which are already merged needs the history.

A file is known by its name and landing time: a corrected file that arrives
under an old name is a new file.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from claimflow.functions import record_hash
from claimflow.operators import keysets
from claimflow.schemas import SourceSpec

NULL_KEY_HASH = "_null_key_hash"
#: Landed rows from which on it pays to find the keys that come once, since their rows need no shuffle.
MANY_ROWS = 1_000_000


class ConflictingRowsError(RuntimeError):
    """Two different rows for one key arrived in the same file."""


def hashed(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Landed rows with their ``record_hash``."""
    return landed.select(
        *spec.columns,
        "batch_file",
        "landed_at",
        record_hash(spec.schema).alias("record_hash"),
    )


def by_key(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Landed rows as :func:`hashed` returns them, already dealt out by key.

    The hash is computed after that shuffle, since it takes as much room as the row itself.
    """
    rows = landed.select(*spec.columns, "batch_file", "landed_at")
    keyed = rows.withColumn(NULL_KEY_HASH, F.when(F.col(spec.key).isNull(), record_hash(spec.schema)))
    return keyed.repartition(*_merge_partition(spec)).withColumn("record_hash", record_hash(spec.schema))


def first_conflict(landed: DataFrame, spec: SourceSpec, many: bool = False) -> Row | None:
    """The key and file of two different landed rows for one key in one file, if there are any.

    Only keys, files and 64 bits of the hashes are shuffled, and with ``many`` rows only where a key may come twice in a file.
    """
    if many:
        file = [spec.key, "batch_file", "landed_at"]
        landed = keysets.repeated(landed, *file).split(landed, F.hash(*file))[0]
    content = F.xxhash64(record_hash(spec.schema))
    named = landed.where(F.col(spec.key).isNotNull() & F.col("batch_file").isNotNull() & F.col("landed_at").isNotNull())
    contents = named.groupBy(spec.key, "batch_file", "landed_at").agg(F.min(content).alias("_low"), F.max(content).alias("_high"))
    return contents.where("_low != _high").select(spec.key, "batch_file").first()


def as_versions(bronze: DataFrame, spec: SourceSpec) -> DataFrame:
    """Existing bronze rows in the shape of hashed landed rows."""
    return bronze.select(
        *spec.columns,
        F.col("source_file").alias("batch_file"),
        F.col("ingested_at").alias("landed_at"),
        "record_hash",
    )


def _merge_partition(spec: SourceSpec) -> list[Column]:
    return [F.col(spec.key), F.col(NULL_KEY_HASH)]


def change_log(versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """Annotate hashed rows with their position in their key's history.

    Adds ``prev_hash`` and ``prev_file`` (the row before in key order),
    ``is_change`` (content differs from the version before), ``is_new_pair``
    (first row of a (key, hash) pair within a file) and ``conflict`` (a second,
    different row for the key within the same file).
    """
    keyed = versions
    if NULL_KEY_HASH not in versions.columns:
        keyed = versions.withColumn(NULL_KEY_HASH, F.when(F.col(spec.key).isNull(), F.col("record_hash")))
    w = Window.partitionBy(*_merge_partition(spec)).orderBy("landed_at", "batch_file", "record_hash")
    prev_hash = F.lag("record_hash").over(w)
    prev_file = F.lag("batch_file").over(w)
    annotated = keyed.withColumn("prev_hash", prev_hash).withColumn("prev_file", prev_file)
    same_file = F.coalesce((F.col("prev_file") == F.col("batch_file")) & (F.lag("landed_at").over(w) == F.col("landed_at")), F.lit(False))
    hash_differs = F.coalesce(F.col("prev_hash") != F.col("record_hash"), F.lit(True))
    return (
        annotated.withColumn("is_change", hash_differs)
        .withColumn("is_new_pair", ~same_file | hash_differs)
        .withColumn("conflict", same_file & hash_differs)
    )


def _fail_on_conflict(spec: SourceSpec, condition: Column) -> Column:
    """``condition``, but raise when the row conflicts with another in its file."""
    message = F.concat(
        F.lit(f"conflicting {spec.name} rows for {spec.key} "),
        F.coalesce(F.col(spec.key), F.lit("NULL")),
        F.lit(" in file "),
        F.col("batch_file"),
    )
    return F.when(F.col("conflict"), F.raise_error(message)).otherwise(condition)


def changes(versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """The hashed versions that changed their key's content; two different ones in one file fail the job."""
    return change_log(versions, spec).filter(_fail_on_conflict(spec, F.col("is_change")))


def state(versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """One bronze row per key from hashed versions, with ``seen_at`` and ``seen_file``: the latest file that carried it."""
    log = change_log(versions, spec)
    payload = F.struct(*spec.columns, "batch_file", "landed_at", "record_hash")
    order = F.struct("landed_at", "batch_file")
    changed = _fail_on_conflict(spec, F.col("is_change"))
    last = log.groupBy(*_merge_partition(spec)).agg(
        F.max_by(payload, F.when(changed, order)).alias("v"), F.max(order).alias("seen")
    )
    return last.select(
        *[F.col(f"v.{c}").alias(c) for c in spec.columns],
        F.col("v.batch_file").alias("source_file"),
        F.col("v.record_hash").alias("record_hash"),
        F.col("v.landed_at").alias("ingested_at"),
        F.lit(spec.name).alias("record_source"),
        F.col("seen.landed_at").alias("seen_at"),
        F.col("seen.batch_file").alias("seen_file"),
    )


def landed_state(landed: DataFrame, spec: SourceSpec, many: bool = False) -> DataFrame:
    """The state after landed rows; with ``many`` of them, only rows whose keys may come more than once are shuffled."""
    if not many:
        return state(by_key(landed, spec), spec)
    key = F.when(F.col(spec.key).isNotNull(), F.hash(spec.key))
    again, once = keysets.repeated(landed.where(F.col(spec.key).isNotNull()), spec.key).split(landed, key)
    return _first_state(hashed(once, spec), spec).unionByName(state(by_key(again, spec), spec))


def _first_state(versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """The state of keys that have one version each."""
    return versions.select(
        *spec.columns,
        F.col("batch_file").alias("source_file"),
        "record_hash",
        F.col("landed_at").alias("ingested_at"),
        F.lit(spec.name).alias("record_source"),
        F.col("landed_at").alias("seen_at"),
        F.col("batch_file").alias("seen_file"),
    )


def latest_versions(versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """One bronze row per key from hashed versions (landed rows, optionally
    unioned with an existing bronze table)."""
    return state(versions, spec).select(*spec.bronze_columns)


def _merge_id(spec: SourceSpec) -> Column:
    """The key as one text, or the row's hash where the key is null."""
    return F.coalesce(F.concat(F.lit("key "), F.col(spec.key)), F.concat(F.lit("hash "), F.col("record_hash")))


def _seen_versions(known: DataFrame, columns: list[str]) -> DataFrame:
    """Landed rows that lead to the state ``known``: from the first and the latest file that carried each row's content."""
    files = F.array_distinct(F.array(
        F.struct(F.col("source_file").alias("batch_file"), F.col("ingested_at").alias("landed_at")),
        F.struct(F.col("seen_file").alias("batch_file"), F.col("seen_at").alias("landed_at")),
    ))
    return known.select(*columns, F.explode(files).alias("f")).select(*columns, "f.batch_file", "f.landed_at")


def merged_state(known: DataFrame, versions: DataFrame, spec: SourceSpec) -> DataFrame:
    """The state ``known`` after hashed ``versions`` from files that landed after all that it has seen.

    Rows whose keys don't come again pass by; with few versions Spark need not shuffle them.
    """
    known = known.withColumn("_id", _merge_id(spec))
    ids = versions.select(_merge_id(spec).alias("_id")).distinct()
    again = _seen_versions(known.join(ids, "_id", "left_semi"), [*spec.columns, "record_hash"])
    return known.join(ids, "_id", "left_anti").drop("_id").unionByName(state(again.unionByName(versions.select(*again.columns)), spec))


def merged_many(known: DataFrame, landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """What :func:`merged_state` returns, without hashes, for so many landed rows that joins would shuffle all of ``known``."""
    keys = landed.where(F.col(spec.key).isNotNull()).select(spec.key).distinct()
    again, others = keysets.KeySet(keys).split(known, F.col(spec.key))
    rows = _seen_versions(again, spec.columns).unionByName(landed.select(*spec.columns, "batch_file", "landed_at"))
    return others.unionByName(state(by_key(rows, spec), spec).select(*others.columns))


def load_bronze(landed: DataFrame, spec: SourceSpec, existing: DataFrame | None = None) -> DataFrame:
    """Upsert landed rows into a bronze table (``existing``, or an empty one).

    Result columns: the raw columns, ``source_file``, ``record_hash``,
    ``ingested_at`` and ``record_source``.  Fails (at execution) when one file
    holds two different rows for one key.
    """
    rows = landed.select(*spec.columns, "batch_file", "landed_at")
    if existing is not None:
        rows = as_versions(existing, spec).drop("record_hash").unionByName(rows)
    return landed_state(rows, spec, rows.count() >= MANY_ROWS).select(*spec.bronze_columns)


def merge_stats(landed: DataFrame, spec: SourceSpec, existing: DataFrame | None = None) -> DataFrame:
    """Per landed file: rows brought, and bronze rows inserted, updated or left unchanged.

    Each distinct (key, hash) pair of a file counts once against the state
    left by the files before it.  Inserted over all files equals the bronze
    row count.
    """
    versions = hashed(landed, spec).withColumn("_landed", F.lit(True))
    if existing is not None:
        versions = as_versions(existing, spec).withColumn("_landed", F.lit(False)).unionByName(versions)
    log = change_log(versions, spec).filter(
        _fail_on_conflict(spec, F.col("is_new_pair") & F.col("_landed"))
    )
    status = (
        F.when(F.col("prev_hash").isNull(), F.lit("inserted"))
        .when(F.col("prev_hash") != F.col("record_hash"), F.lit("updated"))
        .otherwise(F.lit("unchanged"))
    )
    pairs = log.withColumn("status", status).groupBy("batch_file", "landed_at").agg(
        F.count_if(F.col("status") == "inserted").alias("inserted"),
        F.count_if(F.col("status") == "updated").alias("updated"),
        F.count_if(F.col("status") == "unchanged").alias("unchanged"),
    )
    rows_in = landed.groupBy("batch_file", "landed_at").agg(F.count(F.lit(1)).alias("rows_in"))
    return rows_in.join(pairs, ["batch_file", "landed_at"], "left").select(
        "batch_file",
        "landed_at",
        "rows_in",
        *[F.coalesce(F.col(c), F.lit(0)).cast("long").alias(c) for c in ("inserted", "updated", "unchanged")],
    )


def version_history(landed: DataFrame, spec: SourceSpec) -> DataFrame:
    """Per non-NULL key: rows received, files, distinct contents and landing span.

    Contents compare by value: NULLs are equal and doubles compare numerically
    (Spark normalises -0.0 and NaN in grouping keys).
    """
    content = F.struct(*spec.columns)
    return (
        landed.filter(F.col(spec.key).isNotNull())
        .groupBy(spec.key)
        .agg(
            F.count(F.lit(1)).alias("rows_received"),
            F.count_distinct("batch_file").alias("files"),
            F.count_distinct(content).alias("versions"),
            F.min("landed_at").alias("first_landed_at"),
            F.max("landed_at").alias("last_landed_at"),
        )
        .withColumn("changed", F.col("versions") > 1)
    )
