"""Document quality with verdicts on whole hosts.

Each document is measured and held against a few rules.  Failures are then
added up by host, and each host's failure rate is shrunk towards the corpus
with a beta prior fitted to the hosts' own rates, so that small hosts are not
condemned by a few documents.  A host whose shrunk rate is above the limit
loses all its documents.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import let, stored, text_of

BLANK = r"[\x20\x09-\x0D]+"
SYMBOLS = "#*$%&|<>"
LEAST_WORDS = 50
#: A host is refused when more than this share of its documents fails, after shrinking.
MOST_FAILURES = 0.8


def _repeated_words(words: Column) -> Column:
    """How many words lie in a three-word window that occurs at least twice."""
    windows = F.transform(
        F.sequence(F.lit(0), F.size(words) - 3),
        lambda i: F.struct(F.xxhash64(F.get(words, i), F.get(words, i + 1), F.get(words, i + 2)).alias("h"), i.alias("i")),
    )
    return F.when(F.size(words) < 3, F.lit(0)).otherwise(let(F.sort_array(windows), _covered))


def _covered(ordered: Column) -> Column:
    """Words covered by windows that share their hash with a neighbour in ``ordered``."""
    repeated = F.filter(
        ordered, lambda w, k: (w["h"] == F.get(ordered, k - 1)["h"]) | (w["h"] == F.get(ordered, k + 1)["h"])
    )
    starts = F.sort_array(F.transform(repeated, lambda w: w["i"]))
    done = F.aggregate(
        starts,
        F.struct(F.lit(0).alias("n"), F.lit(0).alias("end")),
        lambda d, i: F.struct((d["n"] + i + 3 - F.greatest(i, d["end"])).alias("n"), (i + 3).alias("end")),
    )
    return done["n"]


def measure(docs: DataFrame) -> DataFrame:
    """Columns doc_id and source with the counts of each document.

    ``n_words``, ``word_chars`` (code points in words), ``n_symbols``,
    ``n_dup_lines`` (lines with a word that equal an earlier one) and
    ``n_repeat_words``.  A null text counts as empty.
    """
    text = text_of(docs)

    def in_words(words: Column) -> Column:
        return F.struct(
            F.size(words).cast("long").alias("n_words"),
            F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
            _repeated_words(words).cast("long").alias("n_repeat_words"),
        )

    words = let(F.filter(F.split(text, BLANK), lambda w: w != ""), in_words)
    lines = F.filter(F.split(text, "\n"), lambda x: F.regexp_like(x, F.lit(r"[^\x20\x09-\x0D]")))
    return docs.select(
        "doc_id",
        "source",
        F.inline(F.array(words)),
        (F.length(text) - F.length(F.translate(text, SYMBOLS, ""))).cast("long").alias("n_symbols"),
        let(lines, lambda x: F.size(x) - F.size(F.array_distinct(x))).cast("long").alias("n_dup_lines"),
    )


def host_verdicts(measured: DataFrame, host: str = "source") -> DataFrame:
    """Per host: documents, failures, shrunk failure rate and ``host_kept``.

    The prior's mean is the mean of the hosts' rates and its weight follows
    from their variance (method of moments).  When the hosts do not differ,
    the prior counts as one document.
    """
    hosts = measured.where(F.col(host).isNotNull()).groupBy(host).agg(
        F.count("*").alias("n_docs"), F.sum(F.col("base_failed").cast("long")).alias("n_failed")
    )
    rate = F.col("n_failed") / F.col("n_docs")
    prior = hosts.agg(F.avg(rate).alias("mean"), F.var_pop(rate).alias("variance")).select(
        "mean",
        F.when(F.col("variance") > 0, F.greatest(F.lit(1.0), F.col("mean") * (1 - F.col("mean")) / F.col("variance") - 1))
        .otherwise(1.0)
        .alias("weight"),
    )
    shrunk = (F.col("n_failed") + F.col("mean") * F.col("weight")) / (F.col("n_docs") + F.col("weight"))
    return (
        hosts.join(F.broadcast(prior))
        .select(host, "n_docs", "n_failed", shrunk.alias("host_rate"))
        .withColumn("host_kept", F.col("host_rate") <= MOST_FAILURES)
    )


def judge_documents(docs: DataFrame) -> DataFrame:
    """Counts of each document, whether it fails by itself, and whether it is kept.

    A document without a host is judged by itself alone.
    """
    failed = (F.col("n_words") < LEAST_WORDS) | (100 * F.col("n_repeat_words") > 50 * F.col("n_words"))
    measured = stored(measure(docs).withColumn("base_failed", failed), "quality-measures")
    hosts = stored(host_verdicts(measured), "quality-hosts").select("source", "host_rate", "host_kept")
    return (
        measured.join(hosts, "source", "left")
        .withColumn("kept", ~F.col("base_failed") & F.coalesce("host_kept", F.lit(True)))
        .select(
            "doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed", "kept", "host_rate"
        )
    )
