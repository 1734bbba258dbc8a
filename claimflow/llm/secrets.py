"""Find credentials in texts through a trigram inverted index.

Each rule's regular expression is turned into a Boolean query over trigrams
that every match must contain.  The index posts, for each such trigram, the
texts that hold it; intersecting postings gives the candidate texts of a rule,
and only those are scanned with its expression.  A rule without mandatory
trigrams (a bare run of hex digits) scans every text.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as ops
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from claimflow.llm.tables import let, own_columns, stored, text_of


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    # The runs are maximal, so asking for 32 digits at once finds the same ones.
    Rule("hex", r"[0-9a-f]{32,}"),
)
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("forge_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)
RULES = BASE_RULES + MORE_RULES

SPANS = "array<struct<start:int,kind:int,end:int>>"
GAP = "\0"
MOST_VARIANTS = 512


def _variants(parsed) -> set[str]:
    """The literal skeletons of an expression; GAP stands for text that isn't fixed."""
    found = {""}
    for op, arg in parsed:
        if op is ops.LITERAL:
            piece = {chr(arg).lower()}
        elif op is ops.IN and len(arg) <= 8 and all(o is ops.LITERAL for o, _ in arg):
            piece = {chr(a).lower() for _, a in arg}
        elif op is ops.SUBPATTERN:
            piece = _variants(arg[-1])
        elif op is ops.BRANCH:
            piece = set().union(*map(_variants, arg[1]))
        elif op is ops.MAX_REPEAT and arg[:2] == (0, 1):
            piece = {""} | _variants(arg[2])
        elif op is ops.MAX_REPEAT and arg[0] >= 1:
            piece = {v + GAP for v in _variants(arg[2])}
        else:
            piece = {GAP}
        if len(found) * len(piece) > MOST_VARIANTS:
            piece = {GAP}
        found = {a + b for a in found for b in piece}
    return found


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Alternatives of trigrams, in lower case: a match holds all of at least one.

    An empty list means that some match may hold no trigram for certain.
    """
    clauses = {
        frozenset(part[i : i + 3] for part in skeleton.split(GAP) for i in range(len(part) - 2))
        for skeleton in _variants(regex_parser.parse(pattern))
    }
    if frozenset() in clauses:
        return []
    return sorted((c for c in clauses if not any(o < c for o in clauses)), key=sorted)


def build_index(texts: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, digest) of the texts in column ``text``; equal texts share one posting."""
    terms = F.array(*map(F.lit, trigrams))
    held = let(F.lower("text"), lambda text: F.filter(terms, lambda t: F.contains(text, t)))
    return texts.select(F.md5("text").alias("digest"), held.alias("held")).select("digest", F.explode("held").alias("trigram")).distinct()


def candidates(index: DataFrame, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """Texts (digest, kinds) whose postings satisfy the query of at least one rule."""
    terms = index.sparkSession.createDataFrame(
        [(kind, i, t, len(c)) for kind, clauses in queries.items() for i, c in enumerate(clauses) for t in c],
        "kind string, clause int, trigram string, size int",
    )
    return (
        index.join(F.broadcast(terms), "trigram")
        .groupBy("digest", "kind", "clause", "size")
        .count()
        .where("count = size")
        .groupBy("digest")
        .agg(F.collect_set("kind").alias("kinds"))
    )


def _spans(text: Column, order: int, rule: Rule) -> Column:
    """Array of (start, order, end) of a rule's matches, in code points."""
    long_enough = (
        (lambda m: F.length(F.regexp_extract(m, rule.pattern, rule.group)) >= rule.least) if rule.least else (lambda m: F.lit(True))
    )

    def step(done: Column, pair: Column) -> Column:
        start = done["at"] + F.length(pair["gap"])
        end = start + F.length(pair["match"])
        span = F.struct(start.alias("start"), F.lit(order).alias("kind"), end.alias("end"))
        return F.struct(
            end.alias("at"),
            F.when(long_enough(pair["match"]), F.concat(done["spans"], F.array(span))).otherwise(done["spans"]).alias("spans"),
        )

    nothing = F.array().cast(SPANS)
    start = F.struct(F.lit(0).alias("at"), nothing.alias("spans"))

    def located(matches: Column) -> Column:
        pairs = F.arrays_zip(matches.alias("match"), F.slice(F.split(text, rule.pattern, -1), 1, F.size(matches)).alias("gap"))
        return F.when(F.size(matches) > 0, F.aggregate(pairs, start, step, lambda done: done["spans"])).otherwise(nothing)

    return let(F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(0)), located)


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The rows of ``docs`` with a column ``secrets``: array of (start, kind, end).

    ``kind`` is the rule's place in ``rules``; positions count code points and
    ends are exclusive; spans are sorted by start, then kind.  Matches of one
    rule do not overlap.  A null text has no secrets; repeated rows stay.
    """
    queries = {r.kind: trigram_query(r.pattern) for r in rules}
    trigrams = sorted({t for clauses in queries.values() for c in clauses for t in c})
    text = text_of(docs)
    found = stored(candidates(build_index(docs.select(text.alias("text")), trigrams), queries), "secret-candidates")
    joined = docs.join(found, F.md5(text) == found["digest"], "left")
    spans = [
        F.when(F.array_contains(found["kinds"], rule.kind), _spans(text, i, rule)).otherwise(F.array().cast(SPANS))
        if queries[rule.kind]
        else _spans(text, i, rule)
        for i, rule in enumerate(rules)
    ]
    return joined.select(*own_columns(docs, "secrets"), F.sort_array(F.concat(*spans)).alias("secrets"))


def secret_report(docs: DataFrame) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans as text."""
    kinds = F.array(*[F.lit(r.kind) for r in RULES])

    def listed(spans: Column) -> Column:
        return F.array_join(
            F.transform(spans, lambda s: F.concat_ws(":", F.get(kinds, s["kind"]), s["start"].cast("string"), s["end"].cast("string"))), ","
        )

    found = find_secrets(docs.select("doc_id", "text")).select("doc_id", "secrets")
    base = F.filter("secrets", lambda s: s["kind"] < len(BASE_RULES))
    kind = F.transform("secrets", lambda s: s["kind"])
    counts = [F.size(F.array_remove(kind, i)) for i in range(len(BASE_RULES))]
    counts = [(F.size(kind) - c).cast("long").alias(f"n_{r.kind}") for c, r in zip(counts, BASE_RULES)]
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"), listed(F.col("secrets")).alias("spans"))
