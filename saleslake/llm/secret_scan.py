"""Find credentials in texts through a trigram inverted index.

Each rule is a regular expression. From its syntax tree follow the trigrams
that every match must contain, as clauses of alternatives. The index lists the
texts that hold each of those trigrams; intersecting its postings gives the
texts worth searching for a rule. Rules without mandatory trigrams search every
text. Matches themselves always come from the expression.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from itertools import product

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from saleslake.llm.common import digest, let, text_or_empty


@dataclass(frozen=True)
class Rule:
    """``kind`` names the finding; matches whose ``group`` is under ``min_chars`` long are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_chars: int = 1


#: The order of kinds settles the order of findings with the same start.
BASE_RULES = (
    Rule(
        "assign",
        r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
        group=2,
        min_chars=8,
    ),
    Rule("access", r"AKIA[A-Z0-9]+", min_chars=16),
    # Runs are maximal, so asking for 32 digits at once finds the same ones.
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Published formats of further credentials.
MORE_RULES = (
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host_token", r"gh[pousr]_[A-Za-z0-9]{36}"),
    Rule("chat_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    Rule("cloud_key", r"AIza[A-Za-z0-9_-]{35}"),
    # A token starts where its run of characters does; other starts would search a long run again and again.
    Rule("signed_token", r"(?<![A-Za-z0-9_-])eyJ[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}\.[A-Za-z0-9_-]{10,}"),
    Rule("url_login", r"://[A-Za-z0-9._%+-]{1,64}:[^\x20\x09-\x0D/@:]{3,64}@"),
)
RULES = BASE_RULES + MORE_RULES


# --- Mandatory trigrams --------------------------------------------------------


def _spellings(items, limit: int = 64) -> set[str] | None:
    """All lower-case strings a piece of a pattern can match, if they are few."""
    found = {""}
    for op, arg in items:
        name = str(op)
        if name == "LITERAL":
            step = {chr(arg).lower()}
        elif name == "IN" and all(str(o) == "LITERAL" for o, _ in arg):
            step = {chr(c).lower() for _, c in arg}
        elif name == "BRANCH":
            parts = [_spellings(branch, limit) for branch in arg[1]]
            step = None if None in parts else set().union(*parts)
        elif name == "SUBPATTERN":
            step = _spellings(arg[3], limit)
        elif name == "MAX_REPEAT" and arg[1] == 1:
            step = _spellings(arg[2], limit)
            step = step and step | {""}
        else:
            step = None
        if step is None or len(step) * len(found) > limit:
            return None
        found = {a + b for a, b in product(found, step)}
    return found


def trigram_query(pattern: str) -> list[set[frozenset[str]]]:
    """Clauses that hold in every text with a match.

    A clause holds if the text has all trigrams of one of its alternatives, in
    lower case. No clauses: the pattern has no mandatory trigrams.
    """
    clauses: list[set[frozenset[str]]] = []
    known = {""}

    def close() -> None:
        if all(len(s) >= 3 for s in known):
            sets = {frozenset(s[i : i + 3] for i in range(len(s) - 2)) for s in known}
            clauses.append({a for a in sets if not any(b < a for b in sets)})

    for item in re._parser.parse(pattern):
        step = _spellings([item])
        if step is None or len(step) * len(known) > 64:
            close()
            known = step or {""}
        else:
            known = {a + b for a, b in product(known, step)}
    close()
    return clauses


# --- Index ----------------------------------------------------------------------


def trigram_index(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """Postings (trigram, text_key) of the given trigrams in lower-cased texts."""
    wanted = F.array(*[F.lit(t) for t in trigrams])
    held = let(F.lower(text_or_empty()), lambda low: F.filter(wanted, lambda t: F.contains(low, t)))
    return docs.select(digest(text_or_empty()).alias("text_key"), F.explode(held).alias("trigram")).distinct()


def candidates(docs: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """(text_key, kinds): the indexed rules each text may match."""
    rows = [
        (rule.kind, c, a, len(query), len(alternative), trigram)
        for rule in rules
        if (query := trigram_query(rule.pattern))
        for c, clause in enumerate(query)
        for a, alternative in enumerate(sorted(clause, key=sorted))
        for trigram in alternative
    ]
    schema = "kind string, clause int, alternative int, n_clauses int, n_trigrams int, trigram string"
    queries = docs.sparkSession.createDataFrame(rows, schema)
    # The query table has a row for each trigram of the rules, whatever the data.
    return (
        trigram_index(docs, sorted({r[-1] for r in rows}))
        .join(F.broadcast(queries), "trigram")
        .groupBy("text_key", "kind", "n_clauses", "clause", "alternative", "n_trigrams")
        .agg(F.count("*").alias("held"))
        .where(F.col("held") == F.col("n_trigrams"))
        .groupBy("text_key", "kind", "n_clauses")
        .agg(F.count_distinct("clause").alias("clauses"))
        .where(F.col("clauses") == F.col("n_clauses"))
        .groupBy("text_key")
        .agg(F.collect_set("kind").alias("kinds"))
    )


# --- Search ----------------------------------------------------------------------


def find_spans(text: Column, rule: Rule) -> Column:
    """Leftmost non-overlapping matches as an array of (start, end) in characters.

    The pieces between the matches and the matches themselves, measured in
    turn, give the positions.
    """
    every = lambda group: F.regexp_extract_all(text, F.lit(rule.pattern), F.lit(group))
    empty = F.array().cast("array<struct<start:int,end:int>>")

    def step(done: Column, x: Column) -> Column:
        start = done["at"] + F.length(x["gap"])
        end = start + F.length(x["match"])
        span = F.array(F.struct(start.alias("start"), end.alias("end")))
        return F.struct(
            end.alias("at"),
            F.when(F.length(x["part"]) >= rule.min_chars, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"),
        )

    found = F.aggregate(
        F.filter(
            F.arrays_zip(F.split(text, rule.pattern, -1).alias("gap"), every(0).alias("match"), every(rule.group).alias("part")),
            lambda x: x["match"].isNotNull(),
        ),
        F.struct(F.lit(0).alias("at"), empty.alias("spans")),
        step,
        lambda done: done["spans"],
    )
    return F.when(text.rlike(rule.pattern), found).otherwise(empty)


def scan_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Findings of every text: ``docs`` with an array column for each kind.

    Column ``found`` is a struct with one field per rule, each an array of
    (start, end) with an exclusive end, empty where nothing is found. A NULL
    text has no findings. Equal texts share their index entry; repeated rows
    stay.
    """
    indexed = [rule.kind for rule in rules if trigram_query(rule.pattern)]
    text = text_or_empty()
    empty = F.array().cast("array<struct<start:int,end:int>>")
    spans = [
        (
            F.when(F.array_contains("_may.kinds", rule.kind), find_spans(text, rule)).otherwise(empty)
            if rule.kind in indexed
            else find_spans(text, rule)
        ).alias(rule.kind)
        for rule in rules
    ]
    may = candidates(docs, rules).select("text_key", F.struct("kinds").alias("_may"))
    own = [c for c in docs.columns if c not in ("text", "found")]
    return (
        docs.select(F.struct(*own).alias("_row"), "text", digest(text).alias("text_key"))
        .join(may, "text_key", "left")
        .select("_row.*", "text", F.struct(*spans).alias("found"))
    )


def listed(found: Column, kinds: list[str]) -> Column:
    """``kind:start:end`` of all findings by start, then by the order of kinds, joined by commas."""

    def placed(n: int, kind: str):
        return lambda s: F.struct(s["start"].alias("start"), F.lit(n).alias("n"), s["end"].alias("end"), F.lit(kind).alias("kind"))

    every = F.concat(*[F.transform(found[kind], placed(n, kind)) for n, kind in enumerate(kinds)])
    return F.array_join(F.transform(F.sort_array(every), lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")


def secret_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per document: counts of the base kinds, a digest of their spans, and all spans."""
    docs = spark.read.parquet(f"{source_dir}/documents.parquet").select("doc_id", "text")
    base, found = [r.kind for r in BASE_RULES], F.col("found")
    return scan_secrets(docs).select(
        "doc_id",
        *[F.size(found[kind]).cast("long").alias(f"n_{kind}") for kind in base],
        F.sha2(listed(found, base).cast("binary"), 256).alias("base_sha256"),
        listed(found, [r.kind for r in RULES]).alias("spans"),
    )
