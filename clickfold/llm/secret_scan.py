"""Credentials in texts, found through a trigram index. All steps are DataFrame functions.

Every rule is a regular expression. Text it matches must contain certain
trigrams, which are derived from the expression as a Boolean query. Postings of
the trigrams that any rule asks for are intersected by these queries, and only
the documents left are searched with the expression itself. A rule without a
mandatory trigram is run over all documents.

Null texts count as empty and hold no secrets. Rows that repeat an id are found
once each; rows with a null id can't be looked up in the index and are searched
with every rule. An empty table gives an empty result, and other columns are ignored.
"""

from __future__ import annotations

from dataclasses import dataclass
from re import _constants as kinds
from re import _parser as parser

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from clickfold.sources.scratch import stored
from clickfold.sources.tables import read_table


@dataclass(frozen=True)
class Rule:
    """Matches of ``pattern``, from left to right without overlap, whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 0


BASE_RULES = [
    Rule("assign", r"""(?i:(password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 12),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 18),
    # Shorter runs of hex digits never count, so the expression need not match them.
    Rule("hex", r"[0-9a-f]{16,}", 0, 16),
]
MORE_RULES = [
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----"),
    Rule("code_host", r"gh[oprsu]_[A-Za-z0-9]{36,}"),
    Rule("chat_hook", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
]

# A query is a trigram, True (no condition), or ("and" | "or", queries).
Query = str | bool | tuple


def _combined(how: str, parts: list[Query]) -> Query:
    if how == "or" and True in parts:
        return True
    parts = [p for p in dict.fromkeys(parts) if p is not True]
    return (how, tuple(parts)) if len(parts) > 1 else parts[0] if parts else True


def trigram_query(pattern: str) -> Query:
    """What the lower-cased text of every match must contain."""

    def walk(nodes) -> Query:
        parts, run = [], ""

        def end() -> None:
            nonlocal run
            parts.extend(run[i : i + 3] for i in range(len(run) - 2))
            run = ""

        for kind, value in nodes:
            if kind is kinds.LITERAL:
                run += chr(value).lower()
                continue
            end()
            if kind is kinds.SUBPATTERN:
                parts.append(walk(value[-1]))
            elif kind is kinds.BRANCH:
                parts.append(_combined("or", [walk(option) for option in value[1]]))
            elif kind is kinds.MAX_REPEAT and value[0]:
                parts.append(walk(value[2]))
        end()
        return _combined("and", parts)

    return walk(parser.parse(pattern))


def _trigrams(query: Query) -> set[str]:
    if isinstance(query, tuple):
        return set().union(*(_trigrams(q) for q in query[1]))
    return {query} if isinstance(query, str) else set()


def _holds(query: Query, found: Column) -> Column:
    if isinstance(query, tuple):
        parts = [_holds(q, found) for q in query[1]]
        out = parts[0]
        for part in parts[1:]:
            out = out & part if query[0] == "and" else out | part
        return out
    return F.array_contains(found, query)


def trigram_postings(docs: DataFrame, trigrams: set[str]) -> DataFrame:
    """(trigram, id) for every document that contains one of the trigrams."""
    text = F.lower("text")
    present = F.array_compact(F.array(*(F.when(text.contains(t), F.lit(t)) for t in sorted(trigrams))))
    return docs.select("id", F.explode(present).alias("trigram"))


def _matches(rule: Rule, number: int) -> Column:
    """Sorted spans (start, rule number, kind, end) of a rule in the column text."""
    groups = parser.parse(rule.pattern).state.groups - 1
    pattern = f"(?s)\\G(.*?)({rule.pattern})"
    parts = F.arrays_zip(
        F.regexp_extract_all("text", F.lit(pattern), F.lit(1)).alias("before"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(2)).alias("whole"),
        F.regexp_extract_all("text", F.lit(pattern), F.lit(2 + min(rule.group, groups))).alias("secret"),
    )
    kind = "struct<at: int, spans: array<struct<start: int, rule: int, kind: string, end: int, long: boolean>>>"
    start = lambda state, x: state["at"] + F.length(x["before"])
    found = F.aggregate(
        parts,
        F.struct(F.lit(0).alias("at"), F.array().alias("spans")).cast(kind),
        lambda state, x: F.struct(
            (start(state, x) + F.length(x["whole"])).alias("at"),
            F.array_append(
                state["spans"],
                F.struct(
                    start(state, x).alias("start"),
                    F.lit(number).alias("rule"),
                    F.lit(rule.kind).alias("kind"),
                    (start(state, x) + F.length(x["whole"])).alias("end"),
                    (F.length(x["secret"]) >= rule.least).alias("long"),
                ),
            ).alias("spans"),
        ).cast(kind),
    )
    return F.filter(found["spans"], lambda x: x["long"])


def find_secrets(
    docs: DataFrame, rules: list[Rule], id_col: str = "doc_id", text_col: str = "text"
) -> DataFrame:
    """Per document: id and ``secrets``, spans (start, rule, kind, end, long) by start, then rule.

    Places count characters from 0; ``end`` is the first one after the match.
    """
    docs = docs.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col), F.lit("")).alias("text"))
    queries = [trigram_query(rule.pattern) for rule in rules]
    wanted = set().union(*map(_trigrams, queries))
    postings = stored(trigram_postings(docs, wanted), "postings")
    found = postings.groupBy("id").agg(F.collect_set("trigram").alias("found"))
    numbers = F.array_compact(
        F.array(*(F.when(_holds(q, F.col("found")), F.lit(i)) for i, q in enumerate(queries) if q is not True))
    )
    candidates = stored(found.select("id", numbers.alias("rules")).where(F.size("rules") > 0), "candidates")
    rows = docs.join(candidates, "id", "left")
    none = F.array().cast("array<struct<start: int, rule: int, kind: string, end: int, long: boolean>>")
    spans = []
    for i, (rule, query) in enumerate(zip(rules, queries, strict=True)):
        chosen = F.col("text").rlike(rule.pattern)
        if query is not True:
            chosen = F.coalesce(F.array_contains("rules", i), F.col("id").isNull()) & chosen
        spans.append(F.when(chosen, _matches(rule, i)).otherwise(none))
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.flatten(F.array(*spans))).alias("secrets"))


def _joined(spans: Column) -> Column:
    return F.array_join(F.transform(spans, lambda x: F.concat_ws(":", x["kind"], x["start"], x["end"])), ",")


def document_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Counts and places of credentials in every document."""
    found = find_secrets(read_table(spark, root, "documents"), BASE_RULES + MORE_RULES)
    base = F.filter("secrets", lambda x: x["rule"] < len(BASE_RULES))
    count = lambda kind: F.size(F.filter("secrets", lambda x: x["kind"] == kind)).cast("long")
    return found.select(
        "doc_id",
        *(count(rule.kind).alias(f"n_{rule.kind}") for rule in BASE_RULES),
        F.sha2(_joined(base), 256).alias("base_sha256"),
        _joined(F.col("secrets")).alias("spans"),
    )
