"""Secrets in documents: an inverted index of trigrams picks the texts that each rule can match at all.

From every rule's regular expression follows a Boolean query of trigrams that any match must contain:
``password|passwd`` asks for (pas and ass and ssw and swo ...) or (pas and ass and ssw and swd). The
index lists, for each trigram that some query mentions, the documents that contain it; intersecting
and joining those lists gives a rule's candidates, and only they are matched. A rule whose expression
has no mandatory trigram is matched against every text.

Everything is built-in DataFrame operations.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce
from itertools import product
from re import _constants as rx
from re import _parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Literal alternatives that one stretch of an expression may stand for before it is cut.
MOST_STRINGS = 64


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has at least ``least`` characters."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


#: Values assigned to secret names, access key ids, and long hexadecimal numbers.
BASE_RULES = (
    Rule("assign", r"""((?i:password|passwd|secret|token|api_?key))["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 2, 6),
    Rule("access", "AKIA[A-Z0-9]+", 0, 20),
    Rule("hex", "[0-9a-f]{24,}", 0, 24),
)
#: Base rules first, then key files, passwords in addresses and tokens with a provider's own prefix.
RULES = (
    *BASE_RULES,
    Rule("private_key", "-----BEGIN [A-Z ]{0,20}PRIVATE KEY-----[A-Za-z0-9+/=\\s]+"),
    Rule("url_password", "[a-z][a-z0-9+.-]{0,20}://[^\\s:/@]+:([^\\s:/@]+)@", 1, 1),
    Rule("code_host_token", "gh[opsur]_[A-Za-z0-9]+", 0, 40),
    Rule("chat_token", "xox[abprs]-[A-Za-z0-9-]+", 0, 20),
    Rule("payment_key", "[rs]k_live_[A-Za-z0-9]+", 0, 24),
    Rule("signed_token", "eyJ[A-Za-z0-9_-]+\\.eyJ[A-Za-z0-9_-]+\\.[A-Za-z0-9_-]+", 0, 40),
)


def _strings(parsed) -> tuple[set[str] | None, list]:
    """What an expression matches if that is a few strings, else None, and trigram queries that hold for any match."""
    runs: set[str] = {""}
    queries: list = []
    whole = True
    for op, value in parsed:
        few: set[str] | None = None
        inner: list = []
        if op is rx.LITERAL:
            few = {chr(value).lower()}
        elif op is rx.IN and all(o is rx.LITERAL for o, _ in value):
            few = {chr(c).lower() for _, c in value}
        elif op is rx.SUBPATTERN:
            few, inner = _strings(value[3])
        elif op is rx.BRANCH:
            parts = [_strings(x) for x in value[1]]
            if all(strings is not None for strings, _ in parts):
                few = set().union(*(strings for strings, _ in parts))
            elif all(found for _, found in parts):
                inner = [("or", [("and", found) for _, found in parts])]
        elif op is rx.MAX_REPEAT and value[1] == 1:
            few, _ = _strings(value[2])
            few = few and few | {""}
        elif op is rx.MAX_REPEAT and value[0]:
            inner = _strings(value[2])[1]
        queries += inner
        if few is not None and len(runs) * len(few) <= MOST_STRINGS:
            runs = {a + b for a, b in product(runs, few)}
        else:
            queries += _query(runs)
            runs, whole = few or {""}, whole and few is not None and not runs - {""}
    return (runs, queries) if whole and not queries else (None, queries + _query(runs))


def _query(strings: set[str]) -> list:
    """A query that holds where one of the strings occurs; none if one is too short for a trigram."""
    if min(map(len, strings)) < 3:
        return []
    sets = {frozenset(x[i : i + 3] for i in range(len(x) - 2)) for x in strings}
    return [("or", [("and", sorted(x)) for x in sorted(sets, key=sorted) if not any(y < x for y in sets)])]


def trigram_query(pattern: str):
    """The Boolean query of lower-case trigrams that every match fulfils, or None if there is none."""
    strings, queries = _strings(_parser.parse(pattern))
    queries = queries or (_query(strings) if strings else [])
    return ("and", queries) if queries else None


def _trigrams(query) -> set[str]:
    return {query} if isinstance(query, str) else set().union(*map(_trigrams, query[1]))


def _holds(query, found: Column) -> Column:
    """Whether a document's trigrams fulfil a query."""
    if isinstance(query, str):
        return F.array_contains(found, query)
    return reduce(Column.__and__ if query[0] == "and" else Column.__or__, [_holds(x, found) for x in query[1]])


def trigram_postings(docs: DataFrame, trigrams: list[str]) -> DataFrame:
    """The inverted index for some lower-case trigrams: ``trigram, doc_id``, once for each document."""
    text = F.lower("text")
    found = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(x)), F.lit(x)) for x in trigrams]))
    return docs.where("doc_id is not null").select("doc_id", F.explode(found).alias("trigram"))


def no_spans() -> Column:
    return F.array().cast("array<struct<start:int,place:int,end:int,kind:string>>")


def _spans(rule: Rule, place: int, text: Column) -> Column:
    """The spans of the rule's matches, from the lengths of the matches and of what lies between them."""
    pattern = F.lit(rule.pattern)
    matches = F.regexp_extract_all(text, pattern, F.lit(0))
    values = F.regexp_extract_all(text, pattern, F.lit(rule.group)) if rule.group else matches
    parts = F.arrays_zip(
        F.transform(F.split(text, rule.pattern, -1), lambda x: F.length(x)).alias("gap"),
        F.transform(matches, lambda x: F.length(x)).alias("size"),
        F.transform(values, lambda x: F.length(x)).alias("value"),
    )
    empty = F.struct(F.lit(0).alias("at"), no_spans().alias("found"))

    def add(so_far: Column, x: Column) -> Column:
        start = so_far["at"] + x["gap"]
        end = start + F.coalesce(x["size"], F.lit(0))
        span = F.struct(start.alias("start"), F.lit(place).alias("place"), end.alias("end"), F.lit(rule.kind).alias("kind"))
        return F.struct(end.alias("at"), F.when(x["value"] >= rule.least, F.array_append(so_far["found"], span)).otherwise(so_far["found"]).alias("found"))

    return F.aggregate(parts, empty, add, lambda x: x["found"])


def find_secrets(docs: DataFrame, rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Find the rules' matches in ``docs`` (``doc_id, text``; a null text is empty).

    Returns a row per document: ``doc_id`` and ``spans``, an array of ``start, place, end, kind`` sorted
    by start and then by the rules' order (``place``). Offsets count characters, ``end`` is exclusive.
    Matches of a rule are the leftmost ones that don't overlap; those whose value is too short are dropped.
    """
    docs = docs.select(F.col("doc_id").cast("long"), F.coalesce("text", F.lit("")).alias("text"))
    queries = {rule.kind: trigram_query(rule.pattern) for rule in rules}
    indexed = {kind: query for kind, query in queries.items() if query}
    if indexed:
        postings = trigram_postings(docs, sorted(set().union(*map(_trigrams, indexed.values()))))
        lists = postings.groupBy("doc_id").agg(F.collect_set("trigram").alias("trigrams"))
        fits = F.array_compact(F.array(*[F.when(_holds(query, F.col("trigrams")), F.lit(kind)) for kind, query in indexed.items()]))
        candidates = lists.select("doc_id", fits.alias("rules")).where(F.size("rules") > 0)
        docs = docs.join(candidates, "doc_id", "left")
    found = []
    for place, rule in enumerate(rules):
        open_to = F.col("doc_id").isNull() | F.array_contains("rules", rule.kind) if rule.kind in indexed else F.lit(True)
        found.append(F.when(open_to & F.col("text").rlike(rule.pattern), _spans(rule, place, F.col("text"))))
    return docs.select("doc_id", F.array_sort(F.concat(*[F.coalesce(x, no_spans()) for x in found])).alias("spans"))
