"""Scan texts for credentials with regexes behind a trigram index.

Each rule's regex is turned into a Boolean query over the trigrams that any
match must hold: alternatives joined by OR, the trigrams of one alternative by
AND. An inverted index lists the documents that hold each such trigram;
intersecting its postings leaves the candidates of a rule, and only those are
searched with the regex. Rules without a mandatory trigram search every text.

All of it is DataFrame and SQL functions. Trigrams are compared in lower case,
which can only add candidates.
"""

from __future__ import annotations

from itertools import product
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ledgerhawk.llm.text import let

#: By kind: the regex, and the least length of its last group if a shorter one voids the match.
RULES = {
    "assign": (r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", 6),
    "access": (r"AKIA[A-Z0-9]{16,}", 0),
    "hex": (r"[0-9a-f]{24,}", 0),
    "private_key": (r"-----BEGIN [A-Z ]*PRIVATE KEY-----", 0),
    "github": (r"ghp_[A-Za-z0-9]{36,}", 0),
    "slack": (r"xox[abprs]-[A-Za-z0-9-]{10,}", 0),
    "google": (r"AIza[A-Za-z0-9_-]{35}", 0),
    "jwt": (r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}", 0),
}
SPANS_TYPE = "array<struct<start:int,end:int>>"
ANY = "\0"


def _literals(pattern) -> list[str]:
    """The texts that a parsed regex can match, with ANY for what isn't fixed."""
    found = [""]
    for kind, value in pattern:
        name = str(kind)
        if name == "LITERAL":
            more = [chr(value)]
        elif name == "SUBPATTERN":
            more = _literals(value[-1])
        elif name == "BRANCH":
            more = [x for branch in value[1] for x in _literals(branch)]
        elif name == "MAX_REPEAT" and value[0]:
            more = [x + ANY for x in _literals(value[2])]
        else:
            more = [ANY]
        found = [a + b for a, b in product(found, more)]
    return found


def trigram_query(regex: str) -> list[list[str]]:
    """Alternatives of trigrams that a match must hold; empty if a match may hold none."""
    query = [{run[i:i + 3] for run in text.lower().split(ANY) for i in range(len(run) - 2)}
             for text in _literals(regex_parser.parse(regex))]
    return sorted(map(sorted, map(set, {frozenset(q) for q in query}))) if all(query) else []


def trigram_postings(docs: DataFrame, trigrams: list[str], id_col: str, text_col: str) -> DataFrame:
    """The inverted index: a row (trigram, id) for each of the trigrams that a document holds."""
    text = F.lower(F.col(text_col))
    held = F.array_compact(F.array(*[F.when(F.contains(text, F.lit(t)), F.lit(t)) for t in trigrams]))
    return docs.select(F.explode(held).alias("trigram"), F.col(id_col).alias("id"))


def candidates(postings: DataFrame, queries: dict[str, list[list[str]]]) -> DataFrame:
    """Ids with ``kinds``, the rules whose trigram query their postings satisfy."""
    terms = [(kind, n, len(trigrams), t) for kind, query in queries.items()
             for n, trigrams in enumerate(query) for t in trigrams]
    table = postings.sparkSession.createDataFrame(terms, "kind string, branch int, needed int, trigram string")
    return (postings.join(F.broadcast(table), "trigram")
            .groupBy("id", "kind", "branch", "needed").agg(F.countDistinct("trigram").alias("held"))
            .where("held = needed").groupBy("id").agg(F.collect_set("kind").alias("kinds")))


def match_spans(text: Column, regex: str, least: int) -> Column:
    """Leftmost non-overlapping matches as spans of code points, from the lengths of matches and gaps."""
    last_group = F.regexp_extract_all(text, F.lit(regex), F.lit(1 if least else 0))
    parts = F.struct(F.regexp_extract_all(text, F.lit(regex), F.lit(0)).alias("matches"),
                     last_group.alias("values"), F.split(text, regex).alias("gaps"))

    def walk(p: Column) -> Column:
        def step(done: Column, i: Column) -> Column:
            start = done["at"] + F.length(F.get(p["gaps"], i))
            end = start + F.length(F.get(p["matches"], i))
            span = F.array(F.struct(start.alias("start"), end.alias("end")))
            valid = F.length(F.get(p["values"], i)) >= least
            return F.struct(end.alias("at"), F.when(valid, F.concat(done["spans"], span)).otherwise(done["spans"]).alias("spans"))

        none = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS_TYPE).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(p["matches"]) - 1), none, step, lambda done: done["spans"])

    return F.when(text.rlike(regex), let(parts, walk)).otherwise(F.array().cast(SPANS_TYPE))


def find_secrets(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row of ``docs`` its id and ``spans`` (kind, start, end), by start and then kind as in RULES.

    Offsets are code points, end exclusive. Matches of one kind don't overlap;
    spans of different kinds may. A null or empty text has no spans. Rows that
    repeat an id share its postings but are searched each; rows with a null id
    are searched with every rule.
    """
    queries = {kind: query for kind, (regex, _) in RULES.items() if (query := trigram_query(regex))}
    trigrams = sorted({t for query in queries.values() for branch in query for t in branch})
    chosen = candidates(trigram_postings(docs, trigrams, id_col, text_col), queries)
    rows = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text")).join(
        chosen.hint("shuffle_hash"), "id", "left")

    def search(rank: int, kind: str, regex: str, least: int) -> Column:
        wanted = F.lit(True) if kind not in queries else F.col("id").isNull() | F.array_contains("kinds", kind)
        spans = F.when(wanted, match_spans(F.col("text"), regex, least)).otherwise(F.array().cast(SPANS_TYPE))
        return F.transform(spans, lambda s: F.struct(
            s["start"].alias("start"), F.lit(rank).alias("rank"), s["end"].alias("end"), F.lit(kind).alias("kind")))

    found = [search(rank, kind, *rule) for rank, (kind, rule) in enumerate(RULES.items())]
    return rows.select(F.col("id").alias(id_col), F.array_sort(F.concat(*found)).alias("spans"))
