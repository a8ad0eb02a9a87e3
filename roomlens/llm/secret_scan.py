"""Find credentials in texts with a trigram index in front of the patterns.

From each rule's pattern the trigrams that every match must contain are derived,
as alternatives of sets. An inverted index of the corpus has a row for each of
those trigrams and each text that contains it. Intersecting the postings of a
set gives the candidates, and only these are searched with the pattern. Rules
whose pattern has no such trigrams are searched for in every text.
"""

from __future__ import annotations

import re
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from roomlens.llm.expressions import fresh_name, let, without

#: More alternatives than this are cut short to what they begin with.
MAX_ALTERNATIVES = 64
#: Stands for text that a pattern leaves open.
OPEN = "\0"
SPANS = "array<struct<start:int,kind_order:int,kind:string,end:int>>"


@dataclass(frozen=True)
class Rule:
    """A kind of credential: Java and Python read ``pattern`` alike; matches
    whose ``group`` has fewer than ``min_length`` characters are dropped."""

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1


#: The longest run counts for keys and hex digests, so their least length is part of the pattern.
BASE_RULES = (
    Rule("assign", r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", group=2, min_length=8),
    Rule("access", r"AKIA[A-Z0-9]{12,}"),
    Rule("hex", r"[0-9a-f]{32,}"),
)
#: Between a key's lines, also where they are quoted or written as strings in code.
_BREAK = r"""(?:[ \t\r\n>"',+]|\\[nrt])"""
#: From the first line to the last. If that is missing, or other dashes come before it, then
#: over the header fields and base64 that follow. Possessive, so that long keys need no deep stack.
PRIVATE_KEY = (
    r"-----BEGIN [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    r"(?:[^-]*+(?:-(?!----)[^-]*+)*+-----END [A-Z0-9 ]*PRIVATE KEY(?: BLOCK)?-----"
    rf"|(?:{_BREAK}*+(?:Proc-Type|DEK-Info|Version|Comment):[^\r\n\\]*+)*+"
    rf"(?:(?:{_BREAK}*+[A-Za-z0-9+/=]{{16,}}+)++(?:{_BREAK}++[A-Za-z0-9+/=]{{1,15}}+(?![^\r\n\\\"']))?+)*+)"
)
EXTRA_RULES = (
    Rule("private_key", PRIVATE_KEY),
    Rule("cloud_key", r"AIza[0-9A-Za-z_-]{35}"),
    Rule("web_token", r"eyJ[A-Za-z0-9_-]{8,}\.eyJ[A-Za-z0-9_-]{8,}\.[A-Za-z0-9_-]{8,}"),
)
RULES = BASE_RULES + EXTRA_RULES


def _literal_forms(parsed) -> list[str]:
    """What matches of a parsed pattern look like, with ``OPEN`` between known strings."""
    forms = [""]
    for op, value in parsed:
        name = str(op)
        if name == "LITERAL":
            parts = [chr(value)]
        elif name == "SUBPATTERN":
            parts = _literal_forms(value[-1])
        elif name == "BRANCH":
            parts = [form for branch in value[1] for form in _literal_forms(branch)]
        elif name == "MAX_REPEAT" and value[:2] == (0, 1):
            parts = ["", *_literal_forms(value[2])]
        elif name == "MAX_REPEAT" and value[0] > 0:
            parts = [form + OPEN for form in _literal_forms(value[2])]
        elif name == "AT":
            parts = [""]
        else:
            parts = [OPEN]
        if len(forms) * len(parts) > MAX_ALTERNATIVES:
            parts = [OPEN]
        forms = [form + part for form in forms for part in parts]
    return forms


def trigram_query(pattern: str) -> list[frozenset[str]]:
    """Sets of lowercase trigrams, one of which is contained whole in every match.

    Empty if some match needs no trigram at all.
    """
    forms = _literal_forms(re._parser.parse(pattern))
    sets = {frozenset(run[i:i + 3] for run in form.lower().split(OPEN) for i in range(len(run) - 2)) for form in forms}
    return [] if frozenset() in sets else sorted(sets, key=sorted)


def trigram_postings(df: DataFrame, key: str, text: str, trigrams: list[str]) -> DataFrame:
    """``(trigram, key)`` for every given trigram and text that contains it in any case."""
    wanted = F.array(*(F.lit(t) for t in trigrams))
    found = let(F.lower(F.col(text)), lambda t: F.filter(wanted, lambda g: F.contains(t, g)))
    return df.select(F.explode(found).alias("trigram"), F.col(key).alias("key"))


def candidates(df: DataFrame, key: str, text: str, queries: dict[str, list[frozenset[str]]]) -> DataFrame:
    """``(key, kinds)``: the rules whose trigram query a text satisfies, for texts with any."""
    terms = [
        (trigram, kind, number, 1 << bit, (1 << len(needed)) - 1)
        for kind, sets in queries.items() for number, needed in enumerate(sets) for bit, trigram in enumerate(sorted(needed))
    ]
    query = df.sparkSession.createDataFrame(terms, "trigram string, kind string, number int, bit bigint, all_bits bigint")
    postings = trigram_postings(df, key, text, sorted({t[0] for t in terms}))
    return (
        postings.join(F.broadcast(query), "trigram")  # a few rows for each rule
        .groupBy("key", "kind", "number").agg(F.bit_or("bit").alias("bits"), F.first("all_bits").alias("all_bits"))
        .where("bits = all_bits")
        .groupBy("key").agg(F.collect_set("kind").alias("kinds"))
    )


def _rule_spans(text: Column, rule: Rule, order: int) -> Column:
    """Spans of a rule's matches: what lies between matches and the matches add up to positions."""
    def located(found: Column) -> Column:
        def step(acc: Column, i: Column) -> Column:
            start = acc["at"] + F.char_length(F.get(found["between"], i))
            end = start + F.char_length(F.get(found["whole"], i))
            span = F.array(F.struct(start.alias("start"), F.lit(order).alias("kind_order"), F.lit(rule.kind).alias("kind"), end.alias("end"))).cast(SPANS)
            kept = F.char_length(F.get(found["part"], i)) >= rule.min_length
            return F.struct(end.alias("at"), F.when(kept, F.concat(acc["spans"], span)).otherwise(acc["spans"]).alias("spans"))

        start = F.struct(F.lit(0).alias("at"), F.array().cast(SPANS).alias("spans"))
        return F.aggregate(F.sequence(F.lit(0), F.size(found["whole"]) - 1), start, step, lambda acc: acc["spans"])

    pattern = F.lit(rule.pattern)
    found = F.struct(
        F.regexp_extract_all(text, pattern, F.lit(0)).alias("whole"),
        F.regexp_extract_all(text, pattern, F.lit(rule.group)).alias("part"),
        F.split(text, rule.pattern, -1).alias("between"),
    )
    return F.when(text.rlike(rule.pattern), let(found, located)).otherwise(F.array().cast(SPANS))


def find_secrets(df: DataFrame, key: str, text: str = "text", rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """Add ``spans``: an array of ``(start, kind_order, kind, end)`` of every match of every rule.

    Positions count code points, ``end`` is exclusive, and spans are in order of
    start and then of the rules. Matches of one rule do not overlap; those of
    different rules may. Null and empty texts have no spans. Rows may share a
    key or have none: the key only links texts to postings. An input column
    called ``spans`` is replaced.
    """
    df = without(df, "spans")
    queries = {r.kind: q for r in rules if (q := trigram_query(r.pattern))}
    kinds, link = fresh_name(df, "kinds"), fresh_name(df, "link")
    if queries:
        found = candidates(df, key, text, queries).select(F.col("key").alias(link), F.col("kinds").alias(kinds))
        df = df.join(found, F.col(key).eqNullSafe(F.col(link)), "left").drop(link)
    each = [
        F.when(F.array_contains(F.col(kinds), rule.kind), _rule_spans(F.col(text), rule, i)).otherwise(F.array().cast(SPANS))
        if rule.kind in queries else _rule_spans(F.coalesce(F.col(text), F.lit("")), rule, i)
        for i, rule in enumerate(rules)
    ]
    return df.withColumn("spans", F.array_sort(F.concat(*each))).drop(kinds)


def listed(spans: Column) -> Column:
    """``kind:start:end`` of each span, joined with commas."""
    return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"].cast("string"), s["end"].cast("string"))), ",")


def redacted(text: Column, spans: Column, mark: str = "[REDACTED]") -> Column:
    """``text`` with every span, or chain of overlapping spans, replaced by ``mark``."""
    def step(acc: Column, s: Column) -> Column:
        kept = F.concat(acc["done"], F.substr(text, acc["at"] + 1, F.greatest(s["start"] - acc["at"], F.lit(0))), F.lit(mark))
        apart = s["start"] >= acc["at"]
        return F.struct(F.greatest(acc["at"], s["end"]).alias("at"), F.when(apart, kept).otherwise(acc["done"]).alias("done"))

    start = F.struct(F.lit(0).alias("at"), F.lit("").alias("done"))
    whole = F.aggregate(spans, start, step, lambda acc: F.concat(acc["done"], F.substr(text, acc["at"] + 1, F.char_length(text))))
    return F.when(F.size(spans) > 0, whole).otherwise(text)


def of_kinds(spans: Column, rules: tuple[Rule, ...]) -> Column:
    names = [r.kind for r in rules]
    return F.filter(spans, lambda s: reduce(lambda a, b: a | b, (s["kind"] == n for n in names)))
