"""Finding secrets, and the parts that make up a credential. Runs on built-in functions alone.

Some strings are secrets wherever they stand. A user name, a host or a random-looking word is
harmless alone, so it is only a weak candidate: it is reported if a complementary part stands near
it in the same paragraph. A secret complements an identifier or an endpoint, and the reverse.
"""

from __future__ import annotations

import operator
from collections.abc import Sequence
from functools import reduce
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    coalesce,
    col,
    collect_list,
    concat,
    count_if,
    expr,
    inline,
    length,
    lit,
    regexp_extract_all,
    sort_array,
    split,
    struct,
    transform,
)

from footfall.llm.corpus import ROW_KEY, select_keyed_texts, join_derived_columns
from footfall.sources.folders import materialize


class Rule(NamedTuple):
    """Leftmost, non-overlapping matches whose ``group`` has at least ``min_length``."""

    kind: str
    role: str
    pattern: str
    weak: bool = False
    group: int = 0
    min_length: int = 0
    # Every match holds one of these strings, which are far cheaper to look for than the pattern.
    clues: tuple[str, ...] = ("",)

    def occurs_in(self, text: Column) -> Column:
        """Whether the pattern matches anywhere."""
        return reduce(operator.or_, map(text.contains, self.clues)) & text.rlike(
            self.pattern
        )


_ASSIGNMENT_PATTERN = r"""["']? *[:=] *["']?"""
_BASE64 = "[A-Za-z0-9+/]"
_SCHEME = "(?:https?|s?ftp|ssh|postgres(?:ql)?|mysql|mongodb|redis|amqps?)://"

RULES = (
    Rule(
        "assign",
        "secret",
        rf"(?i)(password|passwd|secret|token|api_?key){_ASSIGNMENT_PATTERN}([A-Za-z0-9+/_.=-]+)",
        group=2,
        min_length=6,
        clues=(":", "="),
    ),
    Rule("access", "identifier", "AKIA[A-Z0-9]{16,}", clues=("AKIA",)),
    Rule("hex", "secret", "[0-9a-f]{24,}"),
    Rule(
        "account",
        "identifier",
        rf"(?i)(?<![a-z])(user(name)?|login|(client|account|key|app)_?id){_ASSIGNMENT_PATTERN}[\w.@-]{{3,}}",
        weak=True,
    ),
    Rule(
        "phrase",
        "secret",
        rf"""(?i)(?<![a-z_])(pwd|pass|pin|key|auth){_ASSIGNMENT_PATTERN}[^\s"',;]{{4,}}""",
        weak=True,
        clues=(":", "="),
    ),
    Rule(
        "opaque",
        "secret",
        rf"(?<!{_BASE64})(?={_BASE64}{{32}})(?={_BASE64}*[a-z])(?={_BASE64}*[A-Z]){_BASE64}+=*",
        weak=True,
    ),
    Rule(
        "endpoint",
        "endpoint",
        rf"(?i)(?<![a-z])({_SCHEME}|(host|server){_ASSIGNMENT_PATTERN}(?!{_SCHEME}))[a-z0-9.-]+(:\d+)?",
        weak=True,
    ),
)
_PARAGRAPH_BREAK = Rule("break", "break", r"\n[ \t\r]*\n")
_SPANS_TYPE = (
    "array<struct<start: bigint, rank: int, end: bigint, kind: string, weak: boolean>>"
)


def _match_rule(rule: Rule, rank: int) -> Column:
    """A rule's matches in ``text``, each with how far its end is from the previous one's."""
    pattern = lit(rule.pattern)
    pieces = arrays_zip(
        split("text", rule.pattern).alias("gap"),
        regexp_extract_all("text", pattern, 0).alias("match"),
        regexp_extract_all("text", pattern, rule.group).alias("value"),
    )

    def described(piece: Column, ordinal: Column) -> Column:
        return struct(
            lit(rank).alias("rank"),
            lit(rule.kind).alias("kind"),
            lit(rule.role).alias("role"),
            lit(rule.weak).alias("weak"),
            ordinal.alias("ordinal"),
            length(piece["match"]).alias("length"),
            (length(piece["gap"]) + length(piece["match"])).alias("advance"),
            (length(piece["value"]) >= rule.min_length).alias("accepted"),
        )

    return transform(pieces, described)


def _extract_matches(docs: DataFrame, rules: Sequence[Rule]) -> DataFrame:
    """Every accepted match with its ``start``, ``end`` and ``scope``, which counts paragraphs."""
    # Without a certain part or a secret, nothing in a text can be reported.
    telling = (rule for rule in rules if not rule.weak or rule.role == "secret")
    has_part = reduce(operator.or_, (rule.occurs_in(col("text")) for rule in telling))
    of_all_rules = (
        _match_rule(rule, rank) for rank, rule in enumerate([*rules, _PARAGRAPH_BREAK])
    )
    matches = (
        select_keyed_texts(docs)
        .filter(has_part)
        .select(*ROW_KEY, inline(concat(*of_all_rules)))
    )

    document = Window.partitionBy(*ROW_KEY).orderBy("start")
    same_rule = Window.partitionBy(*ROW_KEY, "rank").orderBy("ordinal")
    is_break = col("role") == _PARAGRAPH_BREAK.role
    return (
        matches.distinct()
        .withColumn("end", F.sum("advance").over(same_rule))
        .filter("accepted")
        .withColumn("start", col("end") - col("length"))
        .withColumn("scope", count_if(is_break).over(document))
        .filter(~is_break)
        .select(*ROW_KEY, "scope", "start", "end", "rank", "kind", "role", "weak")
    )


def _find_paired_weak_matches(parts: DataFrame, reach: int) -> DataFrame:
    """The weak parts that have a complement within reach.

    This interval join is an equi-join on blocks of text, so a part meets only its neighbours.
    """

    def by_block(rows: DataFrame, margin: int) -> DataFrame:
        blocks = f"sequence((start - {margin}) div {reach + 1}, (end + {margin}) div {reach + 1})"
        return rows.selectExpr("*", f"explode({blocks}) AS block")

    same_block = " AND ".join(
        f"own.{key} <=> other.{key}" for key in (*ROW_KEY, "scope", "block")
    )
    complements = expr(
        f"{same_block} AND (own.role = 'secret') <> (other.role = 'secret')"
        f" AND greatest(other.start - own.end, own.start - other.end) BETWEEN 0 AND {reach}"
    )
    candidates = by_block(parts.filter("weak"), reach).alias("own")
    linked = candidates.join(
        by_block(parts, 0).alias("other"), complements, "left_semi"
    )
    return linked.drop("block").distinct()


def find_secrets(
    docs: DataFrame, reach: int = 200, rules: Sequence[Rule] = RULES
) -> DataFrame:
    """Add ``secrets``: the spans found in each text, by ``start`` and their rule's ``rank``.

    A span is a whole match, in code points from 0 with an exclusive ``end``. It has the ``kind``
    of its rule, and is ``weak`` if it owes its report to a complement at most ``reach`` code points
    away. Spans of different kinds may overlap, but then they do not complement each other.

    Null and empty texts have no spans. Repeated rows and rows without id are scanned like any
    other, and a column named ``secrets`` is replaced.
    """
    parts = materialize(_extract_matches(docs, rules), "credential-parts")
    reported = parts.filter("NOT weak").unionByName(
        _find_paired_weak_matches(parts, reach)
    )
    span = struct("start", "rank", "end", "kind", "weak")
    spans = reported.groupBy(*ROW_KEY).agg(
        sort_array(collect_list(span)).alias("spans")
    )
    none = array().cast(_SPANS_TYPE)
    return join_derived_columns(
        docs, spans, lambda found: {"secrets": coalesce(found["spans"], none)}
    )
