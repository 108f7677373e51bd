"""A trigram index for finding the candidate documents a regular expression may match, based on Cox (2012).

A pattern is compiled to a Boolean query over the trigrams that every match must contain. Postings are bitmaps over
blocks of 64 ids, so they can be intersected with bitwise operators and frequent trigrams do not become hot keys. Only
printable ASCII is indexed, lowercased, so one index supports both case-sensitive and case-insensitive patterns.
"""

import operator
import re
from collections.abc import Iterable, Mapping
from dataclasses import dataclass
from functools import reduce
from re import _constants as syntax
from re import _parser as regex_parser

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from chaindesk.llm.tables import select_with_doc_id, null_as_empty

# Maximum number of exact strings to enumerate for a subpattern.
_MAX_EXACT_STRINGS = 16
_INDEXED_CHAR_CODES = range(ord(" "), ord("~") + 1)
# Python and the JVM interpret nested and intersected character classes differently.
_NESTED_CLASS = re.compile(r"\[(?:\\.|[^\]\\])*(?:\[|&&)")


@dataclass(frozen=True)
class AllOf:
    parts: frozenset["Query"]


@dataclass(frozen=True)
class AnyOf:
    parts: frozenset["Query"]


Query = str | AllOf | AnyOf
MATCH_ALL = AllOf(frozenset())
# Analysis result for a subpattern: either the exact set of strings it matches, or a query its matches satisfy.
_MatchInfo = set[str] | Query


def all_of(parts: Iterable[Query]) -> Query:
    flattened = frozenset(
        term
        for part in parts
        for term in (part.parts if isinstance(part, AllOf) else [part])
    )
    return next(iter(flattened)) if len(flattened) == 1 else AllOf(flattened)


def any_of(parts: Iterable[Query]) -> Query:
    parts = frozenset(parts)
    if MATCH_ALL in parts:
        return MATCH_ALL
    return next(iter(parts)) if len(parts) == 1 else AnyOf(parts)


def trigram_query(pattern: str) -> Query:
    """Build a query that every matching text satisfies, or return ``MATCH_ALL`` if no required trigram is found."""
    if _NESTED_CLASS.search(pattern):
        return MATCH_ALL
    try:
        return _as_query(_analyze_sequence(regex_parser.parse(pattern)))
    except re.error:
        return MATCH_ALL


def _as_query(known: _MatchInfo) -> Query:
    if not isinstance(known, set):
        return known
    return any_of(
        all_of(literal[i : i + 3] for i in range(len(literal) - 2)) for literal in known
    )


def _analyze_sequence(nodes: Iterable[tuple]) -> _MatchInfo:
    segments: list[_MatchInfo] = []
    exact_strings = {""}
    for node in nodes:
        match_info = _analyze_node(*node)
        if not isinstance(match_info, set):
            segments += [exact_strings, match_info]
            exact_strings = {""}
        elif len(exact_strings) * len(match_info) > _MAX_EXACT_STRINGS:
            segments.append(exact_strings)
            exact_strings = match_info
        else:
            exact_strings = {
                prefix + suffix for prefix in exact_strings for suffix in match_info
            }
    return (
        all_of(map(_as_query, [*segments, exact_strings]))
        if segments
        else exact_strings
    )


def _analyze_node(opcode: int, value) -> _MatchInfo:
    match opcode:
        case syntax.LITERAL if value in _INDEXED_CHAR_CODES:
            return {chr(value).lower()}
        case syntax.RANGE if value[1] - value[0] < _MAX_EXACT_STRINGS:
            return _analyze_alternation(
                [
                    _analyze_node(syntax.LITERAL, code)
                    for code in range(value[0], value[1] + 1)
                ]
            )
        case syntax.IN:
            return _analyze_alternation([_analyze_node(*member) for member in value])
        case syntax.BRANCH:
            return _analyze_alternation(
                [_analyze_sequence(branch) for branch in value[1]]
            )
        case syntax.SUBPATTERN:
            return _analyze_sequence(value[-1])
        case syntax.MAX_REPEAT | syntax.MIN_REPEAT | syntax.POSSESSIVE_REPEAT:
            min_count, max_count, body = value
            if (min_count, max_count) == (0, 1):
                return _analyze_alternation([{""}, _analyze_sequence(body)])
            return _as_query(_analyze_sequence(list(body) * min(min_count, 3)))
        case syntax.AT | syntax.ASSERT | syntax.ASSERT_NOT:
            return {""}
    return MATCH_ALL


def _analyze_alternation(options: list[_MatchInfo]) -> _MatchInfo:
    if (
        all(isinstance(option, set) for option in options)
        and len(union := set().union(*options)) <= _MAX_EXACT_STRINGS
    ):
        return union
    return any_of(map(_as_query, options))


def trigrams_in(query: Query) -> set[str]:
    return (
        {query}
        if isinstance(query, str)
        else set().union(*map(trigrams_in, query.parts))
    )


def bitmap_block(id_col: str = "doc_id") -> Column:
    return F.shiftright(id_col, 6)


def bitmap_mask(id_col: str = "doc_id") -> Column:
    return F.expr(f"shiftleft(1L, int({id_col} & 63))")


def build_index(docs: DataFrame) -> DataFrame:
    """Build the inverted index, with one ``members`` bitmap per ``trigram`` and ``block`` of ids.

    The index can be persisted for repeated searches. If searched directly, Spark computes only the requested postings.
    """
    normalised_text = F.lower(
        F.regexp_replace(null_as_empty("text"), "[^ -~]", "\n")
    ).cast("binary")
    positions = F.sequence(F.lit(1), F.greatest(F.length("text") - 2, F.lit(1)))
    exploded = select_with_doc_id(docs, normalised_text.alias("text")).select(
        "*", F.explode(positions).alias("place")
    )
    trigram = F.substring("text", F.col("place"), 3).cast("string")
    return exploded.groupBy(
        trigram.alias("trigram"), bitmap_block().alias("block")
    ).agg(F.bit_or(bitmap_mask()).alias("members"))


def search_index(index: DataFrame, queries: Mapping[str, Query]) -> DataFrame:
    """Return each ``block`` with a match for any query, plus a bitmap column of matching documents per query name."""

    def match_bitmap(query: Query) -> Column:
        if isinstance(query, str):
            return F.coalesce(F.try_element_at("postings", F.lit(query)), F.lit(0))
        combine = Column.bitwiseAND if isinstance(query, AllOf) else Column.bitwiseOR
        return reduce(
            combine,
            map(
                match_bitmap,
                sorted(query.parts, key=lambda part: sorted(trigrams_in(part))),
            ),
        )

    filtered_index = index.filter(
        F.col("trigram").isin(sorted(set().union(*map(trigrams_in, queries.values()))))
    )
    postings = F.map_from_entries(F.collect_list(F.struct("trigram", "members")))
    bitmaps = F.struct(
        *(match_bitmap(query).alias(name) for name, query in queries.items())
    )
    # The inline generator stops the optimizer from duplicating every query expression in the filter.
    blocks = (
        filtered_index.groupBy("block")
        .agg(postings.alias("postings"))
        .select("block", F.inline(F.array(bitmaps)))
    )
    return blocks.filter(reduce(operator.or_, (F.col(name) != 0 for name in queries)))
