"""Dictionary classification: a row's search text to its ranked business segments.

Matching is plain substring containment (no word boundaries): a rule's hits are the
number of its distinct terms found anywhere in the haystack. Rules reaching their
threshold are ranked by hits (descending), ties in dictionary order, and their
keywords are de-duplicated and cut to a clamped limit.

The compiled rules travel inside the plan as literals, so scoring is a per-row
projection inside the JVM: no shuffle and no Python worker, whatever the dictionary's
size. (Higher-order functions run interpreted, outside generated code.) One regular
expression finds all terms in a single pass, so a text isn't searched again for each term.
The haystack is bound once per row through a one-element ``transform`` so the
optimiser cannot inline the normaliser into the per-term lambda.
"""

from __future__ import annotations

import json
import re
from collections.abc import Callable, Iterable
from itertools import batched
from os.path import commonprefix

from pyspark.sql import Column
from pyspark.sql import functions as F

from firmograph.operators.rules import Rule

DEFAULT_LIMIT = 30
# Shorter terms occur in most texts, where a plain search finds them at once.
LEAST_INDEXED = 3
# First letters that are told apart one by one; more are first split into groups of letters.
FEW_LETTERS = 5
# Branches of the expression inside one another; terms alike for longer are tried in turn.
MOST_BRANCHES = 8


def clamp_limit(limit: int | None) -> int:
    """Keyword lists keep between 1 and 100 entries; the default is 30."""
    return max(1, min(DEFAULT_LIMIT if limit is None else int(limit), 100))


def _json_literal(value, ddl: str) -> Column:
    """A constant of type ``ddl`` built from one JSON string.

    One string literal parsed by ``from_json`` folds to a single constant during
    optimisation; building the same value node by node makes planning cost grow with
    the dictionary.
    """
    return F.from_json(F.lit(json.dumps(value, ensure_ascii=False)), ddl)


def _flat_terms(rules: list[Rule]) -> Column:
    """Every (rule_idx, term) pair of the dictionary, in rule order, as one array literal."""
    pairs = [{"rule_idx": r.rule_idx, "term": t} for r in rules for t in r.terms]
    return _json_literal(pairs, "array<struct<rule_idx:int,term:string>>")


def _by_index(rules: list[Rule], attr: str, ddl: str) -> Column:
    """An array whose element ``rule_idx + 1`` holds the rule's ``attr``."""
    values = [None] * (max(r.rule_idx for r in rules) + 1)
    for r in rules:
        values[r.rule_idx] = getattr(r, attr)
    return _json_literal(values, f"array<{ddl}>")


def bind(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once per row and pass it to ``body``."""
    return F.transform(F.array(value), body)[0]


def _any_of(letters: Iterable[str]) -> str:
    return "[" + "".join(map(re.escape, sorted(set(letters)))) + "]"


def longest_of(terms: Iterable[str], depth: int = MOST_BRANCHES) -> str:
    """A regular expression for the longest of ``terms`` that starts at a place."""
    optional, rest = "" in terms, sorted({t for t in terms if t})
    if not rest:
        return ""
    shared = "" if optional else commonprefix(rest)
    if shared:
        return re.escape(shared) + longest_of([t[len(shared):] for t in rest], depth)
    letters = sorted({t[0] for t in rest})
    if depth == 0:
        branches = [re.escape(t) for t in sorted(rest, key=len, reverse=True)]
    elif len(letters) > FEW_LETTERS:
        branches = []
        for group in batched(letters, -(-len(letters) // FEW_LETTERS)):
            own = [t for t in rest if t[0] in group]
            second = _any_of(t[1] for t in own) if min(map(len, own)) > 1 else ""
            branches.append(f"(?={_any_of(group)}{second}){longest_of(own, depth)}")
    else:
        branches = [longest_of([t for t in rest if t[0] == letter], depth - 1) for letter in letters]
    return f"(?:{'|'.join(branches)}{'|' if optional else ''})"


class Matcher:
    """Column builders for one compiled dictionary.

    Matching looks for the longest term at each place of the text; that term also tells the
    shorter ones it begins with. Everything after it works on the few matched pairs of the row. Ranking uses ``sort_array`` over
    ``(-hits, rule_idx)`` structs, which needs no comparator lambda.
    """

    def __init__(self, rules: list[Rule]):
        if not rules:
            raise ValueError("a matcher needs at least one rule")
        self.rules = rules
        self.flat = _flat_terms(rules)
        self.keyword = _by_index(rules, "keyword", "string")
        self.min_hits = _by_index(rules, "min_hits", "int")
        places: dict[str, list[int]] = {}
        for place, term in enumerate((t for r in rules for t in r.terms), 1):
            places.setdefault(term, []).append(place)
        indexed = [t for t in places if len(t) >= LEAST_INDEXED]
        lengths = sorted({len(t) for t in indexed})
        begins = {t: [p for n in lengths if n <= len(t) for p in places.get(t[:n], [])] for t in indexed}
        self.short = _json_literal([t for t in places if len(t) < LEAST_INDEXED], "array<string>")
        self.places = F.map_from_entries(_json_literal([{"term": t, "places": begins.get(t, places[t])} for t in places],
                                                       "array<struct<term:string,places:array<int>>>"))
        self.pattern = F.lit(f"(?=({longest_of(indexed)}))" if indexed else "(?!)()")

    def matched_terms(self, haystack: Column) -> Column:
        """``array<struct<rule_idx, term>>`` of the pairs whose term occurs in the haystack."""
        def pairs(text: Column) -> Column:
            found = F.concat(F.filter(self.short, lambda t: F.contains(text, t)),
                             F.array_distinct(F.regexp_extract_all(text, self.pattern, F.lit(1))))
            places = F.flatten(F.transform(found, lambda t: F.element_at(self.places, t)))
            return F.transform(F.sort_array(F.array_distinct(places)), lambda place: F.element_at(self.flat, place))

        return bind(F.coalesce(haystack, F.lit("")), pairs)

    def _counts(self, haystack: Column, body: Callable[[Column], Column]) -> Column:
        ids = F.transform(self.matched_terms(haystack), lambda x: x["rule_idx"])
        return bind(ids, lambda m: body(F.transform(
            F.array_distinct(m),
            lambda d: F.struct(d.alias("rule_idx"),
                               F.size(F.filter(m, lambda y: y == d)).cast("int").alias("hits")))))

    def _qualifying(self, counts: Column) -> Column:
        return F.filter(counts, lambda c: c["hits"] >= F.element_at(self.min_hits, c["rule_idx"] + 1))

    def _ranked(self, counts: Column) -> Column:
        return F.sort_array(F.transform(self._qualifying(counts), lambda c: F.struct(
            (-c["hits"]).alias("neg_hits"), c["rule_idx"].alias("rule_idx"),
            F.element_at(self.keyword, c["rule_idx"] + 1).alias("keyword"),
            c["hits"].alias("hits"))))

    def rule_hits(self, haystack: Column) -> Column:
        """``array<struct<rule_idx, keyword, hits>>`` of rules at or above their threshold."""
        return self._counts(haystack, lambda counts: F.transform(
            self._qualifying(counts), lambda c: F.struct(
                c["rule_idx"].alias("rule_idx"),
                F.element_at(self.keyword, c["rule_idx"] + 1).alias("keyword"),
                c["hits"].alias("hits"))))

    def ranked_rules(self, haystack: Column) -> Column:
        """``array<struct<neg_hits, rule_idx, keyword, hits>>`` in rank order."""
        return self._counts(haystack, self._ranked)

    def top_keywords(self, haystack: Column, limit: int | None = DEFAULT_LIMIT) -> Column:
        """Ranked keywords, each at its first place only, cut to the clamped limit."""
        n = clamp_limit(limit)
        return self._counts(haystack, lambda counts: F.slice(
            F.array_distinct(F.transform(self._ranked(counts), lambda s: s["keyword"])), 1, n))


def rule_hits(haystack: Column, rules: list[Rule]) -> Column:
    """``array<struct<rule_idx, keyword, hits>>`` of the rules at or above their threshold."""
    return Matcher(rules).rule_hits(haystack)


def ranked_rules(haystack: Column, rules: list[Rule]) -> Column:
    """``array<struct<neg_hits, rule_idx, keyword, hits>>`` of qualifying rules in rank order."""
    return Matcher(rules).ranked_rules(haystack)


def top_keywords(haystack: Column, rules: list[Rule], limit: int | None = DEFAULT_LIMIT) -> Column:
    """Ranked keywords, each at its first place only, cut to the clamped limit; never null."""
    return Matcher(rules).top_keywords(haystack, limit)


def matched_terms(haystack: Column, rules: list[Rule]) -> Column:
    """``array<struct<rule_idx, term>>``: every (rule, term) whose term occurs in the haystack."""
    return Matcher(rules).matched_terms(haystack)
