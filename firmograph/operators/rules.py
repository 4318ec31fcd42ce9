"""Rule dictionaries: raw JSON documents to numbered, normalised segment rules.

A dictionary is one JSON document per language code: an object whose ``rules`` array
holds the rules (other keys are notes), or a bare array of rules. A rule is
``{"keyword": ..., "terms": [...], "minHits": ...}``. Compilation runs as DataFrame
expressions over the dictionary table; the compiled rules are small and are handed to
classification as one literal after a size check (see ``load_rules``).
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmograph.functions.text import normalize_keyword, normalize_text, strip_whitespace

# Compiled dictionaries above this many characters of terms and keywords are refused
# (they are constants of the plan): loading them fails, nothing is dropped.
MAX_LITERAL_CHARS = 4_000_000

NUMERIC_VARIANTS = ("TINYINT", "SMALLINT", "INT", "BIGINT", "FLOAT", "DOUBLE")


class DictionaryError(RuntimeError):
    """The dictionary is missing or yields no usable rule."""


def dictionary_code(code: str | None) -> str:
    """Language codes are trimmed and lower-cased; the default is 'sk'."""
    return (code or "sk").strip().lower()


def dictionary_body(dictionaries: DataFrame, code: str | None = "sk") -> DataFrame:
    """The dictionary row for ``code``; fails when there is none."""
    wanted = dictionary_code(code)
    body = dictionaries.filter(F.col("code") == F.lit(wanted)).select("body")
    if body.isEmpty():
        raise DictionaryError(f"no rule dictionary for code {wanted!r}")
    return body


# JSON text in turns: a string, or what stands between strings.
JSON_PARTS = r'"(?:[^"\\]|\\.)*+"|[^"]++'
JSON_NUMBER = "-?[0-9][0-9.eE+-]*+"


def _quote_numbers(body: Column) -> Column:
    """JSON with every number as a string after U+0001, which parsing leaves as it is written.

    No other string has that character but as an escape, so the numbers can be told apart later.
    """
    part = lambda p: F.when(p.startswith('"'), p).otherwise(F.regexp_replace(p, JSON_NUMBER, r'"\\u0001$0"'))
    return F.array_join(F.transform(F.regexp_extract_all(body, F.lit(JSON_PARTS), F.lit(0)), part), "")


def _rules_of(body: DataFrame) -> DataFrame:
    quoted = _quote_numbers(F.col("body"))
    elements = F.coalesce(
        F.from_json(quoted, "struct<rules: array<string>>")["rules"],
        F.from_json(quoted, "array<string>"))
    unquoted = F.regexp_replace(F.regexp_replace("rule_json", rf'"\\u0001({JSON_NUMBER})"', "$1"), "^\u0001", "")
    return body.select(F.posexplode(elements).alias("rule_idx", "rule_json")) \
        .select(F.col("rule_idx").cast("int"), unquoted.alias("rule_json"))


def raw_rules(dictionaries: DataFrame, code: str | None = "sk", check: bool = True) -> DataFrame:
    """The rules of one dictionary as written: ``rule_idx`` (0-based) and ``rule_json``.

    Each element is re-serialised as compact JSON with its key order kept. With
    ``check`` a missing code fails immediately (one small job).
    """
    if check:
        body = dictionary_body(dictionaries, code)
    else:
        body = dictionaries.filter(F.col("code") == F.lit(dictionary_code(code))).select("body")
    return _rules_of(body)


def _field(rule: Column, name: str) -> Column:
    return F.try_variant_get(rule, f"$.{name}", "variant")


def keyword_text(rule: Column) -> Column:
    """The keyword as text: a JSON null reads as 'None', a missing keyword as ''."""
    kv = _field(rule, "keyword")
    return (F.when(kv.isNull(), F.lit(""))
            .when(F.is_variant_null(kv), F.lit("None"))
            .otherwise(F.variant_get(kv, "$", "string")))


def raw_terms(rule: Column) -> Column:
    """Terms as text: an array's elements (null as ''), a string's characters, else none."""
    tv = _field(rule, "terms")
    as_array = F.try_variant_get(tv, "$", "array<string>")
    as_string = F.when(F.schema_of_variant(tv) == "STRING",
                       F.split(F.variant_get(tv, "$", "string"), ""))
    listed = F.coalesce(as_array, as_string, F.array().cast("array<string>"))
    return F.transform(listed, lambda t: F.coalesce(t, F.lit("")))


def min_hits(rule: Column) -> Column:
    """Integer part of ``minHits`` when it is a number or an integer string; at least 1."""
    mv = _field(rule, "minHits")
    kind = F.schema_of_variant(mv)
    numeric = kind.isin(*NUMERIC_VARIANTS) | kind.startswith("DECIMAL")
    from_number = F.try_variant_get(mv, "$", "double")
    text = F.try_variant_get(mv, "$", "string")
    integer_text = strip_whitespace(text).rlike(r"^[+-]?[0-9]+$")
    # Thresholds beyond the int range stay out of reach: they become the largest int.
    value = (F.when(numeric, from_number)
             .when((kind == "STRING") & integer_text, strip_whitespace(text).try_cast("double")))
    return F.floor(F.least(F.greatest(F.lit(1.0), F.coalesce(value, F.lit(1.0))), F.lit(2.0**31 - 1))).cast("int")


def parsed_rules(dictionaries: DataFrame, code: str | None = "sk", check: bool = True) -> DataFrame:
    """Raw rules with their compiled fields, before rules without keyword or terms are dropped."""
    return _parse(raw_rules(dictionaries, code, check))


def _parse(raw: DataFrame) -> DataFrame:
    raw = raw.withColumn("_rule", F.parse_json("rule_json"))
    rule = F.col("_rule")
    terms = F.array_distinct(F.filter(F.transform(raw_terms(rule), normalize_text),
                                      lambda t: t != F.lit("")))
    return raw.select(
        "rule_idx", "rule_json",
        normalize_keyword(keyword_text(rule)).alias("keyword"),
        terms.alias("terms"),
        min_hits(rule).alias("min_hits"))


def compile_rules(dictionaries: DataFrame, code: str | None = "sk") -> DataFrame:
    """Numbered, normalised rules of one dictionary (fails when none survives).

    keyword: matching form with underscores; terms: matching form, blanks dropped,
    first occurrences kept in order; min_hits: at least 1. Rules left without keyword
    or terms are dropped; ``rule_idx`` keeps the position in the raw list.
    """
    compiled = parsed_rules(dictionaries, code) \
        .filter((F.col("keyword") != "") & (F.size("terms") > 0)) \
        .select("rule_idx", "keyword", "terms", "min_hits")
    if compiled.isEmpty():
        raise DictionaryError(f"dictionary {dictionary_code(code)!r} yields no rule")
    return compiled


def dictionary_rejects(dictionaries: DataFrame, code: str | None = "sk") -> DataFrame:
    """Raw rules that compilation drops, with the reason."""
    parsed = parsed_rules(dictionaries, code)
    reason = F.when(F.col("keyword") == "", "no_keyword").when(F.size("terms") == 0, "no_terms")
    return parsed.select("rule_idx", reason.alias("reason")).filter(F.col("reason").isNotNull())


def raw_term_lists(dictionaries: DataFrame, code: str | None = "sk") -> DataFrame:
    """Per raw rule whose ``terms`` is a JSON array: the cleaned, un-normalised term list."""
    from firmograph.functions.text import unique_strings
    raw = raw_rules(dictionaries, code).withColumn("_rule", F.parse_json("rule_json"))
    listed = F.try_variant_get(_field(F.col("_rule"), "terms"), "$", "array<string>")
    return raw.filter(listed.isNotNull()).select("rule_idx", unique_strings(listed).alias("terms"))


def term_collisions(rules: DataFrame) -> DataFrame:
    """Compiled terms that belong to two or more rules, with those rules in order."""
    pairs = rules.select("rule_idx", "keyword", F.explode("terms").alias("term")).distinct()
    grouped = pairs.groupBy("term").agg(
        F.sort_array(F.collect_list(F.struct("rule_idx", "keyword"))).alias("_rules"))
    return grouped.filter(F.size("_rules") >= 2).select(
        "term",
        F.transform("_rules", lambda r: r["rule_idx"]).alias("rule_idxs"),
        F.transform("_rules", lambda r: r["keyword"]).alias("keywords"))


def segment_taxonomy(sk_rules: DataFrame, en_rules: DataFrame) -> DataFrame:
    """Two compiled dictionaries aligned by rule position."""
    sk = sk_rules.select("rule_idx", F.col("keyword").alias("keyword_sk"),
                         F.size("terms").cast("int").alias("n_terms_sk"))
    en = en_rules.select("rule_idx", F.col("keyword").alias("keyword_en"),
                         F.size("terms").cast("int").alias("n_terms_en"))
    joined = sk.join(en, "rule_idx", "full")
    same = F.when(F.col("keyword_sk").isNotNull() & F.col("keyword_en").isNotNull(),
                  F.col("keyword_sk") == F.col("keyword_en"))
    return joined.select("rule_idx", "keyword_sk", "keyword_en", "n_terms_sk", "n_terms_en",
                         same.alias("same_label"))


@dataclass(frozen=True)
class Rule:
    rule_idx: int
    keyword: str
    terms: tuple[str, ...]
    min_hits: int


def load_rules(dictionaries: DataFrame, code: str | None = "sk",
               max_chars: int = MAX_LITERAL_CHARS) -> list[Rule]:
    """Compile one dictionary and bring its rules to the driver, in one small job.

    Only a document whose compiled text is certainly within ``max_chars`` is compiled
    (compiled text is at most five times the raw text, since only '&' grows), so an
    oversized dictionary never reaches the driver. When nothing comes back, a second
    query tells a missing code, an oversized document and a dictionary without rules
    apart.
    """
    wanted = dictionary_code(code)
    body = dictionaries.filter((F.col("code") == F.lit(wanted))
                               & (F.length("body") * 5 <= max_chars)).select("body")
    compiled = _parse(_rules_of(body)) \
        .filter((F.col("keyword") != "") & (F.size("terms") > 0)) \
        .select("rule_idx", "keyword", "terms", "min_hits").collect()
    if not compiled:
        row = dictionaries.filter(F.col("code") == F.lit(wanted)) \
            .select(F.length("body").alias("n")).first()
        if row is None:
            raise DictionaryError(f"no rule dictionary for code {wanted!r}")
        if (row["n"] or 0) * 5 > max_chars:
            raise DictionaryError(
                f"dictionary {wanted!r} has {row['n']} characters, too many for in-plan matching")
        raise DictionaryError(f"dictionary {wanted!r} yields no rule")
    return sorted((Rule(r["rule_idx"], r["keyword"], tuple(r["terms"]), r["min_hits"])
                   for r in compiled), key=lambda r: r.rule_idx)
