"""Dictionary compilation and classification: hand-worked cases and brute force."""

import json
import re

import pytest
from pyspark.sql import functions as F

from firmograph.functions.text import search_text
from firmograph.operators import classify as C
from firmograph.operators import rules as R
from firmograph.sources.registry import Registry

# A made-up dictionary with deliberately malformed rules (empty keyword, blank terms).
RULES = [
    {"keyword": "Retail", "terms": ["shop", "store", "online store"]},
    {"keyword": "food", "terms": ["bar", "cafe", "Café"], "minHits": 0},
    {"keyword": "base metals", "terms": ["steel", "copper"], "minHits": "2"},
    {"keyword": "retail", "terms": ["market"], "minHits": "many"},
    {"keyword": "", "terms": ["x"]},
    {"keyword": "empty", "terms": [" ", "..."]},
]

CASES = [
    (["shop shop shop cafe bar", None, None], 30, ["food", "retail"]),
    (["Barber", None, None], 30, ["food"]),
    (["cafe bar online", "Store", None], 30, ["retail", "food"]),
    (["Steel", None, None], 30, []),
    (["Steel & Copper", None, None], 30, ["base_metals"]),
    (["bar shop", None, None], 30, ["retail", "food"]),
    (["shop market cafe bar", None, None], 30, ["food", "retail"]),
    (["store bar cafe online", "STORE BAR CAFE ONLINE", None], 30, ["food", "retail"]),
    ([None, "", "..."], 30, []),
    (["Café Bar shop", None, None], 0, ["food"]),
]


@pytest.fixture(scope="module")
def dictionaries(spark):
    rows = [("obj", json.dumps({"notes": ["ignored"], "rules": RULES})),
            ("arr", json.dumps(RULES)),
            ("odd", json.dumps({"rules": [
                {"keyword": None, "terms": ["nič"]},
                {"terms": ["no keyword"]},
                {"keyword": "chars", "terms": "ab-c"},
                {"keyword": "hits", "terms": ["a"], "minHits": 2.7},
                {"keyword": "hits2", "terms": ["a"], "minHits": "2.7"},
                {"keyword": "hits3", "terms": ["a"], "minHits": " 3 "},
                {"keyword": "hits4", "terms": ["a"], "minHits": None},
                {"keyword": "hits5", "terms": ["a"], "minHits": -4},
                {"keyword": "no terms"},
            ]})),
            ("none", json.dumps({"rules": [{"keyword": "", "terms": ["x"]}]}))]
    return spark.createDataFrame(rows, "code string, body string")


@pytest.mark.parametrize("code", ["obj", "arr", " OBJ "])
def test_compile_both_shapes(dictionaries, code):
    rules = R.load_rules(dictionaries, code)
    assert [(r.rule_idx, r.keyword, r.terms, r.min_hits) for r in rules] == [
        (0, "retail", ("shop", "store", "online store"), 1),
        (1, "food", ("bar", "cafe"), 1),
        (2, "base_metals", ("steel", "copper"), 2),
        (3, "retail", ("market",), 1),
    ]


def test_compile_coercions(dictionaries):
    rules = {r.rule_idx: r for r in R.load_rules(dictionaries, "odd")}
    assert rules[0].keyword == "none" and rules[0].terms == ("nic",)
    assert 1 not in rules and 8 not in rules
    assert rules[2].terms == ("a", "b", "c")
    assert [rules[i].min_hits for i in (3, 4, 5, 6, 7)] == [2, 1, 3, 1, 1]


def test_rejects_and_errors(dictionaries):
    rejects = {r.rule_idx: r.reason for r in R.dictionary_rejects(dictionaries, "obj").collect()}
    assert rejects == {4: "no_keyword", 5: "no_terms"}
    with pytest.raises(R.DictionaryError):
        R.load_rules(dictionaries, "missing")
    with pytest.raises(R.DictionaryError):
        R.compile_rules(dictionaries, "none")
    with pytest.raises(R.DictionaryError):
        R.raw_rules(dictionaries, "missing")
    with pytest.raises(R.DictionaryError, match="too many"):
        R.load_rules(dictionaries, "obj", max_chars=100)


def test_raw_rules_keep_key_order(dictionaries):
    rows = R.raw_rules(dictionaries, "obj").collect()
    assert [r.rule_idx for r in rows] == list(range(6))
    assert rows[1].rule_json == '{"keyword":"food","terms":["bar","cafe","Café"],"minHits":0}'


def test_classification_cases(spark, dictionaries):
    rules = R.load_rules(dictionaries, "obj")
    df = spark.createDataFrame([(i, *c[0]) for i, c in enumerate(CASES)],
                               "i int, n string, a string, s string")
    df = df.withColumn("h", search_text("n", "a", "s"))
    for i, (_, limit, expected) in enumerate(CASES):
        row = df.filter(F.col("i") == i).select(
            C.top_keywords(F.col("h"), rules, limit).alias("k")).first()
        assert row.k == expected, CASES[i]


def test_one_plan_for_small_and_large_dictionaries(spark):
    """Matching takes the same operators, without Python, for 1 term and for 3,000."""
    texts = spark.createDataFrame([(1, "shop number 2999")], "i int, h string")
    plans = []
    for size in (1, 3000):
        rules = [R.Rule(i, f"k{i}", [f"number {i}"], 1) for i in range(size)]
        found = texts.select(C.top_keywords(F.col("h"), rules).alias("k"))
        assert found.first().k == (["k2999", "k299", "k29", "k2"][::-1] if size > 1 else [])
        tree = found._jdf.queryExecution().executedPlan()
        plans.append([str(x) for x in re.findall(r"^[ +:-]*(?:\*\(\d+\) )?(\w+)", tree.toString(), re.M)])
    assert plans[0] == plans[1] and not any("Python" in x or "Arrow" in x for x in plans[0])


def test_one_expression_finds_the_longest_term_at_each_place():
    """So a text is read once, however many terms there are."""
    terms = ["number", "number 1", "number 12", "num.er", "nuts", "e shop", "zinc", "x" * 3000, *(f"{c}ab" for c in "abcdefgh")]
    text = "the number 123 num.er numxer nuts e shops aabab " + "x" * 3001
    found = re.compile(f"(?=({C.longest_of(terms)}))").finditer(text)
    longest = {i: max((t for t in terms if text.startswith(t, i)), key=len, default=None) for i in range(len(text))}
    assert {m.start(): m[1] for m in found} == {i: t for i, t in longest.items() if t}


def test_matched_terms_equal_a_search_for_each(spark):
    """Terms that begin with, hold or overlap others, are shared by rules, or have signs that mean something in expressions."""
    lists = [["a", "ab", "aba", "abab"], ["bab", "aba", "b.b", "b"], ["[b]*", "\\d", "č😀a", "😀"], ["b a b", "ab"]]
    rules = [R.Rule(2 * i, f"k{i}", tuple(terms), 1) for i, terms in enumerate(lists)]
    texts = ["ababab", "bab a bab", "b.b [b]* bxb", "7 \\d", "ač😀a", "", None]
    frame = spark.createDataFrame([(i, t) for i, t in enumerate(texts)], "i int, h string")
    for row in frame.select("h", C.matched_terms(F.col("h"), rules).alias("m")).collect():
        assert [tuple(m) for m in row.m] == [(r.rule_idx, t) for r in rules for t in r.terms if t in (row.h or "")]


def test_thresholds_beyond_the_int_range_never_fire(spark):
    body = json.dumps({"rules": [{"keyword": "a", "terms": ["x"], "minHits": n} for n in (3000000000, "3000000000", 1e40, -5, 2.7)]})
    rules = R.load_rules(spark.createDataFrame([("sk", body)], "code string, body string"), "sk")
    assert [r.min_hits for r in rules] == [2**31 - 1, 2**31 - 1, 2**31 - 1, 1, 2]


def test_dictionary_from_files(spark, tmp_path):
    from firmograph.sources.dictionary_files import read_dictionary_files
    obj, arr = tmp_path / "sk.json", tmp_path / "en.json"
    obj.write_text(json.dumps({"notes": "x", "rules": RULES}, indent=2), encoding="utf-8")
    arr.write_text(json.dumps(RULES), encoding="utf-8")
    d = read_dictionary_files(spark, {" SK ": str(obj), "en": str(arr)})
    assert [r.keyword for r in R.load_rules(d, "sk")] == ["retail", "food", "base_metals", "retail"]
    assert R.load_rules(d, "en") == R.load_rules(d, "sk")
    with pytest.raises(Exception):
        read_dictionary_files(spark, {"xx": str(tmp_path / "missing.json")}).collect()


def test_compiled_rules_follow_the_dictionary_file(spark, tmp_path):
    import pyarrow as pa
    import pyarrow.parquet as pq
    from firmograph.plans.rulebook import compiled_rules
    path = tmp_path / "rule_dictionaries.parquet"

    def write(rules):
        pq.write_table(pa.table({"code": ["sk"], "body": [json.dumps({"rules": rules})]}), path)
    write(RULES)
    first = compiled_rules(Registry(spark, str(tmp_path)), "sk")
    assert [r.keyword for r in first] == ["retail", "food", "base_metals", "retail"]
    assert compiled_rules(Registry(spark, str(tmp_path)), " SK") is first
    write(RULES[:1] + [{"keyword": "extra rule", "terms": ["extra"]}])
    second = compiled_rules(Registry(spark, str(tmp_path)), "sk")
    assert [r.keyword for r in second] == ["retail", "extra_rule"]


def test_raw_rules_keep_numbers_as_written(spark):
    written = ['{"b":12345678901234567890.123456789,"a":[-0,1.50,2E+400,{"x":0.10}]}', '"7 up, \\"8\\": 9.50"', "1.0", "null", "true", '{"9.90":"1.20"}']
    for body in ("[" + ", ".join(written) + "]", '{"n": 1.0, "rules": [' + ",".join(written) + "]}"):
        frame = spark.createDataFrame([("sk", body)], "code string, body string")
        found = [r.rule_json for r in R.raw_rules(frame).orderBy("rule_idx").collect()]
        assert found == [*written[:1], '7 up, "8": 9.50', "1.0", None, "true", written[5]]
