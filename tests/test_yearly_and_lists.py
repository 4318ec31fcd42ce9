"""Load checks, segment trends and list matching against brute force over tables and small rows.

Names, addresses and numbers are made up for the tests.
"""

import math
import random
import tempfile
from collections import Counter, defaultdict

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from firmograph.functions.text import search_text
from firmograph.operators.classify import top_keywords
from firmograph.operators.load_check import LoadLossError, load_check
from firmograph.operators.profiles import profiles_as_of
from firmograph.operators.rules import Rule
from firmograph.plans import jobs
from firmograph.plans import refresh as RF
from firmograph.plans.rulebook import compiled_rules
from firmograph.sources.registry import Registry

PROFILE = "ico string, business_activity string, sector string, address string"
CONTACT = "ico string, email string, phone string"


def checked(spark, new, live, cache, max_loss=10):
    rows = load_check(spark.createDataFrame(new, PROFILE), spark.createDataFrame(live, PROFILE), spark.createDataFrame(cache, CONTACT), max_loss)
    return {r.measure: (r.live_count, r.new_count, r.passed) for r in rows.collect()}


def test_load_check_by_hand(spark):
    """Ten live companies, nine in the new load: the limit. Number 1 has its activity in its second profile only."""
    live = [(str(i), "a", "s" if i < 2 else None, "") for i in range(10)]
    new = [("1", None, None, ""), ("1", "a", None, None), *[(str(i), "a", None, "x") for i in range(2, 10)]]
    cache = [("0", "e", None), ("1", None, ""), ("2", None, None), ("77", "e", "p")]
    expected = {"companies": (10, 9, True), "with_activity": (10, 9, True), "with_sector": (2, 0, False), "with_address": (10, 9, True),
                "with_contact": (3, 1, False)}
    assert checked(spark, new, live, cache) == expected
    assert not checked(spark, new, live, cache, 9.99)["companies"][2]


def test_load_check_without_rows(spark):
    assert checked(spark, [], [], []) == dict.fromkeys(["companies", "with_activity", "with_sector", "with_address", "with_contact"], (0, 0, True))
    assert checked(spark, [], [("1", None, None, None)], [])["companies"] == (1, 0, False)


def test_refresh_stops_before_a_great_loss(spark, sf001):
    """The organisations' table has lost all rows but a few."""
    store = jobs.open_store(spark, sf001, f"{tempfile.mkdtemp(prefix='store-')}/store")
    before, reg = store.state(), Registry(spark, sf001)

    class Broken(Registry):
        @property
        def organizations(self):
            return super().organizations.where("id % 10 = 0")

    with pytest.raises(LoadLossError, match="companies"):
        RF.registry_refresh(spark, Broken(spark, sf001), store, max_loss=10)
    assert store.state() == before
    assert RF.registry_refresh(spark, reg, store, max_loss=100).state.version > before.version


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_segment_trends_equal_yearly_profiles(spark, request, folder):
    tables = request.getfixturevalue(folder)
    reg = Registry(spark, tables)
    rules, has = compiled_rules(reg, "sk"), defaultdict(set)
    for year in range(2018, 2023):
        rows = profiles_as_of(reg, f"{year}-12-31")
        tagged = rows.select("ico", F.explode(top_keywords(search_text("business_name", "business_activity", "sector"), rules)).alias("keyword"))
        for r in tagged.collect():
            has[year, r.keyword].add(r.ico)
    expected = {}
    for year in range(2019, 2023):
        for keyword in {k for y, k in has if y in (year - 1, year)}:
            now, before = has[year, keyword], has[year - 1, keyword]
            expected[year, keyword] = (len(now), len(now - before), len(before - now))
    found = jobs.segment_trends(spark, tables, first_year=2019, last_year=2022).collect()
    assert len(found) == len(expected) > 0
    assert {(r.year, r.keyword): (r.n_companies, r.n_gained, r.n_lost) for r in found} == expected


class Rows(Registry):
    """A registry of a few rows: names and activities of organisations with their first and last years."""

    def __init__(self, spark, names, activities):
        super().__init__(spark, "")
        ids = sorted({row[0] for row in names})
        day = lambda year: year and f"{year}-06-30"
        history = lambda rows: [(key, text, day(since), day(until)) for key, text, since, until in rows]
        frame = lambda rows, columns: spark.createDataFrame(rows, columns)
        dated = lambda rows, columns: frame(rows, f"{columns}, effective_from string, effective_to string").withColumns(
            {c: F.col(c).cast("date") for c in ("effective_from", "effective_to")})
        self.rows = {
            "organizations": frame([(i, i, None, None, "r") for i in ids], "id long, main_activity_code_id long, terminated_on date, deleted_at timestamp_ntz, source_register string"),
            "organization_identifier_entries": dated([(i, i, None, None) for i in ids], "organization_id long, ipo long"),
            "organization_name_entries": dated(history(names), "organization_id long, name string"),
            "organization_economic_activity_entries": dated(history(activities), "organization_id long, description string"),
            "main_activity_codes": frame([(1, "Shop"), (4, "b a"), (5, "Office")], "id long, name string")}

    def table(self, name):
        return self.rows[name]


def best_companies(entries, companies, min_score):
    entries, companies = ([(key, frozenset(text.split())) for key, text in rows] for rows in (entries, companies))
    n = Counter(word for _, words in entries + companies for word in words)
    weight = {word: math.log(1 + (len(entries) + len(companies)) / count) for word, count in n.items()}
    total = lambda words: math.fsum(weight[w] for w in words)
    out = {}
    for key, words in entries:
        scored = [(-round(total(words & other) / total(words | other), 6), ico) for ico, other in companies if words & other]
        score, ico = min(scored, default=(0, None))
        out[key] = (ico, pytest.approx(-score, abs=2e-6)) if -score >= min_score else (None, None)
    return out
