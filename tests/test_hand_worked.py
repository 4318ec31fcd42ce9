"""Joins, counts and merges of a load on rows worked out by hand. All companies and contacts are made up."""

import tempfile
from datetime import date, datetime, timezone

import pytest

from firmograph.operators import merge
from firmograph.operators import profiles as P
from firmograph.operators import rules as R
from firmograph.sources.registry import COMPANY_CACHE, PUBLISHED_COMPANIES, Registry
from tests.test_properties import build_registry

OLD, RUN_TS = datetime(2020, 5, 6, tzinfo=timezone.utc), datetime(2026, 1, 2, tzinfo=timezone.utc)
ENDED = date(2021, 1, 1)


@pytest.fixture(scope="module")
def registry(spark):
    """1 has all attributes, 2 only ended ones, 3 none; 4 is terminated. 1 and 2 share a number."""
    folder = tempfile.mkdtemp(prefix="registry-")
    orgs = [(1, None, None, "OR"), (99, None, None, "OR"), (None, None, None, "OR"), (1, ENDED, None, "OR")]
    ids = [(1, 11, None), (1, 11, None), (2, 11, None), (1, 12, None), (4, 14, None)]
    names = [(1, "One", None, None), (2, "Two", None, None), (4, "Four", None, None)]
    address = (None, "Main", 5, None, "811 01", "Town", None, None)
    adrs = [(1, *address, None, None), (2, *address, None, ENDED)]
    acts = [(1, "sale", None, None), (1, "repair", None, None), (2, "sale", None, ENDED)]
    build_registry(folder, orgs, ids, names, adrs, acts)
    return Registry(spark, folder)


def rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=repr)


def test_organisations_keep_their_row_without_attributes(registry):
    assert rows(P.attribute_joins(registry)) == [(1, "One", "Main 5, 811 01 Town", "repair; sale"), (2, "Two", None, None), (3, None, None, None)]


def test_unknown_and_missing_sector_codes_give_no_sector(registry):
    assert rows(P.sector_lookup(registry.organizations, registry.codes)) == [(1, "Building"), (2, None), (3, None)]


def test_a_load_counts_repeated_numbers_once(registry):
    """Number 11 comes three times: twice from one organisation and once from another."""
    assert rows(merge.load_count(P.company_profiles(registry))) == [(4, 2)]


def test_every_stored_number_is_stamped_once(registry):
    assert rows(merge.audit_stamps(P.company_profiles(registry), RUN_TS, "b-1").select("ico", "batch_id")) == [("00000011", "b-1"), ("00000012", "b-1")]
    assert {r.updated_at for r in merge.audit_stamps(P.company_profiles(registry), RUN_TS, "b-1").collect()} == {RUN_TS.replace(tzinfo=None)}


@pytest.fixture(scope="module")
def cache(spark):
    kept = ("00000011", " A@X ", None, ["old"], OLD, OLD)
    return spark.createDataFrame([kept, ("11", None, "5", [], OLD, OLD), ("00000014", "b@x", "6", ["old"], OLD, OLD)], COMPANY_CACHE)


def test_pruned_and_obsolete_rows_make_up_the_cache(registry, cache):
    """Numbers are compared as text; rows stay as they are stored."""
    load = P.company_profiles(registry)
    assert rows(merge.cache_prune(cache, load)) == rows(cache.where("ico = '00000011'"))
    assert rows(merge.obsolete_keys(cache, load)) == rows(cache.where("ico <> '00000011'"))
    assert merge.cache_prune(cache, load.limit(0)).isEmpty() and rows(merge.obsolete_keys(cache, load.limit(0))) == rows(cache)


def test_upserted_companies_take_nulls_too(spark):
    old = [("1", "company", "Old", "sale", "Retail", "Town", 1.5, 2.5, OLD), ("2", "company", "Stays", None, None, "", None, None, OLD)]
    new = [("1", "New", None, None, "City", None, None), ("3", "Third", "", None, None, None, None)]
    load = spark.createDataFrame(new, "ico string, business_name string, business_activity string, sector string, address string, latitude double, longitude double")
    found = {r.ico: tuple(r)[1:-1] for r in merge.company_upsert(spark.createDataFrame(old, PUBLISHED_COMPANIES), load, RUN_TS).collect()}
    assert found == {"1": ("company", "New", None, None, "City", None, None), "2": old[1][1:-1], "3": ("company", "Third", "", None, None, None, None)}


def test_staged_keywords_are_never_null(spark):
    load = spark.createDataFrame([("1", None), ("2", ["a", "b"]), ("", ["a"]), (None, ["a"])], "ico string, keywords array<string>")
    assert rows(merge.keyword_stage(load)) == [("1", []), ("2", ["a", "b"])]


def test_dictionaries_align_by_position(spark):
    schema = "rule_idx int, keyword string, terms array<string>, min_hits int"
    sk = spark.createDataFrame([(0, "food", ["bar", "pub"], 1), (1, "fun", ["hra"], 1), (3, "law", ["sud"], 1)], schema)
    en = spark.createDataFrame([(0, "food", ["bar"], 1), (1, "games", ["game", "toy"], 1), (2, "cars", ["car"], 1)], schema)
    assert rows(R.segment_taxonomy(sk, en)) == [(0, "food", "food", 2, 1, True), (1, "fun", "games", 1, 2, False), (2, None, "cars", None, 1, None),
                                               (3, "law", None, 1, None, None)]
