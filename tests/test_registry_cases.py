"""Hand-built registry scenarios for the profile build."""

import tempfile
from datetime import date, datetime

import pytest

from firmograph.plans import jobs
from tests.test_properties import build_registry

D2020, D2021, FUTURE = date(2020, 1, 1), date(2021, 1, 1), date(2099, 1, 1)


@pytest.fixture(scope="module")
def registry():
    """A made-up registry with one organisation per scenario."""
    folder = tempfile.mkdtemp(prefix="registry-")
    orgs = [
        (0, None, None, "OR"),                      # 1: active
        (0, date(2020, 1, 1), None, "OR"),          # 2: terminated
        (0, None, datetime(2021, 1, 1), "OR"),      # 3: deleted
        (0, None, None, None),                      # 4: no source register
        (9, None, None, ""),                        # 5: dangling sector code, '' register counts
        (1, None, None, "OR"),                      # 6
    ]
    ids = [(1, 123, None), (1, 123456789, None), (2, 7, None), (3, 8, None), (4, 9, None),
           (5, 55, None), (6, 66, None), (6, 67, D2020), (7, 77, None)]
    names = [(1, "Undated", None, None), (1, "Dated", D2020, None),
             (5, "Five", D2020, None), (5, "Old", D2021, FUTURE),
             (6, None, D2021, None), (6, "Older", D2020, None),
             (2, "T", None, None), (3, "D", None, None), (4, "R", None, None)]
    adrs = []
    acts = [(1, "b", None, None), (1, None, None, None), (1, "a", None, None), (1, "a", None, None),
            (5, None, None, None)]
    build_registry(folder, orgs, ids, names, adrs, acts)
    return folder


@pytest.fixture(scope="module")
def profiles(spark, registry):
    return jobs.company_profiles(spark, registry).collect()


def test_inactive_organisations_give_no_row(profiles):
    assert {p.business_name for p in profiles} == {"Undated", "Five"}


def test_two_current_numbers_give_two_rows_padded_and_cut(profiles):
    assert sorted(p.ico for p in profiles if p.business_name == "Undated") == ["00000123", "12345678"]


def test_undated_current_name_wins_and_future_end_is_ignored(profiles):
    five = [p for p in profiles if p.ico == "00000055"]
    assert len(five) == 1 and five[0].business_name == "Five"


def test_null_newest_name_drops_the_company(profiles, spark, registry):
    assert not [p for p in profiles if p.ico == "00000066"]
    rejects = {(r.ico, r.reason) for r in jobs.profile_rejects(spark, registry).collect()}
    assert ("00000066", "null_name") in rejects


def test_missing_attributes_stay_null(profiles):
    five = [p for p in profiles if p.ico == "00000055"][0]
    assert five.address is None and five.sector is None and five.business_activity is None
    assert five.latitude is None and five.longitude is None


def test_activity_list_keeps_repeats_in_order(profiles, spark, registry):
    one = [p for p in profiles if p.ico == "00000123"][0]
    assert one.business_activity == "a; a; b" and one.sector == "Retail"
    lists = {r.organization_id: (r.business_activity, r.n_items)
             for r in jobs.activity_list(spark, registry).collect()}
    assert lists[1] == ("a; a; b", 3) and lists[5] == (None, 0)


def test_empty_and_blank_names(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    build_registry(folder, [(0, None, None, "OR"), (0, None, None, "OR")],
                   [(1, 1, None), (2, 2, None)], [(1, "", None, None), (2, " ", None, None)], [], [])
    rows = jobs.company_profiles(spark, folder).collect()
    assert [(r.ico, r.business_name) for r in rows] == [("00000002", " ")]
    rejects = [(r.ico, r.reason) for r in jobs.profile_rejects(spark, folder).collect()]
    assert rejects == [("00000001", "empty_name")]


def test_activity_collation(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    build_registry(folder, [(0, None, None, "OR")], [(1, 1, None)], [(1, "N", None, None)], [],
                   [(1, d, None, None) for d in ["b", "B", "á", "a"]])
    binary = jobs.activity_list(spark, folder).first().business_activity
    unicode = jobs.activity_list(spark, folder, collation="UNICODE").first().business_activity
    assert binary == "B; a; b; á" and unicode == "a; á; b; B"


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_as_of_far_future_equals_current_profiles(spark, request, folder):
    """On a day after every recorded date, 'valid then' means exactly 'open now'."""
    tables = request.getfixturevalue(folder)
    future = jobs.profiles_as_of(spark, tables, "9999-12-31")
    current = jobs.company_profiles(spark, tables)
    assert future.exceptAll(current).isEmpty() and current.exceptAll(future).isEmpty()


def test_as_of_excludes_versions_not_yet_started(spark):
    folder = tempfile.mkdtemp(prefix="registry-")
    build_registry(folder, [(0, None, None, "OR")], [(1, 1, None)],
                   [(1, "Old", D2020, D2021), (1, "New", D2021, None)], [], [])
    then = {r.business_name for r in jobs.profiles_as_of(spark, folder, "2020-06-01").collect()}
    now = {r.business_name for r in jobs.profiles_as_of(spark, folder, "2021-06-01").collect()}
    assert then == {"Old"} and now == {"New"}


def test_incremental_bounds(spark, sf01):
    """Everything touched gives the full build; nothing touched gives nothing."""
    from datetime import datetime, timezone
    from firmograph.plans.incremental import touched_profiles
    from firmograph.sources.registry import Registry
    reg = Registry(spark, sf01)
    everything = touched_profiles(reg, datetime(1900, 1, 1, tzinfo=timezone.utc)).drop("organization_id")
    current = jobs.company_profiles(spark, sf01)
    assert everything.exceptAll(current).isEmpty() and current.exceptAll(everything).isEmpty()
    assert touched_profiles(reg, datetime(9999, 1, 1, tzinfo=timezone.utc)).isEmpty()
