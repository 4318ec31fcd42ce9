"""Name and address timelines, and contact edits on the live cache. All rows are made up."""

import random
import tempfile
from datetime import date, datetime, timedelta, timezone

import pytest
from pyspark.sql import functions as F

from firmograph.operators import merge, timeline as periods
from firmograph.operators.timeline import profile_history
from firmograph.plans import jobs
from firmograph.plans import refresh as RF
from firmograph.plans.snapshots import SnapshotStateError
from firmograph.sources.registry import ADDRESS_ENTRIES, COMPANY_CACHE, CONTACT_EDITS, NAME_ENTRIES, Registry

NOW = datetime(2026, 1, 2, tzinfo=timezone.utc)
day = lambda n: date(2020, 1, n)


def timeline(spark, names, addresses):
    names = spark.createDataFrame([(org, text, a, b, NOW) for org, text, a, b in names], NAME_ENTRIES)
    addresses = spark.createDataFrame([(org, text, *[None] * 7, a, b, NOW) for org, text, a, b in addresses], ADDRESS_ENTRIES)
    return sorted((tuple(r) for r in profile_history(names, addresses).collect()), key=lambda r: (r[0], r[1] or date.min))


def test_periods_change_with_either_value(spark):
    got = timeline(spark, [(1, "Old", None, day(5)), (1, "New", day(5), None)], [(1, "Street 1", day(3), day(9))])
    assert got == [(1, None, day(3), "Old", None), (1, day(3), day(5), "Old", "Street 1"),
                   (1, day(5), day(9), "New", "Street 1"), (1, day(9), None, "New", None)]


def test_newest_version_wins_and_equal_periods_merge(spark):
    names = [(1, "A", day(1), None), (1, "B", day(4), day(6)), (1, "A", day(1), None), (1, "A", day(8), None),
             (2, "Dated", day(1), None), (2, "Undated", None, day(3)),
             (3, "b", day(1), day(2)), (3, "a", day(1), day(2)), (3, None, day(1), day(2)), (3, "a", day(4), day(5)),
             (4, "never", day(5), day(5)), (5, None, day(1), None)]
    assert timeline(spark, names, []) == [
        (1, day(1), day(4), "A", None), (1, day(4), day(6), "B", None), (1, day(6), None, "A", None),
        (2, None, day(3), "Undated", None), (2, day(3), None, "Dated", None),
        (3, day(1), day(2), "a", None), (3, day(4), day(5), "a", None)]


def test_many_versions_give_the_same_periods(spark, monkeypatch):
    rng = random.Random(2)
    at = lambda: day(1) + timedelta(rng.randrange(400))
    period = lambda: rng.choice([(None, day(9)), (at(), None), *[(at(), at())] * 6])
    rows = lambda n: [(rng.choice([1, 1, 1, 2, 3]), rng.choice("abcde"), *period()) for _ in range(n)]
    names, addresses = rows(150), rows(90)
    expected = timeline(spark, names, addresses)
    monkeypatch.setattr(periods, "MANY_VERSIONS", 40)
    assert timeline(spark, names, addresses) == expected and len(expected) > 50


def test_days_do_not_meet_every_version(spark):
    """3000 days and as many open versions: each pair of them would be 4.5 million rows."""
    versions = spark.range(3000).selectExpr("1L organization_id", "'name' kind", "int(id) since", f"{periods.FOREVER} until",
                                            "struct(true dated, int(-id) age, false empty, string(id) text) version")
    found = periods.valid_versions(versions.selectExpr("organization_id", "since day"), versions)
    assert found.count() <= 3000 * len(periods.LENGTHS)
    newest = found.groupBy("day").agg(F.min("version")["text"].alias("text"))
    assert newest.filter("text = string(day)").count() == 3000


def test_newest_edit_of_each_field_counts(spark):
    old = datetime(2025, 1, 1)
    cache = spark.createDataFrame([("1", "a@x", "1", ["k"], old, old), ("2", "b@x", None, [], old, old), ("3", "c@x", "3", [], old, old)], COMPANY_CACHE)
    edits = spark.createDataFrame([(2, "1", "email", None, old), (1, "1", "email", "late id loses", old), (3, "1", "phone", " 9 ", old),
                                   (4, "2", "fax", "7", old), (5, "9", "email", "new", old)], CONTACT_EDITS)
    got = {r.ico: (r.email, r.phone, r.updated_at != r.created_at) for r in merge.edit_contacts(cache, edits, NOW).collect()}
    assert got == {"1": (None, " 9 ", True), "2": ("b@x", None, False), "3": ("c@x", "3", False)}


def test_edits_made_during_a_refresh_survive(spark, sf001):
    reg = Registry(spark, sf001)
    store = jobs.open_store(spark, sf001, tempfile.mkdtemp(prefix="store-"))
    started, target = RF.prepare_refresh(store)
    edited = jobs.cache_contact_edits(spark, sf001, NOW, store.root)
    assert edited.count() == reg.cache.count() and not edited.filter(F.col("updated_at") == F.lit(NOW)).isEmpty()
    with pytest.raises(SnapshotStateError):
        store.publish(started, target, "companies", "cache", "batch", NOW, 1, 1)
    assert store.cache().exceptAll(edited).isEmpty()
    assert store.live_companies().count() == reg.published.count()
