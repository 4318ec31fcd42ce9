"""Publishing history, rollback, leftovers of failed runs, and refreshes with a dictionary file."""

import json
import os
import tempfile
from datetime import datetime, timezone

import pytest

from firmograph.operators.rules import DictionaryError
from firmograph.plans import jobs
from firmograph.plans import refresh as RF
from firmograph.plans.snapshots import SnapshotStateError, SnapshotStore
from firmograph.sources.registry import Registry, read_table

RUN_TS = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)


def same_rows(a, b):
    return a.count() == b.count() and a.exceptAll(b).isEmpty()


def new_root():
    return tempfile.mkdtemp(prefix="store-")


def history(store):
    return {r.version: r for r in store.history().collect()}


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_history_continues_the_log(spark, request, folder):
    tables = request.getfixturevalue(folder)
    log = read_table(spark, tables, "snapshot_versions")
    assert same_rows(jobs.snapshot_history(spark, tables), log)


def test_refresh_and_rollback_add_one_version_each(spark, sf001):
    reg, store = Registry(spark, sf001), jobs.adopted_store(spark, sf001, new_root())
    logged, live = history(store), store.live_companies().collect()
    contacts = {r.ico: (r.email, r.phone) for r in store.cache().collect()}
    with pytest.raises(DictionaryError):
        RF.registry_refresh(spark, reg, store, "no-such-dictionary", RUN_TS)
    assert history(store) == logged

    result = RF.registry_refresh(spark, reg, store, run_ts=RUN_TS, batch_id="new")
    after = history(store)
    added = after.pop(max(after))
    assert after == logged and added.version == max(logged) + 1
    assert (added.table_name, added.batch_id, added.row_count, added.stored_count) == (result.target_slot, "new", result.row_count, result.stored_count)

    # The refresh is undone: what it replaced is live again, and so on for a second rollback.
    state = store.rollback(RUN_TS)
    again = history(store)[max(logged) + 2]
    assert sorted(store.live_companies().collect()) == sorted(live)
    assert again[2:] == logged[max(logged)][2:] and state.active().table_name == again.table_name != added.table_name
    assert {r.ico: (r.email, r.phone) for r in store.cache().collect()} == contacts
    assert store.rollback(RUN_TS).active().batch_id == "new" and len(history(store)) == len(logged) + 3


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_rollback_to_the_previous_tables(spark, request, folder):
    tables, root = request.getfixturevalue(folder), new_root()
    before = jobs.adopted_store(spark, tables, root)
    log = sorted(history(before).values())
    found = jobs.snapshot_rollback(spark, tables, RUN_TS, root)
    assert {r.batch_id for r in found.select("batch_id").collect()} == {log[-2].batch_id}
    assert same_rows(found.drop("batch_id"), read_table(spark, tables, "previous_companies"))
    store, old, today = SnapshotStore(spark, root), read_table(spark, tables, "previous_cache"), read_table(spark, tables, "company_cache")
    assert same_rows(store.cache().select("ico", "keywords"), old.select("ico", "keywords"))
    contacts = {r.ico: (r.email, r.phone) for r in old.collect()} | {r.ico: (r.email, r.phone) for r in today.collect()}
    assert all((r.email, r.phone) == contacts[r.ico] for r in store.cache().collect())


def test_rollback_without_a_stored_state_changes_nothing(spark, sf001):
    at = lambda name: f"{sf001}/{name}.parquet"
    live = (at("published_companies"), at("company_cache"))
    for previous in (None, (at("no_such_table"), at("previous_cache"))):
        store = SnapshotStore(spark, new_root())
        before = store.adopt(at("snapshot_versions"), live, previous)
        with pytest.raises(SnapshotStateError):
            store.rollback(RUN_TS)
        assert store.state() == before
    store = jobs.open_store(spark, sf001, new_root())
    with pytest.raises(SnapshotStateError):
        store.rollback(RUN_TS)


def test_only_leftovers_are_unreferenced(spark, sf001):
    """Tables of earlier states stay referenced, as they can be rolled back to."""
    reg, store = Registry(spark, sf001), jobs.open_store(spark, sf001, new_root())
    assert jobs.unreferenced_snapshots(spark, store.root).isEmpty()
    left = store.new_attempt_path("companies", "slot_a"), store.new_attempt_path("cache")
    for path in left:
        reg.cache.limit(3).write.parquet(path)
    for day in (3, 4):
        RF.registry_refresh(spark, reg, store, run_ts=RUN_TS.replace(day=day))
    store.rollback(RUN_TS)
    found = jobs.unreferenced_snapshots(spark, f"file:{store.root}/").collect()
    assert {(os.path.basename(r.path), r.kind) for r in found} == {(os.path.basename(left[0]), "companies"), (os.path.basename(left[1]), "cache")}
    assert all(r.size_bytes > 0 and r.changed_at is not None for r in found)
    assert jobs.unreferenced_snapshots(spark, store.root, datetime(2000, 1, 1, tzinfo=timezone.utc)).isEmpty()


def test_refresh_with_a_dictionary_file(spark, sf001):
    """The file's rules give the same keywords as the same rules in the table."""
    body = Registry(spark, sf001).dictionaries.where("code = 'en'").first().body
    folder = tempfile.mkdtemp(prefix="rules-")
    file = os.path.join(folder, "rules en.json")
    for mark in ("", "﻿"):
        with open(file, "w", encoding="utf-8") as out:
            out.write(mark + body)
        found = jobs.refresh_with_dictionary_file(spark, sf001, file, RUN_TS)
        assert same_rows(found.select("ico", "keywords"), jobs.keyword_stage(spark, sf001, "en"))


@pytest.mark.parametrize("body", [None, "", "{", "[]", json.dumps({"rules": [{"keyword": "", "terms": ["x"]}]})])
def test_a_bad_dictionary_file_changes_nothing(spark, sf001, body):
    file, root = os.path.join(tempfile.mkdtemp(prefix="rules-"), "rules.json"), new_root()
    if body is not None:
        with open(file, "w", encoding="utf-8") as out:
            out.write(body)
    before = jobs.open_store(spark, sf001, root).state()
    with pytest.raises(DictionaryError):
        jobs.refresh_with_dictionary_file(spark, sf001, file, RUN_TS, root=root)
    assert SnapshotStore(spark, root).state() == before
    assert set(os.listdir(root)) == {"_manifest"}
