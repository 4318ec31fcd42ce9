"""Refresh scenarios: slot choice, swap, retire, cache sync, failures and restarts."""

import tempfile
from datetime import datetime, timezone

import pytest
from pyspark.sql import functions as F

from firmograph.operators import merge
from firmograph.plans import jobs
from firmograph.plans import refresh as RF
from firmograph.plans.snapshots import SnapshotStateError, SnapshotStore, load_meta_rows
from firmograph.sources.registry import Registry, table_path

RUN_TS = datetime(2026, 1, 2, 3, 4, 5, tzinfo=timezone.utc)
BATCH = "11111111-2222-3333-4444-555555555555"


def new_store(spark, tables, meta_rows=None):
    reg = Registry(spark, tables)
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    rows = load_meta_rows(reg.snapshot_meta) if meta_rows is None else meta_rows
    store.initialize(rows, table_path(tables, "published_companies"),
                     table_path(tables, "company_cache"))
    return reg, store


def test_swap_and_retire(spark, sf01):
    reg, store = new_store(spark, sf01)
    before = store.state()
    live = before.active().table_name
    result = RF.registry_refresh(spark, reg, store, "sk", RUN_TS, BATCH)
    after = store.state()
    assert result.target_slot != live and after.active().table_name == result.target_slot
    new_meta = after.slots[result.target_slot]
    old_meta = after.slots[live]
    assert new_meta.batch_id == BATCH and new_meta.row_count == result.row_count
    assert old_meta.batch_id == before.slots[live].batch_id
    assert old_meta.row_count == before.slots[live].row_count
    assert old_meta.loaded_at == before.slots[live].loaded_at
    assert store.companies(live).isEmpty()
    companies = store.companies(result.target_slot)
    profiles = jobs.company_profiles(spark, sf01)
    assert companies.count() == profiles.select("ico").distinct().count() == result.stored_count
    assert result.row_count == profiles.count() >= result.stored_count
    assert companies.filter(F.col("row_type") != "company").isEmpty()


def test_cache_after_refresh(spark, sf01):
    reg, store = new_store(spark, sf01)
    result = RF.registry_refresh(spark, reg, store, "sk", RUN_TS, BATCH)
    cache = store.cache().alias("n")
    old = reg.cache.alias("o")
    keys = store.companies(result.target_slot).select("ico")
    assert cache.select("ico").exceptAll(keys).isEmpty() and keys.exceptAll(cache.select("ico")).isEmpty()
    kept = cache.join(old, "ico")
    assert kept.filter(~F.col("n.email").eqNullSafe(F.col("o.email"))
                       | ~F.col("n.phone").eqNullSafe(F.col("o.phone"))
                       | (F.col("n.created_at") != F.col("o.created_at"))).isEmpty()
    fresh = cache.join(old, "ico", "left_anti")
    assert fresh.filter(F.col("email").isNotNull() | F.col("phone").isNotNull()
                        | (F.col("created_at") != F.lit(RUN_TS))).isEmpty()
    assert cache.filter((F.col("updated_at") != F.lit(RUN_TS)) | F.col("keywords").isNull()).isEmpty()


def test_first_run_without_metadata_loads_b(spark, sf001):
    reg, store = new_store(spark, sf001, meta_rows=[])
    result = RF.registry_refresh(spark, reg, store, "sk", RUN_TS, BATCH)
    assert result.target_slot == "slot_b" and store.state().active().table_name == "slot_b"


@pytest.mark.parametrize("flags", [(True, True), (False, False)])
def test_invalid_active_state_fails_before_any_change(spark, sf001, flags):
    rows = [dict(table_name=n, row_type="meta", is_active=f, batch_id="x", loaded_at=RUN_TS,
                 row_count=0, updated_at=RUN_TS) for n, f in zip(("slot_a", "slot_b"), flags)]
    store = SnapshotStore(spark, tempfile.mkdtemp(prefix="store-"))
    with pytest.raises(SnapshotStateError):
        store.initialize(rows, None, None)
    assert not store.exists()


def test_failure_before_publish_leaves_state(spark, sf001):
    reg, store = new_store(spark, sf001)
    before = store.state()
    with pytest.raises(Exception):
        RF.registry_refresh(spark, reg, store, "no-such-dictionary", RUN_TS, BATCH)
    assert store.state() == before


def test_restart_publishes_like_a_clean_run(spark, sf001):
    reg, clean = new_store(spark, sf001)
    clean_result = RF.registry_refresh(spark, reg, clean, "sk", RUN_TS, BATCH)
    reg, store = new_store(spark, sf001)
    _, target = RF.prepare_refresh(store)
    partial = store.new_attempt_path("companies", target)
    RF.classified_load(reg, "sk", 30, RUN_TS).limit(5).write.parquet(partial)
    result = RF.registry_refresh(spark, reg, store, "sk", RUN_TS, BATCH)
    a = store.companies(result.target_slot)
    b = clean.companies(clean_result.target_slot)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    ca, cb = store.cache(), clean.cache()
    assert ca.exceptAll(cb).isEmpty() and cb.exceptAll(ca).isEmpty()
    sa, sb = store.state(), clean.state()
    for slot in ("slot_a", "slot_b"):
        x, y = sa.slots[slot], sb.slots[slot]
        assert (x.is_active, x.batch_id, x.row_count, x.loaded_at) == \
               (y.is_active, y.batch_id, y.row_count, y.loaded_at)


def test_empty_load_is_refused(spark, sf001):
    reg, store = new_store(spark, sf001)
    empty = Registry(spark, sf001)
    empty._cache["organizations"] = reg.organizations.limit(0)
    before = store.state()
    with pytest.raises(RF.EmptyLoadError):
        RF.registry_refresh(spark, empty, store, "sk", RUN_TS, BATCH)
    assert store.state() == before


def test_cache_upsert_and_prune(spark):
    # Contacts below are made up for the test.
    cache = spark.createDataFrame([
        ("00000001", "a@x", None, ["old"], RUN_TS.replace(year=2020), RUN_TS.replace(year=2021)),
        ("00000002", " B@X ", "555", ["old"], RUN_TS.replace(year=2020), RUN_TS.replace(year=2021)),
    ], "ico string, email string, phone string, keywords array<string>, created_at timestamp, updated_at timestamp")
    stage = spark.createDataFrame([("00000002", ["new"]), ("00000003", [])],
                                  "ico string, keywords array<string>")
    up = {r.ico: r for r in merge.cache_upsert(cache, stage, RUN_TS).collect()}
    assert up["00000001"].keywords == ["old"] and up["00000001"].updated_at.year == 2021
    assert up["00000002"].email == " B@X " and up["00000002"].keywords == ["new"]
    assert up["00000002"].created_at.year == 2020 and up["00000002"].updated_at.year == 2026
    assert up["00000003"].email is None and up["00000003"].created_at.year == 2026
    synced = {r.ico: r for r in merge.cache_sync(cache, stage, RUN_TS).collect()}
    assert set(synced) == {"00000002", "00000003"}
    assert synced["00000003"].keywords == []


def test_shared_number_keeps_one_row_and_counts_two(spark):
    # Companies below are made up for the test.
    profiles = spark.createDataFrame([
        (7, "00000001", "Seven", None, None, None, None, None),
        (9, "00000001", "Nine", "x", None, None, None, None),
        (9, "00000001", "Nine", "x", None, None, None, None),
    ], "organization_id long, ico string, business_name string, business_activity string, "
       "sector string, address string, latitude double, longitude double")
    rows = RF.deduplicated_load(profiles).collect()
    assert len(rows) == 1 and rows[0].business_name == "Nine" and rows[0].n_rows == 3


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_incremental_snapshot_equals_a_rebuild_where_changes_reach(spark, request, folder):
    """Numbers that changed organisations hold or held are as after a full rebuild; others as published."""
    from firmograph.functions.text import pad_identifier
    from firmograph.operators.profiles import company_profiles_with_org
    from firmograph.plans import incremental as INC
    reg = Registry(spark, request.getfixturevalue(folder))
    since = INC.default_since(reg)
    store = jobs.open_store(spark, reg.tables_dir)
    state = INC.incremental_refresh(reg, store, since, RUN_TS)
    snapshot = {r.ico: r for r in store.live_companies().collect()}
    full = {r.ico: r for r in RF.deduplicated_load(company_profiles_with_org(reg)).collect()}
    touched = INC.touched_ids(reg, since)
    reached = {r.ico for r in reg.identifiers.where("ipo is not null").join(touched, "organization_id", "left_semi")
               .select(pad_identifier("ipo").alias("ico")).collect()}
    published = {r.ico: r for r in reg.published.collect()}
    assert set(snapshot) == (set(published) - reached) | (set(full) & reached)
    for ico, row in snapshot.items():
        same = full[ico] if ico in reached else published[ico]
        assert all(row[c] == same[c] for c in ("business_name", "business_activity", "sector", "address")), ico
    assert state.active().stored_count == len(snapshot) and state.release.version == 2

    cache, before = {r.ico: r for r in store.cache().collect()}, {r.ico: r for r in reg.cache.collect()}
    keywords = {r.ico: r.keywords for r in RF.classified_load(reg).collect()}
    assert set(cache) == set(snapshot) & (set(before) | reached)
    for ico, row in cache.items():
        assert row.keywords == (keywords[ico] if ico in reached else before[ico].keywords)
        assert (row.email, row.phone) == ((before[ico].email, before[ico].phone) if ico in before else (None, None))


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_incremental_refresh_builds_profiles_once(spark, request, folder, monkeypatch):
    """The rows it returns and those it publishes come from one build, and are those of changed organisations."""
    from firmograph.plans import incremental as INC
    reg, built = Registry(spark, request.getfixturevalue(folder)), []
    expected = INC.touched_profiles(reg)
    build = INC.company_profiles_with_org
    monkeypatch.setattr(INC, "company_profiles_with_org", lambda *a: built.append(a) or build(*a))
    found = jobs.incremental_refresh(spark, reg.tables_dir)
    assert len(built) == 1 and found.columns == expected.columns
    assert found.exceptAll(expected).isEmpty() and expected.exceptAll(found).isEmpty()


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_stored_profiles_equal_deduplicated_profiles(spark, request, folder):
    """The narrow-key plan of the stored load equals deduplicating the full profile rows."""
    from firmograph.operators.profiles import company_profiles_with_org
    reg = Registry(spark, request.getfixturevalue(folder))
    a = RF.stored_profiles(reg)
    b = RF.deduplicated_load(company_profiles_with_org(reg)).select(*a.columns)
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_repeated_refresh_changes_only_stamps_and_slot(spark, sf001):
    reg, store = new_store(spark, sf001)
    first = RF.registry_refresh(spark, reg, store, "sk", RUN_TS, BATCH)
    later = RUN_TS.replace(day=3)
    second = RF.registry_refresh(spark, reg, store, "sk", later, "another-batch")
    assert second.target_slot == first.retired_slot and second.retired_slot == first.target_slot
    a = store.companies(second.target_slot).drop("updated_at")
    b = store.companies(first.target_slot, first.state).drop("updated_at")
    assert a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()
    assert store.companies(second.target_slot).filter(F.col("updated_at") != F.lit(later)).isEmpty()
    cache = store.cache().drop("updated_at")
    old_cache = store.cache(first.state).drop("updated_at")
    assert cache.exceptAll(old_cache).isEmpty() and old_cache.exceptAll(cache).isEmpty()
    assert (second.row_count, second.stored_count) == (first.row_count, first.stored_count)
    assert store.companies(first.target_slot).isEmpty()
