"""The full refresh: registry to a newly published snapshot slot and company cache.

Steps, in order:

1. read the newest store state and fail unless exactly one slot is live;
2. build the current profiles, count them, and reduce them to one row per company
   number (one keyed aggregate that also keeps each number's multiplicity);
3. classify each stored row with the rule dictionary (a per-row projection);
4. write the rows to a new folder and make it the inactive slot's company table (a
   commit that leaves the live slot, the cache and all metadata as they are);
5. build the new cache from the written keywords and the live cache (one left join)
   and write it to a new folder;
6. publish slot and cache together with one manifest commit;
7. retire the previously live slot (a second commit; callers may defer it).

A failure before step 6 leaves only unreferenced folders behind; rerunning starts from
the same live state, so an interrupted run followed by a rerun publishes exactly what
one clean run would.
"""

from __future__ import annotations

import uuid
from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmograph.functions.text import search_text
from firmograph.operators.classify import DEFAULT_LIMIT, top_keywords
from firmograph.operators.load_check import load_check, require_small_losses
from firmograph.operators.merge import COMPANY_ATTRIBUTES, cache_sync
from firmograph.operators.history import joined_activities
from firmograph.operators.profiles import (active_organizations, company_profiles, current_identifiers,
                                           latest_address, latest_name, sector_names)
from firmograph.operators.rules import Rule
from firmograph.plans.rulebook import compiled_rules, file_rules
from firmograph.plans.snapshots import (SnapshotStateError, SnapshotStore, StoreState,
                                        read_load, stamp_now, write_load)
from firmograph.sources.registry import Registry


class EmptyLoadError(RuntimeError):
    """The load produced no company; publishing it would erase the cache's contacts."""


def deduplicated_load(profiles: DataFrame) -> DataFrame:
    """One whole profile per company number with ``n_rows``, its number of profile rows.

    For any DataFrame of profile rows carrying ``organization_id``: the row of the
    highest organisation id wins, taken as one struct so columns never mix rows.
    """
    attrs = [c for c in profiles.columns if c not in ("ico", "organization_id")]
    best = profiles.groupBy("ico").agg(
        F.max(F.struct("organization_id", *attrs)).alias("_row"),
        F.count(F.lit(1)).alias("n_rows"))
    return best.select("ico", *[F.col(f"_row.{c}").alias(c) for c in ["organization_id", *attrs]],
                       "n_rows")


def stored_profiles(reg: Registry, collation: str | None = None) -> DataFrame:
    """The profiles a load stores: one per company number, with ``n_rows``.

    Equal to ``deduplicated_load(company_profiles_with_org(reg))``, planned so that
    wide rows never move by company number: the winner of each number (highest
    organisation id among active organisations with a usable current name) is chosen
    from narrow (organisation, number) pairs, and only the winning pairs are joined
    with names, addresses, activities and sectors, all keyed on the organisation id.
    """
    active = active_organizations(reg.organizations) \
        .select(F.col("id").alias("organization_id"), "main_activity_code_id")
    names = latest_name(reg.names).select("organization_id", "business_name")
    named = names.filter(F.col("business_name").isNotNull() & (F.col("business_name") != "")) \
        .select("organization_id")
    pairs = current_identifiers(reg.identifiers) \
        .join(active, "organization_id").join(named, "organization_id", "left_semi") \
        .filter(F.col("ico") != "")
    winners = pairs.groupBy("ico").agg(
        F.max(F.struct("organization_id", "main_activity_code_id")).alias("_w"),
        F.count(F.lit(1)).alias("n_rows")) \
        .select("ico", F.col("_w.organization_id").alias("organization_id"),
                F.col("_w.main_activity_code_id").alias("main_activity_code_id"), "n_rows")
    addr = latest_address(reg.addresses).select("organization_id", "address")
    act = joined_activities(reg.activities, collation=collation) \
        .select("organization_id", "business_activity")
    joined = winners.join(names, "organization_id") \
        .join(addr, "organization_id", "left") \
        .join(act, "organization_id", "left") \
        .join(sector_names(reg.codes), F.col("main_activity_code_id") == F.col("_code"), "left")
    return joined.select(
        "ico", "organization_id", "business_name", "business_activity", "sector", "address",
        F.lit(None).cast("double").alias("latitude"), F.lit(None).cast("double").alias("longitude"),
        "n_rows")


def classified_load(reg: Registry, dictionary: str | list[Rule] = "sk", limit: int = DEFAULT_LIMIT,
                    run_ts=None, collation: str | None = None) -> DataFrame:
    """Stored company rows of a new load with their keywords and multiplicities.

    ``dictionary`` is a code of the dictionary table or a list of compiled rules.
    """
    rules = dictionary if isinstance(dictionary, list) else compiled_rules(reg, dictionary)
    load = stored_profiles(reg, collation)
    haystack = search_text("business_name", "business_activity", "sector")
    stamp = F.lit(run_ts).cast("timestamp")
    return load.select("ico", F.lit("company").alias("row_type"), *COMPANY_ATTRIBUTES,
                       stamp.alias("updated_at"),
                       top_keywords(haystack, rules, limit).alias("keywords"), "n_rows")


@dataclass(frozen=True)
class RefreshResult:
    batch_id: str
    run_ts: datetime
    target_slot: str
    retired_slot: str
    row_count: int
    stored_count: int
    companies_path: str
    cache_path: str
    state: StoreState


def prepare_refresh(store: SnapshotStore) -> tuple[StoreState, str]:
    """The state a refresh starts from and its target slot; fails on an invalid state."""
    state = store.state()
    return state, state.inactive().table_name


def load_target(store: SnapshotStore, reg: Registry, target: str, dictionary: str | list[Rule] = "sk",
                limit: int = DEFAULT_LIMIT, run_ts=None) -> str:
    """Write a new load into a fresh folder of ``target``; returns the folder."""
    path = store.new_attempt_path("companies", target)
    write_load(classified_load(reg, dictionary, limit, run_ts), path)
    return path


def registry_refresh(spark: SparkSession, reg: Registry, store: SnapshotStore,
                     dictionary: str = "sk", run_ts: datetime | None = None,
                     batch_id: str | None = None, limit: int = DEFAULT_LIMIT,
                     retire: bool = True, allow_empty: bool = False,
                     dictionary_file: str | None = None, max_loss: float | None = None) -> RefreshResult:
    """Rebuild, load the inactive slot, sync the cache, swap, retire (see module doc).

    ``dictionary_file`` is the path of a JSON dictionary to use instead of ``dictionary``; the
    refresh fails before it writes anything if the file is missing or yields no rule. With
    ``max_loss`` (percent) it also fails then if the load loses too much of the live state.
    """
    run_ts = run_ts or stamp_now()
    batch_id = str(batch_id or uuid.uuid4())
    if dictionary_file:
        dictionary = file_rules(spark, dictionary_file)
    state, target = prepare_refresh(store)
    previous = state.active().table_name
    if max_loss is not None:
        require_small_losses(load_check(company_profiles(reg), store.live_companies(state), store.cache(state), max_loss))
    path = load_target(store, reg, target, dictionary, limit, run_ts)
    written = read_load(spark, path)
    counts = written.agg(F.coalesce(F.sum("n_rows"), F.lit(0)).alias("rows"),
                         F.count(F.lit(1)).alias("stored")).first()
    if counts["stored"] == 0 and not allow_empty:
        raise EmptyLoadError("the load holds no company; pass allow_empty=True to publish it")
    state = store.load(state, target, path)
    cache_path = store.new_attempt_path("cache")
    cache_sync(store.cache(state), written.select("ico", "keywords"), run_ts) \
        .write.mode("errorifexists").parquet(cache_path)
    if store.state().version != state.version:
        raise SnapshotStateError("the store changed during the refresh")
    published = store.publish(state, target, path, cache_path, batch_id, run_ts,
                              counts["rows"], counts["stored"])
    final = store.retire(published, previous) if retire else published
    return RefreshResult(batch_id, run_ts, target, previous, int(counts["rows"]),
                         int(counts["stored"]), path, cache_path, final)
