"""Incremental rebuild: profiles of the organisations changed since the last load.

An organisation is touched when its own row or any of its history rows has an
``updated_at`` after ``since``. Every input table is semi-joined with the touched ids
before the profile plan runs, so the work scales with the change, not with the
registry. A snapshot is brought up to date by rebuilding every number that a touched
organisation holds or held.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.text import pad_identifier, search_text
from firmograph.operators.classify import DEFAULT_LIMIT, top_keywords
from firmograph.operators.merge import COMPANY_ATTRIBUTES, SNAPSHOT_COLUMNS, cache_prune, cache_upsert
from firmograph.operators.profiles import PROFILE_COLUMNS, company_profiles_with_org
from firmograph.operators.rules import Rule
from firmograph.plans.refresh import EmptyLoadError, deduplicated_load, prepare_refresh
from firmograph.plans.rulebook import compiled_rules
from firmograph.plans.snapshots import SnapshotStateError, SnapshotStore, StoreState, read_load, stamp_now, write_load
from firmograph.session import fresh_dir, utc_datetime
from firmograph.sources.registry import HISTORY_TABLES, Registry


class TouchedRegistry(Registry):
    """A registry view restricted to a set of organisation ids."""

    def __init__(self, base: Registry, ids: DataFrame):
        super().__init__(base.spark, base.tables_dir)
        self._base = base
        self._ids = ids

    def table(self, name: str) -> DataFrame:
        df = self._base.table(name)
        if name == "organizations":
            return df.join(self._ids.withColumnRenamed("organization_id", "id"), "id", "left_semi")
        if name in HISTORY_TABLES:
            return df.join(self._ids, "organization_id", "left_semi")
        return df


def default_since(reg: Registry):
    """The load time of the live snapshot slot; fails if no slot is live."""
    micros = reg.snapshot_meta.filter(F.col("is_active")) \
        .agg(F.max(F.unix_micros("loaded_at")).alias("t")).first()["t"]
    if micros is None:
        raise SnapshotStateError("no snapshot is live: run a full refresh, or name a time")
    return utc_datetime(micros)


def touched_ids(reg: Registry, since) -> DataFrame:
    """Distinct organisation ids with a registry change after ``since``."""
    cut = F.lit(since).cast("timestamp")
    orgs = reg.organizations.filter(F.col("updated_at") > cut) \
        .select(F.col("id").alias("organization_id"))
    out = orgs
    for name in HISTORY_TABLES:
        df = reg.table(name)
        out = out.unionByName(df.filter(F.col("updated_at") > cut).select("organization_id"))
    return out.distinct()


def touched_profiles(reg: Registry, since=None) -> DataFrame:
    """``organization_id`` plus the profile columns for every touched organisation."""
    since = since if since is not None else default_since(reg)
    ids = touched_ids(reg, since)
    prof = company_profiles_with_org(TouchedRegistry(reg, ids))
    return prof.select("organization_id", *PROFILE_COLUMNS)


def affected_profiles(reg: Registry, since) -> tuple[DataFrame, DataFrame]:
    """The company numbers that changes after ``since`` can affect, and the profiles of all organisations that claim one.

    These are all numbers that touched organisations hold or held. Whoever claims one of
    them now is rebuilt, touched or not, so a number that is shared or has changed hands
    goes to the organisation a full refresh would choose. Every profile of a touched organisation
    is among them; ``touched`` marks these. Both tables are written to the shared folder, so
    that profiles are built once for all that is made of them.
    """
    folder = fresh_dir(reg.spark, "affected")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return reg.spark.read.parquet(f"{folder}/{name}")

    claims = reg.identifiers.filter(F.col("ipo").isNotNull()).select("organization_id", pad_identifier("ipo").alias("ico"))
    claims = claims.join(touched_ids(reg, since).withColumn("touched", F.lit(True)), "organization_id", "left")
    numbers = kept(claims.where("touched").select("ico").distinct(), "numbers")
    claimants = kept(claims.join(numbers, "ico", "left_semi").groupBy("organization_id").agg(F.coalesce(F.first("touched"), F.lit(False)).alias("touched")), "claimants")
    rebuilt = company_profiles_with_org(TouchedRegistry(reg, claimants.select("organization_id")))
    return numbers, kept(rebuilt.join(claimants, "organization_id"), "profiles")


def updated_snapshot(published: DataFrame, numbers: DataFrame, load: DataFrame, run_ts, rules: list[Rule],
                     limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The published companies with the rows of ``numbers`` replaced by those of ``load``, or removed.

    New rows carry their keywords and ``n_rows``; rows that stay have neither.
    """
    kept = published.select(*SNAPSHOT_COLUMNS).join(numbers, "ico", "left_anti")
    keywords = top_keywords(search_text("business_name", "business_activity", "sector"), rules, limit)
    fresh = load.select("ico", F.lit("company").alias("row_type"), *COMPANY_ATTRIBUTES, F.lit(run_ts).cast("timestamp").alias("updated_at"),
                        keywords.alias("keywords"), "n_rows")
    return kept.unionByName(fresh, allowMissingColumns=True)


def incremental_refresh(reg: Registry, store: SnapshotStore, since=None, run_ts=None, batch_id: str | None = None,
                        dictionary: str = "sk", limit: int = DEFAULT_LIMIT, affected: tuple[DataFrame, DataFrame] | None = None) -> StoreState:
    """Bring the live companies and their cache up to date with what changed after ``since``, and publish both.

    ``since`` defaults to the time of the live load. Companies of changed organisations that no
    longer yield a profile leave both tables. Of other companies, which aren't rebuilt, the
    load's ``row_count`` counts one row each. ``affected`` is what ``affected_profiles`` gave for
    ``since``, if it is known already.
    """
    run_ts, rules = run_ts or stamp_now(), compiled_rules(reg, dictionary)
    state, target = prepare_refresh(store)
    since = since or state.active().loaded_at
    if since is None:
        raise SnapshotStateError("the live snapshot has no load time: run a full refresh, or name a time")
    path, cache_path = store.new_attempt_path("companies", target), store.new_attempt_path("cache")
    numbers, profiles = affected or affected_profiles(reg, since)
    load = deduplicated_load(profiles.drop("touched").join(numbers, "ico", "left_semi"))
    write_load(updated_snapshot(store.live_companies(state), numbers, load, run_ts, rules, limit), path)
    written = read_load(reg.spark, path)
    counts = written.agg(F.coalesce(F.sum(F.coalesce("n_rows", F.lit(1))), F.lit(0)).alias("rows"), F.count("*").alias("stored")).first()
    if counts["stored"] == 0:
        raise EmptyLoadError("no company would be left; run a full refresh")
    changed = written.where("keywords is not null").select("ico", "keywords")
    cache_prune(cache_upsert(store.cache(state), changed, run_ts), written).write.parquet(cache_path)
    published = store.publish(state, target, path, cache_path, str(batch_id or uuid.uuid4()), run_ts, counts["rows"], counts["stored"])
    return store.retire(published, state.active().table_name)
