"""Double-buffered published snapshot with a keyed company cache.

Two slots (``slot_a``, ``slot_b``) hold company tables; exactly one is live. A refresh
loads the other slot, builds the new cache, and then publishes both at once by adding
one manifest file. Readers always go through the newest manifest, so a failure at any
point before that file appears leaves the live slot and the cache untouched.

Layout below the store root::

    _manifest/00000000000000000001.json   one JSON document per published state
    slot_a/companies-<attempt>/            Parquet, one folder per load attempt
    cache/cache-<attempt>/                 Parquet, one folder per refresh attempt

Every attempt writes to new folders; a folder that no manifest names is an abandoned
attempt and is never read. The store never deletes data: retiring a slot publishes a
state in which the slot has no companies.

Each manifest also names the release that is live: a load with its company and cache
tables, numbered in the order of publishing. A rollback publishes the release before it
once more, under a new number. A store can take over an earlier publishing log, whose
entries then come first in its history.

Assumptions: one writer at a time, and a file system on which a renamed file appears
atomically (HDFS, local disks, object stores with atomic put-if-absent via rename).
"""

from __future__ import annotations

import json
import uuid
from dataclasses import dataclass, replace
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmograph.operators.merge import restore_cache
from firmograph.session import utc_datetime
from firmograph.sources.files import HadoopFiles
from firmograph.sources.registry import COMPANY_CACHE, PUBLISHED_COMPANIES, SNAPSHOT_META, SNAPSHOT_VERSIONS

SLOTS = ("slot_a", "slot_b")


class SnapshotStateError(RuntimeError):
    """Not exactly one slot is live, or the store is otherwise inconsistent."""


def _ts(value) -> str | None:
    if value is None:
        return None
    if isinstance(value, str):
        return value
    if value.tzinfo is None:
        value = value.replace(tzinfo=timezone.utc)
    return value.astimezone(timezone.utc).isoformat()


@dataclass(frozen=True)
class SlotMeta:
    table_name: str
    is_active: bool
    batch_id: str
    loaded_at: str | None
    row_count: int
    updated_at: str | None
    stored_count: int | None = None
    companies: str | None = None

    def to_json(self) -> dict:
        return self.__dict__.copy()


@dataclass(frozen=True)
class Release:
    """A published load: the slot it went live in, and the tables it published."""

    version: int
    table_name: str
    batch_id: str
    loaded_at: str | None
    row_count: int
    stored_count: int | None
    companies: str | None
    cache: str | None


RELEASE = ("version long, table_name string, batch_id string, loaded_at string, row_count long, stored_count long, "
           "companies string, cache string")
MANIFEST = f"release struct<{RELEASE}>, cache string, slots map<string, struct<companies: string>>"


@dataclass(frozen=True)
class StoreState:
    version: int
    slots: dict[str, SlotMeta]
    cache: str | None
    release: Release | None = None
    log: str | None = None

    def active(self) -> SlotMeta:
        live = [s for s in self.slots.values() if s.is_active]
        if len(live) != 1:
            flags = {k: v.is_active for k, v in self.slots.items()}
            raise SnapshotStateError(f"exactly one slot must be active, found {flags}")
        return live[0]

    def inactive(self) -> SlotMeta:
        live = self.active()
        others = [s for s in self.slots.values() if s.table_name != live.table_name]
        if len(others) != 1:
            raise SnapshotStateError("the store must have exactly two slots")
        return others[0]

    def to_json(self) -> dict:
        return {"version": self.version, "cache": self.cache, "log": self.log,
                "release": self.release and self.release.__dict__,
                "slots": {k: v.to_json() for k, v in self.slots.items()}}


def validate_meta(rows: list[dict]) -> dict[str, SlotMeta]:
    """Slot metadata from ``snapshot_meta`` rows; with no rows slot_a is live and empty."""
    if not rows:
        return {"slot_a": SlotMeta("slot_a", True, str(uuid.uuid4()), None, 0, None),
                "slot_b": SlotMeta("slot_b", False, str(uuid.uuid4()), None, 0, None)}
    slots = {}
    for r in rows:
        name = r["table_name"]
        if name in slots:
            raise SnapshotStateError(f"slot {name} has two metadata rows")
        slots[name] = SlotMeta(name, bool(r["is_active"]), r["batch_id"], _ts(r["loaded_at"]),
                               int(r["row_count"] or 0), _ts(r["updated_at"]))
    for name in SLOTS:
        if name not in slots:
            slots[name] = SlotMeta(name, False, str(uuid.uuid4()), None, 0, None)
    StoreState(0, slots, None).inactive()
    return slots


def _release(version: int, slot: SlotMeta, cache: str | None) -> Release:
    return Release(version, slot.table_name, slot.batch_id, slot.loaded_at, slot.row_count, slot.stored_count, slot.companies, cache)


class SnapshotStore:
    """A store root on a shared file system (any Hadoop-supported URI)."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")
        self.files = HadoopFiles(spark, self.root)

    @staticmethod
    def validate_only(meta_rows: list[dict]) -> StoreState:
        """The state ``snapshot_meta`` rows describe, validated but not stored."""
        return StoreState(0, validate_meta(meta_rows), None)

    # --- manifest -------------------------------------------------------------------
    def _manifest_dir(self) -> str:
        return f"{self.root}/_manifest"

    def _versions(self) -> list[int]:
        return sorted(int(n[:-5]) for n in self.files.names(self._manifest_dir())
                      if n.endswith(".json") and n[:-5].isdigit())

    def _read(self, version: int) -> StoreState:
        doc = json.loads(self.files.read_text(f"{self._manifest_dir()}/{version:020d}.json"))
        slots = {k: SlotMeta(**v) for k, v in doc["slots"].items()}
        release = Release(**doc["release"]) if doc.get("release") else None
        return StoreState(doc["version"], slots, doc["cache"], release, doc.get("log"))

    def state(self) -> StoreState:
        versions = self._versions()
        if not versions:
            raise SnapshotStateError(f"no published state below {self.root}")
        return self._read(versions[-1])

    def exists(self) -> bool:
        return bool(self._versions())

    def commit(self, state: StoreState) -> StoreState:
        """Publish ``state`` as the next version; fails if another writer got there first."""
        versions = self._versions()
        expected = (versions[-1] if versions else 0) + 1
        if state.version != expected:
            raise SnapshotStateError(f"stale state {state.version}, next version is {expected}")
        body = json.dumps(state.to_json(), sort_keys=True)
        if not self.files.publish_text(f"{self._manifest_dir()}/{state.version:020d}.json", body):
            raise SnapshotStateError(f"version {state.version} was published concurrently")
        return state

    def initialize(self, meta_rows: list[dict], live_companies: str | None,
                   cache: str | None) -> StoreState:
        """First state of a store: slot metadata plus the live slot's and the cache's data.

        The existing tables are referenced, not copied.
        """
        if self.exists():
            raise SnapshotStateError(f"store {self.root} is already initialised")
        slots = validate_meta(meta_rows)
        live = StoreState(1, slots, cache).active()
        slots[live.table_name] = replace(live, companies=live_companies)
        return self.commit(StoreState(1, slots, cache, _release(1, slots[live.table_name], cache)))

    def adopt(self, log: str, live: tuple[str, str], previous: tuple[str, str] | None = None) -> StoreState:
        """First states of a store that continues the publishing log in the table ``log``.

        The log's highest version is live with the tables ``live`` (companies and cache), the
        next lower one had the tables ``previous``. All of them are referenced, not copied.
        """
        if self.exists():
            raise SnapshotStateError(f"store {self.root} is already initialised")
        newest = self.spark.read.parquet(log).select(*[f.name for f in SNAPSHOT_VERSIONS.fields if f.name != "loaded_at"],
                                                     F.unix_micros("loaded_at").alias("loaded_at")).orderBy(F.desc("version")).limit(2).collect()
        if not newest:
            raise SnapshotStateError(f"the publishing log {log} is empty")
        state = None
        for row, tables in reversed(list(zip(newest, [live, previous], strict=False))):
            if tables:
                companies, cache = tables
                loaded_at = _ts(utc_datetime(row["loaded_at"]))
                slot = SlotMeta(row["table_name"], True, row["batch_id"], loaded_at, row["row_count"], loaded_at, row["stored_count"], companies)
                other = next(name for name in SLOTS if name != slot.table_name)
                slots = {slot.table_name: slot, other: SlotMeta(other, False, str(uuid.uuid4()), None, 0, None)}
                state = self.commit(StoreState(state.version + 1 if state else 1, slots, cache, _release(row["version"], slot, cache), log))
        return state

    def history(self) -> DataFrame:
        """Every published version with its load, in the shape of ``snapshot_versions``."""
        names = [f.name for f in SNAPSHOT_VERSIONS.fields]
        own = self._manifests().select("release.*").where("version is not null").withColumn("loaded_at", F.col("loaded_at").cast("timestamp")).select(*names).distinct()
        log = self.state().log
        if log is None:
            return own
        return self.spark.read.parquet(log).select(*names).join(own.select("version"), "version", "left_anti").select(*names).unionByName(own)

    def _manifests(self) -> DataFrame:
        return self.spark.read.schema(MANIFEST).json(f"{self._manifest_dir()}/*.json")

    def unreferenced(self, before: datetime | None = None) -> DataFrame:
        """Stored tables that no state of the store ever named: what failed or interrupted runs left.

        ``before`` leaves out tables changed since then, as a run under way names its tables only
        at its end.
        """
        kinds = [(f"{self.root}/{slot}", "companies") for slot in SLOTS] + [(f"{self.root}/cache", "cache")]
        found = [(path, kind, size, changed) for folder, kind in kinds for path, size, changed in self.files.tables(folder)]
        stored = self.spark.createDataFrame(found, "path string, kind string, size_bytes long, changed long") \
            .withColumn("changed_at", F.timestamp_millis("changed")).drop("changed")
        if before is not None:
            stored = stored.where(F.col("changed_at") < F.lit(before))
        # One store can be named in several ways, so tables are compared by slot and folder alone.
        name = lambda path: F.substring_index(path, "/", -2)
        paths = F.flatten(F.array(F.transform(F.map_values("slots"), lambda s: s["companies"]), F.array("cache", "release.companies", "release.cache")))
        used = self._manifests().select(F.explode(paths).alias("path")).select(name(F.col("path")).alias("name")).distinct()
        return stored.withColumn("name", name(F.col("path"))).join(used, "name", "left_anti").drop("name")

    # --- data -----------------------------------------------------------------------
    def new_attempt_path(self, kind: str, slot: str | None = None) -> str:
        tag = f"{kind}-{datetime.now(timezone.utc):%Y%m%dT%H%M%S}-{uuid.uuid4().hex[:12]}"
        return f"{self.root}/{slot}/{tag}" if slot else f"{self.root}/cache/{tag}"

    def companies(self, slot: str, state: StoreState | None = None) -> DataFrame:
        """The company rows of ``slot`` in the given (default: newest) state."""
        st = state or self.state()
        meta = st.slots[slot]
        cols = [f.name for f in PUBLISHED_COMPANIES.fields]
        if meta.companies is None:
            return self.spark.createDataFrame([], PUBLISHED_COMPANIES)
        return self.spark.read.parquet(meta.companies).select(*cols)

    def live_companies(self, state: StoreState | None = None) -> DataFrame:
        st = state or self.state()
        return self.companies(st.active().table_name, st)

    def cache(self, state: StoreState | None = None) -> DataFrame:
        st = state or self.state()
        cols = [f.name for f in COMPANY_CACHE.fields]
        if st.cache is None:
            return self.spark.createDataFrame([], COMPANY_CACHE)
        return self.spark.read.parquet(st.cache).select(*cols)

    def meta(self, state: StoreState | None = None) -> DataFrame:
        """Slot metadata in the shape of ``snapshot_meta``."""
        st = state or self.state()
        rows = [(m.table_name, "meta", m.is_active, m.batch_id,
                 datetime.fromisoformat(m.loaded_at) if m.loaded_at else None, m.row_count,
                 datetime.fromisoformat(m.updated_at) if m.updated_at else None)
                for m in sorted(st.slots.values(), key=lambda m: m.table_name)]
        return self.spark.createDataFrame(rows, SNAPSHOT_META)

    # --- transitions ----------------------------------------------------------------
    def publish(self, state: StoreState, target: str, companies: str, cache: str,
                batch_id: str, run_ts: datetime, row_count: int,
                stored_count: int | None, loaded_at: str | None = None) -> StoreState:
        """Make ``target`` the only live slot and ``cache`` the cache, in one commit.

        ``loaded_at`` is the time of the load where it isn't made in this run.
        """
        previous = state.active()
        if previous.table_name == target:
            raise SnapshotStateError(f"{target} is already live")
        stamp = _ts(run_ts)
        slots = dict(state.slots)
        slots[target] = replace(slots[target], is_active=True, batch_id=str(batch_id),
                                loaded_at=loaded_at or stamp, row_count=int(row_count), updated_at=stamp,
                                stored_count=stored_count, companies=companies)
        slots[previous.table_name] = replace(previous, is_active=False, updated_at=stamp)
        release = _release(state.release.version + 1 if state.release else 1, slots[target], cache)
        return self.commit(replace(state, version=state.version + 1, slots=slots, cache=cache, release=release))

    def previous(self, state: StoreState) -> StoreState:
        """The last state in which the release before the live one was live; fails if its tables are gone."""
        live = state.release.version if state.release else 0
        for version in reversed(self._versions()):
            found = self._read(version)
            if found.release and found.release.version < live:
                tables = (found.release.companies, found.cache)
                if not all(path and HadoopFiles(self.spark, path).exists(path) for path in tables):
                    raise SnapshotStateError(f"version {found.release.version} is no longer stored")
                return found
        raise SnapshotStateError(f"there is no stored version before {live}")

    def rollback(self, run_ts: datetime | None = None, keep_contacts: bool = True) -> StoreState:
        """Make the previously published companies and cache live again, as a new release.

        The company table is used as it is stored. The cache gets back its keys and keywords;
        contacts are those of today for companies that are cached today, so that edits made
        since aren't lost, unless ``keep_contacts`` is off.
        """
        state = self.state()
        before, target = self.previous(state), state.inactive().table_name
        cache = before.cache
        if keep_contacts:
            cache = self.new_attempt_path("cache")
            restore_cache(self.cache(before), self.cache(state)).write.parquet(cache)
        load = before.release
        return self.publish(state, target, load.companies, cache, load.batch_id, run_ts or stamp_now(), load.row_count, load.stored_count, load.loaded_at)

    def load(self, state: StoreState, slot: str, companies: str) -> StoreState:
        """Give the inactive ``slot`` a new company table; metadata and live data stay."""
        if state.slots[slot].is_active:
            raise SnapshotStateError(f"{slot} is live and cannot be loaded")
        slots = dict(state.slots)
        slots[slot] = replace(slots[slot], companies=companies)
        return self.commit(replace(state, version=state.version + 1, slots=slots))

    def replace_cache(self, state: StoreState, cache: str) -> StoreState:
        """Make ``cache`` the live cache; companies and slot metadata stay.

        A refresh that started from ``state`` or earlier then fails to publish, and has to
        run again on the new cache.
        """
        return self.commit(replace(state, version=state.version + 1, cache=cache))

    def retire(self, state: StoreState, slot: str) -> StoreState:
        """Empty the companies of an inactive slot; its metadata stays as it is."""
        if state.slots[slot].is_active:
            raise SnapshotStateError(f"{slot} is live and cannot be retired")
        slots = dict(state.slots)
        slots[slot] = replace(slots[slot], companies=None)
        return self.commit(replace(state, version=state.version + 1, slots=slots))


def write_load(rows: DataFrame, path: str) -> None:
    """Write one load of company rows (with keywords and row multiplicities)."""
    rows.write.mode("errorifexists").parquet(path)


def read_load(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)


MAX_META_ROWS = 16


def load_meta_rows(meta: DataFrame) -> list[dict]:
    """The slot metadata rows (one per slot, two in a valid store) as plain dicts."""
    stamps = ("loaded_at", "updated_at")
    cols = [F.unix_micros(c).alias(c) if c in stamps else F.col(c) for c in meta.columns]
    rows = meta.select(*cols).limit(MAX_META_ROWS + 1).collect()
    if len(rows) > MAX_META_ROWS:
        raise SnapshotStateError(f"snapshot metadata holds more than {MAX_META_ROWS} rows")
    out = []
    for r in rows:
        d = r.asDict()
        for c in stamps:
            if c in d:
                d[c] = utc_datetime(d[c])
        out.append(d)
    return out


def stamp_now() -> datetime:
    return datetime.now(timezone.utc).replace(microsecond=0)


def with_slot_name(df: DataFrame, slot: str) -> DataFrame:
    return df.select(F.lit(slot).alias("table_name"), *df.columns)
