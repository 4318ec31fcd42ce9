"""Runnable jobs: each takes a session and a tables folder and returns a DataFrame.

A tables folder holds one ``<table>.parquet`` dataset per registry, dictionary and
snapshot table (see ``firmograph.sources.registry``). Jobs that change published state
work on a snapshot store created below the session's shared folder
(``spark.checkpoint.dir``) from the folder's ``snapshot_meta``, ``published_companies``
and ``company_cache`` tables, which they reference and never modify.

Run-level parameters: ``run_ts`` and ``batch_id`` default to values derived from the
inputs (the newest registry change and a name-based UUID of it), so a rerun over the
same tables reproduces the same rows; production runs pass their own.
"""

from __future__ import annotations

import uuid
from datetime import date, datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from firmograph.functions import text as X
from firmograph.operators import classify as C
from firmograph.operators import claims, graph, merge
from firmograph.operators import profiles as P
from firmograph.operators import registry_stats as RS
from firmograph.operators import rules as R
from firmograph.operators import segments as S
from firmograph.operators import suggest, timeline, trends
from firmograph.operators.history import current_entries as _current_entries
from firmograph.operators.history import joined_activities
from firmograph.operators.list_matching import match_list
from firmograph.operators.load_check import MAX_LOSS
from firmograph.operators.load_check import load_check as _load_check
from firmograph.operators.similar_names import similar_names
from firmograph.plans import refresh as RF
from firmograph.plans.rulebook import compiled_rules
from firmograph.plans.snapshots import SnapshotStore, load_meta_rows, with_slot_name
from firmograph.session import fresh_dir, utc_datetime
from firmograph.sources.registry import HISTORY_TABLES, Registry, registry_scan as _scan
from firmograph.sources.registry import table_path


# --- run parameters -----------------------------------------------------------------

def default_run_ts(reg: Registry) -> datetime:
    """The newest ``updated_at`` of the organisations table (UTC, whole seconds)."""
    micros = reg.organizations.agg(F.max(F.unix_micros("updated_at")).alias("t")).first()["t"]
    if micros is None:
        return datetime(1970, 1, 1, tzinfo=timezone.utc)
    return utc_datetime(micros).replace(microsecond=0)


def default_batch_id(tables_dir: str, run_ts: datetime) -> str:
    """A name-based UUID of the tables folder and the run time (stable across reruns)."""
    return str(uuid.uuid5(uuid.NAMESPACE_URL, f"{tables_dir}|{run_ts.isoformat()}"))


def run_parameters(reg: Registry, tables_dir: str, run_ts, batch_id):
    """``run_ts`` and ``batch_id``, each defaulting to its input-derived value."""
    ts = run_ts or default_run_ts(reg)
    return ts, batch_id or default_batch_id(tables_dir, ts)


def _rules(reg: Registry, code: str = "sk"):
    return compiled_rules(reg, code)


# --- sources ------------------------------------------------------------------------

def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Rows read from each of the six registry tables, declared schemas enforced."""
    return _scan(spark, tables_dir)


def dictionary_scan(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """The raw rules of one dictionary, in order, as compact JSON."""
    return R.raw_rules(Registry(spark, tables_dir).dictionaries, code)


# --- registry filters and joins -----------------------------------------------------

def active_organizations(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations that are not terminated or deleted and have a source register; the
    population every profile starts from."""
    return P.active_organizations(Registry(spark, tables_dir).organizations)


def current_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Open versions (no end date) of the four history tables, tagged with their table;
    what 'current' means everywhere else."""
    reg = Registry(spark, tables_dir)
    return _current_entries({name: reg.table(name) for name in HISTORY_TABLES})


def current_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every current, non-null company number as 8-character text, repeats kept."""
    return P.current_identifiers(Registry(spark, tables_dir).identifiers)


def identifier_join(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active organisations paired with their current company numbers, one row per
    identifier row."""
    reg = Registry(spark, tables_dir)
    return P.identifier_join(reg.organizations, reg.identifiers)


def latest_name(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation's newest current name (an undated version counts as newest)."""
    return P.latest_name(Registry(spark, tables_dir).names)


def latest_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each organisation's newest current address, formatted for display."""
    return P.latest_address(Registry(spark, tables_dir).addresses)


def activity_list(spark: SparkSession, tables_dir: str, collation: str | None = None) -> DataFrame:
    """Each organisation's current activities joined into one sorted text (repeats kept),
    with the item count."""
    return joined_activities(Registry(spark, tables_dir).activities, collation=collation)


def attribute_joins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active organisation with its chosen name, address and activity list, before
    identifiers fan it out."""
    return P.attribute_joins(Registry(spark, tables_dir))


def sector_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each active organisation's sector name; null for a missing or unknown code."""
    reg = Registry(spark, tables_dir)
    return P.sector_lookup(reg.organizations, reg.codes)


def profile_projection(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows before rows without a usable name are dropped; shows what the name rule
    removes."""
    return P.profile_projection(Registry(spark, tables_dir))


def required_fields(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows with a company number and a non-empty name (blank names are kept)."""
    return P.required_fields(P.profile_projection(Registry(spark, tables_dir)))


def company_profiles(spark: SparkSession, tables_dir: str, collation: str | None = None) -> DataFrame:
    """Current flat company profiles (one row per active organisation and number)."""
    return P.company_profiles(Registry(spark, tables_dir), collation=collation)


def profiles_as_of(spark: SparkSession, tables_dir: str, as_of: date | str | None = None) -> DataFrame:
    """Profiles as the registry stood on ``as_of`` (default: the day of the live load)."""
    reg = Registry(spark, tables_dir)
    if as_of is None:
        utc_day = F.date_from_unix_date(F.floor(F.unix_seconds("loaded_at") / 86400).cast("int"))
        live = reg.snapshot_meta.filter(F.col("is_active")).agg(F.max(utc_day).alias("d")).first()["d"]
        as_of = live or date.today()
    return P.profiles_as_of(reg, as_of)


def profile_history(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every period of each organisation with the name and address it had then."""
    reg = Registry(spark, tables_dir)
    return timeline.profile_history(reg.names, reg.addresses)


def profile_rejects(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profiles dropped for a missing or empty name, written to a quarantine table."""
    rejects = P.profile_rejects(Registry(spark, tables_dir))
    path = fresh_dir(spark, "profile-rejects")
    rejects.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def incremental_refresh(spark: SparkSession, tables_dir: str, since=None, run_ts=None, root: str | None = None) -> DataFrame:
    """Profiles of organisations changed after ``since`` (default: the live load time).

    Also publishes the live companies and their cache, brought up to date for every company
    number that those organisations hold or held. ``root`` names an existing store.
    """
    from firmograph.plans import incremental
    reg = Registry(spark, tables_dir)
    ts, batch_id = run_parameters(reg, tables_dir, run_ts, None)
    store = SnapshotStore(spark, root) if root else open_store(spark, tables_dir)
    since = since or store.state().active().loaded_at
    affected = incremental.affected_profiles(reg, since)
    incremental.incremental_refresh(reg, store, since, ts, batch_id, affected=affected)
    return affected[1].where("touched").select("organization_id", *P.PROFILE_COLUMNS)


# --- scalar functions over whole tables ---------------------------------------------

def pad_identifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct company number with its 8-character text form."""
    ids = Registry(spark, tables_dir).identifiers
    return ids.filter(F.col("ipo").isNotNull()).select("ipo").distinct() \
        .select("ipo", X.pad_identifier("ipo").alias("ico"))


def format_address(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every address row rendered as one display text."""
    return P.formatted_addresses(Registry(spark, tables_dir).addresses)


def normalize_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Every distinct registry name with its matching form (accents, case, punctuation and
    white space folded)."""
    names = Registry(spark, tables_dir).names.select("name").distinct()
    return names.select("name", X.normalize_text("name").alias("normalized"))


def normalize_keyword(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector names in keyword form (matching form with underscores), e.g. to align sectors
    with segments."""
    codes = Registry(spark, tables_dir).codes
    return codes.select("id", X.normalize_keyword("name").alias("keyword"))


def unique_strings(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Each raw rule's term list cleaned: stripped, blanks dropped, first occurrences kept."""
    return R.raw_term_lists(Registry(spark, tables_dir).dictionaries, code)


def search_text(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The normalised haystack classification matches against, per published company."""
    pub = Registry(spark, tables_dir).published
    return pub.select("ico", X.search_text("business_name", "business_activity", "sector")
                      .alias("haystack"))


# --- dictionaries -------------------------------------------------------------------

def dictionary_compile(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """One dictionary's rules, numbered and normalised with hit thresholds; fails when it
    is missing or yields no rule."""
    return R.compile_rules(Registry(spark, tables_dir).dictionaries, code)


def dictionary_rejects(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Raw rules that compilation drops, and why (no keyword, no terms)."""
    return R.dictionary_rejects(Registry(spark, tables_dir).dictionaries, code)


def term_collisions(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Compiled terms that belong to more than one rule, which can make segments co-occur."""
    return R.term_collisions(R.compile_rules(Registry(spark, tables_dir).dictionaries, code))


def segment_taxonomy(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The Slovak and English dictionaries aligned rule by rule, to check they label
    segments alike."""
    d = Registry(spark, tables_dir).dictionaries
    return R.segment_taxonomy(R.compile_rules(d, "sk"), R.compile_rules(d, "en"))


# --- classification of the live snapshot --------------------------------------------

def classified_published(reg: Registry, code: str = "sk", limit: int = C.DEFAULT_LIMIT) -> DataFrame:
    """Published companies with their haystack and keywords."""
    rules = _rules(reg, code)
    pub = reg.published.select("ico", "business_name", "sector",
                               X.search_text("business_name", "business_activity", "sector")
                               .alias("haystack"))
    return pub.withColumn("keywords", C.top_keywords(F.col("haystack"), rules, limit))


def _published_haystacks(reg: Registry) -> DataFrame:
    return reg.published.select(
        "ico", X.search_text("business_name", "business_activity", "sector").alias("haystack"))


def term_matches(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Every (company, rule, term) where the term occurs in the company's search text."""
    reg = Registry(spark, tables_dir)
    rules = _rules(reg, code)
    return _published_haystacks(reg).select(
        "ico", F.explode(C.matched_terms(F.col("haystack"), rules)).alias("m")) \
        .select("ico", "m.rule_idx", "m.term")


def rule_hits(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Per published company, the rules whose number of matching terms reaches their threshold."""
    reg = Registry(spark, tables_dir)
    rules = _rules(reg, code)
    return _published_haystacks(reg).select(
        "ico", F.explode(C.rule_hits(F.col("haystack"), rules)).alias("r")) \
        .select("ico", "r.rule_idx", "r.keyword", "r.hits")


def rank_keywords(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Per published company, qualifying rules ranked by hits (ties in dictionary order)
    with their hits."""
    reg = Registry(spark, tables_dir)
    rules = _rules(reg, code)
    ranked = _published_haystacks(reg).select(
        "ico", C.ranked_rules(F.col("haystack"), rules).alias("r"))
    return ranked.select("ico", F.transform("r", lambda x: x["keyword"]).alias("ranked"),
                         F.transform("r", lambda x: x["hits"]).alias("hits"))


def top_keywords(spark: SparkSession, tables_dir: str, limit: int = C.DEFAULT_LIMIT,
                 code: str = "sk") -> DataFrame:
    """Per published company, its distinct ranked keywords cut to the clamped limit."""
    reg = Registry(spark, tables_dir)
    return classified_published(reg, code, limit).select("ico", "keywords")


def segment_counts(spark: SparkSession, tables_dir: str, code: str = "sk",
                   limit: int = C.DEFAULT_LIMIT) -> DataFrame:
    """Companies per segment in the live snapshot, and how many have it as their first segment."""
    return S.segment_counts(classified_published(Registry(spark, tables_dir), code, limit))


def sector_segment_matrix(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Registry sectors cross-tabulated against dictionary segments over the live snapshot."""
    return S.sector_segment_matrix(classified_published(Registry(spark, tables_dir), code))


def unmatched_companies(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Live companies no rule tags, with their search text, to guide dictionary work."""
    return S.unmatched_companies(classified_published(Registry(spark, tables_dir), code))


def term_usage(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """How many live companies each compiled term hits, zeros included, to find dead or
    noisy terms."""
    reg = Registry(spark, tables_dir)
    rules = _rules(reg, code)
    compiled = spark.createDataFrame([(r.rule_idx, list(r.terms)) for r in rules],
                                     "rule_idx int, terms array<string>")
    return S.term_usage(term_matches(spark, tables_dir, code), compiled)


def rule_cooccurrence(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """How often two segments are assigned to the same live company."""
    return S.rule_cooccurrence(classified_published(Registry(spark, tables_dir), code))


def companies_by_keyword(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """A keyword-to-company index of the live snapshot with each company's rank for the keyword."""
    return S.companies_by_keyword(classified_published(Registry(spark, tables_dir), code))


def dictionary_agreement(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each published company classified with the Slovak and the English dictionary."""
    reg = Registry(spark, tables_dir)
    sk, en = _rules(reg, "sk"), _rules(reg, "en")
    hay = _published_haystacks(reg)
    both = hay.select("ico", C.top_keywords(F.col("haystack"), sk).alias("keywords_sk"),
                      C.top_keywords(F.col("haystack"), en).alias("keywords_en"))
    return both.select("ico", "keywords_sk", "keywords_en",
                       (F.col("keywords_sk") == F.col("keywords_en")).alias("same"),
                       F.size(F.array_intersect("keywords_sk", "keywords_en")).cast("int")
                       .alias("shared"))


def approx_segment_reach(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Estimated distinct companies per segment (HyperLogLog++), for dashboards at any scale."""
    return S.approx_segment_reach(classified_published(Registry(spark, tables_dir), code))


def name_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live companies whose names are equal after normalisation: candidate duplicates."""
    return S.name_duplicates(Registry(spark, tables_dir).published)


def contact_coverage(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per cached segment: companies tagged with it and how many have an email or a phone
    on file."""
    return S.contact_coverage(Registry(spark, tables_dir).cache)


def segment_classifier(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Suggested segment for each published company that no dictionary rule tags."""
    from firmograph.operators.learn import segment_suggestions
    suggestions, _ = segment_suggestions(classified_published(Registry(spark, tables_dir), code))
    return suggestions


def sector_prediction(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Predicted sector for organisations whose sector code is null or unknown."""
    from firmograph.operators.learn import sector_predictions
    reg = Registry(spark, tables_dir)
    predictions, _ = sector_predictions(reg.organizations, reg.names, reg.activities, reg.codes)
    return predictions


# --- classification of new profiles -------------------------------------------------

def company_keywords(spark: SparkSession, tables_dir: str, code: str = "sk",
                     limit: int = C.DEFAULT_LIMIT) -> DataFrame:
    """Every company profile with its ranked segment keywords."""
    reg = Registry(spark, tables_dir)
    rules = _rules(reg, code)
    prof = P.company_profiles(reg)
    hay = X.search_text("business_name", "business_activity", "sector")
    return prof.select("ico", "business_name", "business_activity", "sector",
                       C.top_keywords(hay, rules, limit).alias("keywords"))


def company_segments(spark: SparkSession, tables_dir: str, code: str = "sk",
                     limit: int = C.DEFAULT_LIMIT) -> DataFrame:
    """Which segments each active company belongs to: one row per company number."""
    load = RF.classified_load(Registry(spark, tables_dir), code, limit)
    return load.select("ico", "business_name", "keywords")


def keyword_stage(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """One keyword list per company number of the new load, as the cache sync consumes it."""
    return merge.keyword_stage(RF.classified_load(Registry(spark, tables_dir), code))


def last_write_wins(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The new load reduced to one whole profile per company number."""
    reg = Registry(spark, tables_dir)
    return RF.stored_profiles(reg).select(*P.PROFILE_COLUMNS)


def load_count(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Profile rows a load accepts and the distinct company numbers it stores."""
    return merge.load_count(P.company_profiles(Registry(spark, tables_dir)))


def _loaded_keys(reg: Registry) -> DataFrame:
    return P.company_profiles(reg).select("ico")


def obsolete_keys(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cached company numbers the new load no longer contains; their contacts would be dropped."""
    reg = Registry(spark, tables_dir)
    return merge.obsolete_keys(reg.cache, _loaded_keys(reg))


def cache_prune(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Cache rows whose company number the new load still contains, unchanged."""
    reg = Registry(spark, tables_dir)
    return merge.cache_prune(reg.cache, _loaded_keys(reg))


def cache_upsert(spark: SparkSession, tables_dir: str, run_ts=None, code: str = "sk") -> DataFrame:
    """The cache with new numbers inserted and keywords of cached ones refreshed (contacts
    kept), before pruning."""
    reg = Registry(spark, tables_dir)
    ts, _ = run_parameters(reg, tables_dir, run_ts, None)
    stage = merge.keyword_stage(RF.classified_load(reg, code))
    return merge.cache_upsert(reg.cache, stage, ts)


def cache_sync(spark: SparkSession, tables_dir: str, run_ts=None, code: str = "sk") -> DataFrame:
    """The new company cache, written as a table and read back."""
    reg = Registry(spark, tables_dir)
    ts, _ = run_parameters(reg, tables_dir, run_ts, None)
    stage = merge.keyword_stage(RF.classified_load(reg, code))
    path = fresh_dir(spark, "company-cache")
    merge.cache_sync(reg.cache, stage, ts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def company_upsert(spark: SparkSession, tables_dir: str, run_ts=None) -> DataFrame:
    """The live snapshot merged with the newly built rows, written and read back."""
    reg = Registry(spark, tables_dir)
    ts, _ = run_parameters(reg, tables_dir, run_ts, None)
    new_rows = RF.stored_profiles(reg)
    path = fresh_dir(spark, "company-upsert")
    merge.company_upsert(reg.published, new_rows, ts).write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def audit_stamps(spark: SparkSession, tables_dir: str, run_ts=None, batch_id=None) -> DataFrame:
    """Every stored company number with the run's batch id and time."""
    reg = Registry(spark, tables_dir)
    ts, bid = run_parameters(reg, tables_dir, run_ts, batch_id)
    return merge.audit_stamps(P.company_profiles(reg), ts, bid)


def snapshot_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Each company number classified as added, removed, changed or unchanged against the
    live snapshot."""
    reg = Registry(spark, tables_dir)
    new_rows = RF.stored_profiles(reg)
    return merge.snapshot_changes(new_rows, reg.published)


def snapshot_field_changes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Field-level changes a refresh would make to companies already published."""
    reg = Registry(spark, tables_dir)
    new_rows = RF.stored_profiles(reg)
    return merge.snapshot_field_changes(new_rows, reg.published)


def shared_number_conflicts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company numbers whose profiles come from several organisations, and which one wins."""
    return merge.shared_number_conflicts(P.company_profiles_with_org(Registry(spark, tables_dir)))


def keyword_drift(spark: SparkSession, tables_dir: str, code: str = "sk",
                  limit: int = C.DEFAULT_LIMIT) -> DataFrame:
    """Which cached keyword lists a reclassification of the live snapshot would insert,
    delete or change."""
    reg = Registry(spark, tables_dir)
    new = classified_published(reg, code, limit).select("ico", "keywords")
    return merge.keyword_drift(new, reg.cache)


def refresh_report(spark: SparkSession, tables_dir: str, batch_id=None) -> DataFrame:
    """What a refresh would do: target slot, load counts and cache inserts/updates/deletes."""
    reg = Registry(spark, tables_dir)
    _, bid = run_parameters(reg, tables_dir, None, batch_id)
    store_state = SnapshotStore.validate_only(load_meta_rows(reg.snapshot_meta))
    target = store_state.inactive().table_name
    per_key = P.company_profiles(reg).groupBy("ico").agg(F.count(F.lit(1)).alias("_n"))
    cached = reg.cache.select("ico", F.lit(True).alias("_c"))
    j = per_key.join(cached, "ico", "full")
    loaded = F.col("_n").isNotNull()
    return j.agg(
        F.coalesce(F.sum("_n"), F.lit(0)).cast("bigint").alias("row_count"),
        F.count(F.when(loaded, 1)).alias("stored_count"),
        F.count(F.when(loaded & F.col("_c").isNull(), 1)).alias("cache_inserted"),
        F.count(F.when(loaded & F.col("_c").isNotNull(), 1)).alias("cache_updated"),
        F.count(F.when(~loaded, 1)).alias("cache_deleted")).select(
        F.lit(bid).alias("batch_id"), F.lit(target).alias("target_slot"), "row_count",
        "stored_count", "cache_inserted", "cache_updated", "cache_deleted")


def load_check(spark: SparkSession, tables_dir: str, max_loss: float = MAX_LOSS) -> DataFrame:
    """Whether a new load keeps enough of the live companies, their data and contacts to be published."""
    reg = Registry(spark, tables_dir)
    return _load_check(P.company_profiles(reg), reg.published, reg.cache, max_loss)


# --- registry quality and profiling -------------------------------------------------

def municipality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active organisations and their current address rows per municipality."""
    reg = Registry(spark, tables_dir)
    return RS.municipality_counts(reg.organizations, reg.addresses)


def approx_municipality_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct active organisations per municipality (HyperLogLog++)."""
    reg = Registry(spark, tables_dir)
    return RS.approx_municipality_counts(reg.organizations, reg.addresses)


def activity_frequency(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations and rows per current activity description."""
    return RS.activity_frequency(Registry(spark, tables_dir).activities)


def approx_activity_heavy_hitters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Activity descriptions carried by at least 1% of current activity rows, with their counts."""
    return RS.approx_activity_heavy_hitters(Registry(spark, tables_dir).activities)


def approx_activity_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate quantiles of how many current activities organisations carry."""
    return RS.approx_activity_quantiles(Registry(spark, tables_dir).activities)


def name_history_stats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Per organisation: name versions, open versions, start-date range and distinct names."""
    return RS.name_history_stats(Registry(spark, tables_dir).names)


def dangling_sector_codes(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Sector codes used by active organisations that the sector lookup lacks."""
    reg = Registry(spark, tables_dir)
    return RS.dangling_sector_codes(reg.organizations, reg.codes)


def shared_identifiers(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Company numbers claimed by two or more active organisations."""
    reg = Registry(spark, tables_dir)
    return RS.shared_identifiers(P.identifier_join(reg.organizations, reg.identifiers))


def identifier_fanout(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Active organisations holding two or more current company numbers."""
    reg = Registry(spark, tables_dir)
    return RS.identifier_fanout(P.identifier_join(reg.organizations, reg.identifiers))


def overlapping_number_claims(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Periods in which two or more organisations held the same company number."""
    return claims.overlapping_claims(Registry(spark, tables_dir).identifiers)


def similar_company_names(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Live companies whose names differ by one character: candidate duplicates or typing errors."""
    return similar_names(Registry(spark, tables_dir).published)


def client_matches(spark: SparkSession, tables_dir: str, k: int = 10, code: str = "sk") -> DataFrame:
    """For each cached company, as a client, the live companies most like the segments it looks for."""
    reg = Registry(spark, tables_dir)
    return suggest.client_matches(reg.cache, classified_published(reg, code), k)


def term_suggestions(spark: SparkSession, tables_dir: str, code: str = "sk", k: int = 20) -> DataFrame:
    """New dictionary terms: per segment, words typical of its live companies that no term covers."""
    reg = Registry(spark, tables_dir)
    return suggest.term_suggestions(classified_published(reg, code), _rules(reg, code), k)


def company_list_matching(spark: SparkSession, tables_dir: str, min_score: float = 0.3) -> DataFrame:
    """The live company behind each name and address of the companies published before."""
    reg = Registry(spark, tables_dir)
    entries = reg.table("previous_companies").select(F.col("ico").alias("entry_id"), "business_name", "address")
    return match_list(entries, reg.published, min_score)


def segment_trends(spark: SparkSession, tables_dir: str, code: str = "sk", first_year: int = 2000, last_year: int = 2025) -> DataFrame:
    """Companies per segment at the end of each year, with those gained and lost since the year before."""
    reg = Registry(spark, tables_dir)
    return trends.segment_trends(reg, _rules(reg, code), first_year, last_year)


def identifier_clusters(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Organisations linked directly or transitively by shared current company numbers."""
    return graph.identifier_clusters(RS.identifier_edges(Registry(spark, tables_dir).identifiers))


def entry_quarantine(spark: SparkSession, tables_dir: str) -> DataFrame:
    """History rows that break basic rules, written to a quarantine table."""
    reg = Registry(spark, tables_dir)
    bad = RS.entry_quarantine(reg.organizations, {n: reg.table(n) for n in HISTORY_TABLES})
    path = fresh_dir(spark, "entry-quarantine")
    bad.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def repeated_entries(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Exact repeated rows of the history tables, with their number of copies."""
    reg = Registry(spark, tables_dir)
    return RS.repeated_entries({n: reg.table(n) for n in HISTORY_TABLES})


# --- published state ----------------------------------------------------------------

def open_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> SnapshotStore:
    """A snapshot store whose first state is the folder's published tables."""
    reg = Registry(spark, tables_dir)
    store = SnapshotStore(spark, root or fresh_dir(spark, "snapshot-store"))
    store.initialize(load_meta_rows(reg.snapshot_meta), table_path(tables_dir, "published_companies"),
                     table_path(tables_dir, "company_cache"))
    return store


def active_snapshot_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The live slot's company rows, tagged with the slot; fails on an invalid state."""
    store = open_store(spark, tables_dir)
    state = store.state()
    return with_slot_name(store.live_companies(state), state.active().table_name)


def cache_contact_edits(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Publish the company cache with the folder's contact edits applied; returns that cache.

    ``root`` names an existing store; without it a new one starts from the published tables.
    """
    reg = Registry(spark, tables_dir)
    ts, _ = run_parameters(reg, tables_dir, run_ts, None)
    store = SnapshotStore(spark, root) if root else open_store(spark, tables_dir)
    state, path = store.state(), store.new_attempt_path("cache")
    merge.edit_contacts(store.cache(state), reg.contact_edits, ts).write.parquet(path)
    return store.cache(store.replace_cache(state, path))


def adopted_store(spark: SparkSession, tables_dir: str, root: str | None = None) -> SnapshotStore:
    """A snapshot store that continues the folder's publishing log, with the last two published states."""
    at = lambda name: table_path(tables_dir, name)
    store = SnapshotStore(spark, root or fresh_dir(spark, "snapshot-store"))
    store.adopt(at("snapshot_versions"), (at("published_companies"), at("company_cache")), (at("previous_companies"), at("previous_cache")))
    return store


def snapshot_history(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Every published version with its slot, load and row counts, for audits and rollbacks."""
    return (SnapshotStore(spark, root) if root else adopted_store(spark, tables_dir)).history()


def snapshot_rollback(spark: SparkSession, tables_dir: str, run_ts=None, root: str | None = None) -> DataFrame:
    """Publishes the companies and cache that were live before once more; returns those companies."""
    store = SnapshotStore(spark, root) if root else adopted_store(spark, tables_dir)
    state = store.rollback(run_ts)
    return store.live_companies(state).select(F.lit(state.active().batch_id).alias("batch_id"), "*")


def unreferenced_snapshots(spark: SparkSession, root: str, before: datetime | None = None) -> DataFrame:
    """Tables in a snapshot store that no published state uses, for an operator to free their space.

    ``before`` leaves out tables changed since then, such as those of a run under way.
    """
    return SnapshotStore(spark, root).unreferenced(before)


def refresh_with_dictionary_file(spark: SparkSession, tables_dir: str, dictionary_file: str, run_ts=None, batch_id=None,
                                 root: str | None = None) -> DataFrame:
    """Full refresh with the rules of a JSON file; returns the live companies with their cached keywords."""
    reg = Registry(spark, tables_dir)
    ts, bid = run_parameters(reg, tables_dir, run_ts, batch_id)
    store = SnapshotStore(spark, root) if root else open_store(spark, tables_dir)
    state = RF.registry_refresh(spark, reg, store, run_ts=ts, batch_id=bid, dictionary_file=dictionary_file).state
    return store.live_companies(state).join(store.cache(state).select("ico", "keywords"), "ico") \
        .select("ico", "business_name", "business_activity", "sector", "keywords")


def snapshot_write(spark: SparkSession, tables_dir: str, code: str = "sk") -> DataFrame:
    """Load the inactive slot with the deduplicated profiles; returns the rows written."""
    reg = Registry(spark, tables_dir)
    store = open_store(spark, tables_dir)
    state, target = RF.prepare_refresh(store)
    path = RF.load_target(store, reg, target, code)
    store.load(state, target, path)
    cols = ["ico", "row_type", *merge.COMPANY_ATTRIBUTES]
    return store.companies(target).select(*cols)


def _refreshed(spark: SparkSession, tables_dir: str, run_ts, batch_id, code: str):
    reg = Registry(spark, tables_dir)
    ts, bid = run_parameters(reg, tables_dir, run_ts, batch_id)
    store = open_store(spark, tables_dir)
    result = RF.registry_refresh(spark, reg, store, code, ts, bid)
    return store, result


def registry_refresh(spark: SparkSession, tables_dir: str, run_ts=None, batch_id=None,
                     code: str = "sk") -> DataFrame:
    """Full refresh; returns the company rows of the newly live slot."""
    store, result = _refreshed(spark, tables_dir, run_ts, batch_id, code)
    return store.companies(result.target_slot, result.state)


def snapshot_publish(spark: SparkSession, tables_dir: str, run_ts=None, batch_id=None,
                     code: str = "sk") -> DataFrame:
    """Slot metadata after a refresh has published its load."""
    store, result = _refreshed(spark, tables_dir, run_ts, batch_id, code)
    return store.meta(result.state)


def snapshot_retire(spark: SparkSession, tables_dir: str, run_ts=None, batch_id=None,
                    code: str = "sk") -> DataFrame:
    """Company rows left in the slot that was live before the swap: none."""
    store, result = _refreshed(spark, tables_dir, run_ts, batch_id, code)
    return store.companies(result.retired_slot, result.state)
