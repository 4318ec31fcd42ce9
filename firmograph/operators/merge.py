"""Keyed merges for the published snapshot and the company cache.

Parquet tables have no in-place MERGE, so every operation here computes the new table
as a DataFrame: deduplication is a keyed aggregate (map-side partial), upserts and
prunes are single equi-joins on ``ico``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


COMPANY_ATTRIBUTES = ["business_name", "business_activity", "sector", "address",
                      "latitude", "longitude"]
SNAPSHOT_COLUMNS = ["ico", "row_type", *COMPANY_ATTRIBUTES, "updated_at"]
CACHE_COLUMNS = ["ico", "email", "phone", "keywords", "created_at", "updated_at"]


def load_count(profiles: DataFrame) -> DataFrame:
    """Rows accepted by the load (repeats included) and distinct company numbers."""
    return profiles.agg(F.count(F.lit(1)).alias("row_count"),
                        F.countDistinct("ico").alias("stored_count"))


def keyword_stage(classified: DataFrame) -> DataFrame:
    """One keyword list per company number; empty numbers skipped, null lists become []."""
    rows = classified.filter(F.col("ico").isNotNull() & (F.col("ico") != ""))
    return rows.select("ico", F.coalesce("keywords", F.array().cast("array<string>"))
                       .alias("keywords"))


def cache_upsert(cache: DataFrame, stage: DataFrame, run_ts, created=None) -> DataFrame:
    """Insert new numbers, refresh keywords of cached ones (contacts kept); no pruning.

    ``run_ts`` stamps refreshed rows and ``created`` (default: the same) new ones; each is a time
    or a column of ``stage``.
    """
    c = cache.select(*[F.col(x).alias(f"c_{x}") for x in CACHE_COLUMNS])
    s = stage.select(F.col("ico").alias("s_ico"), F.col("keywords").alias("s_keywords"),
                     F.lit(run_ts).cast("timestamp").alias("s_updated_at"),
                     F.lit(run_ts if created is None else created).cast("timestamp").alias("s_created_at"),
                     F.lit(True).alias("_staged"))
    j = c.join(s, F.col("c_ico") == F.col("s_ico"), "full")
    staged = F.col("_staged").isNotNull()
    return j.select(
        F.coalesce("s_ico", "c_ico").alias("ico"),
        F.col("c_email").alias("email"), F.col("c_phone").alias("phone"),
        F.when(staged, F.col("s_keywords")).otherwise(F.col("c_keywords")).alias("keywords"),
        F.when(F.col("c_ico").isNotNull(), F.col("c_created_at")).otherwise(F.col("s_created_at")).alias("created_at"),
        F.when(staged, F.col("s_updated_at")).otherwise(F.col("c_updated_at")).alias("updated_at"))


def cache_prune(cache: DataFrame, keys: DataFrame) -> DataFrame:
    """Cache rows whose number is still loaded, unchanged."""
    return cache.join(keys.select("ico").distinct(), "ico", "left_semi")


def obsolete_keys(cache: DataFrame, keys: DataFrame) -> DataFrame:
    """Cache rows whose number the new load no longer contains."""
    return cache.join(keys.select("ico"), "ico", "left_anti")


def cache_sync(cache: DataFrame, stage: DataFrame, run_ts) -> DataFrame:
    """The new cache: one row per staged number, contacts and creation time kept.

    Upsert and prune in one left join from the stage: cached numbers absent from the
    stage drop out, new numbers get null contacts, every row gets ``run_ts``.
    """
    ts = F.lit(run_ts).cast("timestamp")
    c = cache.select("ico", F.col("email").alias("c_email"), F.col("phone").alias("c_phone"),
                     F.col("created_at").alias("c_created_at"), F.lit(True).alias("_cached"))
    j = stage.join(c, "ico", "left")
    return j.select(
        "ico", F.col("c_email").alias("email"), F.col("c_phone").alias("phone"),
        F.coalesce("keywords", F.array().cast("array<string>")).alias("keywords"),
        F.when(F.col("_cached").isNotNull(), F.col("c_created_at")).otherwise(ts)
        .alias("created_at"),
        ts.alias("updated_at"))


def restore_cache(earlier: DataFrame, cache: DataFrame) -> DataFrame:
    """An earlier cache with the contacts of today's ``cache`` for companies that both hold."""
    today = cache.select("ico", F.struct("email", "phone").alias("today"))

    def contact(field: str):
        return F.when(F.col("today").isNull(), F.col(field)).otherwise(F.col("today")[field]).alias(field)

    return earlier.join(today, "ico", "left").select("ico", contact("email"), contact("phone"), "keywords", "created_at", "updated_at")


def company_upsert(published: DataFrame, new_rows: DataFrame, run_ts) -> DataFrame:
    """Merge new company rows into a snapshot by number; a clash takes every new attribute."""
    ts = F.lit(run_ts).cast("timestamp")
    fresh = new_rows.select("ico", F.lit("company").alias("row_type"), *COMPANY_ATTRIBUTES,
                            ts.alias("updated_at"))
    kept = published.select(*SNAPSHOT_COLUMNS).join(fresh.select("ico"), "ico", "left_anti")
    return kept.unionByName(fresh)


def audit_stamps(keys: DataFrame, run_ts, batch_id: str) -> DataFrame:
    """Every stored company number with the run's batch id and time."""
    return keys.select("ico").distinct().select(
        "ico", F.lit(batch_id).alias("batch_id"), F.lit(run_ts).cast("timestamp").alias("updated_at"))


def snapshot_changes(new_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Classify each company number as added, removed, changed or unchanged."""
    compared = ["business_name", "business_activity", "sector", "address"]
    n = new_rows.select("ico", *[F.col(c).alias(f"n_{c}") for c in compared],
                        F.lit(True).alias("_new"))
    p = published.select("ico", *[F.col(c).alias(f"p_{c}") for c in compared],
                         F.lit(True).alias("_old"))
    j = n.join(p, "ico", "full")
    same = None
    for c in compared:
        term = F.col(f"n_{c}").eqNullSafe(F.col(f"p_{c}"))
        same = term if same is None else same & term
    change = (F.when(F.col("_old").isNull(), "added")
              .when(F.col("_new").isNull(), "removed")
              .when(same, "unchanged").otherwise("changed"))
    return j.select("ico", change.alias("change"))


def snapshot_field_changes(new_rows: DataFrame, published: DataFrame) -> DataFrame:
    """Per company number in both tables: each compared field whose value changes."""
    compared = ["business_name", "business_activity", "sector", "address"]
    n = new_rows.select("ico", *[F.col(c).alias(f"n_{c}") for c in compared])
    p = published.select("ico", *[F.col(c).alias(f"p_{c}") for c in compared])
    fields = F.array(*[F.struct(F.lit(c).alias("field"), F.col(f"p_{c}").alias("old_value"),
                                F.col(f"n_{c}").alias("new_value"),
                                F.col(f"p_{c}").eqNullSafe(F.col(f"n_{c}")).alias("_same"))
                       for c in compared])
    return n.join(p, "ico").select("ico", F.explode(F.filter(fields, lambda f: ~f["_same"])).alias("f")) \
        .select("ico", "f.field", "f.old_value", "f.new_value")


def shared_number_conflicts(profiles: DataFrame) -> DataFrame:
    """Company numbers whose profile rows come from two or more organisations.

    ``profiles`` carries ``organization_id``. The kept organisation is the one the
    deduplication keeps (highest id); the others lose their row in the snapshot.
    """
    per_org = profiles.select("ico", "organization_id").distinct()
    grouped = per_org.groupBy("ico").agg(
        F.count(F.lit(1)).alias("n_organizations"),
        F.max("organization_id").alias("kept_organization_id"),
        F.sort_array(F.collect_list("organization_id")).alias("_ids"))
    return grouped.filter(F.col("n_organizations") >= 2).select(
        "ico", "n_organizations", "kept_organization_id",
        F.filter("_ids", lambda i: i != F.col("kept_organization_id")).alias("dropped_organization_ids"))


def keyword_drift(new_keywords: DataFrame, cache: DataFrame) -> DataFrame:
    """Which cached keyword lists a reclassification would insert, delete or change."""
    n = new_keywords.select("ico", F.col("keywords").alias("new_keywords"), F.lit(True).alias("_n"))
    c = cache.select("ico", F.col("keywords").alias("old_keywords"), F.lit(True).alias("_c"))
    j = n.join(c, "ico", "full")
    change = (F.when(F.col("_c").isNull(), "insert")
              .when(F.col("_n").isNull(), "delete")
              .when(F.col("old_keywords").eqNullSafe(F.col("new_keywords")), "same")
              .otherwise("update"))
    return j.select("ico", change.alias("change"), "old_keywords", "new_keywords")


def edit_contacts(cache: DataFrame, edits: DataFrame, run_ts) -> DataFrame:
    """The cache with the newest edit of each contact field applied, values as given.

    Edits of companies that are not cached, or of other fields, change nothing. Of edits
    made at the same time the highest ``edit_id`` counts.
    """
    edit = F.struct("edited_at", "edit_id", "value")
    newest = edits.filter(F.col("field").isin("email", "phone")).groupBy("ico").agg(
        F.max(F.when(F.col("field") == "email", edit)).alias("email_edit"),
        F.max(F.when(F.col("field") == "phone", edit)).alias("phone_edit"))

    def edited(field: str):
        change = F.col(f"{field}_edit")
        return F.when(change.isNotNull(), change["value"]).otherwise(F.col(field)).alias(field)

    touched = F.col("email_edit").isNotNull() | F.col("phone_edit").isNotNull()
    return cache.join(newest, "ico", "left").select(
        "ico", edited("email"), edited("phone"), "keywords", "created_at",
        F.when(touched, F.lit(run_ts)).otherwise(F.col("updated_at")).alias("updated_at"))
