"""Data-quality and profiling reports over the registry history tables.

All counts are keyed aggregates with map-side partial aggregation. The approximate
reports use Spark's sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) or shuffle 64-bit hashes instead of long texts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.operators.history import is_open
from firmograph.operators.profiles import active_organizations, current_identifiers


def _active_addresses(orgs: DataFrame, addresses: DataFrame) -> DataFrame:
    active = active_organizations(orgs).select(F.col("id").alias("organization_id"))
    cur = addresses.filter(is_open(addresses)).select("organization_id", "municipality")
    return cur.join(active, "organization_id", "left_semi")


def distinct_and_rows(df: DataFrame, group: str, member: str) -> DataFrame:
    """Per ``group``: distinct ``member`` values and rows, in two aggregation levels.

    The first level counts rows per (group, member) and is shuffled on both columns,
    so a group holding a large share of the rows is spread over many tasks; the second
    level combines map-side, so each task sends one row per group.
    """
    pairs = df.groupBy(group, member).agg(F.count(F.lit(1)).alias("_rows"))
    return pairs.groupBy(group).agg(
        F.count(F.col(member)).alias("n_distinct"),
        F.sum("_rows").cast("bigint").alias("n_rows"))


def municipality_counts(orgs: DataFrame, addresses: DataFrame) -> DataFrame:
    """Active organisations and their current address rows per municipality (null is a group)."""
    counted = distinct_and_rows(_active_addresses(orgs, addresses), "municipality", "organization_id")
    return counted.select("municipality", F.col("n_distinct").alias("n_organizations"), "n_rows")


def approx_municipality_counts(orgs: DataFrame, addresses: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct active organisations per municipality."""
    return _active_addresses(orgs, addresses).groupBy("municipality").agg(
        F.approx_count_distinct("organization_id", rsd).cast("bigint").alias("est_organizations"))


def activity_frequency(activities: DataFrame) -> DataFrame:
    """Per current description (exact text): organisations carrying it and rows."""
    cur = activities.filter(is_open(activities) & F.col("description").isNotNull())
    counted = distinct_and_rows(cur, "description", "organization_id")
    return counted.select("description", F.col("n_distinct").alias("n_organizations"), "n_rows")


def approx_activity_heavy_hitters(activities: DataFrame, share: float = 0.01) -> DataFrame:
    """Descriptions carried by at least ``share`` of current activity rows, with their counts.

    Only 64-bit hashes of the texts are shuffled: hash groups at or above the share are
    the candidates (at most 1/share of them, so the broadcast is bounded), and a second
    pass counts the candidate texts exactly.
    """
    cur = activities.filter(is_open(activities) & F.col("description").isNotNull()) \
        .select("description", F.xxhash64("description").alias("_h"))
    by_hash = cur.groupBy("_h").agg(F.count(F.lit(1)).alias("n"))
    total = cur.count()
    threshold = F.lit(total * share)
    candidates = by_hash.filter(F.col("n") >= threshold).select("_h")
    counted = cur.join(F.broadcast(candidates), "_h").groupBy("description") \
        .agg(F.count(F.lit(1)).alias("est_rows"))
    return counted.filter(F.col("est_rows") >= threshold).select("description", "est_rows")


def approx_activity_quantiles(activities: DataFrame,
                              quantiles=(0.5, 0.9, 0.99, 0.999), accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of current activity rows per organisation (rank error 1/accuracy)."""
    per_org = activities.filter(is_open(activities)).groupBy("organization_id") \
        .agg(F.count(F.lit(1)).alias("n"))
    qs = list(quantiles)
    est = per_org.agg(F.percentile_approx("n", qs, accuracy).alias("v"))
    return est.select(F.posexplode("v").alias("i", "value")).select(
        F.element_at(F.array(*[F.lit(float(q)) for q in qs]), F.col("i") + 1).alias("q"),
        F.col("value").cast("bigint").alias("value"))


def name_history_stats(names: DataFrame) -> DataFrame:
    """Per organisation: name versions, open versions, start-date range, distinct names.

    Aggregated per (organisation, name) first, so an organisation with very many
    versions is spread over many tasks before its totals are combined.
    """
    per_name = names.groupBy("organization_id", "name").agg(
        F.count(F.lit(1)).alias("_v"),
        F.count(F.when(F.col("effective_to").isNull(), 1)).alias("_c"),
        F.min("effective_from").alias("_min"),
        F.max("effective_from").alias("_max"))
    return per_name.groupBy("organization_id").agg(
        F.sum("_v").cast("bigint").alias("n_versions"),
        F.sum("_c").cast("bigint").alias("n_current"),
        F.min("_min").alias("first_from"),
        F.max("_max").alias("last_from"),
        F.count("name").alias("n_distinct_names"))


def dangling_sector_codes(orgs: DataFrame, codes: DataFrame) -> DataFrame:
    """Sector codes of active organisations that the lookup does not know."""
    active = active_organizations(orgs).filter(F.col("main_activity_code_id").isNotNull())
    missing = active.join(codes.select(F.col("id").alias("main_activity_code_id")),
                          "main_activity_code_id", "left_anti")
    return missing.groupBy(F.col("main_activity_code_id").alias("code")).agg(
        F.count(F.lit(1)).alias("n_organizations"))


def shared_identifiers(pairs: DataFrame) -> DataFrame:
    """Company numbers held by two or more distinct active organisations."""
    distinct = pairs.select("ico", "organization_id").distinct()
    grouped = distinct.groupBy("ico").agg(
        F.count(F.lit(1)).alias("n_organizations"),
        F.sort_array(F.collect_list("organization_id")).alias("organization_ids"))
    return grouped.filter(F.col("n_organizations") >= 2)


def identifier_fanout(pairs: DataFrame) -> DataFrame:
    """Active organisations holding two or more distinct current numbers."""
    distinct = pairs.select("organization_id", "ico").distinct()
    grouped = distinct.groupBy("organization_id").agg(
        F.count(F.lit(1)).alias("n_icos"), F.sort_array(F.collect_list("ico")).alias("icos"))
    return grouped.filter(F.col("n_icos") >= 2).select("organization_id", "n_icos", "icos")


def _history_value_missing(name: str, df: DataFrame):
    if name == "organization_identifier_entries":
        return F.col("ipo").isNull()
    if name == "organization_name_entries":
        return F.col("name").isNull()
    if name == "organization_economic_activity_entries":
        return F.col("description").isNull()
    parts = ["formatted_address", "street", "reg_number", "building_number", "postal_code",
             "municipality", "district", "country"]
    cond = None
    for p in parts:
        cond = F.col(p).isNull() if cond is None else cond & F.col(p).isNull()
    return cond


def entry_quarantine(orgs: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """One row per (history row, broken rule): unknown organisation, end before start, no value."""
    known = orgs.select(F.col("id").alias("organization_id"), F.lit(True).alias("_known")).distinct()
    parts = []
    for name, df in tables.items():
        checked = df.join(known, "organization_id", "left").select(
            F.lit(name).alias("source"), "organization_id", "effective_from", "effective_to",
            F.array_compact(F.array(
                F.when(F.col("_known").isNull(), F.lit("unknown_organization")),
                F.when(F.col("effective_from").isNotNull() & F.col("effective_to").isNotNull()
                       & (F.col("effective_to") < F.col("effective_from")), F.lit("ends_before_start")),
                F.when(_history_value_missing(name, df), F.lit("missing_value")))).alias("_reasons"))
        parts.append(checked.select("source", "organization_id", "effective_from", "effective_to",
                                    F.explode("_reasons").alias("reason")))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def repeated_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Exact repeated rows (all columns equal, nulls equal) per history table."""
    parts = []
    for name, df in tables.items():
        counted = df.groupBy(*df.columns).agg(F.count(F.lit(1)).alias("copies")) \
            .filter(F.col("copies") >= 2)
        parts.append(counted.select(F.lit(name).alias("source"), "organization_id",
                                    "effective_from", "effective_to", "copies"))
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out


def identifier_edges(identifiers: DataFrame) -> DataFrame:
    """Organisation-number edges of the current identifier rows, without repeats."""
    return current_identifiers(identifiers).distinct()
