"""Current company profiles from the versioned registry.

The plan: every history table is reduced to at most one row per organisation (map-side
partial aggregation, one shuffle on ``organization_id`` each), active organisations and
their identifiers are shuffled on the same key, and the equi-joins then run on
co-partitioned inputs without further exchanges. The sector lookup is a fixed-size
dimension that Spark broadcasts under its size threshold.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from firmograph.functions.text import format_address, pad_identifier
from firmograph.operators.history import (VersionFilter, is_open, joined_activities,
                                          newest_version)
from firmograph.sources.registry import Registry

PROFILE_COLUMNS = ["ico", "business_name", "business_activity", "sector", "address",
                   "latitude", "longitude"]


def organization_is_active(orgs: DataFrame, as_of=None) -> Column:
    """Not terminated, not deleted, with a source register ('' counts as present).

    With ``as_of``, an organisation terminated after that day still counts.
    """
    if as_of is None:
        terminated_ok = orgs["terminated_on"].isNull()
    else:
        terminated_ok = orgs["terminated_on"].isNull() | (
            orgs["terminated_on"] > F.lit(as_of).cast("date"))
    return terminated_ok & orgs["deleted_at"].isNull() & orgs["source_register"].isNotNull()


def active_organizations(orgs: DataFrame, as_of=None) -> DataFrame:
    """Active organisations with their sector code as stored (nulls included)."""
    return orgs.filter(organization_is_active(orgs, as_of)).select("id", "main_activity_code_id")


def current_identifiers(identifiers: DataFrame, current: VersionFilter = is_open) -> DataFrame:
    """Current, non-null company numbers as 8-character text; repeats are kept."""
    return identifiers.filter(current(identifiers) & identifiers["ipo"].isNotNull()) \
        .select("organization_id", pad_identifier("ipo").alias("ico"))


def identifier_join(orgs: DataFrame, identifiers: DataFrame, as_of=None,
                    current: VersionFilter = is_open) -> DataFrame:
    """One row per (active organisation, current identifier row)."""
    active = active_organizations(orgs, as_of)
    ids = current_identifiers(identifiers, current)
    return active.join(ids, active["id"] == ids["organization_id"], "inner") \
        .select("organization_id", "main_activity_code_id", "ico")


def latest_name(names: DataFrame, current: VersionFilter = is_open) -> DataFrame:
    """Each organisation's newest current name (possibly null, '' or blank)."""
    rows = names.filter(current(names)).select("organization_id", "name", "effective_from")
    return newest_version(rows, "organization_id", "name") \
        .withColumnRenamed("name", "business_name")


def formatted_addresses(addresses: DataFrame) -> DataFrame:
    """Every address row rendered as display text, repeats kept."""
    return addresses.select("organization_id", format_address().alias("address"))


def latest_address(addresses: DataFrame, current: VersionFilter = is_open) -> DataFrame:
    """Each organisation's newest current address, formatted (never null, maybe '')."""
    rows = addresses.filter(current(addresses)).select(
        "organization_id", format_address().alias("address"), "effective_from")
    return newest_version(rows, "organization_id", "address")


def sector_names(codes: DataFrame) -> DataFrame:
    return codes.select(F.col("id").alias("_code"), F.col("name").alias("sector"))


def sector_lookup(orgs: DataFrame, codes: DataFrame) -> DataFrame:
    """Sector name of every active organisation; null for a null or unknown code."""
    active = active_organizations(orgs)
    return active.join(sector_names(codes), active["main_activity_code_id"] == F.col("_code"),
                       "left").select(F.col("id").alias("organization_id"), "sector")


def attribute_joins(reg: Registry, collation: str | None = None) -> DataFrame:
    """Each active organisation with its chosen current name, address and activity list."""
    active = active_organizations(reg.organizations).select(F.col("id").alias("organization_id"))
    name = latest_name(reg.names).select("organization_id", "business_name")
    addr = latest_address(reg.addresses).select("organization_id", "address")
    act = joined_activities(reg.activities, collation=collation) \
        .select("organization_id", "business_activity")
    return active.join(name, "organization_id", "left") \
        .join(addr, "organization_id", "left") \
        .join(act, "organization_id", "left") \
        .select("organization_id", "business_name", "address", "business_activity")


def assemble_profiles(active: DataFrame, identifiers: DataFrame, names: DataFrame,
                      addresses: DataFrame, activities: DataFrame, codes: DataFrame) -> DataFrame:
    """Join the per-organisation reductions into profile rows.

    ``active``: (id, main_activity_code_id); ``identifiers``: (organization_id, ico), one
    row per current identifier row; ``names``: (organization_id, business_name);
    ``addresses``: (organization_id, address); ``activities``: (organization_id,
    business_activity). Every side except ``identifiers`` has at most one row per
    organisation, so the left joins never multiply rows.
    """
    pairs = active.join(identifiers, active["id"] == identifiers["organization_id"], "inner") \
        .select("organization_id", "main_activity_code_id", "ico")
    name = names.select("organization_id", "business_name", F.lit(True).alias("_has_name"))
    joined = pairs.join(name, "organization_id", "left") \
        .join(addresses.select("organization_id", "address"), "organization_id", "left") \
        .join(activities.select("organization_id", "business_activity"), "organization_id", "left") \
        .join(sector_names(codes), F.col("main_activity_code_id") == F.col("_code"), "left")
    return joined.select(
        "organization_id", "ico", "business_name", "business_activity", "sector", "address",
        F.lit(None).cast("double").alias("latitude"),
        F.lit(None).cast("double").alias("longitude"),
        F.coalesce(F.col("_has_name"), F.lit(False)).alias("has_name"))


def profile_rows(reg: Registry, as_of=None, current: VersionFilter = is_open,
                 collation: str | None = None) -> DataFrame:
    """All (active organisation, current identifier) pairs with their profile columns.

    Carries ``organization_id`` and ``has_name`` (False when the organisation has no
    current name row) for the steps that need them; nothing is dropped for a missing
    name yet.
    """
    return assemble_profiles(
        active_organizations(reg.organizations, as_of),
        current_identifiers(reg.identifiers, current),
        latest_name(reg.names, current),
        latest_address(reg.addresses, current),
        joined_activities(reg.activities, current, collation),
        reg.codes)


def has_required_fields(df: DataFrame) -> Column:
    """Company number and name both present and not ''; a blank name is kept."""
    return (df["ico"].isNotNull() & (df["ico"] != "") & df["business_name"].isNotNull()
            & (df["business_name"] != ""))


def required_fields(profiles: DataFrame) -> DataFrame:
    """Drop profiles whose company number or name is missing or ''."""
    return profiles.filter(has_required_fields(profiles))


def profile_projection(reg: Registry, collation: str | None = None) -> DataFrame:
    """The seven profile columns before rows without a name are dropped."""
    return profile_rows(reg, collation=collation).select(*PROFILE_COLUMNS)


def company_profiles_with_org(reg: Registry, as_of=None, current: VersionFilter = is_open,
                              collation: str | None = None) -> DataFrame:
    """Accepted profiles with the organisation they came from."""
    rows = profile_rows(reg, as_of, current, collation)
    return required_fields(rows).drop("has_name")


def company_profiles(reg: Registry, collation: str | None = None) -> DataFrame:
    """Current flat company profiles: one row per active organisation and current number."""
    return company_profiles_with_org(reg, collation=collation).select(*PROFILE_COLUMNS)


def profiles_as_of(reg: Registry, as_of) -> DataFrame:
    """Company profiles as the registry stood on ``as_of``."""
    from firmograph.operators.history import valid_on
    return company_profiles_with_org(reg, as_of=as_of, current=valid_on(as_of)) \
        .select(*PROFILE_COLUMNS)


def profile_rejects(reg: Registry) -> DataFrame:
    """Profiles that the required-fields rule drops, with the reason."""
    rows = profile_rows(reg)
    reason = (F.when(~F.col("has_name"), "no_name")
              .when(F.col("business_name").isNull(), "null_name")
              .when(F.col("business_name") == "", "empty_name")
              .when(F.col("ico").isNull() | (F.col("ico") == ""), "no_ico"))
    return rows.filter(~has_required_fields(rows)) \
        .select("organization_id", "ico", reason.alias("reason"))
