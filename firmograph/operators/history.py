"""Operators over type-2 history tables (one row per version, a null end date is open).

Choosing one version per organisation and joining activity texts are aggregations, not
windows: both reduce each organisation map-side before the shuffle, so an organisation
that owns a large share of all rows costs one partial row per input partition instead
of one oversized sort in a single task.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

VersionFilter = Callable[[DataFrame], Column]


def is_open(df: DataFrame) -> Column:
    """Current means exactly 'no end date'; dates are never compared with today."""
    return df["effective_to"].isNull()


def valid_on(as_of) -> VersionFilter:
    """Versions in force on ``as_of``: started (or undated) on or before it, not yet ended."""
    day = F.lit(as_of).cast("date")

    def predicate(df: DataFrame) -> Column:
        started = df["effective_from"].isNull() | (df["effective_from"] <= day)
        not_ended = df["effective_to"].isNull() | (df["effective_to"] > day)
        return started & not_ended
    return predicate


def newest_version(df: DataFrame, key: str, value: str) -> DataFrame:
    """One row per ``key``: the version with the greatest ``effective_from``.

    A null start date ranks above every date. Ties go to the smallest ``value`` (nulls
    last), so the choice is deterministic. Returns ``key``, ``value`` and the chosen
    row's ``effective_from``.
    """
    order = F.struct(
        F.col("effective_from").isNotNull().alias("undated_first"),
        (-F.unix_date(F.col("effective_from"))).alias("newest_first"),
        F.col(value).isNull().alias("nulls_last"),
        F.col(value).alias("value"),
        F.col("effective_from").alias("effective_from"))
    best = df.groupBy(key).agg(F.min(order).alias("_best"))
    return best.select(key, F.col("_best.value").alias(value),
                       F.col("_best.effective_from").alias("effective_from"))


def count_activities(activities: DataFrame, current: VersionFilter = is_open) -> DataFrame:
    """Current activity rows counted per (organisation, description), nulls included.

    A map-side partial aggregate: repeated pairs shrink before the shuffle.
    """
    rows = activities.filter(current(activities)).select("organization_id", "description")
    return rows.groupBy("organization_id", "description").agg(F.count(F.lit(1)).alias("n"))


def join_counted_activities(counted: DataFrame, collation: str | None = None) -> DataFrame:
    """Per organisation: the counted descriptions joined by '; ' in ascending order."""
    sort_key = F.col("description") if collation is None else F.collate("description", collation)
    item = F.when(F.col("description").isNotNull(),
                  F.struct(sort_key.alias("k"), F.col("description").alias("d"), F.col("n")))
    grouped = counted.groupBy("organization_id").agg(
        F.sort_array(F.collect_list(item)).alias("_items"),
        F.coalesce(F.sum(F.when(F.col("description").isNotNull(), F.col("n"))), F.lit(0))
        .cast("bigint").alias("n_items"))
    expanded = F.flatten(F.transform("_items", lambda x: F.array_repeat(x["d"], x["n"].cast("int"))))
    return grouped.select(
        "organization_id",
        F.when(F.size("_items") > 0, F.array_join(expanded, "; ")).alias("business_activity"),
        "n_items")


def joined_activities(activities: DataFrame, current: VersionFilter = is_open,
                      collation: str | None = None) -> DataFrame:
    """Per organisation with a current activity row: its non-null descriptions joined by '; '.

    Descriptions sort ascending (binary code-point order unless ``collation`` names a
    Spark collation such as 'UNICODE'); repeats are kept. ``business_activity`` is null
    when every current description is null; ``n_items`` counts the joined items.

    Repeated (organisation, description) pairs are first counted with a map-side
    partial aggregate, so the final per-organisation list holds each text once with its
    multiplicity.
    """
    return join_counted_activities(count_activities(activities, current), collation)


def current_entries(tables: dict[str, DataFrame]) -> DataFrame:
    """Open versions of every history table, tagged with the table name.

    Repeated rows stay repeated; a future start date does not exclude a row.
    """
    parts = [df.filter(is_open(df)).select(F.lit(name).alias("source"), "organization_id",
                                           "effective_from")
             for name, df in tables.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
