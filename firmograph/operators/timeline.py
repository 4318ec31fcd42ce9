"""One timeline per organisation out of its separate name and address histories."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from firmograph.functions.text import format_address

# Days since 1970 that stand for "no beginning" and "no end"; no date reaches them.
ALWAYS, FOREVER = -(2**31), 2**31 - 1
# An organisation with more versions than this has them cut into date ranges.
MANY_VERSIONS = 1000
# Days in a date range; each range starts at a multiple of its length, counted from ALWAYS.
LENGTHS = [2**n for n in range(33)]


def _versions(entries: DataFrame, kind: str, text: Column) -> DataFrame:
    """Valid days and text of each version, with the order in which valid versions win."""
    since, until = F.unix_date("effective_from"), F.unix_date("effective_to")
    order = F.struct(since.isNotNull().alias("dated"), F.coalesce(-since, F.lit(0)).alias("age"),
                     text.isNull().alias("empty"), text.alias("text"))
    return entries.select("organization_id", F.lit(kind).alias("kind"), F.coalesce(since, F.lit(ALWAYS)).alias("since"),
                          F.coalesce(until, F.lit(FOREVER)).alias("until"), order.alias("version")).filter("since < until")


def _smallest(versions: DataFrame, *period: str) -> DataFrame:
    """One version for each kind and period of an organisation: the one that wins on all its days."""
    return versions.groupBy("organization_id", "kind", *period).agg(F.min("version").alias("version"))


def _ranges(since: Column, until: Column) -> Column:
    """The fewest date ranges that make up a period, at most two of each length."""
    start, end = since.cast("long") - ALWAYS, F.when(until < FOREVER, until.cast("long") - ALWAYS).otherwise(2**32)

    def of_length(days: Column) -> Column:
        first, last = start + F.pmod(-start, days), end - end % days
        one = lambda at, odd: F.when((first < last) & (odd % (days * 2) > 0), F.struct(at.alias("start"), days.alias("days")))
        return F.array(one(first, first), one(last - days, last))

    return F.array_compact(F.flatten(F.transform(F.lit(LENGTHS).cast("array<long>"), of_length)))


def _ranges_around(day: Column) -> Column:
    """The date range of each length that holds a day."""
    at = day.cast("long") - ALWAYS
    return F.transform(F.lit(LENGTHS).cast("array<long>"), lambda days: F.struct((at - at % days).alias("start"), days.alias("days")))


def valid_versions(days: DataFrame, versions: DataFrame) -> DataFrame:
    """Each day of an organisation with versions valid on it, the winning one of each kind among them.

    Joining all days with all versions would not end for an organisation with very many.
    Its versions are cut into date ranges, of which each keeps one version, and a day
    meets only the ranges that hold it.
    """
    versions = _smallest(versions, "since", "until")
    many = versions.groupBy("organization_id").count().filter(F.col("count") > MANY_VERSIONS).select("organization_id", F.lit(True).alias("many"))
    whole = F.array(F.struct(F.lit(0).cast("long").alias("start"), F.lit(0).cast("long").alias("days")))

    def cut(rows: DataFrame, ranges: Column) -> DataFrame:
        return rows.join(F.broadcast(many), "organization_id", "left").withColumn("range", F.explode(F.when(F.col("many"), ranges).otherwise(whole)))

    bound = lambda name, none: F.when(F.col("many"), none).otherwise(F.col(name)).alias(name)
    parts = cut(versions, _ranges(F.col("since"), F.col("until"))).select(
        "organization_id", "kind", "range", bound("since", ALWAYS), bound("until", FOREVER), "version")
    valid = ((F.col("d.organization_id") == F.col("v.organization_id")) & (F.col("d.range") == F.col("v.range"))
             & (F.col("since") <= F.col("day")) & (F.col("day") < F.col("until")))
    return (cut(days, _ranges_around(F.col("day"))).alias("d").join(_smallest(parts, "range", "since", "until").alias("v"), valid, "left")
            .select("d.organization_id", "day", "kind", "version"))


def profile_history(names: DataFrame, addresses: DataFrame) -> DataFrame:
    """Every period of an organisation in which its name and address stayed the same.

    On each day the valid version that started last counts (one without a start date before
    all others, then the smallest text). Values can change only where a version starts or
    ends, so they are looked up on those days alone, and equal neighbours are merged.
    """
    versions = _versions(names, "name", F.col("name")).unionByName(_versions(addresses, "address", format_address()))
    days = versions.select("organization_id", F.explode(F.array("since", "until")).alias("day")).filter(F.col("day") < FOREVER).distinct()

    def newest(kind: str) -> Column:
        return F.min(F.when(F.col("kind") == kind, F.col("version")))["text"]

    states = (valid_versions(days, versions).groupBy("organization_id", "day")
              .agg(newest("name").alias("business_name"), newest("address").alias("address")))

    in_time = Window.partitionBy("organization_id").orderBy("day")
    same = F.lag("business_name").over(in_time).eqNullSafe(F.col("business_name")) & F.lag("address").over(in_time).eqNullSafe(F.col("address"))
    changes = states.withColumn("same", same).filter(~F.col("same")).withColumn("next", F.lead("day").over(in_time))
    return changes.filter("business_name is not null or address is not null").select(
        "organization_id", F.when(F.col("day") > ALWAYS, F.date_from_unix_date("day")).alias("valid_from"),
        F.date_from_unix_date("next").alias("valid_to"), "business_name", "address")
