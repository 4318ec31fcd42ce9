"""Periods in which several organisations held the same company number."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmograph.functions.text import pad_identifier
from firmograph.operators.timeline import ALWAYS, FOREVER


def holdings(identifiers: DataFrame) -> DataFrame:
    """Unbroken periods, in days since 1970, in which an organisation holds a number; its entries may overlap."""
    since = F.coalesce(F.unix_date("effective_from"), F.lit(ALWAYS)).alias("since")
    until = F.coalesce(F.unix_date("effective_to"), F.lit(FOREVER)).alias("until")
    entries = identifiers.where("ipo is not null").select(pad_identifier("ipo").alias("ico"), "organization_id", since, until).where("since < until")
    # One entry per first day is enough, so even an organisation with very many has few left to sort.
    entries = entries.groupBy("ico", "organization_id", "since").agg(F.max("until").alias("until"))
    in_time = Window.partitionBy("ico", "organization_id").orderBy("since")
    so_far = F.max("until").over(in_time.rowsBetween(Window.unboundedPreceding, -1))
    begins = F.coalesce(F.col("since") > so_far, F.lit(True)).cast("int")
    period = entries.withColumn("begins", begins).withColumn("period", F.sum("begins").over(in_time))
    return period.groupBy("ico", "organization_id", "period").agg(F.min("since").alias("since"), F.max("until").alias("until")).drop("period")


def overlapping_claims(identifiers: DataFrame) -> DataFrame:
    """Per number, each longest period in which two or more organisations hold it, with all who do at some time in it.

    Sweeps over the days on which the number of holders changes. Those are summed per day
    first, so a number with very many holders costs one row per day, and holders are never paired
    with each other.
    """
    held = holdings(identifiers)
    changes = held.select("ico", F.explode(F.array(F.struct(F.col("since").alias("day"), F.lit(1).alias("change")),
                                                   F.struct(F.col("until").alias("day"), F.lit(-1).alias("change")))).alias("at"))
    days = changes.groupBy("ico", "at.day").agg(F.sum("at.change").alias("change"))
    in_time = Window.partitionBy("ico").orderBy("day")
    shared = days.withColumn("shared", F.sum("change").over(in_time) >= 2)
    edges = shared.withColumn("before", F.coalesce(F.lag("shared").over(in_time), F.lit(False))).where("shared <> before")
    periods = edges.withColumn("end", F.lead("day").over(in_time)).where("shared").select("ico", F.struct("day", "end").alias("period"))
    periods = periods.groupBy("ico").agg(F.collect_list("period").alias("periods"))
    touched = F.filter("periods", lambda p: (p["day"] < F.col("until")) & (F.col("since") < p["end"]))
    holders = held.join(periods, "ico").select("ico", "organization_id", F.explode(touched).alias("period"))
    found = holders.groupBy("ico", "period").agg(F.sort_array(F.collect_set("organization_id")).alias("organization_ids"))
    day = lambda name, none: F.when(F.col(f"period.{name}") != none, F.date_from_unix_date(f"period.{name}"))
    return found.select("ico", day("day", ALWAYS).alias("valid_from"), day("end", FOREVER).alias("valid_to"), "organization_ids")
