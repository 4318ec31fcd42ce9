"""Compares a new load with the live state, so that a broken import can't wipe companies."""

from __future__ import annotations

from decimal import Decimal

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

ATTRIBUTES = {"with_activity": "business_activity", "with_sector": "sector", "with_address": "address"}
MEASURES = ("companies", *ATTRIBUTES, "with_contact")
MAX_LOSS = 10


class LoadLossError(RuntimeError):
    """A new load has lost more companies, or more of their data, than a refresh may lose."""


def load_check(profiles: DataFrame, live: DataFrame, cache: DataFrame, max_loss: float = MAX_LOSS) -> DataFrame:
    """Five measures, each counted in companies of the live state and of the new load.

    A measure fails if its count fell by more than ``max_loss`` percent. A company of several
    profiles has an attribute if one of them has it. Contacts count where the cache has an email
    address or a phone number; the new load keeps those of the companies that it still holds.
    """
    def marks(rows: DataFrame, side: str) -> DataFrame:
        has = [F.col(column).isNotNull().alias(f"{side}_{measure}") for measure, column in ATTRIBUTES.items()]
        return rows.select("ico", F.lit(True).alias(f"{side}_companies"), *has)

    contacts = cache.select("ico", F.coalesce("email", "phone").isNotNull().alias("live_with_contact"))
    rows = marks(profiles, "new").unionByName(marks(live, "live"), True).unionByName(contacts, True)
    companies = rows.groupBy("ico").agg(*[F.bool_or(c).alias(c) for c in rows.columns if c != "ico"])
    companies = companies.withColumn("new_with_contact", F.col("live_with_contact") & F.col("new_companies"))
    counts = companies.agg(*[F.count_if(c).alias(c) for c in companies.columns if c != "ico"])
    measures = [F.struct(F.lit(m).alias("measure"), F.col(f"live_{m}").alias("live_count"), F.col(f"new_{m}").alias("new_count")) for m in MEASURES]
    lost = (F.col("live_count") - F.col("new_count")) * 100
    return counts.select(F.inline(F.array(*measures))).withColumn("passed", lost <= F.col("live_count") * F.lit(Decimal(str(max_loss))))


def require_small_losses(checked: DataFrame) -> None:
    """Fails with the counts of every measure that didn't pass."""
    failed = [f"{r.measure} {r.live_count} -> {r.new_count}" for r in checked.where("not passed").collect()]
    if failed:
        raise LoadLossError(f"the new load has lost too much: {', '.join(failed)}")
