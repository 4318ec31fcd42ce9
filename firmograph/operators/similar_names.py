"""Company names that differ by one character."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.functions.text import normalize_text


def similar_names(companies: DataFrame) -> DataFrame:
    """Pairs of different normalised names, one edit apart, with the numbers of all companies that have them.

    A name without its i-th character equals another name without its i-th one just where they
    differ in it alone, and it equals a whole name just where that lacks it alone. Joins on
    hashes of these shortened names thus bring together hardly any pair that isn't wanted, however
    many names begin or end alike. All are merge joins: broadcast names and hashes would pass through
    the driver, and take far more memory there than their compressed size suggests.
    """
    names = companies.select(normalize_text("business_name").alias("name"), "ico").where("name <> ''")
    names = names.groupBy("name").agg(F.sort_array(F.collect_list("ico")).alias("icos")).withColumn("id", F.xxhash64("name"))

    size = F.length("name")
    without = lambda i: F.concat(F.substring("name", F.lit(1), i - 1), F.substring(F.col("name"), i + 1, size))
    shortened = F.transform(F.sequence(F.lit(1), size), lambda i: F.struct(i.alias("place"), F.xxhash64(without(i)).alias("rest")))
    shorter = names.select("id", F.explode(shortened).alias("s")).select("id", "s.place", "s.rest")
    replaced = shorter.hint("merge").alias("a").join(shorter.alias("b"), ["place", "rest"]).where("a.id < b.id").select(F.col("a.id").alias("a"), F.col("b.id").alias("b"))
    inserted = shorter.select(F.col("id").alias("a"), F.col("rest").alias("b")).hint("merge").join(names.select(F.col("id").alias("b")), "b", "left_semi").select("a", "b")
    pairs = replaced.unionByName(inserted).distinct()

    side = lambda s: names.select(F.col("id").alias(s), F.struct("name", "icos").alias(f"name_{s}"))
    found = pairs.join(side("a").hint("merge"), "a").join(side("b").hint("merge"), "b").where(F.levenshtein("name_a.name", "name_b.name", 1) == 1)
    first, last = F.least("name_a", "name_b"), F.greatest("name_a", "name_b")
    return found.select(first["name"].alias("name_a"), last["name"].alias("name_b"), first["icos"].alias("icos_a"), last["icos"].alias("icos_b"))
