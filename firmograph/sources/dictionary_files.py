"""Rule dictionaries kept as JSON files instead of rows of the dictionary table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_dictionary_files(spark: SparkSession, paths: dict[str, str]) -> DataFrame:
    """A ``(code, body)`` table from JSON files, one file per language code.

    Each file is read whole, without the mark that some editors put at its start; a missing file
    fails the read. The result can be passed wherever the dictionary table is expected
    (``compile_rules``, ``load_rules``).
    """
    parts = [spark.read.text(path, wholetext=True)
             .select(F.lit(code.strip().lower()).alias("code"), F.regexp_replace("value", "^\ufeff", "").alias("body"))
             for code, path in paths.items()]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
