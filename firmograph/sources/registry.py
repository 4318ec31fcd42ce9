"""Declared schemas of the registry, dictionary and snapshot tables, and their readers.

Every table is one Parquet dataset named ``<table>.parquet`` below a tables folder. The
readers check the file schema against the declared one (missing column or other type
fails the job) and select only the declared columns, so later projections prune the
scan and filters reach the Parquet reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.sources.files import HadoopFiles

_S, _L, _I, _D = T.StringType(), T.LongType(), T.IntegerType(), T.DateType()
_TS, _NTZ, _DBL, _B = T.TimestampType(), T.TimestampNTZType(), T.DoubleType(), T.BooleanType()


def _schema(*fields) -> T.StructType:
    return T.StructType([T.StructField(name, dtype, True) for name, dtype in fields])


ORGANIZATIONS = _schema(
    ("id", _L), ("main_activity_code_id", _L), ("terminated_on", _D),
    ("deleted_at", _NTZ), ("source_register", _S), ("updated_at", _TS))

IDENTIFIER_ENTRIES = _schema(
    ("organization_id", _L), ("ipo", _L), ("effective_from", _D), ("effective_to", _D),
    ("updated_at", _TS))

NAME_ENTRIES = _schema(
    ("organization_id", _L), ("name", _S), ("effective_from", _D), ("effective_to", _D),
    ("updated_at", _TS))

ADDRESS_ENTRIES = _schema(
    ("organization_id", _L), ("formatted_address", _S), ("street", _S), ("reg_number", _I),
    ("building_number", _S), ("postal_code", _S), ("municipality", _S), ("district", _S),
    ("country", _S), ("effective_from", _D), ("effective_to", _D), ("updated_at", _TS))

ACTIVITY_ENTRIES = _schema(
    ("organization_id", _L), ("description", _S), ("effective_from", _D), ("effective_to", _D),
    ("updated_at", _TS))

MAIN_ACTIVITY_CODES = _schema(("id", _L), ("name", _S))

RULE_DICTIONARIES = _schema(("code", _S), ("body", _S))

COMPANY_CACHE = _schema(
    ("ico", _S), ("email", _S), ("phone", _S), ("keywords", T.ArrayType(_S, True)),
    ("created_at", _TS), ("updated_at", _TS))

PUBLISHED_COMPANIES = _schema(
    ("ico", _S), ("row_type", _S), ("business_name", _S), ("business_activity", _S),
    ("sector", _S), ("address", _S), ("latitude", _DBL), ("longitude", _DBL),
    ("updated_at", _TS))

SNAPSHOT_META = _schema(
    ("table_name", _S), ("row_type", _S), ("is_active", _B), ("batch_id", _S),
    ("loaded_at", _TS), ("row_count", _L), ("updated_at", _TS))

SNAPSHOT_VERSIONS = _schema(
    ("version", _L), ("table_name", _S), ("batch_id", _S), ("loaded_at", _TS),
    ("row_count", _L), ("stored_count", _L))

CONTACT_EDITS = _schema(
    ("edit_id", _L), ("ico", _S), ("field", _S), ("value", _S), ("edited_at", _TS))

# The six tables the profile build reads, in the order they are reported.
REGISTRY_TABLES = {
    "organizations": ORGANIZATIONS,
    "organization_identifier_entries": IDENTIFIER_ENTRIES,
    "organization_name_entries": NAME_ENTRIES,
    "organization_address_entries": ADDRESS_ENTRIES,
    "organization_economic_activity_entries": ACTIVITY_ENTRIES,
    "main_activity_codes": MAIN_ACTIVITY_CODES,
}

# The four type-2 history tables (one row per version, a null effective_to is open).
HISTORY_TABLES = (
    "organization_identifier_entries",
    "organization_name_entries",
    "organization_address_entries",
    "organization_economic_activity_entries",
)

ALL_TABLES = dict(REGISTRY_TABLES, rule_dictionaries=RULE_DICTIONARIES,
                  company_cache=COMPANY_CACHE, published_companies=PUBLISHED_COMPANIES,
                  snapshot_meta=SNAPSHOT_META, contact_edits=CONTACT_EDITS,
                  snapshot_versions=SNAPSHOT_VERSIONS, previous_companies=PUBLISHED_COMPANIES,
                  previous_cache=COMPANY_CACHE)


class SchemaMismatch(ValueError):
    """A table lacks a declared column or stores it with another type."""


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def conform(df: DataFrame, schema: T.StructType, name: str = "table") -> DataFrame:
    """Keep exactly the declared columns; a missing one or another type fails."""
    actual = {f.name: f.dataType for f in df.schema.fields}
    cols = []
    for field in schema.fields:
        if field.name not in actual:
            raise SchemaMismatch(f"{name}: missing column {field.name}")
        got = actual[field.name]
        if got != field.dataType:
            raise SchemaMismatch(f"{name}: column {field.name} is {got.simpleString()}, "
                                 f"declared {field.dataType.simpleString()}")
        cols.append(F.col(field.name))
    return df.select(*cols)


def read_table(spark: SparkSession, tables_dir: str, name: str, every_file: bool = False) -> DataFrame:
    """Read one table by name; fails unless it is stored with its declared columns and types.

    The check reads the schema of one file. With ``every_file`` it reads those of all files, and
    one that lacks a column or has another type fails.
    """
    reader, path = spark.read.option("mergeSchema", every_file), table_path(tables_dir, name)
    if every_file:
        for file, columns in HadoopFiles(spark, path).parquet_columns(path).items():
            missing = [f.name for f in ALL_TABLES[name].fields if f.name not in columns]
            if missing:
                raise SchemaMismatch(f"{name}: {file} lacks {', '.join(missing)}")
    return conform(reader.parquet(table_path(tables_dir, name)), ALL_TABLES[name], name)


class Registry:
    """Lazy accessors for the tables of one tables folder."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.tables_dir = tables_dir
        self._cache: dict[str, DataFrame] = {}

    def table(self, name: str) -> DataFrame:
        if name not in self._cache:
            self._cache[name] = read_table(self.spark, self.tables_dir, name)
        return self._cache[name]

    @property
    def organizations(self) -> DataFrame:
        return self.table("organizations")

    @property
    def identifiers(self) -> DataFrame:
        return self.table("organization_identifier_entries")

    @property
    def names(self) -> DataFrame:
        return self.table("organization_name_entries")

    @property
    def addresses(self) -> DataFrame:
        return self.table("organization_address_entries")

    @property
    def activities(self) -> DataFrame:
        return self.table("organization_economic_activity_entries")

    @property
    def codes(self) -> DataFrame:
        return self.table("main_activity_codes")

    @property
    def dictionaries(self) -> DataFrame:
        return self.table("rule_dictionaries")

    @property
    def cache(self) -> DataFrame:
        return self.table("company_cache")

    @property
    def published(self) -> DataFrame:
        return self.table("published_companies")

    @property
    def contact_edits(self) -> DataFrame:
        return self.table("contact_edits")

    @property
    def snapshot_meta(self) -> DataFrame:
        return self.table("snapshot_meta")


def registry_scan(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Row counts of the six registry tables, read with their declared schemas.

    The union of six global counts is one small job; every count is a map-side partial
    aggregate, so no table rows move.
    """
    parts = [read_table(spark, tables_dir, name, every_file=True).groupBy().count()
             .select(F.lit(name).alias("table_name"), F.col("count").alias("row_count"))
             for name in REGISTRY_TABLES]
    out = parts[0]
    for part in parts[1:]:
        out = out.unionByName(part)
    return out
