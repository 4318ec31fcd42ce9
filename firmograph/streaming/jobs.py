"""Structured Streaming versions of the profile build and the cache sync.

Registry tables arrive as file streams (new Parquet files in a folder, any order).
Each stream is reduced by a streaming aggregation whose result does not depend on
arrival order or batch boundaries (minimum of an ordering struct, counts), and every
micro-batch appends its changed keys to a keyed change log (``KeyedTable``). Profiles
are then assembled by the same batch joins as the batch build, over these reduced
tables; the cache sync applies the newest keywords per company number to the cache.

Every job takes a ``root`` folder for its state (checkpoints and keyed tables). Called
again with the same root it resumes from the saved offsets and processes only new
files; without one it uses a fresh folder below the shared checkpoint folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.functions.text import format_address, pad_identifier, search_text
from firmograph.operators.classify import DEFAULT_LIMIT, Matcher
from firmograph.operators.history import count_activities, join_counted_activities, newest_version
from firmograph.operators.merge import cache_upsert
from firmograph.operators.profiles import (PROFILE_COLUMNS, assemble_profiles,
                                           organization_is_active, required_fields)
from firmograph.plans.rulebook import compiled_rules
from firmograph.session import fresh_dir
from firmograph.sources.registry import ALL_TABLES, Registry, table_path
from firmograph.streaming.keyed_table import KeyedTable, await_all, start_drain

LATEST_NAME = T.StructType([T.StructField("organization_id", T.LongType()),
                            T.StructField("business_name", T.StringType()),
                            T.StructField("effective_from", T.DateType())])
LATEST_ADDRESS = T.StructType([T.StructField("organization_id", T.LongType()),
                               T.StructField("address", T.StringType()),
                               T.StructField("effective_from", T.DateType())])
ACTIVITY_COUNTS = T.StructType([T.StructField("organization_id", T.LongType()),
                                T.StructField("description", T.StringType()),
                                T.StructField("n", T.LongType())])
IDENTIFIER_COUNTS = T.StructType([T.StructField("organization_id", T.LongType()),
                                  T.StructField("ico", T.StringType()),
                                  T.StructField("n", T.LongType())])
STAGED_KEYWORDS = T.StructType([T.StructField("ico", T.StringType()),
                                T.StructField("keywords", T.ArrayType(T.StringType())),
                                T.StructField("applied_at", T.TimestampType())])
ORGANIZATION_STATE = T.StructType([T.StructField("id", T.LongType()),
                                   T.StructField("main_activity_code_id", T.LongType()),
                                   T.StructField("active", T.BooleanType())])


def _is_dir(spark: SparkSession, path: str) -> bool:
    p = spark._jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(spark._jsc.hadoopConfiguration())
    return fs.exists(p) and fs.getFileStatus(p).isDirectory()


def stream_table(spark: SparkSession, tables_dir: str, name: str,
                 files_per_batch: int | None = None) -> DataFrame:
    """A table as a file stream: every new Parquet file is new input.

    A table stored as a folder is streamed from that folder; a table stored as one
    file is streamed from the tables folder, filtered to that file name. A micro-batch
    takes all new files unless ``files_per_batch`` limits it.
    """
    path = table_path(tables_dir, name)
    reader = spark.readStream.schema(ALL_TABLES[name])
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    if _is_dir(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", os.path.basename(path)).parquet(os.path.dirname(path))


def _root(spark: SparkSession, root: str | None, purpose: str) -> str:
    return root.rstrip("/") if root else fresh_dir(spark, purpose)


class _Pending:
    """A keyed table whose drain has been started but not yet awaited."""

    def __init__(self, table: KeyedTable, query):
        self.table = table
        self.query = query


def _start(spark: SparkSession, stream: DataFrame, root: str, name: str,
           schema: T.StructType, keys: list[str], mode: str = "update",
           initial: DataFrame | None = None) -> _Pending:
    table = KeyedTable(spark, f"{root}/{name}", schema, keys, initial)
    return _Pending(table, start_drain(stream, f"{root}/{name}-checkpoint", table.append(), mode))


def _finish(*pending: _Pending) -> list[KeyedTable]:
    """Await the drains together."""
    await_all([p.query for p in pending])
    return [p.table for p in pending]


def _maintain(spark: SparkSession, stream: DataFrame, root: str, name: str,
              schema: T.StructType, keys: list[str], mode: str = "update",
              initial: DataFrame | None = None) -> KeyedTable:
    return _finish(_start(spark, stream, root, name, schema, keys, mode, initial))[0]


def latest_names_table(spark, tables_dir, root) -> _Pending:
    """Keyed table of each organisation's newest current name, kept up to date from the name stream."""
    names = stream_table(spark, tables_dir, "organization_name_entries")
    cur = names.filter(F.col("effective_to").isNull()).select("organization_id", "name", "effective_from")
    best = newest_version(cur, "organization_id", "name").withColumnRenamed("name", "business_name")
    return _start(spark, best, root, "latest_names", LATEST_NAME, ["organization_id"])


def latest_addresses_table(spark, tables_dir, root) -> _Pending:
    """Keyed table of each organisation's newest current formatted address."""
    addrs = stream_table(spark, tables_dir, "organization_address_entries")
    cur = addrs.filter(F.col("effective_to").isNull()).select(
        "organization_id", format_address().alias("address"), "effective_from")
    best = newest_version(cur, "organization_id", "address")
    return _start(spark, best, root, "latest_addresses", LATEST_ADDRESS, ["organization_id"])


def activity_counts_table(spark, tables_dir, root) -> _Pending:
    """Keyed table of current activity rows counted per (organisation, description)."""
    acts = stream_table(spark, tables_dir, "organization_economic_activity_entries")
    return _start(spark, count_activities(acts), root, "activity_counts", ACTIVITY_COUNTS,
                  ["organization_id", "description"])


def identifier_counts_table(spark, tables_dir, root) -> _Pending:
    """Keyed table of current company numbers counted per (organisation, number)."""
    ids = stream_table(spark, tables_dir, "organization_identifier_entries")
    cur = ids.filter(F.col("effective_to").isNull() & F.col("ipo").isNotNull()) \
        .select("organization_id", pad_identifier("ipo").alias("ico"))
    counted = cur.groupBy("organization_id", "ico").agg(F.count(F.lit(1)).alias("n"))
    return _start(spark, counted, root, "identifier_counts", IDENTIFIER_COUNTS,
                  ["organization_id", "ico"])


def organizations_table(spark, tables_dir, root) -> _Pending:
    """Keyed table of organisations with their sector code and whether they are active."""
    orgs = stream_table(spark, tables_dir, "organizations")
    state = orgs.select("id", "main_activity_code_id", organization_is_active(orgs).alias("active"))
    return _start(spark, state, root, "organizations", ORGANIZATION_STATE, ["id"], "append")


def streaming_latest_names(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each organisation's newest current name, maintained over a stream of name rows."""
    root = _root(spark, root, "stream-latest-names")
    return _finish(latest_names_table(spark, tables_dir, root))[0].current()


def streaming_activity_lists(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Each organisation's joined activity list, maintained over a stream of activity rows."""
    root = _root(spark, root, "stream-activity-lists")
    return join_counted_activities(_finish(activity_counts_table(spark, tables_dir, root))[0].current())


def streaming_company_profiles(spark: SparkSession, tables_dir: str, root: str | None = None) -> DataFrame:
    """Company profiles over the five registry tables read as streams."""
    root = _root(spark, root, "stream-company-profiles")
    tables = _finish(organizations_table(spark, tables_dir, root),
                     identifier_counts_table(spark, tables_dir, root),
                     latest_names_table(spark, tables_dir, root),
                     latest_addresses_table(spark, tables_dir, root),
                     activity_counts_table(spark, tables_dir, root))
    orgs, ids, names, addrs, counts = (t.current() for t in tables)
    acts = join_counted_activities(counts)
    active = orgs.filter(F.col("active")).select("id", "main_activity_code_id")
    id_rows = ids.select("organization_id", "ico",
                         F.explode(F.array_repeat(F.lit(1), F.col("n").cast("int"))).alias("_copy")) \
        .drop("_copy")
    codes = Registry(spark, tables_dir).codes
    rows = assemble_profiles(active, id_rows, names, addrs, acts, codes)
    return required_fields(rows).select(*PROFILE_COLUMNS)


def streaming_cache_sync(spark: SparkSession, tables_dir: str, run_ts=None,
                         root: str | None = None, code: str = "sk",
                         limit: int = DEFAULT_LIMIT) -> DataFrame:
    """The company cache with keywords of published companies applied as they stream in.

    Cached numbers that are never published stay unchanged (no pruning while streaming).
    ``run_ts`` stamps what arrives in this run; earlier changes keep the time they were made.
    """
    from firmograph.plans.jobs import default_run_ts
    reg = Registry(spark, tables_dir)
    run_ts = run_ts or default_run_ts(reg)
    root = _root(spark, root, "stream-cache-sync")
    matcher = Matcher(compiled_rules(reg, code))
    pub = stream_table(spark, tables_dir, "published_companies")
    staged = pub.select("ico", matcher.top_keywords(
        search_text("business_name", "business_activity", "sector"), limit).alias("keywords"),
        F.lit(run_ts).cast("timestamp").alias("applied_at"))
    keywords = _maintain(spark, staged, root, "keywords", STAGED_KEYWORDS, ["ico"], "append")
    first = keywords.changes().groupBy("ico").agg(F.min("applied_at").alias("first_applied_at"))
    return cache_upsert(reg.cache, keywords.current().join(first, "ico"), F.col("applied_at"), F.col("first_applied_at"))
