"""Streaming jobs equal their batch counterparts, resume after a stop, and apply rows once."""

import os
import tempfile
from datetime import timedelta

import pytest
from pyspark.sql import types as T

from firmograph.operators import merge
from firmograph.plans import jobs
from firmograph.sources.registry import ALL_TABLES, Registry, read_table, table_path
from firmograph.streaming import jobs as streaming
from firmograph.streaming.keyed_table import KeyedTable


def same_rows(a, b):
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


@pytest.mark.parametrize("stream_job,batch_job", [
    ("streaming_latest_names", "latest_name"),
    ("streaming_activity_lists", "activity_list"),
    ("streaming_company_profiles", "company_profiles"),
])
def test_stream_equals_batch(spark, odd, stream_job, batch_job):
    assert same_rows(getattr(streaming, stream_job)(spark, odd), getattr(jobs, batch_job)(spark, odd))


def test_cache_sync_stream_equals_upsert(spark, sf001):
    reg = Registry(spark, sf001)
    run_ts = jobs.default_run_ts(reg)
    got = streaming.streaming_cache_sync(spark, sf001, run_ts)
    staged = jobs.classified_published(reg).select("ico", "keywords")
    assert same_rows(got, merge.cache_upsert(reg.cache, staged, run_ts))


def _split_tables(spark, source, target, parts):
    """Copy the registry tables into folders of ``parts`` files each (rows reshuffled)."""
    for name in ALL_TABLES:
        df = read_table(spark, source, name)
        df.repartition(parts).write.parquet(table_path(target, name))


def test_resume_after_stop(spark, sf001):
    """A stopped stream resumes from its checkpoint and sees every row exactly once."""
    full = tempfile.mkdtemp(prefix="tables-")
    _split_tables(spark, sf001, full, 4)
    name_dir = table_path(full, "organization_name_entries")
    files = sorted(f for f in os.listdir(name_dir) if f.endswith(".parquet"))
    staged = tempfile.mkdtemp(prefix="tables-")
    for t in ALL_TABLES:
        if t != "organization_name_entries":
            os.symlink(table_path(full, t), table_path(staged, t))
    os.makedirs(table_path(staged, "organization_name_entries"))
    for f in files[:2]:
        os.link(os.path.join(name_dir, f), os.path.join(table_path(staged, "organization_name_entries"), f))
    root = tempfile.mkdtemp(prefix="stream-")
    first = streaming.streaming_latest_names(spark, staged, root).count()
    for f in files[2:]:
        os.link(os.path.join(name_dir, f), os.path.join(table_path(staged, "organization_name_entries"), f))
    resumed = streaming.streaming_latest_names(spark, staged, root)
    assert first > 0
    assert same_rows(resumed, jobs.latest_name(spark, full))
    activity = streaming.streaming_activity_lists(spark, staged, root + "-acts")
    again = streaming.streaming_activity_lists(spark, staged, root + "-acts")
    assert same_rows(activity, again) and same_rows(again, jobs.activity_list(spark, full))


def test_resuming_keeps_the_times_of_earlier_changes(spark, sf001):
    reg = Registry(spark, sf001)
    run_ts, root = jobs.default_run_ts(reg), tempfile.mkdtemp(prefix="stream-")
    first = streaming.streaming_cache_sync(spark, sf001, run_ts, root)
    again = streaming.streaming_cache_sync(spark, sf001, run_ts + timedelta(days=1), root)
    assert same_rows(first, again)


def test_change_log_keeps_the_newest_epoch(spark):
    """Also when an epoch is replayed after an attempt that wrote all or some of its rows."""
    schema = T.StructType([T.StructField("k", T.StringType()), T.StructField("v", T.LongType())])
    initial = spark.createDataFrame([("a", 0), ("z", 0), (None, 0)], schema)
    table = KeyedTable(spark, f"{tempfile.mkdtemp(prefix='log-')}/table", schema, ["k"], initial)
    assert {r.k: r.v for r in table.current().collect()} == {"a": 0, "z": 0, None: 0}
    sink, second = table.append(), spark.createDataFrame([("a", 2), (None, 2)], schema)
    sink(spark.createDataFrame([("a", 9), ("b", 1)], schema), 0)
    sink(second.limit(1), 1)
    sink(second, 1)
    sink(second, 1)
    assert {r.k: r.v for r in table.current().collect()} == {"a": 2, "b": 1, "z": 0, None: 2}
    assert table.current().count() == 4
