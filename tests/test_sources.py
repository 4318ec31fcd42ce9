"""Table readers: declared schemas are enforced by the registry scan."""

import os
import shutil
import tempfile

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from firmograph.plans import jobs
from firmograph.sources.registry import REGISTRY_TABLES, SchemaMismatch, table_path


def _copy_registry(source):
    folder = tempfile.mkdtemp(prefix="tables-")
    for name in REGISTRY_TABLES:
        shutil.copy(table_path(source, name), table_path(folder, name))
    return folder


def test_scan_counts_every_row(spark, sf001):
    got = {r.table_name: r.row_count for r in jobs.registry_scan(spark, sf001).collect()}
    expected = {n: pq.ParquetFile(table_path(sf001, n)).metadata.num_rows for n in REGISTRY_TABLES}
    assert got == expected


def test_scan_fails_on_missing_column(spark, sf001):
    folder = _copy_registry(sf001)
    path = table_path(folder, "organization_name_entries")
    table = pq.read_table(path).drop(["effective_from"])
    os.remove(path)
    pq.write_table(table, path)
    with pytest.raises(SchemaMismatch):
        jobs.registry_scan(spark, folder).collect()


def test_scan_fails_on_other_type(spark, sf001):
    folder = _copy_registry(sf001)
    path = table_path(folder, "main_activity_codes")
    table = pq.read_table(path)
    lengths = pa.array([len(x) for x in table.column("name").to_pylist()], type=pa.int64())
    table = table.set_column(1, "name", lengths)
    os.remove(path)
    pq.write_table(table, path)
    with pytest.raises(SchemaMismatch):
        jobs.registry_scan(spark, folder).collect()


def test_scan_fails_if_one_of_several_files_lacks_a_column(spark, sf001):
    folder = _copy_registry(sf001)
    path = table_path(folder, "organizations")
    table = pq.read_table(path)
    os.remove(path)
    os.mkdir(path)
    pq.write_table(table.slice(0, 50), os.path.join(path, "a.parquet"))
    pq.write_table(table.slice(50), os.path.join(path, "b.parquet"))
    assert {r.table_name: r.row_count for r in jobs.registry_scan(spark, folder).collect()}["organizations"] == len(table)
    pq.write_table(table.slice(50).drop(["terminated_on"]), os.path.join(path, "b.parquet"))
    with pytest.raises(SchemaMismatch):
        jobs.registry_scan(spark, folder).collect()
