"""Generated registries: the profile build gives the same rows for any partitioning."""

import os
import tempfile
from collections import Counter
from datetime import date, datetime, timezone

import pyarrow as pa
import pyarrow.parquet as pq
from hypothesis import HealthCheck, given, settings
from hypothesis import strategies as st

from firmograph.plans import jobs

DATES = st.one_of(st.none(), st.sampled_from([date(2019, 1, 1), date(2020, 1, 1), date(2021, 6, 1)]))
ENDS = st.one_of(st.none(), st.none(), st.sampled_from([date(2018, 1, 1), date(2030, 1, 1)]))
TEXT = st.one_of(st.none(), st.sampled_from(["", " ", "Alfa", "alfa", "Beta & Co", "Žltý kôň", "b", "a"]))
ORG = st.integers(min_value=1, max_value=8)
STAMP = datetime(2025, 1, 1, tzinfo=timezone.utc)

organizations = st.lists(st.tuples(
    st.one_of(st.none(), st.integers(0, 4)),
    st.one_of(st.none(), st.none(), st.just(date(2020, 1, 1))),
    st.one_of(st.none(), st.none(), st.just(datetime(2021, 1, 1))),
    st.one_of(st.none(), st.just(""), st.just("OR"))), min_size=6, max_size=6)
identifiers = st.lists(st.tuples(ORG, st.one_of(st.none(), st.sampled_from([5, 123, 12345678, 123456789, 123456780])),
                                 ENDS), max_size=14)
names = st.lists(st.tuples(ORG, TEXT, DATES, ENDS), max_size=14)
addresses = st.lists(st.tuples(ORG, st.one_of(st.none(), st.sampled_from(["", "Námestie 1"])),
                               TEXT, st.one_of(st.none(), st.sampled_from([0, 12])),
                               st.one_of(st.none(), st.sampled_from(["", "/7/", "3A"])),
                               TEXT, TEXT, TEXT, TEXT, DATES, ENDS), max_size=10)
activities = st.lists(st.tuples(st.one_of(ORG, st.just(1)), TEXT, DATES, ENDS), max_size=24)


def _write(folder, name, schema, rows):
    cols = list(zip(*rows)) if rows else [[] for _ in schema]
    table = pa.table({f.name: pa.array(list(c), type=f.type) for f, c in zip(schema, cols)})
    pq.write_table(table, os.path.join(folder, f"{name}.parquet"))


def build_registry(folder, orgs, ids, nms, adrs, acts):
    ts = pa.timestamp("us", tz="UTC")
    _write(folder, "organizations", [pa.field("id", pa.int64()), pa.field("main_activity_code_id", pa.int64()),
                                     pa.field("terminated_on", pa.date32()), pa.field("deleted_at", pa.timestamp("us")),
                                     pa.field("source_register", pa.string()), pa.field("updated_at", ts)],
           [(i + 1, *o, STAMP) for i, o in enumerate(orgs)])
    hist = [pa.field("effective_from", pa.date32()), pa.field("effective_to", pa.date32()), pa.field("updated_at", ts)]
    _write(folder, "organization_identifier_entries",
           [pa.field("organization_id", pa.int64()), pa.field("ipo", pa.int64())] + hist,
           [(o, ipo, None, end, STAMP) for o, ipo, end in ids])
    _write(folder, "organization_name_entries",
           [pa.field("organization_id", pa.int64()), pa.field("name", pa.string())] + hist,
           [(o, n, f, e, STAMP) for o, n, f, e in nms])
    _write(folder, "organization_address_entries",
           [pa.field("organization_id", pa.int64()), pa.field("formatted_address", pa.string()),
            pa.field("street", pa.string()), pa.field("reg_number", pa.int32()),
            pa.field("building_number", pa.string()), pa.field("postal_code", pa.string()),
            pa.field("municipality", pa.string()), pa.field("district", pa.string()),
            pa.field("country", pa.string())] + hist,
           [(*a, STAMP) for a in adrs])
    _write(folder, "organization_economic_activity_entries",
           [pa.field("organization_id", pa.int64()), pa.field("description", pa.string())] + hist,
           [(o, d, f, e, STAMP) for o, d, f, e in acts])
    _write(folder, "main_activity_codes", [pa.field("id", pa.int64()), pa.field("name", pa.string())],
           [(0, "Retail"), (1, "Building"), (2, "Logistics")])


@settings(max_examples=8, deadline=None, suppress_health_check=list(HealthCheck))
@given(organizations, identifiers, names, addresses, activities)
def test_profiles_do_not_depend_on_partitioning(spark, orgs, ids, nms, adrs, acts):
    folder = tempfile.mkdtemp(prefix="registry-")
    build_registry(folder, orgs, ids, nms, adrs, acts)
    found = []
    try:
        for partitions in (1, 7):
            spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
            found.append([Counter(map(tuple, getattr(jobs, name)(spark, folder).collect()))
                          for name in ("company_profiles", "profile_rejects", "activity_list", "latest_address")])
    finally:
        spark.conf.set("spark.sql.shuffle.partitions", "8")
    assert found[0] == found[1]
    active = {i + 1 for i, (_, ended, deleted, source) in enumerate(orgs) if ended is None and deleted is None and source}
    numbered = {o for o, ipo, end in ids if ipo is not None and end is None}
    named = {o for o, name, _, end in nms if name and end is None}
    assert bool(found[0][0]) <= bool(active & numbered & named)
