"""Plan shapes that matter at scale, checked on the physical plan with broadcasts off."""

import re

import pytest
from firmograph.operators.similar_names import similar_names
from firmograph.plans import refresh as RF
from firmograph.sources.registry import Registry


def _nodes(plan):
    stack = [plan]
    while stack:
        node = stack.pop()
        yield node
        children = node.children()
        for i in range(children.size()):
            stack.append(children.apply(i))


def _attrs(seq):
    out, it = [], seq.iterator()
    while it.hasNext():
        out.append(it.next())
    return out


@pytest.fixture()
def no_broadcast(spark):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    spark.conf.set("spark.sql.adaptive.enabled", "false")
    yield spark
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "10485760")
    spark.conf.set("spark.sql.adaptive.enabled", "true")


def test_stored_profiles_never_shuffle_wide_rows_by_number(no_broadcast, sf01):
    df = RF.stored_profiles(Registry(no_broadcast, sf01))
    plan = df._jdf.queryExecution().executedPlan()
    by_number = [n for n in _nodes(plan)
                 if n.nodeName() == "Exchange" and "hashpartitioning(ico" in n.outputPartitioning().toString()]
    assert by_number, "the winners are chosen by company number"
    for exchange in by_number:
        text = [(a.name(), a.dataType().simpleString()) for a in _attrs(exchange.output())
                if a.name() != "ico" and "string" in a.dataType().simpleString()]
        assert not text, text


def test_scans_read_only_needed_columns(no_broadcast, sf01):
    df = RF.stored_profiles(Registry(no_broadcast, sf01))
    plan = df._jdf.queryExecution().executedPlan()
    scans = {n.toString() for n in _nodes(plan) if n.nodeName().startswith("Scan parquet")}
    activity = [s for s in scans if "organization_economic_activity_entries" in s]
    assert activity and all("updated_at" not in s.split("ReadSchema")[-1] for s in activity)
    assert all("PushedFilters: [IsNull(effective_to)" in s for s in activity)


def _joins(df):
    """Names of the joins in a plan, as it was run if it has been."""
    plan = df._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    return re.findall(r"^[ +:|-]*(?:\*\(\d+\) )?(\w*Join)\b", plan, re.M)


def test_similar_names_never_pass_through_the_driver(spark):
    names = spark.createDataFrame([("1", "Alfa"), ("2", "Alfb"), ("3", "Alf"), ("4", "Omega")], "ico string, business_name string")
    found = similar_names(names)
    assert {(r.name_a, r.name_b) for r in found.collect()} == {("alf", "alfa"), ("alf", "alfb"), ("alfa", "alfb")}
    assert set(_joins(found)) == {"SortMergeJoin"}
