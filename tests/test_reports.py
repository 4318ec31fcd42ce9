"""Reports without a SQL statement, checked against plain-Python computations."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from firmograph.plans import jobs
from firmograph.sources.registry import Registry
from firmograph.functions.text import normalize_text


@pytest.fixture(scope="module")
def classified(spark, sf01):
    rows = jobs.classified_published(Registry(spark, sf01)).collect()
    return {r.ico: r for r in rows}


def as_counter(df, *cols):
    return Counter(tuple(r[c] if not isinstance(r[c], list) else tuple(r[c]) for c in cols)
                   for r in df.collect())


def test_segment_counts(spark, sf01, classified):
    expected = Counter()
    for r in classified.values():
        for i, k in enumerate(r.keywords):
            expected[(k, "all")] += 1
            if i == 0:
                expected[(k, "first")] += 1
    got = {r.keyword: r for r in jobs.segment_counts(spark, sf01).collect()}
    assert set(got) == {k for k, _ in expected}
    for k, r in got.items():
        assert r.n_companies == expected[(k, "all")] and r.n_first == expected[(k, "first")]


def test_cooccurrence_and_index(spark, sf01, classified):
    pairs = Counter()
    index = Counter()
    for r in classified.values():
        kws = sorted(set(r.keywords))
        for i, a in enumerate(kws):
            for b in kws[i + 1:]:
                pairs[(a, b)] += 1
        for pos, k in enumerate(r.keywords, 1):
            index[(k, r.ico, pos)] += 1
    got = {(r.keyword_a, r.keyword_b): r.n_companies for r in jobs.rule_cooccurrence(spark, sf01).collect()}
    assert got == dict(pairs)
    assert as_counter(jobs.companies_by_keyword(spark, sf01), "keyword", "ico", "position") == index


def test_sector_matrix_and_unmatched(spark, sf01, classified):
    expected = Counter((r.sector, k) for r in classified.values() for k in r.keywords)
    got = {(r.sector, r.keyword): r.n_companies for r in jobs.sector_segment_matrix(spark, sf01).collect()}
    assert got == dict(expected)
    unmatched = {r.ico for r in jobs.unmatched_companies(spark, sf01).collect()}
    assert unmatched == {i for i, r in classified.items() if not r.keywords}


def test_term_usage_counts_every_term(spark, sf01, classified):
    rules = jobs._rules(Registry(spark, sf01))
    got = {(r.rule_idx, r.term): r.n_companies for r in jobs.term_usage(spark, sf01).collect()}
    expected = {(rule.rule_idx, t): sum(1 for r in classified.values() if t in r.haystack)
                for rule in rules for t in rule.terms}
    assert got == expected


def test_contact_coverage(spark, sf01):
    cache = Registry(spark, sf01).cache.collect()
    expected = defaultdict(lambda: [0, 0, 0])
    for r in cache:
        for k in set(r.keywords):
            e = expected[k]
            e[0] += 1
            e[1] += bool(r.email and r.email.strip())
            e[2] += bool(r.phone and r.phone.strip())
    got = {r.keyword: [r.n_companies, r.n_email, r.n_phone] for r in jobs.contact_coverage(spark, sf01).collect()}
    assert got == dict(expected)


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_name_duplicates(spark, request, folder):
    tables = request.getfixturevalue(folder)
    groups = defaultdict(list)
    for r in Registry(spark, tables).published.select("ico", normalize_text("business_name").alias("n")).collect():
        if r.n:
            groups[r.n].append(r.ico)
    expected = {n: sorted(v) for n, v in groups.items() if len(v) >= 2}
    got = {r.normalized_name: r.icos for r in jobs.name_duplicates(spark, tables).collect()}
    assert got == expected


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_identifier_clusters_match_union_find(spark, request, folder):
    tables = request.getfixturevalue(folder)
    edges = {(r.organization_id, r.ico) for r in jobs.current_identifiers(spark, tables).collect()}
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x
    for org, ico in edges:
        parent[find(("o", org))] = find(("i", ico))
    members = defaultdict(list)
    for org, _ in edges:
        members[find(("o", org))].append(org)
    expected = {}
    for orgs in members.values():
        orgs = sorted(set(orgs))
        for o in orgs:
            expected[o] = (orgs[0], len(orgs))
    got = {r.organization_id: (r.cluster_id, r.cluster_size)
           for r in jobs.identifier_clusters(spark, tables).collect()}
    assert got == expected


def test_sketches_within_bounds(spark, sf01):
    exact = {r.municipality: r.n_organizations for r in jobs.municipality_counts(spark, sf01).collect()}
    est = {r.municipality: r.est_organizations for r in jobs.approx_municipality_counts(spark, sf01).collect()}
    assert set(est) == set(exact)
    good = sum(1 for k in exact if abs(est[k] - exact[k]) <= 0.05 * exact[k])
    assert good >= 0.95 * len(exact)
    acts = Registry(spark, sf01).activities.filter(
        F.col("effective_to").isNull() & F.col("description").isNotNull()).collect()
    counts = Counter(r.description for r in acts)
    total = sum(counts.values())
    hh = {r.description: r.est_rows for r in jobs.approx_activity_heavy_hitters(spark, sf01).collect()}
    assert {d for d, n in counts.items() if n >= 0.01 * total} <= set(hh)
    assert all(counts[d] >= 0.005 * total and abs(hh[d] - counts[d]) <= 0.005 * total for d in hh)
    per_org = sorted(Counter(r.organization_id for r in Registry(spark, sf01).activities
                             .filter(F.col("effective_to").isNull()).collect()).values())
    for r in jobs.approx_activity_quantiles(spark, sf01).collect():
        ranks = [i for i, v in enumerate(per_org) if v == r.value]
        assert ranks and min(abs(i - r.q * len(per_org)) for i in ranks) <= 0.01 * len(per_org) + 1


def test_dictionary_agreement(spark, sf01):
    reg = Registry(spark, sf01)
    sk = {r.ico: r.keywords for r in jobs.classified_published(reg, "sk").collect()}
    en = {r.ico: r.keywords for r in jobs.classified_published(reg, "en").collect()}
    for r in jobs.dictionary_agreement(spark, sf01).collect():
        assert r.keywords_sk == sk[r.ico] and r.keywords_en == en[r.ico]
        assert r.same == (sk[r.ico] == en[r.ico])
        assert r.shared == len(set(sk[r.ico]) & set(en[r.ico]))


def test_clusters_on_long_chain_star_and_singletons(spark):
    """A chain of 120 organisations linked pairwise, a 40-organisation star, two singletons."""
    from firmograph.operators import graph
    rows = [(i, f"n{i}") for i in range(1, 121)] + [(i + 1, f"n{i}") for i in range(1, 120)]
    rows += [(1000 + i, "hub") for i in range(40)] + [(5000, "x"), (5001, "y"), (5001, "y")]
    edges = spark.createDataFrame(rows, "organization_id long, ico string")
    out = {r.organization_id: (r.cluster_id, r.cluster_size)
           for r in graph.identifier_clusters(edges).collect()}
    assert all(out[i] == (1, 120) for i in range(1, 121))
    assert all(out[1000 + i] == (1000, 40) for i in range(40))
    assert out[5000] == (5000, 1) and out[5001] == (5001, 1) and len(out) == 162


@pytest.mark.parametrize("job", ["company_segments", "segment_counts", "term_usage"])
def test_results_do_not_depend_on_partitioning(spark, sf01, job):
    def run(partitions):
        spark.conf.set("spark.sql.shuffle.partitions", str(partitions))
        try:
            return getattr(jobs, job)(spark, sf01).collect()
        finally:
            spark.conf.set("spark.sql.shuffle.partitions", "8")
    one, many = run(1), run(13)
    key = lambda r: tuple(str(v) for v in r)
    assert sorted(one, key=key) == sorted(many, key=key)


def test_components_of_a_long_chain(spark):
    """Ids that fall along the chain settle in a few rounds too, and a hub is one component."""
    from firmograph.operators.graph import connected_components
    chain = [1, *range(1000, 1, -1)]
    edges = [*zip(chain, chain[1:]), *((2000, n) for n in range(2001, 2100)), (3000, 3000), (3001, None)]
    got = {r.node: r.component for r in connected_components(spark.createDataFrame(edges, "a long, b long")).collect()}
    assert got == {n: 1 for n in chain} | {n: 2000 for n in range(2000, 2100)}
