"""Client matches, term suggestions, similar names and overlapping claims against brute force.

Small rows are made up for the tests.
"""

import math
import random
from collections import Counter, defaultdict
from datetime import date, timedelta

import pyarrow as pa
import pytest

from firmograph.operators import claims, suggest
from firmograph.operators.rules import Rule
from firmograph.operators.similar_names import similar_names
from firmograph.plans import jobs
from firmograph.sources.registry import Registry

rng = random.Random(11)


def best_matches(clients, companies, k):
    out = {}
    for client, wanted in clients:
        wanted = set(wanted or []) - {None}
        scored = [(-len(wanted & set(s)) / len(wanted | set(s)), ico, len(wanted & set(s))) for ico, s in companies if ico != client and wanted & set(s)]
        out |= {(client, rank): (ico, shared, -score) for rank, (score, ico, shared) in enumerate(sorted(scored)[:k], 1)}
    return out


@pytest.mark.parametrize("folder", ["sf001", "odd"])
def test_client_matches_over_tables(spark, request, folder):
    tables = request.getfixturevalue(folder)
    reg = Registry(spark, tables)
    companies = [(r.ico, r.keywords) for r in jobs.top_keywords(spark, tables).collect()]
    clients = [(r.ico, r.keywords) for r in reg.cache.collect()]
    found = {(r.client_ico, r["rank"]): (r.ico, r.n_shared, r.score) for r in jobs.client_matches(spark, tables).collect()}
    assert found == best_matches(clients, companies, 10)


def test_client_matches_with_a_very_common_segment(spark):
    """Most companies share one segment; some clients want what hardly anyone has."""
    some = [f"s{i}" for i in range(12)]
    companies = [(f"{i:05}", ["common"] if i % 3 else ["common", *rng.sample(some, rng.randint(0, 6))]) for i in range(900)] + [("99999", []), ("99998", ["rare"])]
    clients = [("00001", ["common"]), ("x1", ["common", None, "common"]), ("x2", ["rare", "common"]), ("x3", ["none"]), ("x4", []), ("x5", None), ("99998", ["rare"]),
               *[(f"y{i}", rng.sample([*some, "common"], rng.randint(1, 9))) for i in range(40)]]
    schema = "ico string, keywords array<string>"
    found = suggest.client_matches(spark.createDataFrame(clients, schema), spark.createDataFrame(companies, schema), 7)
    assert {(r.client_ico, r["rank"]): (r.ico, r.n_shared, r.score) for r in found.collect()} == best_matches(clients, companies, 7)


def test_client_matches_with_many_segments(spark, monkeypatch):
    """More segments than a number has bits, and sets that are compared in several groups."""
    monkeypatch.setattr(suggest, "HELD_ROWS", 100)
    some = [f"s{i}" for i in range(140)]
    near = lambda: rng.sample(some[(i := rng.randrange(130)):i + 10], rng.randint(1, 6))
    companies, clients = [(f"{i:05}", near()) for i in range(400)], [(f"{i:05}", [*near(), "unknown"][:rng.randint(1, 7)]) for i in range(300, 500)]
    schema = "ico string, keywords array<string>"
    found = suggest.client_matches(spark.createDataFrame(clients, schema), spark.createDataFrame(companies, schema), 5)
    assert {(r.client_ico, r["rank"]): (r.ico, r.n_shared, r.score) for r in found.collect()} == best_matches(clients, companies, 5)


def test_equally_similar_sets_are_not_all_paired():
    """Of 2000 sets that are equally similar, only those with the smallest company numbers are kept."""
    wanted = pa.table({"size": pa.array([1], pa.int32()), "m0": [1]})
    held = pa.table({"held_size": pa.array([2] * 2000, pa.int32()), "h0": [1 | i << 1 for i in range(1, 2001)],
                     "n": pa.array([1] * 2000, pa.int32()), "first": [f"{2000 - i:05}" for i in range(2000)]})
    found = suggest.nearest_sets(wanted, held, 3)
    assert found["h0"].to_pylist() == [1 | i << 1 for i in (2000, 1999, 1998)] and set(found["score"].to_pylist()) == {0.5}


def test_term_suggestions_by_hand(spark):
    """Of four bars three say 'pivo'; 'bar' is a term, 'barman' holds one, and 'praha' is everywhere."""
    rows = [("bar praha pivo pivo", ["food"]), ("bar praha pivo", ["food"]), ("barman praha pivo", ["food"]), ("bar praha", ["food", "fun"]), ("praha stavby", []), ("", [])]
    rules = [Rule(0, "food", ("bar",), 1), Rule(1, "fun", ("zabava",), 1), Rule(2, "food", ("jedlo",), 1)]
    found = suggest.term_suggestions(spark.createDataFrame(rows, "haystack string, keywords array<string>"), rules, 2).collect()
    cells = lambda *c: 2 * sum(o * math.log(o / e) for o, e in c if o)
    pivo = cells((3, 4 * 3 / 6), (1, 4 * 3 / 6), (0, 1), (2, 2 * 3 / 6))
    praha = cells((4, 4 * 5 / 6), (0, 1), (1, 2 * 5 / 6), (1, 2 * 1 / 6))
    bar = cells((1, 1 * 3 / 6), (0, 1), (2, 5 * 3 / 6), (3, 5 * 3 / 6))
    fun_praha = cells((1, 5 / 6), (0, 1), (4, 5 * 5 / 6), (1, 5 / 6))
    expected = {("food", 1): ("pivo", 3, pivo), ("food", 2): ("praha", 4, praha), ("fun", 1): ("bar", 1, bar), ("fun", 2): ("praha", 1, fun_praha)}
    assert {(r.keyword, r["rank"]): (r.word, r.n_companies, pytest.approx(r.score)) for r in found} == expected


def test_no_suggestions_without_other_companies(spark):
    rows = spark.createDataFrame([("bar pivo", ["food"])] * 3, "haystack string, keywords array<string>")
    assert suggest.term_suggestions(rows, [Rule(0, "food", ("bar",), 1)]).count() == 0


def test_term_suggestions_over_tables(spark, sf001):
    rows = jobs.classified_published(Registry(spark, sf001)).collect()
    words = [(set(r.haystack.split(" ")) - {""}, set(r.keywords)) for r in rows]
    for r in jobs.term_suggestions(spark, sf001).where("rank = 1").collect():
        assert r.n_companies == sum(r.word in w and r.keyword in k for w, k in words)


def one_edit(a, b):
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b, strict=True)) == 1
    a, b = sorted((a, b), key=len)
    return len(b) == len(a) + 1 and any(b[:i] + b[i + 1:] == a for i in range(len(b)))


def test_names_one_edit_apart(spark):
    names = ["Bar", "Bär", "bar", "Car", "Bars", "Br", "Abr", "x", "y", "", None, " ", "aab", "ab", "aaab", "Firma 1", "Firma 2", "Firma 12", "n" * 400, "n" * 401, "🙂a", "🙃a"]
    names += ["".join(rng.choices("ab", k=rng.randint(1, 6))) for _ in range(60)]
    rows = spark.createDataFrame([(f"{i:03}", n) for i, n in enumerate(names)], "ico string, business_name string")
    folded = defaultdict(list)
    for i, n in enumerate(names):
        key = (n or "").replace("ä", "a").lower().strip()
        if key:
            folded[key].append(f"{i:03}")
    expected = {(a, b): (folded[a], folded[b]) for a in folded for b in folded if a < b and one_edit(a, b)}
    found = similar_names(rows).collect()
    assert len(found) == len(expected)
    assert {(r.name_a, r.name_b): (r.icos_a, r.icos_b) for r in found} == expected


def claims_by_day(entries, first, last):
    """Every day on its own; the day before ``first`` stands for all earlier ones."""
    periods = []
    for ico in sorted({e[0] for e in entries}):
        run = None
        day = first - timedelta(1)
        while day <= last:
            holders = {o for i, o, since, until in entries if i == ico and (since is None or since <= day) and (until is None or until > day)}
            if len(holders) > 1:
                run = run or [None if day < first else day, set()]
                run[1] |= holders
            elif run:
                periods.append((ico, run[0], day, sorted(run[1])))
                run = None
            day += timedelta(1)
        if run:
            periods.append((ico, run[0], None, sorted(run[1])))
    return Counter(map(repr, periods))


def test_overlapping_claims(spark):
    first = date(2020, 1, 1)
    day = lambda: rng.choice([None, *[first + timedelta(rng.randint(0, 40))] * 6])
    entries = [(rng.randint(1, 6), rng.randint(1, 4), day(), day()) for _ in range(90)] + [(None, 1, None, None), (1234567890, 1, None, None), (1234567899, 2, None, None)]
    rows = spark.createDataFrame([(o, i, a, b) for i, o, a, b in entries * 2], "organization_id long, ipo long, effective_from date, effective_to date")
    padded = [(str(i).zfill(8)[:8], o, a, b) for i, o, a, b in entries if i is not None]
    found = Counter(repr((r.ico, r.valid_from, r.valid_to, r.organization_ids)) for r in claims.overlapping_claims(rows).collect())
    assert found == claims_by_day(padded, first, first + timedelta(60))


@pytest.mark.parametrize("folder", ["sf01", "odd"])
def test_claims_neither_overlap_nor_touch(spark, request, folder):
    periods = defaultdict(list)
    for r in jobs.overlapping_number_claims(spark, request.getfixturevalue(folder)).collect():
        assert len(r.organization_ids) > 1
        periods[r.ico].append((r.valid_from or date.min, r.valid_to or date.max))
    assert periods and all(a[1] < b[0] for p in periods.values() for a, b in zip(sorted(p), sorted(p)[1:], strict=False))
