"""Ranked search against scoring every document, on made-up texts with ties, repeats, nulls and long documents."""

import math
import random
import re
from collections import Counter

import pytest

from firmograph.llm import impact_grid

rng = random.Random(8)
WORDS = ["".join(rng.choices("abcdefgh", k=rng.randint(1, 4))) for _ in range(200)] + ["Žltý", "ÉÉ", "x9"]
text = lambda n: rng.choice([" ", "-", "\n"]).join(rng.choices(WORDS, range(len(WORDS), 0, -1), k=n))
SAME = text(30)
DOCUMENTS = [*((i, text(rng.randint(1, 60))) for i in range(100, 700)), *((i, SAME) for i in range(60)), (5, SAME), (None, SAME), (None, "x9"), (800, None), (801, ""),
             (802, " .,\n"), (803, "ab " * 350_000)]
ITEMS = [(1, SAME), (2, text(12)), (2, text(12)), (3, None), (4, "zzz unknown"), (None, "AB ab Ab x9"), (6, ""), *((i, text(6)) for i in range(10, 30))]


def terms(value):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), w) for w in re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", value or "")]


def by_scoring_all(documents, items, count):
    bags = [(key, Counter(terms(value))) for key, value in documents]
    sizes = [sum(bag.values()) for _, bag in bags]
    n, length, df = sum(s > 0 for s in sizes), sum(sizes), Counter(w for _, bag in bags for w in bag)
    out = []
    for item, value in items:
        scored = []
        for (key, bag), size in zip(bags, sizes, strict=True):
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * df[w] + 1))) * (10**9 * bag[w] // (1000 * bag[w] + 12 * (75 + 25 * size * n // length)))
                        for w in terms(value) if w in bag)
            if score > 0:
                scored.append((-score, key is None, key))
        out += [(item, rank, key, -score) for rank, (score, _, key) in enumerate(sorted(scored, key=lambda x: (x[0], x[1], x[2] or 0))[:count], 1)]
    return Counter(out)


@pytest.mark.parametrize("shard, block", [(1 << 14, 4_000_000), (1, 60)])
def test_best_documents(spark, shard, block):
    """Also with many shards a task and several blocks of items."""
    documents = spark.createDataFrame([(*d, 1) for d in DOCUMENTS], "doc_id long, text string, score int").repartition(3)
    items = spark.createDataFrame([(*i, 1) for i in ITEMS], "item_id long, text string, rank int")
    found = impact_grid.search(documents, items, 15, shard=shard, block_size=block)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == by_scoring_all(DOCUMENTS, ITEMS, 15)


def test_no_rows(spark):
    documents, items = spark.createDataFrame(DOCUMENTS, "doc_id long, text string"), spark.createDataFrame(ITEMS, "item_id long, text string")
    assert impact_grid.search(documents.limit(0), items).count() == 0
    assert impact_grid.search(documents, items.limit(0)).count() == 0
