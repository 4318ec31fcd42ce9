"""Each stage of the pipeline on small documents with odd rows and columns that operators use themselves.

All texts and credentials are made up for the tests.
"""

import hashlib
import re
from collections import Counter

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

import corpus_pipeline
from firmograph.llm import flattext, histogram_packing, likelihood_ratio, noisy_channel, queries, secret_ledger

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, epoch int, findings string, score double, kept boolean, cut int, epochs int, rank int"
EXTRA = (7, "own", 0.5, True, 3, 4, 5)
PROSE = " ".join(f"word{i}" for i in range(60)) + "."
KEY = "AKIA" + "Q" * 16
TEXTS = [(0, PROSE), (1, PROSE), (2, PROSE + " end"), (2, PROSE + " end"), (3, f"My key is {KEY}, keep it."), (4, None), (5, ""), (None, PROSE), (None, "other text"),
         (6, "password: " + "a1" * 9 + " and 0123456789abcdef0"), (7, "long " * 200_000)]


@pytest.fixture(scope="module")
def documents(spark):
    rows = [(i, t, "en", "web", len(t or ""), *EXTRA) for i, t in TEXTS]
    return spark.createDataFrame(rows, SCHEMA).repartition(3)


def stage(name):
    return dict(corpus_pipeline.STAGES)[name]


def test_stages_keep_columns_and_take_empty_tables(spark, documents, sf001):
    for name, function in corpus_pipeline.STAGES[:-1]:
        found = function(spark, documents, sf001)
        assert found.columns == documents.columns, name
        assert {tuple(r)[5:] for r in found.collect()} == {EXTRA}, name
        assert function(spark, documents.limit(0), sf001).count() == 0, name
    assert stage("packing")(spark, documents.limit(0), sf001).count() == 0


def test_one_copy_stays(spark, documents, sf001):
    """The smallest id of near copies, one of each repeated row, and every row without an id."""
    found = stage("near_duplicates")(spark, documents, sf001)
    assert Counter(r.doc_id for r in found.collect()) == Counter([0, 3, 4, 5, 6, 7, None, None])


def test_secrets_are_masked_and_nothing_else(spark, documents, sf001):
    found = stage("secrets")(spark, documents, sf001).collect()
    masked = {3: "My key is [secret], keep it.", 6: "[secret] and [secret]"}
    assert Counter((r.doc_id, r.text) for r in found) == Counter((i, masked.get(i, t)) for i, t in TEXTS)
    assert all(r.n_chars == len(r.text) for r in found if r.text is not None)


def test_every_document_is_in_the_mix(spark, documents, sf001):
    assert {r.doc_id for r in stage("mixing")(spark, documents, sf001).collect()} == {i for i, _ in TEXTS}


def test_operators_replace_columns_of_the_same_name(spark, documents):
    labels = spark.createDataFrame([(0, 0, 0), (3, 1, 1)], "doc_id long, quality int, toxic int")
    scored = noisy_channel.score(documents, noisy_channel.train(documents, labels))
    judged = likelihood_ratio.judge(documents)
    mixed = queries.balanced_mix(documents)
    found = secret_ledger.findings(documents, f"{corpus_pipeline.fresh_dir(spark, 'test')}/ledger")
    for frame, name in ((scored, "score"), (judged, "kept"), (mixed, "epoch"), (found, "findings")):
        assert Counter(frame.columns)[name] == 1 and set(documents.columns) <= set(frame.columns)
        assert frame.count() >= len(TEXTS)


def test_basic_spans_and_their_digest(spark, sf001):
    """Against plain patterns over every whole text."""
    patterns = [("assign", re.compile(r"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.I | re.A), 2, 12),
                ("access", re.compile("AKIA[A-Z0-9]+"), 0, 18), ("hex", re.compile("[0-9a-f]+"), 0, 16)]
    texts = {r.doc_id: r.text or "" for r in spark.read.parquet(f"{sf001}/documents.parquet").select("doc_id", "text").collect()}
    some = 0
    for r in queries.secrets(spark, sf001).collect():
        spans = [(m.start(), place, m.end()) for place, (_, p, group, least) in enumerate(patterns) for m in p.finditer(texts[r.doc_id])
                 if m.end(group) - m.start(group) >= least]
        line = ",".join(f"{patterns[place][0]}:{a}:{b}" for a, place, b in sorted(spans))
        count = Counter(place for _, place, _ in spans)
        assert (r.n_assign, r.n_access, r.n_hex) == (count[0], count[1], count[2])
        assert r.base_sha256 == hashlib.sha256(line.encode()).hexdigest()
        some += len(spans)
    assert some > 0


def test_packing_leaves_no_memory_to_other_stages(spark, documents):
    """A process that has packed texts forgets their words when it gets other texts to work on."""
    histogram_packing.pack_documents(documents, queries.tokenizer_file()).count()
    sizes = [T.StructField("kept", T.LongType())]
    found = flattext.map_texts(documents, "text", lambda part: [[flattext.kept.cache_info().currsize] * len(part)], sizes, [])
    assert {r.kept for r in found.collect()} == {0}
