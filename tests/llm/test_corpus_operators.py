"""Corpus operators against brute-force versions, on small rows with nulls, empty, long and repeated texts.

All texts, credentials and pages here are made up for the tests.
"""

import collections
import hashlib
import random
import re
import zlib

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from firmograph.llm import (budget_tree, histogram_packing, likelihood_ratio, line_crf, noisy_channel, queries, repeated_spans,
                            secret_ledger, shingle_join, vector_graph, web_archive)
from firmograph.session import fresh_dir

rng = random.Random(5)
WORDS = ["".join(rng.choice("abcdefghijklmnop") for _ in range(rng.randint(2, 8))) for _ in range(300)]
prose = lambda n: " ".join(rng.choice(WORDS) for _ in range(n)) + "."


def near(text, edits):
    words = text.split(" ")
    for _ in range(edits):
        words[rng.randrange(len(words))] = "edited" + str(rng.random())
    return " ".join(words)


BASE, PASSAGE = prose(120), prose(60)
TEXTS = [None, "", " \n\t", "one", "One", "a b c d", BASE, BASE, BASE.upper(), near(BASE, 1), near(BASE, 2), near(BASE, 9), prose(4000),
         "the the the " * 300, "É ß " * 90, "x" * 700, *[near(BASE, 2) for _ in range(12)], *[PASSAGE + " " + prose(15) for _ in range(12)],
         *[prose(40) + "\n" + prose(30) for _ in range(12)]]
ROWS = [(i * 3, t, "x", i) for i, t in enumerate(TEXTS)]


@pytest.fixture(scope="module")
def documents(spark):
    """Columns that clash with names an operator may use, and a row with a null id and a repeated one."""
    rows = [*ROWS, (None, BASE, "x", 1), (12, "One", "y", 4)]
    return spark.createDataFrame(rows, "doc_id long, text string, score string, n long").repartition(3)


@pytest.fixture(scope="module")
def empty(documents):
    return documents.limit(0)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i:i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicate_classes(spark, documents, empty):
    sets = {i: shingles(t) for i, t, *_ in ROWS}
    parent = {i: i for i in sets}

    def find(i):
        while parent[i] != i:
            i = parent[i]
        return i

    for a in sets:
        for b in sets:
            if a < b and sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                low, high = sorted((find(a), find(b)))
                parent[high] = low
    got = shingle_join.classes(documents).collect()
    assert len(got) == len(ROWS) + 2
    for r in got:
        expected = (len(sets[r.doc_id]), find(r.doc_id)) if r.doc_id is not None else (len(shingles(BASE)), None)
        assert (r.n_shingles, r.component_id) == expected
    assert shingle_join.classes(empty).count() == 0


@pytest.mark.parametrize("passages", [1000, 3])
def test_repeated_strings_are_removed(documents, empty, monkeypatch, passages):
    """Also with hashes dealt over several shards."""
    monkeypatch.setattr(repeated_spans, "SHARD_PASSAGES", passages)
    rows = [(r.doc_id, (r.text or "").encode()) for r in documents.collect()]
    times = collections.Counter(t[i:i + 200] for _, t in rows for i in range(len(t) - 199))
    expected = collections.Counter()
    for doc, t in rows:
        gone = np.zeros(len(t) + 200, bool)
        for i in range(len(t) - 199):
            if times[t[i:i + 200]] > 1:
                gone[i:i + 200] = True
        gone = gone[:len(t)]
        left = bytes(b for b, g in zip(t, gone, strict=True) if not g)
        expected[doc, len(t), int(gone.sum()), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(left).hexdigest()] += 1
    assert collections.Counter(map(tuple, repeated_spans.remove_repeats(documents).collect())) == expected
    assert repeated_spans.remove_repeats(empty).count() == 0


def test_suffix_array_and_prefixes():
    data = np.frombuffer(b"banana bandana banana" * 3 + bytes([0, 0]), np.uint8)
    order = repeated_spans.suffix_array(data)
    raw = data.tobytes()
    assert order.tolist() == sorted(range(len(raw)), key=lambda i: raw[i:])
    shared = lambda a, b: next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), min(len(a), len(b)))
    expected = [0] + [min(20, shared(raw[a:], raw[b:])) for a, b in zip(order, order[1:])]
    assert repeated_spans.common_prefixes(data, order, 20, lane=8).tolist() == expected


def test_base_measures_and_verdict(documents, empty):
    for r in likelihood_ratio.judge(documents.drop("score")).collect()[:40]:
        words = re.findall(r"[^\x20\x09-\x0D]+", r.text or "")
        assert r.n_words == len(words) and r.word_chars == sum(map(len, words))
        assert r.base_failed or r.kept == (r.likelihood_ratio >= likelihood_ratio.THRESHOLD)
        assert not (r.base_failed and r.kept)
    assert likelihood_ratio.judge(empty, keep=["doc_id"]).count() == 0


def test_secrets_and_ledger(spark, documents, empty):
    key = "AKIA" + "Q" * 16
    texts = [f"é password = {'a1' * 8} {key}", f"é password = {'a1' * 8} {key}", "token: short", "0123456789abcdef", None]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    ledger = f"{fresh_dir(spark, 'test')}/ledger"
    got = {r.doc_id: [tuple(x) for x in r.findings] for r in secret_ledger.findings(rows, ledger).collect()}
    both = [("assign", 2, 29), ("hex", 13, 29), ("access", 30, 50)]
    assert got == {0: both, 1: both, 2: [], 3: [("hex", 0, 16)], 4: []}
    assert spark.read.parquet(ledger).count() == 4
    secret_ledger.scan(rows.union(rows), ledger)
    assert spark.read.parquet(ledger).count() == 4
    secret_ledger.scan(rows, ledger, secret_ledger.RULES[:1])
    assert spark.read.parquet(ledger).count() == 8
    masked = secret_ledger.findings(rows, ledger).where("doc_id = 0").select(secret_ledger.redact(F.col("text"), F.col("findings"))).first()[0]
    assert masked == "é [secret] [secret]"
    assert secret_ledger.findings(documents, ledger).count() == len(ROWS) + 2
    assert secret_ledger.findings(empty, ledger).count() == 0


@pytest.mark.parametrize("ended", [True, False])
@pytest.mark.parametrize("form", ["plain", "json", "encrypted"])
def test_private_keys_are_found_whole(form, ended):
    """The keys are made up."""
    body = "\n".join(["MIIEow" + "Ab9+/" * 11] * 3) + "=="
    head = "Proc-Type: 4,ENCRYPTED\nDEK-Info: AES-128-CBC,0A1B2C3D\n\n" if form == "encrypted" else ""
    key = f"-----BEGIN RSA PRIVATE KEY-----\n{head}{body}" + "\n-----END RSA PRIVATE KEY-----" * ended
    key = key.replace("\n", "\\n") if form == "json" else key
    text = f'"first": "{key}", "note": "kept", "second": "{key}"'
    found = secret_ledger.find(text, secret_ledger.compiled(secret_ledger.RULES))
    assert [text[x["start"]:x["end"]] for x in found if x["kind"] == "private_key"] == [key, key]


def test_packing_places_every_token_once(documents, empty):
    file = queries.tokenizer_file()
    pieces = histogram_packing.pack_documents(documents, file).collect()
    from tokenizers import Tokenizer
    encoder = Tokenizer.from_file(file)
    expected = collections.Counter()
    for r in documents.collect():
        ids = np.array([*encoder.encode(r.text or "", add_special_tokens=False).ids, 1], "<u4")
        expected.update((r.doc_id, at, len(ids[at:at + 2048]), zlib.crc32(ids[at:at + 2048]), len(ids)) for at in range(0, len(ids), 2048))
    assert collections.Counter(tuple(p)[:5] for p in pieces) == expected
    ends = collections.defaultdict(int)
    for p in sorted(pieces, key=lambda p: (p.sequence_id, p.offset)):
        assert p.offset == ends[p.sequence_id]
        ends[p.sequence_id] += p.length
    assert max(ends.values()) <= 2048 and len(ends) <= sum(ends.values()) / 2048 + 2
    assert histogram_packing.pack_documents(empty, file).count() == 0


def test_budgets_go_to_siblings_first():
    sizes = {("a", "x"): 10, ("a", "y"): 1000, ("b", "z"): 1000}
    got = budget_tree.leaf_budgets(sizes, lambda path, tokens: 1, 400, 2)
    assert got == {("a", "x"): 20, ("a", "y"): 180, ("b", "z"): 200}
    got = budget_tree.leaf_budgets({("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 1000}, lambda path, tokens: 1, 400, 1)
    assert got == {("a", "x"): 10, ("a", "y"): 20, ("b", "z"): 370}


def test_mix_meets_budgets(spark, empty):
    rows = spark.range(5000).select(F.col("id").alias("doc_id"), F.lit("abcd").alias("text"), F.when(F.col("id") % 10 > 0, "big").alias("source"))
    mixed = lambda frame: budget_tree.mix(frame, {"source": F.col("source")}, lambda path, tokens: 1, lambda held: 3000, max_epochs=4)
    got = {(r.source, r.epoch): r["count"] for r in mixed(rows).groupBy("source", "epoch").count().collect()}
    assert got == {("big", 0): 1500, (None, 0): 500, (None, 1): 500, (None, 2): 500}
    assert mixed(empty.withColumn("source", F.lit("a"))).count() == 0


def test_nearest_vectors(spark):
    draw = np.random.default_rng(3)
    data = draw.normal(size=(600, 16)) * draw.uniform(0.5, 2, (600, 1))
    data[100:160] = data[100]
    rows = [(i, v.tolist()) for i, v in enumerate(data)] + [(700, None), (720, [0.0] * 16), (740, [float("nan")] * 16), (760, [None] * 16)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = collections.defaultdict(list)
    for r in vector_graph.nearest(table, F.col("vec_id") % 20 == 0).orderBy("query_id", "rank").collect():
        got[r.query_id].append(r.vec_id)
    assert set(got) == set(range(0, 600, 20))
    hits = 0
    for query, found in got.items():
        scores = data @ data[query]
        best = [i for i in np.lexsort((np.arange(600), -np.round(scores, 9))) if i != query][:20]
        assert len(found) == 20
        hits += len(set(found) & set(best))
    assert hits >= 0.9 * 20 * len(got)
    assert vector_graph.nearest(table.limit(0), F.lit(True)).count() == 0


def test_nearest_vectors_in_large_shards(spark):
    """Over 2,000 vectors a shard, far more than a search looks at; a third lie close around one point."""
    draw = np.random.default_rng(4)
    n = 17_000
    data = draw.normal(size=(n, 24))
    data[: n // 3] = data[0] + draw.normal(size=(n // 3, 24)) * 0.2
    table = spark.createDataFrame(pd.DataFrame({"vec_id": np.arange(n) + 2**60, "embedding": list(data)}))
    got = collections.defaultdict(set)
    for r in vector_graph.nearest(table, F.col("vec_id") % 100 == 0).collect():
        got[r.query_id - 2**60].add(r.vec_id - 2**60)
    hits = 0
    for query, found in got.items():
        scores = data @ data[query]
        scores[query] = -np.inf
        hits += len(found & set(np.argsort(-scores)[:20].tolist()))
    assert len(got) == n // 100 and hits >= 0.9 * 20 * len(got)


def test_archives_return_every_page(spark):
    same, small = "<p>" + "same " * 40, "<p>tiny"
    rows = [(3, "http://b.example.org/x?q=1", same), (1, "http://a.b.example.org/", same), (2, None, small), (4, "http://[bad", small), (5, "http://é.example/ü", None),
            (6, "http://b.example.org/x?q=1", "é" * 60), (None, "http://b.example.org/", same), (1, "http://a.b.example.org/", same)]
    pages, folder = spark.createDataFrame(rows, "page_id long, url string, html string"), fresh_dir(spark, "test")
    indexes = web_archive.write_index(web_archive.write_archives(pages, folder), folder)
    got = web_archive.read_captures(pages, indexes, folder, payload=True).collect()
    expected = collections.Counter()
    for page, _, html in rows:
        again = html == same and page != 1
        body = (html or "").encode()
        expected[page, "revisit" if again else "response", 1 if again else None, len(body), hashlib.sha256(body).hexdigest(), None if again else body] += 1
    assert collections.Counter((*tuple(r)[:5], None if r.payload is None else bytes(r.payload)) for r in got) == expected


def test_disguised_words_are_restored(documents):
    trigrams = noisy_channel.letter_model(documents.sparkSession.createDataFrame([("rotten apples taste rotten " * 50,)], "text string"))
    assert [noisy_channel.read(w, trigrams) for w in ("r0tt3n", "rrrrotten", "t@ste", "app1es")] == ["rotten", "rotten", "taste", "apples"]


def test_spelled_out_words_count_as_toxic(spark):
    """The remarks are made up; each word is labelled only where it is written plainly."""
    rude, kind = ["he is a stupid", "you clown", "such a loser", "you scum"], ["he is a friend", "you wonder", "such a lovely", "you star"]
    rows = [(i, f"{prose(9)} {(rude if i % 2 else kind)[i // 2 % 4]} {prose(9)}", i % 2) for i in range(400)]
    labelled = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = noisy_channel.train(labelled, labelled)
    toxic = ["he is a s t u p i d", "y o u c l o w n", "he is s.t.u.p.i.d", "he is s-t-u-p-i-d", "he is $ t u p ! d", "a l o s e r", "y o u s c u m a n d"]
    clean = ["he is a f r i e n d", "y o u w o n d e r", "l.o.v.e.l.y", "he is stu", "pid"]
    texts = spark.createDataFrame([(t,) for t in toxic + clean], "text string").coalesce(1)
    assert {r.text for r in noisy_channel.score(texts, model).where("score >= 0.5").collect()} == set(toxic)


@pytest.mark.parametrize("job,least", [(queries.document_quality, 0.95), (queries.toxicity, 0.9)])
def test_held_out_accuracy(spark, data_root, job, least):
    tables = f"{data_root}/sf0.1"
    label = "quality" if job is queries.document_quality else "toxic"
    joined = job(spark, tables).where("held_out").join(queries.table(spark, tables, "labels"), "doc_id")
    right, total = joined.agg(F.sum((F.col("predicted") == F.col(label)).cast("int")), F.count("*")).first()
    assert right >= least * total


def test_models_without_labels(documents, empty):
    labels = documents.sparkSession.createDataFrame([], "doc_id long, quality int, toxic int")
    for module, frame in ((line_crf, documents), (noisy_channel, documents), (line_crf, empty)):
        scored = module.score(frame.drop("score"), module.train(frame, labels), keep=["doc_id", "n"])
        assert scored.count() == frame.count() and scored.where("score is null or score < 0 or score > 1").count() == 0
