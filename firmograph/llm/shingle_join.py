"""Near-duplicate classes: a Jaccard join on word shingles with adaptive prefixes.

A text's set holds its distinct runs of five words (A-Z in lower case); two texts link when
their sets' intersection is at least 80 % of their union, and classes are what links
connect.

Shingles are ordered from rare to common by a sketch counted over all texts. Sets that
link share at least ``k`` of their first ``n - ceil(0.8 n) + k`` shingles, for any ``k``. Each
text picks the ``k`` for which its candidates should cost least: one whose prefix holds
common passages gets a longer prefix and asks for more shared shingles. A shared shingle
counts only if enough shingles follow it in both texts to reach the similarity, so short
texts around one common passage don't meet in it.

Equal sets are one node from the start. Candidates are first compared with one hub per
shingle, so that a group of thousands of near copies becomes one class without comparing
all pairs; then every pair of different classes that shares enough is compared.

A set also has a small bitmap, in which each shingle flips one bit. Two bitmaps differ in no
more bits than their sets do in shingles, which rules out most pairs before texts are read.

Null and empty texts have no shingles and link with nothing; texts of one to four words
have their whole sequence as the only shingle. Rows that share an id are one node. Rows with
a null id link with nothing, and have a null class.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.llm.flattext import (BYTE_KEYS_LOWER, Slice, SpanHasher, bucket_totals, map_texts, mix, slices,
                                     word_ngrams, words)
from firmograph.operators.graph import connected_components
from firmograph.session import fresh_dir

WIDTH = 5
PERCENT = 80
SKETCH_BITS = 20
MOST_SHARED = 4


def shingles(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Shingle hashes, repeats included, and their rows in order."""
    start, end, row = words(part)
    hashes = SpanHasher(part.data, BYTE_KEYS_LOWER)(start, end)
    many, first = word_ngrams(hashes, row, WIDTH)
    n = np.bincount(row, minlength=len(part))
    found, rows = [many], [row[first]]
    for size in range(1, WIDTH):
        few, first = word_ngrams(hashes, row, size)
        own = n[row[first]] == size
        found.append(few[own])
        rows.append(row[first][own])
    found, rows = np.concatenate(found), np.concatenate(rows)
    order = np.argsort(rows, kind="stable")
    return found[order], rows[order]


def bucket(hashes: np.ndarray) -> np.ndarray:
    return (hashes >> np.uint64(64 - SKETCH_BITS)).astype(np.int64)


def prefixes(documents: DataFrame, counts: np.ndarray, text: str, key: str) -> DataFrame:
    """By row: set size, two hashes of the set, shared shingles asked for, its prefix and its bitmap."""
    usual = np.median(counts)
    rarity = np.minimum(255, 8 * np.log2(1 + np.maximum(0, counts - usual))).astype(np.uint8)
    rarity = documents.sparkSession.sparkContext.broadcast(rarity)

    def run(part: Slice) -> list:
        found, rows = shingles(part)
        level = rarity.value[bucket(found)].astype(np.uint64)
        ordered = (level << np.uint64(56)) | (mix(found) >> np.uint64(8))
        cuts = np.searchsorted(rows, np.arange(len(part) + 1))
        size, one, two, ask, taken, flips = [], [], [], [], [], []
        for a, b in zip(cuts[:-1].tolist(), cuts[1:].tolist(), strict=True):
            own = np.unique(ordered[a:b])
            n, least = len(own), -(-PERCENT * len(own) // 100)
            k = 1
            if n:
                # Reading a posting costs 1; comparing a candidate costs 20, and there is at
                # most one for every k postings read.
                postings = np.cumsum(2.0 ** ((own >> np.uint64(56)) / 8.0))
                tries = np.arange(1, min(MOST_SHARED, least) + 1)
                k = int(tries[np.argmin(postings[n - least + tries - 1] * (1 + 20 / tries))])
            size.append(n)
            flips.append(bitmap(own))
            ask.append(k)
            taken.append(own[:n - least + k].view(np.int64) if n else np.zeros(0, np.int64))
            one.append(int(mix(own).sum(dtype=np.uint64).view(np.int64)))
            two.append(int(np.bitwise_xor.reduce(mix(own + np.uint64(1)), initial=0).view(np.int64)) if n else 0)
        ends = np.concatenate([[0], np.cumsum([len(x) for x in taken])]).astype(np.int32)
        return [size, one, two, pa.array(ask, pa.int32()), pa.ListArray.from_arrays(ends, np.concatenate(taken)), pa.array(flips, pa.binary())]

    fields = [T.StructField("n", T.LongType()), T.StructField("one", T.LongType()), T.StructField("two", T.LongType()),
              T.StructField("ask", T.IntegerType()), T.StructField("prefix", T.ArrayType(T.LongType())),
              T.StructField("flips", T.BinaryType())]
    return map_texts(documents.select(F.col(key).cast("long").alias("doc"), F.col(text).alias("__words")), "__words", run, fields, ["doc"])


def bitmap(own: np.ndarray) -> bytes:
    """One to two bits per shingle; each shingle flips one."""
    bits = 1 << max(6, len(own).bit_length())
    return np.packbits(np.bincount((own & np.uint64(bits - 1)).astype(np.int64), minlength=bits) & 1).tobytes()


def differing(left: bytes, right: bytes) -> int:
    """Bits in which two bitmaps differ, the longer one folded to the length of the other."""
    a, b = sorted((np.frombuffer(left, np.uint8), np.frombuffer(right, np.uint8)), key=len)
    return int(np.bitwise_count(a ^ np.bitwise_xor.reduce(b.reshape(-1, len(a)))).sum())


def close(pairs: DataFrame, sets: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) that their bitmaps don't rule out."""
    side = lambda name: sets.select(F.col("doc").alias(name), F.col("n").alias(f"n_{name}"), F.col("flips").alias(f"flips_{name}"))
    both = pairs.select("a", "b").join(side("a"), "a").join(side("b"), "b")

    def run(batches):
        for batch in batches:
            sizes = (batch.column(2).to_numpy() + batch.column(3).to_numpy()).tolist()
            flips = zip(sizes, batch.column(4).to_pylist(), batch.column(5).to_pylist(), strict=True)
            keep = pa.array([(100 + PERCENT) * differing(x, y) <= (100 - PERCENT) * n for n, x, y in flips], pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    return both.select("a", "b", "n_a", "n_b", "flips_a", "flips_b").mapInArrow(run, "a long, b long").distinct()


def linked(pairs: DataFrame, texts: DataFrame) -> DataFrame:
    """Those pairs (``a``, ``b``) whose texts' sets are similar enough."""
    both = (pairs.select("a", "b").join(texts.select(F.col("doc").alias("a"), F.col("words").alias("left")), "a")
            .join(texts.select(F.col("doc").alias("b"), F.col("words").alias("right")), "b"))

    def run(batches):
        for batch in batches:
            same = []
            for left, right in zip(_sets(batch.column(2)), _sets(batch.column(3)), strict=True):
                shared = len(np.intersect1d(left, right, assume_unique=True))
                same.append(shared > 0 and 100 * shared >= PERCENT * (len(left) + len(right) - shared))
            keep = pa.array(same, pa.bool_())
            yield pa.RecordBatch.from_arrays([batch.column(0).filter(keep), batch.column(1).filter(keep)], names=["a", "b"])

    return both.select("a", "b", "left", "right").mapInArrow(run, "a long, b long")


def _sets(column: pa.Array):
    for part in slices(column):
        found, rows = shingles(part)
        for own in np.split(found, np.searchsorted(rows, np.arange(1, len(part)))):
            yield np.unique(own)


def may_link(n: str, rest: str, m: str, other: str):
    """Whether sets of ``n`` and ``m`` shingles can link if they share no more than ``rest`` and ``other``."""
    return F.expr(f"100 * least({n}, {m}) >= {PERCENT} * greatest({n}, {m}) "
                  f"and {100 + PERCENT} * least({rest}, {other}) >= {PERCENT} * ({n} + {m})")


def classes(documents: DataFrame, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``key``, n_shingles and component_id (the smallest id of its class) of every row.

    Narrow tables (prefixes, links) go to the shared folder; only counts reach the driver.
    """
    spark = documents.sparkSession
    folder = fresh_dir(spark, "shingles")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    counts = bucket_totals(documents, text, lambda part: bucket(shingles(part)[0]), 1 << SKETCH_BITS)
    sets = kept(prefixes(documents, counts, text, key), "sets")
    same = ["n", "one", "two"]
    nodes = kept(sets.where("n > 0 and doc is not null").groupBy(*same).agg(F.min("doc").alias("node")), "nodes")

    # ``rest``: the most shingles a text can share from this one on, and the few before it that
    # may be shared too. ``leads``: whether that is enough to link with a text no smaller.
    own = sets.join(nodes.select(F.col("node").alias("doc")), "doc", "left_semi")
    postings = (own.select("doc", "n", "ask", F.posexplode("prefix").alias("at", "token"))
                .select("doc", "n", "ask", "token", F.expr("n - at + ask - 1").alias("rest"))
                .withColumn("leads", may_link("n", "rest", "n", "rest")))
    common = postings.groupBy("token").agg(F.min("doc").alias("low"), F.max("doc").alias("high"), F.max("leads").alias("leads"))
    shared = kept(postings.join(common.where("leads and low < high").select("token"), "token"), "shared")
    texts = documents.select(F.col(key).cast("long").alias("doc"), F.col(text).cast("string").alias("words"))

    links = None
    merged = shared.withColumn("class", F.col("doc"))
    step = 0
    while True:
        # Every text with the hub of one of its shingles: the one it shares most with.
        hubs = (merged.groupBy("token").agg(F.min(F.when(F.col("leads"), F.struct("class", "doc", "n", "rest"))).alias("hub"),
                                            F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
                .select("token", F.col("hub.class").alias("to"), F.col("hub.doc").alias("b"), F.col("hub.n").alias("m"), F.col("hub.rest").alias("other")))
        met = (merged.join(hubs, "token").where(F.col("class") != F.col("to")).where(may_link("n", "rest", "m", "other"))
               .groupBy(F.col("doc").alias("a"), "b").agg(F.count("*").alias("times")))
        pairs = kept(close(met.groupBy("a").agg(F.max_by("b", F.struct("times", -F.col("b"))).alias("b")), sets), f"pairs{step}")
        found = kept(linked(pairs, texts), f"links{step}")
        links = found if links is None else links.union(found)
        if found.isEmpty():
            break
        merged = in_classes(shared, kept(connected_components(links), f"classes{step}"))
        step += 1

    # What is left: texts of different classes that share as many shingles as either asks for.
    # The smaller text of a pair leads; classes are ruled out by their bounds before their texts are met.
    mixed = merged.groupBy("token").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high").select("token")
    mixed = kept(merged.join(mixed, "token"), "mixed")
    leading = mixed.where("leads").select("token", F.col("class").alias("to"), F.col("doc").alias("b"), F.col("n").alias("m"),
                                          F.col("rest").alias("other"), F.col("ask").alias("asks"))
    bounds = leading.groupBy("token", "to").agg(F.min("m").alias("low"), F.max("m").alias("high"), F.max("other").alias("most"))
    reach = mixed.join(bounds, "token").where(F.col("class") != F.col("to")).where(
        f"low <= n and 100 * least(high, rest, most) >= {PERCENT} * n and {100 + PERCENT} * least(rest, most) >= {PERCENT} * (n + low)")
    pairs = (reach.select("token", "to", "doc", "n", "rest", "ask").join(leading, ["token", "to"])
             .where("m < n or m = n and b < doc").where(may_link("n", "rest", "m", "other"))
             .groupBy(F.col("doc").alias("a"), "b").agg(F.count("*").alias("times"), F.min(F.least("ask", "asks")).alias("least"))
             .where("times >= least"))
    links = links.union(kept(linked(kept(close(pairs, sets), "last_pairs"), texts), "last_links"))

    names = kept(connected_components(links), "components")
    nodes = nodes.join(names, "node", "left").select(*same, F.coalesce("component", "node").alias("component"))
    return sets.join(nodes, same, "left").select(
        F.col("doc").alias(key), F.col("n").alias("n_shingles"),
        F.when(F.col("doc").isNotNull(), F.coalesce("component", "doc")).alias("component_id"))


def in_classes(shared: DataFrame, names: DataFrame) -> DataFrame:
    joined = shared.join(names.withColumnRenamed("node", "doc"), "doc", "left")
    return joined.select(*shared.columns, F.coalesce("component", "doc").alias("class"))
