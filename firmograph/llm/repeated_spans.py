"""Removes every byte of a string of ``LENGTH`` bytes that also starts anywhere else.

Such strings are found with suffix arrays, one per shard of passages. To compare only what can
repeat, each string is filed under the smallest hash of the 100-byte strings in it, which
copies share. Neighbouring strings with the same smallest hash make a passage. A hash met
once is done with; passages alike as a whole are one; the different passages of a hash go
to a shard, or to several if there are many. A shard sorts all suffixes (Larsson-Sadakane
refinement) and compares neighbours (Kasai). Strings of hashes dealt over several shards
are then looked up in the sorted runs of all of them by binary search.

Texts are taken as UTF-8 bytes, null ones as empty. Rows may repeat: their text then repeats,
and goes. Matches never cross texts, and are judged on the texts as given.
"""

from __future__ import annotations

import hashlib

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from firmograph.llm.flattext import Slice, SpanHasher, between, slices
from firmograph.session import fresh_dir

LENGTH = 200
SEED = 100
WINDOW = LENGTH - SEED + 1
SHARD_PASSAGES = 1_000


def sliding(values: np.ndarray, width: int, pick: np.ufunc) -> np.ndarray:
    """``pick`` (minimum or maximum) over every ``width`` successive values."""
    step = 1
    while 2 * step <= width:
        values = pick(values[:-step], values[step:])
        step *= 2
    return pick(values[:len(values) - (width - step)], values[width - step:]) if width > step else values


def passages(part: Slice) -> list[np.ndarray]:
    """Row, hash, content hash, first string, number of strings, and whether strings may repeat inside."""
    data = part.data
    if len(data) < LENGTH:
        return [np.zeros(0, np.int64)] * 5 + [np.zeros(0, bool)]
    hasher = SpanHasher(data)
    at = np.arange(len(data) - SEED + 1)
    seeds = hasher(at, at + SEED)
    lowest = sliding(seeds, WINDOW, np.minimum)
    row = np.repeat(np.arange(len(part)), np.diff(part.offsets))[:len(lowest)]
    valid = np.flatnonzero(np.arange(len(lowest)) + LENGTH <= part.offsets[row + 1])
    new = np.ones(len(valid), bool)
    new[1:] = (np.diff(valid) != 1) | (lowest[valid[1:]] != lowest[valid[:-1]]) | (row[valid[1:]] != row[valid[:-1]])
    begin = np.flatnonzero(new)
    first, count = valid[begin], np.diff(np.append(begin, len(valid)))

    # The seeds that gave a smallest hash; one that comes again soon may repeat a string.
    pad = np.zeros(WINDOW - 1, np.uint64)
    chosen = np.flatnonzero(sliding(np.concatenate([pad, lowest, pad]), WINDOW, np.maximum) == seeds)
    order = np.argsort(seeds[chosen], kind="stable")
    order = chosen[order]
    soon = np.zeros(len(seeds), bool)
    soon[order[:-1][(seeds[order[1:]] == seeds[order[:-1]]) & (np.diff(order) < 2 * LENGTH)]] = True
    inside = (count > WINDOW) | (between(soon, first, first + count + WINDOW - 1) > 0)
    body = hasher(first, first + count + LENGTH - 1)
    return [row[first], lowest[first].view(np.int64), body.view(np.int64), first - part.offsets[row[first]], count, inside]


def suffix_array(data: np.ndarray) -> np.ndarray:
    """Positions in the order of the bytes from there on, by refining groups of equal beginnings."""
    n = len(data)
    padded = np.concatenate([data, np.zeros(8, np.uint8)])
    key = np.zeros(n, np.uint64)
    for i in range(8):
        key = (key << np.uint64(8)) | padded[i:i + n]
    order = np.argsort(key)
    new = np.append(True, key[order][1:] != key[order][:-1])
    known = 8
    while True:
        # A group's number is the place of its first member; only groups of several are sorted on.
        place = np.flatnonzero(new)
        rank = np.zeros(n + known, np.int64)
        rank[order] = np.repeat(place, np.diff(np.append(place, n))) + 1
        rank[n:] = -np.arange(known)  # of suffixes that end here, the shorter comes first
        several = np.flatnonzero(~new | ~np.append(new[1:], True))
        if not len(several):
            return order
        own = order[several]
        pair = rank[own] * (n + known + 2) + rank[own + known]
        by = np.argsort(pair)
        order[several] = own[by]
        new[several] |= np.append(True, pair[by][1:] != pair[by][:-1])
        known *= 2


def common_prefixes(data: np.ndarray, order: np.ndarray, most: int, lane: int = 256) -> np.ndarray:
    """Bytes each suffix shares with the one before it in ``order``, up to ``most``.

    A suffix shares at most one byte less than the suffix a position earlier did, so texts
    are walked forwards. Many stretches of ``lane`` positions are walked at once.
    """
    n = len(data)
    before = np.full(n, -1)
    before[order[1:]] = order[:-1]
    ended = np.append(data.astype(np.int16), np.full(most + 1, -1, np.int16))
    shared, length = np.zeros(n, np.int64), np.zeros(-(-n // lane), np.int64)
    for step in range(lane):
        at = np.arange(step, n, lane)
        length = np.maximum(length[:len(at)] - 1, 0)
        other = before[at]
        length[other < 0] = 0
        going = np.flatnonzero((other >= 0) & (length < most))
        while len(going):
            going = going[ended[at[going] + length[going]] == ended[other[going] + length[going]]]
            length[going] += 1
            going = going[length[going] < most]
        shared[at] = length
    return shared[order]


def search_shard(rows: pd.DataFrame) -> pd.DataFrame:
    """Strings of a shard's passages that are met twice, as runs; single ones of spread hashes with a key."""
    rows = rows.drop_duplicates(["hash", "body"])
    sizes = rows["strings"].to_numpy() + LENGTH - 1
    data = np.frombuffer(b"".join(rows["passage"]), np.uint8)
    ends = np.cumsum(sizes)
    order = suffix_array(data)
    group = np.cumsum(common_prefixes(data, order, LENGTH) < LENGTH)
    of = np.repeat(np.arange(len(rows)), sizes)
    offset = np.arange(len(data)) - np.repeat(ends - sizes, sizes)
    starts = offset < rows["strings"].to_numpy()[of]
    number = np.empty(len(data), np.int64)
    number[order] = group
    times = np.bincount(number[starts], rows["copies"].to_numpy()[of[starts]], len(data) + 1)
    twice = starts & (times[number] > 1)
    edge = np.flatnonzero(np.diff(np.concatenate([[0], twice, [0]])))
    first, last = edge[::2], edge[1::2]
    keys, bodies = rows["hash"].to_numpy(), rows["body"].to_numpy()
    found = pd.DataFrame({"hash": keys[of[first]], "body": bodies[of[first]], "first": offset[first], "strings": last - first})
    spread = np.flatnonzero(starts & (rows["shards"].to_numpy()[of] > 1))
    spread = spread[np.unique(number[spread], return_index=True)[1]]
    lone = pd.DataFrame({"hash": keys[of[spread]], "body": bodies[of[spread]], "first": offset[spread], "strings": 1,
                         "key": SpanHasher(data)(spread, spread + LENGTH).view(np.int64), "settled": twice[spread]})
    return pd.concat([found.assign(key=None, settled=True), lone])[["hash", "body", "first", "strings", "key", "settled"]]


def merge_shards(rows: pd.DataFrame) -> pd.DataFrame:
    """Of keys that were single in their shard, those that another shard has too."""
    run = np.sort(rows["key"].to_numpy(np.int64))
    own = rows[~rows["settled"].astype(bool)]
    key = own["key"].to_numpy(np.int64)
    met = np.searchsorted(run, key, "right") - np.searchsorted(run, key, "left")
    return own[met > 1][["hash", "body", "first", "strings"]]


def remove_repeats(documents: DataFrame, text: str = "text", key: str = "doc_id", keep_bytes: bool = False) -> DataFrame:
    """``key``, n_bytes, n_removed, n_spans and kept_sha256 of every row; with ``keep_bytes`` also what is left."""
    spark = documents.sparkSession
    folder = fresh_dir(spark, "repeats")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{folder}/{name}")
        return spark.read.parquet(f"{folder}/{name}")

    texts = documents.select(F.col(key).alias("id"), F.coalesce(F.col(text).cast("string"), F.lit("")).alias("words"))
    texts = texts.withColumn("row", F.xxhash64("id", "words"))
    names = ["hash", "body", "first", "strings", "inside"]

    def cut(batches):
        for batch in batches:
            for part in slices(batch.column(1)):
                row, *found = passages(part)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(row + part.first)), *map(pa.array, found)], names=["row", *names])

    filed = kept(texts.select("row", "words").mapInArrow(cut, "row long, hash long, body long, first long, strings long, inside boolean"), "filed")
    again = (filed.groupBy("hash").agg(F.count("*").alias("n"), F.min("body").alias("low"), F.max("body").alias("high"), F.max("inside").alias("inside"))
             .where("n > 1 or inside").select("hash", (F.col("inside") | (F.col("low") < F.col("high"))).alias("differ")))
    again = kept(filed.drop("inside").join(again, "hash"), "again")

    # One of each different passage, dealt to shards by its hash.
    single = kept(again.where("differ").groupBy("hash", "body").agg(F.count("*").alias("copies"), F.min(F.struct("row", "first", "strings")).alias("at")), "single")
    groups = single.groupBy("hash").agg(F.ceil(F.count("*") / SHARD_PASSAGES).alias("shards"))
    shards = single.count() // SHARD_PASSAGES + 1
    dealt = single.join(groups, "hash").select(
        "hash", "body", "copies", "shards", F.col("at.row").alias("row"), F.col("at.first").alias("first"), F.col("at.strings").alias("strings"),
        F.pmod("hash", F.lit(shards)).alias("shard"), F.when(F.col("shards") > 1, F.xxhash64("hash", F.pmod("body", "shards"))).otherwise(0).alias("split"))
    passage = F.expr(f"substring(cast(words as binary), cast(first + 1 as int), cast(strings + {LENGTH - 1} as int))")
    dealt = dealt.join(texts.select("row", "words"), "row").select("hash", "body", "copies", "shards", "strings", "shard", "split", passage.alias("passage"))
    schema = "hash long, body long, first long, strings long"
    found = kept(dealt.groupBy("shard", "split").applyInPandas(search_shard, f"{schema}, key long, settled boolean"), "found")
    runs = found.where("key is not null").withColumn("range", F.floor((F.col("key") / 2.0**64 + 0.5) * shards))
    merged = runs.groupBy("range").applyInPandas(merge_shards, schema)
    inner = found.where("key is null").select("hash", "body", F.col("first").alias("skip"), F.col("strings").alias("length"))
    inner = inner.union(merged.select("hash", "body", "first", "strings"))

    whole = again.where("not differ").select("row", "first", "strings")
    partly = again.where("differ").join(inner, ["hash", "body"]).select("row", (F.col("first") + F.col("skip")).alias("first"), F.col("length").alias("strings"))
    spans = whole.union(partly).groupBy("row").agg(F.collect_set(F.struct("first", "strings")).alias("spans"))
    spans = spans.select("row", F.col("spans.first").alias("first"), F.col("spans.strings").alias("strings"))

    def strip(batches):
        for batch in batches:
            rows = []
            for part in slices(batch.column(1)):
                for i, own in enumerate(part.texts(), part.first):
                    first, strings = batch.column(2)[i].values, batch.column(3)[i].values
                    gone = np.zeros(len(own) + 1, np.int64)
                    if first is not None:
                        np.add.at(gone, first.to_numpy(), 1)
                        np.add.at(gone, first.to_numpy() + strings.to_numpy() + LENGTH - 1, -1)
                    gone = np.cumsum(gone)[:-1] > 0
                    left = np.frombuffer(own, np.uint8)[~gone].tobytes() if gone.any() else own
                    rows.append((len(own), len(own) - len(left), int((np.diff(gone, prepend=False) & gone).sum()), hashlib.sha256(left).hexdigest(), left))
            made = list(zip(*rows, strict=True))
            yield pa.RecordBatch.from_arrays([batch.column(0), *map(pa.array, made[:4 + keep_bytes])], names=[key, "n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"][:5 + keep_bytes])

    kind = documents.schema[key].dataType.simpleString()
    out = f"`{key}` {kind}, n_bytes long, n_removed long, n_spans long, kept_sha256 string" + ", kept binary" * keep_bytes
    return texts.join(spans, "row", "left").select("id", "words", "first", "strings").mapInArrow(strip, out)
