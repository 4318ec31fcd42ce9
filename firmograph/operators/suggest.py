"""Suggestions from the segments of companies: companies for clients, and terms for dictionaries."""

from __future__ import annotations

import json

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T
from pyspark.sql.pandas.types import to_arrow_schema

from firmograph.operators.rules import Rule
from firmograph.session import fresh_dir

# Keywords that fit into the bits of a long.
WORD = 64
# Wanted and held sets that are compared in one group, and in one step of it.
WANTED_ROWS, HELD_ROWS = 1 << 16, 1 << 17
WANTED_STEP, FIRST_HELD_STEP, HELD_STEP = 512, 32, 4096


def _marked(rows: DataFrame, known: list[str]) -> DataFrame:
    """``ico``, how many keywords it has, and the ``known`` ones as bits of ``m0``, ``m1``, ...; repeats and nulls don't count.

    Rows without a known keyword are left out.
    """
    keywords = F.array_distinct(F.filter("keywords", lambda k: k.isNotNull()))
    zero = F.lit(0).cast("long")

    def mask(part: list[str]) -> Column:
        # The highest bit of a long is its sign.
        values = {k: 1 << n if n < WORD - 1 else -1 << n for n, k in enumerate(part)}
        bits = F.from_json(F.lit(json.dumps(values)), "map<string,long>")
        return F.aggregate(keywords, zero, lambda all_, k: all_.bitwiseOR(F.coalesce(F.element_at(bits, k), zero)))

    parts = [known[i:i + WORD] for i in range(0, max(1, len(known)), WORD)]
    names = [f"m{i}" for i in range(len(parts))]
    each = rows.select("ico", F.size(keywords).alias("size"), *[mask(part).alias(name) for part, name in zip(parts, names, strict=True)])
    each = each.where(" or ".join(f"{name} <> 0" for name in names))
    return each.groupBy("ico").agg(F.first("size").alias("size"), *[F.bit_or(name).alias(name) for name in names])


def _shared(left: list, right: list, kind: np.dtype) -> np.ndarray:
    """How many bits are set on both sides, over all words."""
    return sum(np.bitwise_count(x & y).astype(kind, copy=False) for x, y in zip(left, right, strict=True))


def nearest_sets(wanted: pa.Table, held: pa.Table, count: int) -> pa.Table:
    """For each wanted set, the held sets to which its ``count`` most similar companies belong.

    Held sets are met in the order of their smallest company number, ``first``. Of equally similar
    sets the earlier one is better, so a later one matters only if it beats the worst of ``count`` others.
    Wanted sets that are alike are compared together, with those held sets that any of them can need.
    """
    words = sum(name.startswith("m") for name in wanted.column_names)
    held, wanted = held.sort_by("first"), wanted.sort_by([(name, "ascending") for name in ("size", *[f"m{i}" for i in range(words)])])
    left, right = ([t[f"{side}{i}"].to_numpy().view(np.uint64) for i in range(words)] for t, side in ((wanted, "m"), (held, "h")))
    size, held_size, companies = (x.to_numpy().astype(np.int64) for x in (wanted["size"], held["held_size"], held["n"]))
    kind = np.min_scalar_type(WORD * words)
    sizes = np.arange(held_size.max(initial=0) + 1)
    parts = []
    for start in range(0, len(size), WANTED_STEP):
        own, masks = size[start:start + WANTED_STEP], [x[start:start + WANTED_STEP] for x in left]
        some, every = [np.bitwise_or.reduce(x) for x in masks], [np.bitwise_and.reduce(x) for x in masks]
        worst = np.zeros(len(own))
        row, at, shared, score = np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0, np.int64), np.zeros(0)
        first, step = 0, FIRST_HELD_STEP
        while first < len(held_size):
            # So many keywords must be shared to beat the worst, by size of the held set.
            least = np.minimum(np.floor(worst * (own + sizes[:, None]) / (1 + worst) + 1e-6) + 1, np.iinfo(kind).max).astype(kind)
            part = slice(first, first + step)
            usable = _shared(some, [y[part] for y in right], kind)
            missing = _shared(every, [~y[part] for y in right], kind)
            lowest = least.min(axis=1)[held_size[part]]
            part = first + np.flatnonzero((usable >= lowest) & (own.max() - missing >= lowest))
            both = _shared(masks, [y[part, None] for y in right], kind)
            place, new = np.divmod(np.flatnonzero(both >= least[held_size[part]]), len(own))
            common = both[place, new].astype(np.int64)
            row, at, shared = np.concatenate([row, new]), np.concatenate([at, part[place]]), np.concatenate([shared, common])
            score = shared / (own[row] + held_size[at] - shared)
            order = np.lexsort((at, -score, row))
            row = row[order]
            best = np.arange(len(row)) - np.searchsorted(row, row) < count
            row, at, shared, score = row[best], at[order][best], shared[order][best], score[order][best]
            ends = np.searchsorted(row, np.arange(len(own) + 1))
            full = np.diff(ends) == count
            worst[full] = score[ends[1:][full] - 1]
            first, step = first + step, min(2 * step, HELD_STEP)
        # Where more similar sets have enough companies, a set isn't needed.
        before = np.cumsum(companies[at]) - companies[at]
        turns = np.flatnonzero(np.diff(row, prepend=-1) | (np.diff(score, prepend=-1) != 0))
        alike = turns[np.searchsorted(turns, np.arange(len(row)), "right") - 1] if len(row) else turns
        needed = before[alike] - before[ends[row]] < count
        parts.append((row[needed] + start, at[needed], shared[needed], score[needed]))
    row, at, shared, score = (np.concatenate(x) for x in zip(*parts, strict=True))
    columns = {name: wanted[name].take(pa.array(row)) for name in wanted.column_names if name not in ("block", "chunk")}
    columns |= {f"h{i}": held[f"h{i}"].take(pa.array(at)) for i in range(words)}
    return pa.table(columns | {"n_shared": pa.array(shared, pa.int32()), "score": pa.array(score)})


def similar_sets(wanted: DataFrame, held: DataFrame, count: int) -> DataFrame:
    """Pairs of each wanted set and the held sets to which its ``count`` most similar companies belong.

    All pairs are compared, as bits: in groups of a block of wanted and a chunk of held sets, which
    are spread over all tasks. Their number is that of different sets, not of companies.
    """
    tasks = int(wanted.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    blocks, chunks = max(tasks, wanted.count() // WANTED_ROWS + 1), held.count() // HELD_ROWS + 1
    part = lambda columns, n: F.pmod(F.xxhash64(*columns), F.lit(n)).cast("int")
    each = lambda n: F.explode(F.sequence(F.lit(0), F.lit(n - 1)))
    masks = [c for c in held.columns if c not in ("held_size", "n", "first")]
    left = wanted.withColumn("block", part(wanted.columns, blocks)).withColumn("chunk", each(chunks))
    right = held.withColumn("chunk", part(masks, chunks)).withColumn("block", each(blocks))
    fields = [*wanted.schema.fields, *[held.schema[m] for m in masks], T.StructField("n_shared", T.IntegerType()), T.StructField("score", T.DoubleType())]
    schema = T.StructType(fields)
    empty = to_arrow_schema(schema).empty_table()

    def run(wanted: pa.Table, held: pa.Table) -> pa.Table:
        return nearest_sets(wanted, held, count) if len(wanted) and len(held) else empty

    # Few rows make very many pairs here, so their bytes don't tell how many tasks are needed.
    key = ["block", "chunk"]
    return left.repartition(tasks, *key).groupBy(*key).cogroup(right.repartition(tasks, *key).groupBy(*key)).applyInArrow(run, schema)


def client_matches(clients: DataFrame, companies: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` companies whose segments are most like those each client looks for.

    Both tables have ``ico``, each number once, and ``keywords``, which come from a dictionary: the
    distinct ones of all companies are numbered by the driver. Similarity is the number of shared
    keywords over that of all keywords of either; a client never matches its own number. Companies
    and clients with equal keywords are compared once, and of each group only its smallest numbers are kept.
    """
    spark, path = clients.sparkSession, fresh_dir(clients.sparkSession, "client-matches")

    def kept(frame: DataFrame, name: str) -> DataFrame:
        frame.write.parquet(f"{path}/{name}")
        return spark.read.parquet(f"{path}/{name}")

    companies = kept(companies.select("ico", "keywords"), "companies")
    # Rare ones last: they are the highest bits, by which sets are sorted.
    known = [r[0] for r in companies.select(F.explode("keywords").alias("keyword")).where("keyword is not null")
             .groupBy("keyword").count().orderBy(F.desc("count"), "keyword").collect()]
    sets, clients = _marked(companies, known), _marked(clients, known).withColumnRenamed("ico", "client_ico")
    wanted = clients.columns[1:]
    masks = [f"h{m[1:]}" for m in wanted[1:]]
    sets = sets.toDF("ico", "held_size", *masks)

    # One company more than asked for, as one may be the client itself.
    smallest = sets.withColumn("place", F.row_number().over(Window.partitionBy("held_size", *masks).orderBy("ico"))).where(F.col("place") <= k + 1)
    held = kept(smallest.groupBy("held_size", *masks).agg(F.sort_array(F.collect_list("ico")).alias("icos")), "held")
    groups = held.select("held_size", *masks, F.size("icos").alias("n"), F.col("icos")[0].alias("first"))
    pairs = similar_sets(kept(clients.select(wanted).distinct(), "wanted"), groups, k + 1)

    found = F.transform("icos", lambda ico: F.struct((-F.col("score")).alias("order"), ico.alias("ico"), "n_shared", "score"))
    best = pairs.join(held, masks).groupBy(*wanted).agg(F.slice(F.sort_array(F.flatten(F.collect_list(found))), 1, k + 1).alias("best"))
    others = F.slice(F.filter("best", lambda b: b["ico"] != F.col("client_ico")), 1, k)
    return clients.join(best, wanted).select("client_ico", F.posexplode(others).alias("at", "b")) \
        .select("client_ico", (F.col("at") + 1).alias("rank"), "b.ico", "b.n_shared", "b.score")


def term_suggestions(classified: DataFrame, rules: list[Rule], k: int = 20) -> DataFrame:
    """Per segment, the ``k`` words most typical of its companies that its terms don't cover yet.

    ``classified`` has ``haystack`` and ``keywords``. Words are ranked by the log-likelihood ratio of
    the four counts of companies with or without segment and word.
    """
    spark, path = classified.sparkSession, f"{fresh_dir(classified.sparkSession, 'term-suggestions')}/words"
    # Each company also has the word '', which counts companies. Counting by whole keyword list first
    # keeps a company with many words from repeating them per keyword.
    words = F.explode(F.array_distinct(F.split(F.concat(F.lit(" "), "haystack"), " "))).alias("word")
    classified.select("keywords", words).groupBy("keywords", "word").agg(F.count("*").alias("n")).write.parquet(path)
    counted = spark.read.parquet(path)
    companies = counted.where("word = ''").agg(F.coalesce(F.sum("n"), F.lit(0))).first()[0]
    both = counted.select(F.explode("keywords").alias("keyword"), "word", "n").groupBy("keyword", "word").agg(F.sum("n").alias("n_companies"))
    with_word = counted.where("word <> ''").groupBy("word").agg(F.sum("n").alias("n_word"))
    with_segment = both.where("word = ''").select("keyword", F.col("n_companies").alias("n_segment"))
    terms: dict[str, list[str]] = {}
    for rule in rules:
        terms.setdefault(rule.keyword, []).extend(rule.terms)
    covered = spark.createDataFrame(list(terms.items()), "keyword string, terms array<string>")

    n, segment, word = F.col("n_companies"), F.col("n_segment"), F.col("n_word")
    typical = n * (companies - segment) > (word - n) * segment
    cells = [(n, segment, word), (segment - n, segment, companies - word), (word - n, companies - segment, word),
             (companies - segment - word + n, companies - segment, companies - word)]
    parts = [F.when(o > 0, o * F.ln(o * F.lit(float(companies)) / (a.cast("double") * b))).otherwise(0.0) for o, a, b in cells]
    found = both.join(with_word, "word").join(with_segment, "keyword").where(typical).join(covered, "keyword") \
        .where(~F.exists("terms", lambda t: F.contains(F.col("word"), t)))
    found = found.withColumn("score", 2 * (parts[0] + parts[1] + parts[2] + parts[3]))
    best = Window.partitionBy("keyword").orderBy(F.desc("score"), "word")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select("keyword", "rank", "word", "n_companies", "score")
