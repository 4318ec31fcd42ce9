"""Ranked search for whole texts: a compressed quadtree over terms and documents, searched best first.

A task reads its documents into shards. A shard is a grid with a row for each term of the items
and a column for each document; a cell holds what the term adds to the document's score. A
quadtree over the grid keeps the largest value under each of its nodes, and nodes without any
cell are left out (a K2-treap). For an item, the paths of its terms' rows descend together over
ranges of documents: the sum of their largest values bounds every score in the range, ranges with
the highest bounds are split first, and those that can't reach the best documents so far never are.

Terms are runs of ASCII letters and digits and of characters beyond ASCII; only A to Z are
lower-cased. They are told apart by 64-bit hashes. Null and empty texts have none. Each item and
each document is answered on its own, so ids may be null or repeated; a null id comes last among equal scores.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F

from firmograph.llm.flattext import BYTE_KEYS_LOWER, Slice, SpanHasher, slices, words
from firmograph.session import fresh_dir

APART = np.zeros(256, bool)
for _first, _last in ((0x00, 0x2F), (0x3A, 0x40), (0x5B, 0x60), (0x7B, 0x7F)):
    APART[_first:_last + 1] = True

#: A shard ends after so many documents or cells; a task works on one shard at a time.
SHARD_DOCUMENTS, SHARD_CELLS = 1 << 14, 1 << 20
#: Items are searched in blocks of so many characters, each in a pass over the documents.
BLOCK_CHARACTERS = 4_000_000
PARTS = 64
BITS_SET = np.array([bin(i).count("1") for i in range(16)], np.int32)


def terms(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """The hash of every term, and the row it belongs to."""
    starts, ends, rows = words(part, APART)
    return SpanHasher(part.data, BYTE_KEYS_LOWER)(starts, ends), rows


@dataclass(frozen=True)
class Items:
    """A block of items: per item the numbers of its distinct terms, and how often it has each."""

    keys: list[int | None]
    vocabulary: np.ndarray
    terms: list[np.ndarray]
    times: list[np.ndarray]

    def cells(self, part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        """Row, term and occurrences for each term of the items in each text, and all terms a text has."""
        hashes, rows = terms(part)
        size = np.bincount(rows, minlength=len(part))
        number = np.minimum(np.searchsorted(self.vocabulary, hashes), len(self.vocabulary) - 1)
        known = self.vocabulary[number] == hashes
        pairs, times = np.unique(rows[known] * len(self.vocabulary) + number[known], return_counts=True)
        return pairs // len(self.vocabulary), pairs % len(self.vocabulary), times, size


def block_of(rows: list[Row]) -> Items | None:
    """The items of rows (key, text); None if they have no term."""
    found = [terms(part) for part in slices(pa.array([r[1] for r in rows], pa.large_string()), 1 << 62)]
    hashes, place = found[0]
    vocabulary, number = np.unique(hashes, return_inverse=True)
    own = [np.unique(number[place == i], return_counts=True) for i in range(len(rows))]
    return Items([r[0] for r in rows], vocabulary, [t for t, _ in own], [n for _, n in own]) if len(vocabulary) else None


@dataclass(frozen=True)
class Corpus:
    """Documents with a term, all their terms with repeats, and each term's weight."""

    documents: int
    length: int
    weights: np.ndarray

    def values(self, term: np.ndarray, times: np.ndarray, size: np.ndarray) -> np.ndarray:
        """What terms add to the scores of documents that hold them so many times among ``size`` terms."""
        drag = 75 + 25 * size * self.documents // self.length
        return self.weights[term] * (1_000_000_000 * times // (1000 * times + 12 * drag))


def corpus_of(documents: DataFrame, items: Items, text: str) -> Corpus:
    """Counts over all documents; only those of the items' terms are gathered."""
    count = len(items.vocabulary)

    def run(batches):
        totals = np.zeros(count + 2, np.int64)
        for batch in batches:
            for part in slices(batch.column(0)):
                _, term, _, size = items.cells(part)
                totals[:count] += np.bincount(term, minlength=count)
                totals[count:] += np.count_nonzero(size), size.sum()
        place = np.flatnonzero(totals)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(totals[place])], names=["place", "total"])

    totals = np.zeros(count + 2, np.int64)
    for r in documents.select(F.col(text).cast("string")).mapInArrow(run, "place long, total long").groupBy("place").agg(F.sum("total").alias("total")).collect():
        totals[r["place"]] = r["total"]
    n = int(totals[count])
    weights = [math.floor(1000 * math.log((2 * n + 2) / (2 * df + 1))) for df in totals[:count].tolist()]
    return Corpus(n, int(totals[count + 1]), np.array(weights, np.int64))


def spread(x: np.ndarray) -> np.ndarray:
    """The bits of numbers below 2**32, each moved to twice its place."""
    for shift, mask in ((16, 0x0000FFFF0000FFFF), (8, 0x00FF00FF00FF00FF), (4, 0x0F0F0F0F0F0F0F0F), (2, 0x3333333333333333), (1, 0x5555555555555555)):
        x = (x | x << shift) & mask
    return x


class Treap:
    """The quadtree of one shard.

    ``inside`` has a bit for each of a node's four quarters that isn't empty; their nodes follow
    one another from ``first`` on. The last node stands for every empty quarter.
    """

    def __init__(self, row: np.ndarray, column: np.ndarray, value: np.ndarray, side: int):
        self.depth = max(1, (side - 1).bit_length())
        code = spread(row) << 1 | spread(column)
        order = np.argsort(code)
        code, peak = code[order], value[order]
        levels = [(peak, np.zeros(len(peak), np.uint8), np.zeros(len(peak), np.int64))]
        for _ in range(self.depth):
            above = code >> 2
            first = np.flatnonzero(np.append(True, above[1:] != above[:-1]))
            peak = np.maximum.reduceat(peak, first)
            levels.append((peak, np.bitwise_or.reduceat((1 << (code & 3)).astype(np.uint8), first), first))
            code = above[first]
        levels.reverse()
        starts = np.cumsum([len(x) for x, _, _ in levels])
        self.peak = np.concatenate([*(x for x, _, _ in levels), [0]])
        self.inside = np.concatenate([*(x for _, x, _ in levels), [0]]).astype(np.uint8)
        self.first = np.concatenate([*(x + start for (_, _, x), start in zip(levels, starts, strict=True)), [0]]).astype(np.int32)

    def quarters(self, nodes: np.ndarray, quarter: np.ndarray) -> np.ndarray:
        inside = self.inside[nodes]
        below = self.first[nodes] + BITS_SET[inside & ((1 << quarter) - 1)]
        return np.where(inside >> quarter & 1, below, len(self.peak) - 1)

    def best(self, rows: np.ndarray, times: np.ndarray, count: int, least: int) -> tuple[np.ndarray, np.ndarray]:
        """Columns and scores of the ``count`` best columns, the first of equal ones, that score ``least`` or more."""
        nodes, level, column = np.zeros((1, len(rows)), np.int64), np.zeros(1, np.int64), np.zeros(1, np.int64)
        bound = self.peak[nodes] @ times
        found, scores, width = np.zeros(0, np.int64), np.zeros(0, np.int64), 16
        while True:
            open_ = np.flatnonzero(bound >= least)
            if not len(open_):
                return found, scores
            if len(open_) > width:
                open_ = open_[np.argsort(-bound[open_], kind="stable")]
            now, later = open_[:width], open_[width:]
            side = rows >> (self.depth - 1 - level[now])[:, None] & 1
            halves = [self.quarters(nodes[now], side << 1 | half) for half in (0, 1)]
            made = np.concatenate(halves)
            made_level, made_column = np.tile(level[now] + 1, 2), np.concatenate([column[now] << 1, column[now] << 1 | 1])
            made_bound = self.peak[made] @ times
            done = (made_level == self.depth) & (made_bound >= least)
            if done.any():
                found, scores = np.append(found, made_column[done]), np.append(scores, made_bound[done])
                order = np.lexsort((found, -scores))[:count]
                found, scores = found[order], scores[order]
                if len(found) == count:
                    least = max(least, int(scores[-1]))
            going = made_level < self.depth
            nodes, level = np.concatenate([nodes[later], made[going]]), np.append(level[later], made_level[going])
            column, bound = np.append(column[later], made_column[going]), np.append(bound[later], made_bound[going])
            width = min(2 * width, 4096)


class Search:
    """The best documents of each item among those seen so far."""

    def __init__(self, items: Items, corpus: Corpus, count: int, shard: int):
        self.items, self.corpus, self.count, self.shard = items, corpus, count, shard
        none = np.zeros(0, np.int64)
        self.best = [(none, none, none)] * len(items.keys)
        self.clear()

    def clear(self) -> None:
        self.cells: list[tuple[np.ndarray, np.ndarray, np.ndarray]] = []
        self.keys: list[np.ndarray] = []
        self.documents = self.size = 0

    def add(self, part: Slice, keys: np.ndarray) -> None:
        """Put texts into the shard; ``keys`` has a row (key, whether it is null) for each."""
        row, term, times, size = self.items.cells(part)
        self.cells.append((row + self.documents, term, self.corpus.values(term, times, size[row])))
        self.keys.append(keys)
        self.documents, self.size = self.documents + len(part), self.size + len(row)
        if self.documents >= self.shard or self.size >= SHARD_CELLS:
            self.search()

    def search(self) -> None:
        """Search the shard for all items, and begin a new one."""
        if self.size:
            keys = np.concatenate(self.keys)
            order = np.lexsort(keys.T)
            column = np.empty(len(order), np.int64)
            column[order] = np.arange(len(order))
            row, term, value = (np.concatenate(x) for x in zip(*self.cells, strict=True))
            treap = Treap(term, column[row], value, max(len(order), len(self.items.vocabulary)))
            for i, (own, times) in enumerate(zip(self.items.terms, self.items.times, strict=True)):
                scores, key, void = self.best[i]
                found, new = treap.best(own, times, self.count, int(scores[-1]) if len(scores) == self.count else 1)
                scores, key, void = np.append(scores, new), np.append(key, keys[order[found], 0]), np.append(void, keys[order[found], 1])
                top = np.lexsort((key, void, -scores))[:self.count]
                self.best[i] = scores[top], key[top], void[top]
        self.clear()


def search_block(documents: DataFrame, items: Items, count: int, text: str, key: str, shard: int) -> DataFrame:
    """The ``count`` best documents of each item of a block."""
    corpus = corpus_of(documents, items, text)

    def run(batches):
        search = Search(items, corpus, count, shard)
        for batch in batches:
            ids = batch.column(0)
            keys = np.stack([ids.fill_null(0).to_numpy(), ids.is_null().to_numpy(zero_copy_only=False).astype(np.int64)], 1)
            for part in slices(batch.column(1)):
                search.add(part, keys[part.first:part.first + len(part)])
        search.search()
        place = np.repeat(np.arange(len(items.keys)), [len(x) for x, _, _ in search.best])
        scores, found, void = (np.concatenate(x) for x in zip(*search.best, strict=True))
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array([items.keys[i] for i in place.tolist()], pa.int64()),
                                          pa.array(found, pa.int64(), mask=void > 0), pa.array(scores)], names=["place", "item_id", "doc_id", "score"])

    found = documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, "place long, item_id long, doc_id long, score long")
    order = [F.desc("score"), F.asc_nulls_last("doc_id")]
    # Every task names its best for each item: these are thinned in parts first, as there may be very many tasks.
    part = Window.partitionBy("place", F.pmod(F.xxhash64("doc_id", "score"), F.lit(PARTS))).orderBy(*order)
    thinned = found.withColumn("rank", F.row_number().over(part)).where(F.col("rank") <= count)
    ranked = thinned.withColumn("rank", F.row_number().over(Window.partitionBy("place").orderBy(*order)))
    return ranked.where(F.col("rank") <= count).select("item_id", "rank", "doc_id", "score")


def search(documents: DataFrame, items: DataFrame, count: int = 20, text: str = "text", key: str = "doc_id", item_text: str = "text",
           item_key: str = "item_id", shard: int = SHARD_DOCUMENTS, block_size: int = BLOCK_CHARACTERS) -> DataFrame:
    """item_id, rank, doc_id and score of the ``count`` documents that score highest for each item, those above 0.

    Reads the documents twice for each block of ``block_size`` characters of items. Keys are
    whole numbers. ``shard`` is how many documents a grid may hold; results don't depend on either.
    """
    spark, folder = documents.sparkSession, fresh_dir(documents.sparkSession, "ranked")
    spark.createDataFrame([], "item_id long, rank int, doc_id long, score long").write.parquet(f"{folder}/block=none")
    block, size = [], 0

    def finish() -> None:
        ready = block_of(block) if block else None
        if ready:
            search_block(documents, ready, count, text, key, shard).write.parquet(f"{folder}/block={len(blocks)}")
            blocks.append(len(blocks))

    blocks: list[int] = []
    for row in items.select(F.col(item_key).cast("long"), F.col(item_text).cast("string")).toLocalIterator():
        block.append(row)
        size += len(row[1] or "")
        if size >= block_size:
            finish()
            block, size = [], 0
    finish()
    return spark.read.parquet(folder).drop("block")
