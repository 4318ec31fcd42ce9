"""Packs tokenised documents into fixed-size sequences over the histogram of their lengths.

Documents are tokenised and cut into full sequences and one rest. Packing looks only at
how many pieces there are of each length: lengths are placed longest first, each into the
packs that are shortest so far, as counts of packing patterns. Pieces are then numbered
within their length and take the place their number has in the patterns.

Null and empty texts hold the end token alone. Repeated rows are packed once each; ids may
be null or repeated, and two pieces are interchangeable only if all their columns agree.
"""

from __future__ import annotations

import os
import zlib

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from firmograph.llm.flattext import kept, slices
from firmograph.session import fresh_dir

WORDS_KEPT = 1_000_000
WORDS_A_CALL = 20_000
BYTES_A_CALL = 5_000_000
GROUP_ROWS = 512


class WordTokenizer:
    """Token ids of whole texts for byte-pair tokenizers that end words in ``</w>``.

    No token of these spans white space, so each distinct word is encoded once, and up to
    ``WORDS_KEPT`` words are remembered. Words that end in a comma or full stop reuse the
    word without it, and ASCII words the one in lower case, as the tokenizer does.
    """

    def __init__(self, file: str):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.encoder = Tokenizer.from_file(file)
        vocabulary = self.encoder.get_vocab()
        self.closing = np.zeros(max(vocabulary.values()) + 1, bool)
        self.closing[[i for word, i in vocabulary.items() if word.endswith("</w>")]] = True
        self.marks = {mark: self.encoder.encode(mark, add_special_tokens=False).ids for mark in ",."}
        self.forget()

    def forget(self) -> None:
        self.words = pa.array([], pa.large_string())
        self.ids, self.starts = np.zeros(0, np.uint32), np.zeros(1, np.int64)

    def remember(self, words: list[str], ids: np.ndarray, sizes: np.ndarray) -> None:
        self.words = pa.concat_arrays([self.words, pa.array(words, pa.large_string())])
        self.ids = np.concatenate([self.ids, ids.astype(np.uint32)])
        self.starts = np.concatenate([self.starts, self.starts[-1] + np.cumsum(sizes, dtype=np.int64)])

    def find(self, words: pa.Array, since: int = 0) -> np.ndarray:
        """The place of each word among those remembered from number ``since`` on; -1: none."""
        found = pc.fill_null(pc.index_in(words, value_set=self.words[since:]), -since - 1)
        return found.to_numpy().astype(np.int64) + since

    def encode(self, words: list[str]) -> None:
        """Encode new words; those made of letters alone all in one text, cut at their ends."""
        plain, other = [x for x in words if x.isalpha()], [x for x in words if not x.isalpha()]
        for at in range(0, len(plain), WORDS_A_CALL):
            some = plain[at:at + WORDS_A_CALL]
            ids = np.array(self.encoder.encode_batch_fast([" ".join(some)], add_special_tokens=False)[0].ids, np.uint32)
            ends = np.flatnonzero(self.closing[ids]) + 1
            if len(ends) == len(some):
                self.remember(some, ids, np.diff(ends, prepend=0))
            else:
                other += some
        for at in range(0, len(other), WORDS_A_CALL):
            some = other[at:at + WORDS_A_CALL]
            found = [x.ids for x in self.encoder.encode_batch_fast(some, add_special_tokens=False)]
            self.remember(some, np.array([i for x in found for i in x], np.uint32), np.array([len(x) for x in found]))

    def learn(self, words: pa.Array) -> np.ndarray:
        """The place of each distinct word among the remembered ones."""
        known = len(self.words)
        place = self.find(words)
        absent = np.flatnonzero(place < 0)
        new, stems = words.take(pa.array(absent)), []
        for word in new.to_pylist():
            stem = word[:-1] if word[-1:] in self.marks and word[:-1].isalpha() else word
            stems.append(stem.lower() if stem.isascii() and stem.isalpha() else stem)
        stems = pa.array(stems, pa.large_string()).dictionary_encode()
        at = self.find(stems.dictionary)
        unseen = np.flatnonzero(at < 0)
        fresh = stems.dictionary.take(pa.array(unseen))
        self.encode(fresh.to_pylist())
        at[unseen] = self.find(fresh, known)
        at = at[stems.indices.to_numpy()]
        made = pc.not_equal(new, stems.cast(pa.large_string()))
        if pc.any(made).as_py():
            at, other = at[made.to_numpy(zero_copy_only=False)], new.filter(made).to_pylist()
            mark = np.array([self.marks.get(word[-1:], [-1])[0] for word in other])
            plain = self.starts[at + 1] - self.starts[at]
            sizes = plain + (mark >= 0)
            inside = np.arange(sizes.sum()) - np.repeat(np.cumsum(sizes) - sizes, sizes)
            source = np.minimum(np.repeat(self.starts[at], sizes) + inside, len(self.ids) - 1)
            ids = np.where(inside < np.repeat(plain, sizes), self.ids[source], np.repeat(mark, sizes))
            self.remember(other, ids, sizes)
        place[absent] = self.find(new, known)
        return place

    def __call__(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """All ids in one array, and where each text's begin (and the last one's end)."""
        if len(self.words) > WORDS_KEPT:
            self.forget()
        split = pc.ascii_split_whitespace(pc.fill_null(texts.cast(pa.large_string()), ""))
        coded = split.flatten().dictionary_encode()
        word = self.learn(coded.dictionary)[coded.indices.to_numpy()] if len(coded) else np.zeros(0, np.int64)
        ends = np.concatenate([[0], np.cumsum(pc.list_value_length(split).to_numpy())])
        sizes = self.starts[word + 1] - self.starts[word]
        before = np.concatenate([[0], np.cumsum(sizes)])
        at = np.repeat(self.starts[word] - before[:-1], sizes) + np.arange(before[-1])
        return self.ids[at], before[ends]


def cut(documents: DataFrame, tokenizer: str, size: int, end_token: int, text: str, key: str) -> DataFrame:
    """One row per piece of each document: full sequences, and what is left."""
    schema = "doc_id long, start long, length long, ids_crc32 long, doc_tokens long"

    def run(batches):
        # Tasks that follow in the same process find the words that earlier ones learned.
        encode = kept(WordTokenizer, tokenizer)
        for batch in (x.slice(part.first, len(part)) for x in batches for part in slices(x.column(1), BYTES_A_CALL)):
            ids, bounds = encode(batch.column(1))
            rows = []
            for doc, a, b in zip(batch.column(0).to_pylist(), bounds[:-1].tolist(), bounds[1:].tolist(), strict=True):
                own = np.append(ids[a:b], np.uint32(end_token)).astype("<u4")
                rows += [(doc, at, min(size, len(own) - at), zlib.crc32(own[at:at + size]), len(own))
                         for at in range(0, len(own), size)]
            names = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
            yield pa.RecordBatch.from_arrays([pa.array(x, pa.int64()) for x in zip(*rows, strict=True)], names=names)
        pa.default_memory_pool().release_unused()

    return documents.select(F.col(key).cast("long"), F.col(text).cast("string")).mapInArrow(run, schema)


def pack(counts: dict[int, int], size: int) -> list[tuple[int, tuple[int, ...]]]:
    """Packing patterns (how many sequences, lengths within each) that place every piece."""
    room_left: list[dict[tuple[int, ...], int]] = [{} for _ in range(size + 1)]

    def put(room: int, pattern: tuple[int, ...], n: int) -> None:
        room_left[room][pattern] = room_left[room].get(pattern, 0) + n

    for length in sorted(counts, reverse=True):
        left, room = counts[length], size
        while left:
            while room >= length and not room_left[room]:
                room -= 1
            if room < length:
                put(size - length, (length,), left)
                break
            pattern, n = room_left[room].popitem()
            used = min(left, n)
            if n > used:
                put(room, pattern, n - used)
            put(room - length, (*pattern, length), used)
            left -= used
    return [(n, pattern) for packs in room_left for pattern, n in sorted(packs.items())]


def places(patterns: list[tuple[int, tuple[int, ...]]]) -> np.ndarray:
    """By length and first rank: rows of length, first rank, pieces a sequence, first sequence, offset."""
    rows, ranks, sequence = [], {}, 0
    for n, pattern in patterns:
        offset = 0
        for length in dict.fromkeys(pattern):
            times = pattern.count(length)
            rows.append((length, ranks.get(length, 0), times, sequence, offset))
            ranks[length] = ranks.get(length, 0) + n * times
            offset += length * times
        sequence += n
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def ranked(pieces: DataFrame, total: int) -> DataFrame:
    """``pieces`` with their number within their length, counted from 0.

    Each length is split into groups of about ``GROUP_ROWS``, so that a length that holds
    most pieces is still sorted by many tasks.
    """
    group = F.pmod(F.xxhash64("doc_id", "start", "ids_crc32"), F.lit(total // GROUP_ROWS + 1))
    pieces = pieces.withColumn("part", group)
    before = Window.partitionBy("length").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    first = (pieces.groupBy("length", "part").agg(F.count("*").alias("n"))
             .select("length", "part", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("first")))
    inside = Window.partitionBy("length", "part").orderBy("doc_id", "start", "ids_crc32", "doc_tokens")
    return (pieces.withColumn("at", F.row_number().over(inside)).join(first, ["length", "part"])
            .withColumn("rank", F.col("first") + F.col("at") - 1).drop("part", "at", "first"))


def pack_documents(documents: DataFrame, tokenizer: str, size: int = 2048, end_token: int = 1, text: str = "text",
                   key: str = "doc_id") -> DataFrame:
    """Each piece with its sequence and its offset there.

    ``tokenizer`` is a file that every executor can read. The pieces (no texts) are written
    once to the shared folder. At most ``size`` counts reach the driver.
    """
    spark = documents.sparkSession
    path = f"{fresh_dir(spark, 'pieces')}/pieces"
    cut(documents, tokenizer, size, end_token, text, key).write.parquet(path)
    pieces = spark.read.parquet(path)
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}
    table = places(pack(counts, size))
    span = max(counts.values(), default=0) + 1
    starts = table[:, 0] * span + table[:, 1]

    def place(batches):
        for batch in batches:
            length, rank = (batch.column(n).to_numpy() for n in ("length", "rank"))
            _, first, times, sequence, offset = table[np.searchsorted(starts, length * span + rank, "right") - 1].T
            turn = rank - first
            out = [*batch.columns[:-1], pa.array(sequence + turn // times), pa.array(offset + turn % times * length)]
            yield pa.RecordBatch.from_arrays(out, names=[*batch.schema.names[:-1], "sequence_id", "offset"])

    order = ["doc_id", "start", "length", "ids_crc32", "doc_tokens"]
    numbered = ranked(pieces, sum(counts.values())).select(*order, "rank")
    return numbered.mapInArrow(place, ", ".join(f"{c} long" for c in [*order, "sequence_id", "offset"]))
