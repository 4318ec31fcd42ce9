"""Arrow text columns as flat UTF-8 bytes: words, hashes and counts without Python strings.

Texts reach a task as Arrow batches. The helpers cut a batch into slices of about a
quarter of a megabyte, so working memory stays small whatever the batch holds (a text longer
than that is a slice of its own), and hash words or whole spans with a few NumPy passes.

Nulls count as empty texts. Words are maximal runs of bytes other than space and
0x09-0x0D, which in UTF-8 equals the same rule on code points.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import lru_cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

SLICE_BYTES = 1 << 18
MULTIPLIER = 0x9E3779B97F4A7C15 | 1
INVERSE = pow(MULTIPLIER, -1, 1 << 64)

BYTE_KEYS = np.random.default_rng(20240607).integers(1, 1 << 63, 256, dtype=np.uint64) * np.uint64(2) + np.uint64(1)
BYTE_KEYS_LOWER = BYTE_KEYS.copy()
BYTE_KEYS_LOWER[65:91] = BYTE_KEYS[97:123]

IS_SPACE = np.zeros(256, bool)
IS_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True


@dataclass
class Slice:
    """Some rows of a batch: text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def texts(self) -> list[bytes]:
        raw = self.data.tobytes()
        return [raw[a:b] for a, b in zip(self.offsets[:-1].tolist(), self.offsets[1:].tolist(), strict=True)]


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The column in slices of at most ``limit`` bytes, or of one longer text."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    _, ends, data = column.buffers()
    offsets = np.frombuffer(ends, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    at = 0
    while at < len(column):
        to = max(at + 1, int(np.searchsorted(offsets, offsets[at] + limit, "right")) - 1)
        yield Slice(at, data[offsets[at]:offsets[to]], offsets[at:to + 1] - offsets[at])
        at = to


@lru_cache(maxsize=1)
def kept(make: Callable, *arguments):
    """What ``make`` returns, kept by a Python process for its next tasks until one maps texts."""
    return make(*arguments)


def map_texts(frame: DataFrame, text: str, function: Callable[[Slice], list], fields: list[T.StructField],
              keep: list[str]) -> DataFrame:
    """The columns ``keep`` of every row, and after them ``fields``, made from its text.

    ``function`` gets a slice and returns one array per field, with a value per text. A kept
    column that has a field's name is replaced by it.
    """
    new = {f.name for f in fields}
    source = frame.select(F.col(text).cast("string").alias("__text"), *[c for c in keep if c not in new])
    schema = T.StructType([*source.schema.fields[1:], *fields])

    def run(batches):
        kept.cache_clear()
        for batch in batches:
            made = [function(part) for part in slices(batch.column(0))]
            if made:
                new = [pa.chunked_array([pa.array(part[i]) for part in made]).combine_chunks() for i in range(len(fields))]
                yield pa.RecordBatch.from_arrays([*batch.columns[1:], *new], names=schema.names)
        # The process stays for later tasks, which may need the memory elsewhere.
        pa.default_memory_pool().release_unused()

    return source.mapInArrow(run, schema)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (an invertible finaliser)."""
    h = h ^ (h >> np.uint64(31))
    h = h * np.uint64(0x7FB5D329728EA185)
    h = h ^ (h >> np.uint64(27))
    h = h * np.uint64(0x81DADEF4BC2DD44D)
    return h ^ (h >> np.uint64(33))


_powers: dict[int, np.ndarray] = {}


def powers(base: int, count: int) -> np.ndarray:
    """base**0 ... base**(count - 1), modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < count:
        known = np.full(max(count, SLICE_BYTES + 2), base, np.uint64)
        known[0] = 1
        known = np.multiply.accumulate(known)
        if count <= SLICE_BYTES + 2:
            _powers[base] = known
    return known[:count]


class SpanHasher:
    """64-bit hashes of any spans of a byte array, from one prefix sum over it."""

    def __init__(self, data: np.ndarray, keys: np.ndarray = BYTE_KEYS):
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(keys[data] * powers(MULTIPLIER, len(data)), out=self.sums[1:])
        self.back = powers(INVERSE, len(data) + 1)

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self.sums[ends] - self.sums[starts]) * self.back[starts] + (ends - starts).astype(np.uint64))


def words(part: Slice, apart: np.ndarray = IS_SPACE) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and the row it belongs to; ``apart`` tells which bytes separate."""
    inside = ~apart[part.data]
    edge = np.zeros(len(part.data) + 1, bool)
    edge[part.offsets] = True
    starts = inside.copy()
    starts[1:] &= ~inside[:-1] | edge[1:-1]
    ends = inside
    ends[:-1] &= ~inside[1:] | edge[1:-1]
    starts = np.flatnonzero(starts)
    return starts, np.flatnonzero(ends) + 1, np.searchsorted(part.offsets, starts, "right") - 1


def lines(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (texts split at line feeds), and the row it belongs to."""
    breaks = np.flatnonzero(part.data == 10)
    starts = np.concatenate([part.offsets[:-1], breaks + 1])
    rows = np.concatenate([np.arange(len(part)), np.searchsorted(part.offsets, breaks, "right") - 1])
    order = np.lexsort((starts, rows))
    starts, rows = starts[order], rows[order]
    last = np.append(rows[1:] != rows[:-1], True)[:len(rows)]
    return starts, np.where(last, part.offsets[rows + 1], np.append(starts[1:] - 1, 0)[:len(rows)]), rows


def repeated(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Which hashes appeared earlier in the same row."""
    _, first = np.unique(mix(hashes + rows.astype(np.uint64)), return_index=True)
    again = np.ones(len(hashes), bool)
    again[first] = False
    return again


def word_ngrams(hashes: np.ndarray, rows: np.ndarray, n: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``n`` successive words of one row, and the index of their first word."""
    count = max(0, len(hashes) - n + 1)
    whole = np.flatnonzero(rows[:count] == rows[n - 1:n - 1 + count])
    h = np.zeros(len(whole), np.uint64)
    for i in range(n):
        h = mix(h * np.uint64(MULTIPLIER) + hashes[whole + i])
    return h, whole


def between(marks: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """How many ``marks`` are set from each start to its end."""
    sums = np.concatenate([[0], np.cumsum(marks, dtype=np.int64)])
    return sums[ends] - sums[starts]


CHUNKS = 64


def bucket_totals(frame: DataFrame, text: str, buckets: Callable[[Slice], np.ndarray], size: int) -> np.ndarray:
    """How often ``buckets`` names each of ``size`` numbers (a multiple of 64), over all texts.

    Every task counts in a table of its own; the tables are added in parts by other tasks,
    one at a time, and only one table reaches the driver.
    """
    schema = "chunk int, counts binary"

    def batch_of(chunks, counts):
        return pa.RecordBatch.from_arrays([pa.array(chunks, pa.int32()), pa.array(counts, pa.binary())], names=["chunk", "counts"])

    def count(batches):
        counts = np.zeros(size, np.uint32)
        for batch in batches:
            for part in slices(batch.column(0)):
                np.add.at(counts, buckets(part), np.uint32(1))
        yield batch_of(range(CHUNKS), [x.astype("<u4").tobytes() for x in np.split(counts, CHUNKS)])

    def add(batches):
        sums: dict[int, np.ndarray] = {}
        for batch in batches:
            for chunk, counts in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist(), strict=True):
                sums[chunk] = sums.get(chunk, 0) + np.frombuffer(counts, "<u4").astype(np.int64)
        yield batch_of(list(sums), [x.tobytes() for x in sums.values()])

    parts = frame.select(F.col(text).cast("string")).mapInArrow(count, schema).repartition("chunk").mapInArrow(add, schema)
    total = np.zeros((CHUNKS, size // CHUNKS), np.int64)
    for r in parts.collect():
        total[r["chunk"]] = np.frombuffer(r["counts"], np.int64)
    return total.ravel()
