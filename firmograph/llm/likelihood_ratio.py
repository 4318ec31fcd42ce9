"""Keeps documents that look more like trusted text than like the raw corpus.

Words and word pairs are hashed into a fixed number of buckets and counted twice: over all
documents, and over those that pass strict rules (the trusted target). A document's score is
the logarithm of how much likelier the target's multinomial makes its words and pairs than
the corpus's, per word and pair. It is kept if it passes the base rules and its score reaches
a fixed threshold, so the same tables always give the same answer.

Null and empty texts have no words and fail the base rules, with a score of 0. Every row is
judged by itself, ids may be null or repeated.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import types as T

from firmograph.llm.flattext import Slice, SpanHasher, between, bucket_totals, lines, map_texts, mix, repeated, word_ngrams, words

BUCKET_BITS = 18
THRESHOLD = -0.25
WINDOW = 5

SYMBOL = np.isin(np.arange(256), list(b"#*$%&|<>"))
LEAD = (np.arange(256) & 0xC0) != 0x80
SPACE = np.isin(np.arange(256), [0x20, *range(0x09, 0x0E)])
UPPER = np.isin(np.arange(256), range(65, 91))


def measure(part: Slice) -> tuple[dict[str, np.ndarray], np.ndarray, np.ndarray]:
    """Base measures of every text; bucket and row of each of its words and pairs."""
    start, end, row = words(part)
    hasher = SpanHasher(part.data)
    hashes = hasher(start, end)
    texts = part.offsets[:-1], part.offsets[1:]
    first, last, line_row = lines(part)
    copies = repeated(hasher(first, last), line_row) & (np.searchsorted(start, last) > np.searchsorted(start, first))

    grams, at = word_ngrams(hashes, row, WINDOW)
    _, which, times = np.unique(mix(grams + row[at].astype(np.uint64)), return_inverse=True, return_counts=True)
    covered = np.zeros(len(start) + WINDOW + 1, np.int64)
    twice = at[times[which] > 1]
    np.add.at(covered, twice, 1)
    np.add.at(covered, twice + WINDOW, -1)
    per_text = lambda rows, marks: np.bincount(rows[marks], minlength=len(part))

    pairs, at = word_ngrams(hashes, row, 2)
    buckets = (np.concatenate([mix(hashes), pairs]) >> np.uint64(64 - BUCKET_BITS)).astype(np.int64)
    return {
        "n_words": np.bincount(row, minlength=len(part)),
        "word_chars": between((LEAD & ~SPACE)[part.data], *texts),
        "n_symbols": between(SYMBOL[part.data], *texts),
        "n_dup_lines": per_text(line_row, copies),
        "n_repeat_words": per_text(row, np.cumsum(covered)[:len(start)] > 0),
        "upper": between(UPPER[part.data], *texts),
    }, buckets, np.concatenate([row, row[at]])


def base_failed(m: dict[str, np.ndarray]) -> np.ndarray:
    return (m["n_words"] < 10) | (100 * m["n_repeat_words"] > 20 * m["n_words"])


def trusted(m: dict[str, np.ndarray]) -> np.ndarray:
    """Texts with hardly any symbols, repeats or capitals."""
    return (~base_failed(m) & (200 * m["n_symbols"] < m["word_chars"]) & (m["n_dup_lines"] == 0)
            & (50 * m["n_repeat_words"] <= m["n_words"]) & (5 * m["upper"] < m["word_chars"]))


def log_ratios(documents: DataFrame, text: str = "text") -> np.ndarray:
    """By bucket: log probability in trusted texts minus that in all texts."""
    def both(part: Slice) -> np.ndarray:
        measures, buckets, rows = measure(part)
        return np.concatenate([buckets, buckets[trusted(measures)[rows]] + (1 << BUCKET_BITS)])

    counts = bucket_totals(documents, text, both, 2 << BUCKET_BITS).reshape(2, -1) + 1.0
    raw, target = np.log(counts / counts.sum(1, keepdims=True))
    return (target - raw).astype(np.float32)


def judge(documents: DataFrame, text: str = "text", keep: list[str] | None = None, threshold: float = THRESHOLD) -> DataFrame:
    """``keep`` (default: all columns), the base measures, base_failed, kept and likelihood_ratio."""
    ratios = documents.sparkSession.sparkContext.broadcast(log_ratios(documents, text))
    names = ["n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words"]

    def run(part: Slice) -> list:
        measures, buckets, rows = measure(part)
        number = np.maximum(1, np.bincount(rows, minlength=len(part)))
        score = np.bincount(rows, ratios.value[buckets], len(part)) / number
        failed = base_failed(measures)
        return [*[measures[n].astype(np.int64) for n in names], pa.array(failed), pa.array(~failed & (score >= threshold)), score]

    fields = [*[T.StructField(n, T.LongType()) for n in names], T.StructField("base_failed", T.BooleanType()),
              T.StructField("kept", T.BooleanType()), T.StructField("likelihood_ratio", T.DoubleType())]
    return map_texts(documents, text, run, fields, documents.columns if keep is None else keep)
