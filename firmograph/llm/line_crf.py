"""Document quality from a linear-chain conditional random field over lines.

Every line of a text gets a few yes/no observations about its characters and words,
together with those of the line before and after it. A two-state chain (good, bad) is
fitted on labelled documents, each line taking its document's label. For a new text,
forward-backward gives each line's probability of being good, and their mean weighted by
line length is the document's quality.

Empty and null texts have one empty line and get that line's probability. Repeated rows
are scored one by one, and null ids are kept. Without labelled rows of both kinds every
document scores the share of good ones (0.5 without any).
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.llm.flattext import Slice, SpanHasher, between, lines, map_texts, repeated, words

SYMBOLS = np.isin(np.arange(256), list(b"#*$%&|<>!{}\\^~="))
UPPER = np.isin(np.arange(256), range(65, 91))
LETTER = np.isin(np.arange(256), [*range(65, 91), *range(97, 123)])
DIGIT = np.isin(np.arange(256), range(48, 58))
OBSERVATIONS = 14


@dataclass
class LineModel:
    """``weights``: by observation, towards good; ``links``: by state of a line and the next."""

    weights: np.ndarray
    links: np.ndarray


def observe(part: Slice) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Observations of every line (with its neighbours'), its row and its length in bytes."""
    starts, ends, rows = lines(part)
    length = ends - starts
    count = lambda marks: between(marks, starts, ends)

    hasher = SpanHasher(part.data)
    w_start, w_end, w_row = words(part)
    w_hash = hasher(w_start, w_end)
    again = np.zeros(len(w_hash), bool)
    again[1:] = (w_hash[1:] == w_hash[:-1]) & (w_row[1:] == w_row[:-1])
    low, high = np.searchsorted(w_start, starts), np.searchsorted(w_start, ends)
    n_words, repeats = high - low, between(again, low, high)
    copy = repeated(hasher(starts, ends), rows)

    size, letters = np.maximum(length, 1), np.maximum(count(LETTER[part.data]), 1)
    symbols, upper, some = count(SYMBOLS[part.data]) / size, count(UPPER[part.data]) / letters, np.maximum(n_words, 1)
    own = np.stack([
        symbols > 0.01, symbols > 0.05, symbols > 0.15, upper > 0.3, upper > 0.7, repeats > 0.05 * some,
        repeats > 0.4 * some, copy & (n_words > 0), n_words == 0, n_words < 4, n_words < 12,
        count(DIGIT[part.data]) > 0.2 * size, length > 30 * some, length > 2000], 1).astype(np.float32)
    around = np.zeros((len(own), 3 * OBSERVATIONS + 1), np.float32)
    around[:, -1] = 1
    around[:, :OBSERVATIONS] = own
    same = (rows[1:] == rows[:-1])[:, None]
    around[1:, OBSERVATIONS:2 * OBSERVATIONS] = own[:-1] * same
    around[:-1, 2 * OBSERVATIONS:-1] = own[1:] * same
    return around, rows, length


def marginals(lean: np.ndarray, links: np.ndarray, rows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Each line's probability of good, and of each pair of states of it and the next line.

    ``lean`` is a line's log odds for good by its observations; ``rows`` tells texts apart
    and is sorted. All texts advance together, a line at a time.
    """
    begin = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    sizes = np.diff(np.append(begin, len(rows)))
    order = np.argsort(-sizes, kind="stable")
    begin, sizes = begin[order], sizes[order]
    steps = int(sizes[0]) if len(sizes) else 0
    active = np.searchsorted(-sizes, -np.arange(steps), "left")
    local = np.stack([1 / (1 + np.exp(lean)), 1 / (1 + np.exp(-lean))], 1) + 1e-30
    pull = np.exp(links)
    forward, backward = np.empty_like(local), np.ones_like(local)
    for t in range(steps):
        at = begin[:active[t]] + t
        forward[at] = local[at] if t == 0 else local[at] * (forward[at - 1] @ pull)
        forward[at] /= forward[at].sum(1, keepdims=True)
    for t in range(steps - 2, -1, -1):
        at = begin[:active[t + 1]] + t
        backward[at] = (local[at + 1] * backward[at + 1]) @ pull.T
        backward[at] /= backward[at].sum(1, keepdims=True)
    good = forward * backward
    good = good[:, 1] / good.sum(1)
    pairs = forward[:-1, :, None] * pull * (local * backward)[1:, None, :]
    pairs /= pairs.sum((1, 2), keepdims=True)
    return good, pairs * (rows[1:] == rows[:-1])[:, None, None]


def fit(seen: np.ndarray, rows: np.ndarray, label: np.ndarray, steps: int = 120) -> LineModel:
    """Raise the penalised likelihood of the labels (one per line) by Adam steps."""
    weights, links = np.zeros(seen.shape[1]), np.zeros((2, 2))
    same, texts = rows[1:] == rows[:-1], max(1, len(np.unique(rows)))
    follow = np.zeros((2, 2))
    np.add.at(follow, (label[:-1][same], label[1:][same]), 1)
    moment, spread = np.zeros(weights.size + 4), np.zeros(weights.size + 4)
    for step in range(1, steps + 1):
        good, pairs = marginals(np.clip(seen @ weights, -30, 30), links, rows)
        slope = np.concatenate([seen.T @ (label - good) - weights, (follow - pairs.sum(0) - links).ravel()]) / texts
        moment, spread = 0.9 * moment + 0.1 * slope, 0.99 * spread + 0.01 * slope ** 2
        move = 0.1 * (moment / (1 - 0.9 ** step)) / (np.sqrt(spread / (1 - 0.99 ** step)) + 1e-8)
        weights, links = weights + move[:-4], np.clip(links + move[-4:].reshape(2, 2), -8, 8)
    return LineModel(weights, links)


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "quality",
          max_labels: int = 4000) -> LineModel:
    """Fit on at most ``max_labels`` labelled documents, taken in the order of their ids' hashes.

    Only the chosen documents' line observations reach the driver. Labels other than 0 and
    1, and null ids, are left out.
    """
    chosen = (labels.select(F.col(key).alias("__id"), F.col(label).cast("int").alias("__label"))
              .where("__id is not null and __label in (0, 1)").orderBy(F.xxhash64("__id"), "__id").limit(max_labels))
    texts = documents.select(F.col(key).alias("__id"), F.col(text).alias("__words")).join(F.broadcast(chosen), "__id")

    def encode(part: Slice) -> list:
        seen, rows, _ = observe(part)
        cuts = np.searchsorted(rows, np.arange(1, len(part)))
        return [[x.tobytes() for x in np.split(seen.astype(np.uint8), cuts)]]

    found = map_texts(texts, "__words", encode, [T.StructField("lines", T.BinaryType())], ["__id", "__label"])
    found = found.toPandas().sort_values(["__id", "__label", "lines"])
    if found["__label"].nunique() < 2:
        share = float(np.clip(found["__label"].mean() if len(found) else 0.5, 0.01, 0.99))
        weights = np.zeros(3 * OBSERVATIONS + 1)
        weights[-1] = np.log(share / (1 - share))
        return LineModel(weights, np.zeros((2, 2)))
    texts = [np.frombuffer(x, np.uint8).reshape(-1, 3 * OBSERVATIONS + 1) for x in found["lines"]]
    sizes = [len(x) for x in texts]
    return fit(np.concatenate(texts).astype(np.float32), np.repeat(np.arange(len(sizes)), sizes),
               np.repeat(found["__label"].to_numpy(), sizes))


def score(documents: DataFrame, model: LineModel, text: str = "text", keep: list[str] | None = None,
          name: str = "score") -> DataFrame:
    """``keep`` (default: all columns) and each text's quality from 0 to 1 as column ``name``."""
    def run(part: Slice) -> list:
        seen, rows, length = observe(part)
        good, _ = marginals(np.clip(seen @ model.weights, -30, 30), model.links, rows)
        weight = length + 1.0
        total = np.bincount(rows, weight, len(part))
        return [np.clip(np.bincount(rows, weight * good, len(part)) / total, 0.0, 1.0)]

    return map_texts(documents, text, run, [T.StructField(name, T.DoubleType())],
                     documents.columns if keep is None else keep)
