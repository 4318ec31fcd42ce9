"""Toxicity of texts whose words may be disguised by digits, symbols, spaces or repeats.

A disguised word is a lattice: each character may stand for itself or for the letters it is
used for, and a long run of a letter for one or two of it. Between letters that stand alone,
apart by spaces or punctuation, a word may end or go on. A Viterbi search finds the
likeliest reading under a letter trigram model counted over the whole corpus. Trigrams alone
often misplace the breaks in such a run, so a word is looked for at each of its letters. Restored
words are scored with the others: each word start (four and five letters) has the smoothed
share of toxic texts among the labelled texts that hold it, and a text's score is that of
its worst word.

Null and empty texts get the score of a text without telling words. Rows are scored one by
one; ids may be null or repeated. Without labelled rows every text scores 0.
"""

from __future__ import annotations

import re
from dataclasses import dataclass

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.llm.flattext import (BYTE_KEYS_LOWER, IS_SPACE, Slice, SpanHasher, between, bucket_totals, map_texts,
                                     word_ngrams, words)

#: Letters that a character is used for in disguised words.
READINGS = {"0": "o", "1": "il", "3": "e", "4": "a", "5": "s", "6": "g", "7": "t", "8": "b", "9": "g", "@": "a", "$": "s",
            "!": "i", "|": "il", "+": "t"}

LETTER = np.zeros(256, bool)
LETTER[[*range(65, 91), *range(97, 123), *range(128, 256)]] = True
ASCII_LETTER = LETTER & (np.arange(256) < 128)
DIGIT = np.isin(np.arange(256), range(48, 58))
WORD = LETTER | DIGIT
DISGUISE = np.isin(np.arange(256), [ord(x) for x in READINGS])
LEAD = (np.arange(256) & 0xC0) != 0x80
#: 0: no letter, 1-26: a-z in either case, 27: any other letter.
CLASS = np.where(LETTER, 27, 0)
CLASS[65:91] = CLASS[97:123] = np.arange(1, 27)
#: A character and its repeats, with or without spaces between them.
SAME = re.compile(r"(.)(?: ?\1)*", re.DOTALL)
SMOOTHING = 4.0


@dataclass
class ToxicityModel:
    """``trigrams``: log probability of a letter after two others; ``starts`` (sorted hashes)
    and ``shares``: of telling word starts; ``rest``: score of a text without any."""

    trigrams: np.ndarray
    starts: np.ndarray
    shares: np.ndarray
    rest: float


def letter_model(documents: DataFrame, text: str = "text") -> np.ndarray:
    """Log probabilities of letters after the two before them, over all texts."""
    def triples(part: Slice) -> np.ndarray:
        c = CLASS[part.data]
        return (c[:-2] * 32 + c[1:-1]) * 32 + c[2:]

    counts = bucket_totals(documents, text, triples, 1 << 15).reshape(32, 32, 32) + 0.1
    return np.log(counts / counts.sum(2, keepdims=True))


def read(word: str, trigrams: np.ndarray) -> str:
    """The likeliest plain words behind a disguised one; at a space in it a word may end or go on."""
    options: list[tuple[str, ...]] = []
    for run in SAME.finditer(word):
        x, n, spaced = run[1], len(run[0].replace(" ", "")), " " in run[0]
        if x == " ":
            options.append(("", " "))
            continue
        letters = [x] if x.isalpha() else list(READINGS.get(x, ""))
        if letters:
            copies = (1, 2) if n > 2 else (n,)
            options.append(tuple(x * n for x in letters for n in copies) + tuple(f"{x} {x}" for x in letters if spaced))
    best = {(0, 0): (0.0, None)}
    for choice in [*options, (" ",)]:
        following = {}
        for (a, b), (score, path) in best.items():
            for piece in choice:
                x, y, total = a, b, score
                for letter in piece:
                    c = int(CLASS[ord(letter)]) if letter < "\x80" else 27
                    total += trigrams[x, y, c]
                    x, y = y, c
                if (x, y) not in following or total > following[x, y][0]:
                    following[x, y] = (total, (path, piece))
        best = following
    _, path = max(best.values(), key=lambda found: found[0])
    out = []
    while path:
        path, piece = path
        out.append(piece)
    return "".join(reversed(out)).rstrip(" ")


def disguised(part: Slice) -> tuple[list[str], np.ndarray]:
    """Words that hide letters, and runs of letters that stand alone (spaces between them), with their rows."""
    data = part.data
    start, end, row = words(part)
    edge = np.zeros(len(data) + 1, bool)
    edge[part.offsets] = True
    after, before = np.where(edge[1:], 0, np.roll(data, -1)), np.where(edge[:-1], 0, np.roll(data, 1))
    mark = DISGUISE[data] & (ASCII_LETTER[after] | DIGIT[data] & ASCII_LETTER[before])
    mark |= ASCII_LETTER[data] & (data == after) & (data == before)
    odd = np.flatnonzero((between(mark, start, end) > 0))
    raw = data.tobytes()
    found = [raw[a:b].decode("utf-8", "replace") for a, b in zip(start[odd].tolist(), end[odd].tolist(), strict=True)]

    # Punctuation separates letters as spaces do, but a symbol that stands alone may be one of them.
    apart = ~WORD[data] & (~DISGUISE[data] | WORD[after] | WORD[before])
    start, end, at = words(Slice(0, np.where(apart, np.uint8(32), data), part.offsets))
    single = (between(LEAD[data], start, end) == 1) & (LETTER | DISGUISE)[data[start]]
    first = np.flatnonzero(single & ~(np.append(False, single[:-1]) & (np.append(-1, at[:-1]) == at)))
    last = np.flatnonzero(single & ~(np.append(single[1:], False) & (np.append(at[1:], -1) == at)))
    long_enough = last - first >= 3
    first, last = first[long_enough], last[long_enough]
    found += [" ".join(raw[start[i]:end[i]].decode("utf-8", "replace") for i in range(a, b + 1)) for a, b in zip(first.tolist(), last.tolist(), strict=True)]
    return found, np.concatenate([row[odd], at[first]]).astype(np.int64)


def word_starts(part: Slice) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the first four (even) and five (odd) letters of every word, and their rows."""
    start, end, row = words(part, ~LETTER)
    leads = np.append(np.flatnonzero(LEAD[part.data]), len(part.data))
    at = np.searchsorted(leads, start)
    hasher = SpanHasher(part.data, BYTE_KEYS_LOWER)
    long_enough = end - start > 3
    stop = lambda n: np.minimum(leads[np.minimum(at + n, len(leads) - 1)], end)
    four, five = (hasher(start[long_enough], stop(n)[long_enough]) for n in (4, 5))
    return np.concatenate([four & ~np.uint64(1), five | np.uint64(1)]), np.tile(row[long_enough], 2)


def possible_words(run: str) -> str:
    """All four and five successive letters of a spelled-out run, as words of their own: any may start one."""
    letters = run.replace(" ", "")
    return " ".join(letters[i:i + n] for n in (4, 5) for i in range(len(letters) - n + 1))


class Restorer:
    """Word starts of texts, those of restored words among them; remembers readings."""

    def __init__(self, trigrams: np.ndarray):
        self.trigrams, self.known = trigrams, {}

    def __call__(self, part: Slice) -> tuple[np.ndarray, np.ndarray]:
        plain, rows = word_starts(part)
        hidden, hidden_rows = disguised(part)
        if not hidden:
            return plain, rows
        if len(self.known) > 200_000:
            self.known.clear()
        for word in hidden:
            if word not in self.known:
                reading = read(word, self.trigrams)
                self.known[word] = (f"{reading} {possible_words(reading)}" if " " in word else reading).encode()
        texts = [self.known[word] for word in hidden]
        flat = Slice(0, np.frombuffer(b"".join(texts), np.uint8), np.cumsum([0, *map(len, texts)]))
        more, of = word_starts(flat)
        return np.concatenate([plain, more]), np.concatenate([rows, hidden_rows[of]])


def train(documents: DataFrame, labels: DataFrame, text: str = "text", key: str = "doc_id", label: str = "toxic",
          max_labels: int = 10_000) -> ToxicityModel:
    """The letter model over all texts; word starts from at most ``max_labels`` labelled ones.

    Labelled texts are taken in the order of their ids' hashes. Near copies among them count
    once: of texts with the same smallest hash of three successive words, one is used.
    """
    trigrams = letter_model(documents, text)
    chosen = (labels.select(F.col(key).alias("__id"), F.col(label).cast("int").alias("__label"))
              .where("__id is not null and __label in (0, 1)").orderBy(F.xxhash64("__id"), "__id").limit(max_labels))
    texts = documents.select(F.col(key).alias("__id"), F.col(text).alias("__words")).join(F.broadcast(chosen), "__id")

    def encode(part: Slice) -> list:
        found, rows = Restorer(trigrams)(part)
        order = np.argsort(rows, kind="stable")
        cuts = np.searchsorted(rows[order], np.arange(1, len(part)))
        start, end, row = words(part)
        hasher = SpanHasher(part.data, BYTE_KEYS_LOWER)
        triples, at = word_ngrams(hasher(start, end), row, 3)
        alike = hasher(part.offsets[:-1], part.offsets[1:])
        alike[row[at]] = np.uint64(2**64 - 1)
        np.minimum.at(alike, row[at], triples)
        return [[np.unique(x).tobytes() for x in np.split(found[order], cuts)], alike.view(np.int64)]

    fields = [T.StructField("starts", T.BinaryType()), T.StructField("alike", T.LongType())]
    rows = map_texts(texts, "__words", encode, fields, ["__id", "__label"]).toPandas()
    rows = rows.sort_values(["__label", "__id", "starts"]).drop_duplicates(["alike", "__label"])
    if not len(rows):
        return ToxicityModel(trigrams, np.zeros(0, np.uint64), np.zeros(0), 0.0)
    toxic = rows["__label"].to_numpy() == 1
    held = [np.frombuffer(x, np.uint64) for x in rows["starts"]]
    starts, shares, silent = np.zeros(0, np.uint64), np.zeros(0), np.ones(len(held), bool)
    # Four letters tell only where five don't: they are judged on the texts that are left.
    for odd in (1, 0):
        own = [x[x % np.uint64(2) == odd] for x, left in zip(held, silent, strict=True) if left]
        found, place = np.unique(np.concatenate([*own, np.zeros(0, np.uint64)]), return_inverse=True)
        bad = np.bincount(place[np.repeat(toxic[silent], [len(x) for x in own])], minlength=len(found))
        share = (bad + SMOOTHING * toxic.mean()) / (np.bincount(place, minlength=len(found)) + SMOOTHING)
        starts, shares = np.append(starts, found[share >= 0.5]), np.append(shares, share[share >= 0.5])
        silent = np.array([not np.isin(x, starts).any() for x in held])
    order = np.argsort(starts)
    return ToxicityModel(trigrams, starts[order], shares[order], float((toxic & silent).sum() / max(1, silent.sum())))


def score(documents: DataFrame, model: ToxicityModel, text: str = "text", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) and each text's toxicity from 0 to 1 as ``score``."""
    def run(part: Slice) -> list:
        out = np.full(len(part), model.rest)
        if len(model.starts):
            found, rows = restorer(part)
            at = np.minimum(np.searchsorted(model.starts, found), len(model.starts) - 1)
            hit = model.starts[at] == found
            np.maximum.at(out, rows[hit], model.shares[at[hit]])
        return [out]

    restorer = Restorer(model.trigrams)
    return map_texts(documents, text, run, [T.StructField("score", T.DoubleType())], documents.columns if keep is None else keep)
