"""Exact byte-pair encoding in linear time, and decoding through an offset table.

Merging pairs by rank is replaced by a search from the left. An Aho-Corasick pass over a
piece of text finds the longest token that starts at each byte. The search takes it if no merge
would have crossed the border to the token before, else the next shorter one, and steps back
where none fits. A piece has exactly one such cut, the one that merging by rank gives.

Works for byte-level vocabularies in the JSON format of the ``tokenizers`` library. Null texts
encode and decode as empty ones; null or unknown ids decode to nothing. Bytes that are no UTF-8
become U+FFFD. Each row is answered on its own, so ids may be null or repeated, and a column that
has the name of a new one is replaced.
"""

from __future__ import annotations

import json
from functools import lru_cache
from itertools import accumulate

import ahocorasick
import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from firmograph.llm.flattext import Slice, map_texts

#: Contractions, words, numbers and other characters, each with a space before it, and white space.
PIECES = regex.compile(r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
#: White space after other characters always begins a piece, so long texts may be cut there.
BORDER = regex.compile(r"(?<=\S)\s")
LONG_TEXT = 1 << 20
PIECE_KEPT, PIECES_KEPT, PAIRS_KEPT = 64, 500_000, 1 << 18
TOKENS_A_STEP = 1 << 16


def byte_of_character() -> dict[str, int]:
    """The byte that each character of a byte-level vocabulary stands for.

    Printable Latin-1 characters stand for their own byte, those from U+0100 on for the others.
    """
    plain = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    other = [b for b in range(256) if b not in set(plain)]
    return {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}


class BytePairs(dict):
    """Encodes pieces of text and remembers them: a mapping from a piece to its packed ids."""

    def __init__(self, file: str):
        with open(file, encoding="utf-8") as source:
            spec = json.load(source)
        model, split = spec["model"], spec["pre_tokenizer"] or {}
        added = spec["added_tokens"]
        options = [model.get(x) for x in ("dropout", "unk_token", "continuing_subword_prefix", "end_of_word_suffix", "ignore_merges")]
        changed = [t[x] for t in added for x in ("single_word", "lstrip", "rstrip", "normalized")]
        if (split.get("type"), split.get("add_prefix_space"), split.get("use_regex"), spec["normalizer"]) != ("ByteLevel", False, True, None) or any(options + changed):
            raise ValueError(f"{file} is not a plain byte-level vocabulary")

        byte = byte_of_character()
        raw = lambda token: bytes(byte[c] for c in token)
        vocabulary = {raw(token): i for token, i in model["vocab"].items()}
        self.special = {t["content"]: t["id"] for t in added}
        texts = {i: token for token, i in vocabulary.items()} | {i: t.encode() for t, i in self.special.items()}
        table = [texts.get(i, b"") for i in range(max(texts) + 1)]
        self.size = [len(token) for token in table]
        self.most = max(self.size)
        self.bytes = np.frombuffer(b"".join(table), np.uint8)
        self.starts = np.array([0, *accumulate(self.size)])

        #: For tokens made by merging: the merge's rank, and what it merged.
        self.rank, self.left, self.right = [-1] * len(table), [0] * len(table), [0] * len(table)
        self.merges = {}
        for rank, pair in enumerate(model["merges"]):
            a, b = (vocabulary[raw(x)] for x in (pair.split(" ") if isinstance(pair, str) else pair))
            made = vocabulary[table[a] + table[b]]
            self.merges[a, b] = self.rank[made] = rank
            self.left[made], self.right[made] = a, b

        self.shorter: list[int | None] = [None] * len(table)
        self.longest = ahocorasick.Automaton()
        for token, i in vocabulary.items():
            self.longest.add_word(token.decode("latin-1"), i)
            self.shorter[i] = next((vocabulary[token[:n]] for n in range(len(token) - 1, 0, -1) if token[:n] in vocabulary), None)
        self.longest.make_automaton()
        self.fits = lru_cache(PAIRS_KEPT)(self.stay_apart)
        self.parts = regex.compile("(" + "|".join(map(regex.escape, self.special)) + ")") if self.special else None

    def stay_apart(self, a: int, b: int) -> bool:
        """Whether merging the text of two tokens gives just these two.

        Undoes their merges from the last to the first. At each moment the two parts at the border
        must not have a merge that comes before the next one of theirs; of equal merges the left one comes first.
        """
        until = len(self.merges)
        while self.merges.get((a, b), until) >= until:
            if self.rank[a] > self.rank[b]:
                until, a = self.rank[a], self.right[a]
            elif self.rank[b] >= 0:
                until, b = self.rank[b] + 1, self.left[b]
            else:
                return True
        return False

    def cut(self, piece: bytes) -> list[int]:
        """The ids of one piece."""
        text, size, shorter, fits = piece.decode("latin-1"), self.size, self.shorter, self.fits
        longest = lambda at: next(self.longest.iter_long(text[at:at + self.most]))[1]
        found, at, last, dead = [], 0, None, set()
        token = longest(0)
        while True:
            while token is not None and (at + size[token] in dead or (last is not None and not fits(last, token))):
                token = shorter[token]
            if token is None:
                # What leads here is the only cut of the text so far, so no other way can use this place.
                dead.add(at)
                token = found.pop()
                at -= size[token]
                token, last = shorter[token], found[-1] if found else None
            else:
                found.append(token)
                at += size[token]
                if at == len(text):
                    return found
                token, last = longest(at), token

    def __missing__(self, piece: str) -> bytes:
        ids = np.array(self.cut(piece.encode()), "<i4").tobytes()
        if len(piece) <= PIECE_KEPT:
            if len(self) >= PIECES_KEPT:
                self.clear()
            self[piece] = ids
        return ids

    def packed(self, text: str) -> bytes:
        """The ids of a text as little-endian 32-bit numbers."""
        ids = []
        for part in self.parts.split(text) if self.parts else [text]:
            if part in self.special:
                ids.append(np.array(self.special[part], "<i4").tobytes())
                continue
            at = 0
            while at < len(part):
                border = BORDER.search(part, at + LONG_TEXT) if len(part) - at > LONG_TEXT else None
                end = border.start() if border else len(part)
                ids.append(b"".join(map(self.__getitem__, PIECES.findall(part, at, end))))
                at = end
        return b"".join(ids)

    def texts(self, ids: np.ndarray, counts: np.ndarray) -> list[str]:
        """The texts that the next ``counts`` ids each stand for, by gathering the tokens' bytes."""
        parts, ends = [], [np.zeros(1, np.int64)]
        for at in range(0, len(ids), TOKENS_A_STEP):
            start = self.starts[ids[at:at + TOKENS_A_STEP]]
            size = self.starts[ids[at:at + TOKENS_A_STEP] + 1] - start
            end = np.cumsum(size)
            parts.append(self.bytes[np.repeat(start - end + size, size) + np.arange(end[-1])].tobytes())
            ends.append(end + ends[-1][-1])
        data, bounds = b"".join(parts), np.concatenate(ends)[np.cumsum(np.append(0, counts))].tolist()
        return [data[a:b].decode("utf-8", "replace") for a, b in zip(bounds[:-1], bounds[1:], strict=True)]


@lru_cache(maxsize=1)
def byte_pairs(file: str) -> BytePairs:
    """The vocabulary and the pieces it remembers, shared by all tasks that a Python process runs."""
    return BytePairs(file)


def encode(documents: DataFrame, vocabulary: str, text: str = "text", name: str = "ids", keep: list[str] | None = None,
           decoded: str | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row, and the token ids of its whole text as ``name``.

    ``vocabulary`` is a file that every executor can read. Special tokens in a text get their own
    id. ``decoded`` names one more column for the text that the ids decode to, made in the same pass.
    """
    def ids(part: Slice) -> list:
        encoder = byte_pairs(vocabulary)
        packed = [encoder.packed(t.decode("utf-8", "replace")) for t in part.texts()]
        counts = np.array([len(x) // 4 for x in packed])
        values = np.frombuffer(b"".join(packed), "<i4")
        found = pa.ListArray.from_arrays(pa.array(np.append(0, np.cumsum(counts)).astype(np.int32)), pa.array(values))
        return [found, pa.array(encoder.texts(values, counts), pa.string())] if decoded else [found]

    fields = [T.StructField(name, T.ArrayType(T.IntegerType()))] + ([T.StructField(decoded, T.StringType())] if decoded else [])
    return map_texts(documents, text, ids, fields, documents.columns if keep is None else keep)


def decode(frame: DataFrame, vocabulary: str, ids: str = "ids", name: str = "decoded", keep: list[str] | None = None) -> DataFrame:
    """``keep`` (default: all columns) of every row, and as ``name`` the text that its ``ids`` stand for."""
    keep = [c for c in (frame.columns if keep is None else keep) if c != name]
    source = frame.select(F.col(ids).cast("array<int>").alias("__ids"), *keep)
    schema = T.StructType([*source.schema.fields[1:], T.StructField(name, T.StringType())])

    def run(batches):
        decoder = byte_pairs(vocabulary)
        for batch in batches:
            lists = batch.column(0)
            values = lists.flatten().fill_null(-1).to_numpy()
            known = (values >= 0) & (values < len(decoder.size))
            row = np.repeat(np.arange(len(lists)), lists.value_lengths().fill_null(0))
            texts = decoder.texts(values[known], np.bincount(row[known], minlength=len(lists)))
            yield pa.RecordBatch.from_arrays([*batch.columns[1:], pa.array(texts, pa.string())], names=schema.names)

    return source.mapInArrow(run, schema)
